"""Audit the item-to-product mapping for ambiguous, missing, duplicate and conflicting entries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    size,
    sort_array,
    when,
)

from dealmill.functions.savings import (
    STATUS_NO_PRODUCT,
    STATUS_SINGLE_PRODUCT,
    STATUS_MULTIPLE_PRODUCTS,
)
from dealmill.operators.catalog import (
    ACTIVE,
    attach_products,
    count_active_links,
    distinct_item_products,
    item_product_lookup,
    join_all_products,
    pick_product_per_item,
    resolve_products,
)
from dealmill.operators.components import connected_components
from dealmill.operators.offers import get_offer_items, normalize_offer_rows
from dealmill.operators.skew import skew_aware_join, materialize_if_large
from dealmill.sources.workspace import materialize


def is_multi_mapped() -> Column:
    """Return whether a row's item maps to multiple products, based on ``ProductCount``."""
    return col("ProductCount") > 1


def is_unmapped() -> Column:
    """Return whether a row has no product. Apply this before null IDs are replaced with ``''``."""
    return col("productId").isNull()


def filter_multi_mapped(df: DataFrame) -> DataFrame:
    """Filter ``resolve_products`` output to rows whose item maps to multiple products."""
    return df.where(is_multi_mapped())


def filter_unmapped(df: DataFrame) -> DataFrame:
    """Filter ``resolve_products`` output to rows with no product from either the source row or the catalog."""
    return df.where(is_unmapped())


def mapping_quality_counts(entries: DataFrame, feeds: Sequence[str]) -> DataFrame:
    """Count the item entries and distinct items with an ambiguous or missing product in each feed.

    ``entries`` has ``feed``, ``itemId``, the mapping status and ``copies``, the number of times the entry
    appears in the published record. Every feed in ``feeds`` gets a row, with zero counts if it has no entries.
    """
    status = col("productItemMappingStatus")
    item_counts = entries.groupBy("feed", "itemId", status).agg(
        F.sum("copies").alias("copies")
    )
    all_feeds = entries.sparkSession.range(1).select(
        explode(lit(list(feeds))).alias("feed")
    )

    def count_entries_if(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")).otherwise(0))

    return (
        item_counts.unionByName(all_feeds, allowMissingColumns=True)
        .groupBy("feed")
        .agg(
            count_entries_if(status.isNotNull()).alias("total_rows"),
            count_entries_if(status == STATUS_MULTIPLE_PRODUCTS).alias("multi_product"),
            count_entries_if(status == STATUS_NO_PRODUCT).alias("no_product"),
            count_if(status == STATUS_MULTIPLE_PRODUCTS).alias("multi_product_items"),
            count_if(status == STATUS_NO_PRODUCT).alias("no_product_items"),
        )
    )


def find_duplicate_links(links: DataFrame, products: DataFrame) -> DataFrame:
    """Find duplicate active links. ``only_product`` flags items that look ambiguous but have one distinct product."""
    link_counts = count_active_links(links, products)
    item_flags = link_counts.groupBy("item_nbr").agg(
        (count("*") == 1).alias("only_product")
    )
    duplicates = link_counts.where((col("link_rows") > 1) | (col("active_rows") > 1))
    return skew_aware_join(duplicates, item_flags, "item_nbr")


def find_clearance_mapping_exceptions(
    markdown_totals: DataFrame, links: DataFrame, products: DataFrame
) -> DataFrame:
    """Find clearance items without exactly one active product, with the cause and affected pair and store counts."""
    items = markdown_totals.groupBy("itemnbr").agg(
        F.sum("pairs").alias("pairs"), count_distinct("clubnbr").alias("stores")
    )
    active_products = (
        distinct_item_products(links, products)
        .groupBy(col("item_nbr").alias("itemnbr"))
        .agg(sort_array(collect_list("prod_id")).alias("active_products"))
    )
    link_counts = links.groupBy(col("item_nbr").alias("itemnbr")).agg(
        count("prod_id").alias("links")
    )
    problem = (
        when(col("active_products").isNotNull(), "several_products")
        .when(col("links") > 0, "no_active_product")
        .otherwise("no_link")
    )
    product_ids = coalesce("active_products", array().cast("array<string>"))
    return (
        items.join(active_products, "itemnbr", "left")
        .where(size(product_ids) != 1)
        .join(link_counts, "itemnbr", "left")
        .select(
            "itemnbr",
            problem.alias("problem"),
            product_ids.alias("active_products"),
            "pairs",
            "stores",
        )
    )


def find_offer_mapping_exceptions(
    published: DataFrame, items: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Find items of ``published`` offers with an ambiguous or missing product, including the affected audience size."""
    audiences = materialize_if_large(
        published.select("offer_id", col("member_rows").alias("audience_rows")),
        "audiences",
    )
    resolved_items = resolve_products(
        normalize_offer_rows(get_offer_items(audiences, items)), lookup
    )
    return (
        resolved_items.where(col("productItemMappingStatus") != STATUS_SINGLE_PRODUCT)
        .groupBy(
            "offer_id",
            col("itemId").alias("item_number"),
            col("productItemMappingStatus").alias("status"),
        )
        .agg(
            count("*").alias("item_rows"),
            coalesce(F.max("ProductCount"), lit(0)).alias("product_count"),
        )
        .join(audiences, "offer_id")
    )


def find_offer_product_conflicts(
    items: DataFrame, links: DataFrame, products: DataFrame
) -> DataFrame:
    """Find product IDs on offers that are not an active product of their item, with the conflict reason."""
    items_with_product = items.where(
        col("item_number").isNotNull() & (col("product_id") != "")
    )
    offer_mappings = items_with_product.select(
        "offer_id", "item_number", "product_id"
    ).distinct()
    catalog_mappings = distinct_item_products(links, products).toDF(
        "item_number", "product_id"
    )
    active_counts = products.groupBy(col("prod_id").alias("product_id")).agg(
        count_if(col("prod_status_cd") == ACTIVE).alias("active_rows")
    )
    conflict = (
        when(col("active_rows").isNull(), "unknown_product")
        .when(col("active_rows") == 0, "inactive_product")
        .otherwise("not_linked")
    )
    unmatched = skew_aware_join(
        offer_mappings,
        catalog_mappings,
        ["item_number", "product_id"],
        "left_anti",
        hot_in=items_with_product,
    )
    with_status = skew_aware_join(
        unmatched, active_counts, "product_id", "left", hot_in=items_with_product
    )
    catalog_products = pick_product_per_item(links, products).toDF(
        "item_number", "catalog_product"
    )
    return skew_aware_join(
        with_status, catalog_products, "item_number", "left", hot_in=items_with_product
    ).select(*offer_mappings.columns, conflict.alias("conflict"), "catalog_product")


def build_product_families(links: DataFrame, products: DataFrame) -> DataFrame:
    """Assign each mapped item to a family: the connected component of items linked by shared active products.

    Each item gets an edge to its product's lowest item number, which yields the same components as all-pairs edges.
    """
    item_products = materialize(
        distinct_item_products(links, products), "item-products"
    )
    anchors = item_products.groupBy("prod_id").agg(F.min("item_nbr").alias("anchor"))
    edges = skew_aware_join(item_products, anchors, "prod_id")
    components = connected_components(
        edges.select(col("item_nbr").alias("a"), col("anchor").alias("b"))
    )
    # Each product has exactly one anchor item, so counting only anchor rows counts it once in its family.
    items = edges.groupBy("item_nbr").agg(
        count_if(col("item_nbr") == col("anchor")).alias("products")
    )
    labelled = items.join(
        components.withColumnRenamed("node", "item_nbr"), "item_nbr", "left"
    )
    labelled = materialize(
        labelled.withColumn("component", coalesce("component", "item_nbr")),
        "labelled-items",
    )
    families = labelled.groupBy("component").agg(
        F.min("item_nbr").alias("family_id"),
        count("*").alias("family_items"),
        F.sum("products").alias("family_products"),
    )
    return skew_aware_join(labelled, families, "component").drop(
        "component", "products"
    )


def reconcile_clearance_variants(
    markdown_totals: DataFrame, links: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the items and products whose record counts differ between the one-product and all-products feeds.

    Each feed's product lookup is applied once per item, weighted by the item's pair count.
    """
    items = markdown_totals.groupBy(col("itemnbr").alias("itemId")).agg(
        F.sum("pairs").alias("pairs")
    )
    items = materialize_if_large(items, "clearance-items").withColumn(
        "productId", lit(None).cast("string")
    )
    feeds = {
        "one_product_records": attach_products(
            items, item_product_lookup(links, products)
        ),
        "all_products_records": join_all_products(
            items, distinct_item_products(links, products)
        ),
    }
    one_product, all_products = (
        df.select("itemId", "productId", col("pairs").alias(name))
        for name, df in feeds.items()
    )
    counts = one_product.join(all_products, ["itemId", "productId"], "full").fillna(
        0, list(feeds)
    )
    cause = when(col("all_products_records") == 0, "unmapped").otherwise(
        "extra_product"
    )
    return counts.where(
        col("one_product_records") != col("all_products_records")
    ).withColumn("cause", cause)
