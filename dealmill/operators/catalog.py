"""Build item-to-product lookups from the catalog and join them to price and offer rows.

``links`` is the ``item_products`` table. A link is active if any ``products`` row for its product has a status
of exactly ``ACTIVE``. Neither table has a primary key, so both can contain duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from dealmill.functions.savings import classify_mapping_status, resolve_product_id
from dealmill.operators.skew import skew_aware_join

ACTIVE = "ACTIVE"


def active_products(products: DataFrame) -> DataFrame:
    """Return the ``prod_id`` of every active ``products`` row."""
    return products.where(col("prod_status_cd") == ACTIVE).select("prod_id")


def join_active_products(links: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join links to active product rows. Duplicates fan out, and null items are kept."""
    return links.join(active_products(products), "prod_id").select(
        "prod_id", "item_nbr"
    )


def _complete(links: DataFrame) -> DataFrame:
    return links.where(col("item_nbr").isNotNull() & col("prod_id").isNotNull())


def distinct_item_products(links: DataFrame, products: DataFrame) -> DataFrame:
    """Return the distinct (item, active product) pairs."""
    active_links = skew_aware_join(
        _complete(links), active_products(products).distinct(), "prod_id", "left_semi"
    )
    return active_links.select("item_nbr", "prod_id").distinct()


def count_active_links(links: DataFrame, products: DataFrame) -> DataFrame:
    """Count each distinct active link's rows (``link_rows``) and its product's active rows (``active_rows``).

    Products are aggregated before the join to avoid a many-to-many fan-out when both tables have duplicates.
    """
    active_counts = (
        active_products(products)
        .groupBy("prod_id")
        .agg(count("*").alias("active_rows"))
    )
    return (
        skew_aware_join(_complete(links), active_counts, "prod_id")
        .groupBy("item_nbr", "prod_id")
        .agg(count("*").alias("link_rows"), F.max("active_rows").alias("active_rows"))
    )


def summarize_links(link_counts: DataFrame) -> DataFrame:
    """Aggregate ``count_active_links`` output by item: minimum product id, product count and link count."""
    return link_counts.groupBy("item_nbr").agg(
        F.min("prod_id").alias("product_id"),
        count("*").alias("product_count"),
        F.sum(col("link_rows") * col("active_rows")).alias("link_count"),
    )


def item_product_lookup(links: DataFrame, products: DataFrame) -> DataFrame:
    """Build a lookup table with one ``summarize_links`` row per mapped item."""
    return summarize_links(count_active_links(links, products))


def pick_product_per_item(links: DataFrame, products: DataFrame) -> DataFrame:
    """Select one product per mapped item, using the minimum product id so the result is deterministic."""
    return item_product_lookup(links, products).select("item_nbr", "product_id")


def count_products_per_item(links: DataFrame, products: DataFrame) -> DataFrame:
    """Count distinct active products per mapped item as ``ProductCount``."""
    return item_product_lookup(links, products).select(
        "item_nbr", col("product_count").alias("ProductCount")
    )


def count_links_per_item(links: DataFrame, products: DataFrame) -> DataFrame:
    """Count active links per mapped item as ``ProductCount``, including duplicates."""
    return item_product_lookup(links, products).select(
        "item_nbr", col("link_count").alias("ProductCount")
    )


def join_product_lookup(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join ``catalogProductId`` and ``ProductCount`` on ``itemId``; both are null for unmapped items."""
    catalog = lookup.select(
        col("item_nbr").alias("itemId"),
        col("product_id").alias("catalogProductId"),
        col("product_count").alias("ProductCount"),
    )
    return skew_aware_join(df, catalog, "itemId", "left").select(
        *df.columns, "catalogProductId", "ProductCount"
    )


def join_product_count(
    df: DataFrame, counts: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``ProductCount`` by joining on ``itemId``. An ``inner`` join drops rows with unmapped items."""
    joined = skew_aware_join(
        df, counts.withColumnRenamed("item_nbr", "itemId"), "itemId", how
    )
    return joined.select(*df.columns, "ProductCount")


def join_all_products(df: DataFrame, item_products: DataFrame) -> DataFrame:
    """Fan out each row to one row per product mapped to its ``itemId``, overwriting ``productId``.

    Rows with unmapped items are dropped. ``item_products`` is the output of ``distinct_item_products``.
    """
    base_df = df.drop("productId")
    products = item_products.select(
        col("item_nbr").alias("itemId"), col("prod_id").alias("productId")
    )
    return skew_aware_join(base_df, products, "itemId").select(
        *base_df.columns, "productId"
    )


def with_mapping_status(df: DataFrame) -> DataFrame:
    """Add ``productItemMappingStatus``, derived from ``ProductCount`` and ``productId``."""
    status = classify_mapping_status(col("ProductCount"), col("productId"))
    return df.withColumn("productItemMappingStatus", status)


def resolve_products(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Fill missing ``productId`` values from the catalog and add the mapping status. Unresolved ids are null."""
    resolved_id = resolve_product_id(col("productId"), col("catalogProductId"))
    return with_mapping_status(
        join_product_lookup(df, lookup).withColumn("productId", resolved_id)
    )


def finalize_product_columns(df: DataFrame) -> DataFrame:
    """Replace null ``productId`` with ``''`` and drop the lookup columns. The mapping status must be set first."""
    return df.fillna({"productId": ""}).drop("catalogProductId", "ProductCount")


def attach_products(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add the published product id and mapping status, preserving the row count."""
    return finalize_product_columns(resolve_products(df, lookup))
