"""Queries and audits for the item-to-product mapping."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from dealmill.functions.offers import BROADREACH_SOURCES
from dealmill.operators import catalog, mapping_audits
from dealmill.operators.offers import (
    filter_discount_offers,
    get_offer_items,
    normalize_offer_rows,
)
from dealmill.operators.prices import compute_markdown_totals
from dealmill.plans.feeds import SavingsFeeds
from dealmill.queries import sql
from dealmill.queries.defaults import RUN_DATE, RUN_TIME
from dealmill.queries.sql import ITEM_PRODUCTS, LOOKUP
from dealmill.schemas import SOURCE_TABLES
from dealmill.sources.tables import Sources, Tables
from dealmill.sources.warehouse import (
    ACTIVE_LINKS_QUERY,
    named_tables,
    scan_warehouse_query,
)


def warehouse_active_links(spark: SparkSession, data: Tables) -> DataFrame:
    """Fetch active item-product links by running the catalog query against named tables."""
    sources = Sources.of(spark, data)
    with named_tables(
        spark, item_products=sources.item_products, products=sources.products
    ) as table_names:
        return scan_warehouse_query(
            spark, ACTIVE_LINKS_QUERY, table_names, SOURCE_TABLES["item_products"]
        )


WAREHOUSE_ACTIVE_LINKS_SQL = f"SELECT * FROM {sql.ACTIVE_LINKS}"


def item_product_lookup(spark: SparkSession, data: Tables) -> DataFrame:
    """Build the lookup shared by all savings jobs: one product per item, with product and link counts."""
    return catalog.item_product_lookup(*Sources.of(spark, data).catalog)


ITEM_PRODUCT_LOOKUP_SQL = f"SELECT item_nbr, catalog_product AS product_id, product_count, link_count FROM {LOOKUP}"


def duplicate_link_audit(spark: SparkSession, data: Tables) -> DataFrame:
    """Find duplicate active links and flag items that appear ambiguous only because of them."""
    return mapping_audits.find_duplicate_links(*Sources.of(spark, data).catalog)


DUPLICATE_LINK_AUDIT_SQL = f"""
SELECT item_nbr, prod_id, link_rows, active_rows, product_count = 1 AS only_product
FROM (SELECT item_nbr, prod_id, count(*) AS link_rows FROM item_products GROUP BY 1, 2)
JOIN (SELECT prod_id, count(*) AS active_rows FROM products WHERE prod_status_cd = 'ACTIVE' GROUP BY 1)
    USING (prod_id)
JOIN {LOOKUP} USING (item_nbr)
WHERE link_rows * active_rows > 1"""


def offer_item_all_products(
    spark: SparkSession, data: Tables, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Join the items of active broad-reach offers to all their active products, with each item's link count."""
    sources = Sources.of(spark, data)
    offers = filter_discount_offers(sources.offers, BROADREACH_SOURCES, run_time)
    items = normalize_offer_rows(get_offer_items(offers, sources.offer_items))
    items_with_counts = catalog.join_product_count(
        items, catalog.count_links_per_item(*sources.catalog), "inner"
    )
    items_with_products = catalog.join_all_products(
        items_with_counts, catalog.distinct_item_products(*sources.catalog)
    )
    return (
        catalog.with_mapping_status(items_with_products)
        .withColumnRenamed("itemId", "item_number")
        .select(
            "savingsId",
            "item_number",
            "productId",
            "ProductCount",
            "productItemMappingStatus",
        )
    )


OFFER_ITEM_ALL_PRODUCTS_SQL = f"""
SELECT offer_id::VARCHAR AS savingsId, item_number, prod_id AS productId, link_count AS ProductCount,
       {sql.mapping_status_sql("prod_id", "link_count")} AS productItemMappingStatus
FROM {sql.discount_offers_sql(sql.BROADREACH)} JOIN offer_items USING (offer_id)
JOIN {ITEM_PRODUCTS} ON item_nbr = item_number JOIN {LOOKUP} USING (item_nbr)"""


def clearance_mapping_exceptions(
    spark: SparkSession, data: Tables, run_date: date = RUN_DATE
) -> DataFrame:
    """Find clearance items across all stores that map to zero or multiple active products, with the cause."""
    sources = Sources.of(spark, data)
    markdowns = compute_markdown_totals(sources.retail_actions, run_date)
    return mapping_audits.find_clearance_mapping_exceptions(markdowns, *sources.catalog)


CLEARANCE_MAPPING_EXCEPTIONS_SQL = f"""
SELECT itemnbr,
       CASE WHEN len(active) > 1 THEN 'several_products'
            WHEN EXISTS (FROM item_products link WHERE link.item_nbr = itemnbr AND link.prod_id IS NOT NULL)
            THEN 'no_active_product' ELSE 'no_link' END AS problem,
       coalesce(active, []) AS active_products, pairs, stores
FROM (SELECT itemnbr, count(*) AS pairs, count(DISTINCT clubnbr) AS stores FROM {sql.price_pairs_sql()} GROUP BY 1)
LEFT JOIN (SELECT item_nbr, list_sort(list(prod_id)) AS active FROM {ITEM_PRODUCTS} GROUP BY 1)
    ON item_nbr = itemnbr
WHERE len(active) IS DISTINCT FROM 1"""


def offer_mapping_exceptions(
    spark: SparkSession, data: Tables, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Find published offer items with an ambiguous or missing product, and report the affected audience size."""
    feeds = SavingsFeeds(Sources.of(spark, data), run_time)
    return mapping_audits.find_offer_mapping_exceptions(
        feeds.offers(), feeds.tables.offer_items, feeds.lookup
    )


OFFER_MAPPING_EXCEPTIONS_SQL = f"""
SELECT offer_id, item_number, {sql.mapping_status_sql(sql.RESOLVED_PRODUCT)} AS status,
       count(*) AS item_rows, coalesce(max(product_count), 0) AS product_count,
       coalesce(max(grants), 0) AS audience_rows
FROM {sql.published_offers_sql()} JOIN offer_items USING (offer_id)
LEFT JOIN {LOOKUP} ON item_nbr = item_number
LEFT JOIN (SELECT offer_id, count(*) AS grants FROM member_offers GROUP BY 1) USING (offer_id)
WHERE item_number IS NOT NULL AND status <> 'normal' GROUP BY 1, 2, 3"""


def offer_product_conflicts(spark: SparkSession, data: Tables) -> DataFrame:
    """Find offer product ids that conflict with the catalog. The feeds publish them without validation."""
    sources = Sources.of(spark, data)
    return mapping_audits.find_offer_product_conflicts(
        sources.offer_items, *sources.catalog
    )


OFFER_PRODUCT_CONFLICTS_SQL = f"""
SELECT DISTINCT offer_id, item_number, product_id,
       CASE WHEN EXISTS (FROM products WHERE prod_id = product_id AND prod_status_cd = 'ACTIVE')
            THEN 'not_linked'
            WHEN EXISTS (FROM products WHERE prod_id = product_id) THEN 'inactive_product'
            ELSE 'unknown_product' END AS conflict,
       catalog_product
FROM offer_items LEFT JOIN {LOOKUP} ON item_nbr = item_number
WHERE item_number IS NOT NULL AND product_id <> ''
  AND NOT EXISTS (FROM {ITEM_PRODUCTS} link WHERE link.item_nbr = item_number AND link.prod_id = product_id)"""


def product_families(spark: SparkSession, data: Tables) -> DataFrame:
    """Group items into connected components by shared active products, so related mappings can be fixed together."""
    return mapping_audits.build_product_families(*Sources.of(spark, data).catalog)


PRODUCT_FAMILIES_SQL = f"""
WITH RECURSIVE links AS {ITEM_PRODUCTS},
reach(origin, prod_id) AS (
    SELECT item_nbr, prod_id FROM links
    UNION
    SELECT origin, onward.prod_id FROM reach JOIN links USING (prod_id) JOIN links onward USING (item_nbr)),
labelled AS (
    SELECT item_nbr, prod_id, family_id
    FROM links JOIN (SELECT prod_id, min(origin) AS family_id FROM reach GROUP BY 1) USING (prod_id))
SELECT DISTINCT item_nbr, family_id, family_items, family_products
FROM labelled JOIN (SELECT family_id, count(DISTINCT item_nbr) AS family_items,
                           count(DISTINCT prod_id) AS family_products
                    FROM labelled GROUP BY 1) USING (family_id)"""
