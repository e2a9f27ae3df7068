"""Step-by-step queries for item-to-product mapping, applied to the item rows of all offers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dealmill.functions import savings
from dealmill.operators import catalog, mapping_audits
from dealmill.queries import sql
from dealmill.queries.sql import ITEM_PRODUCTS, LOOKUP
from dealmill.sources.tables import Sources


def _get_item_rows(sources: Sources) -> DataFrame:
    return sources.offer_items.select("offer_id", "item_number", "product_id").toDF(
        "offer_id", "itemId", "productId"
    )


def join_active_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join item-product links to active products, keeping duplicates from both catalog tables."""
    return catalog.join_active_products(*Sources.in_folder(spark, data_dir).catalog)


JOIN_ACTIVE_PRODUCTS_SQL = f"SELECT * FROM {sql.ACTIVE_LINKS}"


def distinct_item_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (item, active product) pairs."""
    return catalog.distinct_item_products(*Sources.in_folder(spark, data_dir).catalog)


DISTINCT_ITEM_PRODUCTS_SQL = f"SELECT * FROM {ITEM_PRODUCTS}"


def count_products_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct active products per mapped item."""
    return catalog.count_products_per_item(*Sources.in_folder(spark, data_dir).catalog)


COUNT_PRODUCTS_PER_ITEM_SQL = (
    f"SELECT item_nbr, product_count AS ProductCount FROM {LOOKUP}"
)


def count_links_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active links per mapped item, including duplicates."""
    return catalog.count_links_per_item(*Sources.in_folder(spark, data_dir).catalog)


COUNT_LINKS_PER_ITEM_SQL = f"SELECT item_nbr, link_count AS ProductCount FROM {LOOKUP}"


def pick_product_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the single product that the feeds publish for each mapped item."""
    return catalog.pick_product_per_item(*Sources.in_folder(spark, data_dir).catalog)


PICK_PRODUCT_PER_ITEM_SQL = (
    f"SELECT item_nbr, catalog_product AS product_id FROM {LOOKUP}"
)


def join_product_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join item rows to the catalog product lookup."""
    sources = Sources.in_folder(spark, data_dir)
    return catalog.join_product_lookup(
        _get_item_rows(sources), catalog.item_product_lookup(*sources.catalog)
    )


JOIN_PRODUCT_LOOKUP_SQL = f"""
SELECT offer_id, item_number AS itemId, product_id AS productId, catalog_product AS catalogProductId,
       product_count AS ProductCount
FROM offer_items LEFT JOIN {LOOKUP} ON item_nbr = item_number"""


def join_product_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the product count to each item row (null for unmapped items)."""
    sources = Sources.in_folder(spark, data_dir)
    return catalog.join_product_count(
        _get_item_rows(sources), catalog.count_products_per_item(*sources.catalog)
    )


JOIN_PRODUCT_COUNT_SQL = (
    f"SELECT * EXCLUDE (catalogProductId) FROM ({JOIN_PRODUCT_LOOKUP_SQL})"
)


def join_all_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each item row to one row per active product mapped to the item."""
    sources = Sources.in_folder(spark, data_dir)
    return catalog.join_all_products(
        _get_item_rows(sources), catalog.distinct_item_products(*sources.catalog)
    )


JOIN_ALL_PRODUCTS_SQL = f"""
SELECT offer_id, item_number AS itemId, prod_id AS productId
FROM offer_items JOIN {ITEM_PRODUCTS} ON item_nbr = item_number"""


def resolve_product_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null or empty product IDs in the item rows from the catalog."""
    resolved_product_id = savings.resolve_product_id(
        col("productId"), col("catalogProductId")
    )
    return join_product_lookup(spark, data_dir).withColumn(
        "productId", resolved_product_id
    )


RESOLVE_PRODUCT_ID_SQL = f"""
SELECT * REPLACE (coalesce(nullif(productId, ''), catalogProductId) AS productId)
FROM ({JOIN_PRODUCT_LOOKUP_SQL})"""


def classify_mapping_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the mapping status to each resolved item row."""
    return catalog.with_mapping_status(resolve_product_id(spark, data_dir))


CLASSIFY_MAPPING_STATUS_SQL = f"""
SELECT *, {sql.mapping_status_sql("productId", "ProductCount")} AS productItemMappingStatus
FROM ({RESOLVE_PRODUCT_ID_SQL})"""


def filter_multi_mapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose item maps to multiple products."""
    return mapping_audits.filter_multi_mapped(resolve_product_id(spark, data_dir))


FILTER_MULTI_MAPPED_SQL = (
    f"SELECT * FROM ({RESOLVE_PRODUCT_ID_SQL}) WHERE ProductCount > 1"
)


def filter_unmapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item rows that have no product ID after the catalog lookup."""
    return mapping_audits.filter_unmapped(resolve_product_id(spark, data_dir))


FILTER_UNMAPPED_SQL = (
    f"SELECT * FROM ({RESOLVE_PRODUCT_ID_SQL}) WHERE productId IS NULL"
)


def finalize_product_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace null product IDs with empty strings and drop the lookup columns for publishing."""
    return catalog.finalize_product_columns(classify_mapping_status(spark, data_dir))


FINALIZE_PRODUCT_COLUMNS_SQL = f"""
SELECT offer_id, itemId, coalesce(productId, '') AS productId, productItemMappingStatus
FROM ({CLASSIFY_MAPPING_STATUS_SQL})"""
