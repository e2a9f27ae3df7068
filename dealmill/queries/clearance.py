"""Queries for the clearance feed and its exports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dealmill.operators.mapping_audits import reconcile_clearance_variants
from dealmill.operators.prices import compute_markdown_totals
from dealmill.plans.exports import export_clearance_by_product, export_typed_clearance
from dealmill.plans.feeds import publish_clearance
from dealmill.queries import sql
from dealmill.queries.defaults import RUN_DATE, STORE
from dealmill.sources.tables import Sources, Tables
from dealmill.sources.workspace import create_work_folder


def clearance_savings(
    spark: SparkSession, data: Tables, store: int = STORE, run_date: date = RUN_DATE
) -> DataFrame:
    """Return a store's active markdowns as nested savings records with catalog product IDs."""
    sources = Sources.of(spark, data)
    return publish_clearance(
        sources, create_work_folder(spark, "savings"), [store], run_date
    ).savings


CLEARANCE_SAVINGS_SQL = f"SELECT * FROM {sql.clearance_records_sql()}"


def clearance_savings_all_stores(
    spark: SparkSession, data: Tables, run_date: date = RUN_DATE
) -> DataFrame:
    """Return clearance records for all stores, with IDs that cannot collide across stores."""
    return publish_clearance(
        Sources.of(spark, data), create_work_folder(spark, "savings"), None, run_date
    ).savings


CLEARANCE_SAVINGS_ALL_STORES_SQL = (
    f"SELECT * FROM {sql.clearance_records_sql(store=None)}"
)


def clearance_all_products(
    spark: SparkSession, data: Tables, store: int = STORE, run_date: date = RUN_DATE
) -> DataFrame:
    """Return a store's clearance savings, each expanded to one record per active product of its item."""
    sources = Sources.of(spark, data)
    return export_clearance_by_product(
        sources, create_work_folder(spark, "export"), [store], run_date
    ).records


CLEARANCE_ALL_PRODUCTS_SQL = f"""
SELECT * REPLACE (basePrice::DECIMAL(31, 2)::VARCHAR AS basePrice,
                  discountValue::DECIMAL(31, 2)::VARCHAR AS discountValue)
FROM (SELECT {sql.clearance_header_sql()}, []::VARCHAR[] AS members,
             [{sql.item_entry_sql("itemnbr", "prod_id")}] AS items, {sql.PLACEHOLDER_OVERRIDES} AS clubOverrides,
             itemnbr AS itemId, prod_id AS productId, product_count AS ProductCount,
             {sql.mapping_status_sql("prod_id")} AS productItemMappingStatus
      FROM {sql.price_pairs_sql(STORE)}
      JOIN {sql.ITEM_PRODUCTS} ON item_nbr = itemnbr
      JOIN {sql.LOOKUP} USING (item_nbr))"""


def clearance_typed_export(
    spark: SparkSession, data: Tables, store: int = STORE, run_date: date = RUN_DATE
) -> DataFrame:
    """Return per-product clearance records cast to the narrower export schema, excluding rows that overflow."""
    sources = Sources.of(spark, data)
    output_dir = create_work_folder(spark, "export")
    return export_typed_clearance(
        sources, f"{output_dir}/typed", f"{output_dir}/rejects", [store], run_date
    ).accepted


CLEARANCE_TYPED_EXPORT_SQL = f"""
SELECT * REPLACE (
    basePrice::DECIMAL(16, 6) AS basePrice, discountValue::DECIMAL(16, 6) AS discountValue,
    items::STRUCT(itemId INT, productId VARCHAR, itemType VARCHAR, productItemMappingStatus VARCHAR)[] AS items,
    itemId::INT AS itemId, ProductCount::INT AS ProductCount)
FROM ({CLEARANCE_ALL_PRODUCTS_SQL})
WHERE itemId BETWEEN -2147483648 AND 2147483647
  AND abs(basePrice::DECIMAL(31, 2)) < 10000000000 AND abs(discountValue::DECIMAL(31, 2)) < 10000000000"""


def clearance_variant_reconciliation(
    spark: SparkSession, data: Tables, store: int = STORE, run_date: date = RUN_DATE
) -> DataFrame:
    """Report mismatches between the single-product and all-products clearance feeds, with their causes."""
    sources = Sources.of(spark, data)
    return reconcile_clearance_variants(
        compute_markdown_totals(sources.retail_actions, run_date, [store]),
        *sources.catalog,
    )


CLEARANCE_VARIANT_RECONCILIATION_SQL = f"""
SELECT items[1].itemId AS itemId, items[1].productId AS productId,
       count(*) FILTER (one) AS one_product_records, count(*) FILTER (NOT one) AS all_products_records,
       CASE WHEN bool_and(one) THEN 'unmapped' ELSE 'extra_product' END AS cause
FROM (SELECT items, true AS one FROM ({CLEARANCE_SAVINGS_SQL})
      UNION ALL SELECT items, false FROM ({CLEARANCE_ALL_PRODUCTS_SQL}))
GROUP BY 1, 2 HAVING one_product_records <> all_products_records"""
