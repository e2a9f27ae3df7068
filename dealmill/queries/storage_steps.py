"""Queries that run each reader and writer in isolation. Writer queries read back and return their output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from dealmill.functions.payloads import serialize_json
from dealmill.operators.prices import build_price_pairs
from dealmill.queries import sql
from dealmill.queries.defaults import RUN_DATE
from dealmill.schemas import MONEY, RECOMMENDATIONS, RETAIL_ACTIONS, TEXT, extend
from dealmill.sources import json_files, parquet, warehouse
from dealmill.sources.tables import Sources, get_table_path
from dealmill.sources.workspace import create_work_folder

ACTIVE_MARKDOWNS_QUERY = f"""
SELECT * FROM $retail_actions
WHERE retailtype = 'MD' AND DATE '{RUN_DATE}' BETWEEN effectivedate AND expirationdate"""


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recommendations table using the schema stored in its Parquet file."""
    return parquet.scan_parquet(spark, get_table_path(data_dir, "recommendations"))


SCAN_PARQUET_SQL = "SELECT * FROM recommendations"


def scan_warehouse_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read active markdowns by running a SQL query against a named table."""
    with warehouse.named_tables(
        spark, retail_actions=Sources.in_folder(spark, data_dir).retail_actions
    ) as table_names:
        return warehouse.scan_warehouse_query(
            spark, ACTIVE_MARKDOWNS_QUERY, table_names, RETAIL_ACTIONS
        )


SCAN_WAREHOUSE_QUERY_SQL = ACTIVE_MARKDOWNS_QUERY.replace("$", "")


def sink_parquet_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append price pairs for all stores to the run date's folder and read them back."""
    pairs = build_price_pairs(
        Sources.in_folder(spark, data_dir).retail_actions, RUN_DATE
    )
    return parquet.scan_parquet(
        spark,
        parquet.write_dated_parquet(
            pairs, create_work_folder(spark, "pairs"), RUN_DATE
        ),
    )


SINK_PARQUET_DATED_SQL = f"SELECT * EXCLUDE (discount) FROM {sql.price_pairs_sql()}"


def sink_parquet_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all price actions using the savings dataset's money and date types and read them back."""
    schema = extend(
        RETAIL_ACTIONS, retailamount=MONEY, effectivedate=TEXT, expirationdate=TEXT
    )
    actions = Sources.in_folder(spark, data_dir).retail_actions
    return parquet.write_parquet_with_schema(
        actions, f"{create_work_folder(spark, 'prices')}/actions", schema
    )


SINK_PARQUET_SCHEMA_SQL = """
SELECT * REPLACE (retailamount::DECIMAL(38, 9) AS retailamount, effectivedate::VARCHAR AS effectivedate,
                  expirationdate::VARCHAR AS expirationdate)
FROM retail_actions"""


def sink_stage_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all offer items through JSON Lines, keeping null, empty and whitespace-only strings distinct."""
    items = Sources.in_folder(spark, data_dir).offer_items
    return json_files.write_stage_dump(
        items, f"{create_work_folder(spark, 'dump')}/items"
    )


SINK_STAGE_DUMP_SQL = "SELECT * FROM offer_items"


def sink_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all recommendations as JSON documents and read them back."""
    df = Sources.in_folder(spark, data_dir).recommendations
    output_path = f"{create_work_folder(spark, 'documents')}/lists"
    json_files.write_json_documents(df.select(serialize_json(struct("*"))), output_path)
    return json_files.read_json_lines(spark, output_path, RECOMMENDATIONS)


SINK_JSON_DOCUMENTS_SQL = "SELECT * FROM recommendations"
