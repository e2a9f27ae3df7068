"""Recommendation jobs that write the member table with cids and the storefront payload documents."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from dealmill.operators.conform import require_schema
from dealmill.operators.recommendations import (
    assign_cid,
    build_payload_documents,
    serialize_payloads,
)
from dealmill.operators.skew import repartition_if_small
from dealmill.schemas import MEMBER_CID_TABLE, PAYLOAD, RECOMMENDATIONS
from dealmill.sources.json_files import (
    ParsedDocuments,
    read_json_documents,
    write_json_documents,
    write_single_json_file,
    write_json_files,
)
from dealmill.sources.parquet import scan_parquet, write_parquet_with_schema

log = logging.getLogger(__name__)


def _read_member_table(spark: SparkSession, path: str) -> DataFrame:
    return require_schema(scan_parquet(spark, path), RECOMMENDATIONS, str(path))


def write_member_cids(
    spark: SparkSession, input_path: str, output_path: str, seed: int
) -> DataFrame:
    """Write the member table with a random four-digit cid on every row and return the written table."""
    return write_parquet_with_schema(
        assign_cid(_read_member_table(spark, input_path), seed),
        output_path,
        MEMBER_CID_TABLE,
    )


def write_payloads(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    seed: int,
    features: Mapping[str, object] | None = None,
) -> DataFrame:
    """Write one document per row as JSON Lines and return the documents with their membership numbers."""
    recommendations = _read_member_table(spark, input_path)
    write_json_documents(
        serialize_payloads(
            repartition_if_small(recommendations), seed, features=features
        ),
        output_path,
    )
    return build_payload_documents(recommendations, seed, features=features)


def write_payload_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    seed: int,
    inner_cid: bool = False,
) -> None:
    """Write all documents to a directory as indented, comma-separated JSON, one file per task."""
    recommendations = repartition_if_small(_read_member_table(spark, input_path))
    write_json_files(
        serialize_payloads(recommendations, seed, inner_cid, indented=True), output_path
    )


def write_payload_file(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    seed: int,
    inner_cid: bool = False,
    as_array: bool = False,
) -> None:
    """Write all documents to a single file as indented, comma-separated JSON."""
    recommendations = repartition_if_small(_read_member_table(spark, input_path))
    write_single_json_file(
        serialize_payloads(recommendations, seed, inner_cid, indented=True),
        output_path,
        as_array,
    )


def read_payload_files(spark: SparkSession, path: str) -> ParsedDocuments:
    """Parse payload files into documents and log how many do not match the payload schema."""
    parsed = read_json_documents(spark, path, PAYLOAD)
    unparsed_count = parsed.unparsed.count()
    log.log(
        logging.WARNING if unparsed_count else logging.INFO,
        "%d documents in %s do not parse",
        unparsed_count,
        path,
    )
    return parsed
