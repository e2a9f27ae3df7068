"""Validate incoming data, passing valid rows downstream and quarantining the rest with a rejection reason."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dealmill.operators.extract import parse_extract
from dealmill.operators.skew import repartition_if_small
from dealmill.operators.source_audits import with_price_rejection_reason
from dealmill.sources.parquet import write_parquet
from dealmill.sources.workspace import materialize


class Screened(NamedTuple):
    """Accepted and rejected rows, read back from storage. Every input row is in exactly one of the two."""

    accepted: DataFrame
    rejected: DataFrame


def validate_price_actions(
    actions: DataFrame, clean_path: str, quarantine_path: str
) -> Screened:
    """Write valid price actions and quarantine those that would cause incorrect or missing clearance savings."""
    validated = with_price_rejection_reason(actions)
    is_valid = col("reason").isNull()
    return Screened(
        write_parquet(validated.where(is_valid).drop("reason"), clean_path),
        write_parquet(validated.where(~is_valid), quarantine_path),
    )


def load_offer_extract(
    lines: DataFrame, table_path: str, quarantine_path: str
) -> Screened:
    """Load the offer text extract into a typed table and quarantine unparseable lines verbatim."""
    parsed = materialize(parse_extract(repartition_if_small(lines)), "parsed-extract")
    is_valid = col("reject_reason").isNull()
    return Screened(
        write_parquet(
            parsed.where(is_valid).drop("raw_line", "reject_reason"), table_path
        ),
        write_parquet(
            parsed.where(~is_valid).select("line_id", "raw_line", "reject_reason"),
            quarantine_path,
        ),
    )
