"""Parquet readers and writers."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dealmill.operators.conform import conform
from dealmill.sources.storage import (
    Location,
    append_to_folder,
    replace_folder,
    write_folder,
)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder using its stored schema."""
    return spark.read.parquet(str(path))


def get_dated_path(root: str, run_date: date) -> str:
    """Return the output path for a run date: ``root/yyyy-MM-dd``."""
    if not root:
        raise ValueError("an output root is required")
    return f"{str(root).rstrip('/')}/{run_date:%Y-%m-%d}"


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, replacing the folder's contents, and read it back."""
    spark = df.sparkSession
    write_folder(spark, path, df.write.parquet)
    return spark.read.schema(df.schema).parquet(str(path))


def write_parquet_with_schema(
    df: DataFrame, path: str, schema: StructType
) -> DataFrame:
    """Conform ``df`` to ``schema`` and call ``write_parquet``. Fail before writing if a declared column is missing."""
    return write_parquet(conform(df, schema, f"the output for {path}"), path)


def write_dated_parquet(
    df: DataFrame,
    root: str,
    run_date: date,
    replace: bool = False,
    files: int | None = None,
    partition_by: Sequence[str] = (),
) -> str:
    """Append ``df`` to the run date's folder, or overwrite the folder if ``replace`` is set, and return its path.

    Each task writes its own file; set ``files`` to repartition before writing. Other dates are unaffected.
    """
    dated_path = Location(df.sparkSession, get_dated_path(root, run_date))
    writer = (
        (df.repartition(files) if files else df)
        .write.partitionBy(*partition_by)
        .mode("append")
    )
    publish = replace_folder if replace else append_to_folder
    publish(
        dated_path.parent,
        dated_path.name,
        lambda staging_path: writer.parquet(str(staging_path)),
    )
    return str(dated_path)
