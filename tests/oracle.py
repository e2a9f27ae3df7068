"""Helpers for comparing Spark results with DuckDB reference queries."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from dealmill.schemas import SOURCE_TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB against the source tables in ``data_dir``, each a Parquet file or directory."""
    with duckdb.connect() as conn:
        for name in SOURCE_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            path_glob = path / "*.parquet" if path.is_dir() else path
            conn.sql(f"CREATE VIEW {name} AS SELECT * FROM '{path_glob}'")
        return conn.sql(sql).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.11g}")
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return value


def _to_row_multiset(table: pa.Table) -> Counter:
    columns = []
    for column in table.columns:
        if column.type == pa.list_(pa.int32()):
            # Compare store arrays as strings because they are long and repeat across millions of cells.
            column = (
                duckdb.from_arrow(pa.table({"stores": column}))
                .select("stores::VARCHAR")
                .to_arrow_table()[0]
            )
        columns.append(map(_normalize_value, column.to_pylist()))
    return Counter(zip(*columns, strict=True))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` matches the SQL result in column names, types and rows (with duplicates, in any order)."""
    expected = run_sql(sql, data_dir)
    assert (
        df.schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )
    actual_rows = _to_row_multiset(df.toArrow())
    expected_rows = _to_row_multiset(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not extra and not missing
    ), f"extra: {str(extra[:3])[:1500]}\nmissing: {str(missing[:3])[:1500]}"
