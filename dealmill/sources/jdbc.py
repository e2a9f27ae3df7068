"""Parallel reads of query results over JDBC."""

import re
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

# Maximum number of buckets in the histogram used to compute partition boundaries.
HISTOGRAM_BUCKETS = 1024

# Without a fetch size, some databases return the entire result set at once. Offer timestamps have no time zone.
DEFAULT_OPTIONS = {"fetchsize": "10000", "preferTimestampNTZ": "true"}

# Runs a SQL query and returns its result.
QueryRunner = Callable[[str], DataFrame]


def _read_jdbc(
    spark: SparkSession,
    connection: Mapping[str, str],
    query: str,
    ranges: list[str] | None = None,
) -> DataFrame:
    options = {
        name: str(value) for name, value in {**DEFAULT_OPTIONS, **connection}.items()
    }
    return spark.read.jdbc(
        options.pop("url"),
        f"({query}) result_rows",
        predicates=ranges,
        properties=options,
    )


def _compute_key_histogram(
    run_query: QueryRunner, query: str, column: str
) -> list[tuple[int, int, int]]:
    """Return (min key, max key, row count) for each equal-width bucket, computed in the database."""
    keys_sql = f"(SELECT {column} AS k FROM ({query}) keyed WHERE {column} IS NOT NULL) present"
    low, high = run_query(f"SELECT MIN(k) AS lo, MAX(k) AS hi FROM {keys_sql}").first()
    if low is None:
        return []
    width = (int(high) - int(low)) // HISTOGRAM_BUCKETS + 1
    bucketed_sql = f"(SELECT k, FLOOR(k / {width}) AS b FROM {keys_sql}) bucketed"
    buckets = run_query(
        f"SELECT MIN(k) AS lo, MAX(k) AS hi, COUNT(*) AS n FROM {bucketed_sql} GROUP BY b"
    )
    return sorted((int(lo), int(hi), int(n)) for lo, hi, n in buckets.collect())


def compute_split_points(
    histogram: Sequence[tuple[int, int, int]], readers: int
) -> list[int]:
    """Compute boundaries for roughly equal-sized partitions, assuming uniformly distributed keys in each bucket."""
    total_rows = sum(row_count for _, _, row_count in histogram)
    split_points, cumulative_rows = set(), 0
    for low, high, row_count in histogram:
        for reader in range(1, readers):
            offset_in_bucket = total_rows * reader // readers - cumulative_rows
            if 0 <= offset_in_bucket < row_count:
                split_points.add(low + (high - low + 1) * offset_in_bucket // row_count)
        cumulative_rows += row_count
    return sorted(split_points)


def build_range_predicates(column: str, split_points: Sequence[int]) -> list[str]:
    """Build range predicates such that each row matches exactly one, even if its key is null or out of bounds."""
    inner_ranges = [
        f"{column} >= {low} AND {column} < {high}"
        for low, high in pairwise(split_points)
    ]
    return [
        f"{column} < {split_points[0]} OR {column} IS NULL",
        *inner_ranges,
        f"{column} >= {split_points[-1]}",
    ]


def _build_balanced_predicates(
    run_query: QueryRunner, query: str, column: str, readers: int
) -> list[str]:
    split_points = compute_split_points(
        _compute_key_histogram(run_query, query, column), readers
    )
    return build_range_predicates(column, split_points) if split_points else ["1 = 1"]


def _format_boundary_literal(value: object) -> str:
    """Approximate ``value`` as a SQL literal. Strings keep only their alphanumeric prefix to prevent SQL injection."""
    return (
        f"'{re.match('[0-9A-Za-z]*', value)[0]}'"
        if isinstance(value, str)
        else str(int(value))
    )


def _build_quantile_predicates(
    run_query: QueryRunner, query: str, column: str, row_count: int, num_partitions: int
) -> list[str]:
    """Build predicates that partition a query's ``row_count`` rows at the quantiles of a column.

    They share one CASE expression, so each row matches exactly one regardless of collation or null ordering.
    """
    ordered_sql = f"SELECT {column} AS v FROM ({query}) spread WHERE {column} IS NOT NULL ORDER BY 1"
    offsets = (row_count * i // num_partitions for i in range(1, num_partitions))
    boundary_rows = (
        run_query(f"{ordered_sql} OFFSET {offset} ROWS FETCH FIRST 1 ROW ONLY").first()
        for offset in offsets
    )
    split_points = dict.fromkeys(
        _format_boundary_literal(row[0]) for row in boundary_rows if row
    )
    cases = " ".join(
        f"WHEN {column} < {split_point} THEN {i}"
        for i, split_point in enumerate(split_points, 1)
    )
    return (
        [f"CASE {cases} ELSE 0 END = {i}" for i in range(len(split_points) + 1)]
        if split_points
        else ["1 = 1"]
    )


def _build_skew_aware_predicates(
    run_query: QueryRunner, query: str, column: str, spread_column: str, readers: int
) -> list[str]:
    """Build predicates that split each hot key across multiple partitions.

    A key is hot if its row count exceeds the target per reader, so there are fewer than ``readers`` hot keys.
    The remaining keys are range-partitioned as usual.
    """
    total_rows = int(
        run_query(f"SELECT COUNT(*) AS n FROM ({query}) counted").first()[0]
    )
    rows_per_reader = max(1, -(-total_rows // readers))
    keys_sql = f"(SELECT {column} AS k FROM ({query}) keyed) present"
    hot_keys = run_query(
        f"SELECT k, COUNT(*) AS n FROM {keys_sql} GROUP BY k HAVING COUNT(*) > {rows_per_reader}"
    ).collect()
    hot_counts = {
        f"{column} IS NULL" if key is None else f"{column} = {key}": int(row_count)
        for key, row_count in hot_keys
    }
    non_hot_filter = (
        f"CASE WHEN {' OR '.join(hot_counts)} THEN 1 ELSE 0 END = 0"
        if hot_counts
        else "1 = 1"
    )

    def filter_query(condition: str) -> str:
        return f"SELECT * FROM ({query}) whole WHERE {condition}"

    predicates = {
        non_hot_filter: _build_balanced_predicates(
            run_query,
            filter_query(non_hot_filter),
            column,
            -(-(total_rows - sum(hot_counts.values())) // rows_per_reader),
        )
    }
    for key_filter, row_count in hot_counts.items():
        predicates[key_filter] = _build_quantile_predicates(
            run_query,
            filter_query(key_filter),
            spread_column,
            row_count,
            -(-row_count // rows_per_reader),
        )
    return [
        f"{group_filter} AND ({predicate})"
        for group_filter in predicates
        for predicate in predicates[group_filter]
    ]


def scan_jdbc_query(
    spark: SparkSession,
    connection: Mapping[str, str],
    query: str,
    split_column: str | None = None,
    readers: int = 8,
    spread_column: str | None = None,
) -> DataFrame:
    """Push ``query`` down to the database and return its result.

    ``connection`` holds Spark's JDBC options and must include ``url``. Given an integer ``split_column``, named
    exactly as in the database, up to ``readers`` connections each read one key range. Boundaries come from a
    histogram, because equal-width ranges would assign nearly all rows to one reader when IDs are clustered.

    If the data may have hot keys, such as one offer with most of the grants, also pass an integer or string
    column or expression, such as the member ID, as ``spread_column``. Hot keys are then subpartitioned by it,
    using at most one extra connection per hot key.

    The readers do not share a transaction, so use a replica or snapshot that does not change during the read.
    """
    if not connection.get("url"):
        raise ValueError("the database connection needs a url")
    if readers < 1:
        raise ValueError(f"at least one reader is needed, not {readers}")
    run_query = partial(_read_jdbc, spark, connection)
    if not split_column or readers == 1:
        return run_query(query)
    if spread_column:
        return run_query(
            query,
            _build_skew_aware_predicates(
                run_query, query, split_column, spread_column, readers
            ),
        )
    return run_query(
        query, _build_balanced_predicates(run_query, query, split_column, readers)
    )
