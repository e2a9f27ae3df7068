"""Join and repartitioning helpers for skewed data.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle and the
next step does not rely on the join's partitioning. A side that was grouped by the join key breaks the first
condition, and grouping the result by that key breaks the second. Use ``skew_aware_join`` for such joins.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from dealmill.sources.workspace import materialize

# A key is hot when its row count exceeds the average rows per shuffle partition divided by this value.
PIECES_PER_PARTITION = 4
# Spark reads a file smaller than this in a single task.
SMALL_SCAN_BYTES = 4 << 20
# AQE coalesces the shuffle of a table smaller than this into one partition, even if it is salted.
TINY_TABLE_BYTES = 256 << 10
# A task can sort or group this many narrow rows within a few hundred megabytes of memory.
ROWS_IN_MEMORY = 1_000_000


def _plan_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def estimate_bytes(rows: DataFrame) -> int:
    """Return the planner's size estimate without running a job. Stored tables are estimated from file sizes.

    The planner estimates a join as the product of its input sizes, so the result is capped at the total
    size of all scans. The estimate only guides partitioning and never forces a broadcast.
    """
    plan = rows._jdf.queryExecution().optimizedPlan()
    scans = plan.collectLeaves()
    return min(
        _plan_bytes(plan),
        sum(_plan_bytes(scans.apply(index)) for index in range(scans.size())),
    )


def _get_sql_conf(rows: DataFrame):
    return rows.sparkSession._jsparkSession.sessionState().conf()


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return _get_sql_conf(rows).numShufflePartitions()


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast threshold."""
    return estimate_bytes(rows) <= _get_sql_conf(rows).autoBroadcastJoinThreshold()


def hash_salt(columns: Sequence[Column | str], salt_factor: Column) -> Column:
    """Return an evenly distributed salt from 0 to ``salt_factor - 1``.

    The hash includes the input partition id, so duplicate rows are distributed as well. It does not depend
    on row order, so a retried task assigns every row the same salt.
    """
    return pmod(xxhash64(spark_partition_id(), *columns), salt_factor).cast("int")


def find_hot_keys_by_count(
    counts: DataFrame, keys: Sequence[str], rows: Column
) -> DataFrame:
    """Return the hot keys and their salt factors (``_ways``), given each key's row count in ``rows``.

    Fewer than ``n`` keys can each hold over ``1/n`` of the rows, so the result always has fewer rows than
    ``PIECES_PER_PARTITION`` times the number of shuffle partitions.
    """
    num_buckets = PIECES_PER_PARTITION * get_shuffle_partitions(counts)
    salt_factor = ceil(rows * num_buckets / counts.agg(F.sum(rows)).scalar()).cast(
        "int"
    )
    return counts.select(*keys, salt_factor.alias("_ways")).where(col("_ways") > 1)


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows per key and return the hot keys using ``find_hot_keys_by_count``."""
    return find_hot_keys_by_count(
        rows.groupBy(*keys).agg(count("*").alias("_rows")), keys, col("_rows")
    )


def _needs_salt(rows: DataFrame, lookup: DataFrame, size: int) -> bool:
    conf = _get_sql_conf(rows)
    if rows.isStreaming or (size <= ROWS_IN_MEMORY and fits_broadcast(lookup)):
        return False
    coalesce_enabled = (
        conf.adaptiveExecutionEnabled() and conf.coalesceShufflePartitionsEnabled()
    )
    return not coalesce_enabled or estimate_bytes(rows) >= TINY_TABLE_BYTES


def _with_salt_factor(
    rows: DataFrame, hot: DataFrame, keys: Sequence[str]
) -> DataFrame:
    key_aliases = {key: f"_hot_{key}" for key in keys}
    join_condition = reduce(
        lambda a, b: a & b,
        (col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()),
    )
    joined_df = rows.join(
        broadcast(hot.withColumnsRenamed(key_aliases)), join_condition, "left"
    )
    return joined_df.drop(*key_aliases.values()).fillna({"_ways": 1})


def skew_aware_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot_in: DataFrame | None = None,
    known_hot: Callable[[], DataFrame] | None = None,
    size: int = 0,
) -> DataFrame:
    """Join ``rows``, which may be skewed on any key (including null), to a ``lookup`` with few rows per key.

    A lookup estimated to be small uses a regular join, and Spark broadcasts it if its own size check agrees.
    Above the broadcast threshold, each hot key's rows are salted and its lookup rows are replicated for every
    salt value. Detecting hot keys recomputes the join keys of ``rows``; if that is expensive, pass their
    source table as ``hot_in``, or a function that returns materialized hot keys as ``known_hot``.

    If the row count ``size`` exceeds ``ROWS_IN_MEMORY``, both sides go through ``repartition_by_row_count``
    and a sort-merge join, regardless of the lookup's estimated size.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the lookup's salted copies")
    keys = [on] if isinstance(on, str) else list(on)

    def join(left: DataFrame, right: DataFrame, join_keys: list[str]) -> DataFrame:
        if size > ROWS_IN_MEMORY:
            left = repartition_by_row_count(left, join_keys, size)
            right = repartition_by_row_count(right, join_keys, size).hint("merge")
        return left.join(right, join_keys, how)

    if not _needs_salt(rows, lookup, size):
        return join(rows, lookup, keys)
    # Materialize the hot keys: matches would be lost if the two sides used different salt factors.
    hot_keys_df = (
        known_hot()
        if known_hot
        else materialize(hot_keys(rows if hot_in is None else hot_in, keys), "hot-keys")
    )
    if hot_keys_df.isEmpty():
        return join(rows, lookup, keys)
    salted_rows = _with_salt_factor(rows, hot_keys_df, keys).withColumn(
        "_salt", hash_salt(rows.columns, col("_ways"))
    )
    replicated_lookup = _with_salt_factor(lookup, hot_keys_df, keys).withColumn(
        "_salt", explode(sequence(lit(0), col("_ways") - 1))
    )
    return join(
        salted_rows.drop("_ways"), replicated_lookup.drop("_ways"), [*keys, "_salt"]
    ).drop("_salt")


def materialize_if_large(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a selection from a large table before passing it to ``skew_aware_join``.

    The table is then scanned only once, and the planner sees the actual size of the selection.
    """
    if rows.isStreaming or estimate_bytes(rows) <= SMALL_SCAN_BYTES:
        return rows
    return materialize(rows, label)


def estimate_partition_count(source: DataFrame) -> int:
    """Estimate a partition count: one per core, growing with scan size and capped at the shuffle partition count."""
    target_partitions = max(
        source.sparkSession.sparkContext.defaultParallelism,
        estimate_bytes(source) // SMALL_SCAN_BYTES,
    )
    return min(target_partitions, get_shuffle_partitions(source))


def repartition_for_fanout(
    rows: DataFrame, keys: Sequence[str], source: DataFrame
) -> DataFrame:
    """Repartition compact rows by ``keys`` before a step with high fan-out.

    AQE coalesces partitions by their size before the fan-out, which would leave the expensive work to a
    few tasks. It respects an explicit partition count, derived here from the size of the ``source`` scan.
    """
    return rows.repartition(estimate_partition_count(source), *keys)


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], size: int
) -> DataFrame:
    """Repartition ``size`` rows by ``keys`` for sorting or grouping, targeting ``ROWS_IN_MEMORY`` rows per task.

    The partition count grows with the row count, regardless of the session's shuffle partition setting. Aggregations
    and windows whose keys include ``keys`` need no further shuffle. Input that fits one task is returned unchanged.
    """
    if size <= ROWS_IN_MEMORY:
        return rows
    return rows.repartition(
        max(
            rows.sparkSession.sparkContext.defaultParallelism,
            -(-size // ROWS_IN_MEMORY),
        ),
        *keys,
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work. Large scans are not shuffled."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or estimate_bytes(rows) >= num_cores * SMALL_SCAN_BYTES:
        return rows
    return rows.repartition(num_cores)
