"""Compute running totals, row numbers and top-N rows over groups of any size.

A standard window processes each group in a single task. Here each group is split into contiguous ranges (slices) of
its sort order. Slices are aggregated independently, and only their totals are combined to compute per-slice offsets.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from dealmill.sources.workspace import materialize


def _compute_slice_offsets(
    slice_totals: DataFrame, group_by: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Replace each slice's totals with its offsets (the sums of preceding slices) and the group totals."""
    running_window = Window.partitionBy(*group_by).orderBy("_slice")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = {
        f"_before_{name}": F.sum(name).over(running_window) - col(name)
        for name in sum_cols
    }
    group_totals = {
        f"{name}_total": F.sum(name).over(group_window) for name in sum_cols
    }
    return slice_totals.withColumns(offsets | group_totals).drop(*sum_cols)


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
    slice_by: Column,
) -> DataFrame:
    """Add a per-group running total, including the current row, for each expression in ``totals``.

    For a total named ``x``, a second column ``x_total`` holds the sum over the whole group.

    ``order_by`` must be unique within each group, and group columns must not be null. ``slice_by`` must be a
    coarse, non-null, non-decreasing function of the sort key, such as the date of a timestamp.
    """
    sliced = df.withColumn("_slice", slice_by)
    slice_key = [*group_by, "_slice"]
    slice_totals = sliced.groupBy(*slice_key).agg(
        *(F.sum(value).alias(name) for name, value in totals.items())
    )
    window = (
        Window.partitionBy(*slice_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = (
        (col(f"_before_{name}") + F.sum(value).over(window)).alias(name)
        for name, value in totals.items()
    )
    with_offsets = sliced.join(
        _compute_slice_offsets(slice_totals, group_by, list(totals)), slice_key
    )
    return with_offsets.select(
        *df.columns, *running_totals, *(f"{name}_total" for name in totals)
    )


def with_range_slices(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add balanced range partition IDs as ``output_col``. The bounds are sampled, so the result is materialized."""
    return materialize(
        df.repartitionByRange(*order_by).withColumn(output_col, spark_partition_id()),
        "sliced",
    )


def with_row_numbers(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add consecutive 1-based row numbers per group as ``output_col``, and the group size as ``<output_col>_total``.

    ``order_by`` must be unique within each group. Slices are the partitions of a distributed sort, so they are
    balanced for any key distribution. Partition bounds are sampled, so the sorted rows are materialized to keep
    them stable; the row numbers themselves do not depend on the bounds.
    """
    sorted_df = df.repartitionByRange(*group_by, *order_by).sortWithinPartitions(
        *group_by, *order_by
    )
    position_cols = {
        "_slice": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    sliced = materialize(sorted_df.withColumns(position_cols), "sorted")
    slice_key = [*group_by, "_slice"]
    slice_sizes = sliced.groupBy(*slice_key).agg(
        count("*").alias(output_col), F.min("_place").alias("_first_place")
    )
    row_number = col(f"_before_{output_col}") + col("_place") - col("_first_place") + 1
    with_offsets = sliced.join(
        _compute_slice_offsets(slice_sizes, group_by, [output_col]), slice_key
    )
    return with_offsets.select(
        *df.columns, row_number.alias(output_col), f"{output_col}_total"
    )


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with the row number in ``place``.

    Spark also applies rank limits of up to 1,000 before the shuffle, so a hot group shuffles at most ``n``
    rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= n)
