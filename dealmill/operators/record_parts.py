"""Split savings records into numbered parts to support offers of any size.

With part size L, part k holds entries (k - 1) L + 1 to k L of each of a record's expanded lists. The full record
is never built: a distributed sort assigns each distinct entry the index range that its copies occupy, and each
part is assembled from the ranges that overlap it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    first,
    flatten,
    greatest,
    isnotnull,
    least,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from dealmill.operators.nesting import LIST_COUNT_COLUMNS, repeat_factor
from dealmill.operators.offer_children import OfferChildren, union_tables
from dealmill.operators.offers import joined_row_count, normalize_offer_rows
from dealmill.operators.ordering import with_running_totals, with_range_slices
from dealmill.operators.skew import get_shuffle_partitions
from dealmill.schemas import SAVINGS, SAVINGS_HEADER, SAVINGS_PART

PART_SIZE = 1000
# Approximate number of entries per list in a block, the unit of work distributed across tasks.
ENTRIES_PER_BLOCK = 32_000
OFFERS_NAMED = 20


def _compute_entry_ranges(
    offers_with_counts: DataFrame, entries: DataFrame, children: OfferChildren
) -> DataFrame:
    """Compute the 0-based index range [``first``, ``end``) occupied by the copies of each distinct entry."""
    entry_counts = entries.groupBy("offer_id", *LIST_COUNT_COLUMNS).count()
    entry_counts = entry_counts.withColumn(
        "list", coalesce(*(when(isnotnull(name), name) for name in LIST_COUNT_COLUMNS))
    )
    repeats = coalesce(
        *(when(col("list") == name, repeat_factor(name)) for name in LIST_COUNT_COLUMNS)
    )
    with_sizes = children.join(
        entry_counts,
        offers_with_counts.select("offer_id", *LIST_COUNT_COLUMNS.values()),
    )
    group_cols = ["offer_id", "list"]
    order_cols = list(LIST_COUNT_COLUMNS)
    weighted = with_sizes.select(
        *group_cols, *order_cols, (col("count") * repeats).alias("copies")
    )
    sliced = with_range_slices(weighted, [*group_cols, *order_cols], "slice")
    with_offsets = with_running_totals(
        sliced, group_cols, order_cols, {"end": col("copies")}, col("slice")
    )
    return with_offsets.select(
        "offer_id",
        *LIST_COUNT_COLUMNS,
        (col("end") - col("copies")).alias("first"),
        "end",
    )


def _split_ranges(ranges: DataFrame, size: int, index_col: str) -> DataFrame:
    """Split ranges at multiples of ``size``, storing each segment's 0-based chunk index in ``index_col``."""
    segments = ranges.withColumn(
        index_col, expr(f"explode(sequence(first div {size}, (end - 1) div {size}))")
    )
    lower_bound = col(index_col) * size
    upper_bound = (col(index_col) + 1) * size
    return segments.withColumns(
        {"first": greatest("first", lower_bound), "end": least("end", upper_bound)}
    )


def split_records(
    offers_with_counts: DataFrame,
    entries: DataFrame,
    children: OfferChildren,
    size: int = PART_SIZE,
) -> DataFrame:
    """Build each offer's record parts, with up to ``size`` entries per list, from ``build_list_entries`` output."""
    if size < 1:
        raise ValueError(f"a part must hold at least one entry, not {size}")
    list_length = joined_row_count(*LIST_COUNT_COLUMNS.values())
    header = struct(
        *SAVINGS_HEADER.names, ceil(list_length / size).cast("int").alias("partCount")
    ).alias("header")
    headers = normalize_offer_rows(offers_with_counts).select(
        "offer_id", header, lit(0).alias("first"), list_length.alias("end")
    )
    blocks = _split_ranges(
        union_tables(
            headers, _compute_entry_ranges(offers_with_counts, entries, children)
        ),
        size * -(-ENTRIES_PER_BLOCK // size),
        "block",
    )
    segments = _split_ranges(
        blocks.repartition(get_shuffle_partitions(blocks), "offer_id", "block"),
        size,
        "part",
    )

    def assemble_list(name: str) -> Column:
        segment = struct(
            "first",
            col(name).alias("entry"),
            (col("end") - col("first")).cast("int").alias("n"),
        )
        sorted_segments = sort_array(collect_list(when(isnotnull(name), segment)))
        return flatten(
            transform(
                sorted_segments,
                lambda segment: array_repeat(segment["entry"], segment["n"]),
            )
        ).alias(name)

    parts = segments.groupBy("offer_id", "block", "part").agg(
        first("header", ignorenulls=True).alias("header"),
        *map(assemble_list, LIST_COUNT_COLUMNS),
    )
    part_number = (col("part") + 1).cast("int").alias("partNumber")
    return parts.select("header.*", *LIST_COUNT_COLUMNS, part_number).select(
        *SAVINGS_PART.names
    )


def require_all_parts(parts: DataFrame) -> None:
    """Raise a ValueError listing offers with missing or duplicate parts. Does not read the list columns."""
    expected_count = F.max("partCount")
    counts_match = (
        (count("*") == expected_count)
        & (count_distinct("partNumber") == expected_count)
        & (F.min("partCount") == expected_count)
    )
    in_range = bool_and(col("partNumber").between(1, col("partCount")))
    offers = parts.groupBy("savingsId").agg(
        coalesce(counts_match & in_range, lit(False)).alias("is_whole")
    )
    if (
        invalid_offers := offers.where(~col("is_whole"))
        .orderBy("savingsId")
        .take(OFFERS_NAMED)
    ):
        raise ValueError(
            f"parts are missing or doubled for offers {', '.join(str(row.savingsId) for row in invalid_offers)}"
        )


def join_parts(parts: DataFrame) -> DataFrame:
    """Reassemble savings records from their parts. Callers must first exclude offers too large for a single row."""
    require_all_parts(parts)
    sorted_parts = sort_array(
        collect_list(struct("partNumber", *LIST_COUNT_COLUMNS))
    ).alias("parts")
    records = parts.groupBy("savingsId").agg(
        first(struct(*SAVINGS_HEADER.names)).alias("header"), sorted_parts
    )
    flattened_lists = (
        flatten(f"parts.{name}").alias(name) for name in LIST_COUNT_COLUMNS
    )
    return records.select("header.*", *flattened_lists).select(*SAVINGS.names)
