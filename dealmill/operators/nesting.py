"""Nest each offer's members, items and store overrides into a single savings record.

In the existing output layout, an offer with M grants, I items and C overrides has M x I x C entries in each
list, as if all three had been joined. That join is never executed: ``collect_children`` collects each child row
once, and ``expand_lists`` replicates the entries after the final shuffle and sort.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    assert_true,
    ceil,
    coalesce,
    col,
    collect_list,
    flatten,
    format_string,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sort_array,
    transform,
    when,
)
from pyspark.sql.types import DataType, StructType

from dealmill.functions.savings import (
    item_entry,
    override_entry,
    placeholder_overrides_array,
)
from dealmill.operators.offer_children import OfferChildren, union_tables
from dealmill.operators.offers import (
    joined_row_count,
    build_offer_item_rows,
    normalize_offer_rows,
)
from dealmill.operators.skew import repartition_for_fanout
from dealmill.schemas import ITEM_ENTRY, OVERRIDE_ENTRY, SAVINGS, TEXT

# Maps each list column to the column of ``OfferChildren.published`` that holds its source row count.
LIST_COUNT_COLUMNS = {
    "members": "member_rows",
    "items": "item_rows",
    "clubOverrides": "override_rows",
}
# A Spark row is backed by a single Java array, which limits its size. Values are aligned to 8-byte words.
MAX_ROW_BYTES = 2**31 - 16
WORD_BYTES = 8


def compute_offer_fanout_sizes(offers: DataFrame) -> DataFrame:
    """Compute the size of each offer's record from its counts alone."""
    return offers.select(
        "offer_id",
        *LIST_COUNT_COLUMNS.values(),
        joined_row_count(*LIST_COUNT_COLUMNS.values()).alias("joined_rows"),
        coalesce(array_size("club_list"), lit(0)).alias("store_entries"),
    )


def repeat_factor(list_name: str) -> Column:
    """Return the number of times each source row appears in the expanded list."""
    return joined_row_count(
        *(
            count_col
            for name, count_col in LIST_COUNT_COLUMNS.items()
            if name != list_name
        )
    )


def build_list_entries(
    offers: DataFrame,
    children: OfferChildren,
    lookup: DataFrame,
    twelve_hour: bool = True,
) -> DataFrame:
    """Return one row per child row of ``offers``, with its entry in the column named after its target list.

    Offers with zero ``override_rows`` get the placeholder. ``twelve_hour`` is passed to ``format_override_times``.
    """
    child_dfs = {
        kind: children.join(df, offers.select("offer_id"), "left_semi")
        for kind, df in children.by_kind.items()
    }
    overrides = normalize_offer_rows(child_dfs["override"], twelve_hour=twelve_hour)
    sources = [
        ("members", child_dfs["member"].dropna(), col("membership_id")),
        (
            "items",
            build_offer_item_rows(child_dfs["item"], lookup),
            item_entry(*map(col, ITEM_ENTRY.names)),
        ),
        ("clubOverrides", overrides, override_entry(*map(col, OVERRIDE_ENTRY.names))),
        (
            "clubOverrides",
            offers.where(col("override_rows") == 0),
            placeholder_overrides_array()[0],
        ),
    ]
    return union_tables(
        *(df.select("offer_id", entry.alias(name)) for name, df, entry in sources)
    )


def _serialized_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate a value's serialized size: one word in its parent array or struct, plus its string data or fields."""
    if isinstance(dtype, StructType):
        return 2 * WORD_BYTES + sum(
            _serialized_bytes(value[field.name], field.dataType) for field in dtype
        )
    return (
        WORD_BYTES + WORD_BYTES * ceil(octet_length(value) / WORD_BYTES)
        if dtype == TEXT
        else lit(WORD_BYTES)
    )


def _enforce_row_size_limit(records: DataFrame, row_bytes: Column) -> DataFrame:
    """Fail the job, reporting the offer ID, if a record's ``row_bytes`` exceeds Spark's row size limit."""
    message = "offer %d cannot fit one row, as it needs at least %.0f bytes; publish it with offer-parts"
    return records.where(
        isnull(
            assert_true(
                row_bytes <= MAX_ROW_BYTES,
                format_string(message, "offer_id", row_bytes),
            )
        )
    )


def collect_children(
    offers: DataFrame, entries: DataFrame, source: DataFrame, will_expand: bool = True
) -> DataFrame:
    """Collect ``build_list_entries`` output into one record per offer, with sorted lists that hold each entry once.

    Records are repartitioned based on the size of ``source``, ready for ``expand_lists``. They are never truncated
    or dropped: a record over the row size limit (after expansion, if ``will_expand``) fails the job.
    """
    aggs, row_bytes = [], lit(0.0)
    for name in LIST_COUNT_COLUMNS:
        entry_bytes = when(
            isnotnull(name),
            _serialized_bytes(col(name), SAVINGS[name].dataType.elementType),
        )
        aggs += [
            sort_array(collect_list(name)).alias(name),
            F.sum(entry_bytes).alias(f"_{name}_bytes"),
        ]
        row_bytes += coalesce(f"_{name}_bytes", lit(0.0)) * (
            repeat_factor(name) if will_expand else 1
        )
    collected = (
        repartition_for_fanout(entries, ["offer_id"], source)
        .groupBy("offer_id")
        .agg(*aggs)
    )
    # Use row counts to fail fast on offers too large even to collect, before their rows are shuffled to one task.
    min_bytes = 2.0 * WORD_BYTES * sum(map(col, LIST_COUNT_COLUMNS.values()))
    headers = repartition_for_fanout(
        normalize_offer_rows(_enforce_row_size_limit(offers, min_bytes)),
        ["offer_id"],
        source,
    )
    return _enforce_row_size_limit(
        collected.join(headers.hint("shuffle_hash"), "offer_id"), row_bytes
    )


def expand_lists(records: DataFrame) -> DataFrame:
    """Repeat each collected list entry once per combination of the other two lists' source rows."""

    def expand_list(name: str) -> Column:
        copies = repeat_factor(name).cast("int")
        repeated = flatten(transform(name, lambda entry: array_repeat(entry, copies)))
        return when(copies == 1, col(name)).otherwise(repeated)

    return records.withColumns({name: expand_list(name) for name in LIST_COUNT_COLUMNS})
