"""Flatten a published daily feed into tables for consumers that cannot read nested arrays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from dealmill.functions.savings import placeholder_overrides_array
from dealmill.operators.offer_children import union_tables
from dealmill.operators.savings import SAVINGS_KEY
from dealmill.operators.skew import repartition_by_row_count
from dealmill.schemas import ITEM_ENTRY, OVERRIDE_ENTRY, SAVINGS_HEADER
from dealmill.sources.daily_folder import DailyFolder
from dealmill.sources.parquet import get_dated_path, write_parquet
from dealmill.sources.workspace import materialize

# Table name -> (row kind, source array column, select expression for an entry).
ENTRY_TABLES = {
    "stores": ("store", "clubs", "entry AS clubNumber"),
    "members": ("member", "members", "entry AS membership_id"),
    "items": ("item", "items", "entry.*"),
    "overrides": ("override", "clubOverrides", "entry.*"),
}


def _count_entries_per_record(records: DataFrame, array_col: str) -> DataFrame:
    """Explode each array into distinct ``entry`` rows, counting ``copies`` by run-length encoding the sorted array."""
    entries = col("entries")
    starts = col("starts")

    def is_run_start(index: Column) -> Column:
        return (index == 0) | ~get(entries, index).eqNullSafe(get(entries, index - 1))

    def encode_run(start: Column, run_index: Column) -> Column:
        end = coalesce(get(starts, run_index + 1), size(entries))
        return struct(get(entries, start).alias("entry"), (end - start).alias("copies"))

    arrays = records.where(size(array_col) > 0).select(
        *SAVINGS_KEY, sort_array(array_col).alias("entries")
    )
    arrays = arrays.withColumn(
        "starts", F.filter(sequence(lit(0), size(entries) - 1), is_run_start)
    )
    return arrays.select(*SAVINGS_KEY, inline(transform(starts, encode_run)))


def _count_distinct_entries(
    records: DataFrame, array_col: str, entry_expr: str
) -> DataFrame:
    """Count entry occurrences per record, then sum the counts in partitions of bounded size.

    A small file can contain a huge number of entries, so the task that explodes them must not buffer them all.
    """
    entries = _count_entries_per_record(records, array_col)
    if array_col == "clubOverrides":
        entries = entries.where(
            ~col("entry").eqNullSafe(placeholder_overrides_array()[0])
        )
    flattened = materialize(
        entries.selectExpr(*SAVINGS_KEY, entry_expr, "copies"), "entries"
    )
    keys = flattened.drop("copies").columns
    return (
        repartition_by_row_count(flattened, keys, flattened.count())
        .groupBy(*keys)
        .agg(F.sum("copies").alias("copies"))
    )


def flatten_day(folder: DailyFolder, output_root: str) -> dict[str, DataFrame]:
    """Write ``headers`` and the ``ENTRY_TABLES`` to the dated path under ``output_root`` and return the written tables.

    Entries are deduplicated per savings type and id, with the occurrence count in ``copies``. The placeholder for
    offers without overrides is dropped. Each table scans only the columns it needs.
    """
    records = folder.read()
    output_path = get_dated_path(output_root, folder.run_date)
    tables = {"headers": records.select(*SAVINGS_HEADER.names).distinct()}
    tables |= {
        table: _count_distinct_entries(records, column, expr)
        for table, (_, column, expr) in ENTRY_TABLES.items()
    }
    return {
        table: write_parquet(df, f"{output_path}/{table}")
        for table, df in tables.items()
    }


def union_entry_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Union the entry tables from ``flatten_day``, tagging each row with its ``kind``."""
    entries = union_tables(
        *(
            tables[table].withColumn("kind", lit(kind))
            for table, (kind, _, _) in ENTRY_TABLES.items()
        )
    )
    return entries.select(
        *SAVINGS_KEY,
        "kind",
        "membership_id",
        *ITEM_ENTRY.names,
        *OVERRIDE_ENTRY.names,
        "copies",
    )
