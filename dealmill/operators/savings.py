"""Transformations on final savings records: feed unions, summaries, daily diffs and the product index."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    size,
    some,
    stack,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from dealmill.functions.offers import BROADREACH_FEED, CLEARANCE_FEED, PERSONALIZED_FEED
from dealmill.functions.savings import (
    STATUS_NO_PRODUCT,
    STATUS_MULTIPLE_PRODUCTS,
    count_entries_with_status,
)
from dealmill.operators.conform import conform
from dealmill.schemas import SAVINGS

SAVINGS_KEY = ["savingsType", "savingsId"]
# The terms of a saving. A consumer must refresh it when any of them changes.
SAVINGS_TERMS = ["startDate", "endDate", "basePrice", "discountValue"]


def union_daily_savings(
    *feed_dfs: DataFrame, schema: StructType = SAVINGS
) -> DataFrame:
    """Conform the feeds to ``schema`` and union them without deduplicating."""
    return reduce(
        DataFrame.unionByName,
        (conform(df, schema, "a savings feed") for df in feed_dfs),
    )


def mapping_metrics(condition: Column | None = None) -> list[Column]:
    """Return aggregates that count records, item entries, and entries mapped to multiple products or none.

    If ``condition`` is given, only matching records are counted.
    """
    items = col("items")
    predicate = lit(True) if condition is None else condition
    record_metrics = {
        "item_entries": size(items.getField("productItemMappingStatus")),
        "multi_product": count_entries_with_status(items, STATUS_MULTIPLE_PRODUCTS),
        "no_product": count_entries_with_status(items, STATUS_NO_PRODUCT),
    }
    totals = (
        coalesce(F.sum(when(predicate, value)), lit(0)).alias(name)
        for name, value in record_metrics.items()
    )
    return [count_if(predicate).alias("records"), *totals]


def build_batch_report(records: DataFrame) -> DataFrame:
    """Compute ``mapping_metrics`` for each batch of partitioned records."""
    return records.groupBy("batch").agg(*mapping_metrics())


def compute_record_sizes(records: DataFrame) -> DataFrame:
    """Return each record's key, terms and array sizes."""
    return records.select(
        "savingsId",
        "savingsType",
        *SAVINGS_TERMS,
        size("members").alias("member_entries"),
        size("items.itemId").alias("item_entries"),
        size("clubOverrides.clubNumber").alias("override_entries"),
    )


def compute_control_totals(records: DataFrame, *group_by: str) -> DataFrame:
    """Compute control totals for reconciling two runs, grouped by ``group_by`` and ``savingsType``."""
    return records.groupBy(*group_by, "savingsType").agg(
        count("*").alias("records"),
        count_distinct("savingsId").alias("savings_ids"),
        F.sum(size("items.itemId")).alias("item_entries"),
        F.sum("discountValue").alias("discount_total"),
    )


def diff_savings(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the savings that were added, removed or changed between two daily snapshots.

    A clearance id can have several records, so each saving's terms are compared as a multiset. Rows are
    weighted by the ``copies`` column if it is present, and count once otherwise.
    """
    columns = [*SAVINGS_KEY, *SAVINGS_TERMS]

    def select_with_count(count_col: str, df: DataFrame) -> DataFrame:
        row_count = col("copies") if "copies" in df.columns else lit(1)
        return df.select(*columns, row_count.alias(count_col))

    combined_df = select_with_count("old", before_df).unionByName(
        select_with_count("new", after_df), allowMissingColumns=True
    )
    term_counts = combined_df.groupBy(*columns).agg(
        *(coalesce(F.sum(side), lit(0)).alias(side) for side in ("old", "new"))
    )
    old, new = col("old"), col("new")
    change_kind = (
        when(F.sum(old) == 0, "added")
        .when(F.sum(new) == 0, "removed")
        .when(some(old != new), "changed")
    )
    return (
        term_counts.groupBy(*SAVINGS_KEY)
        .agg(
            change_kind.alias("change_kind"),
            F.sum(old).alias("records_before"),
            F.sum(new).alias("records_after"),
            F.max(when(old > 0, col("discountValue"))).alias("best_before"),
            F.max(when(new > 0, col("discountValue"))).alias("best_after"),
        )
        .where(col("change_kind").isNotNull())
    )


def build_product_index(item_entries: DataFrame) -> DataFrame:
    """Return each product's distinct item count, savings count per feed and earliest end date.

    ``item_entries`` has one row per item entry, with its record's ``feed``, ``savingsId`` and ``endDate``.
    """
    # Unpivot into product-item and product-saving pairs so one deduplication serves all distinct counts.
    unpivot_expr = stack(
        lit(2), lit("item"), col("itemId").cast("string"), "feed", "savingsId"
    ).alias("kind", "id")
    distinct_pairs = (
        item_entries.where(col("productId") != "")
        .select(
            "productId",
            substring_index("endDate", " ", 1).cast("date").alias("end"),
            unpivot_expr,
        )
        .groupBy("productId", "kind", "id")
        .agg(F.min("end").alias("end"))
    )
    kind_by_metric = {
        "item_count": "item",
        "clearance_ids": CLEARANCE_FEED,
        "broadreach_offers": BROADREACH_FEED,
        "personalized_offers": PERSONALIZED_FEED,
    }
    return distinct_pairs.groupBy("productId").agg(
        *(
            count_if(col("kind") == kind).alias(name)
            for name, kind in kind_by_metric.items()
        ),
        F.min("end").alias("next_end"),
    )
