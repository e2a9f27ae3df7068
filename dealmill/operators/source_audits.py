"""Data quality checks to run on the source tables before publishing the feeds."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    lit,
    size,
    trim,
    upper,
    when,
)

from dealmill.functions.offers import (
    PERSONALIZED_FEED,
    feed_of,
    is_valid_type,
    is_valid_value,
)
from dealmill.functions.savings import clearance_savings_id
from dealmill.functions.times import timestamp_ntz_literal
from dealmill.operators.offers import filter_item_present, with_row_count
from dealmill.operators.prices import BASE_PRICE, MARKDOWN, is_action_type
from dealmill.operators.skew import skew_aware_join


class ForeignKey(NamedTuple):
    column: str
    parent: str
    parent_column: str


KEY_COLUMNS = {
    "offers": ["offer_id"],
    "member_offers": ["offer_id", "membership_id"],
    "offer_items": ["offer_id", "item_number"],
    "club_overrides": ["offer_id", "club_number"],
    "retail_actions": ["itemnbr", "clubnbr"],
    "item_products": ["prod_id", "item_nbr"],
    "products": ["prod_id"],
    "recommendations": ["membership_nbr"],
}
FOREIGN_KEYS = {
    "member_offers": ForeignKey("offer_id", "offers", "offer_id"),
    "offer_items": ForeignKey("offer_id", "offers", "offer_id"),
    "club_overrides": ForeignKey("offer_id", "offers", "offer_id"),
    "retail_actions": ForeignKey("itemnbr", "item_products", "item_nbr"),
    "item_products": ForeignKey("prod_id", "products", "prod_id"),
}


def _any_null(columns: Sequence[str]) -> Column:
    return reduce(
        lambda left, right: left | right, (col(name).isNull() for name in columns)
    )


def _first_matching_rule(rules: Mapping[str, Column]) -> Column:
    return coalesce(*(when(condition, name) for name, condition in rules.items()))


def _fails_check(check: Column) -> Column:
    return ~coalesce(check, lit(False))


def _check_table_integrity(
    table_name: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    df = tables[table_name]
    row_count = col("count")
    metrics = {
        "total_rows": row_count,
        "repeated_rows": row_count - 1,
        "null_key_rows": when(_any_null(KEY_COLUMNS[table_name]), row_count),
    }
    counts_df = df.groupBy(*df.columns).count().withColumns(metrics)
    orphan_count = lit(0)
    if foreign_key := FOREIGN_KEYS.get(table_name):
        parent_keys = (
            tables[foreign_key.parent]
            .select(col(foreign_key.parent_column).alias("parent"))
            .distinct()
        )
        counts_by_key = counts_df.groupBy(foreign_key.column).agg(
            *(F.sum(metric).alias(metric) for metric in metrics)
        )
        counts_df = counts_by_key.join(
            parent_keys, col(foreign_key.column) == col("parent"), "left"
        )
        orphan_count = when(
            col(foreign_key.column).isNotNull() & col("parent").isNull(),
            col("total_rows"),
        )
    totals = (
        coalesce(F.sum(metric), lit(0)).alias(metric)
        for metric in (*metrics, "dangling_rows")
    )
    return counts_df.withColumn("dangling_rows", orphan_count).agg(
        lit(table_name).alias("table_name"), *totals
    )


def build_integrity_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count total, duplicate, null-key and orphaned rows for each table in ``KEY_COLUMNS``."""
    return reduce(
        DataFrame.unionByName,
        (_check_table_integrity(name, tables) for name in KEY_COLUMNS),
    )


def with_price_rejection_reason(actions: DataFrame) -> DataFrame:
    """Add the first ``reason`` an action would produce an incorrect or missing saving, or null if it is valid."""
    retail_type = col("retailtype")
    valid_types = (BASE_PRICE, MARKDOWN)
    rules = {
        "null_key": _any_null(KEY_COLUMNS["retail_actions"]),
        "bad_type": retail_type.isNull()
        | (
            ~retail_type.isin(*valid_types)
            & upper(trim(retail_type)).isin(*valid_types)
        ),
        "bad_amount": _fails_check(col("retailamount") > 0),
        "null_date": is_action_type(MARKDOWN)
        & _any_null(["effectivedate", "expirationdate"]),
        "inverted_dates": col("expirationdate") < col("effectivedate"),
    }
    return actions.withColumn("reason", _first_matching_rule(rules))


def classify_offer_eligibility(
    offers: DataFrame, member_offers: DataFrame, items: DataFrame, run_time: datetime
) -> DataFrame:
    """Return each offer's feed and first matching exclusion rule, or ``published`` if none matches."""
    feed = feed_of(col("offer_source"))
    rules = {
        "other_source": feed.isNull(),
        "no_dates": _any_null(["start_datetime", "end_datetime"]),
        "not_started": col("start_datetime") > timestamp_ntz_literal(run_time),
        "ended": col("end_datetime") < timestamp_ntz_literal(run_time),
        "bad_value": _fails_check(is_valid_value(col("discount_value"))),
        "bad_type": _fails_check(is_valid_type(col("discount_type"))),
        "no_items": col("item_rows") == 0,
        "no_members": (feed == PERSONALIZED_FEED) & (col("member_rows") == 0),
        "published": lit(True),
    }
    offers_with_counts = with_row_count(
        with_row_count(offers, member_offers, "member_rows"),
        filter_item_present(items),
        "item_rows",
    )
    return offers_with_counts.select(
        "offer_id", feed.alias("feed"), _first_matching_rule(rules).alias("verdict")
    )


def find_invalid_overrides(overrides: DataFrame, offers: DataFrame) -> DataFrame:
    """Return the distinct store overrides that conflict with their offer or each other, with all their ``problems``.

    Both lookups grow with the source tables, so they use sort-merge joins instead of broadcasts. Store lists in
    particular are much larger in memory than on disk, so offers with a small size estimate can exhaust memory.
    """
    deduplicated_df = overrides.distinct()
    variant_counts = deduplicated_df.groupBy("offer_id", "club_number").agg(
        count("*").alias("variants")
    )
    overrides_with_counts = skew_aware_join(
        deduplicated_df,
        variant_counts.hint("merge"),
        ["offer_id", "club_number"],
        "left",
        hot_in=overrides,
    )
    parent_offers = offers.select(
        "offer_id",
        "club_list",
        col("start_datetime").alias("offer_start"),
        col("end_datetime").alias("offer_end"),
        lit(True).alias("known"),
    )
    store = col("club_number")
    start = col("start_datetime")
    end = col("end_datetime")
    rules = {
        "unknown_offer": col("known").isNull(),
        "null_field": _any_null(["club_number", "start_datetime", "end_datetime"]),
        "store_not_listed": col("known")
        & store.isNotNull()
        & _fails_check(array_contains("club_list", store)),
        "inverted": end < start,
        "outside_offer": (start < col("offer_start")) | (end > col("offer_end")),
        "conflicting": col("variants") > 1,
    }
    violations = array_compact(
        array(*(when(condition, name) for name, condition in rules.items()))
    )
    return (
        skew_aware_join(
            overrides_with_counts,
            parent_offers.hint("merge"),
            "offer_id",
            "left",
            hot_in=overrides,
        )
        .select(*overrides.columns, violations.alias("problems"))
        .where(size("problems") > 0)
    )


def find_savings_id_collisions(actions: DataFrame) -> DataFrame:
    """Return the store-item pairs whose clearance ids collide when built without a separator.

    Window partitions stay small because an id has fewer possible store-item splits than it has digits.
    """
    store_item_pairs = actions.select("clubnbr", "itemnbr").dropna().distinct()
    return (
        store_item_pairs.withColumn(
            "savingsId", clearance_savings_id(col("clubnbr"), col("itemnbr"))
        )
        .withColumn("sharers", count("*").over(Window.partitionBy("savingsId")))
        .where(col("sharers") > 1)
    )
