"""Operators for pairing base prices with active markdowns.

A pair is a base price and a strictly lower markdown for the same item and store. Date filters apply only to
the markdown, and duplicate rows produce duplicate pairs.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from dealmill.operators.skew import skew_aware_join, materialize_if_large

BASE_PRICE = "BP"
MARKDOWN = "MD"
PRICE_KEY = ["itemnbr", "clubnbr"]


def is_action_type(action_type: str) -> Column:
    """Check whether an action's type code exactly matches ``action_type``."""
    return col("retailtype") == action_type


def amount_for_type(action_type: str) -> Column:
    """Return the action's amount if its type matches ``action_type``, otherwise null."""
    return when(is_action_type(action_type), col("retailamount"))


def filter_priced_actions(actions: DataFrame) -> DataFrame:
    """Keep base prices and markdowns with a non-null item, store and amount."""
    has_required_fields = (
        col("itemnbr").isNotNull()
        & col("clubnbr").isNotNull()
        & col("retailamount").isNotNull()
    )
    return actions.where(
        col("retailtype").isin(BASE_PRICE, MARKDOWN) & has_required_fields
    )


def _filter_stores(actions: DataFrame, stores: Sequence[int] | None) -> DataFrame:
    return (
        actions if stores is None else actions.where(col("clubnbr").isin(list(stores)))
    )


def _is_active_between(start_date: date, end_date: date) -> Column:
    return (col("effectivedate") <= lit(end_date)) & (
        col("expirationdate") >= lit(start_date)
    )


def filter_retail_scope(
    actions: DataFrame, action_type: str, stores: Sequence[int] | None = None
) -> DataFrame:
    """Filter actions by type and, unless ``stores`` is None, by store."""
    return _filter_stores(actions, stores).where(is_action_type(action_type))


def filter_active_markdowns(
    actions: DataFrame, run_date: date, end_date: date | None = None
) -> DataFrame:
    """Keep markdowns active on ``run_date``, or on any day from ``run_date`` to ``end_date`` inclusive."""
    return actions.where(
        is_action_type(MARKDOWN) & _is_active_between(run_date, end_date or run_date)
    )


def join_price_markdown(base_prices: DataFrame, markdowns: DataFrame) -> DataFrame:
    """Join base prices to markdowns on item and store, preserving the markdown detail columns.

    The composite join key distributes a hot store by item and a hot item by store. Keys that are still
    skewed on the markdown side are salted, and keys skewed on the base price side are
    split by adaptive execution.
    """
    base_prices = base_prices.select(
        *PRICE_KEY, col("retailamount").alias("base_price")
    )
    markdowns = markdowns.drop("retailtype").withColumnRenamed(
        "retailamount", "markdown_price"
    )
    detail_cols = [name for name in markdowns.columns if name not in PRICE_KEY]
    return skew_aware_join(markdowns, base_prices, PRICE_KEY).select(
        *PRICE_KEY, "base_price", *detail_cols
    )


def filter_positive_markdown(pairs: DataFrame) -> DataFrame:
    """Keep rows where the markdown price is strictly below the base price."""
    return pairs.where(col("base_price") > col("markdown_price"))


def get_active_markdowns(
    actions: DataFrame,
    run_date: date,
    stores: Sequence[int] | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Return active markdowns in the given stores, materializing large results for downstream joins."""
    return materialize_if_large(
        filter_active_markdowns(_filter_stores(actions, stores), run_date, end_date),
        "markdowns",
    )


def pair_with_base_prices(
    markdowns: DataFrame, actions: DataFrame, stores: Sequence[int] | None = None
) -> DataFrame:
    """Pair each markdown with every higher base price in ``actions`` for the same item and store."""
    return filter_positive_markdown(
        join_price_markdown(filter_retail_scope(actions, BASE_PRICE, stores), markdowns)
    )


def build_price_pairs(
    actions: DataFrame, run_date: date, stores: Sequence[int] | None = None
) -> DataFrame:
    """Build one row per pair. Supports streaming. To count or compare pairs, use ``compute_markdown_totals``."""
    return pair_with_base_prices(
        get_active_markdowns(actions, run_date, stores), actions, stores
    )


def _filter_pair_candidates(
    actions: DataFrame, run_date: date, stores: Sequence[int] | None = None
) -> DataFrame:
    return filter_priced_actions(_filter_stores(actions, stores)).where(
        is_action_type(BASE_PRICE) | _is_active_between(run_date, run_date)
    )


def get_max_discount_pairs(actions: DataFrame, run_date: date) -> DataFrame:
    """Return the pair with the largest discount per item and store: highest base price, lowest active markdown."""
    price_bounds = (
        _filter_pair_candidates(actions, run_date)
        .groupBy(*PRICE_KEY)
        .agg(
            F.max(amount_for_type(BASE_PRICE)).alias("base_price"),
            F.min(amount_for_type(MARKDOWN)).alias("markdown_price"),
        )
    )
    return filter_positive_markdown(price_bounds)


def count_actions_by_price(actions: DataFrame, run_date: date) -> DataFrame:
    """Count base prices (``bases``) and active ``markdowns`` per item, store and amount."""
    return (
        _filter_pair_candidates(actions, run_date)
        .groupBy(*PRICE_KEY, "retailamount")
        .agg(
            count_if(is_action_type(BASE_PRICE)).alias("bases"),
            count_if(is_action_type(MARKDOWN)).alias("markdowns"),
        )
    )


def compute_markdown_totals(
    actions: DataFrame, run_date: date, stores: Sequence[int] | None = None
) -> DataFrame:
    """Return each distinct active markdown that has a pair, with its highest base price and totals over its pairs.

    The totals are ``pairs``, ``discount_total`` and ``depth_total``, the sum of discount divided by base price
    over the pairs with a positive base price (counted in ``depth_pairs``).

    The pairs are never generated. With amounts sorted in descending order, a markdown pairs with every
    preceding base price, so running sums over the base prices are sufficient.
    """
    amount = col("retailamount")
    row_count = col("count")
    is_base = is_action_type(BASE_PRICE)
    markdown_dates = (
        when(~is_base, col(name)).alias(name)
        for name in ("effectivedate", "expirationdate")
    )
    price_levels = (
        _filter_pair_candidates(actions, run_date, stores)
        .groupBy(*PRICE_KEY, "retailtype", amount, *markdown_dates)
        .count()
    )
    price_window = (
        Window.partitionBy(*PRICE_KEY)
        .orderBy(amount.desc(), is_base)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def running_base_sum(value: Column) -> Column:
        return F.sum(when(is_base, value)).over(price_window)

    base_count = running_base_sum(row_count)
    positive_base_count = running_base_sum(when(amount > 0, row_count))
    reciprocal_sum = running_base_sum(
        when(amount > 0, row_count / amount.cast("double"))
    )
    totals = price_levels.withColumns(
        {
            "base_price": F.max(amount_for_type(BASE_PRICE)).over(price_window),
            "markdown_price": amount,
            "pairs": row_count * base_count,
            "discount_total": row_count
            * (running_base_sum(row_count * amount) - base_count * amount),
            "depth_pairs": row_count * positive_base_count,
            "depth_total": row_count
            * (positive_base_count - amount.cast("double") * reciprocal_sum),
        }
    )
    return totals.where(~is_base & (col("pairs") > 0)).drop(
        "retailtype", "retailamount", "count"
    )
