"""Price history and best price on the run date, per item and store."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_union,
    coalesce,
    col,
    collect_set,
    date_from_unix_date,
    explode,
    expr,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    struct,
    unix_date,
    when,
)

from dealmill.functions.offers import PERCENT_TYPE
from dealmill.operators.offers import filter_item_present
from dealmill.operators.prices import (
    BASE_PRICE,
    MARKDOWN,
    PRICE_KEY,
    amount_for_type,
    is_action_type,
    filter_priced_actions,
)
from dealmill.operators.skew import skew_aware_join, materialize_if_large
from dealmill.schemas import MONEY, PRICE


def _filter_positive_prices(actions: DataFrame) -> DataFrame:
    return filter_priced_actions(actions).where(col("retailamount") > 0)


def _latest_base_price() -> Column:
    """Return an aggregate for the base price with the latest effective date, breaking ties by highest amount."""
    return F.max(
        when(is_action_type(BASE_PRICE), struct("effectivedate", "retailamount"))
    )["retailamount"]


def build_price_timeline(actions: DataFrame) -> DataFrame:
    """Build maximal date intervals of constant ``base_price`` and lowest ``markdown_price`` per item and store.

    Prices can only change on an action's start date or the day after it ends. The number of these boundary dates
    per item and store is limited by the calendar, so only they are collected or windowed. The actions, which are
    unbounded, are distributed across tasks and aggregated into the prices on each boundary date.
    """
    start_day = unix_date("effectivedate")
    end_day = unix_date("expirationdate") + 1
    valid_actions = _filter_positive_prices(actions).where(
        col("effectivedate") <= col("expirationdate")
    )
    boundaries = valid_actions.groupBy(*PRICE_KEY).agg(
        array_union(collect_set(start_day), collect_set(end_day)).alias("days")
    )
    boundary_day = explode(
        F.filter("days", lambda day: day.between(start_day, end_day))
    ).alias("day")
    # Each action also emits an unpriced row for the day after it ends, so that gaps get their own rows.
    action_days = skew_aware_join(valid_actions, boundaries, PRICE_KEY).select(
        *valid_actions.columns, boundary_day
    )
    action_days = action_days.withColumn(
        "retailtype", when(col("day") < end_day, col("retailtype"))
    )
    prices = struct(
        _latest_base_price().alias("base_price"),
        F.min(amount_for_type(MARKDOWN)).alias("markdown_price"),
    )
    prices_by_day = action_days.groupBy(*PRICE_KEY, "day").agg(prices.alias("prices"))

    day_window = Window.partitionBy(*PRICE_KEY).orderBy("day")
    price_changes = prices_by_day.withColumn(
        "is_new", ~col("prices").eqNullSafe(lag("prices").over(day_window))
    ).where("is_new")
    valid_to = date_from_unix_date(lead("day").over(day_window) - 1).alias("valid_to")
    intervals = price_changes.select(
        *PRICE_KEY, date_from_unix_date("day").alias("valid_from"), valid_to, "prices.*"
    )
    return intervals.dropna("all", subset=["base_price", "markdown_price"])


def _offer_price() -> Column:
    """Apply an offer's discount to the base price, rounded to cents. Narrow decimal types avoid precision loss."""
    base_price = col("base_price")
    discount_value = col("discount_value").try_cast(MONEY)
    percent_off_price = F.round(
        base_price * (100 - discount_value.try_cast("decimal(12, 9)")) * expr("0.01"), 2
    )
    amount_off_price = F.round(
        base_price - discount_value.try_cast("decimal(25, 9)"), 2
    )
    return (
        when(col("discount_type") == PERCENT_TYPE, percent_off_price)
        .otherwise(amount_off_price)
        .try_cast(PRICE)
    )


def build_store_price_book(
    actions: DataFrame, offers: DataFrame, items: DataFrame, run_date: date
) -> DataFrame:
    """Compute the ``best_price`` across active markdowns and ``offers`` for each store and item with a base price.

    Discounts never stack, and prices must stay positive. Ties go to the markdown, then to the smallest offer id.
    Each offer item joins to at most one row per store; its store list is used as a filter and never exploded.
    """
    active_markdown = when(
        col("expirationdate") >= lit(run_date), amount_for_type(MARKDOWN)
    )
    started_actions = _filter_positive_prices(actions).where(
        col("effectivedate") <= lit(run_date)
    )
    price_book = started_actions.groupBy(*PRICE_KEY).agg(
        _latest_base_price().alias("base_price"),
        F.min(active_markdown).alias("markdown"),
    )
    shelf_price = least("base_price", "markdown")
    price_book = materialize_if_large(
        price_book.where(isnotnull("base_price")).withColumn("shelf", shelf_price),
        "price-book",
    )

    offer_terms = offers.select(
        "offer_id", "discount_type", "discount_value", "club_list"
    )
    offer_items = (
        filter_item_present(items)
        .select("offer_id", col("item_number").alias("itemnbr"))
        .distinct()
    )
    items_with_terms = materialize_if_large(
        skew_aware_join(offer_items, offer_terms, "offer_id"), "offered-items"
    )
    applicable_offers = skew_aware_join(items_with_terms, price_book, "itemnbr").where(
        array_contains("club_list", col("clubnbr"))
    )
    cheaper_offers = applicable_offers.withColumn("price", _offer_price()).where(
        "price > 0 AND price < shelf"
    )
    best_offers = cheaper_offers.groupBy(*PRICE_KEY).agg(
        F.min(struct("price", "offer_id")).alias("best")
    )
    price_source = (
        when(isnotnull("best"), "offer")
        .when(expr("shelf < base_price"), "markdown")
        .otherwise("base")
    )
    return price_book.join(best_offers, PRICE_KEY, "left").select(
        "clubnbr",
        "itemnbr",
        "base_price",
        coalesce("best.price", "shelf").alias("best_price"),
        price_source.alias("price_source"),
        "best.offer_id",
    )
