"""Price and clearance reports, computed from counts per price level rather than individual pairs."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    date_sub,
    desc,
    explode,
    floor,
    last,
    lit,
    sort_array,
    sqrt,
    struct,
    weekday,
    when,
)

from dealmill.functions.offers import PERCENT_TYPE
from dealmill.operators.offers import get_offer_items
from dealmill.operators.ordering import with_running_totals, top_n_per_group
from dealmill.operators.prices import (
    BASE_PRICE,
    MARKDOWN,
    PRICE_KEY,
    amount_for_type,
    get_max_discount_pairs,
    filter_active_markdowns,
    filter_positive_markdown,
    is_action_type,
    compute_markdown_totals,
    count_actions_by_price,
    filter_priced_actions,
)
from dealmill.operators.skew import skew_aware_join

ALL_STORES = "ALL"
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _discount() -> Column:
    return col("base_price") - col("markdown_price")


def _add_chain_rollup_rows(df: DataFrame) -> DataFrame:
    """Emit each row twice: once for its own ``store`` and once for the chain-wide rollup."""
    return df.withColumn(
        "store", explode(array(col("clubnbr").cast("string"), lit(ALL_STORES)))
    )


def compute_markdown_depth_by_store(actions: DataFrame, run_date: date) -> DataFrame:
    """Compute pair count, item count, total discount and mean discount rate, per store and chain-wide."""
    return (
        _add_chain_rollup_rows(compute_markdown_totals(actions, run_date))
        .groupBy("store")
        .agg(
            F.sum("pairs").alias("pairs"),
            count_distinct("itemnbr").alias("item_count"),
            F.sum("discount_total").cast("decimal(38,2)").alias("discount_total"),
            (F.sum("depth_total") / F.sum("depth_pairs")).alias("mean_depth"),
        )
    )


def compute_discount_quantiles(
    actions: DataFrame, run_date: date, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Compute discount quantiles over all price pairs, per store and chain-wide.

    Discounts are whole cents, so the histogram size depends on the price range rather than the row count.
    The histogram merges across partitions like a sketch and weights repeated prices, but is exact.
    """
    price_levels = count_actions_by_price(actions, run_date)
    base_prices = price_levels.where(col("bases") > 0).select(
        *PRICE_KEY, "bases", col("retailamount").alias("base_price")
    )
    markdowns = price_levels.where(col("markdowns") > 0).select(
        *PRICE_KEY, "markdowns", col("retailamount").alias("markdown_price")
    )
    level_pairs = skew_aware_join(
        markdowns,
        base_prices,
        PRICE_KEY,
        hot_in=filter_active_markdowns(actions, run_date),
    )
    histogram = (
        _add_chain_rollup_rows(filter_positive_markdown(level_pairs))
        .groupBy("store", _discount().alias("discount"))
        .agg(F.sum(col("bases") * col("markdowns")).alias("weight"))
    )
    cumulative = with_running_totals(
        histogram,
        ["store"],
        ["discount"],
        {"position": col("weight")},
        slice_by=floor(sqrt("discount")),
    )
    quantile_conditions = {
        name: col("position") >= q * col("position_total")
        for name, q in quantiles.items()
    }
    return cumulative.groupBy("store").agg(
        F.sum("weight").alias("pairs"),
        *(
            F.min(when(condition, col("discount"))).alias(name)
            for name, condition in quantile_conditions.items()
        ),
    )


def get_top_markdowns(actions: DataFrame, run_date: date, n: int = 10) -> DataFrame:
    """Return each store's top ``n`` items by active discount, breaking ties by lowest item number."""
    discounts = get_max_discount_pairs(actions, run_date).withColumn(
        "discount", _discount()
    )
    top_discounts = top_n_per_group(
        discounts, ["clubnbr"], [desc("discount"), "itemnbr"], n
    )
    return top_discounts.select(
        "clubnbr", "place", "itemnbr", "base_price", "markdown_price", "discount"
    )


def find_stacked_offers(
    actions: DataFrame, offers: DataFrame, items: DataFrame, run_date: date
) -> DataFrame:
    """Find clearance items that also have an offer in the same store, with the best offer discounts.

    An offer lists hundreds of stores, while an item is on clearance in only a few. The two arrays are
    intersected before exploding, so only the stores in both produce rows.
    """
    clearance_items = get_max_discount_pairs(actions, run_date)
    stores_by_item = clearance_items.groupBy("itemnbr").agg(
        collect_list("clubnbr").alias("stores")
    )
    offer_items = (
        get_offer_items(offers, items)
        .select("offer_id", col("item_number").alias("itemnbr"))
        .distinct()
    )
    is_percent = col("discount_type") == PERCENT_TYPE
    discount_value = col("discount_value")
    offer_summary = (
        skew_aware_join(offer_items, stores_by_item, "itemnbr")
        .join(offers, "offer_id")
        .withColumn(
            "clubnbr",
            explode(array_intersect(col("club_list").cast("array<bigint>"), "stores")),
        )
        .groupBy(*PRICE_KEY)
        .agg(
            count("*").alias("offer_count"),
            F.max(when(is_percent, discount_value)).alias("best_percent"),
            F.max(when(~is_percent, discount_value)).alias("best_amount"),
        )
    )
    stacked = clearance_items.join(offer_summary, PRICE_KEY)
    return stacked.select(
        "clubnbr",
        "itemnbr",
        "markdown_price",
        "offer_count",
        "best_percent",
        "best_amount",
    )


def join_base_price_as_of(actions: DataFrame) -> DataFrame:
    """Join each markdown to the latest base price as of its effective date, breaking ties by highest price.

    The as-of join forward-fills prices over a timeline with one row per item, store and effective date,
    regardless of how many actions share that date.
    """
    dated_actions = filter_priced_actions(actions).where(
        col("effectivedate").isNotNull()
    )
    day_key = [*PRICE_KEY, "effectivedate"]
    as_of_window = (
        Window.partitionBy(*PRICE_KEY)
        .orderBy("effectivedate")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    timeline = (
        dated_actions.groupBy(*day_key)
        .agg(F.max(amount_for_type(BASE_PRICE)).alias("new_base"))
        .select(
            *day_key,
            last("new_base", ignorenulls=True).over(as_of_window).alias("base_price"),
            F.max(when(col("new_base").isNotNull(), col("effectivedate")))
            .over(as_of_window)
            .alias("base_date"),
        )
    )
    markdowns = dated_actions.where(is_action_type(MARKDOWN)).select(
        *day_key, col("retailamount").alias("markdown_price")
    )
    return markdowns.join(timeline, day_key).withColumn("discount", _discount())


def build_item_price_records(actions: DataFrame) -> DataFrame:
    """Build one nested record per item with its lowest price, distinct base prices and markdown range."""
    markdown_price = amount_for_type(MARKDOWN)
    markdown_count = F.sum(when(is_action_type(MARKDOWN), 1))
    markdown_stats = struct(
        F.min(markdown_price).alias("low"),
        F.max(markdown_price).alias("high"),
        markdown_count.alias("actions"),
    )
    return (
        actions.where(col("itemnbr").isNotNull() & col("retailamount").isNotNull())
        .groupBy("itemnbr")
        .agg(
            F.min("retailamount").alias("lowest"),
            sort_array(collect_set(amount_for_type(BASE_PRICE))).alias("base_prices"),
            when(markdown_count.isNotNull(), markdown_stats).alias("markdown"),
        )
    )


def latest_prices(actions: DataFrame) -> DataFrame:
    """Return the latest action per item, store and type, breaking ties by highest amount, then latest expiration.

    The aggregation is associative, commutative and idempotent, so loads can be merged in any order and replayed.
    """
    latest_action = F.max(
        struct("effectivedate", "retailamount", "expirationdate")
    ).alias("winner")
    latest_by_key = actions.groupBy(*PRICE_KEY, "retailtype").agg(latest_action)
    return latest_by_key.select(*PRICE_KEY, "retailtype", "winner.*").select(
        *actions.columns
    )


def weekly_markdowns(actions: DataFrame) -> DataFrame:
    """Compute the distinct markdown count and price range per store and Monday-based week. Supports streaming."""
    effective_date = col("effectivedate")
    return (
        actions.where(
            is_action_type(MARKDOWN)
            & col("clubnbr").isNotNull()
            & effective_date.isNotNull()
        )
        .dropDuplicates()
        .groupBy(
            "clubnbr",
            date_sub(effective_date, weekday(effective_date)).alias("week_start"),
        )
        .agg(
            count("*").alias("markdowns"),
            F.min("retailamount").alias("lowest_price"),
            F.max("retailamount").alias("highest_price"),
        )
    )
