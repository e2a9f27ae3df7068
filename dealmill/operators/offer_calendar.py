"""Compute offer validity by store, time zone and day, and count overlapping offers."""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    date_add,
    every,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from dealmill.functions.times import first_run_date, is_active_at, last_run_date, to_utc
from dealmill.operators.offers import (
    filter_item_present,
    filter_offer_source,
    with_row_count,
)
from dealmill.operators.ordering import with_running_totals
from dealmill.operators.skew import skew_aware_join


def get_store_validity_windows(
    offers: DataFrame, overrides: DataFrame, run_time: datetime
) -> DataFrame:
    """Return each offer's validity window for every store it lists.

    A store's overrides are merged into a single interval that covers them all. A null override start or end
    falls back to the offer's value.
    """
    start = col("start_datetime")
    end = col("end_datetime")
    merged_overrides = overrides.groupBy("offer_id", "club_number").agg(
        F.min(start).alias("own_start"),
        F.max(end).alias("own_end"),
        every(start.isNotNull()).alias("sets_start"),
        every(end.isNotNull()).alias("sets_end"),
    )
    valid_from = when(col("sets_start"), col("own_start")).otherwise(
        least("own_start", start)
    )
    valid_to = when(col("sets_end"), col("own_end")).otherwise(greatest("own_end", end))
    return (
        offers.select(
            "offer_id",
            start,
            end,
            explode(array_distinct("club_list")).alias("club_number"),
        )
        .where(col("club_number").isNotNull())
        .join(merged_overrides, ["offer_id", "club_number"], "left")
        .select(
            "offer_id",
            "club_number",
            valid_from.alias("valid_from"),
            valid_to.alias("valid_to"),
            col("sets_start").isNotNull().alias("overridden"),
            is_active_at(valid_from, valid_to, run_time).alias("live"),
        )
    )


def get_utc_validity_windows(offers: DataFrame, run_time: datetime) -> DataFrame:
    """Return each offer's validity window in UTC, and whether it is active with and without time zone conversion."""
    start = col("start_datetime")
    end = col("end_datetime")
    start_utc, end_utc = (to_utc(ts, col("time_zone")) for ts in (start, end))
    return offers.select(
        "offer_id",
        start_utc.alias("start_utc"),
        end_utc.alias("end_utc"),
        is_active_at(start, end, run_time).alias("running_plain"),
        is_active_at(start_utc, end_utc, run_time).alias("running_zoned"),
    )


def count_item_overlaps(offers: DataFrame, items: DataFrame) -> DataFrame:
    """For each offer and item, count the other offers on that item with an overlapping validity window.

    To avoid pairwise comparison, this takes the number of offers started by an offer's end and subtracts the
    number that ended before its start. Both are running totals over the item's timeline.
    """
    valid_offers = offers.where(col("start_datetime") <= col("end_datetime"))
    item_intervals = skew_aware_join(
        filter_item_present(items).select("offer_id", "item_number"),
        valid_offers.select("offer_id", "start_datetime", "end_datetime"),
        "offer_id",
    ).distinct()
    events = item_intervals.select(
        "offer_id",
        "item_number",
        posexplode(array("start_datetime", "end_datetime")).alias("is_end", "instant"),
    )
    is_end = col("is_end") == 1
    event_counts = events.groupBy("item_number", "instant").agg(
        count_if(~is_end).alias("starts"), count_if(is_end).alias("ends")
    )
    totals = {"started": col("starts"), "ended": col("ends")}
    timeline = with_running_totals(
        event_counts,
        ["item_number"],
        ["instant"],
        totals,
        slice_by=col("instant").cast("date"),
    )
    contribution = when(is_end, col("started")).otherwise(col("ends") - col("ended"))
    return (
        events.join(timeline, ["item_number", "instant"])
        .groupBy("offer_id", "item_number")
        .agg((F.sum(contribution) - 1).alias("overlapping_offers"))
        .where(col("overlapping_offers") > 0)
    )


def count_active_offers_by_day(
    offers: DataFrame,
    grants: DataFrame,
    sources: Sequence[str],
    start_date: date,
    end_date: date,
    time_of_day: time,
) -> DataFrame:
    """Count the offers active at ``time_of_day`` and their grant rows, per day and source.

    Each offer emits a positive delta on its first day and a negative delta after its last, so it needs only two
    rows regardless of duration. The running sum then processes only one row per day.
    """
    intervals = with_row_count(
        filter_offer_source(offers, sources), grants, "grants"
    ).select(
        "offer_source",
        "grants",
        first_run_date(col("start_datetime"), time_of_day).alias("opens"),
        last_run_date(col("end_datetime"), time_of_day).alias("closes"),
    )
    first_active = col("opens")
    last_active = col("closes")
    boundary_dates = array(
        greatest(first_active, lit(start_date)), date_add(last_active, 1)
    )
    sign = 1 - 2 * col("is_end")
    deltas = (
        intervals.where(
            (first_active <= last_active) & (last_active >= lit(start_date))
        )
        .select(
            "offer_source",
            "grants",
            posexplode(boundary_dates).alias("is_end", "run_date"),
        )
        .where(col("run_date") <= lit(end_date))
        .select(
            "run_date",
            "offer_source",
            sign.alias("offers"),
            (sign * col("grants")).alias("grants"),
        )
    )
    date_spine = offers.sparkSession.range((end_date - start_date).days + 1).select(
        date_add(lit(start_date), col("id").cast("int")).alias("run_date"),
        explode(lit(list(sources))).alias("offer_source"),
        lit(0).alias("offers"),
        lit(0).alias("grants"),
    )
    running_window = Window.partitionBy("offer_source").orderBy("run_date")
    return (
        deltas.unionByName(date_spine)
        .groupBy("run_date", "offer_source")
        .agg(
            F.sum(F.sum("offers")).over(running_window).alias("running_offers"),
            F.sum(F.sum("grants")).over(running_window).alias("audience_rows"),
        )
    )
