"""Queries for the offer feeds, their exports and offer validity windows."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from dealmill.functions.offers import (
    BROADREACH_FEED,
    BROADREACH_SOURCES,
    PERSONALIZED_FEED,
    PERSONALIZED_SOURCES,
    PUBLISHED_SOURCES,
)
from dealmill.operators import nesting, offer_calendar
from dealmill.operators.offers import filter_offer_source, running_offers
from dealmill.operators.record_parts import PART_SIZE
from dealmill.operators.savings import build_batch_report
from dealmill.plans.exports import (
    export_flat_offers,
    export_offer_headers,
    build_joined_offer_rows,
)
from dealmill.plans.feeds import SavingsFeeds, publish_offer_parts, publish_offers
from dealmill.queries import sql
from dealmill.queries.defaults import RUN_TIME
from dealmill.queries.sql import BROADREACH, PERSONALIZED
from dealmill.sources.tables import Sources, Tables
from dealmill.sources.workspace import create_work_folder


def broadreach_savings(
    spark: SparkSession, data: Tables, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return one nested record per active broad-reach offer, with its members, items and store overrides."""
    sources = Sources.of(spark, data)
    return publish_offers(
        sources, create_work_folder(spark, "savings"), run_time, [BROADREACH_FEED]
    ).savings


BROADREACH_SAVINGS_SQL = (
    f"SELECT * FROM {sql.offer_records_sql(sql.published_offers_sql(BROADREACH))}"
)


def personalized_savings(
    spark: SparkSession, data: Tables, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return one nested record per active personalized offer with a non-empty audience."""
    sources = Sources.of(spark, data)
    return publish_offers(
        sources, create_work_folder(spark, "savings"), run_time, [PERSONALIZED_FEED]
    ).savings


PERSONALIZED_SAVINGS_SQL = (
    f"SELECT * FROM {sql.offer_records_sql(sql.published_offers_sql(PERSONALIZED))}"
)


def offer_savings_compact(
    spark: SparkSession, data: Tables, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return both offer feeds with each member, item and override row listed once, without join fan-out."""
    sources = Sources.of(spark, data)
    return publish_offers(
        sources, create_work_folder(spark, "savings"), run_time, compact=True
    ).savings


OFFER_SAVINGS_COMPACT_SQL = f"""
SELECT {sql.offer_header_sql()}, coalesce(members, []) AS members, items,
       coalesce(overrides, {sql.PLACEHOLDER_OVERRIDES}) AS clubOverrides
FROM {sql.published_offers_sql()}
JOIN (SELECT offer_id,
             list_sort(list({sql.item_entry_sql("item_number", sql.RESOLVED_PRODUCT, "item_type")})) AS items
      FROM offer_items LEFT JOIN {sql.LOOKUP} ON item_nbr = item_number
      WHERE item_number IS NOT NULL GROUP BY offer_id) USING (offer_id)
LEFT JOIN (SELECT offer_id, list_sort(list(membership_id)) AS members
           FROM member_offers WHERE membership_id IS NOT NULL GROUP BY offer_id) USING (offer_id)
LEFT JOIN (SELECT offer_id, list_sort(list({{
                      'clubNumber': coalesce(club_number, 0),
                      'clubStartDate': coalesce(strftime(start_datetime, {sql.MINUTES_FORMAT}), ''),
                      'clubEndDate': coalesce(strftime(end_datetime, {sql.MINUTES_FORMAT}), '')}})) AS overrides
           FROM club_overrides GROUP BY offer_id) USING (offer_id)"""


def savings_record_continuations(
    spark: SparkSession,
    data: Tables,
    run_time: datetime = RUN_TIME,
    part_size: int = PART_SIZE,
) -> DataFrame:
    """Split the records of both offer feeds into numbered parts to support offers of any size."""
    feeds = SavingsFeeds(Sources.of(spark, data), run_time)
    return publish_offer_parts(feeds, create_work_folder(spark, "parts"), part_size)


_PART = f"(partNumber - 1) * {PART_SIZE} + 1 : partNumber * {PART_SIZE}"
SAVINGS_RECORD_CONTINUATIONS_SQL = f"""
SELECT * EXCLUDE (partCount) REPLACE (members[{_PART}] AS members, items[{_PART}] AS items,
                                      clubOverrides[{_PART}] AS clubOverrides), partCount
FROM (SELECT *, unnest(range(1, partCount + 1))::INT AS partNumber
      FROM (SELECT *, ceil(len(items) / {PART_SIZE})::INT AS partCount
            FROM {sql.offer_records_sql(sql.published_offers_sql())}))"""


def offer_savings_run(
    spark: SparkSession, data: Tables, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the full offer job and return output counts per batch."""
    published = publish_offers(
        Sources.of(spark, data), create_work_folder(spark, "savings"), run_time
    )
    return build_batch_report(published.records)


OFFER_SAVINGS_RUN_SQL = f"""
SELECT CASE WHEN {BROADREACH} THEN 'broadreach' WHEN grants <= 50000 THEN 'small'
            ELSE 'large_' || offer_id END AS batch,
       count(DISTINCT offer_id) AS records, count(*) AS item_entries,
       count(*) FILTER (product_count > 1) AS multi_product,
       count(*) FILTER ({sql.RESOLVED_PRODUCT} IS NULL) AS no_product
FROM {sql.joined_rows_sql(sql.published_offers_sql())}
LEFT JOIN {sql.LOOKUP} ON item_nbr = item_number
LEFT JOIN (SELECT offer_id, count(*) AS grants FROM member_offers GROUP BY offer_id) USING (offer_id)
GROUP BY batch"""


def offer_fanout_sizes(
    spark: SparkSession, data: Tables, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Compute each published offer's join fan-out to detect oversized records before the run."""
    return nesting.compute_offer_fanout_sizes(
        SavingsFeeds(Sources.of(spark, data), run_time).offers()
    )


OFFER_FANOUT_SIZES_SQL = f"""
SELECT offer_id, member_rows, item_rows, override_rows,
       greatest(member_rows, 1) * item_rows * greatest(override_rows, 1) AS joined_rows, store_entries
FROM (SELECT offer_id, coalesce(len(club_list), 0)::INT AS store_entries,
             (SELECT count(*) FROM member_offers m WHERE m.offer_id = o.offer_id) AS member_rows,
             (SELECT count(item_number) FROM offer_items i WHERE i.offer_id = o.offer_id) AS item_rows,
             (SELECT count(*) FROM club_overrides c WHERE c.offer_id = o.offer_id) AS override_rows
      FROM {sql.published_offers_sql()} o)"""


def personalized_offer_rows(
    spark: SparkSession, data: Tables, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Join active personalized offers to their child tables, one row per member, item and store override."""
    return build_joined_offer_rows(
        Sources.of(spark, data), PERSONALIZED_SOURCES, run_time
    )


PERSONALIZED_OFFER_ROWS_SQL = (
    f"SELECT * FROM {sql.joined_rows_sql(sql.discount_offers_sql(PERSONALIZED))}"
)


def mapped_offer_headers(
    spark: SparkSession, data: Tables, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return headers of active broad-reach offers with at least one item mapped to an active catalog product."""
    return export_offer_headers(
        Sources.of(spark, data), create_work_folder(spark, "export"), run_time
    ).records


MAPPED_OFFER_HEADERS_SQL = f"""
SELECT {sql.offer_header_sql(money="DOUBLE", event_tag="0")}
FROM {sql.discount_offers_sql(BROADREACH)}
WHERE offer_id IN (SELECT offer_id FROM offer_items JOIN {sql.ITEM_PRODUCTS} ON item_nbr = item_number)"""


def flat_offer_export(
    spark: SparkSession, data: Tables, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Export active broad-reach offers as flat rows, without a catalog lookup."""
    return export_flat_offers(
        Sources.of(spark, data), create_work_folder(spark, "export"), run_time
    )


FLAT_OFFER_EXPORT_SQL = f"""
SELECT offer_id::VARCHAR AS savingsId, offer_source AS savingsType,
       strftime(start_datetime, {sql.SECONDS_FORMAT}) AS startDate, strftime(end_datetime, {sql.SECONDS_FORMAT}) AS endDate,
       time_zone AS timeZone, discount_type AS discountType, discount_value AS discountValue,
       applicable_channel AS applicableChannels, club_list AS clubs,
       coalesce(strftime(exclusive_club_startdate, {sql.MINUTES_FORMAT}), '') AS exclusiveClubStartDate,
       coalesce(strftime(exclusive_club_enddate, {sql.MINUTES_FORMAT}), '') AS exclusiveClubEndDate,
       coalesce(labels, []) AS labels, {sql.EVENT_TAG} AS eventTag, 0::DOUBLE AS basePrice,
       item_number AS itemId, coalesce(product_id, '') AS productId,
       coalesce(nullif(item_type, ''), 'DiscountedItem') AS itemType,
       coalesce(exclusive_club_number, 0) AS clubNumber, '' AS productItemMappingStatus
FROM {sql.joined_rows_sql(sql.discount_offers_sql(BROADREACH))}"""


def offer_store_windows(
    spark: SparkSession, data: Tables, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return per-store validity windows for active broad-reach offers, with overrides applied."""
    sources = Sources.of(spark, data)
    active_offers = running_offers(sources.offers, BROADREACH_SOURCES, run_time)
    return offer_calendar.get_store_validity_windows(
        active_offers, sources.club_overrides, run_time
    )


OFFER_STORE_WINDOWS_SQL = f"""
SELECT *, TIMESTAMP '{RUN_TIME}' BETWEEN valid_from AND valid_to AS live
FROM (SELECT o.offer_id, o.club_number, min(coalesce(c.start_datetime, o.start_datetime)) AS valid_from,
             max(coalesce(c.end_datetime, o.end_datetime)) AS valid_to, count(c.offer_id) > 0 AS overridden
      FROM (SELECT *, unnest(club_list) AS club_number FROM {sql.active_offers_sql(BROADREACH)}) o
      LEFT JOIN club_overrides c ON c.offer_id = o.offer_id AND c.club_number = o.club_number
      WHERE o.club_number IS NOT NULL GROUP BY 1, 2)"""


def offer_zone_windows(
    spark: SparkSession, data: Tables, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return UTC validity windows, showing which offers the daily run misclassifies by ignoring time zones."""
    return offer_calendar.get_utc_validity_windows(
        Sources.of(spark, data).offers, run_time
    )


OFFER_ZONE_WINDOWS_SQL = f"""
SELECT offer_id, start_datetime + behind AS start_utc, end_datetime + behind AS end_utc,
       coalesce(TIMESTAMP '{RUN_TIME}' BETWEEN start_datetime AND end_datetime, false) AS running_plain,
       coalesce(TIMESTAMP '{RUN_TIME}' BETWEEN start_utc AND end_utc, false) AS running_zoned
FROM (SELECT *, to_hours(CASE upper(trim(time_zone, ' ')) WHEN 'UTC' THEN 0 WHEN 'EST' THEN 5
                         WHEN 'CST' THEN 6 WHEN 'MST' THEN 7 WHEN 'PST' THEN 8 END) AS behind
      FROM offers)"""


def offer_item_overlaps(spark: SparkSession, data: Tables) -> DataFrame:
    """For each item of a broad-reach offer, count other broad-reach offers on that item that overlap in time."""
    sources = Sources.of(spark, data)
    return offer_calendar.count_item_overlaps(
        filter_offer_source(sources.offers, BROADREACH_SOURCES), sources.offer_items
    )


OFFER_ITEM_OVERLAPS_SQL = f"""
WITH covers AS (
    SELECT DISTINCT offer_id, item_number, start_datetime, end_datetime
    FROM offers JOIN offer_items USING (offer_id) WHERE {BROADREACH} AND start_datetime <= end_datetime)
SELECT a.offer_id, item_number, count(*) AS overlapping_offers
FROM covers a JOIN covers b USING (item_number)
WHERE a.offer_id <> b.offer_id AND a.start_datetime <= b.end_datetime AND b.start_datetime <= a.end_datetime
GROUP BY 1, 2"""


def running_offers_by_day(
    spark: SparkSession, data: Tables, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Count active offers and their member assignments per source for each day of the run year."""
    sources = Sources.of(spark, data)
    year = run_time.year
    return offer_calendar.count_active_offers_by_day(
        sources.offers,
        sources.member_offers,
        PUBLISHED_SOURCES,
        date(year, 1, 1),
        date(year, 12, 31),
        run_time.time(),
    )


RUNNING_OFFERS_BY_DAY_SQL = """
SELECT noon::DATE AS run_date, days.offer_source, count(offers.offer_id) AS running_offers,
       coalesce(sum(grants), 0)::BIGINT AS audience_rows
FROM (SELECT noon, unnest(['BROADREACH', 'Tetris', 'TIO']) AS offer_source
      FROM generate_series(TIMESTAMP '2025-01-01 12:00:00', TIMESTAMP '2025-12-31 12:00:00', INTERVAL 1 DAY) t(noon)
     ) days
LEFT JOIN offers ON offers.offer_source = days.offer_source AND noon BETWEEN start_datetime AND end_datetime
LEFT JOIN (SELECT offer_id, count(*) AS grants FROM member_offers GROUP BY offer_id) USING (offer_id)
GROUP BY 1, 2"""
