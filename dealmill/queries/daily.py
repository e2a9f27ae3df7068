"""Queries for the combined daily savings dataset and its day-over-day changes."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dealmill.functions.offers import FEEDS
from dealmill.operators import mapping_audits
from dealmill.operators.savings import (
    compute_control_totals,
    build_product_index,
    compute_record_sizes,
    diff_savings,
)
from dealmill.plans.daily import backfill, read_date_range
from dealmill.plans.exports import export_clearance_by_product, export_offer_headers
from dealmill.plans.feeds import SavingsFeeds, publish_feeds, build_source_report
from dealmill.queries import sql
from dealmill.queries.clearance import CLEARANCE_ALL_PRODUCTS_SQL
from dealmill.queries.defaults import RUN_TIME, STORE
from dealmill.queries.offers import FLAT_OFFER_EXPORT_SQL, MAPPED_OFFER_HEADERS_SQL
from dealmill.schemas import SAVINGS
from dealmill.sources.tables import Sources, Tables
from dealmill.sources.workspace import create_work_folder

CONTROL_TOTALS = """count(*) AS records, count(DISTINCT savingsId) AS savings_ids,
    sum(len(items))::BIGINT AS item_entries, sum(discountValue) AS discount_total"""


def union_daily_savings(
    spark: SparkSession, data: Tables, store: int = STORE, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Union the full records of all three feeds under the savings schema, without writing them."""
    return (
        SavingsFeeds(Sources.of(spark, data), run_time, [store])
        .records()
        .select(*SAVINGS.names)
    )


UNION_DAILY_SAVINGS_SQL = f"SELECT * EXCLUDE (feed) FROM {sql.daily_records_sql()}"


def daily_savings_snapshot(
    spark: SparkSession, data: Tables, store: int = STORE, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Publish the day's three feeds, read them as one table and return each record's terms and array sizes."""
    feeds = SavingsFeeds(Sources.of(spark, data), run_time, [store])
    return compute_record_sizes(
        publish_feeds(feeds, create_work_folder(spark, "savings")).records
    )


DAILY_SAVINGS_SNAPSHOT_SQL = f"""
SELECT savingsId, savingsType, startDate, endDate, basePrice, discountValue, len(members)::INT AS member_entries,
       len(items)::INT AS item_entries, len(clubOverrides)::INT AS override_entries
FROM {sql.daily_records_sql()}"""


def daily_savings_backfill(
    spark: SparkSession,
    data: Tables,
    store: int = STORE,
    run_time: datetime = RUN_TIME,
    days: int = 3,
) -> DataFrame:
    """Backfill ``days`` daily partitions ending on the run date and return their control totals."""
    output_dir = create_work_folder(spark, "savings")
    end_date = run_time.date()
    start_date = end_date - timedelta(days=days - 1)
    backfill(
        SavingsFeeds(Sources.of(spark, data), run_time, [store]),
        output_dir,
        start_date,
        end_date,
    )
    return compute_control_totals(
        read_date_range(spark, output_dir, start_date, end_date), "run_date"
    )


DAILY_SAVINGS_BACKFILL_SQL = " UNION ALL ".join(
    f"""SELECT DATE '{run_time.date()}' AS run_date, savingsType, {CONTROL_TOTALS}
    FROM {sql.daily_records_sql(run_time)} GROUP BY savingsType"""
    for run_time in (RUN_TIME - timedelta(days=days_ago) for days_ago in range(3))
)


def savings_day_changes(
    spark: SparkSession, data: Tables, store: int = STORE, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the savings added, removed or changed between this run and the next day's run."""
    sources = Sources.of(spark, data)
    current_df, next_day_df = (
        SavingsFeeds(sources, as_of, [store]).terms()
        for as_of in (run_time, run_time + timedelta(days=1))
    )
    return diff_savings(current_df, next_day_df)


def _terms_per_saving_sql(run_time: datetime) -> str:
    return f"""(
    SELECT savingsType, savingsId, list_sort(list((startDate, endDate, basePrice, discountValue))) AS terms,
           count(*) AS records, max(discountValue) AS best
    FROM {sql.daily_records_sql(run_time)} GROUP BY 1, 2)"""


SAVINGS_DAY_CHANGES_SQL = f"""
SELECT savingsType, savingsId,
       CASE WHEN old.terms IS NULL THEN 'added' WHEN new.terms IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       coalesce(old.records, 0) AS records_before, coalesce(new.records, 0) AS records_after,
       old.best AS best_before, new.best AS best_after
FROM {_terms_per_saving_sql(RUN_TIME)} old
FULL JOIN {_terms_per_saving_sql(RUN_TIME + timedelta(days=1))} new USING (savingsType, savingsId)
WHERE old.terms IS DISTINCT FROM new.terms"""


def product_savings_index(
    spark: SparkSession, data: Tables, store: int = STORE, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build an inverted index of the day's savings by product for product page lookups."""
    return build_product_index(
        SavingsFeeds(Sources.of(spark, data), run_time, [store]).item_entries()
    )


PRODUCT_SAVINGS_INDEX_SQL = f"""
SELECT entry.productId AS productId, count(DISTINCT entry.itemId) AS item_count,
       count(DISTINCT savingsId) FILTER (feed = 'clearance') AS clearance_ids,
       count(DISTINCT savingsId) FILTER (feed = 'broadreach') AS broadreach_offers,
       count(DISTINCT savingsId) FILTER (feed = 'personalized') AS personalized_offers,
       min(endDate::TIMESTAMP::DATE) AS next_end
FROM (SELECT feed, savingsId, endDate, unnest(items) AS entry FROM {sql.daily_records_sql()})
WHERE entry.productId <> '' GROUP BY 1"""


def mapping_quality_counts(
    spark: SparkSession, data: Tables, store: int = STORE, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Count item entries with an ambiguous or missing product mapping in each feed."""
    item_entries = SavingsFeeds(
        Sources.of(spark, data), run_time, [store]
    ).item_entries()
    return mapping_audits.mapping_quality_counts(item_entries, FEEDS)


MAPPING_QUALITY_COUNTS_SQL = f"""
SELECT feed, count(entry) AS total_rows,
       count(*) FILTER (entry.productItemMappingStatus = '1-to-multiple') AS multi_product,
       count(*) FILTER (entry.productItemMappingStatus = 'missing') AS no_product,
       count(DISTINCT entry.itemId) FILTER (entry.productItemMappingStatus = '1-to-multiple')
           AS multi_product_items,
       count(DISTINCT entry.itemId) FILTER (entry.productItemMappingStatus = 'missing') AS no_product_items
FROM (VALUES ('clearance'), ('broadreach'), ('personalized')) feeds(feed)
LEFT JOIN (SELECT feed, unnest(items) AS entry FROM {sql.daily_records_sql()}) USING (feed)
GROUP BY feed"""


def savings_source_report(
    spark: SparkSession, data: Tables, store: int = STORE, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Report audience size and mapping issues for each of the day's savings, before publishing."""
    return build_source_report(
        SavingsFeeds(Sources.of(spark, data), run_time, [store])
    )[0]


SAVINGS_SOURCE_REPORT_SQL = f"""
WITH entries AS (
    SELECT feed, savingsId, count(*) AS total, count(*) FILTER (entry.productItemMappingStatus = 'missing') AS lost,
           count(*) FILTER (entry.productItemMappingStatus = '1-to-multiple') AS several
    FROM (SELECT feed, savingsId, unnest(items) AS entry FROM {sql.daily_records_sql()}) GROUP BY 1, 2),
audiences AS (
    SELECT if({sql.BROADREACH}, 'broadreach', 'personalized') AS feed, offer_id::VARCHAR AS savingsId,
           count(*) AS grants
    FROM (FROM {sql.active_offers_sql(sql.PERSONALIZED)} UNION ALL FROM {sql.published_offers_sql(sql.BROADREACH)})
    JOIN member_offers USING (offer_id) GROUP BY 1, 2)
SELECT feed, savingsId, coalesce(grants, 0) AS number_of_members,
       CASE WHEN feed = 'personalized' THEN if(grants <= 50000, 'small', 'large') END AS tier,
       coalesce(total, 0) AS item_entries, coalesce(several, 0) AS multi_product, coalesce(lost, 0) AS no_product
FROM entries FULL JOIN audiences USING (feed, savingsId)"""


def stage_dump_counts(
    spark: SparkSession, data: Tables, store: int = STORE, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Count records in each stage dump of both all-products exports to locate dropped rows or fan-out."""
    sources = Sources.of(spark, data)
    output_dir = create_work_folder(spark, "export")
    exports = {
        "clearance": export_clearance_by_product(
            sources, f"{output_dir}/clearance", [store], run_time.date()
        ),
        "offers": export_offer_headers(sources, f"{output_dir}/offers", run_time),
    }
    clearance_counts, offer_counts = (
        export.stage_sizes().select(lit(job).alias("job"), "*")
        for job, export in exports.items()
    )
    return clearance_counts.unionByName(offer_counts)


def _stage_counts_sql(job: str, source: str, item: str, final: str) -> str:
    enriched = f"{source} JOIN {sql.ITEM_PRODUCTS} ON item_nbr = {item}"
    stages = {
        "source": source,
        "links": sql.ITEM_PRODUCTS,
        "counts": sql.LOOKUP,
        "with_products": enriched,
        "with_counts": enriched,
        "final": f"({final})",
    }
    return " UNION ALL ".join(
        f"SELECT '{job}' AS job, '{stage}' AS stage, count(*) AS records FROM {relation}"
        for stage, relation in stages.items()
    )


STAGE_DUMP_COUNTS_SQL = f"""
{_stage_counts_sql("clearance", sql.price_pairs_sql(STORE), "itemnbr", CLEARANCE_ALL_PRODUCTS_SQL)}
UNION ALL {_stage_counts_sql("offers", f"({FLAT_OFFER_EXPORT_SQL})", "itemId", MAPPED_OFFER_HEADERS_SQL)}"""
