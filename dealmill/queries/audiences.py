"""Queries on the size, membership and overlap of personalized offer audiences."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from dealmill.functions.offers import AUDIENCE_THRESHOLD, PERSONALIZED_SOURCES
from dealmill.operators import audiences, overlap
from dealmill.operators.grant_log import get_audience_changes
from dealmill.operators.offers import filter_offer_source, running_offers
from dealmill.plans.exports import export_audience_pages
from dealmill.queries import sql
from dealmill.queries.defaults import RUN_TIME
from dealmill.queries.sql import PERSONALIZED
from dealmill.sources.run_scope import RunScope
from dealmill.sources.tables import Sources, Tables
from dealmill.sources.workspace import materialize, create_work_folder

RUNNING = sql.active_offers_sql(PERSONALIZED)
HOLDINGS = f"(SELECT DISTINCT offer_id, membership_id FROM {sql.MEMBER_GRANTS} JOIN {RUNNING} USING (offer_id))"
PAIR_NAMES = {"a": "offer_a", "b": "offer_b"}


def _load_grants_and_offers(
    spark: SparkSession, data: Tables, run_time: datetime | None
) -> tuple[DataFrame, DataFrame]:
    """Load all grants and the personalized offers active at ``run_time``, or all personalized offers if it is None."""
    sources = Sources.of(spark, data)
    if run_time is None:
        return sources.member_offers, filter_offer_source(
            sources.offers, PERSONALIZED_SOURCES
        )
    sources = sources.within(
        RunScope(run_time, run_time, offer_sources=PERSONALIZED_SOURCES)
    )
    return sources.member_offers, running_offers(
        sources.offers, PERSONALIZED_SOURCES, run_time
    )


def _materialize_holdings(grants: DataFrame, offers: DataFrame) -> DataFrame:
    return materialize(
        audiences.holdings(grants, offers).toDF("subject", "member"), "holdings"
    )


def join_member_offers(
    spark: SparkSession, data: Tables, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Join grants to active personalized offers, adding each offer's source and start and end times."""
    grants, offers = _load_grants_and_offers(spark, data, run_time)
    offer_periods = offers.select(
        "offer_id", "offer_source", "start_datetime", "end_datetime"
    )
    return audiences.join_member_offers(grants, offer_periods)


JOIN_MEMBER_OFFERS_SQL = f"""
SELECT offer_id, membership_id, offer_source, start_datetime, end_datetime
FROM member_offers JOIN {RUNNING} USING (offer_id)"""


def count_members_per_offer(
    spark: SparkSession, data: Tables, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Count grant rows per active personalized offer, omitting offers with no grants."""
    return audiences.audience_sizes(*_load_grants_and_offers(spark, data, run_time))


COUNT_MEMBERS_PER_OFFER_SQL = f"""
SELECT offer_id, count(*) AS number_of_members FROM ({JOIN_MEMBER_OFFERS_SQL}) GROUP BY offer_id"""


def sort_offers_by_audience(
    spark: SparkSession, data: Tables, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Sort active personalized offers by ascending audience size."""
    return audiences.sort_offers_by_audience(
        count_members_per_offer(spark, data, run_time)
    )


SORT_OFFERS_BY_AUDIENCE_SQL = (
    f"{COUNT_MEMBERS_PER_OFFER_SQL} ORDER BY number_of_members, offer_id"
)


def split_audience_tiers(
    spark: SparkSession,
    data: Tables,
    run_time: datetime = RUN_TIME,
    threshold: int = AUDIENCE_THRESHOLD,
) -> DataFrame:
    """Return each active personalized offer's audience size and tier (small or large)."""
    return audiences.split_audience_tiers(
        count_members_per_offer(spark, data, run_time), threshold
    )


SPLIT_AUDIENCE_TIERS_SQL = f"""
SELECT *, CASE WHEN number_of_members <= 50000 THEN 'small' ELSE 'large' END AS tier
FROM ({COUNT_MEMBERS_PER_OFFER_SQL})"""


def audience_tiers(
    spark: SparkSession,
    data: Tables,
    run_time: datetime = RUN_TIME,
    threshold: int = AUDIENCE_THRESHOLD,
) -> DataFrame:
    """Return active personalized offers with audience size, tier and rank, smallest audience first."""
    tiers = split_audience_tiers(spark, data, run_time, threshold)
    return audiences.sort_offers_by_audience(audiences.rank_by_audience(tiers))


AUDIENCE_TIERS_SQL = f"""
SELECT *, rank() OVER (ORDER BY number_of_members) AS size_rank
FROM ({SPLIT_AUDIENCE_TIERS_SQL}) ORDER BY number_of_members, offer_id"""


def audience_pages(
    spark: SparkSession,
    data: Tables,
    run_time: datetime = RUN_TIME,
    page_size: int = audiences.PAGE_SIZE,
) -> DataFrame:
    """Paginate each audience into records of at most ``page_size`` members."""
    return export_audience_pages(
        Sources.of(spark, data), create_work_folder(spark, "pages"), run_time, page_size
    )


AUDIENCE_PAGES_SQL = f"""
SELECT offer_id, page::INT AS page, max(page) OVER (PARTITION BY offer_id)::INT AS pages,
       count(*)::INT AS member_count, list_sort(list(membership_id)) AS members
FROM (SELECT *, (row_number() OVER (PARTITION BY offer_id ORDER BY membership_id) + 999) // 1000 AS page
      FROM (SELECT DISTINCT offer_id, membership_id FROM member_offers JOIN {RUNNING} USING (offer_id)
            WHERE membership_id IS NOT NULL))
GROUP BY offer_id, page"""


def member_offer_wallet(
    spark: SparkSession, data: Tables, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return one record per member listing the personalized offers they hold at ``run_time``."""
    return audiences.member_wallets(*_load_grants_and_offers(spark, data, run_time))


MEMBER_OFFER_WALLET_SQL = f"""
SELECT membership_id, list(offer_id ORDER BY end_datetime, offer_id) AS offer_ids,
       count(*)::INT AS offer_count, min(end_datetime) AS next_expiry
FROM {HOLDINGS} JOIN offers USING (offer_id) GROUP BY membership_id"""


def member_stacked_offers(
    spark: SparkSession, data: Tables, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Find members who hold multiple active personalized offers on the same item."""
    items = Sources.of(spark, data).offer_items
    return audiences.stacked_offers(
        *_load_grants_and_offers(spark, data, run_time), items
    )


MEMBER_STACKED_OFFERS_SQL = f"""
SELECT membership_id, item_number, list_sort(list(DISTINCT offer_id)) AS offer_ids,
       count(DISTINCT offer_id)::INT AS offer_count
FROM {HOLDINGS} JOIN offer_items USING (offer_id)
WHERE item_number IS NOT NULL GROUP BY 1, 2 HAVING offer_count > 1"""


def audience_overlap(
    spark: SparkSession,
    data: Tables,
    run_time: datetime = RUN_TIME,
    min_shared: int = 10,
) -> DataFrame:
    """Compute the overlap for each pair of active personalized offers sharing at least ``min_shared`` members."""
    holdings = _materialize_holdings(*_load_grants_and_offers(spark, data, run_time))
    return overlap.compute_overlaps(holdings, min_shared).withColumnsRenamed(PAIR_NAMES)


def _overlap_sql(holdings: str) -> str:
    return f"""(
    WITH held AS (SELECT *, count(*) OVER (PARTITION BY offer_id) AS members FROM {holdings})
    SELECT a.offer_id AS offer_a, b.offer_id AS offer_b, count(*) AS shared, a.members AS members_a,
           b.members AS members_b, count(*) / (a.members + b.members - count(*)) AS jaccard
    FROM held a JOIN held b USING (membership_id)
    WHERE a.offer_id < b.offer_id GROUP BY a.offer_id, b.offer_id, a.members, b.members)"""


AUDIENCE_OVERLAP_SQL = f"SELECT * FROM {_overlap_sql(HOLDINGS)} WHERE shared >= 10"


def similar_audiences(
    spark: SparkSession, data: Tables, min_members: int = 10
) -> DataFrame:
    """Find personalized offers, active or not, with near-duplicate audiences, such as campaigns loaded twice."""
    holdings = _materialize_holdings(*_load_grants_and_offers(spark, data, None))
    return overlap.find_near_duplicates(
        holdings, min_members=min_members
    ).withColumnsRenamed(PAIR_NAMES)


_ALL_TIME_GRANTS = f"(SELECT * FROM {sql.MEMBER_GRANTS} JOIN offers USING (offer_id) WHERE {PERSONALIZED})"

EVERY_SIMILAR_AUDIENCE_SQL = f"""
SELECT offer_a, offer_b, jaccard
FROM {_overlap_sql(f"(SELECT DISTINCT offer_id, membership_id FROM {_ALL_TIME_GRANTS})")}
WHERE jaccard >= 0.8 AND least(members_a, members_b) >= 10"""


def approx_store_reach(
    spark: SparkSession, data: Tables, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Estimate the number of distinct members holding an active personalized offer valid at each store."""
    return audiences.store_reach(*_load_grants_and_offers(spark, data, run_time))


EXACT_STORE_REACH_SQL = f"""
SELECT club_number, count(DISTINCT offer_id) AS offer_count, count(DISTINCT membership_id) AS member_reach
FROM (SELECT offer_id, unnest(club_list) AS club_number FROM {RUNNING}) LEFT JOIN {HOLDINGS} USING (offer_id)
WHERE club_number IS NOT NULL GROUP BY club_number"""


def approx_monthly_reach(spark: SparkSession, data: Tables) -> DataFrame:
    """Estimate distinct members reached by personalized offers per source and start month, with totals."""
    return audiences.monthly_reach(*_load_grants_and_offers(spark, data, None))


EXACT_MONTHLY_REACH_SQL = f"""
SELECT coalesce(source, 'ALL') AS offer_source, coalesce(month, 'ALL') AS start_month,
       count(*) AS grants, count(DISTINCT membership_id) AS member_reach
FROM (SELECT offer_source AS source, strftime(start_datetime, '%Y-%m') AS month, membership_id
      FROM {_ALL_TIME_GRANTS} WHERE start_datetime IS NOT NULL)
GROUP BY CUBE (source, month) HAVING grants > 0"""


def audience_day_changes(
    spark: SparkSession, data: Tables, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return members who gain or lose an active personalized offer by the next day's run, with the cause."""
    next_run = run_time + timedelta(days=1)
    sources = Sources.of(spark, data).within(
        RunScope(run_time, next_run, offer_sources=PERSONALIZED_SOURCES)
    )
    offers = filter_offer_source(sources.offers, PERSONALIZED_SOURCES)
    return get_audience_changes(sources.grant_log, offers, run_time, next_run)


def _holders_sql(as_of: datetime) -> str:
    return f"""(
    SELECT offer_id, membership_id, start_datetime, end_datetime
    FROM {sql.VALID_GRANT_CHANGES} JOIN {sql.active_offers_sql(PERSONALIZED, as_of)} USING (offer_id)
    WHERE changed_at <= TIMESTAMP '{as_of}'
    QUALIFY row_number() OVER (PARTITION BY offer_id, membership_id ORDER BY changed_at DESC, change_type DESC) = 1
        AND change_type = 'GRANT')"""


AUDIENCE_DAY_CHANGES_SQL = f"""
SELECT offer_id, membership_id, if(old.offer_id IS NULL, 'gained', 'lost') AS change_kind,
       CASE WHEN new.start_datetime > TIMESTAMP '{RUN_TIME}' THEN 'offer_started'
            WHEN old.end_datetime < TIMESTAMP '{RUN_TIME}' + INTERVAL 1 DAY THEN 'offer_ended'
            WHEN old.offer_id IS NULL THEN 'granted' ELSE 'revoked' END AS cause
FROM {_holders_sql(RUN_TIME)} old
FULL JOIN {_holders_sql(RUN_TIME + timedelta(days=1))} new USING (offer_id, membership_id)
WHERE old.offer_id IS NULL OR new.offer_id IS NULL"""
