"""Step-by-step queries for the offer job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from dealmill.functions import offers as rules
from dealmill.functions import times
from dealmill.operators import offers
from dealmill.operators.extract import field_text, with_fields
from dealmill.plans.exports import build_joined_offer_rows
from dealmill.plans.feeds import SavingsFeeds
from dealmill.queries import sql
from dealmill.queries.audits import OFFER_TIME_TEXT_NORMALIZE_SQL
from dealmill.queries.defaults import RUN_TIME
from dealmill.queries.offers import FLAT_OFFER_EXPORT_SQL
from dealmill.schemas import JOINED_OFFERS, SAVINGS
from dealmill.sources.tables import Sources


def filter_active_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offers that are active at the run time."""
    return offers.filter_active_offers(
        Sources.in_folder(spark, data_dir).offers, RUN_TIME
    )


FILTER_ACTIVE_OFFERS_SQL = f"SELECT * FROM {sql.active_offers_sql('true')}"


def filter_offer_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offers whose source is published by a feed."""
    return offers.filter_offer_source(
        Sources.in_folder(spark, data_dir).offers, rules.PUBLISHED_SOURCES
    )


FILTER_OFFER_SOURCE_SQL = f"SELECT * FROM offers WHERE {sql.EITHER_FEED}"


def filter_valid_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offers with a discount that is valid for downstream consumers."""
    return offers.filter_valid_discount(Sources.in_folder(spark, data_dir).offers)


FILTER_VALID_DISCOUNT_SQL = f"SELECT * FROM offers WHERE {sql.VALID_DISCOUNT}"


def filter_item_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item rows with a non-null item number."""
    return offers.filter_item_present(Sources.in_folder(spark, data_dir).offer_items)


FILTER_ITEM_PRESENT_SQL = "SELECT * FROM offer_items WHERE item_number IS NOT NULL"


def semi_join_offer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return member assignments for active personalized offers with a valid discount."""
    sources = Sources.in_folder(spark, data_dir)
    eligible_offers = offers.filter_discount_offers(
        sources.offers, rules.PERSONALIZED_SOURCES, RUN_TIME
    )
    return offers.semi_join_offer_ids(sources.member_offers, eligible_offers)


SEMI_JOIN_OFFER_IDS_SQL = f"""
SELECT * FROM member_offers
WHERE offer_id IN (SELECT offer_id FROM {sql.discount_offers_sql(sql.PERSONALIZED)})"""


def join_offer_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join active broad-reach offers to their child tables, one row per member, item and store override."""
    return build_joined_offer_rows(
        Sources.in_folder(spark, data_dir), rules.BROADREACH_SOURCES, RUN_TIME
    )


JOIN_OFFER_CHILDREN_SQL = (
    f"SELECT * FROM {sql.joined_rows_sql(sql.discount_offers_sql(sql.BROADREACH))}"
)


def rename_offer_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the joined offer columns to match the savings schema."""
    return offers.rename_offer_columns(join_offer_children(spark, data_dir))


RENAME_OFFER_COLUMNS_SQL = f"""
SELECT *, offer_id AS savingsId
FROM ({JOIN_OFFER_CHILDREN_SQL}) renamed(
    offer_id, savingsType, startDate, endDate, timeZone, discountType, discountValue, applicableChannels,
    clubs, labels, itemId, productId, itemType, membership_id, clubNumber, clubStartDate, clubEndDate)"""


def cast_offer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the renamed offer columns to match the savings schema."""
    return offers.cast_offer_types(rename_offer_columns(spark, data_dir))


CAST_OFFER_TYPES_SQL = f"""
SELECT * REPLACE (
    savingsId::VARCHAR AS savingsId, TRY_CAST(discountValue::VARCHAR AS DECIMAL(38, 9)) AS discountValue,
    strftime(startDate, {sql.SECONDS_FORMAT}) AS startDate, strftime(endDate, {sql.SECONDS_FORMAT}) AS endDate,
    strftime(clubStartDate, {sql.MINUTES_12_HOUR_FORMAT}) AS clubStartDate,
    strftime(clubEndDate, {sql.MINUTES_12_HOUR_FORMAT}) AS clubEndDate)
FROM ({RENAME_OFFER_COLUMNS_SQL})"""


def fill_offer_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in the typed offer rows with default values."""
    return offers.fill_offer_defaults(cast_offer_types(spark, data_dir))


FILL_OFFER_DEFAULTS_SQL = f"""
SELECT * REPLACE (
    coalesce(labels, []) AS labels, coalesce(itemType, 'DiscountedItem') AS itemType,
    coalesce(clubNumber, 0) AS clubNumber, coalesce(clubStartDate, '') AS clubStartDate,
    coalesce(clubEndDate, '') AS clubEndDate), 0::DECIMAL(38, 9) AS basePrice
FROM ({CAST_OFFER_TYPES_SQL})"""


def event_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer's labels and the event tag derived from them."""
    tag = rules.event_tag(col("labels"))
    return Sources.in_folder(spark, data_dir).offers.select(
        "offer_id", "labels", tag.alias("eventTag")
    )


EVENT_TAG_SQL = f"SELECT offer_id, labels, {sql.EVENT_TAG} AS eventTag FROM offers"


def format_override_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each store override's start and end timestamps for the feeds."""
    return Sources.in_folder(spark, data_dir).club_overrides.select(
        "offer_id",
        "club_number",
        times.format_override_times(col("start_datetime")).alias("clubStartDate"),
        times.format_override_times(col("end_datetime")).alias("clubEndDate"),
    )


FORMAT_OVERRIDE_TIMES_SQL = f"""
SELECT offer_id, club_number, strftime(start_datetime, {sql.MINUTES_12_HOUR_FORMAT}) AS clubStartDate,
       strftime(end_datetime, {sql.MINUTES_12_HOUR_FORMAT}) AS clubEndDate
FROM club_overrides"""


def normalize_timestamp_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and normalize the offer and override start times in each complete line of the text extract."""
    lines = with_fields(Sources.in_folder(spark, data_dir).offer_extract)
    offer_start = times.normalize_timestamp_text(field_text("start_datetime"))
    override_start = times.normalize_timestamp_text(
        field_text("exclusive_club_startdate"), keep_seconds=False
    )
    complete_lines = lines.where(size("fields") == len(JOINED_OFFERS))
    return complete_lines.select(
        "line_id",
        offer_start.alias("startDate"),
        override_start.alias("exclusiveClubStartDate"),
    )


NORMALIZE_TIMESTAMP_TEXT_SQL = f"""
SELECT line_id, startDate, exclusiveClubStartDate FROM ({OFFER_TIME_TEXT_NORMALIZE_SQL})"""


def project_flat_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the joined offer rows to the flat export schema, without writing them."""
    return offers.project_flat_offer(join_offer_children(spark, data_dir))


PROJECT_FLAT_OFFER_SQL = FLAT_OFFER_EXPORT_SQL


def distinct_offer_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct offer headers from the joined rows."""
    return offers.distinct_offer_headers(
        offers.normalize_offer_rows(join_offer_children(spark, data_dir))
    )


DISTINCT_OFFER_HEADERS_SQL = (
    f"SELECT {sql.offer_header_sql()} FROM {sql.published_offers_sql(sql.BROADREACH)}"
)


def nest_offer_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nested records for both offer feeds, without writing them."""
    return (
        SavingsFeeds(Sources.in_folder(spark, data_dir), RUN_TIME)
        .records(rules.OFFER_FEEDS)
        .select(*SAVINGS.names)
    )


NEST_OFFER_CHILDREN_SQL = (
    f"SELECT * FROM {sql.offer_records_sql(sql.published_offers_sql())}"
)
