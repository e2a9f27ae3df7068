"""Data quality checks on the source tables, and ingestion of the offer text extract."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dealmill.operators import source_audits
from dealmill.operators.extract import FIELDS, normalize_extract_times
from dealmill.plans.intake import load_offer_extract, validate_price_actions
from dealmill.queries import sql
from dealmill.queries.defaults import RUN_TIME
from dealmill.sources.tables import Sources, Tables
from dealmill.sources.workspace import create_work_folder


def source_integrity_report(spark: SparkSession, data: Tables) -> DataFrame:
    """Count null keys, duplicate rows and orphaned rows in all eight source tables."""
    sources = Sources.of(spark, data)
    return source_audits.build_integrity_report(
        {name: getattr(sources, name) for name in source_audits.KEY_COLUMNS}
    )


def _integrity_sql(
    table: str,
    keys: list[str],
    foreign_key: str = "NULL",
    parent_keys_sql: str = "SELECT NULL",
) -> str:
    return f"""
    SELECT '{table}' AS table_name, count(*) AS total_rows,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
           count(*) FILTER ({" OR ".join(f"{key} IS NULL" for key in keys)}) AS null_key_rows,
           count(*) FILTER ({foreign_key} IS NOT NULL AND ({foreign_key} IN ({parent_keys_sql})) IS NOT true)
               AS dangling_rows
    FROM {table}"""


SOURCE_INTEGRITY_REPORT_SQL = " UNION ALL ".join(
    [
        _integrity_sql("offers", ["offer_id"]),
        _integrity_sql(
            "member_offers",
            ["offer_id", "membership_id"],
            "offer_id",
            "SELECT offer_id FROM offers",
        ),
        _integrity_sql(
            "offer_items",
            ["offer_id", "item_number"],
            "offer_id",
            "SELECT offer_id FROM offers",
        ),
        _integrity_sql(
            "club_overrides",
            ["offer_id", "club_number"],
            "offer_id",
            "SELECT offer_id FROM offers",
        ),
        _integrity_sql(
            "retail_actions",
            ["itemnbr", "clubnbr"],
            "itemnbr",
            "SELECT item_nbr FROM item_products",
        ),
        _integrity_sql(
            "item_products",
            ["prod_id", "item_nbr"],
            "prod_id",
            "SELECT prod_id FROM products",
        ),
        _integrity_sql("products", ["prod_id"]),
        _integrity_sql("recommendations", ["membership_nbr"]),
    ]
)


def price_action_validation(spark: SparkSession, data: Tables) -> DataFrame:
    """Return price actions quarantined because they would cause incorrect or missing clearance savings."""
    actions = Sources.of(spark, data).retail_actions
    output_dir = create_work_folder(spark, "prices")
    return validate_price_actions(
        actions, f"{output_dir}/clean", f"{output_dir}/quarantine"
    ).rejected


PRICE_ACTION_VALIDATION_SQL = """
SELECT *, CASE WHEN itemnbr IS NULL OR clubnbr IS NULL THEN 'null_key'
               WHEN retailtype IS NULL THEN 'bad_type'
               WHEN retailtype NOT IN ('BP', 'MD') AND upper(trim(retailtype, ' ')) IN ('BP', 'MD')
               THEN 'bad_type'
               WHEN retailamount IS NULL OR retailamount <= 0 THEN 'bad_amount'
               WHEN retailtype = 'MD' AND (effectivedate IS NULL OR expirationdate IS NULL) THEN 'null_date'
               WHEN expirationdate < effectivedate THEN 'inverted_dates' END AS reason
FROM retail_actions WHERE reason IS NOT NULL"""


def offer_eligibility_verdicts(
    spark: SparkSession, data: Tables, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Report whether each offer is published in the daily feeds and, if not, which rule excludes it."""
    sources = Sources.of(spark, data)
    return source_audits.classify_offer_eligibility(
        sources.offers, sources.member_offers, sources.offer_items, run_time
    )


OFFER_ELIGIBILITY_VERDICTS_SQL = f"""
SELECT offer_id,
       CASE WHEN {sql.BROADREACH} THEN 'broadreach' WHEN {sql.PERSONALIZED} THEN 'personalized' END AS feed,
       CASE WHEN offer_id IN (SELECT offer_id FROM {sql.published_offers_sql()}) THEN 'published'
            WHEN feed IS NULL THEN 'other_source'
            WHEN start_datetime IS NULL OR end_datetime IS NULL THEN 'no_dates'
            WHEN start_datetime > TIMESTAMP '{RUN_TIME}' THEN 'not_started'
            WHEN end_datetime < TIMESTAMP '{RUN_TIME}' THEN 'ended'
            WHEN discount_value IS NULL OR isnan(discount_value) OR discount_value <= 0 THEN 'bad_value'
            WHEN ({sql.VALID_DISCOUNT}) IS NOT true THEN 'bad_type'
            WHEN offer_id NOT IN (SELECT offer_id FROM offer_items WHERE item_number IS NOT NULL)
            THEN 'no_items'
            ELSE 'no_members' END AS verdict
FROM offers"""


def club_override_audit(spark: SparkSession, data: Tables) -> DataFrame:
    """Find store overrides that conflict with their offer or each other. The feeds publish them without validation."""
    sources = Sources.of(spark, data)
    return source_audits.find_invalid_overrides(sources.club_overrides, sources.offers)


CLUB_OVERRIDE_AUDIT_SQL = """
FROM (SELECT c.*, list_filter([
          CASE WHEN o.offer_id IS NULL THEN 'unknown_offer' END,
          CASE WHEN club_number IS NULL OR c.start_datetime IS NULL OR c.end_datetime IS NULL
               THEN 'null_field' END,
          CASE WHEN o.offer_id IS NOT NULL AND NOT list_contains(coalesce(club_list, []), club_number)
               THEN 'store_not_listed' END,
          CASE WHEN c.end_datetime < c.start_datetime THEN 'inverted' END,
          CASE WHEN c.start_datetime < o.start_datetime OR c.end_datetime > o.end_datetime
               THEN 'outside_offer' END,
          CASE WHEN count(club_number) OVER (PARTITION BY c.offer_id, club_number) > 1 THEN 'conflicting' END
      ], lambda problem: problem IS NOT NULL) AS problems
      FROM (SELECT DISTINCT * FROM club_overrides) c LEFT JOIN offers o ON o.offer_id = c.offer_id)
WHERE len(problems) > 0"""


def savings_id_collisions(spark: SparkSession, data: Tables) -> DataFrame:
    """Find store-item pairs whose clearance ids would collide without a separator."""
    return source_audits.find_savings_id_collisions(
        Sources.of(spark, data).retail_actions
    )


SAVINGS_ID_COLLISIONS_SQL = """
SELECT *, count(*) OVER (PARTITION BY savingsId) AS sharers
FROM (SELECT DISTINCT clubnbr, itemnbr, clubnbr::VARCHAR || itemnbr AS savingsId FROM retail_actions)
WHERE savingsId IS NOT NULL QUALIFY sharers > 1"""


def offer_extract_load(spark: SparkSession, data: Tables) -> DataFrame:
    """Load the text extract and return each line's typed fields or its rejection reason."""
    lines = Sources.of(spark, data).offer_extract
    output_dir = create_work_folder(spark, "extract")
    accepted, rejected = load_offer_extract(
        lines, f"{output_dir}/table", f"{output_dir}/quarantine"
    )
    return accepted.unionByName(rejected, allowMissingColumns=True).select(
        "line_id", "reject_reason", *FIELDS
    )


_FIELD_TYPES = (
    "BIGINT VARCHAR TIMESTAMP TIMESTAMP VARCHAR VARCHAR DOUBLE VARCHAR[] INT[] VARCHAR[] "
    "BIGINT VARCHAR VARCHAR VARCHAR INT TIMESTAMP TIMESTAMP"
).split()
_TYPED_FIELDS = [
    (name, f"f[{position}]", _FIELD_TYPES[position - 1])
    for position, name in enumerate(FIELDS, 1)
]
_SPLIT_LINES = "(SELECT *, string_split(raw_line, chr(9)) AS f FROM offer_extract)"


def _array_elements_sql(text: str) -> str:
    return f"CASE WHEN {text} = '{{}}' THEN [] WHEN {text} LIKE '{{%}}' THEN string_split({text}[2:-2], ',') END"


def _parse_value_sql(text: str, kind: str) -> str:
    if kind.endswith("[]"):
        return f"list_transform({_array_elements_sql(text)}, lambda e: {_parse_value_sql('e', kind[:-2])})"
    if kind == "VARCHAR":
        return f"nullif({text}, 'NULL')"
    if kind == "TIMESTAMP":
        timestamp = f"TRY_CAST({text} AS TIMESTAMP)"
        is_valid = f"strftime({timestamp}, {sql.SECONDS_FORMAT}) = {text} AND year({timestamp}) BETWEEN 1 AND 9999"
    else:
        pattern = r"-?[0-9]+(\.[0-9]+)?|NaN" if kind == "DOUBLE" else "-?[0-9]+"
        is_valid = f"regexp_full_match({text}, '{pattern}')"
    return f"CASE WHEN {is_valid} THEN TRY_CAST({text} AS {kind}) END"


def _parse_failed_sql(text: str, kind: str) -> str:
    value_failed = (
        f"{text} NOT IN ('', 'NULL') AND {_parse_value_sql(text, kind)} IS NULL"
    )
    if not kind.endswith("[]"):
        return value_failed
    element_failed = f"e <> 'NULL' AND {_parse_value_sql('e', kind[:-2])} IS NULL"
    return f"{value_failed} OR len(list_filter({_array_elements_sql(text)}, lambda e: {element_failed})) > 0"


_UNREADABLE_CASES = " ".join(
    f"WHEN {_parse_failed_sql(text, kind)} THEN '{name}'"
    for name, text, kind in _TYPED_FIELDS
)
_LOADED_VALUES = ", ".join(
    f"CASE WHEN reject_reason IS NULL THEN {_parse_value_sql(text, kind)} END AS {name}"
    for name, text, kind in _TYPED_FIELDS
)

OFFER_EXTRACT_LOAD_SQL = f"""
SELECT line_id, reject_reason, {_LOADED_VALUES}
FROM (SELECT *, CASE WHEN coalesce(raw_line, '') = '' THEN 'blank' WHEN f[1] = 'offer_id' THEN 'header'
                     WHEN len(f) <> 17 THEN 'field_count' {_UNREADABLE_CASES} END AS reject_reason
      FROM {_SPLIT_LINES})"""


def offer_time_text_normalize(
    spark: SparkSession, data: Tables, strict: bool = False
) -> DataFrame:
    """Validate the text extract's offer and override timestamps and format them for the flat export."""
    return normalize_extract_times(Sources.of(spark, data).offer_extract, strict)


def _format_timestamp_sql(text: str, pattern: str) -> str:
    return f"CASE WHEN {text} IN ('', 'NULL') THEN '' ELSE strftime({_parse_value_sql(text, 'TIMESTAMP')}, {pattern}) END"


OFFER_TIME_TEXT_NORMALIZE_SQL = f"""
SELECT *, (4 - list_count([startDate, endDate, exclusiveClubStartDate, exclusiveClubEndDate]))::INT AS malformed
FROM (SELECT line_id, {_format_timestamp_sql("f[3]", sql.SECONDS_FORMAT)} AS startDate,
             {_format_timestamp_sql("f[4]", sql.SECONDS_FORMAT)} AS endDate,
             {_format_timestamp_sql("f[16]", sql.MINUTES_FORMAT)} AS exclusiveClubStartDate,
             {_format_timestamp_sql("f[17]", sql.MINUTES_FORMAT)} AS exclusiveClubEndDate
      FROM {_SPLIT_LINES} WHERE len(f) = 17)"""
