"""Filter offers and normalize their headers, items, members and store overrides.

The normalization steps only transform the columns that are present. The savings feeds apply them to each table
separately, before the fan-out, and the flat exports apply them to joined rows.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, count, greatest, lit, when
from pyspark.sql.types import DataType

from dealmill.functions.offers import (
    DISCOUNT_TYPES,
    event_tag,
    is_valid_type,
    is_valid_value,
)
from dealmill.functions.savings import DEFAULT_ITEM_TYPE
from dealmill.functions.times import (
    format_override_times,
    seconds_text,
    timestamp_ntz_literal,
)
from dealmill.operators.catalog import attach_products
from dealmill.operators.skew import skew_aware_join, materialize_if_large
from dealmill.schemas import DOUBLE, FLAT_OFFER_EXPORT, MONEY, SAVINGS_HEADER

# Renames override columns to avoid name collisions when they are joined to offers.
OVERRIDE_COLUMN_NAMES = {
    "club_number": "exclusive_club_number",
    "start_datetime": "exclusive_club_startdate",
    "end_datetime": "exclusive_club_enddate",
}
# Maps source column names to savings record field names.
RECORD_COLUMN_NAMES = {
    "offer_source": "savingsType",
    "start_datetime": "startDate",
    "end_datetime": "endDate",
    "time_zone": "timeZone",
    "discount_type": "discountType",
    "discount_value": "discountValue",
    "applicable_channel": "applicableChannels",
    "club_list": "clubs",
    "item_number": "itemId",
    "product_id": "productId",
    "item_type": "itemType",
    "exclusive_club_number": "clubNumber",
    "exclusive_club_startdate": "clubStartDate",
    "exclusive_club_enddate": "clubEndDate",
}
# Default values for null item and override fields.
CHILD_DEFAULTS = {
    "itemType": DEFAULT_ITEM_TYPE,
    "clubNumber": 0,
    "clubStartDate": "",
    "clubEndDate": "",
}


def filter_offer_source(offers: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Return offers from the given sources. Matching is case- and whitespace-sensitive."""
    return offers.where(col("offer_source").isin(list(sources)))


def filter_active_offers(
    offers: DataFrame, run_time: datetime, until: datetime | None = None
) -> DataFrame:
    """Return offers active at ``run_time``, or at any time from then to ``until``. Both bounds are inclusive."""
    has_started = col("start_datetime") <= timestamp_ntz_literal(until or run_time)
    return offers.where(
        has_started & (col("end_datetime") >= timestamp_ntz_literal(run_time))
    )


def filter_valid_discount(
    offers: DataFrame, types: Sequence[str] = DISCOUNT_TYPES
) -> DataFrame:
    """Return offers with a positive discount of a type that consumers support."""
    return offers.where(
        is_valid_value(col("discount_value"))
        & is_valid_type(col("discount_type"), types)
    )


def filter_item_present(df: DataFrame) -> DataFrame:
    """Return rows with a non-null ``item_number``."""
    return df.where(col("item_number").isNotNull())


def running_offers(
    offers: DataFrame,
    sources: Sequence[str],
    run_time: datetime,
    until: datetime | None = None,
) -> DataFrame:
    """Return active offers from the given sources, regardless of their discount."""
    return filter_active_offers(filter_offer_source(offers, sources), run_time, until)


def filter_discount_offers(
    offers: DataFrame,
    sources: Sequence[str],
    run_time: datetime,
    until: datetime | None = None,
) -> DataFrame:
    """Return active offers from the given sources that have a valid discount."""
    return filter_valid_discount(running_offers(offers, sources, run_time, until))


def semi_join_offer_ids(df: DataFrame, offers: DataFrame) -> DataFrame:
    """Return rows whose ``offer_id`` is in ``offers``. The result is empty if ``offers`` is empty."""
    return skew_aware_join(
        df,
        materialize_if_large(offers.select("offer_id"), "offer-ids"),
        "offer_id",
        "left_semi",
    )


def get_offer_items(offers: DataFrame, items: DataFrame) -> DataFrame:
    """Return the item rows of ``offers`` that have a non-null ``item_number``."""
    return semi_join_offer_ids(filter_item_present(items), offers)


def with_row_count(offers: DataFrame, child_df: DataFrame, count_col: str) -> DataFrame:
    """Add each offer's row count in a child table. Aggregating first makes the join one-to-one."""
    counts = child_df.groupBy("offer_id").agg(count("*").alias(count_col))
    return offers.join(counts, "offer_id", "left").fillna({count_col: 0})


def joined_row_count(*count_cols: str) -> Column:
    """Compute the join's output row count from child row counts. A child with no rows counts as one null row."""
    product = lit(1).cast("bigint")
    for name in count_cols:
        product *= greatest(col(name), lit(1))
    return product


def rename_offer_columns(df: DataFrame) -> DataFrame:
    """Rename offer columns to their record field names, keeping ``offer_id`` as the join key alongside ``savingsId``."""
    return df.withColumnsRenamed(RECORD_COLUMN_NAMES).withColumn(
        "savingsId", col("offer_id")
    )


def cast_offer_types(
    df: DataFrame, money: DataType = MONEY, twelve_hour: bool = True
) -> DataFrame:
    """Cast renamed columns to their record types. Values that overflow the target type become null."""
    format_override = partial(format_override_times, twelve_hour=twelve_hour)
    conversions = {
        "savingsId": lambda value: value.cast("string"),
        "startDate": seconds_text,
        "endDate": seconds_text,
        "discountValue": lambda value: value.try_cast(money),
        "itemId": lambda value: value.try_cast("bigint"),
        "clubNumber": lambda value: value.try_cast("int"),
        "clubStartDate": format_override,
        "clubEndDate": format_override,
    }
    return df.withColumns(
        {
            name: conversions[name](col(name))
            for name in df.columns
            if name in conversions
        }
    )


def fill_offer_defaults(df: DataFrame) -> DataFrame:
    """Fill nulls after casting, preserving empty strings. Headers get a ``basePrice`` of 0, since offers have none."""
    columns = df.columns
    fill_exprs = {
        name: coalesce(name, lit(CHILD_DEFAULTS[name]))
        for name in columns
        if name in CHILD_DEFAULTS
    }
    if "labels" in columns:
        fill_exprs["labels"] = coalesce("labels", array())
    if "discountValue" in columns:
        fill_exprs["basePrice"] = lit(0).cast(df.schema["discountValue"].dataType)
    return df.withColumns(fill_exprs)


def normalize_offer_rows(
    df: DataFrame, money: DataType = MONEY, twelve_hour: bool = True
) -> DataFrame:
    """Rename and cast offer columns, fill defaults, and derive ``eventTag`` if there is a ``labels`` column."""
    normalized = fill_offer_defaults(
        cast_offer_types(rename_offer_columns(df), money, twelve_hour)
    )
    return (
        normalized.withColumn("eventTag", event_tag(col("labels")))
        if "labels" in df.columns
        else normalized
    )


def build_offer_item_rows(items: DataFrame, lookup: DataFrame) -> DataFrame:
    """Normalize item rows and attach products to populate the four item entry fields, keeping other columns."""
    return attach_products(normalize_offer_rows(items), lookup)


def project_flat_offer(joined: DataFrame) -> DataFrame:
    """Project joined offer rows to the flat export schema: amounts as doubles, 24-hour times and no catalog lookup."""
    normalized = normalize_offer_rows(joined, money=DOUBLE, twelve_hour=False)
    return normalized.withColumns(
        {
            "exclusiveClubStartDate": col("clubStartDate"),
            "exclusiveClubEndDate": col("clubEndDate"),
            "productId": coalesce("productId", lit("")),
            "itemType": when(col("itemType") == "", DEFAULT_ITEM_TYPE).otherwise(
                col("itemType")
            ),
            "productItemMappingStatus": lit(""),
        }
    ).select(*FLAT_OFFER_EXPORT.names)


def project_header_rows(joined: DataFrame) -> DataFrame:
    """Project joined offer rows to the header export's input: amounts as doubles, ``itemId`` and ``eventTag`` of 0."""
    normalized = normalize_offer_rows(joined.drop("labels"), money=DOUBLE)
    return normalized.withColumn("eventTag", lit(0)).select(
        *SAVINGS_HEADER.names, "itemId"
    )


def distinct_offer_headers(df: DataFrame) -> DataFrame:
    """Deduplicate savings headers. Partial aggregation removes duplicates within each partition before the shuffle."""
    return df.select(*SAVINGS_HEADER.names).distinct()
