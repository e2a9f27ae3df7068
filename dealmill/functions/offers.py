"""Business rules for classifying offers and their audiences. All codes are compared by exact match."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, coalesce, concat, isnan, lit, when

# Offer source codes: broad-reach offers apply to everyone, personalized offers to targeted members.
BROADREACH_SOURCES = ("BROADREACH",)
PERSONALIZED_SOURCES = ("Tetris", "TIO")
PUBLISHED_SOURCES = BROADREACH_SOURCES + PERSONALIZED_SOURCES

# Discount types supported by downstream consumers of the savings feeds.
AMOUNT_TYPES = ("DOLLAR_OFF_EACH", "AMOUNT_OFF")
PERCENT_TYPE = "PERCENT_OFF"
DISCOUNT_TYPES = (*AMOUNT_TYPES, PERCENT_TYPE)

# Maps offer labels to event tags, in order of precedence.
EVENT_TAGS = {"event": 2, "ISB": 1}

# Maximum number of grant rows in a small audience.
AUDIENCE_THRESHOLD = 50_000

CLEARANCE_FEED = "clearance"
BROADREACH_FEED = "broadreach"
PERSONALIZED_FEED = "personalized"
FEED_SOURCES = {
    BROADREACH_FEED: BROADREACH_SOURCES,
    PERSONALIZED_FEED: PERSONALIZED_SOURCES,
}
OFFER_FEEDS = tuple(FEED_SOURCES)
FEEDS = (CLEARANCE_FEED, *OFFER_FEEDS)


def feed_of(source: Column) -> Column:
    """Return the feed for an offer source, or null if the source is not published."""
    return coalesce(
        *(when(source.isin(*sources), feed) for feed, sources in FEED_SOURCES.items())
    )


def is_valid_value(value: Column) -> Column:
    """Check whether a discount value is positive. NaN needs its own check because Spark orders it above all numbers."""
    return (value > 0) & ~isnan(value)


def is_valid_type(
    discount_type: Column, allowed_types: Sequence[str] = DISCOUNT_TYPES
) -> Column:
    """Check whether downstream consumers support the discount type."""
    return discount_type.isin(*allowed_types)


def event_tag(labels: Column) -> Column:
    """Return the tag of the first ``EVENT_TAGS`` entry found in ``labels``, or 0 if none matches."""
    tags = (
        when(array_contains(labels, label), tag) for label, tag in EVENT_TAGS.items()
    )
    return coalesce(*tags, lit(0))


def is_member_id(membership_id: Column) -> Column:
    """Check whether an id is exactly 11 ASCII digits, ignoring leading and trailing spaces."""
    return membership_id.rlike(r"\A *+[0-9]{11} *+\z")


def audience_tier(grant_rows: Column, threshold: int = AUDIENCE_THRESHOLD) -> Column:
    """Return ``small`` if the grant row count is at or below the threshold, otherwise ``large``."""
    return when(grant_rows <= threshold, "small").otherwise("large")


def batch_of(
    feed: Column,
    offer_id: Column,
    grant_rows: Column,
    threshold: int = AUDIENCE_THRESHOLD,
) -> Column:
    """Return an offer's output batch. Small audiences share one batch, and each large audience gets its own."""
    return (
        when(feed != PERSONALIZED_FEED, feed)
        .when(audience_tier(grant_rows, threshold) == "small", "small")
        .otherwise(concat(lit("large_"), offer_id.cast("string")))
    )
