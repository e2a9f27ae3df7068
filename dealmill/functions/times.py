"""Validity checks, parsing and formatting for offer timestamps.

Offer timestamps are timezone-naive wall-clock times. ``date_format`` would convert them through the session time
zone and shift values that fall in a DST gap, so formatting uses substrings of a plain string cast instead.
"""

from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    date_add,
    date_sub,
    greatest,
    least,
    lit,
    lpad,
    make_dt_interval,
    raise_error,
    sequence,
    substring_index,
    trim,
    try_element_at,
    upper,
    when,
)

# Fixed UTC offset in hours for each time zone label. DST is not applied.
ZONE_OFFSETS = {"UTC": 0, "EST": -5, "CST": -6, "MST": -7, "PST": -8}

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Return ``moment`` as a ``timestamp_ntz`` literal, independent of the system and session time zones."""
    if moment.tzinfo is not None:
        raise ValueError(
            f"offer times carry no zone, so the run time must not either: {moment}"
        )
    return lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def is_active_at(start: Column, end: Column, moment: datetime) -> Column:
    """Check whether ``moment`` is between ``start`` and ``end``, inclusive. False if either bound is null."""
    return coalesce(timestamp_ntz_literal(moment).between(start, end), lit(False))


def _at_time_of_day(moment: Column, time_of_day: time) -> Column:
    seconds = lit(f"{time_of_day.second}.{time_of_day.microsecond:06d}").cast(
        "decimal(8,6)"
    )
    since_midnight = make_dt_interval(
        lit(0), lit(time_of_day.hour), lit(time_of_day.minute), seconds
    )
    return moment.cast("date").cast("timestamp_ntz") + since_midnight


def first_run_date(start: Column, time_of_day: time) -> Column:
    """Return the first date on which a daily run at ``time_of_day`` is at or after ``start``."""
    return date_add(
        start.cast("date"), (start > _at_time_of_day(start, time_of_day)).cast("int")
    )


def last_run_date(end: Column, time_of_day: time) -> Column:
    """Return the last date on which a daily run at ``time_of_day`` is at or before ``end``."""
    return date_sub(
        end.cast("date"), (end < _at_time_of_day(end, time_of_day)).cast("int")
    )


def days_within(
    first_date: Column, last_date: Column, range_start: date, range_end: date
) -> Column:
    """Return the dates from ``first_date`` to ``last_date`` clipped to the range, or null if there is no overlap."""
    overlaps = (
        (first_date <= last_date)
        & (first_date <= lit(range_end))
        & (last_date >= lit(range_start))
    )
    return when(
        overlaps,
        sequence(
            greatest(first_date, lit(range_start)), least(last_date, lit(range_end))
        ),
    )


def to_utc(local_ts: Column, zone_label: Column) -> Column:
    """Convert a local timestamp to UTC. Zone labels are trimmed and case-insensitive; unknown labels yield null."""
    offsets = create_map(
        *(lit(part) for entry in ZONE_OFFSETS.items() for part in entry)
    )
    return local_ts - make_dt_interval(
        hours=try_element_at(offsets, upper(trim(zone_label)))
    )


def seconds_text(moment: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return substring_index(moment.cast("string"), ".", 1)


def minutes_text(moment: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm``, truncating seconds."""
    return substring_index(moment.cast("string"), ":", 2)


def format_override_times(moment: Column, twelve_hour: bool = True) -> Column:
    """Format a store override timestamp with minute precision.

    The existing feed format uses hours 01 to 12 with no AM/PM marker, so 23:59 becomes ``11:59`` and midnight
    ``12:00``. Pass ``twelve_hour=False`` for the unambiguous 24-hour format.
    """
    if not twelve_hour:
        return minutes_text(moment)
    hour = (F.hour(moment) + 11) % 12 + 1
    minute = F.minute(moment)
    return concat(
        moment.cast("date").cast("string"),
        lit(" "),
        lpad(hour.cast("string"), 2, "0"),
        lit(":"),
        lpad(minute.cast("string"), 2, "0"),
    )


def parse_timestamp_text(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` timestamp. Other formats and invalid dates yield null."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def normalize_timestamp_text(
    text: Column, keep_seconds: bool = True, strict: bool = False
) -> Column:
    """Validate a timestamp string and format it with second or minute precision.

    Null or empty input yields ``''``. Malformed input yields null, or fails the job if ``strict`` is set.
    """
    formatter = seconds_text if keep_seconds else minutes_text
    formatted = formatter(parse_timestamp_text(text))
    if strict:
        formatted = coalesce(
            formatted, raise_error(concat(lit("malformed time: "), text))
        )
    return when(text != "", formatted).otherwise("")
