"""Parse the tab-separated text export of joined offer rows.

The export encodes nulls as ``NULL``, arrays as ``{a,b}`` and timestamps as ``yyyy-MM-dd HH:mm:ss``, with no
quoting or padding. Spark's casts are far more lenient, so each field's format is validated before casting.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    get,
    length,
    lit,
    size,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType

from dealmill.functions.times import normalize_timestamp_text, parse_timestamp_text
from dealmill.schemas import DOUBLE, JOINED_OFFERS, TEXT, TIME

NULL_TEXT = "NULL"
FIELDS = JOINED_OFFERS.names

# Maps each output timestamp column to (source field, whether to keep seconds).
EXPORT_TIMES = {
    "startDate": ("start_datetime", True),
    "endDate": ("end_datetime", True),
    "exclusiveClubStartDate": ("exclusive_club_startdate", False),
    "exclusiveClubEndDate": ("exclusive_club_enddate", False),
}

_INTEGER = r"\A-?[0-9]+\z"
_INTEGER_LIST = r"\A\{(?:(?:-?[0-9]++|NULL)(?:,(?:-?[0-9]++|NULL))*+)?\}\z"
_LONG_NUMBER = r"[{,]-?[0-9]{10}"
_NUMBER = r"\A(-?[0-9]+(\.[0-9]+)?|NaN)\z"


class _ParsedField(NamedTuple):
    """The result of parsing a field. ``value`` is only valid where ``unreadable`` is false."""

    value: Column
    unreadable: Column


def _parse_scalar(text: Column, data_type: DataType) -> Column:
    """Parse a scalar field or array element, returning null for ``NULL`` or malformed input."""
    if data_type == TEXT:
        return when(text != NULL_TEXT, text)
    if data_type == TIME:
        return parse_timestamp_text(text)
    return when(
        text.rlike(_NUMBER if data_type == DOUBLE else _INTEGER),
        text.try_cast(data_type),
    )


def _parse_field(text: Column, data_type: DataType) -> _ParsedField:
    has_value = ~text.isin(NULL_TEXT, "")
    if not isinstance(data_type, ArrayType):
        value = _parse_scalar(text, data_type)
        return _ParsedField(value, has_value & value.isNull())
    is_array = (
        text.startswith("{") & text.endswith("}")
        if data_type.elementType == TEXT
        else text.rlike(_INTEGER_LIST)
    )
    array_body = substring(text, 2, length(text) - 2)
    elements = when(text == "{}", array().cast("array<string>")).otherwise(
        split(array_body, ",")
    )
    if data_type.elementType == TEXT:
        values = transform(elements, lambda element: _parse_scalar(element, TEXT))
        return _ParsedField(when(has_value, values), has_value & ~is_array)
    # Store lists are long, so only run the per-element check if some element has enough digits to overflow.
    has_overflow = text.rlike(_LONG_NUMBER) & exists(
        elements,
        lambda element: (element != NULL_TEXT)
        & element.try_cast(data_type.elementType).isNull(),
    )
    return _ParsedField(
        when(has_value, elements.try_cast(data_type)),
        has_value & (~is_array | has_overflow),
    )


def with_fields(lines: DataFrame) -> DataFrame:
    """Add a ``fields`` array by splitting ``raw_line`` on tabs."""
    return lines.withColumn("fields", split("raw_line", "\t"))


def _field(name: str) -> Column:
    return get("fields", FIELDS.index(name))


def field_text(name: str) -> Column:
    """Return the named field from ``fields`` as a string, converting ``NULL`` to null."""
    return _parse_scalar(_field(name), TEXT)


def parse_extract(lines: DataFrame) -> DataFrame:
    """Parse lines into typed columns by ``line_id``. Invalid lines get ``raw_line`` and ``reject_reason`` instead.

    The reason is ``blank``, ``header``, ``field_count`` or the name of the first malformed field.
    """
    parsed = {
        field.name: _parse_field(_field(field.name), field.dataType)
        for field in JOINED_OFFERS
    }
    reason = (
        when(coalesce("raw_line", lit("")) == "", "blank")
        .when(_field(FIELDS[0]) == FIELDS[0], "header")
        .when(size("fields") != len(FIELDS), "field_count")
    )
    for name, field in parsed.items():
        reason = reason.when(field.unreadable, name)
    is_valid = col("reject_reason").isNull()
    values = (when(is_valid, field.value).alias(name) for name, field in parsed.items())
    validated = with_fields(lines).withColumn("reject_reason", reason)
    return validated.select(
        "line_id",
        when(~is_valid, col("raw_line")).alias("raw_line"),
        "reject_reason",
        *values
    )


def normalize_extract_times(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Normalize each line's four timestamps to the flat export's formats and count the ``malformed`` ones.

    Lines with the wrong field count are dropped. Malformed timestamps become null, or fail the job if
    ``strict`` is set.
    """
    timestamps = {
        name: normalize_timestamp_text(field_text(source), keep_seconds, strict)
        for name, (source, keep_seconds) in EXPORT_TIMES.items()
    }
    malformed_count = sum(col(name).isNull().cast("int") for name in timestamps)
    complete_lines = with_fields(lines).where(size("fields") == len(FIELDS))
    return complete_lines.withColumns(timestamps).select(
        "line_id", *timestamps, malformed_count.alias("malformed")
    )
