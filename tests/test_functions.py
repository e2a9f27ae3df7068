"""Tests for column expressions against manually calculated values."""

from datetime import UTC, date, datetime, time
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import array, col

from dealmill.functions import offers, payloads, savings, times
from tests.tables import make_df


@pytest.fixture
def evaluate(spark):
    """Apply a function to columns of the given types, and return its value for each row in order."""

    def apply(function, data_types: list[str], rows: list) -> list:
        column_names = [f"c{index}" for index in range(len(data_types))]
        schema = ", ".join(
            f"{name} {data_type}"
            for name, data_type in zip(column_names, data_types, strict=True)
        )
        df = make_df(
            spark, schema, [row if len(data_types) > 1 else (row,) for row in rows]
        )
        return [
            value for (value,) in df.select(function(*map(col, column_names))).collect()
        ]

    return apply


def test_event_tag_requires_exact_label_match(evaluate):
    labels = [["ISB", "event"], ["ISB"], [None, "ISB"], ["isb", "events"], [], None]
    assert evaluate(offers.event_tag, ["array<string>"], labels) == [2, 1, 1, 0, 0, 0]


def test_only_positive_numbers_are_valid_discounts(evaluate):
    values = [8.75, 0.0, -1.0, float("nan"), None]
    assert [
        bool(is_valid)
        for is_valid in evaluate(offers.is_valid_value, ["double"], values)
    ] == [True] + [False] * 4


def test_member_ids_are_eleven_ascii_digits(evaluate):
    valid_ids = ["12345678901", "  12345678901 "]
    invalid_ids = ["1234567890", "123456789012", "12345678901\n", "١" * 11, ""]
    assert (
        evaluate(offers.is_member_id, ["string"], valid_ids + invalid_ids)
        == [True] * 2 + [False] * 5
    )


def test_audience_at_threshold_is_classified_as_small(evaluate):
    assert evaluate(offers.audience_tier, ["bigint"], [50_000, 50_001]) == [
        "small",
        "large",
    ]
    rows = [
        ("personalized", 7, 50_000),
        ("personalized", 7, 50_001),
        ("broadreach", 7, 50_001),
    ]
    assert evaluate(offers.batch_of, ["string", "bigint", "bigint"], rows) == [
        "small",
        "large_7",
        "broadreach",
    ]


def test_markdown_amount_preserves_nine_decimal_places(evaluate):
    prices = [(Decimal("1.000000001"), Decimal(1))]
    assert evaluate(savings.markdown_amount, ["decimal(38,9)"] * 2, prices) == [
        Decimal("0.000000001")
    ]


def test_separator_prevents_clearance_id_collisions(evaluate):
    keys = [(12, 345), (123, 45)]
    assert evaluate(savings.clearance_savings_id, ["bigint"] * 2, keys) == [
        "12345",
        "12345",
    ]
    delimited_ids = evaluate(
        lambda club, item: savings.clearance_savings_id(club, item, "-"),
        ["bigint"] * 2,
        keys,
    )
    assert delimited_ids == ["12-345", "123-45"]


def test_offer_product_id_takes_precedence_unless_null_or_empty(evaluate):
    product_ids = [("own", "p"), (" ", "p"), ("", "p"), (None, "p"), ("", None)]
    assert evaluate(savings.resolve_product_id, ["string"] * 2, product_ids) == [
        "own",
        " ",
        "p",
        "p",
        None,
    ]


def test_mapping_status(evaluate):
    rows = [(2, "own"), (1, "p"), (None, "own"), (None, None)]
    statuses = evaluate(savings.classify_mapping_status, ["bigint", "string"], rows)
    assert statuses == ["1-to-multiple", "normal", "normal", "missing"]


@pytest.mark.parametrize("zone", ["UTC", "America/Chicago"])
def test_override_time_formatting_is_independent_of_session_time_zone(
    evaluate, configure, zone
):
    configure("spark.sql.session.timeZone", zone)
    # 02:30 falls in Chicago's daylight saving time gap on this date.
    timestamps = [
        datetime(2025, 3, 9, *time_parts)
        for time_parts in ((23, 59, 59), (0, 0), (12, 5), (2, 30))
    ]
    formatted_12h = evaluate(times.format_override_times, ["timestamp_ntz"], timestamps)
    formatted_24h = evaluate(
        lambda timestamp: times.format_override_times(timestamp, False),
        ["timestamp_ntz"],
        timestamps,
    )
    assert formatted_12h == [
        f"2025-03-09 {time_text}" for time_text in ("11:59", "12:00", "12:05", "02:30")
    ]
    assert formatted_24h == [
        f"2025-03-09 {time_text}" for time_text in ("23:59", "00:00", "12:05", "02:30")
    ]


def test_timestamp_text_is_validated_and_normalized(evaluate):
    raw_timestamps = [
        "2024-02-29 13:05:59",
        "",
        None,
        "2025-02-29 13:05:59",
        "2/28/25 13:05",
        " 2024-02-29 13:05:59",
    ]
    normalized = evaluate(
        lambda text: times.normalize_timestamp_text(text, keep_seconds=False),
        ["string"],
        raw_timestamps,
    )
    assert normalized == ["2024-02-29 13:05", "", "", None, None, None]


def test_strict_mode_raises_only_on_malformed_timestamps(evaluate):
    def normalize_strict(text):
        return times.normalize_timestamp_text(text, strict=True)

    assert evaluate(
        normalize_strict, ["string"], ["2024-02-29 13:05:59", "", None]
    ) == ["2024-02-29 13:05:59", "", ""]
    with pytest.raises(PySparkException, match="malformed time: 2025-02-30"):
        evaluate(normalize_strict, ["string"], ["2025-02-30 00:00:00"])


def test_run_date_boundaries_are_inclusive_of_run_time(evaluate):
    timestamps = [
        datetime(2025, 6, 15, 11, 59, 59),
        datetime(2025, 6, 15, 12),
        datetime(2025, 6, 15, 12, 0, 0, 1),
    ]
    first_run_dates = evaluate(
        lambda start: times.first_run_date(start, time(12)),
        ["timestamp_ntz"],
        timestamps,
    )
    last_run_dates = evaluate(
        lambda end: times.last_run_date(end, time(12)), ["timestamp_ntz"], timestamps
    )
    assert first_run_dates == [date(2025, 6, day) for day in (15, 15, 16)]
    assert last_run_dates == [date(2025, 6, day) for day in (14, 15, 15)]


def test_rejects_timezone_aware_run_time(spark):
    with pytest.raises(ValueError, match="no zone"):
        times.timestamp_ntz_literal(datetime(2025, 6, 15, tzinfo=UTC))


def test_splits_product_lists_with_and_without_cleaning(evaluate):
    product_lists = ["a,b", "a,, b,a,", "", None]
    assert evaluate(payloads.split_product_list, ["string"], product_lists) == [
        ["a", "b"],
        ["a", "", " b", "a", ""],
        [""],
        [],
    ]
    assert evaluate(payloads.listed_products, ["string"], product_lists) == [
        ["a", "b"],
        ["a", "b", "a"],
        [],
        [],
    ]


def test_rejects_unknown_item_features(spark):
    with pytest.raises(ValueError, match="colour"):
        payloads.expand_reco_items(array(), {"colour": 1})
