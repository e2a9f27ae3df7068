"""Tests for business rules against manually calculated results, covering boundary values and nulls."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from dealmill.queries import audiences, audits, daily, offers, prices
from dealmill.queries.defaults import RUN_TIME as NOW
from dealmill.queries.defaults import STORE
from tests.tables import JUNE_1, JUNE_30, action, member, offer, rows_of, make_sources

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
ANN, BOB = member(1), member(2)
CATALOG = {
    "item_products": [("pB", 1), ("pA", 1), ("pC", 2), ("pC", 2), ("pGone", 3)],
    "products": [
        ("pA", "ACTIVE"),
        ("pB", "ACTIVE"),
        ("pC", "ACTIVE"),
        ("pGone", "active"),
    ],
}


def june(day: int) -> date:
    return date(2025, 6, day)


def items(*item_specs: tuple) -> list[tuple]:
    return [
        (offer_id, item_id, product_ids[0] if product_ids else None, None)
        for offer_id, item_id, *product_ids in item_specs
    ]


def to_decimals(*amounts: str | None) -> tuple:
    return tuple(amount and Decimal(amount) for amount in amounts)


@pytest.fixture
def run(spark):
    return lambda query, **tables: rows_of(query(spark, make_sources(spark, **tables)))


def test_store_windows_apply_club_overrides(run):
    offer_rows = [
        offer(1, end=NOW, stores=[7, 7, 8, 9, None]),
        offer(2, end=NOW - SECOND),
        offer(3, stores=None),
    ]
    overrides = [
        (1, 8, None, NOW - SECOND),
        (1, 9, NOW + HOUR, JUNE_30),
        (1, 9, NOW, None),
        (1, 5, None, None),
    ]
    assert run(
        offers.offer_store_windows, offers=offer_rows, club_overrides=overrides
    ) == [
        (1, 7, JUNE_1, NOW, False, True),
        (1, 8, JUNE_1, NOW - SECOND, True, False),
        (1, 9, NOW, JUNE_30, True, True),
    ]


def test_zone_windows_convert_local_times_to_utc(run):
    offer_rows = [
        offer(1, start=NOW, end=NOW, zone=" est "),
        offer(2, end=NOW - 8 * HOUR, zone="PST"),
    ]
    offer_rows += [offer(3, zone="CET"), offer(4, start=None, zone="UTC")]
    assert run(offers.offer_zone_windows, offers=offer_rows) == [
        (1, NOW + 5 * HOUR, NOW + 5 * HOUR, True, False),
        (2, JUNE_1 + 8 * HOUR, NOW, False, True),
        (3, None, None, True, False),
        (4, None, JUNE_30, False, False),
    ]


def test_offer_overlap_boundaries_are_inclusive(run):
    offer_rows = [
        offer(1, end=NOW),
        offer(2, start=NOW),
        offer(3, start=NOW + SECOND),
        offer(4, end=None),
        offer(5, "TIO"),
    ]
    item_rows = items(
        (1, 9),
        (1, 9),
        (2, 9),
        (3, 9),
        (4, 9),
        (5, 9),
        (1, 8),
        (3, 8),
        (1, None),
        (2, None),
    )
    assert run(
        offers.offer_item_overlaps, offers=offer_rows, offer_items=item_rows
    ) == [(1, 9, 1), (2, 9, 2), (3, 9, 1)]


def test_daily_counts_include_only_offers_active_at_noon(run):
    offer_rows = [
        offer(1, "TIO", NOW, NOW + DAY),
        offer(2, "TIO", NOW + SECOND, NOW + 2 * DAY - SECOND),
    ]
    offer_rows += [offer(3, "Tetris", NOW, None), offer(4, "tio")]
    daily_counts = run(
        offers.running_offers_by_day,
        offers=offer_rows,
        member_offers=[(1, None), (2, ANN), (2, ANN), (3, ANN)],
    )
    assert len(daily_counts) == 3 * 365
    assert [row for row in daily_counts if row[2:] != (0, 0)] == [
        (june(15), "TIO", 1, 1),
        (june(16), "TIO", 2, 3),
    ]


def test_override_audit_reports_invalid_overrides(run):
    problems_by_override = {
        (1, None, JUNE_1, JUNE_30): ["null_field"],
        (1, 8, JUNE_1 - SECOND, None): ["null_field", "outside_offer", "conflicting"],
        (1, 8, NOW, NOW - SECOND): ["inverted", "conflicting"],
        (2, 7, NOW, NOW): ["store_not_listed"],
        (9, 7, NOW, NOW): ["unknown_offer"],
    }
    offer_rows = [offer(1, stores=[7, 8]), offer(2, start=None, stores=None)]
    valid_overrides = [(1, 7, JUNE_1, JUNE_30)] * 2
    actual = run(
        audits.club_override_audit,
        offers=offer_rows,
        club_overrides=[*problems_by_override, *valid_overrides],
    )
    assert actual == [
        (*override, problems) for override, problems in problems_by_override.items()
    ]


def test_eligibility_verdict_is_first_failed_rule(run):
    cases = [
        (offer(1, "TIO ", start=None), None, "other_source"),
        (offer(2, end=None, value=None), "broadreach", "no_dates"),
        (offer(3, start=NOW + SECOND, end=JUNE_1), "broadreach", "not_started"),
        (offer(4, end=NOW - SECOND), "broadreach", "ended"),
        (offer(5, value=float("nan"), kind=None), "broadreach", "bad_value"),
        (offer(6, kind=None), "broadreach", "bad_type"),
        (offer(7, "TIO"), "personalized", "no_items"),
        (offer(8, "TIO"), "personalized", "no_members"),
        (offer(9, "Tetris", NOW, NOW), "personalized", "published"),
    ]
    tables = {
        "offer_items": items((7, None), (8, 1), (9, 1)),
        "member_offers": [(9, None)],
    }
    actual = run(
        audits.offer_eligibility_verdicts, offers=[row for row, *_ in cases], **tables
    )
    assert actual == [(row[0], feed, verdict) for row, feed, verdict in cases]


def test_source_integrity(run):
    assert run(
        audits.source_integrity_report,
        offers=[offer(1)],
        member_offers=[(1, None), (1, None), (1, ""), (2, ANN), (2, ANN)],
        offer_items=items((2, None)),
        retail_actions=[
            action("BP", None, "1.00"),
            action("BP", 1, None, store=None),
            action("MD", 2, "1.00"),
        ],
        item_products=[("p", 1), ("P", 1), (None, 3)],
        products=[("p", None), (None, "ACTIVE")],
        recommendations=[(None, "p"), (None, "p")],
    ) == [
        ("club_overrides", 0, 0, 0, 0),
        ("item_products", 3, 0, 1, 1),
        ("member_offers", 5, 2, 2, 2),
        ("offer_items", 1, 0, 1, 1),
        ("offers", 1, 0, 0, 0),
        ("products", 2, 0, 1, 0),
        ("recommendations", 2, 1, 2, 0),
        ("retail_actions", 3, 0, 2, 1),
    ]


DAILY_RUN_ROWS = {
    "offers": [offer(1, "TIO", end=NOW), offer(2, "TIO"), offer(3, "TIO", value=0.0)],
    "member_offers": [(1, ANN), (1, None), (3, ANN)],
    "offer_items": items(
        (1, 1, "own"), (1, 2), (1, 3, ""), (1, 3, " "), (1, None), (2, 1)
    ),
    "club_overrides": [(1, 7, None, None)] * 3,
    "retail_actions": [
        action("BP", 2, "9"),
        action("MD", 2, "7"),
        action("BP", 3, "9"),
        action("MD", 3, "7"),
    ]
    * 2,
    **CATALOG,
}


def test_mapping_counts_are_weighted_by_members_and_overrides(run):
    expected = [
        ("broadreach", 0, 0, 0, 0, 0),
        ("clearance", 8, 0, 4, 0, 1),
        ("personalized", 24, 6, 6, 1, 1),
    ]
    assert run(daily.mapping_quality_counts, **DAILY_RUN_ROWS) == expected


def test_source_report_includes_audiences_without_records(run):
    assert run(daily.savings_source_report, **DAILY_RUN_ROWS) == [
        ("clearance", "62792", 0, None, 4, 0, 0),
        ("clearance", "62793", 0, None, 4, 0, 4),
        ("personalized", "1", 2, "small", 24, 6, 6),
        ("personalized", "3", 1, "small", 0, 0, 0),
    ]


def test_product_index(run):
    expected = [
        (" ", 1, 0, 0, 1, june(15)),
        ("own", 1, 0, 0, 1, june(15)),
        ("pC", 1, 1, 0, 1, june(15)),
    ]
    assert run(daily.product_savings_index, **DAILY_RUN_ROWS) == expected


def test_markdown_uses_base_price_as_of_its_start_date(run):
    base_prices = [
        action("BP", 1, amount, start=june(day), end=None)
        for amount, day in [("9", 2), ("5", 4), ("6", 4)]
    ]
    markdowns = [
        action("MD", 1, "7", start=start)
        for start in (june(1), june(3), june(4), june(4), None)
    ]
    assert [
        row[2:]
        for row in run(
            prices.markdown_base_in_force, retail_actions=base_prices + markdowns
        )
    ] == [
        (june(1), 7, None, None, None),
        (june(3), 7, 9, june(2), 2),
        (june(4), 7, 6, june(4), -1),
        (june(4), 7, 6, june(4), -1),
    ]


def test_markdown_depth(run):
    actions = [
        action("BP", 1, "10", end=None),
        action("BP", 1, "20"),
        action("MD", 1, "5", end=june(15)),
    ]
    actions += [
        action("MD", 1, "20"),
        action("MD", 1, "1", start=june(16)),
        action("MD", 1, None),
    ]
    actions += [
        action("BP", 1, "0", store=7),
        action("MD", 1, "-1", store=7, start=june(15)),
    ]
    expected = [
        ("6279", 2, 1, 20, 0.625),
        ("7", 1, 1, 1, None),
        ("ALL", 3, 1, 21, 0.625),
    ]
    assert run(prices.markdown_depth_by_store, retail_actions=actions) == list(
        map(pytest.approx, expected)
    )


def test_offers_stack_on_clearance_only_in_eligible_stores(run):
    amounts = [("BP", "9"), ("MD", "7"), ("MD", "6")]
    actions = [
        action(retail_type, 1, amount, store_id)
        for store_id in (7, 8, 9)
        for retail_type, amount in amounts
    ]
    offer_rows = [
        offer(1, end=NOW, stores=[7, 7, 8]),
        offer(2, kind="PERCENT_OFF", value=10.0, stores=[7]),
    ]
    offer_rows += [offer(3, value=float("nan"), stores=[9]), offer(4, stores=None)]
    tables = {
        "offers": offer_rows,
        "offer_items": items((1, 1), (1, 1), (2, 1), (3, 1), (4, 1)),
    }
    actual = run(prices.clearance_offer_stacking, retail_actions=actions, **tables)
    assert actual == [(7, 1, 6, 2, 10.0, 2.5), (8, 1, 6, 1, None, 2.5)]


AUDIENCE_ROWS = {
    "offers": [
        offer(1, "TIO"),
        offer(2, "Tetris", NOW, NOW),
        offer(3, "TIO"),
        offer(4, "TIO", end=NOW - SECOND),
    ],
    "member_offers": [
        (3, ANN),
        (1, f" {ANN} "),
        (1, ANN),
        (2, ANN),
        (1, BOB),
        (4, BOB),
        (1, None),
        (1, "123"),
    ],
    "offer_items": items(
        (1, 1), (1, 1), (2, 1, ""), (3, 2, "own"), (4, 1), (1, None, "pC"), (2, None)
    ),
    **CATALOG,
}


def test_wallet_offers_are_sorted_by_end_time(run):
    assert run(audiences.member_offer_wallet, **AUDIENCE_ROWS) == [
        (ANN, [2, 1, 3], 3, NOW),
        (BOB, [1], 1, JUNE_30),
    ]


def test_only_distinct_active_offers_stack(run):
    assert run(audiences.member_stacked_offers, **AUDIENCE_ROWS) == [
        (ANN, 1, [1, 2], 2)
    ]


def test_audience_changes_are_reported_with_causes(run):
    offer_rows = [
        offer(1, "TIO"),
        offer(2, "TIO", start=NOW + DAY),
        offer(3, "Tetris", end=NOW),
        offer(4),
    ]
    changes = [
        (1, ANN, "GRANT", NOW),
        (1, f" {ANN}", "REVOKE", NOW + DAY),
        (1, ANN, "GRANT", NOW + DAY),
    ]
    changes += [
        (1, BOB, "GRANT", NOW + SECOND),
        (1, BOB, "REVOKE", NOW + DAY + SECOND),
        (1, BOB, "revoke", NOW + HOUR),
    ]
    changes += [(2, ANN, "GRANT", JUNE_1), (3, ANN, "GRANT", JUNE_1)]
    changes += [(3, BOB, "GRANT", None), (4, BOB, "GRANT", NOW + HOUR)]
    assert run(
        audiences.audience_day_changes,
        offers=offer_rows,
        grant_log=[(*row, 1, None) for row in changes],
    ) == [
        (1, ANN, "lost", "revoked"),
        (1, BOB, "gained", "granted"),
        (2, ANN, "gained", "offer_started"),
        (3, ANN, "lost", "offer_ended"),
    ]


def test_best_price_rounds_half_up_and_prefers_markdown_on_ties(run):
    actions = [action("BP", item_id, "10.05", end=None) for item_id in (1, 2, 3)]
    actions += [
        action("BP", 1, "99", start=june(16)),
        action("MD", 2, "5.03", end=june(15)),
        action("MD", 3, "11"),
    ]
    offer_rows = [
        offer(10, kind="PERCENT_OFF", value=50.0),
        offer(11, value=5.024),
        offer(12, value=10.046),
    ]
    item_rows = items((10, 1), (11, 1), (12, 1), (10, 2), (12, 3))
    assert run(
        prices.store_price_book,
        retail_actions=actions,
        offers=offer_rows,
        offer_items=item_rows,
    ) == [
        (STORE, 1, *to_decimals("10.05", "5.03"), "offer", 10),
        (STORE, 2, *to_decimals("10.05", "5.03"), "markdown", None),
        (STORE, 3, *to_decimals("10.05", "10.05"), "base", None),
    ]


def test_price_timeline_merges_consecutive_equal_prices_and_preserves_gaps(run):
    intervals = [
        ("BP", "9", 1, 10),
        ("BP", "9", 11, 12),
        ("BP", "8", 4, 5),
        ("MD", "7", 5, 6),
        ("MD", "7.5", 6, 6),
    ]
    intervals += [("MD", "3", 20, 20), ("MD", "1", 9, 8), ("MD", "0", 1, 30)]
    actions = [
        action(retail_type, 1, amount, start=june(start_day), end=june(end_day))
        for retail_type, amount, start_day, end_day in intervals
    ]
    assert [row[2:] for row in run(prices.price_timeline, retail_actions=actions)] == [
        (june(1), june(3), 9, None),
        (june(4), june(4), 8, None),
        (june(5), june(5), 8, 7),
        (june(6), june(6), 9, 7),
        (june(7), june(12), 9, None),
        (june(20), june(20), None, 3),
    ]
