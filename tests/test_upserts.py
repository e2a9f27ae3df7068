"""Tests that upserts into persistent tables are idempotent and independent of batch order and boundaries."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from dealmill.plans.upserts import (
    AudienceHistory,
    AudienceTable,
    CurrentPrices,
    MemberCids,
    OfferHistory,
)
from dealmill.queries.defaults import RUN_DATE
from dealmill.schemas import LONG, record
from dealmill.sources import merge_table
from dealmill.sources.merge_table import MergeTable, unused_parts
from dealmill.sources.storage import Location
from tests.tables import JUNE_1, action, collect_column, make_df, member, offer, rows_of


def _make_counter_table(spark, path) -> MergeTable:
    return MergeTable(
        spark,
        path,
        record(id=LONG, n=LONG),
        lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
    )


def _make_increments_df(spark, num_keys: int):
    return spark.range(num_keys).withColumn("n", lit(1))


def test_base_is_not_compacted_until_deltas_reach_size_threshold(spark, tmp_path):
    table = _make_counter_table(spark, tmp_path)
    table.merge(_make_increments_df(spark, 20_000), "base")
    table.merge(_make_increments_df(spark, 2), "small")
    table.merge(_make_increments_df(spark, 20_000), "large")
    assert unused_parts(spark, tmp_path) == []
    assert rows_of(table.read().groupBy("n").count()) == [(2, 19_998), (3, 2)]

    table.merge(_make_increments_df(spark, 1), "folds")
    assert len(unused_parts(spark, tmp_path)) == 3
    assert rows_of(
        _make_counter_table(spark, tmp_path).read().groupBy("n").count()
    ) == [(2, 19_998), (3, 1), (4, 1)]


def test_writer_compacts_small_deltas_and_cleans_up_only_its_own_parts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merge_table, "FOLD_PARTS", 2)
    for num_keys in (20_000, 1):
        _make_counter_table(spark, tmp_path).merge(_make_increments_df(spark, num_keys))
    existing_parts = set((tmp_path / "parts").iterdir())
    table = _make_counter_table(spark, tmp_path)
    for _ in range(8):
        table.merge(_make_increments_df(spark, 1))
    assert rows_of(table.read().groupBy("n").count()) == [(1, 19_999), (10, 1)]
    assert existing_parts < set((tmp_path / "parts").iterdir())
    unused_paths = set(unused_parts(spark, tmp_path))
    assert (
        len(unused_paths) == 3
        and len(unused_paths & set(map(str, existing_parts))) == 1
    )


def test_late_events_split_shift_and_remove_stored_periods(spark, tmp_path):
    def to_ts(hours):
        return None if hours is None else JUNE_1 + timedelta(hours=hours)

    steps = [
        (
            [("GRANT", 10), ("GRANT", 14), ("REMIND", 11), ("REVOKE", None)],
            [(10, None)],
        ),
        ([("REVOKE", 50), ("GRANT", 60), ("REVOKE", 60)], [(10, 50)]),
        (
            [("REVOKE", 12), ("REVOKE", 15), ("GRANT", 16)],
            [(10, 12), (14, 15), (16, 50)],
        ),
        ([("GRANT", -30), ("REVOKE", 14)], [(-30, 12), (16, 50)]),
    ]
    logs = [
        make_df(
            spark,
            "grant_log",
            [(1, f" {member(1)}", op, to_ts(h), 1, None) for op, h in events],
        )
        for events, _ in steps
    ]
    for log, (_, periods) in zip(logs, steps):
        assert AudienceHistory(spark, tmp_path).merge(log)
        assert rows_of(AudienceHistory(spark, tmp_path).read()) == [
            (1, member(1), to_ts(start), to_ts(end)) for start, end in periods
        ]
    files_before_replay = set(tmp_path.rglob("*"))
    assert (
        not AudienceHistory(spark, tmp_path).merge(logs[0])
        and set(tmp_path.rglob("*")) == files_before_replay
    )


def test_merge_interrupted_before_commit_can_be_retried(spark, tmp_path, monkeypatch):
    def raise_interrupted(*args):
        raise InterruptedError

    _make_counter_table(spark, tmp_path).merge(_make_increments_df(spark, 1), "first")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", raise_interrupted)
        _make_counter_table(spark, tmp_path).merge(
            _make_increments_df(spark, 1), "second"
        )
    assert rows_of(_make_counter_table(spark, tmp_path).read()) == [(0, 1)]
    assert _make_counter_table(spark, tmp_path).merge(
        _make_increments_df(spark, 1), "second"
    )
    assert rows_of(_make_counter_table(spark, tmp_path).read()) == [(0, 2)]


def test_stale_writer_cannot_commit_after_concurrent_write(spark, tmp_path):
    slow_writer = _make_counter_table(spark, tmp_path)
    fast_writer = _make_counter_table(spark, tmp_path)
    fast_writer.merge(_make_increments_df(spark, 1), "fast")
    with pytest.raises(FileExistsError):
        slow_writer.merge(_make_increments_df(spark, 5), "slow")


def test_every_grant_is_counted_or_quarantined_once(spark, tmp_path):
    offers = make_df(spark, "offers", [offer(1)])
    batches = {
        "monday": [
            (1, member(1)),
            (1, f" {member(1)}"),
            (1, "UNKNOWN"),
            (404, member(1)),
        ],
        "tuesday": [(1, member(1)), (1, member(2)), (1, None)],
    }
    applied = [
        AudienceTable(spark, tmp_path).merge(
            batch_id, make_df(spark, "member_offers", batches[batch_id]), offers
        )
        for batch_id in ("tuesday", "monday", "tuesday")
    ]
    table = AudienceTable(spark, tmp_path)
    assert applied == [True, True, False]
    assert rows_of(table.read()) == [(1, member(1), 3), (1, member(2), 1)]
    assert rows_of(table.quarantined()) == [
        (1, None, "malformed_member_id", "tuesday"),
        (1, "UNKNOWN", "malformed_member_id", "monday"),
        (404, member(1), "unknown_offer", "monday"),
    ]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0, 1)])
def test_upsert_keeps_latest_price_regardless_of_arrival_order(spark, tmp_path, order):
    latest_price = action("BP", 1, "9.00", start=date(2025, 6, 2), end=date(2025, 6, 3))
    batches = [
        [latest_price, action("BP", 1, "99.00", start=date(2025, 6, 16))],
        [
            action("BP", 1, "50.00"),
            action("BP", 1, "9.00", start=date(2025, 6, 2), end=None),
        ],
        [
            action("BP", 1, "8.00", start=date(2025, 6, 2)),
            action("MD", 1, "5.00"),
            action("TP", 1, "1.00"),
        ],
    ]
    for batch_id, index in enumerate(order):
        CurrentPrices(spark, tmp_path).merge(
            str(batch_id), make_df(spark, "retail_actions", batches[index]), RUN_DATE
        )
    assert rows_of(CurrentPrices(spark, tmp_path).read()) == [
        latest_price,
        action("MD", 1, "5.00"),
    ]


def _make_feed_df(spark, **discounts: int):
    rows = [
        (savings_id, "TIO", Decimal(discount))
        for savings_id, discount in discounts.items()
    ]
    return make_df(
        spark, "savingsId string, savingsType string, discountValue decimal(38,9)", rows
    )


@pytest.mark.parametrize("order", [(13, 14, 15, 14), (15, 13, 14), (13, 15, 14)])
def test_offers_are_updated_deactivated_and_reactivated(spark, tmp_path, order):
    feeds = {
        13: _make_feed_df(spark, back=1, gone=1, kept=1),
        14: _make_feed_df(spark, gone=2, kept=2),
        15: _make_feed_df(spark, back=3, kept=3),
    }
    for day in order:
        OfferHistory(spark, tmp_path).merge(date(2025, 6, day), feeds[day])
    history = OfferHistory(spark, tmp_path).read()
    summary = history.selectExpr(
        "savingsId",
        "discountValue",
        "day(first_seen)",
        "day(last_seen)",
        "days_seen",
        "live",
    )
    assert rows_of(summary) == [
        ("back", 3, 13, 15, 2, True),
        ("gone", 2, 13, 14, 2, False),
        ("kept", 3, 13, 15, 3, True),
    ]


def test_empty_latest_feed_deactivates_all_offers(spark, tmp_path):
    history = OfferHistory(spark, tmp_path)
    history.merge(date(2025, 6, 14), _make_feed_df(spark, only=1))
    history.merge(date(2025, 6, 15), _make_feed_df(spark))
    assert collect_column(history.read(), "live") == [False]


def test_existing_cids_are_stable_and_new_cids_are_sequential(spark, tmp_path):
    members = make_df(
        spark, "membership_nbr bigint", [(n,) for n in [*range(50), 7, None]]
    )
    MemberCids(spark, tmp_path / "a").extend(members)
    MemberCids(spark, tmp_path / "b").extend(
        members.orderBy(desc("membership_nbr")).repartition(3)
    )
    initial_rows = rows_of(MemberCids(spark, tmp_path / "a").read())
    assert rows_of(MemberCids(spark, tmp_path / "b").read()) == initial_rows
    assert sorted(cid for _, cid in initial_rows) == list(range(1, 51))

    cids = MemberCids(spark, tmp_path / "a")
    cids.extend(members)
    cids.extend(spark.range(40, 60).toDF("membership_nbr"))
    extended_rows = rows_of(cids.read())
    assert extended_rows[:50] == initial_rows
    assert sorted(cid for _, cid in extended_rows[50:]) == list(range(51, 61))
