"""Tests for audience history: shuffles per load, skewed members, and recovery from a failure between its two commits."""

import random
from datetime import timedelta

import pytest

from dealmill.operators import grant_log, skew
from dealmill.plans.upserts import AudienceHistory
from tests.tables import JUNE_1, make_df, member, rows_of


def _make_grant_change(
    offer_id: int, member_number: int, change_type: str, offset_hours: int
) -> tuple:
    return (
        offer_id,
        member(member_number),
        change_type,
        JUNE_1 + timedelta(hours=offset_hours),
        1,
        None,
    )


def _periods(changes: list[tuple]) -> list[tuple]:
    closed_periods, open_periods = [], {}
    change_types = {
        (offer_id, member_id, ts): change_type
        for offer_id, member_id, change_type, ts, *_ in sorted(changes)
    }
    for (offer_id, member_id, ts), change_type in sorted(change_types.items()):
        if change_type == "GRANT":
            open_periods.setdefault((offer_id, member_id), ts)
        elif (offer_id, member_id) in open_periods:
            closed_periods.append(
                (offer_id, member_id, open_periods.pop((offer_id, member_id)), ts)
            )
    return sorted(
        [*closed_periods, *((*key, ts, None) for key, ts in open_periods.items())]
    )


def test_merge_shuffles_new_and_stored_changes_once(
    spark, tmp_path, monkeypatch, written_plans
):
    monkeypatch.setattr(skew, "ROWS_IN_MEMORY", 1)
    monkeypatch.setattr(skew, "SMALL_SCAN_BYTES", 0)
    loads = [
        [_make_grant_change(1, n, change_type, hours) for n in range(9)]
        for change_type, hours in (("GRANT", 1), ("REVOKE", 2))
    ]
    for load in loads:
        written_plans.clear()
        AudienceHistory(spark, tmp_path).merge(make_df(spark, "grant_log", load))
        non_closing_plans = "".join(
            plan for plan in written_plans if "_closing" not in plan
        )
        assert (
            sum(
                "Exchange hash" in line and "membership_id" in line
                for line in non_closing_plans.splitlines()
            )
            == 1
        )
    assert rows_of(AudienceHistory(spark, tmp_path).read()) == _periods(
        loads[0] + loads[1]
    )


def test_partitioning_skewed_members_by_day_preserves_periods(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_IN_MEMORY", 10)
    monkeypatch.setattr(grant_log, "BUSY_ROWS", 20)
    rng = random.Random(0)
    member_numbers = [rng.choice([0, 1, rng.randrange(30)]) for _ in range(300)]
    changes = [
        _make_grant_change(
            1, n, rng.choice(["GRANT", "GRANT", "REVOKE"]), 6 * rng.randrange(120)
        )
        for n in member_numbers
    ]
    skewed_df = grant_log.partition_changes(
        grant_log.filter_valid_changes(make_df(spark, "grant_log", changes))
    ).dropna()
    assert rows_of(skewed_df.select("membership_id").distinct()) == [
        (member(0),),
        (member(1),),
    ]
    for end in (100, 200, 300):
        assert AudienceHistory(spark, tmp_path).merge(
            make_df(spark, "grant_log", changes[end - 100 : end])
        )
        assert rows_of(AudienceHistory(spark, tmp_path).read()) == _periods(
            changes[:end]
        )


def test_any_next_load_repairs_periods_after_interrupted_merge(
    spark, tmp_path, monkeypatch
):
    def interrupt_merge(*args, **kwargs):
        raise InterruptedError

    initial = [_make_grant_change(1, 1, "GRANT", 10)]
    unrelated = [_make_grant_change(2, 1, "GRANT", 5)]
    interrupted = [
        _make_grant_change(1, 1, "REVOKE", 20),
        _make_grant_change(2, 1, "GRANT", 10),
    ]
    history = AudienceHistory(spark, tmp_path)
    history.merge(make_df(spark, "grant_log", initial))
    monkeypatch.setattr(history._changes, "merge", interrupt_merge)
    with pytest.raises(InterruptedError):
        history.merge(make_df(spark, "grant_log", interrupted))
    for load, applied in (
        (unrelated, initial + unrelated),
        (interrupted, initial + unrelated + interrupted),
    ):
        assert AudienceHistory(spark, tmp_path).merge(make_df(spark, "grant_log", load))
        assert rows_of(AudienceHistory(spark, tmp_path).read()) == _periods(applied)
