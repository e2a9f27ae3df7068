"""Tests for restarts, backfills and compaction of the daily dataset, with failures injected at critical points."""

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date, datetime

import pytest

from dealmill.operators.savings import diff_savings
from dealmill.plans.daily import backfill, compact_day, write_pending_feeds
from dealmill.plans.feeds import SavingsFeeds
from dealmill.plans.flat_tables import flatten_day
from dealmill.queries.defaults import RUN_DATE, RUN_TIME, STORE
from dealmill.schemas import PARTITIONED_SAVINGS
from dealmill.sources.daily_folder import DailyFolder
from dealmill.sources.storage import Location
from dealmill.sources.workspace import materialize
from tests.tables import action, collect_column, member, offer, rows_of, make_sources


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@pytest.fixture(scope="module")
def savings(spark):
    sources = make_sources(
        spark,
        offers=[offer(1), offer(2, "TIO", start=datetime(2025, 6, 14, 12, 0, 1))],
        member_offers=[(2, member(1))],
        offer_items=[(1, 1, None, None), (2, 1, None, None)],
        retail_actions=[
            action("BP", 1, "9.00"),
            *[action("MD", 1, "7.00", start=date(2025, 6, 14))] * 2,
        ],
    )
    return SavingsFeeds(sources, RUN_TIME, [STORE])


@pytest.fixture(scope="module")
def records(savings):
    return materialize(savings.records().select(*PARTITIONED_SAVINGS.names), "records")


def _list_files(directory) -> set:
    return {path for path in directory.rglob("*") if path.is_file()}


def test_concurrent_appends_can_finish_out_of_order(spark, records, tmp_path):
    folder = DailyFolder(spark, tmp_path, RUN_DATE)
    started_marker = tmp_path / "started"
    resume_marker = tmp_path / "overtaken"

    def wait_for(marker):
        for _ in range(600):
            if not marker.exists():
                time.sleep(0.1)

    def pause_after_batches(batches):
        yield from batches
        started_marker.touch()
        wait_for(resume_marker)

    clearance_df = records.where("feed = 'clearance'")
    offers_df = records.where("feed != 'clearance'")
    with ThreadPoolExecutor() as pool:
        slow_future = pool.submit(
            folder.append,
            clearance_df.coalesce(1).mapInArrow(pause_after_batches, records.schema),
        )
        wait_for(started_marker)
        fast_result = folder.append(offers_df)
        assert not slow_future.done()
        resume_marker.touch()
    assert rows_of(slow_future.result()) == rows_of(clearance_df) and rows_of(
        fast_result
    ) == rows_of(offers_df)
    assert rows_of(folder.read()) == rows_of(records)


def test_flatten_day_returns_distinct_entries_with_counts(spark, records, tmp_path):
    folder = DailyFolder(spark, tmp_path / "savings", RUN_DATE)
    folder.append(records)
    tables = {
        name: rows_of(df) for name, df in flatten_day(folder, tmp_path / "flat").items()
    }
    assert [header[:2] for header in tables["headers"]] == [
        ("1", "BROADREACH"),
        ("2", "TIO"),
        ("62791", "Clearance"),
    ]
    assert (
        tables["members"] == [("TIO", "2", member(1), 1)] and tables["overrides"] == []
    )
    assert tables["stores"][1:3] == [
        ("BROADREACH", "1", STORE, 1),
        ("Clearance", "62791", STORE, 2),
    ]
    assert tables["items"][1] == (
        "Clearance",
        "62791",
        1,
        "",
        "DiscountedItem",
        "missing",
        2,
    )


def test_restart_rewrites_only_incomplete_feeds(spark, savings, records, tmp_path):
    class CrashingDailyFolder(DailyFolder):
        def mark_complete(self, feed):
            if feed == "broadreach":
                raise SimulatedCrash
            super().mark_complete(feed)

    with pytest.raises(SimulatedCrash):
        write_pending_feeds(savings, CrashingDailyFolder(spark, tmp_path, RUN_DATE))
    folder = DailyFolder(spark, tmp_path, RUN_DATE)
    assert collect_column(folder.read(), "feed") == [
        "broadreach",
        "clearance",
        "clearance",
    ]
    clearance_files = _list_files(tmp_path / "2025-06-15" / "feed=clearance")

    assert write_pending_feeds(savings, folder) == ["broadreach", "personalized"]
    assert rows_of(spark.read.parquet(f"{tmp_path}/2025-06-15")) == rows_of(records)
    assert _list_files(tmp_path / "2025-06-15" / "feed=clearance") == clearance_files

    all_files = _list_files(tmp_path)
    assert write_pending_feeds(savings, folder) == []
    assert _list_files(tmp_path) == all_files


def test_backfill_matches_daily_runs_and_leaves_other_days_unchanged(
    spark, savings, records, tmp_path
):
    folders_by_day = {
        day: DailyFolder(spark, tmp_path, date(2025, 6, day))
        for day in (12, 13, 14, 15)
    }
    folders_by_day[12].append(records)
    folders_by_day[13].append(records)
    out_of_range_files = _list_files(tmp_path / "2025-06-12")

    for _ in range(2):
        backfill(savings, tmp_path, date(2025, 6, 13), date(2025, 6, 15))
        assert collect_column(folders_by_day[13].read(), "savingsId") == ["1"]
        assert rows_of(folders_by_day[15].read()) == rows_of(records)
    daily_run_df = replace(savings, run_time=datetime(2025, 6, 14, 12)).records()
    assert rows_of(folders_by_day[14].read()) == rows_of(
        daily_run_df.select(*PARTITIONED_SAVINGS.names)
    )
    assert _list_files(tmp_path / "2025-06-12") == out_of_range_files
    assert write_pending_feeds(savings, folders_by_day[15]) == []
    assert [
        row[:3]
        for row in rows_of(
            diff_savings(folders_by_day[14].read(), folders_by_day[15].read())
        )
    ] == [("TIO", "2", "added")]


def test_backfill_clears_day_with_no_active_savings(spark, savings, records, tmp_path):
    day = date(2025, 1, 1)
    DailyFolder(spark, tmp_path, day).append(records)
    backfill(savings, tmp_path, day, day)
    assert DailyFolder(spark, tmp_path, day).read().isEmpty()


def test_compaction_removes_exact_duplicates(spark, records, tmp_path):
    folder = DailyFolder(spark, tmp_path, RUN_DATE)
    null_channels_df = records.selectExpr(
        "* EXCEPT (applicableChannels)", "NULL::array<string> AS applicableChannels"
    )
    for df in (records, records, null_channels_df):
        folder.append(df)
    folder.mark_complete("clearance")
    initial_file_count = len(folder.read().inputFiles())

    assert rows_of(compact_day(folder)) == [
        ("BROADREACH", 3, 2),
        ("Clearance", 6, 2),
        ("TIO", 3, 2),
    ]
    assert len(folder.read().inputFiles()) < initial_file_count
    assert folder.complete_feeds() == {"clearance"}
    assert rows_of(compact_day(folder)) == [
        ("BROADREACH", 2, 2),
        ("Clearance", 2, 2),
        ("TIO", 2, 2),
    ]


@pytest.mark.parametrize("moves_before_stop", [0, 1, 2])
def test_compaction_interrupted_at_any_move_loses_no_data(
    spark, records, tmp_path, monkeypatch, moves_before_stop
):
    folder = DailyFolder(spark, tmp_path, RUN_DATE)
    folder.append(records)
    original_move = Location.move_to
    remaining_moves = iter(range(moves_before_stop))

    def move_or_crash(source, target):
        if next(remaining_moves, None) is None:
            raise SimulatedCrash
        original_move(source, target)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Location, "move_to", move_or_crash)
        compact_day(folder)
    assert rows_of(folder.read().distinct()) == rows_of(records.distinct())
    compact_day(folder)
    assert rows_of(spark.read.parquet(f"{tmp_path}/2025-06-15")) == rows_of(
        records.distinct()
    )
