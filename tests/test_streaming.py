"""Tests for streaming jobs with late and duplicate rows, a restart after every batch, and one replayed batch."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from dealmill.operators.catalog import item_product_lookup
from dealmill.queries.defaults import RUN_DATE, RUN_TIME, STORE
from dealmill.streaming import jobs
from dealmill.streaming.runner import STATE_SETTINGS, read_table_stream
from tests.tables import action, make_df, offer, rows_of, make_sources


def _delete_last_commit(job) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(job.checkpoint_path, "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def deliver(spark, tmp_path):
    def run_batches(job, table: str, batches: list[list[tuple]], *job_args) -> None:
        landing_path = str(tmp_path / "landing")
        for batch_index, rows in enumerate(batches):
            if batch_index == len(batches) - 1:
                _delete_last_commit(job)
            make_df(spark, table, rows).coalesce(1).write.mode("append").parquet(
                landing_path
            )
            job.start(
                read_table_stream(spark, table, landing_path, files_per_batch=1),
                *job_args,
            ).awaitTermination()

    return run_batches


def test_audience_moves_to_large_tier_when_count_exceeds_threshold(
    spark, tmp_path, deliver
):
    offers = make_df(
        spark,
        "offers",
        [offer(1, "TIO"), offer(2, "Tetris"), offer(3), offer(4, "TIO")],
    )
    job = jobs.AudienceTiersStream(spark, tmp_path)
    batches = [
        [(1, "a"), (2, "a"), (3, "a")],
        [(1, "a"), (404, "a")],
        [(1, None), (2, "b")],
    ]
    deliver(job, "member_offers", batches, offers, RUN_TIME, 2)
    assert rows_of(job.read()) == [(1, 3, "large"), (2, 2, "small")]
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


def test_grants_are_consumed_when_no_offer_is_eligible(spark, tmp_path, deliver):
    job = jobs.AudienceTiersStream(spark, tmp_path)
    deliver(
        job,
        "member_offers",
        [[(1, "a")], [(1, "b")]],
        make_df(spark, "offers", [offer(1)]),
        RUN_TIME,
    )
    assert job.read().isEmpty()


def test_late_items_are_merged_into_existing_offer(spark, tmp_path, deliver):
    sources = make_sources(
        spark,
        offers=[offer(1), offer(2, "TIO")],
        item_products=[("p", 9)],
        products=[("p", "ACTIVE")],
    )
    job = jobs.OfferItemsStream(spark, tmp_path)
    batches = [
        [(1, 9, "", None), (2, 9, "", None)],
        [(1, 9, None, None), (1, 5, None, ""), (1, None, "x", None)],
    ]
    deliver(
        job,
        "offer_items",
        batches,
        sources.offers,
        item_product_lookup(*sources.catalog),
        RUN_TIME,
    )
    assert rows_of(job.read()) == [
        ("1", [(5, "", "", "missing"), (9, "p", "DiscountedItem", "normal")])
    ]


def test_weekly_markdowns_are_deduplicated_and_grouped_by_event_time(
    spark, tmp_path, deliver
):
    sunday = date(2025, 6, 15)
    monday = date(2025, 6, 16)
    old_date = date(2020, 1, 1)
    duplicate_row = action("MD", 1, "5.00", start=sunday, end=None)
    batches = [
        [duplicate_row, action("MD", 1, "4.00", start=monday)],
        [
            duplicate_row,
            action("MD", 2, "7.00", start=sunday),
            action("MD", None, None, start=old_date),
        ],
    ]
    job = jobs.WeeklyMarkdownsStream(spark, tmp_path)
    deliver(job, "retail_actions", batches)
    assert rows_of(job.read()) == [
        (STORE, date(2019, 12, 30), 1, None, None),
        (STORE, date(2025, 6, 9), 2, Decimal(5), Decimal(7)),
        (STORE, monday, 1, Decimal(4), Decimal(4)),
    ]


def test_clearance_join_emits_each_pair_once_regardless_of_arrival_order(
    spark, tmp_path, deliver
):
    batches = [
        [action("BP", 1, "10.00"), action("MD", 1, "9.00"), action("MD", 2, "3.00")],
        [
            action("MD", 1, "9.00"),
            action("BP", 2, "5.00"),
            action("BP", 2, "5.00", store=7),
        ],
    ]
    job = jobs.ClearancePairsStream(spark, tmp_path)
    deliver(job, "retail_actions", batches, RUN_DATE)
    assert rows_of(job.read().select("itemnbr", "discount")) == [(1, 1), (1, 1), (2, 2)]


def test_each_recommendation_row_produces_one_payload(spark, tmp_path, deliver):
    job = jobs.PayloadsStream(spark, tmp_path)
    deliver(job, "recommendations", [[(1, "a,b"), (None, None)], [(1, "a,b")]], 0)
    assert rows_of(job.read().select("data.items.p")) == [
        ([],),
        (["a", "b"],),
        (["a", "b"],),
    ]
