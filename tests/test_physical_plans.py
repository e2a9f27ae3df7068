"""Tests for physical plan properties that affect performance at scale but are not visible in query results."""

import math
import re

import pytest

from dealmill.operators import skew
from dealmill.operators.catalog import join_all_products
from dealmill.operators.conform import conform
from dealmill.plans.daily import compact_day
from dealmill.plans.exports import build_joined_offer_rows
from dealmill.plans.feeds import SavingsFeeds, publish_feeds
from dealmill.queries import audiences, daily, offers, prices
from dealmill.queries.defaults import RUN_TIME, STORE
from dealmill.schemas import PARTITIONED_SAVINGS
from dealmill.sources.daily_folder import DailyFolder
from dealmill.sources.tables import Sources
from tests.tables import collect_column, member, offer, make_sources


@pytest.fixture
def plan_of(capsys, configure):
    """Capture a DataFrame's plan with auto-broadcast disabled. The tables stay small, so their scans are in the plan."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)

    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_store_type_and_date_filters_are_pushed_down_to_price_scans(
    spark, small_dir, plan_of
):
    records_df = SavingsFeeds(
        Sources.in_folder(spark, small_dir), RUN_TIME, [STORE]
    ).records(["clearance"])
    pushed_filters = [
        filters
        for filters in re.findall(r"PushedFilters: (.*)", plan_of(records_df))
        if "retailtype" in filters
    ]
    assert len(pushed_filters) == 2
    assert all(f"EqualTo(clubnbr,{STORE})" in filters for filters in pushed_filters)
    assert (
        sum(
            "LessThanOrEqual(effectivedate,2025-06-15)" in filters
            for filters in pushed_filters
        )
        == 1
    )


def test_audience_counts_prune_member_id_column(spark, small_dir, plan_of):
    for query in (
        audiences.audience_tiers,
        offers.offer_fanout_sizes,
        daily.mapping_quality_counts,
    ):
        assert "membership_id" not in plan_of(query(spark, small_dir))


def test_arrays_fan_out_only_after_last_shuffle(spark, small_dir, plan_of):
    plan = plan_of(
        SavingsFeeds(Sources.in_folder(spark, small_dir), RUN_TIME).records(
            ["personalized"]
        )
    )
    nodes = plan.split("===== Subqueries")[0].split("\n\n")[1:]
    last_shuffle_index = max(
        index for index, node in enumerate(nodes) if ") Exchange" in node
    )
    assert (
        min(index for index, node in enumerate(nodes) if "array_repeat" in node)
        > last_shuffle_index
    )


@pytest.mark.parametrize(
    "feeds", [["personalized"], ["clearance", "broadreach", "personalized"]]
)
def test_daily_write_does_not_sort_or_shuffle_after_array_fanout(
    spark, small_dir, tmp_path, monkeypatch, feeds
):
    plans, original_append = [], DailyFolder.append

    def explain_and_append(folder, *dfs):
        conform(dfs[-1], PARTITIONED_SAVINGS).createOrReplaceTempView("offer_records")
        plans.append(
            spark.sql("EXPLAIN INSERT INTO filed SELECT * FROM offer_records").first()[
                0
            ]
        )
        return original_append(folder, *dfs)

    spark.sql(
        f"CREATE TABLE IF NOT EXISTS filed ({PARTITIONED_SAVINGS.toDDL()}) USING parquet PARTITIONED BY (feed, batch)"
    )
    monkeypatch.setattr(DailyFolder, "append", explain_and_append)
    publish_feeds(
        SavingsFeeds(Sources.in_folder(spark, small_dir), RUN_TIME), tmp_path, feeds
    )
    downstream_plan, _, upstream_plan = plans[0].partition("array_repeat")
    assert (
        "WriteFiles" in downstream_plan
        and not re.search("Sort |Exchange", downstream_plan)
        and "Sort " in upstream_plan
    )


def test_hot_offer_detection_reuses_counts_without_rescanning(
    spark, small_dir, as_if_large, monkeypatch
):
    scanned_keys = []
    original_hot_keys = skew.hot_keys
    monkeypatch.setattr(
        skew,
        "hot_keys",
        lambda df, keys: scanned_keys.extend(keys) or original_hot_keys(df, keys),
    )
    SavingsFeeds(Sources.in_folder(spark, small_dir), RUN_TIME).records(
        ["personalized"]
    )
    assert "itemId" in scanned_keys and "offer_id" not in scanned_keys


@pytest.mark.parametrize("broadcast_limit", [-1, "10m"])
@pytest.mark.parametrize("sizes", [(200, 600, 30), (0, 600, 30), (100_000, 1, 0)])
def test_large_offer_fanout_is_balanced_across_partitions(
    spark, configure, broadcast_limit, sizes
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    sources = make_sources(
        spark,
        offers=[offer(offer_id) for offer_id in range(20)],
        offer_items=[
            *((1, item_id, None, None) for item_id in range(sizes[1])),
            *((n, 1, None, None) for n in range(2, 20)),
        ],
        club_overrides=[(1, store_id, None, None) for store_id in range(sizes[2])],
    )
    sources.member_offers = spark.range(sizes[0]).selectExpr(
        "1L AS offer_id", f"'{member(0)}' AS membership_id"
    )
    joined_df = build_joined_offer_rows(sources, ["BROADREACH"], RUN_TIME)
    partition_sizes = collect_column(
        joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count(),
        "count",
    )
    assert sum(partition_sizes) == math.prod(size or 1 for size in sizes) + 18
    assert (
        max(partition_sizes)
        < 2 * sum(partition_sizes) / spark.sparkContext.defaultParallelism
    )


def test_product_join_distributes_skewed_item_across_partitions(spark, as_if_large):
    skewed_df = spark.range(9000).selectExpr("id", "if(id % 3 = 0, id, 1) AS itemId")
    links = [(1, "a"), (1, "b"), (3, "c")]
    joined_df = join_all_products(
        skewed_df, spark.createDataFrame(links, "item_nbr long, prod_id string")
    )
    partition_sizes = collect_column(
        joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count(),
        "count",
    )
    assert (
        sum(partition_sizes) == 2 * 6000 + 1
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


@pytest.mark.parametrize("broadcast_limit", [-1, "10m"])
def test_compaction_shuffles_full_records_once(
    spark, small_dir, tmp_path, monkeypatch, plan_of, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    publish_feeds(
        SavingsFeeds(Sources.in_folder(spark, small_dir), RUN_TIME, [STORE]),
        tmp_path,
        ["clearance"],
    )
    plans = []
    monkeypatch.setattr(
        DailyFolder,
        "replace",
        lambda folder, records_df: plans.append(plan_of(records_df)),
    )
    compact_day(DailyFolder(spark, tmp_path, RUN_TIME.date()))
    assert (
        sum(
            ") Exchange" in node and "members" in node
            for node in plans[0].split("\n\n")
        )
        == 1
    )


def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial",
        plan_of(prices.top_markdowns_per_store(spark, small_dir)),
    )


@pytest.mark.parametrize(
    "query",
    [
        daily.union_daily_savings,
        offers.personalized_offer_rows,
        offers.offer_item_overlaps,
        offers.running_offers_by_day,
        prices.clearance_offer_stacking,
        prices.markdown_base_in_force,
        audiences.audience_overlap,
    ],
)
def test_plans_use_only_equi_joins_and_no_python_udfs(spark, small_dir, plan_of, query):
    assert not re.search(
        r"CartesianProduct|NestedLoopJoin|Python", plan_of(query(spark, small_dir))
    )
