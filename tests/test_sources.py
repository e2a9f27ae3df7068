"""Tests for readers, writers and the shared work directory."""

from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, to_json

from dealmill.operators.conform import SchemaError
from dealmill.plans.feeds import SavingsFeeds
from dealmill.queries.defaults import RUN_TIME, STORE
from dealmill.schemas import ITEM_PRODUCTS
from dealmill.sources.jdbc import compute_split_points, scan_jdbc_query
from dealmill.sources.json_files import write_stage_dump
from dealmill.sources.parquet import write_parquet, write_dated_parquet
from dealmill.sources.storage import Location
from dealmill.sources.tables import Sources
from dealmill.sources.warehouse import named_tables, scan_warehouse_query
from dealmill.sources.workspace import (
    get_checkpoint_root,
    materialize,
    create_work_folder,
    work_scope,
)
from tests.tables import action, collect_column, make_df, offer, rows_of

GRANTS = [
    (offer_id, member_id)
    for offer_id in [*range(400), -7, 2**40, None]
    for member_id in ("", " ", None)
]


@pytest.fixture(scope="module")
def database(spark):
    """Create an embedded, in-memory Derby database visible only to this process."""
    spark.sparkContext._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid4().hex};create=true"
    make_df(spark, "OFFER_ID bigint, MEMBERSHIP_ID string", GRANTS).write.jdbc(
        url, "grants"
    )
    return {"url": url}


@pytest.mark.parametrize("readers", [1, 2, 5])
def test_jdbc_scan_reads_each_row_once_into_balanced_partitions(
    spark, database, readers
):
    df = scan_jdbc_query(spark, database, "SELECT * FROM grants", "offer_id", readers)
    assert rows_of(df) == rows_of(make_df(spark, "member_offers", GRANTS))
    partition_sizes = collect_column(
        df.selectExpr("spark_partition_id() AS reader").groupBy("reader").count(),
        "count",
    )
    assert len(partition_sizes) == readers
    assert max(partition_sizes) < 1.2 * len(GRANTS) / readers


@pytest.mark.parametrize("hot_key", [77, None])
def test_jdbc_scan_splits_hot_key_across_partitions(spark, database, hot_key):
    # The synthetic member IDs contain a quote and a backslash that must never be interpolated into SQL.
    grants = [*GRANTS, *((hot_key, f"{member:05}' --\\") for member in range(2000))]
    table = f"grants_{hot_key}"
    make_df(spark, "OFFER_ID bigint, MEMBERSHIP_ID string", grants).write.jdbc(
        database["url"], table
    )
    sortable_member_expr = "CAST(membership_id AS VARCHAR(20))"
    df = scan_jdbc_query(
        spark, database, f"SELECT * FROM {table}", "offer_id", 8, sortable_member_expr
    )
    assert rows_of(df) == rows_of(make_df(spark, "member_offers", grants))
    partition_sizes = collect_column(
        df.selectExpr("spark_partition_id() AS reader").groupBy("reader").count(),
        "count",
    )
    assert len(partition_sizes) <= 9 and max(partition_sizes) < 1.2 * len(grants) / 8


@pytest.mark.parametrize(
    "condition, count", [("1 = 0", 0), ("1 = 1", len(GRANTS)), ("offer_id = 3", 3)]
)
def test_jdbc_scan_keeps_all_rows_when_secondary_split_column_is_null(
    spark, database, condition, count
):
    query = (
        f"SELECT offer_id, CAST(NULL AS BIGINT) AS item FROM grants WHERE {condition}"
    )
    assert (
        scan_jdbc_query(spark, database, query, "offer_id", 4, "item").count() == count
    )


def test_jdbc_scan_keeps_all_rows_when_split_column_is_null(spark, database):
    assert (
        scan_jdbc_query(
            spark, database, "SELECT * FROM grants WHERE offer_id IS NULL", "offer_id"
        ).count()
        == 3
    )


@given(st.sets(st.integers(-(2**63), 2**63 - 1), min_size=1), st.integers(2, 20))
def test_split_points_partition_distinct_keys_evenly(keys, num_partitions):
    split_points = compute_split_points(
        [(key, key, 1) for key in sorted(keys)], num_partitions
    )
    partition_ids = [
        sum(split_point <= key for split_point in split_points) for key in keys
    ]
    assert max(map(partition_ids.count, partition_ids)) <= -(
        -len(keys) // num_partitions
    )


def test_warehouse_scan_validates_result_schema(spark):
    with named_tables(
        spark, links=make_df(spark, "item_products", [])
    ) as table_names, pytest.raises(SchemaError):
        scan_warehouse_query(
            spark, "SELECT prod_id FROM $links", table_names, ITEM_PRODUCTS
        )
    assert not spark.catalog.tableExists(table_names["links"])


def test_warehouse_scan_rejects_sql_injection_in_table_name(spark):
    with pytest.raises(ValueError, match="not a table name"):
        scan_warehouse_query(
            spark, "SELECT * FROM $links", {"links": "a` UNION SELECT 1"}
        )


def test_sources_are_configurable_per_table(spark, database, small_dir):
    connector_settings = {"connector": "jdbc", "options": database}
    item_products_query = (
        "SELECT membership_id AS prod_id, offer_id AS item_nbr FROM grants"
    )
    sources = Sources.from_settings(
        spark,
        {
            "offers": {"reader": "parquet", "path": f"{small_dir}/offers.parquet"},
            "member_offers": {
                "reader": "jdbc",
                "connection": database,
                "query": "SELECT * FROM grants",
            },
            "item_products": {
                "reader": "warehouse",
                "query": item_products_query,
                **connector_settings,
            },
            "products": {
                "reader": "warehouse",
                "query": "SELECT 7 AS PROD_ID, 'x' AS PROD_STATUS_CD",
                "cast": True,
            },
        },
    )
    assert not sources.offers.isEmpty()
    assert sources.member_offers.count() == sources.item_products.count() == len(GRANTS)
    assert rows_of(sources.products) == [("7", "x")]
    with pytest.raises(ValueError, match="where to read offer_items"):
        sources.offer_items.count()


def test_jdbc_source_returns_only_active_offers_and_their_child_rows(spark, database):
    second = timedelta(seconds=1)
    offers = [
        offer(1, end=RUN_TIME, labels=["é", None]),
        offer(2, "TIO", start=RUN_TIME),
    ]
    offers += [
        offer(3, end=RUN_TIME - second),
        offer(4, start=RUN_TIME + second),
        offer(5, "TIO "),
        offer(6, end=None),
    ]
    array_columns = ["applicable_channel", "club_list", "labels"]
    offers = make_df(spark, "offers", offers)
    serialized_df = offers.withColumns({name: to_json(name) for name in array_columns})
    serialized_df.toDF(*map(str.upper, serialized_df.columns)).write.jdbc(
        database["url"], "offers"
    )
    jdbc_settings = {
        "reader": "jdbc",
        "connection": database,
        "split_column": "offer_id",
    }
    settings = {
        "offers": {
            **jdbc_settings,
            "query": "SELECT * FROM offers",
            "json_columns": array_columns,
        },
        "member_offers": {**jdbc_settings, "query": "SELECT * FROM grants"},
    }
    for run_time, active_offer_ids in [(RUN_TIME, [1, 2]), (RUN_TIME + second, [2, 4])]:
        tables = SavingsFeeds(Sources.from_settings(spark, settings), run_time).tables
        assert rows_of(tables.offers) == rows_of(
            offers.where(col("offer_id").isin(active_offer_ids))
        )
        assert collect_column(tables.member_offers, "offer_id") == sorted(
            active_offer_ids * 3
        )


def test_warehouse_source_excludes_other_stores_and_expired_markdowns(spark):
    ended = {"end": date(2025, 6, 14)}
    expected = [
        action("BP", 1, "5.00", **ended),
        action("MD", 2, "4.00", start=date(2025, 6, 15), end=date(2025, 6, 15)),
    ]
    excluded = [
        action("MD", 3, "4.00", **ended),
        action("BP", 4, "5.00", store=7),
        action("TP", 5, "1.00"),
    ]
    with named_tables(
        spark, actions=make_df(spark, "retail_actions", expected + excluded)
    ) as table_names:
        settings = {
            "retail_actions": {
                "reader": "warehouse",
                "query": "SELECT * FROM $actions",
                "tables": table_names,
            }
        }
        tables = SavingsFeeds(
            Sources.from_settings(spark, settings), RUN_TIME, [STORE]
        ).tables
        assert rows_of(tables.retail_actions) == expected


def test_write_dated_parquet_appends_to_or_overwrites_one_date(spark, tmp_path):
    df, today = spark.range(10), date(2025, 6, 15)
    yesterday_path = write_dated_parquet(df, tmp_path, date(2025, 6, 14))
    write_dated_parquet(df, tmp_path, today)
    assert spark.read.parquet(write_dated_parquet(df, tmp_path, today)).count() == 20

    overwritten_df = spark.read.parquet(
        write_dated_parquet(df, tmp_path, today, replace=True, files=2)
    )
    assert (overwritten_df.count(), len(overwritten_df.inputFiles())) == (10, 2)
    assert spark.read.parquet(yesterday_path).count() == 10


def test_write_parquet_backs_up_previous_output_and_preserves_data_on_failure(
    spark, tmp_path
):
    path = tmp_path / "table"
    write_parquet(spark.range(3), path)
    assert write_parquet(spark.range(5), path).count() == 5
    (backup_path,) = (tmp_path / "_replaced").iterdir()
    assert spark.read.parquet(str(backup_path)).count() == 3

    with pytest.raises(Exception, match="made-up failure"):
        write_parquet(
            spark.range(1).selectExpr("string(raise_error('made-up failure')) AS id"),
            path,
        )
    assert spark.read.parquet(str(path)).count() == 5


def test_write_parquet_refuses_to_overwrite_unrelated_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_parquet(spark.range(3), tmp_path)
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_stage_dumps_keep_null_fields(spark, tmp_path):
    write_stage_dump(make_df(spark, "products", [("p", None)]), tmp_path / "stage")
    assert collect_column(spark.read.text(f"{tmp_path}/stage"), "value") == [
        '{"prod_id":"p","prod_status_cd":null}'
    ]


def test_materialize_writes_under_checkpoint_root(spark):
    root = Path(get_checkpoint_root(spark).removeprefix("file:"))
    assert all(
        str(root) in file for file in materialize(spark.range(3), "test").inputFiles()
    )


def test_work_scope_deletes_only_folders_created_within_it(spark):
    before = create_work_folder(spark, "test")
    with work_scope(spark):
        within = create_work_folder(spark, "test")
        assert materialize(spark.range(3), "test").count() == 3
    after = create_work_folder(spark, "test")
    assert [Location(spark, path).exists() for path in (before, within, after)] == [
        True,
        False,
        True,
    ]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(session)
