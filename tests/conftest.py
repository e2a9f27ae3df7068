import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from dealmill.operators import skew
from dealmill.session import build_session
from tests import tables

pytest.register_assert_rewrite("tests.oracle")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("dealmill-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def set_conf(name: str, value: object) -> None:
        original_settings.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Force large-table query plans by disabling small-scan handling, auto broadcast and partition coalescing."""
    monkeypatch.setattr(skew, "SMALL_SCAN_BYTES", 1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture
def written_plans(monkeypatch, capsys) -> list[str]:
    """Capture the physical plan of every subsequent DataFrame write."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan_and_init(writer, df):
        df.explain()
        plans.append(capsys.readouterr().out)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan_and_init)
    return plans


def _get_table_folder(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_table_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_table_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, small_dir) -> str:
    """Extend the small dataset with handwritten and randomly generated edge-case rows."""
    folder = tmp_path_factory.mktemp("awkward")
    return tables.write_tables(
        folder,
        tables.EDGE_CASE_ROWS,
        tables.generate_colliding_rows(seed=1),
        beside=small_dir,
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return tables.write_tables(tmp_path_factory.mktemp("empty"))
