"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from dealmill.sources.storage import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[Location | None] = ContextVar("work_scope", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary folder only in local mode."""
    sc = spark.sparkContext
    if root := spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir():
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dealmill-"))
    return sc.getCheckpointDir()


def create_work_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder on shared storage, deleted when its ``work_scope`` or the application exits."""
    if scope_folder := _scope.get():
        folder = scope_folder / f"{label}-{uuid4().hex}"
        folder.make_folder()
        return str(folder)
    return str(
        Location(spark, get_checkpoint_root(spark)).new_scratch_folder(
            f"dealmill-{label}"
        )
    )


@contextmanager
def work_scope(spark: SparkSession) -> Iterator[None]:
    """Delete work folders created in this context on exit. Long-running applications need this to free storage.

    DataFrames built inside the context cannot be used after it exits.
    """
    with Location(spark, get_checkpoint_root(spark)).temporary_folder(
        "dealmill-scope"
    ) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to Parquet on shared storage and read it back, so that it is computed only once.

    This truncates the lineage and tolerates executor loss. Unlike ``checkpoint()``, it also allows
    downstream column pruning and gives the planner accurate size statistics for broadcast decisions.
    """
    spark = df.sparkSession
    folder = create_work_folder(spark, label)
    df.write.mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
