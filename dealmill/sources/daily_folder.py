"""Storage for a single run date's savings dataset.

The layout is ``root/yyyy-MM-dd/feed=.../batch=.../part-*.parquet``, so any Parquet reader can load a date as
one table, feeds can be reprocessed independently, and large audiences are stored in separate files.
"""

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dealmill.operators.conform import conform, empty_dataframe
from dealmill.schemas import PARTITIONED_SAVINGS
from dealmill.sources.parquet import get_dated_path
from dealmill.sources.storage import (
    STAGING,
    Location,
    append_to_folder,
    resolve_read_path,
    complete_pending_swap,
    new_staging_path,
    commit_staged_folder,
)

PARTITION_COLUMNS = ("feed", "batch")
COMPLETION_MARKER_DIR = "_complete"


def _append_partitioned(records: DataFrame, folder: Location) -> None:
    conform(records, PARTITIONED_SAVINGS).write.partitionBy(*PARTITION_COLUMNS).mode(
        "append"
    ).parquet(str(folder))


class DailyFolder:
    """Output folder for one run date. Feeds may append concurrently; overwrites require exclusive access."""

    def __init__(self, spark: SparkSession, root: str, run_date: date):
        self.spark = spark
        self.run_date = run_date
        self.path = Location(spark, get_dated_path(root, run_date))
        self.root = self.path.parent

    def _content(self) -> Location:
        return resolve_read_path(self.root, self.path.name)

    def read(self) -> DataFrame:
        """Read all records for the run date, including the ``feed`` and ``batch`` partition columns."""
        read_path = self._content()
        if not read_path.exists():
            return empty_dataframe(self.spark, PARTITIONED_SAVINGS)
        return self.spark.read.schema(PARTITIONED_SAVINGS).parquet(str(read_path))

    def append(self, *feeds: DataFrame) -> DataFrame:
        """Append records that include the partition columns, and read back only the newly written files.

        Each of ``feeds`` is written separately. A union would lose their ordering and force a sort after the fan-out.
        """
        files = append_to_folder(
            self.root,
            self.path.name,
            *(partial(_append_partitioned, records) for records in feeds),
        )
        if not files:
            return empty_dataframe(self.spark, PARTITIONED_SAVINGS)
        return (
            self.spark.read.schema(PARTITIONED_SAVINGS)
            .option("basePath", str(self.path))
            .parquet(*files)
        )

    def replace_feed(self, feed: str, records: DataFrame) -> None:
        """Overwrite one feed's partition with ``records``, which must include the partition columns."""
        complete_pending_swap(self.root, self.path.name)
        with (self.root / STAGING).temporary_folder("feed") as staging_path:
            _append_partitioned(records, staging_path)
            (partition_path := staging_path / f"feed={feed}").make_folder()
            commit_staged_folder(
                self.root, f"{self.path.name}/{partition_path.name}", partition_path
            )

    def replace(self, records: DataFrame) -> None:
        """Overwrite the run date's data with ``records``, which may be derived from the existing data."""
        staging_path = new_staging_path(self.root)
        _append_partitioned(records, staging_path)
        self.adopt(staging_path, self.complete_feeds())

    def adopt(self, staging_path: Location, complete_feeds: Iterable[str]) -> None:
        """Commit a fully written staging folder as the run date's data, marking the given feeds complete."""
        staging_path.make_folder()
        for feed in complete_feeds:
            (staging_path / COMPLETION_MARKER_DIR / feed).publish_text("")
        commit_staged_folder(self.root, self.path.name, staging_path)

    def complete_feeds(self) -> set[str]:
        """Return the feeds that have a completion marker."""
        return {
            name
            for name in (self._content() / COMPLETION_MARKER_DIR).names()
            if not name.startswith(".")
        }

    def mark_complete(self, feed: str) -> None:
        """Write a feed's completion marker for the run date."""
        (self.path / COMPLETION_MARKER_DIR / feed).publish_text("")
