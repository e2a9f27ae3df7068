"""File stream source and base classes for running Structured Streaming queries."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from dealmill.schemas import SOURCE_TABLES
from dealmill.sources.merge_table import MergeTable
from dealmill.sources.workspace import work_scope

# Arbitrarily late rows must be processed, so state cannot be evicted with a watermark. Use RocksDB to
# keep state on disk instead of the heap, unless the session overrides these settings.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_table_stream(
    spark: SparkSession,
    table_name: str,
    landing_path: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a landing folder using the named source table's schema."""
    reader = spark.readStream.schema(SOURCE_TABLES[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(landing_path))


@contextmanager
def _override_session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings. Queries started inside the context retain the overrides."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class StreamJob:
    """A streaming job that stores its output and checkpoint under ``path``.

    Restarting with the same path resumes after the last committed batch. ``state_partitions`` overrides the
    session's shuffle partition count. It cannot change after the first start, and every micro-batch opens every
    partition's state store, so size it for the expected state rather than for the largest batch job.
    """

    def __init__(
        self, spark: SparkSession, path: str, state_partitions: int | None = None
    ):
        self.spark = spark
        self.output_path = f"{path}/output"
        self.checkpoint_path = f"{path}/checkpoint"
        self.state_partitions = state_partitions

    def _start(self, writer: DataStreamWriter, interval: str | None) -> StreamingQuery:
        """Trigger a micro-batch every ``interval``; if it is unset, process all available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        settings = {
            name: self.spark.conf.get(name, value)
            for name, value in STATE_SETTINGS.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = self.state_partitions
        with _override_session_settings(self.spark, settings):
            return (
                writer.option("checkpointLocation", self.checkpoint_path)
                .trigger(**trigger)
                .start()
            )


class UpsertStreamJob(StreamJob, ABC):
    """A streaming job that upserts each micro-batch of changed rows into a target table with ``schema``."""

    schema: StructType

    @staticmethod
    @abstractmethod
    def combine(df: DataFrame) -> DataFrame:
        """Merge rows that share a key. Must be idempotent, since the last batch may be replayed after a restart."""

    def _table(self) -> MergeTable:
        return MergeTable(self.spark, self.output_path, self.schema, self.combine)

    def _start_upserts(
        self,
        changes_df: DataFrame,
        interval: str | None,
        transform_batch: Callable[[DataFrame], DataFrame] | None = None,
    ) -> StreamingQuery:
        table = self._table()

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            with work_scope(self.spark):
                table.merge(transform_batch(batch_df) if transform_batch else batch_df)

        return self._start(
            changes_df.writeStream.outputMode("update").foreachBatch(merge_batch),
            interval,
        )

    def read(self) -> DataFrame:
        return self._table().read()
