"""A keyed Parquet table that supports incremental upserts, one load at a time."""

import json
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dealmill.operators.conform import conform, empty_dataframe
from dealmill.sources.storage import Location, OwnFolder

# Compact deltas into the base once they reach this fraction of its size.
FOLD_SHARE = 0.25
# Below that threshold, compact the deltas into one part once there are this many, without rewriting the base.
FOLD_PARTS = 32


def _read_latest_commit(folder: Location) -> dict:
    commits = [name for name in folder.names() if not name.startswith(".")]
    return json.loads((folder / commits[-1]).read_text()) if commits else {}


def unused_parts(spark: SparkSession, path: str) -> list[str]:
    """List part folders not referenced by the current table version. Delete them only while no merge is running."""
    parts = Location(spark, path) / "parts"
    active_parts = _read_latest_commit(Location(spark, path) / "commits").get(
        "parts", {}
    )
    return [f"{parts}/{name}" for name in parts.names() if name not in active_parts]


class MergeTable:
    """A merge-on-read table that supports upserts on plain Parquet.

    ``combine`` is the merge function: it reduces rows of ``schema`` to one per key, and must give the same
    result regardless of grouping or order. Each load is first written as a small delta part, so write cost
    scales with the load rather than the table; readers merge the parts. The base is rewritten only once
    the deltas reach a quarter of its size, which bounds write amplification.

    A merge takes effect when its numbered commit file is published, so an earlier failure leaves the table
    unchanged. Only one writer is supported at a time. Superseded parts are retained for active readers.
    A long-running writer, such as a stream, deletes the superseded parts it wrote at its next compaction;
    any others are listed by ``unused_parts``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        combine: Callable[[DataFrame], DataFrame],
        compression: str | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.combine = combine
        self.compression = compression
        self._parts_folder = Location(spark, path) / "parts"
        self._commits_folder = Location(spark, path) / "commits"
        latest_commit = _read_latest_commit(self._commits_folder)
        self.version: int = latest_commit.get("version", 0)
        self.loads: list[str] = latest_commit.get("loads", [])
        self._parts: dict[str, int] = latest_commit.get("parts", {})
        self._own_parts: dict[str, OwnFolder] = {}

    def _stored_rows(self, parts: Collection[str]) -> DataFrame:
        if not parts:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self._parts_folder}/{part}" for part in parts)
        )

    def _combined(self, rows: DataFrame) -> DataFrame:
        return conform(self.combine(rows), self.schema, "the merged table")

    def _parts_to_fold(self) -> list[str]:
        base_bytes, *delta_bytes = self._parts.values() or [0]
        if sum(delta_bytes) >= FOLD_SHARE * base_bytes:
            return list(self._parts)
        return list(self._parts)[1:] if len(delta_bytes) >= FOLD_PARTS else []

    def read(self) -> DataFrame:
        """Read the table, merged to one row per key."""
        rows = self._stored_rows(self._parts)
        return self._combined(rows) if len(self._parts) > 1 else rows

    def read_uncombined(self) -> DataFrame:
        """Read all parts without merging, for callers that apply the merge function in their own shuffle."""
        return self._stored_rows(self._parts)

    def merge(
        self, rows: DataFrame, load_id: str | None = None, combined: bool = False
    ) -> bool:
        """Upsert ``rows``. Return False without writing if ``load_id`` has already been committed.

        Omit ``load_id`` only if ``combine`` is idempotent. Set ``combined`` if the input already has one row
        per key; this avoids a shuffle unless compaction is due.
        """
        if load_id in self.loads:
            return False
        parts_to_compact = self._parts_to_fold()
        rows = conform(rows, self.schema, "the load")
        part = OwnFolder(self._parts_folder, "part")
        if parts_to_compact or not combined:
            rows = self._combined(
                self._stored_rows(parts_to_compact).unionByName(rows)
                if parts_to_compact
                else rows
            )
        rows.write.mode("append").parquet(str(part), compression=self.compression)

        retained_parts = {
            name: size
            for name, size in self._parts.items()
            if name not in parts_to_compact
        }
        version = self.version + 1
        parts = retained_parts | {part.name: part.size()}
        loads = self.loads if load_id is None else [*self.loads, load_id]
        commit = json.dumps({"version": version, "parts": parts, "loads": loads})
        (self._commits_folder / f"{version:012d}.json").publish_text(commit)
        if parts_to_compact:
            for name in self._own_parts.keys() - self._parts.keys():
                self._own_parts.pop(name).remove()
        self._own_parts[part.name] = part
        self.version, self._parts, self.loads = version, parts, loads
        return True
