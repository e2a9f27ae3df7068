"""Convert legacy ARC web archives to WARC with payload deduplication, and read WARC files.

All I/O uses Spark's built-in readers and writers, so any file system works and task retries leave no orphaned
output. Each task holds one raw archive file in memory at a time; crawlers limit these to about 100 MB.
"""

import zlib
from collections.abc import Iterable, Iterator, Sequence
from posixpath import basename
from typing import NamedTuple
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, count, isnotnull, min_by, struct
from pyspark.sql.pandas.types import from_arrow_schema

from dealmill.llm.archive_formats import (
    Capture,
    digest,
    read_arc,
    read_warc,
    split_http,
    warc_record,
)
from dealmill.operators.skew import fits_broadcast, skew_aware_join
from dealmill.sources.storage import Location
from dealmill.sources.workspace import materialize

# WARC 1.1 profile URI for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http; msgtype=response"
BATCH_BYTES, BATCH_ROWS = 4 << 20, 4096
GZIP_FORMAT = 31

_COMMON_FIELDS = dict.fromkeys(
    ["path", "record_id", "record_type", "url", "date", "payload_digest"], pa.string()
)
_REVISIT_FIELDS = dict.fromkeys(["refers_to", "refers_to_url"], pa.string())
CAPTURE_SCHEMA = pa.schema(
    _COMMON_FIELDS
    | {"problem": pa.string(), "offset": pa.int64(), "payload_bytes": pa.int64()}
)
RECORD_SCHEMA = pa.schema(
    _COMMON_FIELDS
    | _REVISIT_FIELDS
    | {"payload_bytes": pa.int64(), "payload": pa.binary()}
)
GZIP_MEMBER_SCHEMA = pa.schema({"member": pa.binary()})


class ConversionResult(NamedTuple):
    """The WARC output ``folder``, and the ``path``, ``offset``, ``url`` and ``problem`` of each corrupt record."""

    folder: str
    damaged: DataFrame


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches of bounded size. Only the last value of a row may be large."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row[-1]) if isinstance(row[-1], bytes) else 0
        if buffered_bytes >= BATCH_BYTES or len(buffer) >= BATCH_ROWS:
            yield pa.record_batch(list(map(list, zip(*buffer))), schema=schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(map(list, zip(*buffer))), schema=schema)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
    return (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    )


def _read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .select("path", "content")
    )


def gzip_members(records: Iterable[bytes], level: int = 1) -> Iterator[pa.RecordBatch]:
    """Compress each record as a separate gzip ``member`` for ``write_members``, so readers can seek to it.

    Spark's text writer appends a separator to every row, so the separator supplies the member's last byte: the
    high byte of its size, normally zero. If that byte is nonzero (16 MiB or more), an empty member is appended.
    """
    members = (zlib.compress(record, level, GZIP_FORMAT) for record in records)
    zero_terminated = (
        member + zlib.compress(b"", level, GZIP_FORMAT) if member[-1] else member
        for member in members
    )
    return _to_record_batches(
        ((member[:-1],) for member in zero_terminated), GZIP_MEMBER_SCHEMA
    )


def write_members(members: DataFrame, folder: str, extension: str) -> None:
    """Write the output of ``gzip_members`` to a new folder, one file per task."""
    members.select(col("member").cast("string")).write.text(
        folder, compression="none", lineSep="\0"
    )
    output_dir = Location(members.sparkSession, folder)
    for name in output_dir.names():
        if name.endswith(".txt"):
            (output_dir / name).move_to(
                output_dir / f"{name.removesuffix('.txt')}.{extension}.gz"
            )


def _record_id(path: str, capture: Capture) -> str:
    """Return a deterministic record ID that is stable across conversions of a file with the same name."""
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{basename(path)} {capture.offset} {capture.date} {capture.url}')}>"


def index_arc_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one metadata row per record in the ARC files under ``path``. Corrupt records have ``problem`` set."""

    def to_row(file_path: str, capture: Capture) -> tuple:
        if capture.problem:
            return (
                file_path,
                None,
                None,
                capture.url,
                None,
                None,
                capture.problem,
                capture.offset,
                None,
            )
        payload = split_http(capture.block)[1]
        metadata = (
            file_path,
            _record_id(file_path, capture),
            capture.record_type,
            capture.url,
            capture.date,
        )
        return *metadata, digest(payload), None, capture.offset, len(payload)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            to_row(file_path, capture)
            for file_path, content in _rows(batches)
            for capture in read_arc(content)
        )
        return _to_record_batches(rows, CAPTURE_SCHEMA)

    return _read_binary_files(spark, path).mapInArrow(
        index_partition, from_arrow_schema(CAPTURE_SCHEMA)
    )


def _revisits_by_file(
    captures: DataFrame, precedence: Sequence[Column | str], min_bytes: int
) -> DataFrame:
    """For each file, collect the offsets of responses with duplicate payloads and the originals they refer to."""
    responses = captures.where(
        (col("record_type") == "response") & (col("payload_bytes") >= min_bytes)
    )
    first = min_by(
        struct("path", "offset", "record_id", "url", "date"),
        struct(*precedence, "path", "offset"),
    )
    originals = responses.groupBy("payload_digest").agg(
        first.alias("original"), count("*").alias("copies")
    )
    originals = materialize(
        originals.where(col("copies") > 1).drop("copies"), "originals"
    )
    joined = skew_aware_join(
        responses.select("payload_digest", "path", "offset"),
        originals,
        "payload_digest",
    )
    revisits = joined.where(
        (col("path") != col("original.path"))
        | (col("offset") != col("original.offset"))
    )
    revisit = struct("offset", "original.record_id", "original.url", "original.date")
    return revisits.groupBy("path").agg(collect_list(revisit).alias("revisits"))


def _to_warc_record(file_path: str, capture: Capture, original: dict | None) -> bytes:
    record_type, (http_headers, payload) = capture.record_type, split_http(
        capture.block
    )
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id(file_path, capture),
        "WARC-Date": capture.date,
    }
    if record_type == "warcinfo":
        warcinfo = f"format: WARC File Format 1.1\r\ndescription: converted from {capture.url}\r\n"
        return warc_record(
            fields | {"Content-Type": "application/warc-fields"}, warcinfo.encode()
        )
    fields |= {
        "WARC-Target-URI": capture.url,
        "WARC-IP-Address": None if capture.ip in ("-", "0.0.0.0") else capture.ip,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": HTTP_RESPONSE if http_headers else capture.content_type,
    }
    if original is None:
        return warc_record(fields, capture.block)
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
        "X-Payload-Length": len(payload),
    }
    return warc_record(fields, http_headers)


def convert_arc_to_warc(
    spark: SparkSession,
    arc_path: str,
    warc_folder: str,
    precedence: Sequence[Column | str] = ("date",),
    min_revisit_bytes: int = 0,
    compression_level: int = 1,
) -> ConversionResult:
    """Convert each readable record in the ARC files under ``arc_path`` to WARC, writing to a new folder.

    HTTP responses with payloads of at least ``min_revisit_bytes`` are deduplicated by payload. The first by
    ``precedence`` (over the columns of ``index_arc_files``) stays a ``response``, with ties broken by path and
    offset. The others become a ``revisit`` of it and keep only their HTTP headers. Empty payloads are not
    special-cased, and empty files produce no records. Payloads are matched by digest only, so any number of
    duplicates is supported.
    """
    captures = materialize(index_arc_files(spark, arc_path), "captures")

    def convert_file(
        file_path: str, content: bytes, revisits: list[dict] | None
    ) -> Iterator[bytes]:
        originals_by_offset = {revisit["offset"]: revisit for revisit in revisits or ()}
        readable = (capture for capture in read_arc(content) if not capture.problem)
        return (
            _to_warc_record(file_path, capture, originals_by_offset.get(capture.offset))
            for capture in readable
        )

    def convert_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return gzip_members(
            (record for row in _rows(batches) for record in convert_file(*row)),
            compression_level,
        )

    revisits = materialize(
        _revisits_by_file(captures, precedence, min_revisit_bytes), "revisits"
    )
    # Shuffle the files only if the revisits are too large to broadcast, and then use a hash join to avoid a sort.
    join_strategy = "broadcast" if fits_broadcast(revisits) else "shuffle_hash"
    files = _read_binary_files(spark, arc_path).join(
        revisits.hint(join_strategy), "path", "left"
    )
    write_members(
        files.mapInArrow(convert_partition, "member binary"), warc_folder, "warc"
    )
    return ConversionResult(
        warc_folder,
        captures.where(isnotnull("problem")).select("path", "offset", "url", "problem"),
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per record in the plain or gzipped WARC files under ``path``, including its ``payload``.

    ``payload_digest`` (unprefixed Base32 SHA-1) and ``payload_bytes`` are computed from the payload. A revisit has
    no payload and reports the values of the record it ``refers_to``. A corrupt file fails the job with a ValueError.
    """

    def to_row(file_path: str, fields: dict[str, str], block: bytes) -> tuple:
        metadata = file_path, *map(
            fields.get, ("warc-record-id", "warc-type", "warc-target-uri", "warc-date")
        )
        if fields.get("warc-type") != "revisit":
            payload = (
                split_http(block)[1] if fields.get("warc-type") == "response" else block
            )
            return *metadata, digest(payload), None, None, len(payload), payload
        declared_digest = fields.get("warc-payload-digest", "").rpartition(":")[2]
        length = fields.get("x-payload-length")
        original = map(fields.get, ("warc-refers-to", "warc-refers-to-target-uri"))
        return (
            *metadata,
            declared_digest or None,
            *original,
            int(length) if length else None,
            None,
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            to_row(file_path, *record)
            for file_path, content in _rows(batches)
            for record in read_warc(content)
        )
        return _to_record_batches(rows, RECORD_SCHEMA)

    return _read_binary_files(spark, path).mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )
