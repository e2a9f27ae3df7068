"""JSON readers and writers for stage dumps, JSON Lines documents and the single comma-separated delivery file."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    left,
    length,
    lit,
    monotonically_increasing_id,
    rtrim,
    when,
)
from pyspark.sql.types import StructType

from dealmill.schemas import TEXT, extend
from dealmill.sources.storage import Location, write_folder
from dealmill.sources.workspace import materialize

SEPARATOR = ",\n"
# In indented JSON, only a top-level document has its opening brace at the start of a line.
DOCUMENT_START = "\n{"
# monotonically_increasing_id() starts each partition at a multiple of this value.
ROWS_PER_PARTITION = 2**33
FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


class ParsedDocuments(NamedTuple):
    documents: DataFrame
    unparsed: DataFrame


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines using ``schema``, failing on any malformed record."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(str(path))


def write_stage_dump(df: DataFrame, path: str, compressed: bool = False) -> DataFrame:
    """Write a stage's output as JSON Lines, preserving null fields, and read it back.

    If ``compressed`` is set, the files are gzipped. Spark decompresses them transparently on read.
    """
    writer = df.write.options(
        ignoreNullFields="false", **(FAST_GZIP if compressed else {})
    )
    write_folder(df.sparkSession, path, writer.json)
    return read_json_lines(df.sparkSession, path, df.schema)


def write_json_documents(json_df: DataFrame, path: str) -> None:
    """Write a column of JSON strings to a folder in parallel, separated by newlines."""
    write_folder(json_df.sparkSession, path, json_df.write.text)


def write_json_files(json_df: DataFrame, path: str) -> None:
    """Write a column of JSON objects to a folder as one comma-separated file per task, with no trailing comma.

    The text writer terminates every row with a line separator, so the closing brace is used as that separator
    and a comma is prepended to every row except the first in each partition.
    """
    json_col = json_df[0]
    is_first = monotonically_increasing_id() % ROWS_PER_PARTITION == 0
    output_df = json_df.select(
        concat(
            when(is_first, "").otherwise(SEPARATOR),
            left(json_col, length(json_col) - 1),
        )
    )
    write_folder(
        json_df.sparkSession,
        path,
        output_df.write.options(lineSep="}", maxRecordsPerFile=0).text,
    )


def write_single_json_file(
    json_df: DataFrame, path: str, as_array: bool = False
) -> None:
    """Write a column of JSON strings to a single new comma-separated file, with no trailing comma.

    Tasks write part files in parallel, commas included, and the file system concatenates them. The file is
    published atomically. ``as_array`` adds enclosing brackets to make it a valid JSON array.
    """
    target = Location(json_df.sparkSession, path)
    if target.exists():
        raise FileExistsError(f"{target} has already been delivered")
    with target.parent.temporary_folder("_shares") as folder:
        json_df.write.mode("append").text(
            str(folder), compression="none", lineSep=SEPARATOR
        )
        part_files = [
            file
            for name in folder.names()
            if name.startswith("part-") and (file := folder / name).size()
        ]
        if part_files:
            last_part, part_files[-1] = part_files[-1], folder / "without-last-comma"
            part_files[-1].write_copy([(last_part, last_part.size() - len(SEPARATOR))])
        if as_array:
            part_files = [folder / "opening", *part_files, folder / "closing"]
            part_files[0].write_text("[\n")
            part_files[-1].write_text("\n]")
        merged_file = folder / "whole"
        merged_file.write_concatenation(part_files)
        merged_file.move_to(target)


def read_document_texts(spark: SparkSession, path: str) -> DataFrame:
    """Read comma-separated JSON documents without enclosing brackets into a ``document`` string column.

    Files are split at document boundaries, so even a single large file is read in parallel, and a corrupt
    document does not affect adjacent ones.
    """
    fragment = col("value")
    document = when(fragment.startswith("{"), fragment).otherwise(
        concat(lit("{"), fragment)
    )
    fragments_df = spark.read.text(str(path), lineSep=DOCUMENT_START).where(
        fragment.rlike(r"\S")
    )
    return fragments_df.select(rtrim(document, lit(", \t\r\n")).alias("document"))


def read_json_documents(
    spark: SparkSession, path: str, schema: StructType
) -> ParsedDocuments:
    """Parse comma-separated documents once using ``schema``, returning corrupt records separately as raw text."""
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "unparsed"}
    parsed = from_json("document", extend(schema, unparsed=TEXT), options)
    df = materialize(
        read_document_texts(spark, path).select(parsed.alias("parsed")), "parsed"
    ).select("parsed.*")
    is_corrupt = col("unparsed").isNotNull()
    return ParsedDocuments(
        df.where(~is_corrupt).drop("unparsed"),
        df.where(is_corrupt).select("unparsed").toDF("document"),
    )
