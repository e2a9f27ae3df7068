"""Jobs that maintain the daily savings dataset: restartable runs, backfills and compaction."""

import logging
from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    explode,
    lit,
    sha2,
    struct,
    to_json,
    xxhash64,
)

from dealmill.functions.offers import FEEDS
from dealmill.functions.times import days_within
from dealmill.operators.conform import empty_dataframe
from dealmill.operators.skew import fits_broadcast
from dealmill.plans.feeds import SavingsFeeds
from dealmill.schemas import PARTITIONED_SAVINGS, LONG, SAVINGS, TEXT, record
from dealmill.sources.daily_folder import PARTITION_COLUMNS, DailyFolder
from dealmill.sources.storage import Location, new_staging_path
from dealmill.sources.workspace import materialize

log = logging.getLogger(__name__)

COMPACTION_COUNTS = record(savingsType=TEXT, records_before=LONG, records_after=LONG)


def get_run_dates(start_date: date, end_date: date) -> list[date]:
    """Return every date from ``start_date`` to ``end_date``, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"the last run date, {end_date}, is before the first, {start_date}"
        )
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def write_pending_feeds(savings: SavingsFeeds, folder: DailyFolder) -> list[str]:
    """Write the day's feeds that are not yet marked complete, and return their names.

    Each feed overwrites any partial output from an interrupted attempt, so the run is idempotent and
    can be restarted without losing or duplicating records.
    """
    completed_feeds = folder.complete_feeds()
    pending_feeds = [feed for feed in FEEDS if feed not in completed_feeds]
    for feed in pending_feeds:
        folder.replace_feed(feed, *savings.arranged([feed]))
        folder.mark_complete(feed)
        log.info("completed the %s feed in %s", feed, folder.path)
    return pending_feeds


def backfill(
    savings: SavingsFeeds, output_root: str, start_date: date, end_date: date
) -> None:
    """Rebuild the daily folders for a date range, each as of its date at the time of day of ``savings.run_time``.

    A record is identical on every date it is published, so records are built once for the whole range and
    exploded by run date at write time. This takes no more source reads than a single-day run.
    """
    run_dates = get_run_dates(start_date, end_date)
    time_of_day = savings.run_time.time()

    def explode_run_dates(records: DataFrame) -> DataFrame:
        run_date = explode(
            days_within(col("first_run"), col("last_run"), start_date, end_date)
        )
        return records.withColumn("run_date", run_date).sortWithinPartitions(
            "run_date", *PARTITION_COLUMNS
        )

    backfill_savings = replace(
        savings,
        run_time=datetime.combine(start_date, time_of_day),
        until=datetime.combine(end_date, time_of_day),
    )
    feed_dfs = backfill_savings.arranged(arrange=explode_run_dates)
    spark = feed_dfs[0].sparkSession
    staging_path = new_staging_path(Location(spark, output_root))
    for df in feed_dfs:
        output_df = df.select(*PARTITIONED_SAVINGS.names, "run_date")
        output_df.write.partitionBy("run_date", *PARTITION_COLUMNS).mode(
            "append"
        ).parquet(str(staging_path))
    for day in run_dates:
        DailyFolder(spark, output_root, day).adopt(
            staging_path / f"run_date={day}", FEEDS
        )
    log.info("rebuilt %s to %s under %s", start_date, end_date, output_root)


def read_date_range(
    spark: SparkSession, root: str, start_date: date, end_date: date
) -> DataFrame:
    """Read the records for an inclusive date range, adding a ``run_date`` column."""
    daily_dfs = (
        DailyFolder(spark, root, day).read().withColumn("run_date", lit(day))
        for day in get_run_dates(start_date, end_date)
    )
    return reduce(DataFrame.unionByName, daily_dfs)


def compact_day(folder: DailyFolder) -> DataFrame:
    """Remove exact duplicates from a daily folder and compact it into as few files as its size requires.

    Returns ``records_before`` and ``records_after`` per ``savingsType``. Existing data is replaced only after
    the new output is complete. Deduplication uses a digest and file position, so full records are shuffled
    only once: for the semi join if the retained row ids are too large to broadcast, or else to rebalance the files.
    """
    if not (records := folder.read()).inputFiles():
        return empty_dataframe(folder.spark, COMPACTION_COUNTS)
    row_id = struct(
        xxhash64("_metadata.file_path").alias("file"),
        col("_metadata.row_index").alias("row"),
    )
    # JSON distinguishes null from empty and preserves element boundaries, unlike Spark's hash functions.
    digests = (sha2(to_json(struct(name)), 256) for name in SAVINGS.names)
    indexed_df = records.withColumn("place", row_id)
    digest_groups = indexed_df.groupBy(
        "savingsType", sha2(concat(*digests), 256).alias("digest")
    )
    retained_ids = digest_groups.agg(
        F.min("place").alias("place"), count("*").alias("copies")
    )
    retained_ids = materialize(retained_ids, "survivors")
    if fits_broadcast(retained_ids):
        folder.replace(
            indexed_df.join(broadcast(retained_ids), "place", "left_semi").hint(
                "rebalance", *PARTITION_COLUMNS
            )
        )
    else:
        folder.replace(
            indexed_df.join(retained_ids.hint("shuffle_hash"), "place", "left_semi")
        )
    return (
        retained_ids.groupBy("savingsType")
        .agg(F.sum("copies"), count("*"))
        .toDF(*COMPACTION_COUNTS.names)
    )
