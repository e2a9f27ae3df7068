"""The three savings feeds: clearance, broad-reach offers and personalized offers."""

import logging
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, time
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from dealmill.functions.offers import (
    AUDIENCE_THRESHOLD,
    BROADREACH_FEED,
    CLEARANCE_FEED,
    FEED_SOURCES,
    FEEDS,
    OFFER_FEEDS,
    PERSONALIZED_FEED,
    PERSONALIZED_SOURCES,
    audience_tier,
    batch_of,
)
from dealmill.functions.savings import STATUS_NO_PRODUCT, STATUS_MULTIPLE_PRODUCTS
from dealmill.functions.times import first_run_date, last_run_date
from dealmill.operators.catalog import item_product_lookup
from dealmill.operators.clearance import (
    clearance_records,
    clearance_rows,
    with_catalog_product,
)
from dealmill.operators.nesting import (
    collect_children,
    build_list_entries,
    expand_lists,
)
from dealmill.operators.offer_children import OfferChildren, union_tables
from dealmill.operators.offers import (
    joined_row_count,
    filter_discount_offers,
    build_offer_item_rows,
    running_offers,
    normalize_offer_rows,
)
from dealmill.operators.prices import compute_markdown_totals
from dealmill.operators.record_parts import PART_SIZE, join_parts, split_records
from dealmill.operators.savings import (
    SAVINGS_KEY,
    SAVINGS_TERMS,
    mapping_metrics,
    union_daily_savings,
)
from dealmill.operators.skew import materialize_if_large
from dealmill.schemas import (
    DATE,
    PARTITIONED_SAVINGS,
    SAVINGS_HEADER,
    SAVINGS_PART,
    extend,
)
from dealmill.sources.daily_folder import PARTITION_COLUMNS, DailyFolder
from dealmill.sources.parquet import get_dated_path, write_parquet_with_schema
from dealmill.sources.run_scope import RunScope
from dealmill.sources.tables import Sources
from dealmill.sources.workspace import materialize

log = logging.getLogger(__name__)

# Savings schema extended with the first and last run dates on which a record is published.
DATED_SAVINGS = extend(PARTITIONED_SAVINGS, first_run=DATE, last_run=DATE)


def _sum_counts(count_dicts: Iterable[dict[str, int]]) -> dict[str, int]:
    totals = Counter()
    for counts in count_dicts:
        totals.update(counts)
    return dict(totals)


def in_filing_order(records: DataFrame) -> DataFrame:
    """Sort records within each partition by the daily folder's partition columns."""
    return records.sortWithinPartitions(*PARTITION_COLUMNS)


class PublishResult(NamedTuple):
    """A job's output as read back from storage, and the per-feed metrics observed during the write."""

    records: DataFrame
    counts_by_feed: dict[str, dict[str, int]]

    @property
    def counts(self) -> dict[str, int]:
        """The metrics summed across all feeds."""
        return _sum_counts(self.counts_by_feed.values())

    @property
    def savings(self) -> DataFrame:
        """The records without the ``feed`` and ``batch`` partition columns."""
        return self.records.drop(*PARTITION_COLUMNS)


@dataclass(frozen=True)
class SavingsFeeds:
    """The savings active at a point in time. Every feed is evaluated as of the same ``run_time``.

    ``stores`` filters clearance; None means all stores. Clearance ids have no separator for a single store
    and use ``-`` for multiple stores, unless ``id_separator`` overrides this. ``until`` extends
    ``records`` to a time range. ``compact`` lists each child row once, without join fan-out.
    ``full_clock`` uses 24-hour format for override times, as compact records always do.

    Time and store filters are pushed down to database and warehouse sources.
    """

    sources: Sources
    run_time: datetime
    stores: Sequence[int] | None = None
    id_separator: str | None = None
    audience_threshold: int = AUDIENCE_THRESHOLD
    compact: bool = False
    full_clock: bool = False
    until: datetime | None = None

    def __post_init__(self):
        if self.sources is None:
            raise ValueError("source settings are required")

    @cached_property
    def tables(self) -> Sources:
        return self.sources.within(
            RunScope(self.run_time, self.until or self.run_time, self.stores)
        )

    @cached_property
    def lookup(self) -> DataFrame:
        return item_product_lookup(*self.tables.catalog)

    @cached_property
    def _children(self) -> OfferChildren:
        return OfferChildren(*self.tables.offer_children)

    @property
    def _separator(self) -> str:
        if self.id_separator is not None:
            return self.id_separator
        return "" if self.stores is not None and len(self.stores) == 1 else "-"

    def _counted_markdowns(self) -> DataFrame:
        totals = compute_markdown_totals(
            self.tables.retail_actions, self.run_time.date(), self.stores
        )
        return totals.withColumnRenamed("pairs", "copies")

    def offers(self, feeds: Sequence[str] = OFFER_FEEDS) -> DataFrame:
        """Return the offers published by the given feeds, with their child row counts."""
        source_codes = [source for feed in feeds for source in FEED_SOURCES[feed]]
        return self._children.published(
            filter_discount_offers(
                self.tables.offers, source_codes, self.run_time, self.until
            )
        )

    def offer_headers(self) -> DataFrame:
        """Return the record headers for both offer feeds."""
        return normalize_offer_rows(self.offers()).select(*SAVINGS_HEADER.names)

    def _clearance_records(self) -> DataFrame:
        start_date = self.run_time.date()
        end_date = (self.until or self.run_time).date()
        records = clearance_records(
            self.tables.retail_actions,
            self.lookup,
            start_date,
            self.stores,
            self._separator,
            end_date,
        )
        return records.withColumns(
            {
                "feed": lit(CLEARANCE_FEED),
                "batch": lit(CLEARANCE_FEED),
                "first_run": col("startDate").cast("date"),
                "last_run": col("endDate").cast("date"),
            }
        )

    def _offer_entries(self, offers_with_counts: DataFrame) -> DataFrame:
        return build_list_entries(
            offers_with_counts,
            self._children,
            self.lookup,
            twelve_hour=not (self.compact or self.full_clock),
        )

    def _gathered_offers(self, feeds: Sequence[str]) -> DataFrame:
        publish_columns = {
            "batch": batch_of(
                col("feed"),
                col("offer_id"),
                col("member_rows"),
                self.audience_threshold,
            ),
            "first_run": first_run_date(col("start_datetime"), self.run_time.time()),
            "last_run": last_run_date(col("end_datetime"), self.run_time.time()),
        }
        offers_with_counts = materialize(
            self.offers(feeds).withColumns(publish_columns), "published-offers"
        )
        return collect_children(
            offers_with_counts,
            self._offer_entries(offers_with_counts),
            self.tables.member_offers,
            not self.compact,
        )

    def arranged(
        self,
        feeds: Sequence[str] = FEEDS,
        arrange: Callable[[DataFrame], DataFrame] = in_filing_order,
    ) -> list[DataFrame]:
        """Return write-ready DataFrames for the given feeds: one for clearance and one shared by the offer feeds.

        ``arrange`` sorts or replicates records before their arrays are expanded, so only the write itself
        processes the full-size records.
        """
        if not feeds or not set(feeds) <= set(FEEDS):
            raise ValueError(
                f"feeds must be among {', '.join(FEEDS)}, not {list(feeds)}"
            )
        feed_dfs = (
            [arrange(self._clearance_records())] if CLEARANCE_FEED in feeds else []
        )
        if offer_feeds := [feed for feed in feeds if feed != CLEARANCE_FEED]:
            nested_offers = arrange(self._gathered_offers(offer_feeds))
            feed_dfs.append(
                nested_offers if self.compact else expand_lists(nested_offers)
            )
        return feed_dfs

    def records(self, feeds: Sequence[str] = FEEDS) -> DataFrame:
        """Return the given feeds' full records in the ``DATED_SAVINGS`` schema. Each offer has exactly one record."""
        return union_daily_savings(
            *self.arranged(feeds, lambda records: records), schema=DATED_SAVINGS
        )

    def record_parts(self, part_size: int = PART_SIZE) -> DataFrame:
        """Return both offer feeds' expanded records in numbered parts, including records too large for one row."""
        offers_with_counts = materialize(self.offers(), "published-offers")
        return split_records(
            offers_with_counts,
            self._offer_entries(offers_with_counts),
            self._children,
            part_size,
        )

    def terms(self) -> DataFrame:
        """Return savings keys and terms with their record count in ``copies``, without building any arrays.

        A markdown's records are represented by the one with the largest discount. Base prices do not depend
        on the run date, so that is enough to compare runs over the same sources.
        """
        columns = [*SAVINGS_KEY, *SAVINGS_TERMS, "copies"]
        clearance = clearance_rows(self._counted_markdowns(), self._separator)
        offers = self.offer_headers().withColumn("copies", lit(1))
        return clearance.select(*columns).unionByName(offers.select(*columns))

    def item_entries(self) -> DataFrame:
        """Return the flattened item entries of all records, each with its number of ``copies`` in the feed.

        Each row includes its record's ``feed``, ``savingsId`` and ``endDate``. Audiences and price pairs are
        counted rather than joined.
        """
        markdowns = with_catalog_product(
            materialize_if_large(self._counted_markdowns(), "markdowns"), self.lookup
        )
        clearance = clearance_rows(markdowns, self._separator).withColumn(
            "feed", lit(CLEARANCE_FEED)
        )
        fanout = joined_row_count("member_rows", "override_rows").alias("copies")
        offers = materialize_if_large(
            self.offers().select("offer_id", "feed", "end_datetime", fanout),
            "published-offers",
        )
        offer_items = build_offer_item_rows(
            self._children.join(self._children.by_kind["item"], offers), self.lookup
        )
        columns = [
            "feed",
            "savingsId",
            "endDate",
            "itemId",
            "productId",
            "productItemMappingStatus",
            "copies",
        ]
        return clearance.select(*columns).unionByName(offer_items.select(*columns))

    def source_report(self) -> DataFrame:
        """Report audience size and item mapping counts per feed and savings id, before publishing.

        An active personalized offer with an audience that is excluded from its feed is still listed, with zero entries.
        """
        key_columns = ["feed", "savingsId"]
        member_count = col("member_rows").alias("number_of_members")

        def count_entries(*statuses: str) -> Column:
            matches_status = (
                col("productItemMappingStatus").isin(*statuses)
                if statuses
                else lit(True)
            )
            return F.sum(when(matches_status, col("copies")).otherwise(0))

        mapping_counts = (
            self.item_entries()
            .groupBy(*key_columns)
            .agg(
                count_entries().alias("item_entries"),
                count_entries(STATUS_MULTIPLE_PRODUCTS).alias("multi_product"),
                count_entries(STATUS_NO_PRODUCT).alias("no_product"),
            )
        )
        active_offers = running_offers(
            self.tables.offers, PERSONALIZED_SOURCES, self.run_time
        )
        offers_with_members = active_offers.join(
            self._children.counts.where(col("member_rows") > 0), "offer_id"
        )
        tier = audience_tier(col("member_rows"), self.audience_threshold)
        audiences = union_tables(
            self.offers([BROADREACH_FEED]),
            offers_with_members.withColumns(
                {"feed": lit(PERSONALIZED_FEED), "tier": tier}
            ),
        ).select(
            "feed",
            col("offer_id").cast("string").alias("savingsId"),
            member_count,
            "tier",
        )
        return audiences.join(mapping_counts, key_columns, "full").fillna(0)


def publish_feeds(
    savings: SavingsFeeds, output_root: str, feeds: Sequence[str] = FEEDS
) -> PublishResult:
    """Append the given feeds to the run date's folder, collecting per-feed mapping metrics during the write."""
    if not output_root:
        raise ValueError("an output root is required")
    feed_dfs = savings.arranged(feeds)
    metrics = [
        struct(*mapping_metrics(col("feed") == feed)).alias(feed) for feed in feeds
    ]
    observations = [Observation() for _ in feed_dfs]
    folder = DailyFolder(feed_dfs[0].sparkSession, output_root, savings.run_time.date())
    written_df = folder.append(
        *(
            df.observe(observation, *metrics)
            for df, observation in zip(feed_dfs, observations)
        )
    )
    counts_by_feed = {
        feed: _sum_counts(
            observation.get[feed].asDict() for observation in observations
        )
        for feed in feeds
    }
    for feed, counts in counts_by_feed.items():
        log.info("appended %s to %s: %s", feed, folder.path, counts)
    return PublishResult(written_df, counts_by_feed)


def publish_offer_parts(
    savings: SavingsFeeds, output_root: str, part_size: int = PART_SIZE
) -> DataFrame:
    """Write ``record_parts`` to the run date's folder in a separate dataset, and return the written rows."""
    return write_parquet_with_schema(
        savings.record_parts(part_size),
        get_dated_path(output_root, savings.run_time.date()),
        SAVINGS_PART,
    )


def read_offer_parts(spark: SparkSession, root: str, run_date: date) -> DataFrame:
    """Reassemble a day's records from their stored parts. Fails, naming the offer, if a part is missing or duplicated."""
    return join_parts(
        spark.read.schema(SAVINGS_PART).parquet(get_dated_path(root, run_date))
    )


def build_source_report(
    savings: SavingsFeeds,
) -> tuple[DataFrame, dict[str, dict[str, int]]]:
    """Return the materialized ``source_report`` and its mapping totals for each feed."""
    report = materialize(savings.source_report(), "source-report")
    metric_names = ["item_entries", "multi_product", "no_product"]
    totals = {feed: dict.fromkeys(metric_names, 0) for feed in FEEDS}
    totals |= {
        feed: dict(zip(metric_names, sums))
        for feed, *sums in report.groupBy("feed").sum(*metric_names).collect()
    }
    log.info("mapping totals at %s: %s", savings.run_time, totals)
    return report, totals


def publish_clearance(
    sources: Sources,
    output_root: str,
    stores: Sequence[int] | None,
    run_date: date,
    id_separator: str | None = None,
) -> PublishResult:
    """Publish the clearance feed: one record for each base price and active markdown of an item in a store."""
    savings = SavingsFeeds(
        sources, datetime.combine(run_date, time.min), stores, id_separator
    )
    return publish_feeds(savings, output_root, [CLEARANCE_FEED])


def publish_offers(
    sources: Sources,
    output_root: str,
    run_time: datetime,
    feeds: Sequence[str] = OFFER_FEEDS,
    audience_threshold: int = AUDIENCE_THRESHOLD,
    compact: bool = False,
) -> PublishResult:
    """Publish the offer feeds: one record per offer, with a separate batch for each offer with a large audience."""
    savings = SavingsFeeds(
        sources, run_time, audience_threshold=audience_threshold, compact=compact
    )
    return publish_feeds(savings, output_root, feeds)
