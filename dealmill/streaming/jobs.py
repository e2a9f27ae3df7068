"""Streaming versions of the batch jobs. They reuse the batch operators, so both produce the same results.

Each job has ``start``, which takes a stream from ``read_table_stream``, and ``read``, which returns its
current output. The output is independent of row order, micro-batch boundaries and restarts.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    max_by,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType

from dealmill.functions.offers import (
    AUDIENCE_THRESHOLD,
    BROADREACH_SOURCES,
    PERSONALIZED_SOURCES,
)
from dealmill.operators.audiences import audience_sizes, split_audience_tiers
from dealmill.operators.offers import (
    filter_discount_offers,
    get_offer_items,
    build_offer_item_rows,
    running_offers,
)
from dealmill.operators.price_reports import weekly_markdowns
from dealmill.operators.prices import build_price_pairs
from dealmill.operators.recommendations import serialize_payloads
from dealmill.operators.skew import materialize_if_large
from dealmill.schemas import (
    DATE,
    ITEM_ENTRY,
    LONG,
    PAYLOAD,
    PRICE,
    SAVINGS,
    TEXT,
    record,
)
from dealmill.sources.json_files import read_json_lines
from dealmill.sources.workspace import materialize
from dealmill.streaming.runner import StreamJob, UpsertStreamJob

AUDIENCE_TIERS = record(offer_id=LONG, number_of_members=LONG, tier=TEXT)
OFFER_ITEM_LISTS = record(savingsId=TEXT, items=SAVINGS["items"].dataType)
WEEKLY_MARKDOWNS = record(
    clubnbr=LONG,
    week_start=DATE,
    markdowns=LONG,
    lowest_price=PRICE,
    highest_price=PRICE,
)
CLEARANCE_PAIRS = record(
    itemnbr=LONG,
    clubnbr=LONG,
    effectivedate=DATE,
    expirationdate=DATE,
    base_price=PRICE,
    discount=DecimalType(19, 2),
)


class AudienceTiersStream(UpsertStreamJob):
    """Upserts the audience size and tier of each active personalized offer as grants arrive."""

    schema = AUDIENCE_TIERS

    @staticmethod
    def combine(df: DataFrame) -> DataFrame:
        # Counts increase monotonically, so the maximum per offer is the latest value.
        return df.groupBy("offer_id").agg(
            F.max("number_of_members").alias("number_of_members"),
            max_by("tier", "number_of_members").alias("tier"),
        )

    def start(
        self,
        grants: DataFrame,
        offers: DataFrame,
        run_time: datetime,
        threshold: int = AUDIENCE_THRESHOLD,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query. Grants are aggregated before the join to offers, so state holds one count per offer."""
        audience_sizes_df = audience_sizes(
            grants, running_offers(offers, PERSONALIZED_SOURCES, run_time)
        )
        return self._start_upserts(
            split_audience_tiers(audience_sizes_df, threshold), interval
        )


class OfferItemsStream(UpsertStreamJob):
    """Upserts the distinct item entries of each active broad-reach offer as item rows arrive."""

    schema = OFFER_ITEM_LISTS

    @staticmethod
    def combine(df: DataFrame) -> DataFrame:
        entries_df = df.select("savingsId", explode("items").alias("entry"))
        return entries_df.groupBy("savingsId").agg(
            sort_array(collect_set("entry")).alias("items")
        )

    def start(
        self,
        items: DataFrame,
        offers: DataFrame,
        lookup: DataFrame,
        run_time: datetime,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query with ``lookup`` from ``item_product_lookup``. Static inputs are prepared once, not per batch."""
        active_offers_df = materialize_if_large(
            filter_discount_offers(offers, BROADREACH_SOURCES, run_time).select(
                "offer_id"
            ),
            "offer-ids",
        )
        static_lookup_df = materialize(lookup, "product-lookup")

        def build_item_entries(batch_df: DataFrame) -> DataFrame:
            offer_items_df = build_offer_item_rows(
                get_offer_items(active_offers_df, batch_df), static_lookup_df
            )
            return offer_items_df.select(
                "savingsId", array(struct(*ITEM_ENTRY.names)).alias("items")
            )

        return self._start_upserts(items, interval, build_item_entries)


class WeeklyMarkdownsStream(UpsertStreamJob):
    """Upserts weekly markdown metrics per store. Late rows count toward their own week, and duplicates count once."""

    schema = WEEKLY_MARKDOWNS

    @staticmethod
    def combine(df: DataFrame) -> DataFrame:
        # Each weekly aggregate is monotonic, so its maximum or minimum is the latest value.
        return df.groupBy("clubnbr", "week_start").agg(
            F.max("markdowns").alias("markdowns"),
            F.min("lowest_price").alias("lowest_price"),
            F.max("highest_price").alias("highest_price"),
        )

    def start(self, actions: DataFrame, interval: str | None = None) -> StreamingQuery:
        return self._start_upserts(weekly_markdowns(actions), interval)


class ClearancePairsStream(StreamJob):
    """Appends each store's price pairs exactly once, as soon as both actions in a pair have arrived."""

    def start(
        self, actions: DataFrame, run_date: date, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query. Join state holds only base prices and the markdowns active on ``run_date``."""
        pairs_df = build_price_pairs(actions, run_date).withColumn(
            "discount", col("base_price") - col("markdown_price")
        )
        writer = pairs_df.select(*CLEARANCE_PAIRS.names).writeStream.format("parquet")
        return self._start(writer.option("path", self.output_path), interval)

    def read(self) -> DataFrame:
        return self.spark.read.schema(CLEARANCE_PAIRS).parquet(self.output_path)


class PayloadsStream(StreamJob):
    """Appends one JSON document per incoming recommendation row, exactly once."""

    def start(
        self, recommendations: DataFrame, seed: int, interval: str | None = None
    ) -> StreamingQuery:
        writer = serialize_payloads(recommendations, seed).writeStream.format("text")
        return self._start(writer.option("path", self.output_path), interval)

    def read(self) -> DataFrame:
        return read_json_lines(self.spark, self.output_path, PAYLOAD)
