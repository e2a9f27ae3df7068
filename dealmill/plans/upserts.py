"""Persistent tables maintained by incremental upserts. Merges are idempotent and accept out-of-order loads."""

import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, trim, when

from dealmill.functions.offers import is_member_id
from dealmill.operators.conform import empty_dataframe
from dealmill.operators.grant_log import (
    HOLDER,
    mark_holding_period_starts,
    partition_changes,
    deduplicate_changes,
    filter_valid_changes,
)
from dealmill.operators.offer_children import union_tables
from dealmill.operators.price_reports import latest_prices
from dealmill.operators.prices import filter_priced_actions
from dealmill.operators.recommendations import assign_sequential_cids
from dealmill.operators.skew import (
    fits_broadcast,
    repartition_by_row_count,
    skew_aware_join,
    materialize_if_large,
)
from dealmill.schemas import (
    BOOLEAN,
    DATE,
    INT,
    LONG,
    MEMBER_OFFERS,
    MONEY,
    RETAIL_ACTIONS,
    TEXT,
    TIME,
    extend,
    record,
)
from dealmill.sources.merge_table import MergeTable
from dealmill.sources.parquet import write_parquet_with_schema
from dealmill.sources.workspace import materialize

AUDIENCE = extend(MEMBER_OFFERS, times_granted=LONG)
QUARANTINED_GRANTS = extend(MEMBER_OFFERS, reason=TEXT, load_id=TEXT)
GRANT_CHANGE_EVENTS = extend(MEMBER_OFFERS, changed_at=TIME, revoked=BOOLEAN)
HOLDING_PERIODS = extend(MEMBER_OFFERS, held_from=TIME, held_until=TIME)
STORED_PERIODS = extend(HOLDING_PERIODS, withdrawn=BOOLEAN, revision=LONG)
OFFER_HISTORY = record(
    savingsId=TEXT,
    savingsType=TEXT,
    discountValue=MONEY,
    first_seen=DATE,
    last_seen=DATE,
    days_seen=INT,
    live=BOOLEAN,
    checked_on=DATE,
)
MEMBER_CIDS = record(membership_nbr=LONG, cid=LONG)


class AudienceTable:
    """Grant counts, with one row per offer and member."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergeTable(spark, path, AUDIENCE, self._combine)
        self._quarantine = f"{path}/quarantine"

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        return df.groupBy("offer_id", "membership_id").agg(
            F.sum("times_granted").alias("times_granted")
        )

    def merge(self, load_id: str, grants: DataFrame, offers: DataFrame) -> bool:
        """Merge a load of raw grants unless ``load_id`` was already applied. Return whether it was merged.

        Grants with an unknown offer or a malformed member id are quarantined. The quarantine is written first
        and overwritten on retry, so committing the valid rows commits the whole load.
        """
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", load_id):
            raise ValueError(
                f"a load id must be usable as a folder name, unlike {load_id!r}"
            )
        if load_id in self._table.loads:
            return False
        # Unknown ids are rare, so joining against them instead of all offers usually avoids shuffling the grants.
        unknown_ids = materialize_if_large(
            grants.select("offer_id").distinct().join(offers, "offer_id", "left_anti"),
            "unknown",
        )
        flagged = skew_aware_join(
            grants,
            unknown_ids.withColumn("reason", lit("unknown_offer")),
            "offer_id",
            "left",
        )
        malformed_reason = when(is_member_id(col("membership_id")), None).otherwise(
            "malformed_member_id"
        )
        validated = flagged.withColumns(
            {"reason": coalesce("reason", malformed_reason), "load_id": lit(load_id)}
        )
        is_valid = col("reason").isNull()
        write_parquet_with_schema(
            validated.where(~is_valid),
            f"{self._quarantine}/{load_id}",
            QUARANTINED_GRANTS,
        )
        valid_grants = validated.where(is_valid).withColumns(
            {"membership_id": trim("membership_id"), "times_granted": lit(1)}
        )
        return self._table.merge(valid_grants, load_id)

    def read(self) -> DataFrame:
        return self._table.read()

    def quarantined(self) -> DataFrame:
        """Return the rejected rows from all applied loads, with their ``reason`` and ``load_id``."""
        spark = self._table.spark
        paths = [f"{self._quarantine}/{load_id}" for load_id in self._table.loads]
        if not paths:
            return empty_dataframe(spark, QUARANTINED_GRANTS)
        return spark.read.schema(QUARANTINED_GRANTS).parquet(*paths)


class AudienceHistory:
    """Holding periods per member and offer, maintained incrementally from the log of grants and revocations.

    A late-arriving event can split, shift or remove a period, so change events are stored alongside the periods.
    Each load is combined with its offers' stored events in one shuffle. Only new events and changed periods are written.
    """

    def __init__(self, spark: SparkSession, path: str):
        # Only new events are appended, and each merge deduplicates the events it reads, so no combine step is needed.
        self._changes = MergeTable(
            spark,
            f"{path}/changes",
            GRANT_CHANGE_EVENTS,
            lambda df: df,
            compression="zstd",
        )
        self._periods = MergeTable(
            spark,
            f"{path}/periods",
            STORED_PERIODS,
            self._latest_revisions,
            compression="zstd",
        )

    @staticmethod
    def _latest_revisions(df: DataFrame) -> DataFrame:
        keys = [*HOLDER, "held_from"]
        latest_values = (
            max_by(name, "revision").alias(name)
            for name in ("held_until", "withdrawn", "revision")
        )
        return (
            repartition_by_row_count(df, keys, df.count())
            .groupBy(*keys)
            .agg(*latest_values)
            .sortWithinPartitions(*keys)
        )

    def _before_and_after(self, grant_log: DataFrame) -> DataFrame:
        """Return deduplicated events, flagging period starts before (``was_held``) and after (``held``) the load.

        Stored periods can be derived from the stored events, so they are normally not read. They are compared
        in full only when an interrupted merge has left them a revision ahead of the events.
        """
        stored = self._changes.read_uncombined().withColumn(
            "was_revoked", col("revoked")
        )
        incoming = filter_valid_changes(grant_log)
        was_revoked = F.max("was_revoked").alias("was_revoked")
        if (
            self._periods.version
            and str(self._periods.version) not in self._changes.loads
        ):
            periods = self._periods.read_uncombined().withColumnRenamed(
                "held_from", "changed_at"
            )
            was_held = (
                max_by("withdrawn", "revision").eqNullSafe(False).alias("was_held")
            )
            was_held_until = max_by("held_until", "revision").alias("was_held_until")
            events = deduplicate_changes(
                partition_changes(union_tables(incoming, stored, periods)),
                was_revoked,
                was_held,
                was_held_until,
            )
            return mark_holding_period_starts(events, held="revoked")
        offer_ids = materialize(
            grant_log.select("offer_id").distinct(), "loaded-offers"
        )
        # Offers outside this load are unaffected, so filter them out only if that needs no shuffle.
        if fits_broadcast(offer_ids):
            stored = stored.join(offer_ids, "offer_id", "left_semi")
        events = deduplicate_changes(
            partition_changes(union_tables(incoming, stored)), was_revoked
        )
        return mark_holding_period_starts(
            events, held="revoked", was_held="was_revoked"
        )

    def merge(self, grant_log: DataFrame) -> bool:
        """Merge log events, including late arrivals, and return whether any were new. Replaying a load is a no-op.

        Events are committed after the periods, so if the job fails in between, a retry treats the same rows as new.
        """
        compared = self._before_and_after(grant_log).selectExpr(
            *GRANT_CHANGE_EVENTS.names,
            "held_until",
            "NOT held AS withdrawn",
            "NOT (revoked <=> was_revoked) AS is_new",
            "NOT (held <=> was_held AND held_until <=> was_held_until) AS differs",
        )
        updates = materialize(compared.where("is_new OR differs"), "history-news")
        new_events = updates.where("is_new")
        if new_events.isEmpty():
            return False
        revision_cols = {
            "held_from": col("changed_at"),
            "revision": lit(self._periods.version + 1),
        }
        self._periods.merge(
            updates.where("differs").withColumns(revision_cols), combined=True
        )
        return self._changes.merge(new_events, load_id=str(self._periods.version))

    def read(self) -> DataFrame:
        return (
            self._periods.read().where(~col("withdrawn")).select(*HOLDING_PERIODS.names)
        )


class CurrentPrices:
    """The latest base price and latest markdown per item and store."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergeTable(spark, path, RETAIL_ACTIONS, latest_prices)

    def merge(self, load_id: str, actions: DataFrame, run_date: date) -> bool:
        """Merge complete price actions effective on or before ``run_date``, unless ``load_id`` was already applied."""
        return self._table.merge(
            filter_priced_actions(actions).where(col("effectivedate") <= lit(run_date)),
            load_id,
        )

    def read(self) -> DataFrame:
        return self._table.read()


class OfferHistory:
    """Publication history per offer: first and last seen dates, days seen, and whether it is in the latest feed."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergeTable(spark, path, OFFER_HISTORY, self._combine)

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        return df.groupBy("savingsId").agg(
            max_by("savingsType", "last_seen").alias("savingsType"),
            max_by("discountValue", "last_seen").alias("discountValue"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("days_seen").alias("days_seen"),
            max_by("live", "checked_on").alias("live"),
            F.max("checked_on").alias("checked_on"),
        )

    def merge(self, run_date: date, feed: DataFrame) -> bool:
        """Merge a day's offer records or headers unless that day was already applied. Return whether it was merged."""
        latest_date = max([run_date, *map(date.fromisoformat, self._table.loads)])
        published = feed.select("savingsId", "savingsType", "discountValue").distinct()
        changes = published.withColumns(
            {
                "first_seen": lit(run_date),
                "last_seen": lit(run_date),
                "days_seen": lit(1),
                "live": lit(run_date == latest_date),
            }
        )
        if run_date == latest_date:
            missing_offers = (
                self._table.read()
                .where("live")
                .join(published, "savingsId", "left_anti")
            )
            deactivated = missing_offers.select("savingsId", lit(False).alias("live"))
            changes = changes.unionByName(deactivated, allowMissingColumns=True)
        return self._table.merge(
            changes.withColumn("checked_on", lit(run_date)), run_date.isoformat()
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("checked_on")


class MemberCids:
    """A stable, unique cid for each member, assigned sequentially from 1."""

    def __init__(self, spark: SparkSession, path: str):
        # Only members without a cid are appended, so keys are unique across parts and no combine step is needed.
        self._table = MergeTable(spark, path, MEMBER_CIDS, combine=lambda df: df)

    def extend(self, members: DataFrame) -> None:
        """Assign the next available cids to new ``membership_nbr`` values. Existing cids are unchanged."""
        distinct_members = members.select("membership_nbr").dropna().distinct()
        self._table.merge(assign_sequential_cids(distinct_members, self._table.read()))

    def read(self) -> DataFrame:
        return self._table.read()
