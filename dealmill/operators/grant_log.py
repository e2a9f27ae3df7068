"""Derive which members held which offers over time from the grant and revocation log.

A member holds an offer at a timestamp if their latest change up to then is a grant. A revocation takes precedence
over a grant with the same timestamp. Duplicates, row order and ingestion batches do not affect the result.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    desc,
    isnotnull,
    last,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from dealmill.functions.times import is_active_at, timestamp_ntz_literal
from dealmill.operators.audiences import filter_valid_grants
from dealmill.operators.skew import (
    repartition_by_row_count,
    skew_aware_join,
    materialize_if_large,
)

GRANT, REVOKE = "GRANT", "REVOKE"
HOLDER = ["offer_id", "membership_id"]
# Window partition key: covers all of a holder's changes, or a single day's if the holder is a hot key.
STRETCH = [*HOLDER, "busy_day"]
# Number of hash buckets used to detect hot holders without shuffling one row per holder.
HOLDER_BUCKETS = 4096
# A bucket's holders are treated as hot when its row count exceeds the average by more than this threshold.
BUSY_ROWS = 50_000


def filter_valid_changes(log: DataFrame) -> DataFrame:
    """Return timestamped grants and revocations with valid member IDs, replacing ``change_type`` with ``revoked``."""
    timestamped = log.where(
        col("change_type").isin(GRANT, REVOKE) & isnotnull("changed_at")
    )
    return filter_valid_grants(timestamped).select(
        *HOLDER, "changed_at", (col("change_type") == REVOKE).alias("revoked")
    )


def partition_changes(changes: DataFrame) -> DataFrame:
    """Repartition changes by ``STRETCH``, adding a ``busy_day`` column that is null except for hot holders."""
    bucket = pmod(xxhash64(*HOLDER), lit(HOLDER_BUCKETS))
    bucket_counts = dict(changes.groupBy(bucket).count().collect())
    total_rows = sum(bucket_counts.values())
    hot_buckets = [
        key
        for key, count in bucket_counts.items()
        if count > total_rows / HOLDER_BUCKETS + BUSY_ROWS
    ]
    day = when(
        array_contains(lit(hot_buckets).cast("array<bigint>"), bucket),
        col("changed_at").cast("date"),
    )
    return repartition_by_row_count(
        changes.withColumn("busy_day", day), STRETCH, total_rows
    )


def deduplicate_changes(changes: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Deduplicate ``partition_changes`` output by offer, member and timestamp, computing any extra aggregates."""
    return changes.groupBy(*STRETCH, "changed_at").agg(
        F.max("revoked").alias("revoked"), *extra_aggs
    )


def _get_hot_day_boundary_states(
    changes: DataFrame, state_cols: Collection[str]
) -> DataFrame:
    """For each hot holder and day, return each state's last value ``before`` it and first revocation ``after`` it."""
    window = Window.partitionBy(*HOLDER).rowsBetween(Window.unboundedPreceding, -1)
    daily_aggs, boundary_cols = [], []
    for state in state_cols:
        closing_state = max_by(state, when(isnotnull(state), col("changed_at"))).alias(
            f"{state}_closing"
        )
        daily_aggs += [
            closing_state,
            F.min(when(col(state), col("changed_at"))).alias(f"{state}_at"),
        ]
        boundary_cols += [
            last(f"{state}_closing", ignorenulls=True)
            .over(window.orderBy("busy_day"))
            .alias(f"{state}_before"),
            F.min(f"{state}_at")
            .over(window.orderBy(desc("busy_day")))
            .alias(f"{state}_after"),
        ]
    return (
        changes.where(isnotnull("busy_day"))
        .groupBy(*STRETCH)
        .agg(*daily_aggs)
        .select(*STRETCH, *boundary_cols)
    )


def mark_holding_period_starts(changes: DataFrame, **state_cols: str) -> DataFrame:
    """Flag the deduplicated changes that start a continuous holding period.

    For example, ``held="revoked"`` adds a ``held`` flag derived from the ``revoked`` column, and ``held_until`` with
    the period's end, if any. Multiple state columns are processed together, each ignoring rows where it is null.

    The main window is partitioned by ``STRETCH``. A hot holder's cross-day window receives only one row per day, so
    its changes are distributed by day regardless of their volume.
    """
    boundary_states = materialize_if_large(
        _get_hot_day_boundary_states(changes, state_cols.values()), "busy-days"
    )
    window = Window.partitionBy(*STRETCH).rowsBetween(Window.unboundedPreceding, -1)
    ts = col("changed_at")
    period_cols = {}
    for name, state in state_cols.items():
        prev_state = coalesce(
            last(state, ignorenulls=True).over(window.orderBy(ts)), f"{state}_before"
        )
        period_end = coalesce(
            F.min(when(col(state), ts)).over(window.orderBy(ts.desc())),
            f"{state}_after",
        )
        is_start = col(state).eqNullSafe(False) & ~prev_state.eqNullSafe(False)
        period_cols |= {name: is_start, f"{name}_until": when(is_start, period_end)}
    return (
        changes.join(boundary_states, STRETCH, "left")
        .withColumns(period_cols)
        .select(*changes.columns, *period_cols)
    )


def get_audience_changes(
    log: DataFrame, offers: DataFrame, from_ts: datetime, to_ts: datetime
) -> DataFrame:
    """Return the members who hold an active offer in ``offers`` at exactly one of two timestamps.

    ``change_kind`` is ``gained`` or ``lost``. The ``cause`` is ``offer_started``, ``offer_ended``, ``granted``
    or ``revoked``. Each member's changes are partially aggregated before the shuffle.
    """
    validity = (col("start_datetime"), col("end_datetime"))
    timestamps = {"before": from_ts, "after": to_ts}
    active_flags = (
        is_active_at(*validity, ts).alias(f"runs_{label}")
        for label, ts in timestamps.items()
    )
    active_offers = materialize_if_large(
        offers.select("offer_id", *active_flags).where("runs_before OR runs_after"),
        "running-offers",
    )

    def holds_offer_at(label: str) -> Column:
        latest = F.max(
            when(
                col("changed_at") <= timestamp_ntz_literal(timestamps[label]),
                struct("changed_at", "revoked"),
            )
        )
        return (col(f"runs_{label}") & latest["revoked"].eqNullSafe(False)).alias(
            f"holds_{label}"
        )

    changes = skew_aware_join(
        filter_valid_changes(log).where(
            col("changed_at") <= timestamp_ntz_literal(to_ts)
        ),
        active_offers,
        "offer_id",
    )
    states = changes.groupBy(*HOLDER, "runs_before", "runs_after").agg(
        *map(holds_offer_at, timestamps)
    )
    cause = (
        when(~col("runs_before"), "offer_started")
        .when(~col("runs_after"), "offer_ended")
        .when(col("holds_after"), "granted")
        .otherwise("revoked")
    )
    kind = when(col("holds_after"), "gained").otherwise("lost")
    return states.where("holds_before != holds_after").select(
        *HOLDER, kind.alias("change_kind"), cause.alias("cause")
    )
