"""Count and join the child tables of offers.

An offer with M grants, I items and C overrides has M x I x C combinations. These counts are computed first to
determine which offers are published, which are hot keys, and how to partition the work before the fan-out.
"""

from dataclasses import dataclass
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    explode_outer,
    expr,
    first,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from dealmill.functions.offers import BROADREACH_FEED, feed_of
from dealmill.operators.offers import (
    OVERRIDE_COLUMN_NAMES,
    joined_row_count,
    filter_item_present,
)
from dealmill.operators.skew import (
    find_hot_keys_by_count,
    skew_aware_join,
    get_shuffle_partitions,
    materialize_if_large,
)
from dealmill.schemas import JOINED_OFFERS
from dealmill.sources.workspace import materialize

ROW_COUNT_COLUMNS = {
    "member": "member_rows",
    "item": "item_rows",
    "override": "override_rows",
}
TILES_PER_TASK = 16
ROWS_PER_TASK = 250_000
ROWS_PER_TILE = 1_000_000


def union_tables(*tables: DataFrame) -> DataFrame:
    """Union tables by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)


@dataclass(frozen=True)
class OfferChildren:
    """The ``member_offers``, ``offer_items`` and ``club_overrides`` tables. Null item numbers are ignored."""

    grants: DataFrame
    items: DataFrame
    overrides: DataFrame

    @cached_property
    def by_kind(self) -> dict[str, DataFrame]:
        overrides = self.overrides.withColumnsRenamed(OVERRIDE_COLUMN_NAMES)
        return {
            "member": self.grants,
            "item": filter_item_present(self.items),
            "override": overrides,
        }

    @cached_property
    def counts(self) -> DataFrame:
        """Child row counts (``ROW_COUNT_COLUMNS``) for every offer ID with at least one child row."""
        tagged = union_tables(
            *(
                df.select("offer_id", lit(kind).alias("kind"))
                for kind, df in self.by_kind.items()
            )
        )
        count_aggs = (
            count_if(col("kind") == kind).alias(name)
            for kind, name in ROW_COUNT_COLUMNS.items()
        )
        return materialize_if_large(
            tagged.groupBy("offer_id").agg(*count_aggs), "child-counts"
        )

    @cached_property
    def _hot_offers(self) -> DataFrame:
        total_rows = sum(map(col, ROW_COUNT_COLUMNS.values()))
        return materialize(
            find_hot_keys_by_count(self.counts, ["offer_id"], total_rows), "hot-offers"
        )

    def join(
        self, child_df: DataFrame, offers: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``child_df`` to ``offers`` (one row per offer), splitting hot keys identified from the row counts."""
        return skew_aware_join(
            child_df, offers, "offer_id", how, known_hot=lambda: self._hot_offers
        )

    def published(self, candidates: DataFrame) -> DataFrame:
        """Return the discount offers to publish: those with an item and, if personalized, an audience.

        Adds the ``ROW_COUNT_COLUMNS`` and ``feed`` columns.
        """
        with_counts = candidates.join(self.counts, "offer_id").withColumn(
            "feed", feed_of(col("offer_source"))
        )
        has_audience = (col("feed") == BROADREACH_FEED) | (col("member_rows") > 0)
        return with_counts.where((col("item_rows") > 0) & has_audience)


def _pack_as_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Pack non-key columns into a struct and add a salt, ``lot``, that varies by partition even for identical rows."""
    salt = F.hash(*df.columns).cast("long") + spark_partition_id()
    return df.select(
        "offer_id",
        struct(*df.drop("offer_id").columns).alias(struct_col),
        salt.alias("lot"),
    )


def _plan_tiles(offers: DataFrame, children: OfferChildren) -> tuple[DataFrame, int]:
    """Return the largest child kind (``longest``) and number of ``tiles`` per offer with items, plus a task count."""
    counts = children.counts.where(col("item_rows") > 0).join(
        offers, "offer_id", "left_semi"
    )
    sizes = materialize(
        counts.withColumn("rows", joined_row_count(*ROW_COUNT_COLUMNS.values())),
        "offer-sizes",
    )
    total_rows = sizes.agg(F.sum("rows")).first()[0] or 0
    parallelism = offers.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        parallelism, min(total_rows // ROWS_PER_TASK, get_shuffle_partitions(offers))
    )
    rows_per_tile = max(
        1, min(total_rows // (TILES_PER_TASK * num_tasks), ROWS_PER_TILE)
    )
    largest_child = greatest(
        *(
            expr(f"struct({name} AS n, '{kind}' AS kind)")
            for kind, name in ROW_COUNT_COLUMNS.items()
        )
    )
    num_tiles = least(
        ceil(col("rows") / rows_per_tile), TILES_PER_TASK * largest_child["n"]
    ).cast("int")
    return (
        sizes.select(
            "offer_id", largest_child["kind"].alias("longest"), num_tiles.alias("tiles")
        ),
        num_tasks,
    )


def join_offer_children(offers: DataFrame, children: OfferChildren) -> DataFrame:
    """Return one row per combination of an offer's grant, item and override rows.

    Missing grants or overrides produce nulls, and offers without items are dropped.

    Each offer is split into tiles (salt buckets) in proportion to its output row count. Its largest child table is
    salted across them, and its header and other children are replicated to each. Tiles are assigned to tasks
    round-robin and only then exploded, which balances tasks for any source of skew and never shuffles exploded rows.
    """
    tile_plan, num_tasks = _plan_tiles(offers, children)
    packed = union_tables(
        _pack_as_struct(offers, "header"),
        *(_pack_as_struct(df, kind) for kind, df in children.by_kind.items()),
    )
    is_salted = greatest(
        *((col("longest") == kind) & isnotnull(kind) for kind in ROW_COUNT_COLUMNS)
    )
    salted_tile = array(pmod("lot", "tiles"))
    all_tiles = sequence(lit(0), col("tiles") - 1)
    tiled = children.join(packed, tile_plan).withColumn(
        "tile", explode(when(is_salted, salted_tile).otherwise(all_tiles))
    )
    assigned = tiled.withColumn(
        "task",
        pmod(pmod(xxhash64("offer_id"), num_tasks) + col("tile"), num_tasks).cast(
            "int"
        ),
    )
    list_aggs = (collect_list(kind).alias(kind) for kind in ROW_COUNT_COLUMNS)
    joined = (
        assigned.repartitionById(num_tasks, "task")
        .groupBy("task", "offer_id", "tile")
        .agg(
            first("header", ignorenulls=True).alias("header"),
            bool_or(is_salted).alias("has_share"),
            *list_aggs,
        )
        .where("has_share")
    )
    for kind in ROW_COUNT_COLUMNS:
        joined = joined.withColumn(kind, explode_outer(kind))
    return joined.select(
        "offer_id", "header.*", *(f"{kind}.*" for kind in ROW_COUNT_COLUMNS)
    ).select(*JOINED_OFFERS.names)
