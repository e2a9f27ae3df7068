"""Approximate nearest neighbour search by Euclidean distance, using random-projection forests.

Rows are hash-partitioned by id into shards of bounded size, so dense regions and duplicate vectors cannot
cause task skew. Each shard has its own forest. Query blocks search every shard and rerank the candidates by exact
distance, and only each shard's top k are merged. Recall therefore matches that of one shard at any corpus size.

Inputs need ``vec_id`` and ``embedding`` columns; others are ignored. A row is skipped if its id is null, or its
vector is null, empty, all zeros, or contains a null or non-finite component. Only vectors of the same dimension
are compared. Rows are deduplicated, and an id with several vectors is scored by its minimum distance.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    array_size,
    avg,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from dealmill.llm.forest import Forest
from dealmill.operators.ordering import top_n_per_group
from dealmill.sources.workspace import materialize

QUERIES_PER_BLOCK = 8192
MATCHES = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


@dataclass(frozen=True)
class ForestSettings:
    """Index settings. Each forest probes enough leaves to reach ``recall`` at k = ``neighbours`` on its own points."""

    trees: int = 32
    leaf_size: int = 64
    shard_rows: int = 16_384
    neighbours: int = 10
    recall: float = 0.96
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.trees, self.leaf_size - 1, self.shard_rows, self.neighbours) < 1
            or not 0 < self.recall <= 1
        ):
            raise ValueError(
                "counts must be positive, a leaf must hold two points, and recall lie above 0 and up to 1"
            )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    is_float32 = (
        embeddings.schema["embedding"].dataType.simpleString() == "array<float>"
    )
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    # Spark sorts NaN above infinity, so checking the largest magnitude catches both.
    magnitude = greatest(array_max(vector), -array_min(vector))
    has_no_nulls = array_size(array_compact(vector)) == array_size(vector)
    valid_rows = embeddings.where(
        isnotnull("vec_id")
        & has_no_nulls
        & (magnitude > 0)
        & (magnitude < float("inf"))
    )
    return valid_rows.select(
        col("vec_id").cast("long"),
        vector.alias("embedding"),
        size(vector).alias("dimensions"),
    )


def _shard_id(parts: int) -> Column:
    return pmod(xxhash64("vec_id"), parts).cast("int")


def _explode_shard_ids(parts: int) -> Column:
    return explode(sequence(lit(0), lit(parts - 1)))


def _to_embedding_matrix(rows: pa.Table) -> np.ndarray:
    return (
        rows["embedding"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )


def build_index(
    embeddings: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Build and materialize the index: one serialized ``forest`` per vector length (``dimensions``) and ``shard``."""

    def build_forest(rows: pa.Table) -> pa.Table:
        ids = rows["vec_id"].to_numpy()
        forest = Forest.grow(
            ids,
            _to_embedding_matrix(rows),
            settings.trees,
            settings.leaf_size,
            settings.seed,
        )
        forest.calibrate(settings.neighbours, settings.recall, settings.seed)
        serialized = pa.array([forest.to_bytes()], pa.binary())
        return (
            rows.select(["dimensions", "shard"])
            .slice(0, 1)
            .append_column("forest", serialized)
        )

    num_shards = max(1, -(-embeddings.count() // settings.shard_rows))
    sharded = (
        _filter_valid_embeddings(embeddings)
        .distinct()
        .withColumn("shard", _shard_id(num_shards))
        .repartitionById(num_shards, "shard")
    )
    forests = sharded.groupBy("dimensions", "shard").applyInArrow(
        build_forest, "dimensions int, shard int, forest binary"
    )
    return materialize(forests, "forests")


def search(
    index: DataFrame, queries: DataFrame, count: int = 10, exhaustive: bool = False
) -> DataFrame:
    """Return each query's ``count`` nearest neighbours as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Self-matches are excluded. The score is the double-precision distance between the original vectors, and ties go
    to the smaller id. An ``exhaustive`` search uses brute force instead of the trees, as ground truth for recall.
    """

    def search_shard(forests: pa.Table, query_block: pa.Table) -> pa.Table:
        if not len(forests) or not len(query_block):
            return MATCHES.empty_table()
        forest = Forest.from_bytes(forests["forest"][0].as_py())
        results = []
        for query_id, query in zip(
            query_block["vec_id"].to_numpy(), _to_embedding_matrix(query_block)
        ):
            candidates = (
                np.arange(len(forest.points))
                if exhaustive
                else forest.candidates(query, count + 1)
            )
            ids, distances = forest.rerank(query, query_id, candidates, count)
            results.append((np.full(len(ids), query_id), ids, distances))
        return pa.table(
            [np.concatenate(column) for column in zip(*results)], schema=MATCHES
        )

    queries = materialize(_filter_valid_embeddings(queries).distinct(), "queries")
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    num_blocks = max(1, -(-queries.count() // QUERIES_PER_BLOCK))
    group_keys = ["dimensions", "shard", "block"]
    # An explicit partition count stops AQE from coalescing these partitions, which are small but compute-heavy.
    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    forests = index.withColumn("block", _explode_shard_ids(num_blocks)).repartition(
        num_partitions, *group_keys
    )
    shard_queries = queries.withColumn("block", _shard_id(num_blocks)).withColumn(
        "shard", _explode_shard_ids(num_shards)
    )
    cogrouped = forests.groupBy(*group_keys).cogroup(
        shard_queries.repartition(num_partitions, *group_keys).groupBy(*group_keys)
    )
    matches = cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    deduplicated = matches.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    ranked = top_n_per_group(deduplicated, ["query_id"], ["score", "vec_id"], count)
    return ranked.select("query_id", col("place").alias("rank"), "vec_id", "score")


def measure_recall(index: DataFrame, queries: DataFrame, count: int = 10) -> float:
    """Return the fraction of true nearest neighbours that ``search`` retrieves, or 1 if there are none."""
    retrieved = search(index, queries, count).select(
        "query_id", "vec_id", lit(1.0).alias("found")
    )
    ground_truth = search(index, queries, count, exhaustive=True).join(
        retrieved, ["query_id", "vec_id"], "left"
    )
    return ground_truth.agg(
        coalesce(avg(coalesce("found", lit(0.0))), lit(1.0))
    ).first()[0]
