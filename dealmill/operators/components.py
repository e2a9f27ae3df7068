"""Compute the connected components of a graph by iterative contraction."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from dealmill.operators.skew import skew_aware_join
from dealmill.sources.workspace import materialize


def _relabel_nodes(df: DataFrame, column: str, node_map: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its ``target`` in ``node_map``. Unmapped nodes are unchanged."""
    lookup = node_map.select(col("node").alias(column), col("target").alias("_next"))
    return (
        skew_aware_join(df, lookup, column, "left")
        .withColumn(column, coalesce("_next", column))
        .drop("_next")
    )


def _compute_contraction_map(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node among itself and its neighbours, then apply one pointer jump.

    The hash is reseeded every iteration, so paths contract regardless of how their node ids are ordered.
    """
    endpoints = edges.select(explode(array("a", "b")).alias("node"), "a", "b")
    hash_a = xxhash64(lit(seed), "a")
    hash_b = xxhash64(lit(seed), "b")
    min_endpoint = when(hash_a < hash_b, col("a")).otherwise(col("b"))
    parents = endpoints.groupBy("node").agg(
        min_by(min_endpoint, least(hash_a, hash_b)).alias("target")
    )
    return _relabel_nodes(parents, "target", parents)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges (``a``, ``b``) with its ``component`` representative, ignoring self-loops.

    Each iteration merges neighbourhoods, shrinking every component by a constant factor on average
    (randomised contraction; Boegeholz, Brand and Todor, 2020). A path of n nodes takes about log n iterations,
    each on a smaller graph than the last. Neighbours are only aggregated, never collected or joined pairwise.
    """
    edges = materialize(edges.where(col("a") != col("b")), "edges")
    node_maps = []
    for seed in count():
        if edges.isEmpty():
            break
        node_map = materialize(_compute_contraction_map(edges, seed), "moves")
        node_maps.append(node_map)
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", node_map), "b", node_map
        ).where(col("a") != col("b"))
        canonical_edges = contracted.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges = materialize(canonical_edges.distinct(), "edges")

    # Propagate labels from the smallest graph back to the largest to minimize the size of each join.
    labels = edges.select(col("a").alias("node"), col("b").alias("target"))
    for node_map in reversed(node_maps):
        labels = _relabel_nodes(node_map, "target", labels)
    return labels.select("node", col("target").alias("component"))
