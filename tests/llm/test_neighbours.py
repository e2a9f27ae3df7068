from math import inf, nan

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from dealmill.llm import neighbours
from dealmill.llm.forest import Forest
from dealmill.llm.neighbours import ForestSettings, build_index, measure_recall, search
from dealmill.llm.queries import nearest_neighbours, read_table

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def find_exact_neighbours(vectors: np.ndarray, query_id: int) -> dict[int, float]:
    distances = np.linalg.norm(vectors.astype(np.float64) - vectors[query_id], axis=1)
    return {
        int(vec_id): distances[vec_id]
        for vec_id in np.argsort(distances, kind="stable")
        if vec_id != query_id
    }


def compute_recall_at_10(rows, vectors: np.ndarray) -> float:
    ground_truth = {
        query_id: find_exact_neighbours(vectors, query_id)
        for query_id in {row.query_id for row in rows}
    }
    assert all(
        row.score == pytest.approx(ground_truth[row.query_id][row.vec_id], rel=1e-12)
        for row in rows
    )
    assert sorted(rows) == sorted(
        rows, key=lambda row: (row.query_id, row.score, row.vec_id)
    )
    return sum(row.vec_id in list(ground_truth[row.query_id])[:10] for row in rows) / (
        10 * len(ground_truth)
    )


def test_forest_indexes_all_points_and_has_high_recall_with_few_candidates():
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(6000, 4)) @ rng.normal(size=(4, 32))).astype(np.float32)
    forest = Forest.grow(np.arange(6000), vectors, trees=6, leaf_size=32, seed=0)
    forest.calibrate(neighbours=10, recall=0.96, seed=0)
    forest = Forest.from_bytes(forest.to_bytes())
    assert (np.sort(forest.members, axis=1) == np.arange(6000)).all()
    hits = 0
    for query_id in range(100):
        candidates = forest.candidates(vectors[query_id], 11)
        assert len(candidates) < 300
        neighbour_ids, _ = forest.rerank(vectors[query_id], query_id, candidates, 10)
        hits += len(
            set(neighbour_ids)
            & set(list(find_exact_neighbours(vectors, query_id))[:10])
        )
    assert hits >= 900


def test_recall_on_random_vectors_across_shards_and_query_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 30)
    vectors = np.random.default_rng(1).normal(size=(8000, 48)).astype(np.float32)
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA)
    index = build_index(df, ForestSettings(shard_rows=3000))
    queries = df.where(col("vec_id") % 100 == 0)
    recall = compute_recall_at_10(search(index, queries).collect(), vectors)
    assert index.count() == 3 and recall >= 0.9
    assert measure_recall(index, queries) == pytest.approx(recall)


def test_recall_on_the_corpus(spark, medium_dir):
    vectors = np.array(
        [
            row.embedding
            for row in sorted(read_table(spark, medium_dir, "embeddings").collect())
        ]
    )
    rows = nearest_neighbours(spark, medium_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (q, rank) for q in range(0, len(vectors), 100) for rank in range(1, 11)
    ]
    assert compute_recall_at_10(rows, vectors) >= 0.9


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    df = spark.createDataFrame(
        [(n, [1.0, 2.0] if n % 2 else [9.0, float(n)]) for n in range(900)],
        EMBEDDINGS_SCHEMA,
    )
    result = search(
        build_index(df, ForestSettings(shard_rows=400)), df.where("vec_id = 5"), count=4
    )
    assert sorted(result.collect()) == [
        (5, 1, 1, 0),
        (5, 2, 3, 0),
        (5, 3, 7, 0),
        (5, 4, 9, 0),
    ]


def test_handles_invalid_vectors_duplicates_and_mismatched_dimensions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [nan, 1.0],
        [1.0, inf],
        [-inf, 1.0],
    ]
    rows = [*enumerate(invalid_vectors, 10), (None, [1.0, 1.0]), (4, [1.0, 1.0, 1.0])]
    rows += [(1, [0.0, -1.0]), (2, [3.0, 3.0]), (2, [3.0, 3.0]), (3, [-3.0, 3.0])]
    df = spark.createDataFrame(rows, EMBEDDINGS_SCHEMA).withColumns(
        dict.fromkeys(["shard", "score"], lit("mine"))
    )
    expected = [
        (1, 1, 2, 5),
        (1, 2, 3, 5),
        (2, 1, 1, 5),
        (2, 2, 3, 6),
        (3, 1, 1, 5),
        (3, 2, 2, 6),
    ]
    assert sorted(search(build_index(df), df).collect()) == expected
    assert search(build_index(df.limit(0)), df).collect() == []
