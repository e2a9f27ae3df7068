import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from dealmill.llm import simhash
from dealmill.llm.bit_slices import find_near_pairs
from dealmill.llm.queries import read_table, simhash_groups
from dealmill.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.llm.corpus import documents, generate_text


def compute_reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    bit_strings = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(bit_strings)]
            for column in zip(*bit_strings)
        ),
        2,
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def generate_clustered_fingerprints(
    seed: int, n_clusters: int, samples_per_cluster: int, bits: range
) -> list[int]:
    """Generate distinct unsigned fingerprints clustered around random centres."""
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(n_clusters)]
    flips = (
        (centre, rng.sample(bits, rng.randrange(7)))
        for centre in centres
        for _ in range(samples_per_cluster)
    )
    return list(
        {
            centre ^ sum(1 << bit for bit in flipped_bits)
            for centre, flipped_bits in flips
        }
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
@pytest.mark.parametrize("bits", [range(64), range(3, 40)])
def test_bit_sliced_pair_search_matches_brute_force(radius, bits):
    values = generate_clustered_fingerprints(radius, 3, 90, range(0, 64, 3))
    mask = sum(1 << bit for bit in bits)
    ends = np.array(
        [
            next(end for end in (1, 64, 65, 130, len(values)) if index < end)
            for index in range(len(values))
        ]
    )
    actual = [
        pair
        for batch in find_near_pairs(np.array(values, np.uint64), ends, bits, radius)
        for pair in zip(*batch)
    ]
    pairs = combinations(range(len(values)), 2)
    assert actual == [
        (i, j)
        for i, j in pairs
        if j < ends[i]
        and hamming_distance(values[i] & mask, values[j] & mask) <= radius
    ]


@pytest.mark.parametrize(
    "settings", [SimHash(), SimHash(bucket_size=24), SimHash(radius=3, key_blocks=1)]
)
def test_fingerprint_connected_components_match_brute_force(spark, configure, settings):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    values = (
        np.array(generate_clustered_fingerprints(1, 2, 350, range(0, 64, 3)), np.uint64)
        .view(np.int64)
        .tolist()
    )
    df = spark.createDataFrame([(value,) for value in values], "fingerprint long")
    edges = link_fingerprints(df, settings).collect()
    near_pairs = [
        pair
        for pair in combinations(values, 2)
        if hamming_distance(*pair) <= settings.radius
    ]
    assert find_connected_components(values, edges) == find_connected_components(
        values, near_pairs
    )


def test_splits_oversized_buckets_to_fit_size_limit(spark):
    df = spark.range(600).select(col("id").alias("fingerprint"))
    bucket_sizes = (
        simhash._bounded_buckets(df, SimHash(bucket_size=16))
        .groupBy("mask", "key")
        .count()
    )
    assert bucket_sizes.agg(F.max("count")).first()[0] <= 16


def test_corpus_groups_match_brute_force(spark, small_dir):
    fingerprints = {
        row.doc_id: compute_reference_simhash(row.text)
        for row in read_table(spark, small_dir, "documents").collect()
    }
    near_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    component_ids = find_connected_components(fingerprints, near_pairs)
    expected = sorted(
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    )
    assert sorted(simhash_groups(spark, small_dir).collect()) == expected


@pytest.mark.parametrize(
    "text",
    ["", " \t\v\f\r\n", "One", "ÄB  c", "a\xa0b c\x1fd", "a b c d", "x y z " * 30_000],
)
def test_fingerprints_of_edge_case_texts_match_reference(text):
    assert SimHash().of_text(text.encode()) % 2**64 == compute_reference_simhash(text)


EDGE_CASE_ROWS = [
    (9, None),
    (4, ""),
    (7, " \n"),
    (5, "Some Text"),
    (5, "Some Text"),
    (None, "some text"),
    (None, "alone"),
]


def test_groups_null_empty_and_duplicate_rows(spark, as_if_large):
    actual = [
        (row.doc_id, row.component_id)
        for row in near_duplicate_groups(documents(spark, EDGE_CASE_ROWS)).collect()
    ]
    assert sorted(actual, key=str) == [
        (4, 4),
        (5, 5),
        (5, 5),
        (7, 4),
        (9, 4),
        (None, 5),
        (None, None),
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = generate_text(1, 20_000)
    texts = [
        *EDGE_CASE_ROWS,
        (21, long_text + " end"),
        (20, long_text),
        (22, generate_text(2, 40)),
        *((100 + n, "hot") for n in range(300)),
    ]
    docs = documents(spark, texts).withColumns(
        dict.fromkeys(["row", "id", "digest", "fingerprint"], lit("mine"))
    )
    deduped_rows = drop_near_duplicates(docs).collect()
    assert sorted((row.doc_id for row in deduped_rows), key=str) == [
        100,
        20,
        22,
        4,
        5,
        None,
    ]
    assert set(deduped_rows) <= set(docs.collect())


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
    assert (
        drop_near_duplicates(documents(spark, []).select("doc_id", "text")).collect()
        == []
    )
