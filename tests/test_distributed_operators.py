"""Tests comparing skew-aware operators with brute-force reference results."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql.functions import col, floor, spark_partition_id

from dealmill.operators.audiences import audience_pages
from dealmill.operators.components import connected_components
from dealmill.operators.ordering import with_row_numbers, with_running_totals
from dealmill.operators.overlap import (
    find_near_duplicates,
    generate_tiled_pairs,
    shared_members,
)
from dealmill.operators.skew import PIECES_PER_PARTITION, hot_keys, skew_aware_join
from tests.tables import make_df, member, offer, rows_of


def _make_audience_df(spark, audiences: dict[int, set[int]]):
    rows = [
        (subject, member_id)
        for subject, members in audiences.items()
        for member_id in members
    ]
    return make_df(spark, "subject bigint, member bigint", rows)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, as_if_large, how):
    keys = [1] * 300 + [None] * 300 + [2] * 100 + list(range(300))
    skewed_df = make_df(
        spark,
        "k bigint, v bigint",
        [(key, index % 50) for index, key in enumerate(keys)],
    )
    lookup_df = make_df(
        spark,
        "k bigint, w string",
        [(1, "a"), (1, "b"), (None, "c"), (7, "d"), (999, "e")],
    )
    assert rows_of(skew_aware_join(skewed_df, lookup_df, "k", how)) == rows_of(
        skewed_df.join(lookup_df, "k", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, as_if_large):
    skewed_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "id"
    )
    joined_df = skew_aware_join(skewed_df, spark.range(30_000).toDF("k"), "k")
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 30_000 / 4
    assert hot_keys(skewed_df, ["id"]).count() < PIECES_PER_PARTITION * 8


def test_rows_are_numbered_across_partitions(spark, as_if_large):
    groups = {
        "hot": [f"same-prefix-{n:05d}" for n in range(2000)],
        "one": ["x"],
        "two": ["a", "é"],
    }
    rows = [(group, value) for group, values in groups.items() for value in values]
    random.Random(0).shuffle(rows)
    numbered_df = with_row_numbers(
        make_df(spark, "g string, v string", rows), ["g"], ["v"], "n"
    )
    expected = [
        (g, v, n, len(values))
        for g, values in groups.items()
        for n, v in enumerate(values, 1)
    ]
    assert rows_of(numbered_df) == expected


def test_running_totals_continue_across_slices(spark, as_if_large):
    weights = [random.Random(n).randrange(-3, 9) for n in range(200)]
    df = make_df(
        spark,
        "g int, t int, w int",
        [(g, t, w) for g in (1, 2) for t, w in enumerate(weights)],
    )
    totals_df = with_running_totals(
        df, ["g"], ["t"], {"sum": col("w")}, slice_by=floor(col("t") / 7)
    )
    expected = [
        (g, t, cumsum, sum(weights))
        for g in (1, 2)
        for t, cumsum in enumerate(accumulate(weights))
    ]
    assert rows_of(totals_df.drop("w")) == expected


def test_all_pages_except_last_are_full_across_partitions(spark, as_if_large):
    ids = [member(n) for n in range(95)]
    grants_df = make_df(
        spark,
        "member_offers",
        [(1, id_) for id_ in ids * 2] + [(2, id_) for id_ in ids[:10]] + [(3, None)],
    )
    pages_df = audience_pages(
        grants_df,
        make_df(spark, "offers", [offer(1), offer(2), offer(3)]),
        page_size=10,
    )
    expected = [
        (1, n + 1, 10, len(page), page)
        for n in range(10)
        for page in [ids[n * 10 : n * 10 + 10]]
    ]
    assert rows_of(pages_df) == [*expected, (2, 1, 1, 10, ids[:10])]


def test_tiling_generates_each_pair_exactly_once(spark, as_if_large):
    groups = {1: range(23), 2: range(100, 102), 3: [200]}
    df = make_df(
        spark,
        "g int, subject bigint",
        [(g, s) for g, subjects in groups.items() for s in subjects],
    )
    expected = [
        pair for subjects in groups.values() for pair in combinations(subjects, 2)
    ]
    assert rows_of(generate_tiled_pairs(df, ["g"], tile=3)) == expected


@pytest.mark.parametrize(("minimum", "tile"), [(1, 4), (2, 4), (5, 2), (5, 100)])
def test_shared_member_counts_are_exact_under_skew(spark, minimum, tile):
    rng = random.Random(minimum)
    audiences = {
        subject: {m for m in range(60) if rng.random() < 3 / (m + 3)}
        for subject in range(30)
    }
    audiences |= {30: {0}, 31: {0, 1}, 32: set(range(5))}
    expected = [
        (a, b, shared_count)
        for a, b in combinations(audiences, 2)
        if (shared_count := len(audiences[a] & audiences[b])) >= minimum
    ]
    assert (
        rows_of(shared_members(_make_audience_df(spark, audiences), minimum, tile))
        == expected
    )


def test_member_of_every_subject_does_not_cause_pair_explosion(spark):
    # Pairing this member's 60,000 subjects would produce 1.8 billion rows.
    skewed_member_df = spark.range(60_000).selectExpr("id AS subject", "-1L AS member")
    regular_members_df = spark.range(60_000).selectExpr(
        "id AS subject", "id DIV 2 AS member"
    )
    overlap_df = shared_members(skewed_member_df.union(regular_members_df), minimum=2)
    assert rows_of(overlap_df.groupBy(col("b") - col("a"), "shared").count()) == [
        (1, 2, 30_000)
    ]


def test_finds_near_duplicates_with_exact_jaccard_similarity(spark):
    rng = random.Random(0)
    audiences = {
        n: set(rng.sample(range(400), rng.randrange(10, 60))) for n in range(20)
    }
    audiences |= {100 + n: set(sorted(audiences[n])[n // 2 :]) for n in range(20)}
    audiences |= {200 + n: audiences[3] for n in range(4)}
    audiences |= {
        300: set(range(9)),
        301: set(range(9)),
        302: set(range(500, 512)),
        303: set(range(500, 515)),
    }
    expected = [
        (a, b, jaccard)
        for a, b in combinations(sorted(audiences), 2)
        if min(len(audiences[a]), len(audiences[b])) >= 10
        and (
            jaccard := len(audiences[a] & audiences[b])
            / len(audiences[a] | audiences[b])
        )
        >= 0.8
    ]
    assert (302, 303, 0.8) in expected
    assert (
        rows_of(find_near_duplicates(_make_audience_df(spark, audiences))) == expected
    )


def test_connected_components_of_long_chains_stars_and_cycles(spark):
    components = [
        list(range(600)),
        list(range(1000, 1300)),
        [2000, 2001, 2002],
        [-5, 2**62],
    ]
    chain, star, cycle, pair = components
    edges = [
        *pairwise(chain),
        *((leaf, star[7]) for leaf in star),
        *pairwise(cycle * 2),
        tuple(pair),
        (9999, 9999),
    ]
    node_labels = rows_of(
        connected_components(make_df(spark, "a bigint, b bigint", edges))
    )
    nodes_by_component = defaultdict(list)
    for node, component in node_labels:
        nodes_by_component[component].append(node)
    assert Counter(map(tuple, nodes_by_component.values())) == Counter(
        map(tuple, components)
    )
