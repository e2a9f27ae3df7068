import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from dealmill.llm.mixing import MixConfig, mix_sources, plan_mix
from dealmill.llm.queries import TRAINING_MIX, read_table, source_mix
from tests.llm.corpus import documents


def group_by_source(rows) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    return groups


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"B": 10, "a": 100, "é": 90, None: 400}
    texts = [(n, "w " * size) for n, size in enumerate(sizes.values())]
    plan = plan_mix(
        documents(spark, texts, source=list(sizes).__getitem__), TRAINING_MIX
    )
    # 900 words are split by weights 3, 1, 2, 3. B is capped at 20 and é at 180, leaving 700 for weights 1 and 3.
    assert {row.source: row.target for row in plan.collect()} == {
        "B": 20,
        "a": 175,
        "é": 180,
        None: 525,
    }


def test_samples_lowest_pareto_ranks_up_to_each_source_target(spark, medium_dir):
    rows = source_mix(spark, medium_dir).collect()
    doc_rows = read_table(spark, medium_dir, "documents").collect()
    sizes = {row.doc_id: len(re.findall(r"[^ \t-\r]+", row.text)) for row in doc_rows}
    assert {row.doc_id: row.size for row in rows} == sizes
    assert sum(
        group[0].target for group in group_by_source(rows).values()
    ) == pytest.approx(1.5 * sum(sizes.values()))
    for group in group_by_source(rows).values():
        target = group[0].target
        full_epochs = int(group[0].target // group[0].source_size)
        assert (
            abs(sum(row.taken for row in group) - target)
            <= max(row.size for row in group) / 2
        )
        copies = [
            row.copies for row in sorted(group, key=lambda row: row.pareto_rank or 0)
        ]
        assert copies == sorted(copies, reverse=True) and set(copies) <= {
            full_epochs,
            min(2, full_epochs + 1),
        }


def test_sampling_rates_match_unequal_inclusion_probabilities(spark):
    docs = spark.range(12_000).selectExpr(
        "id AS doc_id", "'a b' AS text", "'hot' AS source"
    )
    config = MixConfig(
        {"hot": 1}, budget=0.1, importance=lambda size: 1 + 3 * (col("doc_id") % 2)
    )
    rows = plan_mix(docs, config).collect()
    assert sum(row.copies for row in rows) == 1200
    for inclusion_probability, count in Counter(
        row.inclusion for row in rows if row.copies
    ).items():
        assert count / 6000 == pytest.approx(inclusion_probability, rel=0.15)
    assert sorted(plan_mix(docs.repartition(3), config).collect()) == sorted(rows)


def test_upsamples_edge_case_rows_as_planned_and_preserves_columns(spark, as_if_large):
    texts = [
        (1, None),
        (2, ""),
        (None, "a\xa0b c"),
        (4, "a b"),
        (4, "a b"),
        (4, "x " * 100_000),
        (5, "omitted"),
    ]
    docs = documents(
        spark, texts, source={1: "empty", 2: "empty", 4: "web", 5: "other"}.get
    )
    docs = docs.withColumns(
        dict.fromkeys(["size", "copies", "row", "id", "lot"], lit("mine"))
    )
    config = MixConfig(
        {"empty": 1, None: 1, "web": 1}, budget=9, importance=lambda size: lit(None)
    )
    planned = Counter(
        (row.doc_id, row.size, row.copies) for row in plan_mix(docs, config).collect()
    )
    assert planned == {
        (1, 0, 0): 1,
        (2, 0, 0): 1,
        (None, 2, 2): 1,
        (4, 2, 2): 2,
        (4, 100_000, 2): 1,
        (5, 1, 0): 1,
    }
    assert Counter(mix_sources(docs, config).collect()) == Counter(
        docs.collect()[2:6] * 2
    )


def test_handles_empty_table_and_rejects_negative_weights(spark):
    assert plan_mix(documents(spark, []), TRAINING_MIX).collect() == []
    with pytest.raises(ValueError):
        MixConfig([1, -1])
