from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from dealmill.llm.queries import read_table
from dealmill.sources.workspace import materialize
from tests.llm.corpus import documents, generate_toxic_text, generate_text
from tests.llm.test_packing import get_validated_sequence_lengths

CLEAN_DOC_IDS = [n for n in range(200) if n % 5]


def write_corpus(spark, output_dir, texts, labels) -> str:
    docs = documents(
        spark, texts, source=lambda doc_id: ["a", "b", None][(doc_id or 0) % 3]
    )
    colliding_columns = dict.fromkeys(
        ["score", "fingerprint", "size", "length", "row"], lit("mine")
    )
    docs.withColumns(colliding_columns).write.parquet(f"{output_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = [
        (n, generate_text(n, 200) if n % 5 else generate_toxic_text(n, 200))
        for n in range(200)
    ]
    texts += [
        (300, generate_text(1, 200).upper()),
        (301, generate_text(301, 9000)),
        (302, generate_text(301, 9000) + " more"),
    ]
    texts += [(303, None), (304, ""), texts[2], (None, generate_text(305, 50))]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        texts,
        [(n, int(n % 5 == 0)) for n in range(150)],
    )


def test_each_stage_processes_previous_stage_output(spark, folder):
    outputs = [read_table(spark, folder, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], folder), name))
    assert all(output.dtypes == outputs[0].dtypes for output in outputs[1:4])
    clean_counts, deduped_counts, mixed_counts = (
        Counter(row.doc_id for row in output.collect()) for output in outputs[1:4]
    )
    assert clean_counts == Counter([*CLEAN_DOC_IDS, 2, 300, 301, 302, 303, 304, None])
    assert deduped_counts == Counter([*CLEAN_DOC_IDS, 301, 303, None])
    assert set(mixed_counts) <= set(deduped_counts) and set(mixed_counts.values()) == {
        1,
        2,
    }
    pieces = outputs[4].collect()
    assert Counter(piece.doc_id for piece in pieces if piece.piece == 0) == mixed_counts
    assert get_validated_sequence_lengths(pieces, 1024)


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
