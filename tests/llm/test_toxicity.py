from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from dealmill.llm import text_cnn, toxicity
from dealmill.llm.queries import read_table, toxicity_scores
from dealmill.llm.toxicity import (
    calibrate,
    score_and_calibrate,
    drop_toxic,
    fit_classifier,
    classify_toxicity,
)
from tests.llm.corpus import documents, generate_toxic_text, generate_text

LABELS_SCHEMA = "doc_id long, toxic int"


def language(doc_id: int | None) -> str | None:
    return None if doc_id is None else "de" if doc_id % 3 == 0 else "en"


def arrow(*texts: str) -> pa.Array:
    return pa.array([text.encode() for text in texts], pa.binary())


@pytest.fixture(scope="module")
def corpus(spark):
    texts = [
        (
            n,
            (
                generate_text(n, 150)
                if n % 5
                else generate_toxic_text(n, 150, language(n))
            ),
        )
        for n in range(500)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (1, None),
        (2, 7),
        (None, 1),
        (5, 1),
        (9999, 1),
    ]
    return documents(spark, texts, lang=language), spark.createDataFrame(
        labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def classifier(corpus):
    return fit_classifier(*corpus)


def test_word_hashes_ignore_case_and_surrounding_punctuation():
    [(hashes, offsets)] = text_cnn.hash_words(
        arrow("Ärgerlichkeit", "", "“ärgerlichkeit”,\xa0ärgerlichkeiten", "a")
    )
    assert offsets.tolist() == [0, 1, 1, 3, 4]
    assert hashes[0].tolist() == hashes[1].tolist()
    assert (hashes[1] == hashes[2]).tolist() == [False, True, True]


def test_gradients_match_finite_differences(classifier):
    param_names = ["filters", "filter_bias", "output", "output_bias", "embeddings"]
    model = replace(
        classifier,
        **{name: getattr(classifier, name).astype(np.float64) for name in param_names},
    )
    texts = arrow(generate_toxic_text(1, 12), generate_text(2, 12), "")
    labels = np.array([0, 1, 1])
    [(hashes, offsets)] = text_cnn.hash_words(texts)
    dense_gradients, (rows, values) = model.gradients(
        model.rows_of(hashes), offsets, labels
    )
    np.add.at(embedding_gradients := np.zeros_like(model.embeddings), rows, values)
    for name, gradient in zip(
        param_names, [*dense_gradients, embedding_gradients[:-1]]
    ):
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        losses = []
        for delta in (1e-5, -2e-5, 1e-5):
            getattr(model, name)[index] += delta
            losses.append(-np.log(np.abs(1 - labels - model.score(texts))).mean())
        assert (losses[0] - losses[1]) / 2e-5 == pytest.approx(
            gradient[index], rel=1e-4
        ), name


def test_score_uses_full_text_and_is_independent_of_batching(classifier, monkeypatch):
    long_text = generate_text(7, 150_000)
    texts = [long_text, "nitwit", "", long_text + " blockhead", "w1 w2"]
    batch_scores = classifier.score(arrow(*texts))
    assert (batch_scores >= 0.3).tolist() == [False, True, False, True, False]
    monkeypatch.setattr(text_cnn, "WINDOWS_AT_ONCE", 1001)
    assert [classifier.score(arrow(text))[0] for text in texts] == pytest.approx(
        batch_scores, abs=1e-6
    )


def train_model(texts: list[str], labels: list[bool]) -> text_cnn.TextCnn:
    batches = text_cnn.hash_words(arrow(*texts))
    hashed_texts = [
        hashes[start:end]
        for hashes, offsets in batches
        for start, end in pairwise(offsets)
    ]
    return text_cnn.train(hashed_texts, np.array(labels, int), seed=0)


def generate_text_with_words(seed: int, words: list[str]) -> str:
    """Generate 300 words of text and insert the given words at regular intervals."""
    return " ".join(
        f"{generate_text(100 * seed + index, 300 // len(words))} {word}"
        for index, word in enumerate(words)
    )


def test_ambiguous_word_is_toxic_only_when_repeated():
    # Synthetic data: clean texts mention "donkey" at most once, while toxic texts repeat it as an insult.
    texts = [
        [
            generate_text_with_words(n, ["donkey"] * 6),
            generate_text_with_words(n, ["donkey"]),
            generate_text(n, 300),
        ][min(n % 8, 2)]
        for n in range(480)
    ]
    labels = [n % 8 == 0 for n in range(480)]
    assert (
        train_model(texts[:400], labels[:400]).score(arrow(*texts[400:])) >= 0.3
    ).tolist() == labels[400:]


def test_generalizes_to_unseen_inflections_of_short_stem():
    # Synthetic data: each inflection of the insult occurs only once.
    texts = [
        (
            generate_text(n, 300)
            if n % 8
            else generate_text_with_words(n, [f"dolt{n}x{form}" for form in range(5)])
        )
        for n in range(480)
    ]
    labels = [n % 8 == 0 for n in range(480)]
    assert (
        train_model(texts[:400], labels[:400]).score(arrow(*texts[400:])) >= 0.3
    ).tolist() == labels[400:]


def test_learns_inflected_stem_from_two_examples():
    # Synthetic data: most toxic examples are in one language, with only two training examples in another.
    rare_texts = [
        generate_text_with_words(n, [f"dolt{n}x{form}" for form in range(6)])
        for n in range(1000, 1005)
    ]
    texts = [
        generate_text(n, 300) if n % 8 else generate_toxic_text(n, 300)
        for n in range(300)
    ]
    model = train_model(
        texts + rare_texts[:2], [n % 8 == 0 for n in range(300)] + [True] * 2
    )
    assert (
        model.score(arrow(*rare_texts[2:], generate_text(2000, 300))) >= 0.3
    ).tolist() == [True, True, True, False]


def test_clips_embedding_gradient_of_frequent_word():
    rows = np.array([7] * 5000 + [3])
    values = np.full((5001, text_cnn.DIMENSIONS), 0.001)
    unique_rows, (rare_word_gradient, frequent_word_gradient) = (
        text_cnn._clip_embedding_gradients(rows, values)
    )
    assert unique_rows.tolist() == [3, 7] and rare_word_gradient == pytest.approx(
        values[0]
    )
    assert np.linalg.norm(frequent_word_gradient) == pytest.approx(
        text_cnn.MAX_EMBEDDING_GRADIENT
    )


def test_classifies_unlabelled_documents_correctly(corpus, classifier):
    rejected_ids = [
        row.doc_id
        for row in classify_toxicity(corpus[0], classifier, corpus[1]).collect()
        if row.rejected
    ]
    assert sorted(rejected_ids) == list(range(0, 500, 5))


def test_training_is_independent_of_partitioning_and_respects_sample_limits(
    corpus, classifier
):
    docs, labels = corpus
    retrained_classifier = fit_classifier(docs.repartition(3), labels.repartition(5))
    assert np.array_equal(retrained_classifier.embeddings, classifier.embeddings)
    assert toxicity._sample_examples(docs, labels, 40, 10**9, 0).count() == 40
    assert (
        4000
        < sum(
            len(row.text)
            for row in toxicity._sample_examples(docs, labels, 40, 5000, 0).collect()
        )
        <= 5000
    )


def test_calibrates_threshold_per_language(spark):
    scores = {
        "high": (0.555, 0.9),
        "low": (0.02, 0.125),
        "wide": (0.1, 0.8),
        None: (0.7, 0.9),
    }
    rows = [
        (lang, pair[toxic], toxic)
        for lang, pair in scores.items()
        for toxic in (0, 1)
        for _ in range(10)
    ]
    rows += [("rare", 0.6, 0), ("rare", 0.9, 1)]
    rows_with_ids = [(n, *row) for n, row in enumerate(rows)]
    df = spark.createDataFrame(
        rows_with_ids, "doc_id long, lang string, score double, toxic int"
    )
    assert dict(calibrate(df, df).collect()) == {"high": 0.56, "low": 0.12, "wide": 0.3}


def test_filter_keeps_clean_edge_case_rows_and_preserves_columns(
    spark, corpus, classifier, as_if_large
):
    texts = [
        (1, None),
        (2, ""),
        (None, "w1"),
        (4, "w1 w2"),
        (4, "w1 w2"),
        (None, "nitwit"),
        (6, "HOLZKOPF!"),
    ]
    colliding_columns = dict.fromkeys(
        ["score", "threshold", "rejected", "row"], lit("mine")
    )
    docs = documents(spark, texts, lang=language).withColumns(colliding_columns)
    clean_docs = drop_toxic(
        docs, classifier, score_and_calibrate(corpus[0], classifier, corpus[1])
    )
    assert sorted(clean_docs.collect(), key=str) == sorted(docs.collect()[:5], key=str)


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(2, 0), (3, 1)]])
def test_too_few_examples_and_empty_tables(spark, labels):
    docs, labels = documents(
        spark, [(1, "w1"), (2, ""), (3, None)]
    ), spark.createDataFrame(labels, LABELS_SCHEMA)
    classifier = fit_classifier(docs, labels)
    assert all(
        0 <= row.score <= 1
        for row in classify_toxicity(docs, classifier, labels).collect()
    )
    assert classify_toxicity(docs.limit(0), classifier, labels).collect() == []


def test_held_out_f1_score_on_the_corpus(spark, medium_dir):
    scored_docs = toxicity_scores(spark, medium_dir)
    assert scored_docs.count() == read_table(spark, medium_dir, "documents").count()
    held_out = (
        scored_docs.where("held_out")
        .join(read_table(spark, medium_dir, "labels"), "doc_id")
        .collect()
    )
    true_positives = sum(row.predicted and row.toxic for row in held_out)
    assert (
        2 * true_positives / sum(row.predicted + row.toxic for row in held_out) > 0.85
    )
