"""Score and filter toxic documents with a convolutional classifier, using thresholds calibrated per language.

Scores depend only on the text. Labels are rows of ``doc_id`` and ``toxic``; values other than 0 and 1 are
ignored, and a document with conflicting labels is treated as toxic.
"""

from collections.abc import Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    desc,
    floor,
    greatest,
    isnotnull,
    lead,
    least,
    length,
    lit,
    max_by,
    struct,
    xxhash64,
)

from dealmill.llm.arrays import encode_utf8
from dealmill.llm.text_cnn import TextCnn, hash_words, train
from dealmill.operators.skew import (
    fits_broadcast,
    skew_aware_join,
    repartition_if_small,
)
from dealmill.sources.workspace import materialize

DEFAULT_THRESHOLD = 0.3
MAX_EXAMPLES = 12_000
MAX_EXAMPLE_BYTES = 48 << 20
TEXT_BATCH_SIZE = 64
# Calibrated thresholds are multiples of 1 / THRESHOLD_STEPS.
THRESHOLD_STEPS = 100
# Minimum examples per class (toxic and clean) for a language to get its own threshold.
MIN_CALIBRATION_EXAMPLES = 10


def _clean_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.select("doc_id", col("toxic").try_cast("int")).where(
        col("toxic").isin(0, 1)
    )
    return (
        valid_labels.where(isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int, seed: int
) -> DataFrame:
    """Sample distinct labelled texts with a seeded sort key, ``lot``. Up to 25% of ``max_examples`` are toxic."""
    sort_key = xxhash64(lit(seed), "doc_id")
    toxic, clean = (
        _clean_labels(labels)
        .where(col("toxic") == label)
        .orderBy(sort_key, "doc_id")
        .limit(quota)
        for label, quota in (
            (1, max_examples // 4),
            (0, max_examples - max_examples // 4),
        )
    )
    texts = docs.select("doc_id", encode_utf8("text").alias("text")).join(
        broadcast(toxic.union(clean)), "doc_id"
    )
    sample = texts.select(
        xxhash64(lit(seed), "text").alias("lot"),
        length("text").alias("bytes"),
        "text",
        "toxic",
    )
    sample = materialize(sample.distinct(), "examples")
    sizes = (
        sample.groupBy("lot")
        .agg(F.sum("bytes").alias("bytes"))
        .where(col("bytes") <= max_bytes)
    )
    sizes = sizes.toArrow().sort_by("lot")
    selected_keys = sizes["lot"].to_numpy()[
        np.cumsum(sizes["bytes"].to_numpy()) <= max_bytes
    ]
    within_budget = (
        (col("lot") <= int(selected_keys[-1])) if len(selected_keys) else lit(False)
    )
    return sample.where(within_budget & (col("bytes") <= max_bytes))


def _collect_hashed_examples(
    examples: DataFrame,
) -> tuple[list[np.ndarray], np.ndarray]:
    """Collect the examples' word hashes and labels on the driver, ordered by ``lot``."""
    rows, hashes_by_key = examples.toLocalIterator(), {}
    while batch := list(islice(rows, TEXT_BATCH_SIZE)):
        chunks = hash_words(pa.array([row.text for row in batch], pa.binary()))
        texts = (
            words[start:end]
            for words, offsets in chunks
            for start, end in pairwise(offsets)
        )
        hashes_by_key |= {
            (row.lot, row.toxic): words for row, words in zip(batch, texts)
        }
    sorted_keys = sorted(hashes_by_key)
    return [hashes_by_key[key] for key in sorted_keys], np.array(
        [toxic for _, toxic in sorted_keys]
    )


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
    seed: int = 0,
) -> TextCnn:
    """Train on a sample of untruncated labelled texts, limited to ``max_examples`` ids and ``max_bytes`` bytes.

    Only the sample is sent to the driver, and only its word hashes stay in memory. The result is independent of
    input partitioning. Every text scores 0 if there are no toxic examples, and 1 if all examples are toxic.
    """
    classifier = train(
        *_collect_hashed_examples(
            _sample_examples(docs, labels, max_examples, max_bytes, seed)
        ),
        seed,
    )
    # Release the sample's memory, which the allocator would otherwise retain for the life of the application.
    pa.system_memory_pool().release_unused()
    return classifier


def _score(docs: DataFrame, classifier: TextCnn) -> Column:
    """Build the score column using broadcast weights, which the cap on embeddings keeps under 5 MB."""
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(vars(classifier))

    @arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = TextCnn(**broadcast_weights.value)
        for texts in batches:
            yield pa.array(model.score(texts))

    # Mark the UDF nondeterministic so the optimizer does not duplicate it into every filter on the score.
    return toxicity.asNondeterministic()(encode_utf8("text"))


def score_documents(docs: DataFrame, classifier: TextCnn) -> DataFrame:
    """Add or replace a ``score`` column (0 to 1) computed over the full ``text``. Null text is treated as empty."""
    return docs.withColumn("score", _score(docs, classifier))


def calibrate(
    scored: DataFrame, labels: DataFrame, default: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """For each ``lang`` with enough labels, return the ``threshold`` that maximizes F1 over all its labelled documents.

    Scores are binned, so each language's window partition has at most ``THRESHOLD_STEPS`` + 1 rows regardless of
    document count. Ties go to the threshold closest to ``default``.
    """
    labelled = skew_aware_join(
        scored.select("doc_id", "lang", "score").dropna(),
        _clean_labels(labels),
        "doc_id",
    )
    histogram = labelled.groupBy(
        "lang", floor(col("score") * THRESHOLD_STEPS).alias("step")
    ).agg(F.sum("toxic").alias("toxic"), F.sum(1 - col("toxic")).alias("clean"))
    lang_window = Window.partitionBy("lang")
    desc_window = lang_window.orderBy(desc("step"))
    true_positives = F.sum("toxic").over(desc_window)
    total_toxic = F.sum("toxic").over(lang_window)
    # Any threshold above the next lower non-empty bin, up to this bin, rejects the same documents.
    min_step = coalesce(lead("step").over(desc_window), lit(0)) + 1
    candidates = histogram.select(
        "lang",
        "step",
        least(
            greatest(lit(default), min_step / THRESHOLD_STEPS),
            col("step") / THRESHOLD_STEPS,
        ).alias("at"),
        (
            2
            * true_positives
            / (true_positives + F.sum("clean").over(desc_window) + total_toxic)
        ).alias("f1"),
        least(total_toxic, F.sum("clean").over(lang_window)).alias("examples"),
    ).where((col("examples") >= MIN_CALIBRATION_EXAMPLES) & (col("step") > 0))
    best_threshold = max_by("at", struct("f1", -F.abs(col("at") - default), "at"))
    return materialize(
        candidates.groupBy("lang").agg(best_threshold.alias("threshold")), "thresholds"
    )


def _with_verdicts(
    scored: DataFrame, thresholds: DataFrame, default: float, languages: DataFrame
) -> DataFrame:
    joined = skew_aware_join(
        scored, thresholds, "lang", "left", hot_in=languages
    ).fillna({"threshold": default})
    return joined.withColumn("rejected", col("score") >= col("threshold"))


def classify_toxicity(
    docs: DataFrame,
    classifier: TextCnn,
    labels: DataFrame,
    default: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, ``score``, per-language ``threshold`` and ``rejected`` flag.

    Each text is scored once and never shuffled. Null languages and those with too few labels use the ``default``
    threshold. Scores at or above the threshold are rejected. Duplicate rows and rows with a null id are
    classified normally. Other columns are ignored.
    """
    scored = score_documents(
        repartition_if_small(docs.select("doc_id", "lang", "text")), classifier
    )
    scored = materialize(scored.drop("text"), "scores")
    classified = _with_verdicts(
        scored, calibrate(scored, labels, default), default, scored
    )
    return classified.select("doc_id", "lang", "score", "threshold", "rejected")


def score_and_calibrate(
    docs: DataFrame, classifier: TextCnn, labels: DataFrame
) -> DataFrame:
    """Score and ``calibrate``. To avoid shuffling texts, unlabelled ones are skipped only if ids can be broadcast."""
    texts = repartition_if_small(docs.select("doc_id", "lang", "text"))
    labelled_ids = labels.select("doc_id")
    if fits_broadcast(labelled_ids):
        texts = texts.join(broadcast(labelled_ids), "doc_id", "left_semi")
    return calibrate(
        materialize(score_documents(texts, classifier).drop("text"), "scores"), labels
    )


def drop_toxic(
    docs: DataFrame,
    classifier: TextCnn,
    thresholds: DataFrame,
    default: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Keep rows that score below the threshold for their ``lang`` (``default`` if missing), preserving all columns."""
    scored = repartition_if_small(docs).select(
        "lang", _score(docs, classifier).alias("score"), struct("*").alias("row")
    )
    return (
        _with_verdicts(scored, thresholds, default, docs)
        .where(~col("rejected"))
        .select("row.*")
    )
