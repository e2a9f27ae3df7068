"""An exact histogram of document token counts, with statistics derived from its suffix sums without another scan."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, lit, when

from dealmill.llm.arrays import encode_utf8
from dealmill.llm.tokens import Encoder, broadcast_vocabulary
from dealmill.operators.ordering import with_running_totals
from dealmill.operators.skew import repartition_if_small
from dealmill.sources.workspace import materialize

PERCENTILES = (1, 5, 25, 50, 75, 90, 95, 99, 100)
LENGTHS_PER_SLICE = 64


def length_histogram(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Return one row per distinct token ``length`` of ``text``, with its count of ``documents`` and these sums:

    - ``documents_at_least``, ``tokens_at_least``: totals over documents of this length or longer.
    - ``truncated_tokens``: tokens remaining in the corpus if every document is truncated to this length.
    - ``total_documents``, ``total_tokens``: totals over the corpus.

    Null and empty texts have length 0, duplicate rows are all counted, other columns are ignored, and empty input
    produces no rows. T tokens allow at most sqrt(2T) + 1 distinct lengths, and each task shuffles only its counts.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary.value)
        for batch in batches:
            yield pa.record_batch([encoder.count(batch["text"])], ["length"])

    lengths = repartition_if_small(
        docs.select(encode_utf8("text").alias("text"))
    ).mapInArrow(count_tokens, "length long")
    counts = materialize(
        lengths.groupBy("length").agg(count("*").alias("documents")), "lengths"
    )
    length = col("length")
    sum_exprs = {
        "documents_at_least": col("documents"),
        "tokens_at_least": length * col("documents"),
    }
    suffix_sums = with_running_totals(
        counts, [], [length.desc()], sum_exprs, -floor(length / LENGTHS_PER_SLICE)
    )
    renames = {
        "documents_at_least_total": "total_documents",
        "tokens_at_least_total": "total_tokens",
    }
    dropped_tokens = col("tokens_at_least") - length * col("documents_at_least")
    return suffix_sums.withColumnsRenamed(renames).withColumn(
        "truncated_tokens", col("total_tokens") - dropped_tokens
    )


def mark_percentiles(
    histogram: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Add a ``percentiles`` column listing each p for which the row has the smallest length covering p% of documents."""
    if not all(0 < percent <= 100 for percent in percentiles):
        raise ValueError("percentiles lie above 0 and up to 100")
    total = col("total_documents")
    n_shorter = total - col("documents_at_least")
    matching_percentiles = F.filter(
        lit(list(percentiles)),
        lambda percent: (100 * n_shorter < percent * total)
        & (percent * total <= 100 * (n_shorter + col("documents"))),
    )
    return histogram.withColumn("percentiles", matching_percentiles)


def truncation_report(histogram: DataFrame, context_limits: Sequence[int]) -> DataFrame:
    """For each ``context_limit``, count the ``truncated_documents`` that exceed it and the total ``kept_tokens``.

    Suffix sums decrease with length, so the maximum above a limit is the total over all documents that exceed it.
    """
    exploded = histogram.withColumn(
        "context_limit", explode(lit(sorted(set(context_limits))).cast("array<long>"))
    )
    exceeds_limit = col("length") > col("context_limit")
    n_long_docs = F.max(when(exceeds_limit, col("documents_at_least")).otherwise(0))
    long_doc_tokens = F.max(when(exceeds_limit, col("tokens_at_least")).otherwise(0))
    kept_tokens = (
        F.max("total_tokens") - long_doc_tokens + col("context_limit") * n_long_docs
    )
    return exploded.groupBy("context_limit").agg(
        n_long_docs.alias("truncated_documents"), kept_tokens.alias("kept_tokens")
    )
