"""Mix sources to target weights using Pareto order sampling (Rosen, 1997).

A source with sampling rate r contributes floor(r) guaranteed copies of every document. The remainder is
sampled without replacement. Each document's rank is the odds of a uniform draw divided by its inclusion odds,
and the lowest ranks are selected. The sample size is fixed in advance, in words, which avoids the variance
around the targets that independent (Bernoulli) sampling would introduce.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    inline_outer,
    isnull,
    least,
    lit,
    log2,
    map_from_arrays,
    nanvl,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from dealmill.operators.ordering import with_row_numbers, with_running_totals
from dealmill.operators.skew import skew_aware_join, repartition_if_small
from dealmill.sources.workspace import materialize

WORD = r"[^\x20\x09-\x0D]+"
SLICES_PER_PARTITION = 16


def favour_substance(size: Column) -> Column:
    """Return the default log-scaled importance: 1,000 words get about three times the odds of 10 words."""
    return log2(size + 2)


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    ``weights`` maps each source to its weight; omitted sources are excluded. A sequence of weights is instead
    cycled over the sources in code point order, nulls last. The total word budget is ``budget`` times the corpus
    word count, with at most ``max_copies`` copies per document. Within a source, inclusion odds are proportional
    to ``importance(size)``, which may reference any column; non-positive values are clamped to near zero.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_copies: int = 2
    importance: Callable[[Column], Column] = favour_substance
    seed: int = 0

    def __post_init__(self):
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.budget < 0 or self.max_copies < 1:
            raise ValueError(
                "a mix needs weights and a budget that are not negative, and at least one copy"
            )


def _row_identity_keys(seed: int) -> list[Column]:
    """Return two non-null join keys that match for rows with the same ``doc_id``, ``source`` and ``text``."""
    content_hash = xxhash64(
        lit(seed), "doc_id", isnull("source"), "source", isnull("text"), "text"
    )
    return [coalesce("doc_id", lit(0)).alias("id"), content_hash.alias("lot")]


def _source_key(source: Column) -> Column:
    """Return a non-null key that preserves the source sort order, nulls last."""
    return coalesce(concat(lit("0"), source), lit("1"))


def _with_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        source_keys = array(
            *(_source_key(lit(name).cast("string")) for name in weights)
        )
        weight_map = map_from_arrays(
            source_keys, lit([float(weight) for weight in weights.values()])
        )
        return sources.withColumn(
            "weight", coalesce(weight_map[col("source_key")], lit(0.0))
        )
    weight_array = lit([float(weight) for weight in weights])
    index = ((col("place") - 1) % len(weights)).cast("int")
    return with_row_numbers(sources, [], ["source_key"], "place").select(
        *sources.columns, weight_array[index].alias("weight")
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess until no source exceeds its cap."""
    size = col("source_size")
    weight = col("weight")
    cap = config.max_copies * size
    words_per_weight = 0.0
    prev_capped_count = -1
    while True:
        is_capped = words_per_weight * weight >= cap
        remaining_words_expr = config.budget * F.sum(size) - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        totals = sources.agg(
            count_if(is_capped), remaining_words_expr, F.sum(when(~is_capped, weight))
        )
        capped_count, remaining_words, uncapped_weight = totals.first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return sources.withColumn(
                "target", least(cap.cast("double"), words_per_weight * weight)
            )
        words_per_weight = remaining_words / uncapped_weight
        prev_capped_count = capped_count


def _with_document_metrics(docs: DataFrame, config: MixConfig) -> DataFrame:
    size = regexp_count(coalesce("text", lit("")), lit(WORD)).cast("long")
    # A single-element array evaluates the word count once, however often the importance expression references it.
    metrics = transform(
        array(size),
        lambda words: struct(
            words.alias("size"), config.importance(words).alias("raw")
        ),
    )
    rows = docs.select(
        *_row_identity_keys(config.seed), "doc_id", "source", inline_outer(metrics)
    )
    importance = least(
        greatest(nanvl(col("raw").cast("double"), lit(0.0)), lit(1e-9)), lit(1e9)
    )
    return rows.withColumns(
        {"importance": importance, "source_key": _source_key(col("source"))}
    ).drop("raw")


def _allocate_copies(doc_metrics: DataFrame, config: MixConfig) -> DataFrame:
    """Compute ``copies`` per document key (``id``, ``lot``), along with its source statistics and Pareto rank."""
    unique_docs = doc_metrics.groupBy("id", "lot", "source_key").agg(
        F.sum("size").alias("words"), F.max("importance").alias("importance")
    )
    unique_docs = materialize(unique_docs, "mix-units")
    words = col("words")
    # Sum as decimals so that ranks do not depend on row order.
    weighted_sum = F.sum((col("importance") * words).cast("decimal(38, 9)")).cast(
        "double"
    )
    sources = unique_docs.groupBy("source_key").agg(
        F.sum(words).alias("source_size"),
        try_divide(weighted_sum, F.sum(words)).alias("mean_importance"),
    )
    sources = _with_targets(
        materialize(_with_weights(sources, config.weights), "mix-sources"), config
    )

    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    base_copies = floor(rate)
    fraction = rate - floor(rate)
    draw = (shiftrightunsigned("lot", 12) + 0.5) / 2.0**52
    relative_importance = coalesce(
        try_divide("importance", "mean_importance"), lit(1.0)
    )
    odds = fraction / (1 - fraction) * relative_importance
    # Source-level odds scale all of a source's ranks equally. Omitting them preserves order and balances the slices.
    ranked = skew_aware_join(unique_docs, sources, "source_key").withColumn(
        "order", draw / (1 - draw) / relative_importance
    )
    num_slices = SLICES_PER_PARTITION * int(
        doc_metrics.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    slice_id = floor(num_slices * (1 - 1 / (1 + col("order"))))
    running_totals = with_running_totals(
        ranked, ["source_key"], ["order", "id", "lot"], {"so_far": words}, slice_id
    )
    is_sampled = (fraction > 0) & (
        col("so_far") - words / 2 < fraction * col("source_size")
    )
    return running_totals.select(
        "id",
        "lot",
        "source_size",
        "target",
        (base_copies + is_sampled.cast("int")).cast("int").alias("copies"),
        (odds / (1 + odds)).alias("inclusion"),
        try_divide(draw / (1 - draw), odds).alias("pareto_rank"),
    )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the copy count for each row of ``doc_id``, ``source`` and ``text``, without shuffling the text.

    Returns ``doc_id``, ``size`` (words), the source's ``source_size`` and ``target``, ``taken`` (words selected),
    ``source``, ``copies``, the target ``inclusion`` probability of the sampled copy, and ``pareto_rank``
    (null if nothing is sampled). Each source's sample is cut off at the word count closest to its target, so the
    error is at most half a document. Results are deterministic regardless of input partitioning.

    Null text has size 0, a null source is treated as a separate source, and empty input returns no rows. Rows that
    match on all three columns are each counted but share one random draw. Ties go to the smaller ``doc_id``.
    """
    doc_metrics = materialize(
        _with_document_metrics(repartition_if_small(docs), config), "mix-sizes"
    )
    allocated = skew_aware_join(
        doc_metrics.drop("importance", "source_key"),
        _allocate_copies(doc_metrics, config),
        ["id", "lot"],
    )
    selected_words = (col("size") * col("copies")).alias("taken")
    return allocated.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        selected_words,
        "source",
        "copies",
        "inclusion",
        "pareto_rank",
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row of ``docs`` by its ``plan_mix`` copy count, preserving all columns including ``doc_id``."""
    doc_metrics = materialize(
        _with_document_metrics(repartition_if_small(docs), config), "mix-sizes"
    )
    copy_counts = (
        _allocate_copies(doc_metrics, config)
        .where(col("copies") > 0)
        .select("id", "lot", "copies")
    )
    keyed_docs = docs.select(*_row_identity_keys(config.seed), struct("*").alias("row"))
    selected_docs = skew_aware_join(
        keyed_docs, copy_counts, ["id", "lot"], hot_in=doc_metrics
    )
    return selected_docs.select("row", explode(sequence(lit(1), "copies"))).select(
        "row.*"
    )
