"""Build packed training sequences from raw documents: toxicity filtering, near-deduplication, mixing and packing.

Each stage takes the SparkSession, the previous stage's output and the table directory. All stages but the last
preserve the input columns, including any extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from dealmill.llm.mixing import mix_sources
from dealmill.llm.queries import TRAINING_MIX, packing_plan, read_table
from dealmill.llm.simhash import drop_near_duplicates
from dealmill.llm.toxicity import score_and_calibrate, drop_toxic, fit_classifier
from dealmill.sources.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language.

    The classifier is trained on the labelled documents in ``sf_dir``. Null text is treated as empty, a null
    language uses the default threshold, and duplicate rows get the same result.
    """
    corpus = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels")
    classifier = fit_classifier(corpus, labels)
    return drop_toxic(docs, classifier, score_and_calibrate(corpus, classifier, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (SimHash over three-word shingles, Hamming distance <= 2).

    The smallest id is kept, with nulls ordered last. Duplicate rows share a cluster, as do all null and blank texts.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source mix, emitting each document zero, one or two times with its original id.

    Null is treated as a separate source, null text counts as zero words, and duplicate rows share one random draw.
    """
    return mix_sources(docs, TRAINING_MIX)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of each document into training sequences.

    Duplicates are packed separately, long documents are split, and null or empty text becomes a single EOS token.
    """
    return packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
