"""Predefined corpus queries over a directory of ``documents``, ``labels``, ``pages`` and ``embeddings`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from dealmill.llm.lengths import length_histogram, mark_percentiles
from dealmill.llm.main_text import extract_main_text
from dealmill.llm.mixing import MixConfig, plan_mix
from dealmill.llm.neighbours import build_index, search
from dealmill.llm.packing import split_into_pieces, pack_pieces
from dealmill.llm.simhash import near_duplicate_groups
from dealmill.llm.toxicity import DEFAULT_THRESHOLD, fit_classifier, classify_toxicity
from dealmill.llm.urls import SOFT_TERMS, STRICT_TERMS, Rule, classify_urls
from dealmill.operators.skew import repartition_if_small

TRAINING_MIX = MixConfig(weights=(3, 1, 2), budget=1.5, max_copies=2)
URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
QUERY_ID_DIVISOR = 100
FOLDS, HELD_OUT_FOLD = 4, 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (Hamming distance <= 2)."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = repartition_if_small(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return each document piece's sequence and offset, with its token ids replaced by a checksum."""
    pieces = split_into_pieces(docs)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plan for packing all documents into sequences of at most 1,024 tokens."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the ``held_out`` fold's labels from training and calibration.

    ``predicted`` uses a global threshold; ``rejected`` uses the threshold for the document's language.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    predicted = (col("score") >= DEFAULT_THRESHOLD).cast("int")
    return classify_toxicity(docs, fit_classifier(docs, labels), labels).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "lang",
        "threshold",
        "rejected",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked using ``URL_RULES`` and the default term lists."""
    classified = classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return classified.select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "strict_terms",
        "soft_terms",
        "weight",
    )


URL_VERDICTS_SQL = rf"""
WITH rules (verdict, host, path) AS (VALUES {", ".join(str(tuple(rule)) for rule in URL_RULES)}),
parts AS (
    SELECT page_id,
           lower(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           regexp_extract_all(lower(url_decode(coalesce(url, ''))), '\p{{L}}+') AS words,
           list_sort(list_intersect(words, {list(STRICT_TERMS)})) AS strict_terms,
           list_sort(list_intersect(words, {list(SOFT_TERMS)})) AS soft_terms,
           (2 * len(strict_terms) + len(soft_terms))::INTEGER AS weight
    FROM pages)
SELECT page_id, p.host, p.path, r.host || r.path AS rule,
       coalesce(r.verdict, if(weight >= 2, 'block', 'allow')) AS verdict, strict_terms, soft_terms, weight
FROM parts p
LEFT JOIN rules r ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours among all vectors for each vector whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search(
        build_index(embeddings), embeddings.where(col("vec_id") % QUERY_ID_DIVISOR == 0)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to ``TRAINING_MIX``."""
    return plan_mix(read_table(spark, data_dir, "documents"), TRAINING_MIX)


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token length histogram with totals, percentiles and retention at each length as a context limit."""
    return mark_percentiles(length_histogram(read_table(spark, data_dir, "documents")))
