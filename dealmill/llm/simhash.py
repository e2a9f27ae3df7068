"""SimHash near-duplicate detection: an exact search that connects all fingerprint pairs within a Hamming radius.

Identical fingerprints are deduplicated first. Two fingerprints within the radius differ in at most that many
bit blocks, so they share a bucket keyed by the remaining blocks (Manku, Jain and Das Sarma, 2007).
Oversized buckets are split recursively in the same way. Each bucket is searched with bit-sliced comparisons
and emits at most one edge per member.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    lower,
    lpad,
    map_from_arrays,
    struct,
    to_json,
    xxhash64,
)

from dealmill.llm.arrays import encode_utf8
from dealmill.llm.bit_slices import find_near_pairs, unpack_bits
from dealmill.operators.components import connected_components
from dealmill.operators.skew import skew_aware_join, repartition_if_small
from dealmill.sources.workspace import materialize

BITS = 64
SHINGLE_BATCH_SIZE = 2**16 - 1


@dataclass(frozen=True)
class SimHash:
    """SimHash search settings. ``key_blocks`` and ``bucket_size`` affect performance only, not results.

    Fingerprints are split into ``radius + key_blocks`` blocks, and each combination of ``key_blocks`` blocks forms
    a bucket key (six 32-bit keys by default). Pairwise comparison is limited to ``bucket_size`` fingerprints.
    """

    shingle_words: int = 3
    radius: int = 2
    seed: int = 42
    key_blocks: int = 2
    bucket_size: int = 1024

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.key_blocks < 1
            or not 0 <= self.radius < self.bucket_size.bit_length()
        ):
            raise ValueError(
                "shingle_words and key_blocks must be positive, and radius from 0 to log2(bucket_size)"
            )

    def of_text(self, text: bytes) -> int:
        """Return the fingerprint as a signed integer, by strict bitwise majority of the shingles' XXH64 hashes.

        The text is ASCII-lowercased and split on ASCII whitespace. A text shorter than ``shingle_words`` forms
        a single shingle, and a text with no words has fingerprint zero.
        """
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(self.seed)), np.uint64
        )
        bit_counts = np.zeros(BITS, np.int64)
        for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
            bit_counts += unpack_bits(hashes[start : start + SHINGLE_BATCH_SIZE]).sum(
                axis=0, dtype=np.uint16
            )
        return int(
            np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8")[0]
        )

    def fingerprint(self, text: Column | str) -> Column:
        """Apply ``of_text`` to a column, treating nulls as empty strings."""

        @arrow_udf("long")
        def simhash(texts: pa.Array) -> pa.Array:
            return pa.array([self.of_text(text.as_py()) for text in texts], pa.int64())

        return simhash(encode_utf8(text))


def _free_bits(mask: int) -> list[int]:
    return [bit for bit in range(BITS) if not mask >> bit & 1]


def _expand_mask(mask: int, radius: int, key_blocks: int) -> list[int]:
    """Return expanded signed masks such that any near pair matching on ``mask`` matches on at least one of them."""
    free_bits = _free_bits(mask)
    num_blocks = radius + key_blocks
    blocks = [
        sum(1 << bit for bit in free_bits[block::num_blocks])
        for block in range(num_blocks)
    ]
    unsigned_masks = {
        mask % 2**BITS | sum(selected) for selected in combinations(blocks, key_blocks)
    }
    return sorted(
        expanded - 2**BITS * (expanded >> BITS - 1) for expanded in unsigned_masks
    )


def _assign_buckets(
    members: DataFrame, expansions: Mapping[int, Sequence[int]]
) -> DataFrame:
    """Explode each fingerprint into one bucket per expansion of its current mask."""
    mask_lookup = map_from_arrays(
        lit(list(expansions)).cast("array<long>"),
        array(*(lit(masks).cast("array<long>") for masks in expansions.values())),
    )
    exploded = members.select(
        "fingerprint", explode(mask_lookup[col("mask")]).alias("mask")
    )
    return exploded.withColumn("key", col("fingerprint").bitwiseAND(col("mask")))


def _bounded_buckets(fingerprints: DataFrame, settings: SimHash) -> DataFrame:
    """Build (``mask``, ``key``) buckets of at most ``bucket_size`` fingerprints so that every near pair shares one.

    The loop terminates quickly: each split leaves fewer free bits, and f free bits allow only 2^f fingerprints.
    """
    expansions, bucket_cols = {
        0: _expand_mask(0, settings.radius, settings.key_blocks)
    }, ["mask", "key"]
    members = _assign_buckets(
        fingerprints.withColumn("mask", lit(0).cast("long")), expansions
    )
    finalized = []
    while True:
        sizes = members.groupBy(*bucket_cols).count()
        oversized = materialize(
            sizes.where(col("count") > settings.bucket_size).select(*bucket_cols),
            "crowded",
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finalized, members)
        finalized.append(skew_aware_join(members, oversized, bucket_cols, "left_anti"))
        expansions = {
            mask: _expand_mask(mask, settings.radius, 1)
            for masks in expansions.values()
            for mask in masks
        }
        rebucketed = _assign_buckets(
            skew_aware_join(members, oversized, bucket_cols, "left_semi"), expansions
        )
        members = materialize(rebucketed.distinct(), "split-buckets")


def _rebatch_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch (mask, key, fingerprint) rows, already sorted by bucket, so that no bucket spans two arrays."""
    pending = np.zeros((0, 3), np.int64)
    for batch in batches:
        rows = np.concatenate(
            [
                pending,
                np.column_stack(
                    [batch[name] for name in ("mask", "key", "fingerprint")]
                ),
            ]
        )
        in_last_bucket = (rows[:, :2] == rows[-1:, :2]).all(axis=1)
        pending = rows[in_last_bucket]
        yield rows[~in_last_bucket]
    yield pending


def _run_bounds(values: np.ndarray) -> np.ndarray:
    return np.unique(
        np.r_[0, np.flatnonzero(values[1:] != values[:-1]) + 1, len(values)]
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each index pair (union-find). ``roots`` maps each index to the smallest index in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
    return roots


def link_fingerprints(
    fingerprints: DataFrame, settings: SimHash = SimHash()
) -> DataFrame:
    """Return edges (``a``, ``b``) over distinct ``fingerprint`` values, with the same components as all near pairs."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_by_bucket(batches):
            for start, end in pairwise(_run_bounds(rows[:, 0])):
                values = rows[start:end, 2].copy()
                bucket_offsets = _run_bounds(rows[start:end, 1])
                ends = np.repeat(bucket_offsets[1:], np.diff(bucket_offsets))
                roots = np.arange(len(values))
                for pairs in find_near_pairs(
                    values.view(np.uint64),
                    ends,
                    _free_bits(int(rows[start, 0])),
                    settings.radius,
                ):
                    roots = _union_sets(roots, *pairs)
                has_parent = roots != np.arange(len(values))
                yield pa.record_batch(
                    [values[roots[has_parent]], values[has_parent]], ["a", "b"]
                )

    buckets = _bounded_buckets(
        fingerprints.select("fingerprint"), settings
    ).repartition("mask", "key")
    return (
        buckets.sortWithinPartitions("mask", "key", "fingerprint")
        .mapInArrow(find_edges, "a long, b long")
        .distinct()
    )


def _compute_fingerprints(docs: DataFrame, settings: SimHash) -> DataFrame:
    """Return each row's ``fingerprint`` and a ``member`` key ordered by ``doc_id`` (nulls last), then content hash."""
    texts = repartition_if_small(docs.select("doc_id", "text"))
    member = struct(
        isnull("doc_id").alias("unnamed"),
        "doc_id",
        xxhash64("doc_id", "text").alias("digest"),
    )
    fingerprints = texts.select(
        member.alias("member"), settings.fingerprint("text").alias("fingerprint")
    )
    return materialize(fingerprints, "fingerprints")


def _with_group_leaders(fingerprints: DataFrame, settings: SimHash) -> DataFrame:
    """Add a ``leader`` column holding the smallest ``member`` in each row's group."""
    deduped = fingerprints.groupBy("fingerprint").agg(
        F.min("member").alias("leader"), count("*").alias("rows")
    )
    deduped = materialize(deduped, "copies")
    components = connected_components(
        link_fingerprints(deduped, settings)
    ).withColumnRenamed("node", "fingerprint")
    grouped = deduped.join(components, "fingerprint", "left").where(
        (col("rows") > 1) | isnotnull("component")
    )
    grouped = materialize(
        grouped.withColumn("component", coalesce("component", "fingerprint")), "grouped"
    )
    leaders = grouped.groupBy("component").agg(F.min("leader").alias("leader"))
    lookup = skew_aware_join(
        grouped.select("fingerprint", "component"), leaders, "component"
    ).drop("component")
    return skew_aware_join(fingerprints, lookup, "fingerprint", "left").withColumn(
        "leader", coalesce("leader", "member")
    )


def near_duplicate_groups(docs: DataFrame, settings: SimHash = SimHash()) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` (its group's smallest id).

    Grouping is transitive. Texts that are null or have no words share fingerprint zero. Duplicate rows are
    preserved. Rows with a null id are grouped normally, and a group containing only such rows has a null
    ``component_id``. Other columns are ignored.
    """
    return _with_group_leaders(_compute_fingerprints(docs, settings), settings).select(
        "member.doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, settings: SimHash = SimHash()) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, preserving all columns.

    The row with the smallest ``doc_id`` is kept; a content hash breaks ties between duplicate or null ids.
    Texts are shuffled once, and duplicate rows are pruned before the shuffle.
    """
    fingerprints = _with_group_leaders(_compute_fingerprints(docs, settings), settings)
    leaders = fingerprints.where(col("member") == col("leader")).select(
        "member.digest", "member.doc_id"
    )
    join_keys = ["digest", coalesce("doc_id", lit(0)).alias("id")]
    keyed_docs = docs.select(
        xxhash64("doc_id", "text").alias("digest"),
        join_keys[1],
        struct("*").alias("row"),
    )
    metadata_json = to_json(col("row").dropFields("text"))
    row_number = F.row_number().over(
        Window.partitionBy("digest", "id").orderBy(xxhash64(metadata_json))
    )
    deduped = keyed_docs.withColumn("copy", row_number).where(col("copy") == 1)
    return deduped.join(
        leaders.select(*join_keys).distinct(), ["digest", "id"], "left_semi"
    ).select("row.*")
