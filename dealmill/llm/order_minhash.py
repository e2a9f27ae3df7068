"""Order MinHash: fingerprints whose similarity decreases with edit distance (Marcais et al., 2019).

A text's k-mers are its substrings of k code points. Each is paired with its occurrence number to make repeats
distinct. For each of several hash permutations, the lowest-ranked k-mers are selected, sorted by position in
the text, and hashed into one slot of the fingerprint. Standard MinHash only captures which k-mers two texts
share, whereas these slots also differ when shared passages are reordered or repeated.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    lit,
    regexp_extract_all,
    zip_with,
)

from dealmill.llm.arrays import mix64, encode_utf8

SLOT_DIGITS = 8
# Compute ranks in batches of this size so they fit in the CPU cache.
RANK_BATCH_SIZE = 1 << 17
KMER_BASE = np.uint64(0x9E3779B97F4A7C15)
LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash settings. Fingerprints are only comparable if computed with the same settings."""

    kmer_length: int = 8
    tuple_length: int = 2
    slots: int = 64
    seed: int = 0

    def __post_init__(self):
        if min(self.kmer_length, self.tuple_length, self.slots) < 1 or self.seed < 0:
            raise ValueError(
                "lengths and slots must be positive, and the seed not negative"
            )

    def _kmers(self, text: str) -> np.ndarray:
        """Hash each k-mer, in text order. A text shorter than k is treated as a single k-mer."""
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
        width = min(self.kmer_length, len(code_points))
        hashes = np.full(len(code_points) - width + 1, width + 1, np.uint64)
        for offset in range(width):
            hashes *= KMER_BASE
            hashes += code_points[offset : offset + len(hashes)]
        return mix64(hashes)

    @staticmethod
    def _number_occurrences(kmers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a 32-bit key and the text position for each (k-mer, occurrence number) pair."""
        positions = np.arange(len(kmers), dtype=np.uint64)
        sorted_pairs = np.sort(kmers & ~LOW_32_BITS_MASK | positions)
        sorted_kmers = sorted_pairs & ~LOW_32_BITS_MASK
        run_starts = positions.copy()
        run_starts[1:][sorted_kmers[1:] == sorted_kmers[:-1]] = 0
        occurrences = positions - np.maximum.accumulate(run_starts)
        return (
            mix64(sorted_kmers | occurrences).astype(np.uint32),
            sorted_pairs & LOW_32_BITS_MASK,
        )

    def _smallest(self, keys: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
        """Return the indices of the smallest keys under each permutation, defined by an odd multiplier."""
        indices = np.empty(
            (len(multipliers), min(self.tuple_length, len(keys))), np.intp
        )
        batch_size = max(1, RANK_BATCH_SIZE // len(keys))
        for start in range(0, len(multipliers), batch_size):
            ranks = multipliers[start : start + batch_size, None] * keys
            for column in range(indices.shape[1]):
                indices[start : start + batch_size, column] = min_indices = (
                    ranks.argmin(axis=1)
                )
                ranks[np.arange(len(ranks)), min_indices] = LOW_32_BITS_MASK
        return indices

    def sketch(self, texts: Iterable[str]) -> list[str]:
        """Return the fingerprint of each text, encoded as eight hex digits per slot."""
        slot_seeds = np.arange(
            1, self.slots + 1, dtype=np.uint64
        ) * KMER_BASE + np.uint64(self.seed)
        multipliers = mix64(slot_seeds).astype(np.uint32) | np.uint32(1)
        fingerprints = []
        for text in texts:
            kmers = self._kmers(text)
            keys, positions = self._number_occurrences(kmers)
            slots = np.zeros(self.slots, np.uint64)
            for selected_positions in np.sort(
                positions[self._smallest(keys, multipliers)], axis=1
            ).T:
                slots = (slots + kmers[selected_positions]) * KMER_BASE
            fingerprints.append((slots >> 32).astype(">u4").tobytes().hex())
        return fingerprints

    def fingerprint(self, text: Column | str) -> Column:
        """Compute a deterministic fingerprint of the full text, regardless of length. Null is treated as empty."""

        @arrow_udf("string")
        def order_minhash(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.sketch(text.as_py().decode() for text in texts), pa.string()
            )

        return order_minhash(encode_utf8(text))

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Return the similarity of two fingerprints as the fraction of matching slots, or null if either is null."""
        slots = (
            regexp_extract_all(side, lit(f".{{{SLOT_DIGITS}}}"), 0)
            for side in (left, right)
        )
        matches = F.filter(
            zip_with(*slots, lambda a, b: a == b), lambda is_match: is_match
        )
        return array_size(matches) / self.slots


def fingerprint_documents(
    docs: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    settings: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Add the fingerprint of ``text_col`` as ``output_col``, replacing any existing column with that name.

    Preserves all rows, including duplicates and rows with nulls, and does not shuffle.
    """
    return docs.withColumn(output_col, settings.fingerprint(text_col))
