"""Pack documents into training sequences using best-fit decreasing followed by a swap-based local search.

``split_into_pieces`` tokenizes the documents, ``pack_pieces`` assigns each piece a sequence and offset, and
``assemble_sequences`` builds the training rows. The search operates only on row ids and lengths.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from dealmill.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    concat_ranges,
    encode_utf8,
)
from dealmill.llm.tokens import Encoder, broadcast_vocabulary
from dealmill.operators.skew import repartition_if_small
from dealmill.sources.workspace import materialize

SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2
PIECES_PER_SHARD = 32_768


def split_into_pieces(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = EOS_TOKEN_ID,
    tokenizer: str | None = None,
) -> DataFrame:
    """Tokenize ``text``, append ``eos_id``, and split into ``capacity``-token pieces; only the first may be shorter.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset within the document), ``length`` and ``ids``
    (little-endian uint32). Null or empty text yields only ``eos_id``. Each row is treated as a separate
    document, even if its ``doc_id`` is duplicated or null. Other columns are ignored.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary.value)
        for batch in batches:
            first_row = 0
            for ids, bounds in encoder.encode(batch["text"]):
                doc_lengths = np.diff(bounds) + 1
                piece_counts = -(-doc_lengths // capacity)
                row = np.repeat(np.arange(len(doc_lengths)), piece_counts)
                piece = concat_ranges(np.zeros_like(piece_counts), piece_counts)
                end = doc_lengths[row] - (piece_counts[row] - 1 - piece) * capacity
                length = np.minimum(end, capacity)
                token_bytes = binary_array(
                    np.insert(ids, bounds[1:], eos_id), sizes_to_offsets(length)
                ).cast(pa.binary())
                columns = [
                    batch["doc_id"].take(first_row + row),
                    piece.astype(np.int32),
                    end - length,
                    length,
                    token_bytes,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "piece", "start", "length", "ids"]
                )
                first_row += len(doc_lengths)

    texts = repartition_if_small(
        docs.select(col("doc_id").cast("long"), encode_utf8("text").alias("text"))
    )
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack sizes in descending order, placing each in the bin that leaves the least free space."""
    bins = []
    bins_by_free_space = defaultdict(list)
    free_spaces = []
    for size in sorted(sizes, reverse=True):
        index = bisect_left(free_spaces, size)
        if index == len(free_spaces):
            free_space, best_bin = capacity, []
            bins.append(best_bin)
        else:
            free_space = free_spaces[index]
            best_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[index]
        best_bin.append(size)
        if not bins_by_free_space[free_space - size]:
            insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(best_bin)
    return bins


class _SwapSearch:
    """Local search state that indexes underfull bins by their swap candidates.

    Moving ``d`` tokens from a bin with load ``b`` to one with load ``a`` changes the sum of squared loads by
    ``2d(a + d - b)``, so only the least-loaded bin needs to be considered for each candidate size.
    """

    def __init__(self, bins: Sequence[Sequence[int]], capacity: int):
        self.capacity = capacity
        self.bins: dict[int, list[int]] = {}
        self._next_number = 0
        # Min-heaps of (load, bin id, pieces), indexed by piece count (one or two) and total size.
        self._offers = {count: [[] for _ in range(capacity + 1)] for count in (1, 2)}
        for sizes in bins:
            self._add(list(sizes))

    @staticmethod
    def _parts(sizes: list[int]) -> list[tuple[int, ...]]:
        """Return the distinct one- and two-element combinations of the sorted sizes."""
        candidate_sizes = [
            size for i, size in enumerate(sizes) if i < 2 or sizes[i - 2] != size
        ]
        return [
            *dict.fromkeys(combinations(candidate_sizes, 1)),
            *dict.fromkeys(combinations(candidate_sizes, 2)),
        ]

    def _add(self, sizes: list[int]) -> int:
        """Register a bin under a new id, so that heap entries for its earlier states are treated as stale."""
        bin_id, load = self._next_number, sum(sizes)
        self._next_number += 1
        if sizes:
            self.bins[bin_id] = sorted(sizes)
        if 0 < load < self.capacity:
            for subset in self._parts(self.bins[bin_id]):
                heappush(self._offers[len(subset)][sum(subset)], (load, bin_id, subset))
        return bin_id

    def _emptiest(self, heap: list, excluded_bin_id: int) -> tuple | None:
        while heap and heap[0][1] not in self.bins:
            heappop(heap)
        if not heap or heap[0][1] != excluded_bin_id:
            return heap[0] if heap else None
        excluded_entry = heappop(heap)
        candidate = self._emptiest(heap, excluded_bin_id)
        heappush(heap, excluded_entry)
        return candidate

    def _best_exchange(self, bin_id: int) -> tuple | None:
        """Find the swap (outgoing, partner id, incoming) that adds to this bin with the largest squared-load gain."""
        load = sum(self.bins[bin_id])
        best_swap = None
        best_gain = 0
        if load == self.capacity:
            return None
        for outgoing in [(), *self._parts(self.bins[bin_id])]:
            for count in (1, 2) if len(outgoing) == 1 else (1,):
                candidate_heaps = self._offers[count][
                    sum(outgoing) + 1 : sum(outgoing) + self.capacity - load + 1
                ]
                for delta, heap in enumerate(candidate_heaps, 1):
                    if heap and delta * (load + delta - heap[0][0]) > best_gain:
                        candidate = self._emptiest(heap, bin_id)
                        if (
                            candidate
                            and (gain := delta * (load + delta - candidate[0]))
                            > best_gain
                        ):
                            best_swap = (outgoing, *candidate[1:])
                            best_gain = gain
        return best_swap

    def _trade(
        self, bin_id: int, outgoing: Sequence[int], incoming: Sequence[int]
    ) -> int:
        sizes = self.bins.pop(bin_id)
        for size in outgoing:
            sizes.remove(size)
        return self._add([*sizes, *incoming])

    def sweep(self) -> bool:
        """Apply all improving swaps to each bin, fullest first. Return whether any swap was made."""
        changed = False
        for bin_id in sorted(self.bins, key=lambda bin_id: -sum(self.bins[bin_id])):
            while bin_id in self.bins and (swap := self._best_exchange(bin_id)):
                outgoing, partner_id, incoming = swap
                self._trade(partner_id, incoming, outgoing)
                bin_id, changed = self._trade(bin_id, outgoing, incoming), True
        return changed


def improve_by_swaps(bins: Sequence[Sequence[int]], capacity: int) -> list[list[int]]:
    """Move or swap pieces (one-for-one or two-for-one) between underfull bins to increase the sum of squared loads.

    This concentrates free space in fewer bins, which are dropped once empty. The objective is a bounded
    integer, so the search terminates, and it stops only when no improving move or swap remains.
    """
    search = _SwapSearch(bins, capacity)
    while search.sweep():
        pass
    return list(search.bins.values())


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign a ``sequence_id`` and a contiguous ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Full-length pieces are already complete sequences and are never shuffled. The rest are hash-partitioned into
    shards of about ``shard_pieces`` rows, so shards have similar length distributions and no source or duplicate
    document can cause skew. A sequence's id is the materialized row id of its first piece.

    Existing ``sequence_id`` and ``offset`` columns are replaced. Raises ValueError for null or out-of-range lengths.
    """
    numbered = pieces.drop("sequence_id", "offset").select(
        monotonically_increasing_id().alias("row"),
        col("length").cast("long"),
        struct("*").alias("piece"),
    )
    materialized = materialize(numbered, "pieces")
    is_short = col("length") < capacity
    is_valid = col("length").between(1, capacity)
    short_count, invalid_count = materialized.agg(
        count_if(is_short), F.count("*") - count_if(is_valid)
    ).first()
    if invalid_count:
        raise ValueError(
            f"{invalid_count} pieces do not have a length from 1 to {capacity}"
        )

    def pack_shard(shard: pa.Table) -> pa.Table:
        row_ids = shard.sort_by([("length", "ascending"), ("lot", "ascending")])[
            "row"
        ].to_numpy()
        bins = improve_by_swaps(
            best_fit_decreasing(shard["length"].to_pylist(), capacity), capacity
        )
        sizes, piece_counts = np.concatenate(bins), [len(sizes) for sizes in bins]
        packed_rows = np.empty_like(row_ids)
        packed_rows[np.argsort(sizes, kind="stable")] = row_ids
        bin_starts = np.repeat(sizes_to_offsets(piece_counts)[:-1], piece_counts)
        offsets = sizes_to_offsets(sizes)[:-1]
        return pa.table(
            {
                "row": packed_rows,
                "sequence_id": packed_rows[bin_starts],
                "offset": offsets - offsets[bin_starts],
            }
        )

    num_shards = max(1, -(-short_count // shard_pieces))
    short_pieces = materialized.where(is_short)
    hashed = short_pieces.select("row", "length", xxhash64("row").alias("lot"))
    sharded = hashed.withColumn(
        "shard", pmod("lot", num_shards).cast("int")
    ).repartitionById(num_shards, "shard")
    assignments = sharded.groupBy("shard").applyInArrow(
        pack_shard, "row long, sequence_id long, offset long"
    )
    full_pieces = materialized.where(~is_short).withColumns(
        {"sequence_id": col("row"), "offset": lit(0).cast("long")}
    )
    return (
        short_pieces.join(assignments, "row")
        .unionByName(full_pieces)
        .select("piece.*", "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
