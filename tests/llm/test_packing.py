import random
import zlib
from collections import Counter, defaultdict
from itertools import chain, combinations, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from dealmill.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    split_into_pieces,
    improve_by_swaps,
    pack_pieces,
)
from dealmill.llm.queries import packed_sequences, read_table
from tests.llm.corpus import documents
from tests.llm.test_tokens import read_vocabulary


def get_validated_sequence_lengths(pieces, capacity: int) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous and fit within capacity."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def test_swaps_eliminate_a_bin_from_best_fit_packing():
    assert len(initial_bins := best_fit_decreasing([5, 4, 4, 3, 2, 2], 10)) == 3
    assert sorted(improve_by_swaps(initial_bins, 10)) == [[2, 3, 5], [2, 4, 4]]


def test_swaps_reduce_bin_count_with_three_pieces_per_bin():
    rng = random.Random(0)
    initial_bins = best_fit_decreasing(
        [rng.randrange(260, 480) for _ in range(3000)], 1024
    )
    assert len(improve_by_swaps(initial_bins, 1024)) < 0.97 * len(initial_bins)


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=25))
def test_swaps_preserve_all_pieces_and_reach_local_optimum(sizes):
    bins = improve_by_swaps([[size] for size in sizes], 30)
    assert sorted(chain(*bins)) == sorted(sizes) and all(
        0 < sum(sizes) <= 30 for sizes in bins
    )
    for target_bin, source_bin in permutations(
        [sizes for sizes in bins if sum(sizes) < 30], 2
    ):
        for n_out, n_in in [(0, 1), (1, 1), (2, 1), (1, 2)]:
            gains = {
                sum(b) - sum(a)
                for a in combinations(target_bin, n_out)
                for b in combinations(source_bin, n_in)
            }
            assert not any(
                gain > 0 and sum(source_bin) < sum(target_bin) + gain <= 30
                for gain in gains
            )


def test_corpus_is_split_correctly_and_packed_with_high_utilization(spark, medium_dir):
    tokenizer = Tokenizer.from_str(read_vocabulary())
    expected = []
    for row in read_table(spark, medium_dir, "documents").collect():
        ids = np.array(
            [*tokenizer.encode(row.text, add_special_tokens=False).ids, 2], "<u4"
        )
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -1024))):
            start = max(0, end - 1024)
            expected.append(
                (
                    row.doc_id,
                    piece_index,
                    start,
                    end - start,
                    zlib.crc32(ids[start:end]),
                )
            )
    pieces = packed_sequences(spark, medium_dir).collect()
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    sequence_lengths = get_validated_sequence_lengths(pieces, 1024)
    assert sum(sequence_lengths) > 0.99 * 1024 * len(sequence_lengths)


def test_edge_case_documents_round_trip_through_packing(spark):
    texts = [
        (1, None),
        (2, ""),
        (3, " a" * 7),
        (4, " b" * 8),
        (4, " b" * 8),
        (None, " c" * 20_001),
    ]
    docs = documents(spark, texts).withColumn("length", lit("clash"))
    tokenizer = Tokenizer.from_str(read_vocabulary())
    piece_counts = Counter()
    for row in assemble_sequences(
        pack_pieces(split_into_pieces(docs, capacity=8), capacity=8)
    ).collect():
        for doc_id, ids in zip(
            row.doc_ids, np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        ):
            piece_counts[doc_id, tokenizer.decode(ids.tolist()).replace(" ", "")] += 1
    assert piece_counts == {
        **{
            (1, "#"): 1,
            (2, "#"): 1,
            (3, "aaaaaaa#"): 1,
            (4, "b"): 2,
            (4, "bbbbbbb#"): 2,
        },
        **{(None, "cc"): 1, (None, "cccccccc"): 2499, (None, "ccccccc#"): 1},
    }


def test_packs_duplicate_rows_across_shards_and_preserves_columns(spark, as_if_large):
    columns = {
        "length": lit(5),
        **dict.fromkeys(["row", "piece", "shard", "offset"], lit("mine")),
    }
    pieces = pack_pieces(
        spark.range(1000).withColumns(columns).drop("id"), capacity=10, shard_pieces=100
    ).collect()
    assert len(pieces) == 1000 and {
        (piece.row, piece.piece, piece.shard) for piece in pieces
    } == {("mine",) * 3}
    assert 500 <= len(get_validated_sequence_lengths(pieces, 10)) <= 505


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(
            spark.createDataFrame([(length,), (3,)], "length long"), capacity=10
        )


def test_empty_table(spark):
    assert pack_pieces(split_into_pieces(documents(spark, []))).collect() == []
