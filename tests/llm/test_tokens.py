import os
from bisect import bisect_left
from math import ceil
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from dealmill.llm import tokens
from dealmill.llm.lengths import (
    PERCENTILES,
    length_histogram,
    mark_percentiles,
    truncation_report,
)
from dealmill.llm.queries import read_table, token_lengths
from dealmill.llm.tokens import Encoder
from tests.llm.corpus import documents, generate_text

FRAGMENTS = [
    *" \n\t\xa0\u2003\u3000\x85\x1f",
    "  ",
    "'s",
    "'",
    "the",
    "é",
    "😀",
    "12",
    "!",
    "<",
]


def read_vocabulary(name: str = tokens.DEFAULT_VOCABULARY) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    batches = encoder.encode(pa.array([text.encode() for text in texts], pa.binary()))
    return [
        ids[start:end].tolist()
        for ids, offsets in batches
        for start, end in zip(offsets, offsets[1:])
    ]


@pytest.fixture(scope="module", params=[tokens.DEFAULT_VOCABULARY, "word_bpe_49k.json"])
def encoders(request):
    return Encoder(read_vocabulary(request.param)), Tokenizer.from_str(
        read_vocabulary(request.param)
    )


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*FRAGMENTS, "<|endoftext|>"]) | st.text(max_size=3)
        ).map("".join)
    )
)
def test_cached_word_encoding_matches_full_text_tokenization(encoders, texts):
    encoder, tokenizer = encoders
    assert encode_texts(encoder, texts) == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_token_ids_are_unaffected_by_slicing_and_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokens, "SLICE_BYTES", 300)
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 2000)
    texts = [generate_text(seed, seed * 40) for seed in range(30)]
    tokenizer = Tokenizer.from_str(read_vocabulary())
    assert encode_texts(Encoder(read_vocabulary()), texts) == [
        tokenizer.encode(text).ids for text in texts
    ]


def test_corpus_histogram_matches_brute_force(spark, small_dir):
    tokenizer = Tokenizer.from_str(read_vocabulary())
    lengths = sorted(
        len(tokenizer.encode(row.text))
        for row in read_table(spark, small_dir, "documents").collect()
    )
    rows = token_lengths(spark, small_dir).collect()
    assert sorted(row.length for row in rows for _ in range(row.documents)) == lengths
    for row in rows:
        tail_lengths = lengths[bisect_left(lengths, row.length) :]
        assert (row.documents_at_least, row.tokens_at_least) == (
            len(tail_lengths),
            sum(tail_lengths),
        )
        assert (row.total_documents, row.total_tokens) == (len(lengths), sum(lengths))
        assert row.truncated_tokens == sum(
            min(length, row.length) for length in lengths
        )
    percentile_lengths = {
        percent: row.length for row in rows for percent in row.percentiles
    }
    assert percentile_lengths == {
        percent: lengths[ceil(percent * len(lengths) / 100) - 1]
        for percent in PERCENTILES
    }


def test_truncation_report_handles_arbitrary_limits_and_edge_case_rows(spark):
    texts = [(1, None), (2, ""), (3, "a b c"), (3, "a b c"), (None, " a" * 200_000)]
    histogram = length_histogram(
        documents(spark, texts).withColumn("length", lit("clash"))
    )
    assert sorted(truncation_report(histogram, [0, 2, 3, 1000, 10**6]).collect()) == [
        (0, 3, 0),
        (2, 3, 6),
        (3, 1, 9),
        (1000, 1, 1006),
        (10**6, 0, 200_006),
    ]
    percentiles = mark_percentiles(histogram, [40, 41, 100]).select(
        "length", "percentiles"
    )
    assert sorted(percentiles.collect()) == [(0, [40]), (3, [41]), (200_000, [100])]


def test_empty_table(spark):
    assert mark_percentiles(length_histogram(documents(spark, []))).collect() == []
