"""Encode full texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from dealmill.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    byte_slices,
    concat_ranges,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
SLICE_BYTES = 4 << 20
# A task clears its word cache once the cached words exceed this many bytes.
REMEMBERED_BYTES = 16 << 20
WORDS_PER_CALL = 256
# UTF-8 lead bytes of the non-ASCII whitespace characters.
WIDE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)
SPACE = 0x20


def broadcast_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a vocabulary file to the executors. Defaults to the byte-level vocabulary in ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "pass the path of a tokenizer file, or name its folder in TOKENIZER_DIR"
        )
    vocab_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return spark.sparkContext.broadcast(vocab_path.read_text(encoding="utf-8"))


def _splits_at_spaces(tokenizer: Tokenizer) -> bool:
    """Return whether tokens are plain byte sequences and a space before a word always starts a new token."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and isinstance(model, models.BPE)
        and pre_tokenizer.use_regex
        and not (
            pre_tokenizer.add_prefix_space
            or model.end_of_word_suffix
            or model.continuing_subword_prefix
        )
        and tokenizer.normalizer is None
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and all(
            token.content.isascii()
            and " " not in token.content
            and not (token.lstrip or token.rstrip)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    With a byte-level vocabulary, a text's ids are the concatenated ids of its words. Most words in a corpus
    repeat, so each is tokenized once and then served from a cache by array lookups. Other vocabularies fall back
    to encoding whole texts.
    """

    def __init__(self, vocabulary: str):
        # Disable tokenizer parallelism because each Spark task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        token_to_id = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(token_to_id.values()) + 1, np.int64)
        self._token_bytes[list(token_to_id.values())] = [
            len(token) for token in token_to_id
        ]
        self._starts_word = (np.arange(256) > SPACE) & _splits_at_spaces(
            self._tokenizer
        )
        added_lead_bytes = [
            token.content.encode()[0]
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._starts_word[[*WIDE_SPACE_LEADS, *added_lead_bytes]] = False
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids, self._bounds = np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def _cut_points(self, content: np.ndarray) -> np.ndarray:
        """Return a mask of the spaces guaranteed to start a token, with one entry per byte plus one for the end."""
        is_boundary = np.zeros(len(content) + 1, bool)
        spaces = np.flatnonzero(content[:-1] == SPACE)
        is_boundary[spaces] = self._starts_word[content[spaces + 1]]
        return is_boundary

    def _learn(self, words: pa.Array) -> None:
        """Encode and cache new words. Those starting at a token boundary are batched, then split by token length."""
        ids, sizes = [self._ids], [np.diff(self._bounds)]
        for content, offsets in byte_slices(words, SLICE_BYTES):
            is_batch_start = ~self._cut_points(content)[offsets] | (
                np.diff(offsets, append=0) < 2
            )
            is_batch_start[::WORDS_PER_CALL] = True
            for start, end in pairwise(np.flatnonzero(is_batch_start)):
                text = content[offsets[start] : offsets[end]].tobytes().decode()
                new_ids = np.array(
                    self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                        0
                    ].ids,
                    "<u4",
                )
                word_starts = np.searchsorted(
                    sizes_to_offsets(self._token_bytes[new_ids]),
                    offsets[start:end] - offsets[start],
                )
                ids.append(new_ids)
                sizes.append(np.diff(word_starts, append=len(new_ids)))
        self._ids, self._bounds = np.concatenate(ids), sizes_to_offsets(
            np.concatenate(sizes)
        )

    def _word_numbers(
        self, content: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the texts as a ragged array of indices into the word cache, caching any new words."""
        is_boundary = self._cut_points(content)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        if self._words.nbytes > REMEMBERED_BYTES:
            self._forget()
        num_cached = len(self._words)
        # Arrow assigns dictionary indices in order of first appearance, so cached words keep their indices.
        dict_encoded = pa.concat_arrays(
            [self._words, binary_array(content, boundaries)]
        ).dictionary_encode()
        self._words = dict_encoded.dictionary
        self._learn(self._words.slice(num_cached))
        return dict_encoded.indices.to_numpy()[num_cached:], np.searchsorted(
            boundaries, offsets
        )

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield token ids as ragged arrays, one per batch of consecutive UTF-8 texts."""
        for content, offsets in byte_slices(texts, SLICE_BYTES):
            word_indices, word_offsets = self._word_numbers(content, offsets)
            sizes = np.diff(self._bounds)[word_indices]
            yield self._ids[
                concat_ranges(self._bounds[word_indices], sizes)
            ], sizes_to_offsets(sizes)[word_offsets]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each UTF-8 text."""
        counts = [np.zeros(0, np.int64)]
        for content, offsets in byte_slices(texts, SLICE_BYTES):
            word_indices, word_offsets = self._word_numbers(content, offsets)
            counts.append(
                np.diff(
                    sizes_to_offsets(np.diff(self._bounds)[word_indices])[word_offsets]
                )
            )
        return np.concatenate(counts)
