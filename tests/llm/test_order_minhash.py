import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dealmill.llm.arrays import mix64
from dealmill.llm.order_minhash import KMER_BASE, OrderMinHash, fingerprint_documents
from tests.llm.corpus import generate_text

BASE = int(KMER_BASE)


def mix_hash(value: int) -> int:
    return int(mix64(np.array([value % 2**64], np.uint64))[0])


def compute_reference_signature(text: str, hasher: OrderMinHash) -> str:
    width = min(hasher.kmer_length, len(text))
    occurrences = Counter()
    hashed_kmers = []
    for start in range(len(text) - width + 1):
        value, kmer = width + 1, text[start : start + width]
        for character in kmer:
            value = value * BASE + ord(character)
        hashed_kmers.append(
            (
                start,
                mix_hash(value),
                mix_hash(mix_hash(value) >> 32 << 32 | occurrences[kmer]) % 2**32,
            )
        )
        occurrences[kmer] += 1
    slots = []
    for slot_number in range(1, hasher.slots + 1):
        multiplier, slot_hash = mix_hash(slot_number * BASE + hasher.seed) | 1, 0
        for _, value, _ in sorted(
            sorted(hashed_kmers, key=lambda kmer: kmer[2] * multiplier % 2**32)[
                : hasher.tuple_length
            ]
        ):
            slot_hash = (slot_hash + value) * BASE % 2**64
        slots.append(f"{slot_hash >> 32:08x}")
    return "".join(slots)


def likeness(hasher: OrderMinHash, first: str, second: str) -> float:
    a, b = (
        np.frombuffer(bytes.fromhex(signature), ">u4")
        for signature in hasher.sketch([first, second])
    )
    return float((a == b).mean())


@settings(deadline=None, max_examples=60)
@given(st.text("ab é😀", max_size=40), st.integers(1, 4), st.integers(1, 3))
def test_sketch_matches_reference_implementation(text, kmer_length, tuple_length):
    hasher = OrderMinHash(kmer_length, tuple_length, slots=5, seed=3)
    assert hasher.sketch([text]) == [compute_reference_signature(text, hasher)]


def test_similarity_decreases_with_edit_count():
    text = generate_text(1, 1500)
    rng = random.Random(0)
    similarities = []
    for edit_count in (0, 20, 100, 400):
        edited = list(text)
        for position in rng.sample(range(len(text)), edit_count):
            edited[position] = "#"
        similarities.append(likeness(OrderMinHash(slots=512), text, "".join(edited)))
    assert similarities[0] == 1 and similarities == sorted(
        set(similarities), reverse=True
    )


def test_detects_reordered_and_repeated_passages_unlike_plain_minhash():
    rng = random.Random(0)
    first, second = ("".join(rng.choices("abcdefgh", k=3000)) for _ in range(2))
    assert (
        likeness(
            OrderMinHash(tuple_length=1, slots=512), first + second, second + first
        )
        > 0.97
    )
    assert likeness(
        OrderMinHash(slots=512), first + second, second + first
    ) == pytest.approx(0.5, abs=0.08)
    assert likeness(
        OrderMinHash(tuple_length=1, slots=512), first, first * 2
    ) == pytest.approx(0.5, abs=0.08)


def test_suffix_of_long_text_affects_similarity():
    prefix = generate_text(1, 100_000)
    assert (
        0.1
        < likeness(OrderMinHash(), prefix + "x" * 100_000, prefix + "y" * 100_000)
        < 0.9
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [(None, None, 1), (1, "", 2), (2, "a", 3), (2, "a", 4), (3, "\0a", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    fingerprints = [row.fingerprint for row in fingerprint_documents(docs).collect()]
    assert (
        fingerprints[0] == fingerprints[1]
        and fingerprints[2] == fingerprints[3]
        and len(set(fingerprints)) == 3
    )
    assert fingerprint_documents(docs.limit(0)).collect() == []


def test_similarity_column_is_fraction_of_matching_slots(spark):
    a, b = "0" * 8, "1" * 8
    pairs = spark.createDataFrame(
        [(a * 4, other) for other in (a * 4, a + b * 3, b * 4, None)],
        "x string, y string",
    )
    assert [
        row[0]
        for row in pairs.select(OrderMinHash(slots=4).likeness("x", "y")).collect()
    ] == [1, 0.25, 0, None]
