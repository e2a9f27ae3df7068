"""Bit-sliced Hamming distance comparison of 64-bit values, 64 at a time.

Each block of 64 values is transposed: plane ``b`` is one word that holds bit ``b`` of every value, one per lane.
A probe is compared with a block by iterating over the planes. The 64 distances are also bit-sliced, across a few
counter words that a carry-save adder updates two planes at a time.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from dealmill.llm.arrays import sizes_to_offsets, concat_ranges, row_slices

LANES = 64
COMPARISON_BATCH_SIZE = 1 << 16
PLANES_BETWEEN_CHECKS = 8
ALL_LANES = np.uint64(2**LANES - 1)


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant first."""
    return np.unpackbits(
        values.astype("<u8", copy=False).view(np.uint8), bitorder="little"
    ).reshape(-1, LANES)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Transpose values so ``planes[b, k]`` holds bit ``b`` of those in block ``k``. The last block is zero-padded."""
    blocks = unpack_bits(np.pad(values, (0, -len(values) % LANES))).reshape(
        -1, LANES, LANES
    )
    transposed = np.ascontiguousarray(blocks.transpose(2, 0, 1))
    return np.packbits(transposed, axis=2, bitorder="little").view("<u8")[..., 0]


def _lane_mask_from(lane: np.ndarray) -> np.ndarray:
    return np.where(
        lane >= LANES,
        np.uint64(0),
        ALL_LANES << np.clip(lane, 0, LANES - 1).astype(np.uint64),
    )


def _find_matching_lanes(
    probes: np.ndarray,
    blocks: np.ndarray,
    active: np.ndarray,
    planes: np.ndarray,
    bits: Sequence[int],
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the ``active`` lanes of its block. Return the probe index and lane of each match."""
    # Initialize the counters so that they overflow exactly when a distance exceeds the radius.
    width = max(1, radius.bit_length())
    bias = 2**width - 1 - radius
    counters = [
        np.full(len(probes), ALL_LANES if bias >> digit & 1 else 0, np.uint64)
        for digit in range(width)
    ]
    probe_indices = np.arange(len(probes))
    for offset in range(0, len(bits), 2):
        diff_masks = [
            planes[bit, blocks] ^ (ALL_LANES * (probes >> bit & 1))
            for bit in bits[offset : offset + 2]
        ]
        first, second = (
            diff_masks if len(diff_masks) == 2 else (diff_masks[0], np.uint64(0))
        )
        partial_sum = first ^ second
        carry = first & second | partial_sum & counters[0]
        counters[0] ^= partial_sum
        for digit in range(1, width):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        active = active & ~carry
        if (offset + 2) % PLANES_BETWEEN_CHECKS == 0:
            pending = np.flatnonzero(active)
            probe_indices, probes, blocks, active = (
                probe_indices[pending],
                probes[pending],
                blocks[pending],
                active[pending],
            )
            counters = [counter[pending] for counter in counters]
            if not len(pending):
                break
    matches, lanes = np.nonzero(unpack_bits(active))
    return probe_indices[matches], lanes


def find_near_pairs(
    values: np.ndarray, group_ends: np.ndarray, bits: Sequence[int], radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs i < j < ``group_ends[i]`` within Hamming distance ``radius`` over ``bits``.

    Comparison with a block stops early once all its lanes exceed the radius.
    """
    planes = bit_planes(values)
    probes = np.flatnonzero(np.arange(1, len(values) + 1) < group_ends)
    first_blocks = (probes + 1) // LANES
    block_counts = (group_ends[probes] - 1) // LANES - first_blocks + 1
    for start, end in row_slices(sizes_to_offsets(block_counts), COMPARISON_BATCH_SIZE):
        probe = np.repeat(probes[start:end], block_counts[start:end])
        block = concat_ranges(first_blocks[start:end], block_counts[start:end])
        group_mask = _lane_mask_from(probe + 1 - block * LANES) & ~_lane_mask_from(
            group_ends[probe] - block * LANES
        )
        matches, lanes = _find_matching_lanes(
            values[probe], block, group_mask, planes, bits, radius
        )
        yield probe[matches], block[matches] * LANES + lanes
