"""Bit-sliced Hamming comparisons of 64-bit fingerprints, 64 at a time.

Each block of 64 fingerprints is transposed into 64 words, where word b holds bit b of each.
One XOR then compares a probe bit against the whole block, and bit-sliced counters track all 64
distances in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from wardline.llm.arrays import concat_ranges, slices_by_weight

BITS = 64
_BLOCKS_PER_BATCH = 1 << 14
_BITS_BETWEEN_CHECKS = 8
_LOW_LANE_MASKS = np.array(
    [(1 << count) - 1 for count in range(BITS + 1)], np.uint64
).view(np.int64)


def bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Return `planes[bit, block]`, where lane i holds that bit of fingerprint `64 * block + i`."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % BITS)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<i8"
    )


def find_close_pairs(
    fingerprints: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs i < j < stops[i] within Hamming distance `radius`."""
    planes = bit_planes(fingerprints)
    starts = np.arange(1, len(fingerprints) + 1)
    n_blocks = np.where(starts < stops, (stops - 1) // BITS - starts // BITS + 1, 0)
    for batch in slices_by_weight(n_blocks, _BLOCKS_PER_BATCH):
        rows = np.repeat(np.arange(batch.start, batch.stop), n_blocks[batch])
        blocks = concat_ranges(starts[batch] // BITS, n_blocks[batch])
        before_start, before_stop = (
            _LOW_LANE_MASKS.take(bound[rows] - BITS * blocks, mode="clip")
            for bound in (starts, stops)
        )
        lanes = before_stop & ~before_start
        matches, lanes = _lanes_within_radius(
            planes, fingerprints[rows], blocks, lanes, radius
        )
        pair, lane = np.nonzero(_unpack_bits(lanes))
        yield rows[matches[pair]], BITS * blocks[matches[pair]] + lane


def _lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of the probe-block pairs with a match within `radius`."""
    # Initialize the counters so they overflow as soon as the distance exceeds the radius.
    n_digits = max(radius.bit_length(), 1)
    bias = (1 << n_digits) - 1 - radius
    digits = [
        np.full(len(probes), -(bias >> digit & 1), np.int64)
        for digit in range(n_digits)
    ]
    active = np.arange(len(probes))
    for bit in range(0, BITS, 2):
        diff_a, diff_b = (
            planes[i][blocks] ^ -(probes >> i & 1) for i in (bit, bit + 1)
        )
        # Add both difference planes to the least significant digit with a carry-save adder.
        partial_sum = diff_a ^ diff_b
        carry = (diff_a & diff_b) | (partial_sum & digits[0])
        digits[0] ^= partial_sum
        for i in range(1, n_digits):
            digits[i], carry = digits[i] ^ carry, digits[i] & carry
        lanes = lanes & ~carry
        if (bit + 2) % _BITS_BETWEEN_CHECKS == 0:
            remaining = np.flatnonzero(lanes)
            active, probes, blocks, lanes, *digits = (
                values[remaining] for values in (active, probes, blocks, lanes, *digits)
            )
    return active, lanes


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<i8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )
