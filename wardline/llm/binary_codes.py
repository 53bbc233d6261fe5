"""Binary quantization of vectors and Hamming radius search.

Codes are learned by iterative quantization (Gong and Lazebnik, CVPR 2011) and searched with
multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wardline.llm.arrays import lengths_to_offsets, concat_ranges

_ROTATION_STEPS = 50


@dataclass(frozen=True)
class BinaryEncoder:
    """Encodes a vector as the sign bits of its centred, rotated projection."""

    centre: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_bits: int, seed: int = 0) -> BinaryEncoder:
        """Learn a rotation of the principal components that minimizes quantization error.

        With fewer dimensions than bits, the rotation maps into the higher-dimensional space.
        """
        scale = np.abs(sample).max()
        centre = (sample / scale).mean(axis=0)
        centred = sample / scale - centre
        axes = np.linalg.eigh(centred.T @ centred)[1][:, -n_bits:]
        reduced = centred @ axes
        rotation = _nearest_rotation(
            np.random.default_rng(seed).normal(size=(len(axes.T), n_bits))
        )
        for _ in range(_ROTATION_STEPS):
            rotation = _nearest_rotation(reduced.T @ np.sign(reduced @ rotation))
        return cls(centre * scale, axes @ rotation)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of bit-packed bytes."""
        return np.packbits((vectors - self.centre) @ self.projection > 0, axis=1)


class SubstringIndex:
    """An index with one hash table per code substring, mapping its values to row indices."""

    def __init__(self, codes: np.ndarray, substring_bits: int) -> None:
        self._type = np.dtype(f"u{substring_bits // 8}")
        self._words = codes.view(np.uint64)
        substrings = codes.view(self._type)
        self._n_tables = substrings.shape[1]
        n_values = 1 << substring_bits
        self._origins = np.arange(self._n_tables) * n_values
        buckets = (substrings + self._origins).ravel()
        self._rows = np.argsort(buckets, kind="stable") // self._n_tables
        self._sizes = np.bincount(buckets, minlength=self._n_tables * n_values)
        self._starts = lengths_to_offsets(self._sizes)

        popcounts = np.bitwise_count(np.arange(n_values))
        self._flips = np.argsort(popcounts, kind="stable")
        self._n_flips_below = lengths_to_offsets(np.bincount(popcounts))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Return the sorted indices of all rows within Hamming distance `radius` of `code`.

        Split radius + 1 into per-table thresholds. By the pigeonhole principle, a match must be
        below the threshold in at least one substring, so only those buckets need to be probed.
        """
        thresholds = (radius + 1 + np.arange(self._n_tables)) // self._n_tables
        n_probes = self._n_flips_below.take(thresholds, mode="clip")
        flip_masks = self._flips[concat_ranges(np.zeros_like(n_probes), n_probes)]
        buckets = (
            np.repeat(code.view(self._type) + self._origins, n_probes) ^ flip_masks
        )
        is_candidate = np.zeros(len(self._words), bool)
        is_candidate[
            self._rows[concat_ranges(self._starts[buckets], self._sizes[buckets])]
        ] = True
        rows = np.flatnonzero(is_candidate)
        return rows[self.distances(code, rows) <= radius]

    def distances(self, code: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the Hamming distance from `code` to each of the given rows."""
        diff_bits = self._words[rows] ^ code.view(np.uint64)
        return np.bitwise_count(diff_bits).sum(axis=1, dtype=np.int64)


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt
