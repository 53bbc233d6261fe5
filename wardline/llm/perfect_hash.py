"""Minimal perfect hashing of byte strings using hash-and-displace (Pagh, WADS 1999)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
from xxhash import xxh3_64_intdigest

from wardline.errors import InputError
from wardline.llm.arrays import group_offsets

_KEYS_PER_BUCKET = 2
_SEEDS_PER_BATCH = 32
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class PerfectHash:
    """Maps each of `size` keys to a unique slot below `size`, using two bytes per key.

    A bucket's displacement is the seed that hashes its keys to free slots or, if negative, the
    bitwise complement of its only key's slot. Unknown keys also map to a slot, so callers must
    compare against the key stored there.
    """

    size: int
    displacements: np.ndarray

    @classmethod
    def build(cls, keys: Sequence[bytes]) -> PerfectHash:
        """Build the hash: largest buckets first, while most slots are free, and singletons last."""
        hashes, size = np.unique(_hashes(keys)), len(keys)
        if not size or len(hashes) < size:
            raise InputError("a perfect hash needs keys, and they must differ")
        displacements = np.zeros(-(-size // _KEYS_PER_BUCKET), np.int32)
        hashes = hashes[np.argsort(hashes % len(displacements))]
        buckets = hashes % len(displacements)
        offsets = group_offsets(buckets)
        bucket_sizes = np.diff(offsets)
        occupied = np.zeros(size, bool)
        for i in np.argsort(-bucket_sizes)[: np.count_nonzero(bucket_sizes > 1)]:
            bucket_hashes = hashes[offsets[i] : offsets[i + 1]]
            displacements[buckets[offsets[i]]] = _claim_free_slots(
                bucket_hashes, occupied
            )
        displacements[buckets[offsets[:-1][bucket_sizes == 1]]] = ~np.flatnonzero(
            ~occupied
        )
        return cls(size, displacements)

    def slots(self, keys: Sequence[bytes]) -> np.ndarray:
        """Return the slot index of each key."""
        hashes = _hashes(keys)
        seeds = self.displacements[hashes % len(self.displacements)]
        return np.where(seeds < 0, ~seeds, _hash_to_slots(hashes, seeds, self.size))


def _hashes(keys: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, keys), np.uint64, len(keys))


def _hash_to_slots(hashes: np.ndarray, seeds: np.ndarray, size: int) -> np.ndarray:
    mixed = (hashes ^ (seeds.astype(np.uint64) * _MULTIPLIER)) * _MULTIPLIER
    return ((mixed >> 32) % size).astype(np.int64)


def _claim_free_slots(hashes: np.ndarray, occupied: np.ndarray) -> int:
    """Return the first seed that maps the hashes to distinct free slots, and mark them occupied."""
    for first_seed in count(0, _SEEDS_PER_BATCH):
        seeds = np.arange(first_seed, first_seed + _SEEDS_PER_BATCH)
        slots = np.sort(_hash_to_slots(hashes, seeds[:, None], len(occupied)))
        collision_free = ~occupied[slots].any(axis=1) & (
            slots[:, 1:] != slots[:, :-1]
        ).all(axis=1)
        if collision_free.any():
            occupied[slots[collision_free.argmax()]] = True
            return int(seeds[collision_free.argmax()])
