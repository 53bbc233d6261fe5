"""NumPy helpers for ragged arrays: variable-length segments stored in one flat array.

`offsets` has one more entry than there are segments: segment i is `offsets[i]:offsets[i + 1]`.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Runs(NamedTuple):
    """Sorted half-open ranges. `bounds` holds the offsets that group them by segment."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment."""
    return np.diff(lengths_to_offsets(values)[offsets])


def segment_maxima(
    values: np.ndarray, segment_indices: np.ndarray, n_segments: int
) -> np.ndarray:
    """Return the maximum value in each segment, or 0 for an empty segment."""
    maxima = np.zeros(n_segments, np.int64)
    np.maximum.at(maxima, segment_indices, values)
    return maxima


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking the positions within any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> Runs:
    """Find the maximal runs of True values that do not cross a segment boundary."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return Runs(
        starts,
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def group_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal keys."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with total weight at most `limit`, or a single oversized element."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def to_struct_lists(offsets: np.ndarray, **fields: np.ndarray) -> pa.Array:
    """Build an Arrow array with one list of structs per segment."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), structs)


def to_span_lists(spans: Runs, offsets: np.ndarray) -> pa.Array:
    """Return each segment's runs as a list of (start, end), relative to the segment start."""
    base_offsets = np.repeat(offsets[:-1], spans.counts)
    return to_struct_lists(
        spans.bounds, start=spans.starts - base_offsets, end=spans.ends - base_offsets
    )
