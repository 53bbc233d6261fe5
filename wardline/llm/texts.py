"""A batch of texts stored in one contiguous byte array for vectorised processing."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from wardline.llm.arrays import Runs, find_runs


def build_byte_mask(byte_values: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is True for each byte in `byte_values`."""
    return np.isin(np.arange(256), list(byte_values))


def to_bytes(column: pa.Array) -> list[bytes]:
    """Convert an Arrow binary column to a list. Several times faster than `to_pylist`."""
    return column.to_numpy(zero_copy_only=False).tolist()


@dataclass(frozen=True)
class TextBatch:
    """A batch of UTF-8 texts, where text i is stored in `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBatch:
        """Create a batch from an Arrow string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def to_arrow(self) -> pa.Array:
        """Return the texts as an Arrow binary column."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def strings(self) -> list[str]:
        """Decode the texts to Python strings, replacing invalid UTF-8 with U+FFFD."""
        return [text.decode(errors="replace") for text in to_bytes(self.to_arrow())]

    @cached_property
    def words(self) -> Runs:
        """Word spans, delimited by ASCII whitespace (space, and tab through carriage return)."""
        return find_runs(
            (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D)), self.bounds
        )

    @cached_property
    def lines(self) -> Runs:
        """Spans of non-blank lines, delimited by line feeds."""
        starts, ends, _ = find_runs(self.data != 0x0A, self.bounds)
        non_blank = self.words.starts.searchsorted(
            ends
        ) > self.words.starts.searchsorted(starts)
        return Runs(
            starts[non_blank],
            ends[non_blank],
            starts[non_blank].searchsorted(self.bounds),
        )

    def cut(self, spans: Runs) -> pa.Array:
        """Extract the bytes of each span."""
        offsets = np.concatenate(
            [[0], np.column_stack([spans.starts, spans.ends]).ravel()]
        )
        return (
            TextBatch(self.data, offsets).to_arrow().take(np.arange(1, len(offsets), 2))
        )

    def distinct(self, spans: Runs) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the spans, returning an index per span and the distinct values."""
        encoded = self.cut(spans).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def local_codes(self, spans: Runs) -> np.ndarray:
        """Return an integer code per span, shared only by equal spans within the same text.

        The text's index in the batch is `code >> 32`.
        """
        return (
            np.repeat(np.arange(len(self)) << 32, spans.counts)
            | self.distinct(spans)[0]
        )

    def count_distinct(self, spans: Runs) -> np.ndarray:
        """Count the distinct span values in each text."""
        return np.bincount(
            np.unique(self.local_codes(spans)) >> 32, minlength=len(self)
        )

    def word_lengths(self) -> np.ndarray:
        """Return the length of each word in code points."""
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)
        word_indices = self.words.starts.searchsorted(continuations, "right") - 1
        return self.words.lengths - np.bincount(
            word_indices, minlength=len(self.words.starts)
        )
