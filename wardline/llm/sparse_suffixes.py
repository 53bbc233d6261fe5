"""Executor-side steps for building and searching a sparse suffix array.

A window is a sequence of `min_words` words. Its minimiser is the n-gram of `head_words` words with
the smallest hash, taking the leftmost on ties. Identical windows have identical minimisers at the
same offset, so only suffixes that start at a minimiser need to be indexed: about 2 in every
`min_words - head_words + 2`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from wardline.errors import InputError
from wardline.llm.arrays import (
    lengths_to_offsets,
    group_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
    slices_by_weight,
    to_struct_lists,
)
from wardline.llm.documents import DOC_KEY, DOC_KEY_SCHEMA
from wardline.llm.tasks import Columns
from wardline.llm.texts import TextBatch, to_bytes

# A minimiser covers `n_windows` consecutive windows from word `start`, and is at `start + lead`.
MINIMISERS_SCHEMA = (
    "minimisers array<struct<head: bigint, start: int, n_windows: int, lead: int>>"
)
# `before` and `after` hold a 32-bit hash per word of those windows, ordered outwards from the head.
SUFFIXES_SCHEMA = f"head bigint, before binary, after binary, n_windows int, {DOC_KEY_SCHEMA}, position int"
FIRST_OCCURRENCES_SCHEMA = f"{DOC_KEY_SCHEMA}, start int, n_windows int, recurs boolean"

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WINDOWS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class PassageSettings:
    """Minimum passage length, in words, and partitioning settings for the passage search.

    `head_words` and `max_suffixes_per_head` only affect performance. Longer heads index more
    suffixes, but fewer of them need match extension. No task receives more than
    `max_suffixes_per_head` suffixes with the same head.
    """

    min_words: int = 50
    head_words: int = 20
    max_suffixes_per_head: int = 2000

    def __post_init__(self) -> None:
        if not 1 <= self.head_words <= self.min_words:
            raise InputError("head_words must be between 1 and min_words")

    @property
    def slack(self) -> int:
        """The number of words in a window that are outside its minimiser."""
        return self.min_words - self.head_words


def select_minimisers(texts: TextBatch, settings: PassageSettings) -> Columns:
    """Return each text's minimisers as `MINIMISERS_SCHEMA`, covering every window exactly once."""
    words = texts.words
    heads = _ngram_hashes(_word_hashes(texts), settings.head_words)
    window_starts = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - settings.min_words + 1, 0)
    )
    window_argmins = _sliding_argmin(heads, settings.slack + 1)[window_starts]
    run_offsets = group_offsets(window_argmins)
    positions = window_argmins[run_offsets[:-1]]
    starts = window_starts[run_offsets[:-1]]
    bounds = starts.searchsorted(words.bounds)
    minimisers = to_struct_lists(
        bounds,
        head=heads[positions].view(np.int64),
        start=starts - words.bounds[segment_ids(bounds)],
        n_windows=np.diff(run_offsets),
        lead=positions - starts,
    )
    return {"minimisers": minimisers}


def spell_suffixes(
    batch: pa.RecordBatch, settings: PassageSettings
) -> Iterator[Columns]:
    """Yield `SUFFIXES_SCHEMA` rows for each text's `seeds`, the minimisers with a repeated head.

    A skewed (`crowded`) head would put too many suffixes in one group. Each of its windows is
    instead emitted as a separate suffix keyed on the whole window, so duplicates can be counted.
    """
    texts = TextBatch.of(batch["text"])
    hashes = _word_hashes(texts)
    hashes32 = hashes.astype(np.uint32)
    seeds = batch["seeds"].flatten()
    rows = np.repeat(np.arange(len(batch)), batch["seeds"].value_lengths())
    text_offsets = texts.words.bounds[rows]
    heads, starts, window_counts, head_offsets, is_skewed = (
        seeds.field(name).to_numpy(zero_copy_only=False)
        for name in ("head", "start", "n_windows", "lead", "crowded")
    )
    window_hashes = _ngram_hashes(hashes, settings.min_words if is_skewed.any() else 1)

    def build_location_columns(seed_indices: np.ndarray, positions: np.ndarray) -> dict:
        keys = {name: batch[name].take(rows[seed_indices]) for name in DOC_KEY}
        return keys | {"position": positions - text_offsets[seed_indices]}

    for chunk in slices_by_weight(window_counts, _WINDOWS_PER_BATCH):
        regular_seeds = chunk.start + np.flatnonzero(~is_skewed[chunk])
        positions = (
            text_offsets[regular_seeds]
            + starts[regular_seeds]
            + head_offsets[regular_seeds]
        )
        n_before = head_offsets[regular_seeds]
        n_after = (
            settings.slack
            - head_offsets[regular_seeds]
            + window_counts[regular_seeds]
            - 1
        )
        yield build_location_columns(regular_seeds, positions) | {
            "head": heads[regular_seeds],
            "before": _to_binary_array(
                hashes32[-concat_ranges(1 - positions, n_before)], n_before
            ),
            "after": _to_binary_array(
                hashes32[concat_ranges(positions + settings.head_words, n_after)],
                n_after,
            ),
            "n_windows": window_counts[regular_seeds],
        }

        skewed_seeds = chunk.start + np.flatnonzero(is_skewed[chunk])
        positions = concat_ranges(
            text_offsets[skewed_seeds] + starts[skewed_seeds],
            window_counts[skewed_seeds],
        )
        skewed_seeds = np.repeat(skewed_seeds, window_counts[skewed_seeds])
        ones = np.ones_like(positions)
        yield build_location_columns(skewed_seeds, positions) | {
            "head": window_hashes[positions].view(np.int64),
            "before": _to_binary_array(hashes32[:0], 0 * ones),
            # Include 32 bits of the minimiser hash to guard against window hash collisions.
            "after": _to_binary_array(heads[skewed_seeds].astype(np.uint32), ones),
            "n_windows": ones,
        }


def first_windows(
    batch: pa.RecordBatch, settings: PassageSettings
) -> Iterator[Columns]:
    """Yield runs of first-occurrence windows and whether they recur, as `FIRST_OCCURRENCES_SCHEMA`.

    The batch holds distinct suffixes sorted by `head` and `after`, each with its earliest position
    and occurrence count (`copies`). Matches between adjacent suffixes are extended right in that
    order, and left in `before` order. Two suffixes share a window if they are connected by long
    enough matches in both orders. Using only one sort order would miss a pair separated by a third
    suffix with a different left context.
    """
    slack, n_suffixes = settings.slack, len(batch)
    heads, positions, copies, window_counts = (
        batch[name].to_numpy() for name in ("head", "position", "copies", "n_windows")
    )
    left_order = _sort_indices(batch, "head", "before")
    doc_order = _sort_indices(batch, *DOC_KEY, "position")
    right_lcp = _extend_matches(heads, batch["after"], slack)
    left_lcp = _extend_matches(
        heads[left_order], batch["before"].take(left_order), slack
    )
    left_ranks = np.argsort(left_order)
    head_offsets = pc.binary_length(batch["before"]).to_numpy() // 4

    # Occurrence count of each window, recorded only at its first occurrence.
    occurrences = np.zeros((n_suffixes, slack + 1), np.int64)
    for offset in range(slack + 1):
        rows = doc_order[
            ((head_offsets - window_counts < offset) & (offset <= head_offsets))[
                doc_order
            ]
        ]
        right_group_ids = np.cumsum(right_lcp < slack - offset)[rows]
        left_group_ids = np.cumsum(left_lcp < offset)[left_ranks[rows]]
        _, first_indices, window_ids = np.unique(
            right_group_ids * (n_suffixes + 1) + left_group_ids,
            return_index=True,
            return_inverse=True,
        )
        occurrences[rows[first_indices], slack - offset] = np.bincount(
            window_ids, copies[rows]
        )

    for recurs, mask in ((False, occurrences == 1), (True, occurrences > 1)):
        runs = find_runs(mask.ravel(), np.arange(n_suffixes + 1) * (slack + 1))
        rows, columns = np.divmod(runs.starts, slack + 1)
        yield {name: batch[name].take(rows) for name in DOC_KEY} | {
            "start": positions[rows] - slack + columns,
            "n_windows": runs.lengths,
            "recurs": np.full(len(rows), recurs),
        }


def _extend_matches(heads: np.ndarray, contexts: pa.Array, slack: int) -> np.ndarray:
    """Count the context words each suffix shares with the previous one; -1 if the heads differ."""
    context_batch = TextBatch.of(contexts)
    hashes = np.zeros((len(heads), slack + 1), np.uint32)
    hashes[np.arange(slack + 1) < np.diff(context_batch.bounds)[:, None] // 4] = (
        context_batch.data.view("u4")
    )
    match_lengths = np.logical_and.accumulate(hashes[1:] == hashes[:-1], axis=1).sum(
        axis=1
    )
    return np.append(-1, np.where(heads[1:] == heads[:-1], match_lengths, -1))


def _sort_indices(batch: pa.RecordBatch, *sort_columns: str) -> np.ndarray:
    order = pc.sort_indices(batch, [(name, "ascending") for name in sort_columns])
    return order.to_numpy().astype(np.int64)


def _to_binary_array(hashes32: np.ndarray, counts: np.ndarray) -> pa.Array:
    return TextBatch(hashes32.view(np.uint8), 4 * lengths_to_offsets(counts)).to_arrow()


def _word_hashes(texts: TextBatch) -> np.ndarray:
    codes, vocabulary = texts.distinct(texts.words)
    return np.fromiter(
        map(xxh3_64_intdigest, to_bytes(vocabulary)), np.uint64, len(vocabulary)
    )[codes]


def _ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each position. Hashes of incomplete n-grams are unused."""
    combined = hashes.copy()
    for offset in range(1, ngram_size):
        combined *= _MULTIPLIER
        combined[:-offset] ^= hashes[offset:]
    return combined


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of `width`, in log(width) passes."""
    values, indices, current_width = values.copy(), np.arange(len(values)), 1
    while current_width < width:
        step = min(current_width, width - current_width)
        indices[:-step] = np.where(
            values[step:] < values[:-step], indices[step:], indices[:-step]
        )
        values[:-step] = np.minimum(values[step:], values[:-step])
        current_width += step
    return indices
