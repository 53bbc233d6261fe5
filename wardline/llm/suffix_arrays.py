"""Find maximal repeats in a token sequence using suffix and longest common prefix (LCP) arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from wardline.llm.arrays import lengths_to_offsets, covered, group_offsets

_END_SENTINEL = -1


class Repeats(NamedTuple):
    """One start position and the length of each maximal repeat, plus a mask of covered tokens."""

    starts: np.ndarray
    lengths: np.ndarray
    covered: np.ndarray


def maximal_repeats(tokens: np.ndarray, min_length: int) -> Repeats:
    """Find repeats of at least `min_length` tokens that would lose an occurrence if extended.

    The suffixes in an LCP interval are the occurrences of a right-maximal repeat. It is also
    left-maximal if they are not all preceded by the same token. Tokens must be non-negative, and
    occurrences may overlap.
    """
    if not len(tokens):
        return Repeats(tokens, tokens, np.zeros(0, bool))
    suffix_order = suffix_array(tokens)
    lcp = lcp_array(tokens, suffix_order)
    lengths, left_bounds, right_bounds, innermost = _lcp_intervals(
        np.where(lcp >= min_length, lcp, 0)
    )
    prev_tokens = np.append(tokens, _END_SENTINEL)[suffix_order - 1]
    change_counts = lengths_to_offsets(prev_tokens[1:] != prev_tokens[:-1])
    is_maximal = (lengths > 0) & (
        change_counts[right_bounds] > change_counts[left_bounds]
    )

    # A suffix's outer intervals give shorter spans, and an innermost one that is not left-maximal
    # lies within the preceding suffix's span. These occurrences therefore cover all the others.
    suffix_mask = is_maximal[innermost]
    starts = suffix_order[suffix_mask]
    coverage_mask = covered(
        starts, starts + lengths[innermost[suffix_mask]], len(tokens)
    )
    return Repeats(
        suffix_order[left_bounds[is_maximal]], lengths[is_maximal], coverage_mask
    )


def suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only suffixes that are still tied."""
    n_tokens = len(tokens)
    suffix_order = np.arange(n_tokens)
    tied_indices = np.arange(n_tokens)
    ranks = np.zeros(n_tokens + 1, np.int64)
    sort_keys, prefix_length = tokens, 1
    while len(tied_indices):
        key_order = np.argsort(sort_keys)
        suffixes = suffix_order[tied_indices] = suffix_order[tied_indices][key_order]
        offsets = group_offsets(sort_keys[key_order])
        group_sizes = np.diff(offsets)
        ranks[suffixes] = np.repeat(tied_indices[offsets[:-1]] + 1, group_sizes)
        is_tied = np.repeat(group_sizes > 1, group_sizes)
        tied_indices = tied_indices[is_tied]
        suffixes = suffixes[is_tied]
        sort_keys = ranks[suffixes] * (n_tokens + 1) + ranks.take(
            suffixes + prefix_length, mode="clip"
        )
        prefix_length *= 2
    return suffix_order


def lcp_array(tokens: np.ndarray, suffix_order: np.ndarray) -> np.ndarray:
    """Return the longest common prefix length of each sorted suffix and its predecessor.

    Most values follow from the match one token earlier in the text. Only the irreducible ones are
    computed directly, and they sum to O(n log n) (Kärkkäinen, Manzini and Puglisi, CPM 2009).
    """
    n_tokens = len(tokens)
    padded_tokens = np.append(tokens, _END_SENTINEL)
    predecessors = np.empty(n_tokens, np.int64)
    predecessors[suffix_order] = np.append(n_tokens, suffix_order[:-1])
    is_reducible = (predecessors[1:] == predecessors[:-1] + 1) & (
        tokens[:-1] == padded_tokens[predecessors[:-1]]
    )
    irreducible = np.flatnonzero(np.append(True, ~is_reducible))
    match_ends = np.zeros(n_tokens, np.int64)
    match_ends[irreducible] = irreducible + _match_lengths(
        padded_tokens, irreducible, predecessors[irreducible]
    )
    return (np.maximum.accumulate(match_ends) - np.arange(n_tokens))[suffix_order]


def _match_lengths(
    padded_tokens: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of distinct suffixes, comparing in doubling strides."""
    lengths = np.zeros(len(left), np.int64)
    active, stride = np.arange(len(left)), 1
    while len(active):
        offsets = lengths[active, None] + np.arange(stride)
        left_tokens, right_tokens = (
            padded_tokens.take(starts[active, None] + offsets, mode="clip")
            for starts in (left, right)
        )
        matches = left_tokens == right_tokens
        all_match = matches.all(axis=1)
        lengths[active] += np.where(all_match, stride, matches.argmin(axis=1))
        active, stride = active[all_match], 2 * stride
    return lengths


def _lcp_intervals(lcp: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each LCP interval's depth and inclusive bounds, and each suffix's innermost interval.

    Uses the standard stack-based traversal, visiting only positions where the depth changes.
    """
    lcp = np.append(lcp, 0)
    change_positions = np.flatnonzero(np.diff(lcp, prepend=0))
    depths = [0]
    left_bounds = [0]
    right_bounds = [0]
    stack_tops = [0]
    stack = [0]
    for position, depth in zip(
        change_positions.tolist(), lcp[change_positions].tolist(), strict=True
    ):
        left_bound = position - 1
        while depth < depths[stack[-1]]:
            interval_id = stack.pop()
            left_bound, right_bounds[interval_id] = (
                left_bounds[interval_id],
                position - 1,
            )
        if depth > depths[stack[-1]]:
            stack.append(len(depths))
            depths.append(depth)
            left_bounds.append(left_bound)
            right_bounds.append(left_bound)
        stack_tops.append(stack[-1])
    interval_ids = np.repeat(
        stack_tops, np.diff(change_positions, prepend=0, append=len(lcp))
    )
    innermost = np.where(lcp[:-1] >= lcp[1:], interval_ids[:-1], interval_ids[1:])
    return np.array(depths), np.array(left_bounds), np.array(right_bounds), innermost
