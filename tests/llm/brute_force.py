"""Brute-force reference implementations of the operators."""

from __future__ import annotations

import base64
import re
from collections import Counter
from itertools import groupby

import numpy as np
import tiktoken
from xxhash import xxh64_intdigest

from wardline.llm.pre_tokens import SPLIT_PATTERN

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def split_words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def sliding_windows(words: list, length: int) -> list[tuple]:
    return [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]


def positions_to_spans(positions: set[int]) -> list[tuple[int, int]]:
    groups = groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0])
    runs = [[position for _, position in group] for _, group in groups]
    return [(run[0], run[-1] + 1) for run in runs]


def repeated_positions(words: list, length: int) -> set[int]:
    windows = sliding_windows(words, length)
    counts = Counter(windows)
    starts = [start for start, window in enumerate(windows) if counts[window] > 1]
    return {start + offset for start in starts for offset in range(length)}


def repetition_counts(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines, and words in repeated 8-grams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions(words, 8)),
    )


def fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = sliding_windows(words, min(len(words), 3)) if words else []
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def connected_components(
    fingerprints: dict[int, int], radius: int = 3
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component.

    Two ids are adjacent if their unsigned fingerprints are within Hamming distance `radius`.
    """
    ids = sorted(fingerprints)
    values = np.array([fingerprints[doc_id] for doc_id in ids], np.uint64)
    components: dict[int, int] = {}
    for root in range(len(ids)):
        stack = [root]
        while stack:
            node = stack.pop()
            if ids[node] not in components:
                components[ids[node]] = ids[root]
                stack.extend(
                    np.flatnonzero(np.bitwise_count(values ^ values[node]) <= radius)
                )
    return components


def passages(texts: dict[int, str | None], length: int) -> dict[int, tuple]:
    """Map each id to (repeated spans, spans of later copies, text with later copies removed)."""
    windows = {
        doc_id: sliding_windows(split_words(text), length)
        for doc_id, text in texts.items()
    }
    counts = Counter(
        window for doc_windows in windows.values() for window in doc_windows
    )
    seen, results = set(), {}
    for doc_id in sorted(texts):
        repeated, removed = set(), set()
        for start, window in enumerate(windows[doc_id]):
            if counts[window] > 1:
                repeated.update(range(start, start + length))
            if window in seen:
                removed.update(range(start, start + length))
            seen.add(window)
        cleaned_text = texts[doc_id]
        if removed:
            words_with_spaces = re.findall(
                rf"{WORD.pattern}[\x20\x09-\x0D]*", cleaned_text
            )
            retained = "".join(
                word for i, word in enumerate(words_with_spaces) if i not in removed
            )
            cleaned_text = cleaned_text[: WORD.search(cleaned_text).start()] + retained
        results[doc_id] = (
            positions_to_spans(repeated),
            positions_to_spans(removed),
            cleaned_text,
        )
    return results


def load_tiktoken_encoding(rank_file: bytes) -> tiktoken.Encoding:
    lines = map(bytes.split, rank_file.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
