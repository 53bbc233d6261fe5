"""Surface statistics that separate prose from low-quality text in any space-delimited language."""

from __future__ import annotations

import string

import numpy as np
from pyspark.sql import Column, SparkSession

from wardline.llm.arrays import segment_maxima, segment_ids, segment_sums
from wardline.llm.repetition import SYMBOLS
from wardline.llm.tasks import Columns, apply_text_udf
from wardline.llm.texts import TextBatch, build_byte_mask

# Disjoint byte categories. Each defines a statistic: its fraction of the text's bytes.
BYTE_KINDS = {
    "lower_share": string.ascii_lowercase.encode(),
    "upper_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "space_share": string.whitespace.encode(),
    "pause_share": b".,;:",
    "exclamation_share": b"!?",
    "symbol_share": SYMBOLS,
    "code_share": b"()[]{}/\\=+_^~`@",
    "non_ascii_share": bytes(range(0x80, 0x100)),
}
STATISTICS = (
    *BYTE_KINDS,
    "n_words",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "letter_start_share",
    "letter_end_share",
    "distinct_word_share",
    "vocabulary_growth",
    "top_word_share",
    "repeated_pair_share",
    "words_per_line",
    "repeated_line_share",
    "closed_line_share",
)

_KIND_OF_BYTE = sum(
    category * build_byte_mask(byte_values)
    for category, byte_values in enumerate(BYTE_KINDS.values(), 1)
)
_LETTER_MASK = build_byte_mask(
    string.ascii_letters.encode() + BYTE_KINDS["non_ascii_share"]
)
_SENTENCE_END_MASK = build_byte_mask(b'.!?"')


def compute_text_statistics(spark: SparkSession, text_column: Column) -> Column:
    """Return a struct of `STATISTICS` over the full text. All are 0 for null or empty text."""
    return apply_text_udf(
        spark,
        _compute_batch_statistics,
        ", ".join(f"{name} double" for name in STATISTICS),
        text_column,
    )


def _compute_batch_statistics(texts: TextBatch) -> Columns:
    return (
        _compute_byte_ratios(texts)
        | _compute_word_statistics(texts)
        | _compute_line_statistics(texts)
    )


def _compute_byte_ratios(texts: TextBatch) -> dict[str, np.ndarray]:
    n_categories = len(BYTE_KINDS) + 1
    bin_indices = segment_ids(texts.bounds) * n_categories + _KIND_OF_BYTE[texts.data]
    counts = np.bincount(bin_indices, minlength=len(texts) * n_categories).reshape(
        -1, n_categories
    )
    ratios = counts.T[1:] / np.maximum(np.diff(texts.bounds), 1)
    return dict(zip(BYTE_KINDS, ratios, strict=True))


def _compute_word_statistics(texts: TextBatch) -> dict[str, np.ndarray]:
    words = texts.words
    lengths = texts.word_lengths()
    n_texts = len(texts)
    n_words = np.maximum(words.counts, 1)

    def average_per_text(values: np.ndarray) -> np.ndarray:
        return segment_sums(values, words.bounds) / n_words

    codes, term_ids, term_counts = np.unique(
        texts.local_codes(words), return_inverse=True, return_counts=True
    )
    term_text_ids = codes >> 32
    n_distinct = np.bincount(term_text_ids, minlength=n_texts)
    bigrams = np.sort((term_ids[:-1] << 32) | term_ids[1:])
    repeat_text_ids = term_text_ids[bigrams[1:][bigrams[1:] == bigrams[:-1]] >> 32]
    return {
        "n_words": words.counts.astype(float),
        "mean_word_length": average_per_text(lengths),
        "short_word_share": average_per_text(lengths <= 3),
        "long_word_share": average_per_text(lengths > 20),
        "letter_start_share": average_per_text(_LETTER_MASK[texts.data[words.starts]]),
        "letter_end_share": average_per_text(_LETTER_MASK[texts.data[words.ends - 1]]),
        "distinct_word_share": n_distinct / n_words,
        "vocabulary_growth": np.log1p(n_distinct) / np.log1p(n_words),
        "top_word_share": segment_maxima(term_counts, term_text_ids, n_texts) / n_words,
        "repeated_pair_share": np.bincount(repeat_text_ids, minlength=n_texts)
        / n_words,
    }


def _compute_line_statistics(texts: TextBatch) -> dict[str, np.ndarray]:
    words, lines = texts.words, texts.lines
    n_lines = np.maximum(lines.counts, 1)
    last_bytes = texts.data[words.ends[words.starts.searchsorted(lines.ends) - 1] - 1]
    return {
        "words_per_line": words.counts / n_lines,
        "repeated_line_share": (lines.counts - texts.count_distinct(lines)) / n_lines,
        "closed_line_share": segment_sums(_SENTENCE_END_MASK[last_bytes], lines.bounds)
        / n_lines,
    }
