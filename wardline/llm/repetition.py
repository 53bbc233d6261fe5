"""Quality rules that filter out documents with excessive internal repetition.

Maximal repeats are found with a word-level suffix array. The rules limit the fraction of the text
covered by repeats and the length of the longest repeat. No shuffle is required.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from wardline.llm.arrays import segment_maxima, find_runs, to_span_lists, segment_sums
from wardline.llm.documents import SPANS_TYPE, packed, text_or_empty
from wardline.llm.suffix_arrays import maximal_repeats
from wardline.llm.tasks import Columns, apply_text_udf
from wardline.llm.texts import TextBatch, build_byte_mask

# Characters that are common in markup and spam but rare in prose.
SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = f"""
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,
    n_repeat_words bigint, repeat_chars bigint, n_maximal_repeats bigint, longest_repeat bigint,
    repeat_spans {SPANS_TYPE}
"""


@dataclass(frozen=True)
class RepetitionRules:
    """Minimum repeat length, in words, and the thresholds a document must satisfy."""

    min_repeat_words: int = 8
    min_words: int = 20
    max_repeated_words_percent: int = 30
    max_repeated_chars_percent: int = 30
    max_longest_repeat: int = 250

    def fails_word_counts(self) -> Column:
        """Return a predicate on the metrics: too few words, or too many of them in repeats."""
        n_words = col("n_words")
        is_repetitive = (
            100 * col("n_repeat_words") > self.max_repeated_words_percent * n_words
        )
        return (n_words < self.min_words) | is_repetitive

    def keeps(self) -> Column:
        """Return a predicate that is true when a document's metrics satisfy every threshold."""
        return (
            ~self.fails_word_counts()
            & (
                100 * col("repeat_chars")
                <= self.max_repeated_chars_percent * col("word_chars")
            )
            & (col("longest_repeat") <= self.max_longest_repeat)
        )


def measure_repetition(
    docs_df: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return `doc_id`, the repetition metrics below and a `kept` flag for each input row.

    - `n_words`, `word_chars`: counts of words (split on ASCII whitespace) and their code points.
    - `n_symbols`: count of `SYMBOLS` characters. `n_dup_lines`: count of duplicate non-blank lines.
    - `repeat_spans`: the union of all occurrences of all maximal repeats, including the first, as
      half-open word ranges. `n_repeat_words` and `repeat_chars` measure their coverage.
    - `n_maximal_repeats`, and `longest_repeat` in words.

    Null text is treated as empty: all metrics are 0 and it fails the minimum length. Texts are
    never truncated. Rows are processed independently, so null IDs and duplicate rows pass through.
    Thresholds are inclusive. Other columns are ignored, and empty input produces empty output.
    """
    metrics_df = docs_df.select("doc_id", _metrics_column(docs_df, rules)).select(
        "doc_id", "measures.*"
    )
    return metrics_df.withColumn("kept", rules.keeps())


def drop_repetitive(
    docs_df: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows that `measure_repetition` flags as `kept`, with all columns unchanged."""
    metrics_df = packed(docs_df, _metrics_column(docs_df, rules)).select(
        "row", "measures.*"
    )
    return metrics_df.where(rules.keeps()).select("row.*")


def _metrics_column(docs_df: DataFrame, rules: RepetitionRules) -> Column:
    compute_metrics = partial(_measure_block, min_repeat_words=rules.min_repeat_words)
    return apply_text_udf(
        docs_df.sparkSession, compute_metrics, _METRICS_SCHEMA, text_or_empty()
    ).alias("measures")


def _measure_block(texts: TextBatch, min_repeat_words: int) -> Columns:
    words = texts.words
    word_lengths = texts.word_lengths()
    # Token codes are disjoint across texts, so the whole block can share one suffix array.
    repeats = maximal_repeats(texts.local_codes(words), min_repeat_words)
    repeat_text_ids = words.bounds.searchsorted(repeats.starts, "right") - 1
    symbol_positions = np.flatnonzero(build_byte_mask(SYMBOLS)[texts.data])
    return {
        "n_words": words.counts,
        "word_chars": segment_sums(word_lengths, words.bounds),
        "n_symbols": np.diff(symbol_positions.searchsorted(texts.bounds)),
        "n_dup_lines": texts.lines.counts - texts.count_distinct(texts.lines),
        "n_repeat_words": segment_sums(repeats.covered, words.bounds),
        "repeat_chars": segment_sums(word_lengths * repeats.covered, words.bounds),
        "n_maximal_repeats": np.bincount(repeat_text_ids, minlength=len(texts)),
        "longest_repeat": segment_maxima(repeats.lengths, repeat_text_ids, len(texts)),
        "repeat_spans": to_span_lists(
            find_runs(repeats.covered, words.bounds), words.bounds
        ),
    }
