"""Find and deduplicate long repeated passages in a corpus using a sparse suffix array.

1. Sample each text's suffixes at its minimisers. Only a hash of each suffix's leading words (its
   head) is shuffled.
2. Expand suffixes with a repeated head in both directions to cover their windows. Identical
   suffixes are pre-aggregated before the shuffle, so duplicates add no shuffle volume.
3. Sort the suffixes, compare adjacent ones and extend the matches to the left and right.
4. Merge the matches into spans and join them back to their texts.

Every repeated window is found, barring collisions in the 32-bit word or 64-bit head hashes.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lit,
    sort_array,
    stack,
    struct,
    when,
)

from wardline.functions.joins import lookup_join, bloom_prefilter, salted_join
from wardline.llm import sparse_suffixes
from wardline.llm.arrays import (
    Runs,
    lengths_to_offsets,
    covered,
    segment_ids,
    concat_ranges,
    find_runs,
    to_span_lists,
    segment_sums,
)
from wardline.llm.documents import (
    DOC_KEY,
    SPANS_TYPE,
    key_columns,
    packed,
    text_or_empty,
)
from wardline.llm.sparse_suffixes import PassageSettings
from wardline.llm.tasks import Columns, map_blocks, map_sorted_groups, apply_text_udf
from wardline.llm.texts import TextBatch
from wardline.storage.scratch import materialize, materialized

_DEDUP_RESULT_SCHEMA = f"""
    n_repeated_words bigint, n_removed_words bigint,
    repeated_spans {SPANS_TYPE}, removed_spans {SPANS_TYPE}, rest binary, emptied boolean
"""


def find_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Return `doc_id`, repeated passages and the deduplicated `text` for each input row.

    Words are split on ASCII whitespace and must match exactly. `repeated_spans` are the half-open
    word ranges covered by `min_words` windows that also occur elsewhere, in this text or any
    other. `removed_spans` are those covered by windows with an earlier occurrence, ordered by id
    (nulls last), text hash and position. `n_repeated_words` and `n_removed_words` are their word
    counts. Each span is removed along with its trailing whitespace.

    Null, empty and short texts are unchanged; long texts are searched in full. Rows with the same
    id and text count as repeats of each other, but neither is earlier, so they get the same
    result. Other columns are ignored, and empty input gives empty output.
    """
    result_fields = (
        "n_repeated_words",
        "n_removed_words",
        "repeated_spans",
        "removed_spans",
    )
    return _deduplicate_passages(docs.select("doc_id", "text"), settings).select(
        "row.doc_id", *(f"cut.{name}" for name in result_fields), "text"
    )


def remove_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Return the input with `text` deduplicated as in `find_repeated_passages`.

    Rows with all their words removed are dropped. If an `n_chars` column exists, it is recomputed
    for modified texts. Everything else is unchanged.
    """
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(_has_removed_words(), length).otherwise(col("row.n_chars"))
        )
    remaining = _deduplicate_passages(docs, settings).where(~col("cut.emptied"))
    return remaining.select(row.alias("row")).select("row.*")


def _has_removed_words() -> Column:
    return col("cut.n_removed_words") > 0


def _deduplicate_passages(docs: DataFrame, settings: PassageSettings) -> DataFrame:
    texts = docs.select(*key_columns(), text_or_empty().alias("text"))
    seeds = _find_seeds(texts, settings)
    boundaries = materialize(
        _window_run_boundaries(seeds, _find_first_occurrences(texts, seeds, settings))
    )

    joined = lookup_join(packed(docs, *key_columns()), boundaries, DOC_KEY, "left")
    original = col("row.text").cast("string")
    dedup_result = apply_text_udf(
        docs.sparkSession,
        partial(_deduplicate_block, min_words=settings.min_words),
        _DEDUP_RESULT_SCHEMA,
        # Avoid serializing texts with no repeats to the Python worker.
        when(col("repeated").isNotNull(), original),
        "repeated",
        "later",
    )
    text = when(_has_removed_words(), col("cut.rest").cast("string")).otherwise(
        original
    )
    return joined.select("row", dedup_result.alias("cut")).withColumn("text", text)


def _find_seeds(texts: DataFrame, settings: PassageSettings) -> DataFrame:
    """Collect each document's minimisers whose head occurs more than once in the corpus."""
    select_minimisers = partial(sparse_suffixes.select_minimisers, settings=settings)
    selected = apply_text_udf(
        texts.sparkSession, select_minimisers, sparse_suffixes.MINIMISERS_SCHEMA, "text"
    )
    with materialized(
        texts.select(*DOC_KEY, selected["minimisers"].alias("minimisers"))
    ) as stored:
        minimisers = stored.select(*DOC_KEY, inline("minimisers"))
        is_hot_key = (col("count") > settings.max_suffixes_per_head).alias("crowded")
        heads = (
            minimisers.groupBy("head")
            .count()
            .where("count > 1")
            .select("head", is_hot_key)
        )
        seed = struct("head", "start", "n_windows", "lead", "crowded")
        return materialize(
            salted_join(minimisers, heads, ["head"])
            .groupBy(DOC_KEY)
            .agg(collect_set(seed).alias("seeds"))
        )


def _find_first_occurrences(
    texts: DataFrame, seeds: DataFrame, settings: PassageSettings
) -> DataFrame:
    # Force a sort-merge join to avoid a broadcast: seed lists are far larger in memory than on disk.
    seeded = bloom_prefilter(texts, seeds, DOC_KEY).join(seeds.hint("merge"), DOC_KEY)
    expand_suffixes = partial(sparse_suffixes.spell_suffixes, settings=settings)
    suffixes = (
        map_blocks(seeded, expand_suffixes, sparse_suffixes.SUFFIXES_SCHEMA)
        .groupBy("head", "before", "after", "n_windows")
        .agg(
            F.min(struct(*DOC_KEY, "position")).alias("first"),
            count("*").alias("copies"),
        )
        .select("head", "before", "after", "n_windows", "copies", "first.*")
    )
    compare = partial(sparse_suffixes.first_windows, settings=settings)
    return map_sorted_groups(
        suffixes, "head", ["after"], compare, sparse_suffixes.FIRST_OCCURRENCES_SCHEMA
    )


def _window_run_boundaries(seeds: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    """Return alternating starts and ends of each document's `repeated` and `later` window runs.

    Every seeded window is a duplicate unless reported as a first occurrence. Subtracting those
    avoids joining each suffix back to all its copies, which may be a third of the corpus.
    """
    columns = [*DOC_KEY, "start", "n_windows"]
    added = seeds.select(*DOC_KEY, inline("seeds")).select(
        *columns, lit(1).alias("repeated"), lit(1).alias("later")
    )
    subtracted = first_occurrences.select(
        *columns, col("recurs").cast("int") - 1, lit(-1)
    )
    endpoints = stack(lit(2), "start", lit(1), col("start") + col("n_windows"), lit(-1))
    flags = ("repeated", "later")
    return (
        added.union(subtracted)
        .select(*DOC_KEY, *flags, endpoints.alias("place", "sign"))
        .groupBy(*DOC_KEY, "place")
        .agg(*((F.sum(col(flag) * col("sign")) != 0).alias(flag) for flag in flags))
        .where("repeated OR later")
        .groupBy(DOC_KEY)
        .agg(*(_collect_positions(flag) for flag in flags))
    )


def _collect_positions(flag: str) -> Column:
    return sort_array(collect_list(when(col(flag), col("place")))).alias(flag)


def _deduplicate_block(
    texts: TextBatch, repeated: pa.Array, later: pa.Array, min_words: int
) -> Columns:
    words = texts.words
    repeated_spans, removed_spans = (
        _word_spans(boundaries, words, min_words) for boundaries in (repeated, later)
    )
    n_removed = segment_sums(removed_spans.lengths, removed_spans.bounds)

    starts = words.starts[removed_spans.starts]
    next_word_starts = np.append(words.starts, len(texts.data))[removed_spans.ends]
    sizes = (
        np.minimum(
            next_word_starts, texts.bounds[segment_ids(removed_spans.bounds) + 1]
        )
        - starts
    )
    deduplicated = TextBatch(
        np.delete(texts.data, concat_ranges(starts, sizes)),
        texts.bounds - lengths_to_offsets(sizes)[removed_spans.bounds],
    )
    return {
        "n_repeated_words": segment_sums(repeated_spans.lengths, repeated_spans.bounds),
        "n_removed_words": n_removed,
        "repeated_spans": to_span_lists(repeated_spans, words.bounds),
        "removed_spans": to_span_lists(removed_spans, words.bounds),
        "rest": deduplicated.to_arrow(),
        "emptied": (n_removed > 0) & (n_removed == words.counts),
    }


def _word_spans(boundaries: pa.Array, words: Runs, min_words: int) -> Runs:
    """Convert window run boundaries to the word spans they cover."""
    offsets = np.repeat(words.bounds[:-1], boundaries.value_lengths().fill_null(0))
    positions = boundaries.flatten().to_numpy() + offsets
    return find_runs(
        covered(positions[::2], positions[1::2] + min_words - 1, len(words.starts)),
        words.bounds,
    )
