"""Near-duplicate document detection with SimHash.

Fingerprints are deduplicated, then bucketed so that any two within the Hamming radius share a
bucket (Manku, Jain and Das Sarma, WWW 2007). Each bucket is searched with bit-sliced comparisons.
Tasks emit spanning forests instead of all pairs, and these are merged into connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from wardline.errors import InputError
from wardline.functions.graphs import connected_components
from wardline.functions.joins import lookup_join
from wardline.llm.arrays import (
    lengths_to_offsets,
    group_offsets,
    segment_ids,
    concat_ranges,
)
from wardline.llm.bit_slices import BITS, find_close_pairs
from wardline.llm.documents import DOC_KEY, key_columns, packed, text_or_empty
from wardline.llm.tasks import Columns, map_sorted_groups, apply_text_udf
from wardline.llm.texts import TextBatch
from wardline.storage.scratch import materialize

HASH_SEED = 42

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
# Approximate number of rows sampled per full chunk when detecting skewed buckets.
_SAMPLES_PER_CHUNK = 64


@dataclass(frozen=True)
class SimHashSettings:
    """Similarity and partitioning settings for near-duplicate detection.

    `key_parts` and `chunk_rows` only affect performance. Each bucket key uses `key_parts` of the
    fingerprint's `radius + key_parts` parts. The defaults replicate each fingerprint ten times with
    26-bit keys, which suits up to about 10^11 documents. Buckets larger than `chunk_rows` are split
    into chunks, and a task compares two chunks at a time.
    """

    shingle_words: int = 3
    radius: int = 3
    key_parts: int = 2
    chunk_rows: int = 2048

    def __post_init__(self) -> None:
        sizes = (self.shingle_words, self.key_parts, self.chunk_rows)
        if min(sizes) < 1 or not 0 <= self.radius <= BITS - self.key_parts:
            raise InputError(f"{self} is out of range")

    def key_masks(self) -> list[int]:
        """Return signed bitmasks such that any set of `radius` bits is excluded by at least one."""
        n_parts = self.radius + self.key_parts
        part_masks = [
            sum(1 << bit for bit in range(part, BITS, n_parts))
            for part in range(n_parts)
        ]
        masks = [sum(subset) for subset in combinations(part_masks, self.key_parts)]
        return np.array(masks, np.uint64).view(np.int64).tolist()


def near_duplicate_groups(
    docs_df: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return `doc_id`, the signed 64-bit `fingerprint` and `component_id` for each input row.

    Text is split on ASCII whitespace and A-Z is lowercased. A fingerprint bit is set if it is set
    in more than half of the text's XXH64 shingle hashes, so ties give 0. A text shorter than the
    shingle size forms one shingle; null or blank text has fingerprint 0 and is matched like any
    other. Texts are never truncated. `component_id` is the smallest ID reachable through edges of
    Hamming distance at most `radius`, and is null only if every ID in the component is null.
    Duplicate rows get the same result, other columns are ignored, and empty input produces empty
    output.
    """
    return _assign_duplicate_groups(docs_df, settings).select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs_df: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep one row per group found by `near_duplicate_groups`, with its columns unchanged.

    The row with the smallest ID is kept. Null IDs sort last and ties are broken by text hash.
    Among rows with the same ID and text, an arbitrary one is kept.
    """
    is_leader = struct(*DOC_KEY) == struct(*(f"leader.{name}" for name in DOC_KEY))
    duplicate_keys_df = materialize(
        _assign_duplicate_groups(docs_df, settings)
        .groupBy(*DOC_KEY, is_leader.alias("leads"))
        .count()
        .where(~col("leads") | (col("count") > 1))
    )
    packed_df = packed(docs_df, *key_columns())
    deduplicated_df = lookup_join(
        packed_df, duplicate_keys_df[DOC_KEY], DOC_KEY, "left_anti"
    )
    duplicate_leaders_df = duplicate_keys_df.where("leads")[DOC_KEY]
    if not duplicate_leaders_df.isEmpty():
        leader_rows_df = lookup_join(
            packed_df, duplicate_leaders_df, DOC_KEY, "left_semi"
        )
        deduplicated_df = deduplicated_df.unionByName(
            leader_rows_df.groupBy(DOC_KEY).agg(first("row").alias("row"))
        )
    return deduplicated_df.select("row.*")


def build_fingerprint_edges(
    fingerprints_df: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return edges between distinct fingerprints, with the same connectivity as all close pairs."""
    fingerprint = col("fingerprint")
    bucket_keys = [
        xxhash64(lit(mask_index), fingerprint.bitwiseAND(mask))
        for mask_index, mask in enumerate(settings.key_masks())
    ]
    bucket = explode(array(bucket_keys)).alias("bucket")

    sample_interval = max(settings.chunk_rows // _SAMPLES_PER_CHUNK, 1)
    skewed_buckets_df = materialize(
        fingerprints_df.where(pmod(F.hash(fingerprint), sample_interval) == 0)
        .select(bucket)
        .groupBy("bucket")
        .agg(ceil(count("*") * sample_interval / settings.chunk_rows).alias("n_chunks"))
        .where("n_chunks > 2")
    )
    n_chunks = coalesce("n_chunks", lit(1))
    chunk_id = pmod(xxhash64(fingerprint), n_chunks)
    paired_chunk_id = pmod(chunk_id + col("distance"), n_chunks)
    tiles_df = (
        lookup_join(
            fingerprints_df.select(fingerprint, bucket),
            skewed_buckets_df,
            "bucket",
            "left",
        )
        .withColumn(
            "distance", explode(sequence(lit(1), greatest(n_chunks - 1, lit(1))))
        )
        .select(
            xxhash64(
                "bucket",
                least(chunk_id, paired_chunk_id),
                greatest(chunk_id, paired_chunk_id),
            ).alias("tile"),
            fingerprint,
        )
    )
    find_edges = partial(_find_tile_edges, radius=settings.radius)
    return map_sorted_groups(
        tiles_df,
        "tile",
        ["fingerprint"],
        find_edges,
        "fingerprint bigint, other bigint",
    )


def _assign_duplicate_groups(
    docs_df: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return each row's key, ID and fingerprint, plus the key and ID of its group's `leader`."""
    doc_ref = struct(*DOC_KEY, "doc_id")
    hashed_docs_df = materialize(
        docs_df.select(*key_columns(), "doc_id", _fingerprint_column(docs_df, settings))
    )
    fingerprints_df = materialize(
        hashed_docs_df.groupBy("fingerprint").agg(
            F.min(doc_ref).alias("first"), count("*").alias("n_rows")
        )
    )
    edges_df = materialize(build_fingerprint_edges(fingerprints_df, settings))
    components_df = materialize(
        connected_components(edges_df).toDF("fingerprint", "component")
    )
    duplicates_df = materialize(
        fingerprints_df.join(components_df, "fingerprint", "left")
        .where("n_rows > 1 OR component IS NOT NULL")
        .select(
            "fingerprint",
            "first",
            coalesce("component", "fingerprint").alias("component"),
        )
    )
    leaders_df = duplicates_df.groupBy("component").agg(F.min("first").alias("leader"))
    leader_lookup_df = lookup_join(
        duplicates_df, leaders_df, "component", no_larger_than=duplicates_df
    )
    return lookup_join(
        hashed_docs_df,
        leader_lookup_df.select("fingerprint", "leader"),
        "fingerprint",
        "left",
        no_larger_than=duplicates_df,
    ).withColumn("leader", coalesce("leader", doc_ref))


def _fingerprint_column(docs_df: DataFrame, settings: SimHashSettings) -> Column:
    compute_fingerprints = partial(
        _fingerprint_block, shingle_words=settings.shingle_words
    )
    result = apply_text_udf(
        docs_df.sparkSession,
        compute_fingerprints,
        "fingerprint bigint",
        text_or_empty(),
    )
    return result["fingerprint"].alias("fingerprint")


def _fingerprint_block(texts: TextBatch, shingle_words: int) -> Columns:
    hashes, shingle_counts = _shingle_hashes(texts, shingle_words)
    bin_offsets = 256 * segment_ids(lengths_to_offsets(shingle_counts))
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return {"fingerprint": np.packbits(majority_bits, bitorder="little").view("<i8")}


def _shingle_hashes(
    texts: TextBatch, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all shingle hashes and the number of shingles per text."""
    words = texts.words
    word_batch = TextBatch.of(texts.cut(words))
    normalised = (
        np.insert(word_batch.data, word_batch.bounds[1:], ord(" ")).tobytes().lower()
    )
    word_starts = word_batch.bounds + np.arange(len(word_batch.bounds))

    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    first_words = concat_ranges(words.bounds[:-1], shingle_counts)
    starts = word_starts[first_words]
    ends = word_starts[first_words + np.repeat(widths, shingle_counts)] - 1
    hashes = (
        xxh64_intdigest(normalised[start:end], HASH_SEED)
        for start, end in zip(memoryview(starts), memoryview(ends), strict=True)
    )
    return np.fromiter(hashes, "<u8", len(first_words)), shingle_counts


def _find_tile_edges(batch: pa.RecordBatch, radius: int) -> Iterator[Columns]:
    fingerprints = batch["fingerprint"].to_numpy()
    tile_offsets = group_offsets(batch["tile"].to_numpy())
    roots = np.arange(len(fingerprints))
    for left, right in find_close_pairs(
        fingerprints, np.repeat(tile_offsets[1:], np.diff(tile_offsets)), radius
    ):
        roots = _union_sets(roots, left, right)
    has_edge = fingerprints != fingerprints[roots]
    yield {
        "fingerprint": fingerprints[has_edge],
        "other": fingerprints[roots[has_edge]],
    }


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find on the pairs, compressing paths so each element maps to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
