"""Approximate nearest neighbour search using multi-index hashing.

Each vector is encoded as a binary code. Rows are hash-partitioned into shards by id, so duplicate
vectors do not cause skew, and query blocks are replicated to every shard. Each task indexes the
code substrings, retrieves all candidates within a Hamming radius, and reranks by exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    exists,
    explode,
    forall,
    lit,
    percentile,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from wardline.errors import InputError
from wardline.llm.binary_codes import BinaryEncoder, SubstringIndex
from wardline.llm.tasks import ship_library
from wardline.llm.texts import TextBatch
from wardline.storage.scratch import materialize

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double, code_distance bigint"


@dataclass(frozen=True)
class IndexSettings:
    """Settings for code size, training and calibration samples, and rows per task.

    `sample_rows` vectors are collected to learn the rotation. The radius is the smallest that
    reaches `target_recall` for `probe_rows` sample queries against all rows. Each task processes
    about `shard_rows` vectors and `block_queries` queries. 16-bit substrings perform better when
    shards are large and neighbours are close.
    """

    n_bits: int = 64
    substring_bits: int = 8
    sample_rows: int = 10_000
    probe_rows: int = 200
    target_recall: float = 0.98
    shard_rows: int = 8192
    block_queries: int = 8192

    def __post_init__(self) -> None:
        if self.n_bits < 64 or self.n_bits % 64 or self.substring_bits not in (8, 16):
            raise InputError(
                "codes have a multiple of 64 bits, in substrings of 8 or 16"
            )


@dataclass(frozen=True)
class VectorIndex:
    """A materialized index of the `vec_id`, `embedding` and `code` of every valid row.

    A row is excluded, as both candidate and query, if its id is null or its vector is null, is all
    zeros, has a null or non-finite component, or differs from the most common dimension. Rows are
    deduplicated by id, keeping the lexicographically smallest vector. Other columns are ignored.
    """

    rows: DataFrame
    encoder: BinaryEncoder
    settings: IndexSettings

    @classmethod
    def build(
        cls, vectors: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> VectorIndex:
        """Fit the binary encoder on a sample, then encode every row."""
        sample = _sample_vectors(
            _filter_valid_vectors(vectors), settings.sample_rows
        ).toArrow()["embedding"]
        lengths = sample.combine_chunks().value_lengths().to_numpy()
        if len(lengths):
            matrix = _to_embedding_matrix(
                sample.filter(lengths == np.bincount(lengths).argmax())
            )
        else:
            matrix = np.ones((1, 1))
        encoder = BinaryEncoder.fit(matrix, settings.n_bits)
        return cls(_encode_vectors(vectors, encoder), encoder, settings)

    def search(
        self, queries: DataFrame, k: int = 10, radius: int | None = None
    ) -> DataFrame:
        """Return each query's approximate top `k` as `query_id`, `rank`, `vec_id` and `score`.

        The score is the double-precision Euclidean distance, with ties broken by the smaller id.
        The row with the query's own id is excluded. If `radius` is omitted, it is calibrated. The
        radius is expanded for any query that would otherwise return fewer than `k` rows. The result
        is empty if there are no queries or no indexed rows.
        """
        radius = self.calibrate(k) if radius is None else radius
        return self._nearest(_encode_vectors(queries, self.encoder), k, radius).drop(
            "code_distance"
        )

    def search_exactly(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Run a brute-force search to get the ground truth for `compute_recall`."""
        return self._nearest(_encode_vectors(queries, self.encoder), k, None).drop(
            "code_distance"
        )

    def calibrate(self, k: int = 10) -> int:
        """Return the radius that reaches the target recall, using sampled rows as queries."""
        sample_queries = materialize(
            _sample_vectors(self.rows, self.settings.probe_rows)
        )
        required_radius = percentile("code_distance", self.settings.target_recall)
        return (
            self._nearest(sample_queries, k, None).agg(ceil(required_radius)).first()[0]
            or 0
        )

    def _nearest(self, queries: DataFrame, k: int, radius: int | None) -> DataFrame:
        # Size shards so that any one of them can supply all k results for a query.
        n_shards = max(
            self.rows.count() // max(self.settings.shard_rows, 4 * k + 64), 1
        )
        n_blocks = max(-(-queries.count() // self.settings.block_queries), 1)

        def assign_bucket(n_buckets: int) -> Column:
            return pmod(xxhash64("vec_id"), n_buckets).cast("int")

        def explode_buckets(n_buckets: int) -> Column:
            return explode(sequence(lit(0), lit(n_buckets - 1)))

        shards = self.rows.withColumn("shard", assign_bucket(n_shards)).withColumn(
            "block", explode_buckets(n_blocks)
        )
        blocks = (
            queries.withColumns(
                {"block": assign_bucket(n_blocks), "home": assign_bucket(n_shards)}
            )
            .withColumn("shard", explode_buckets(n_shards))
            .withColumn("needed", when(col("home") == col("shard"), k).otherwise(0))
        )
        search = partial(_search_shard, k=k, radius=radius, settings=self.settings)
        matches = (
            shards.groupBy("shard", "block")
            .cogroup(blocks.groupBy("shard", "block"))
            .applyInArrow(lambda shard, block: search(shard, block), _MATCH_SCHEMA)
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        ranked = matches.select(
            "query_id", rank.alias("rank"), "vec_id", "score", "code_distance"
        )
        return ranked.where(col("rank") <= k)


def compute_recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours that were retrieved, or 1 if there are none."""
    joined = ground_truth.select("query_id", "vec_id").join(
        retrieved, ["query_id", "vec_id"], "left"
    )
    return joined.agg(
        coalesce(avg(col("rank").isNotNull().cast("int")), lit(1.0))
    ).first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    non_null_vectors = vectors.select(
        col("vec_id").cast("bigint"), "embedding"
    ).dropna()
    return non_null_vectors.where(
        is_finite & exists("embedding", lambda value: value != 0)
    )


def _sample_vectors(vectors: DataFrame, size: int) -> DataFrame:
    return vectors.orderBy(F.hash("vec_id"), "vec_id", "embedding").limit(size)


def _encode_vectors(vectors: DataFrame, encoder: BinaryEncoder) -> DataFrame:
    ship_library(vectors.sparkSession)

    @arrow_udf("binary")
    def encode_embeddings(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            map(bytes, encoder.encode(_to_embedding_matrix(embeddings))), pa.binary()
        )

    return materialize(
        _filter_valid_vectors(vectors)
        .where(F.size("embedding") == len(encoder.centre))
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("code", encode_embeddings("embedding"))
    )


def _to_embedding_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pa.chunked_array(embeddings).combine_chunks().flatten().to_numpy()
    return values.astype(np.float64).reshape(len(embeddings), -1)


def _to_code_matrix(table: pa.Table) -> np.ndarray:
    return (
        TextBatch.of(table["code"].combine_chunks()).data.reshape(len(table), -1).copy()
    )


def _search_shard(
    shard: pa.Table,
    block: pa.Table,
    k: int,
    radius: int | None,
    settings: IndexSettings,
) -> pa.Table:
    empty = np.zeros(0, np.int64)
    matches = [(empty, empty, empty.astype(float), empty)]
    if len(shard) and len(block):
        matches.extend(
            _find_matches(shard.sort_by("vec_id"), block, k, radius, settings)
        )
    column_names = ["query_id", "vec_id", "score", "code_distance"]
    return pa.table(
        [np.concatenate(column) for column in zip(*matches, strict=True)], column_names
    )


def _find_matches(
    shard: pa.Table,
    block: pa.Table,
    k: int,
    radius: int | None,
    settings: IndexSettings,
) -> Iterator[tuple[np.ndarray, ...]]:
    ids = shard["vec_id"].to_numpy()
    vectors = _to_embedding_matrix(shard["embedding"])
    index = SubstringIndex(_to_code_matrix(shard), settings.substring_bits)

    def find_candidates(
        query_id: int, code: np.ndarray, min_candidates: int
    ) -> np.ndarray:
        if radius is None:
            return np.flatnonzero(ids != query_id)
        for search_radius in range(min(radius, settings.n_bits), settings.n_bits + 1):
            candidates = index.within(code, search_radius)
            candidates = candidates[ids[candidates] != query_id]
            if len(candidates) >= min_candidates:
                break
        return candidates

    query_ids = block["vec_id"].to_numpy()
    min_candidate_counts = block["needed"].to_numpy()
    for query_id, query_vector, code, min_candidates in zip(
        query_ids,
        _to_embedding_matrix(block["embedding"]),
        _to_code_matrix(block),
        min_candidate_counts,
        strict=True,
    ):
        candidates = find_candidates(query_id, code, min_candidates)
        scores = np.sqrt(np.square(vectors[candidates] - query_vector).sum(axis=1))
        top_k = np.argsort(scores, kind="stable")[:k]
        candidates = candidates[top_k]
        yield np.full(len(candidates), query_id), ids[candidates], scores[
            top_k
        ], index.distances(code, candidates)
