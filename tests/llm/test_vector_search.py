import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import tuples
from wardline.functions.frames import local_frame
from wardline.llm.binary_codes import BinaryEncoder, SubstringIndex
from wardline.llm.vector_search import IndexSettings, VectorIndex, compute_recall


def table(spark, rows):
    return local_frame(spark, rows, "vec_id bigint, embedding array<float>").coalesce(3)


def make_clustered_vectors(size, dimensions):
    rng = np.random.default_rng(size)
    centres = 2 * rng.normal(size=(12, dimensions))
    return (rng.choice(centres, size) + rng.normal(size=(size, dimensions))).astype(
        "f4"
    )


@pytest.mark.parametrize(("n_bits", "substring_bits"), [(64, 8), (64, 16), (128, 8)])
def test_index_returns_exactly_the_codes_within_hamming_radius(n_bits, substring_bits):
    vectors = make_clustered_vectors(600, 20)
    codes = BinaryEncoder.fit(vectors, n_bits).encode(vectors)
    index = SubstringIndex(codes, substring_bits)
    for radius in [*range(20), 33, n_bits]:
        distances = np.bitwise_count(codes ^ codes[radius]).sum(axis=1)
        assert np.array_equal(
            index.within(codes[radius], radius), np.where(distances <= radius)[0]
        )


def test_learned_rotation_has_lower_quantisation_error_than_random():
    vectors = make_clustered_vectors(500, 64)
    encoder = BinaryEncoder.fit(vectors, 64)
    assert encoder.projection.T @ encoder.projection == pytest.approx(
        np.eye(64), abs=1e-4
    )
    random_rotation = np.linalg.qr(np.random.default_rng(0).normal(size=(64, 64)))[0]
    centred = vectors - encoder.centre
    assert (
        np.abs(centred @ encoder.projection).mean()
        > 1.05 * np.abs(centred @ random_rotation).mean()
    )


def test_search_across_shards_and_blocks_against_brute_force(spark):
    vectors = make_clustered_vectors(1500, 80)
    vectors[::3] = vectors[0]
    df = with_conflicting_columns(table(spark, enumerate(vectors.tolist())))
    queries = df.where("vec_id % 25 = 0")
    settings = IndexSettings(sample_rows=400, shard_rows=400, block_queries=25)
    index = VectorIndex.build(df, settings)
    approximate_df = index.search(queries)
    exact_df = index.search_exactly(queries)

    distances, expected = {}, []
    for query in range(0, 1500, 25):
        distances[query] = np.linalg.norm(
            vectors.astype(float) - vectors[query], axis=1
        )
        order = [
            vec_id
            for vec_id in np.argsort(distances[query], kind="stable")
            if vec_id != query
        ]
        expected += [(query, rank, vec_id) for rank, vec_id in enumerate(order[:10], 1)]
    assert [row[:3] for row in tuples(exact_df)] == expected
    results = tuples(approximate_df)
    assert [row[:2] for row in results] == [row[:2] for row in expected]
    for query, _, neighbour, score in results:
        assert score == pytest.approx(distances[query][neighbour], rel=1e-12)
    assert compute_recall(approximate_df, exact_df) >= 0.9


def test_search_skips_invalid_rows_and_expands_small_radius(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0, 0], [1, None], [1, nan], [-inf, 1], [1, 2, 3]]
    valid_rows = [
        (1, [1, 0]),
        (2, [1, 1]),
        (2, [1, 1]),
        (3, [1, -1]),
        (3, [9, 9]),
        (4, [-2, 4]),
    ]
    df = table(spark, [*valid_rows, (None, [1, 0]), *enumerate(invalid_vectors, 10)])
    actual = VectorIndex.build(df).search(df.where("vec_id NOT IN (2, 3, 4)"), radius=0)
    assert tuples(actual) == [(1, 1, 2, 1.0), (1, 2, 3, 1.0), (1, 3, 4, 5.0)]


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])]], ids=["empty", "alone"])
def test_search_without_candidates_returns_no_rows(spark, rows):
    assert VectorIndex.build(table(spark, rows)).search(table(spark, rows)).isEmpty()
