from itertools import combinations

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import tuples
from wardline.errors import InputError
from wardline.functions.frames import local_frame
from wardline.llm.bit_slices import find_close_pairs
from wardline.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)


def make_clustered_fingerprints(size, n_variable_bits):
    """Generate distinct fingerprints by flipping a subset of bits in a few cluster centres."""
    rng = np.random.default_rng(size)
    fingerprints = rng.choice(rng.integers(-(2**63), 2**63, 3), size)
    variable_bits = rng.permutation(64)[:n_variable_bits]
    for _ in range(4):
        fingerprints ^= np.int64(1) << rng.choice(variable_bits, size)
    fingerprints ^= rng.integers(0, 2, size) << 63
    return np.unique(fingerprints)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 6, 7, 8, 40])
def test_close_pairs_match_brute_force(radius):
    fingerprints = np.repeat(make_clustered_fingerprints(150, 12), 2)
    stops = np.where(np.arange(len(fingerprints)) < 100, 100, len(fingerprints))
    actual = [
        pair
        for batch in find_close_pairs(fingerprints, stops, radius)
        for pair in zip(*batch)
    ]
    distances = np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
    pairs = combinations(range(len(fingerprints)), 2)
    assert sorted(actual) == [
        (i, j) for i, j in pairs if j < stops[i] and distances[i, j] <= radius
    ]


def test_key_masks_tolerate_any_three_bit_flips():
    masks = SimHashSettings().key_masks()
    for bits in combinations(range(64), 3):
        assert any(mask & sum(1 << bit for bit in bits) == 0 for mask in masks)
    with pytest.raises(InputError):
        SimHashSettings(radius=-1)


@pytest.mark.parametrize("chunk_rows", [2048, 8])
def test_edges_yield_same_connected_components_as_brute_force(spark, chunk_rows):
    fingerprints = make_clustered_fingerprints(900, 26).tolist()
    df = local_frame(spark, zip(fingerprints), "fingerprint bigint")
    components = {value: {value} for value in fingerprints}
    for src, dst in set(
        tuples(build_fingerprint_edges(df, SimHashSettings(chunk_rows=chunk_rows)))
    ):
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    expected = brute_force.connected_components(
        {value: value % 2**64 for value in fingerprints}
    )
    assert {value: min(members) for value, members in components.items()} == expected


def test_groups_match_brute_force(spark):
    words = prose(1, 400).split()
    overlapping_texts = [
        " ".join(words[offset : 300 + offset]) for offset in range(0, 100, 2)
    ]
    long_text = prose(2, 200_000)
    texts = [*EDGE_CASE_TEXTS, *overlapping_texts, long_text, long_text.upper()]
    texts += [prose(seed, 30) for seed in range(9)]
    actual = collect_by_id(near_duplicate_groups(documents(spark, enumerate(texts))))

    fingerprints = {
        doc_id: brute_force.fingerprint(text) for doc_id, text in enumerate(texts)
    }
    components = {doc_id: row["component_id"] for doc_id, row in actual.items()}
    assert {
        doc_id: row["fingerprint"] % 2**64 for doc_id, row in actual.items()
    } == fingerprints
    assert components == brute_force.connected_components(fingerprints)
    assert any(
        (fingerprints[i] ^ fingerprints[root]).bit_count() > 3
        for i, root in components.items()
    )


@pytest.mark.usefixtures("no_broadcast")
def test_deduplication_keeps_one_row_per_group(spark):
    skewed_text, duplicate_text, null_id_text, shared_id_text = (
        prose(seed, 60) for seed in range(4)
    )
    expected = [
        (5, skewed_text),
        (7, duplicate_text),
        (None, null_id_text),
        (6, shared_id_text),
        (1, None),
    ]
    duplicates = [(i, skewed_text) for i in (*range(6, 90), None)] + [
        (7, duplicate_text),
        (None, null_id_text),
        (2, ""),
    ]
    docs = with_conflicting_columns(documents(spark, duplicates + expected))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert tuples(deduplicated_df) == tuples(
        with_conflicting_columns(documents(spark, expected))
    )


def test_grouping_preserves_null_ids_and_duplicate_rows(spark):
    docs = documents(
        spark, [(None, "a b c"), (4, "a b c"), (4, "a b c"), (None, prose(1, 30))]
    )
    actual = near_duplicate_groups(docs).select("doc_id", "component_id")
    assert tuples(actual) == [(None, None), (None, 4), (4, 4), (4, 4)]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
