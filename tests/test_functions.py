"""Test the shared Spark functions against brute-force results on skewed data."""

import math
import random
from collections import Counter
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when, zeroifnull

from tests.support import (
    assert_frames_equal,
    session_settings,
    tuples,
    without_broadcasts,
)
from wardline.functions.columns import decimal_mean
from wardline.functions.frames import local_frame
from wardline.functions.graphs import connected_components
from wardline.functions.joins import (
    aggregate_with_lookup,
    lookup_join,
    bloom_prefilter,
    salted_join,
)
from wardline.functions.neighbours import nearest_neighbours
from wardline.functions.numbering import number_rows
from wardline.functions.quantiles import exact_quantiles
from wardline.functions.sizing import (
    BROADCAST_LIMIT_SETTING,
    fits_broadcast,
    partitions_for_growth,
)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles still span multiple partitions."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="module")
def skewed(spark):
    key = when(col("id") % 2 == 0, 7).when(col("id") % 11 > 0, col("id") % 500)
    return spark.range(0, 8000, numPartitions=8).select(
        key.alias("key"), lit(1).alias("one")
    )


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.range(400).selectExpr("id AS key", "id * 2 AS double")


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**23), 10**23), st.integers(1, 10**9)), min_size=20
    )
)
@example(
    [(500_000, 1), (-500_000, 1), (499_999, 1), (500_000 * 10**6 - 1, 10**6), (0, 3)]
)
def test_decimal_mean_rounds_half_up_without_double_rounding(spark, cases):
    rows = [
        (index, Decimal(unscaled).scaleb(-11), n)
        for index, (unscaled, n) in enumerate(cases)
    ]
    totals = local_frame(spark, rows, "id int, total decimal(38,11), n bigint")
    means = tuples(totals.select("id", decimal_mean(col("total"), col("n"))))
    for (_, mean), (unscaled, n) in zip(means, cases, strict=True):
        magnitude = math.floor(Fraction(abs(unscaled), n * 10**6) + Fraction(1, 2))
        assert mean == Decimal(magnitude if unscaled >= 0 else -magnitude).scaleb(-5)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, lookup, how):
    assert_frames_equal(
        salted_join(skewed, lookup, ["key"], how), skewed.join(lookup, "key", how)
    )


@pytest.mark.usefixtures("no_broadcast", "many_partitions")
def test_salted_join_distributes_hot_key_across_partitions(skewed, lookup):
    key_partitions = salted_join(skewed, lookup, ["key"]).select(
        "key", spark_partition_id()
    )
    hot_key_counts = Counter(
        partition for key, partition in tuples(key_partitions) if key == 7
    )
    assert max(hot_key_counts.values()) <= hot_key_counts.total() / 2


@pytest.mark.parametrize("limit", ["16777216", "-1"], ids=["broadcast", "shuffled"])
def test_mixed_type_keys_match_consistently_across_join_strategies(spark, limit):
    bigint_keys = local_frame(spark, [(1,), (2,), (3,)], "key bigint")
    string_keys = local_frame(
        spark, [("1",), ("02",), ("3 ",), ("MRN-1",)], "key string"
    )
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        for df, lookup, key in (
            (bigint_keys, string_keys, 1),
            (string_keys, bigint_keys, "1"),
        ):
            assert tuples(lookup_join(df, lookup, "key")) == [(key,)]
            assert tuples(aggregate_with_lookup(df, lookup, "key", [])) == [(key,)]


def test_partition_count_scales_with_expanded_size(spark):
    assert partitions_for_growth(spark.range(2**22), 100) == 100
    assert partitions_for_growth(spark.range(10), 100) <= 8


@pytest.mark.parametrize("how", ["inner", "left"])
def test_aggregating_before_or_after_lookup_join_gives_same_result(
    spark, skewed, lookup, how
):
    def compute_totals():
        measures = [F.count("*").alias("n")]
        predicate = zeroifnull("double") < 600
        aggregated_df = aggregate_with_lookup(
            skewed, lookup, "key", ["one"], measures, predicate, how
        )
        return aggregated_df.select("key", "double", "n").toArrow()

    assert fits_broadcast(lookup)
    broadcast_totals = compute_totals()
    with without_broadcasts(spark):
        assert_frames_equal(compute_totals(), broadcast_totals)
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "1600"}):
        assert not fits_broadcast(lookup)
        assert_frames_equal(compute_totals(), broadcast_totals)


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark, kind):
    df = spark.range(-20_000, 20_000).selectExpr(f"{kind}(id) AS key", "id")
    lookup_keys = spark.range(-20_000, 20_000, 50).selectExpr(f"{kind}(id) AS key")
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "3200"}):
        assert not fits_broadcast(lookup_keys)
        retained_ids = [
            row.id for row in bloom_prefilter(df, lookup_keys, ["key"]).collect()
        ]
        int_keys = lookup_keys.selectExpr("int(key) AS key")
        assert bloom_prefilter(df, int_keys, ["key"]).count() == 40_000
    assert set(range(-20_000, 20_000, 50)) <= set(retained_ids)
    assert len(retained_ids) == len(set(retained_ids)) < 1600


def test_large_table_is_not_broadcast(spark):
    assert not fits_broadcast(spark.range(10**9))


@pytest.mark.usefixtures("many_partitions")
def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(5000).selectExpr("id", "string(id % 3) AS text")
    expected = sorted(range(5000), key=lambda row_id: (-(row_id % 3), row_id))
    numbered_df = number_rows(df, [desc("text"), "id"], "place").select("place", "id")
    assert tuples(numbered_df) == list(enumerate(expected, 1))


@pytest.mark.usefixtures("many_partitions")
def test_quantiles_are_exact_across_partitions(spark):
    rng = random.Random(1)
    rows = [("large", rng.randint(-900, 900), rng.randint(1, 4)) for _ in range(3000)]
    rows += [("large", 0, 2500), ("one", 5, 1), ("two", 1, 1), ("two", 2, 1)]
    probabilities = {
        f"p{percent}": Fraction(percent, 100) for percent in (1, 25, 50, 100)
    }

    expected = []
    for group in ("large", "one", "two"):
        values = sorted(
            value for g, value, count in rows if g == group for _ in range(count)
        )
        quantiles = [
            values[math.ceil(p * len(values)) - 1] for p in probabilities.values()
        ]
        expected.append((group, len(values), *quantiles))
    histogram = local_frame(spark, rows, "group string, value int, count bigint")
    assert tuples(exact_quantiles(histogram, ["group"], probabilities)) == expected


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    chain = list(range(300))
    leaves = list(range(1001, 1400))
    cycle = [2000, 2001, 2002]
    edges = [(node, node + 1) for node in chain[:-1]] + [
        (leaf, 1000) for leaf in leaves
    ] * 2
    edges += [(2000, 2001), (2001, 2002), (2002, 2000), (3000, 3000)]

    members = {}
    for node, component in tuples(
        connected_components(local_frame(spark, edges, "a int, b int"))
    ):
        members.setdefault(component, []).append(node)
    assert sorted(members.values()) == [chain, [1000, *leaves], cycle]
    assert all(component in nodes for component, nodes in members.items())


@pytest.mark.usefixtures("many_partitions")
def test_nearest_neighbours_are_exact_in_small_groups_and_approximate_in_large_groups(
    spark,
):
    rng = np.random.default_rng(1)
    sizes = {
        "large": (300, 6000),
        "busy": (700, 5),
        "small": (20, 100),
        "alone": (3, 0),
    }
    queries = {group: rng.normal(size=(n, 12)) for group, (n, _) in sizes.items()}
    targets = {group: rng.normal(size=(n, 12)) for group, (_, n) in sizes.items()}
    targets["large"][:2000] = 0.5

    def make_points_df(vectors_by_group):
        rows = [
            (g, f"{g}-{i}", v.tolist())
            for g, vs in vectors_by_group.items()
            for i, v in enumerate(vs)
        ]
        return local_frame(spark, rows, "group string, id string, vector array<double>")

    ratios = {group: [] for group in sizes}
    neighbours_df = nearest_neighbours(
        make_points_df(queries), make_points_df(targets), ["group"], cell_size=128
    )
    for query, neighbour, distance in tuples(neighbours_df):
        (group, index), (neighbour_group, neighbour_index) = query.split(
            "-"
        ), neighbour.split("-")
        distances = np.linalg.norm(targets[group] - queries[group][int(index)], axis=1)
        assert neighbour_group == group
        assert distance == pytest.approx(distances[int(neighbour_index)])
        ratios[group].append(distance / distances.min())

    assert [len(ratios[group]) for group in sizes] == [300, 700, 20, 0]
    assert ratios["busy"] + ratios["small"] == pytest.approx([1] * 720)
    assert np.mean(np.array(ratios["large"]) <= 1.2) >= 0.9
