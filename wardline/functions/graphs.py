"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, when, xxhash64

from wardline.functions.joins import lookup_join
from wardline.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` with its `component`, identified by one of its member nodes.

    `edges` has two columns of node IDs. In each iteration, every node merges into the node with the
    lowest hash among itself and its neighbours, using a new seed. That shrinks any graph by a
    constant factor on average, so a chain of n nodes takes about log n iterations, each on fewer
    edges than the last. Every iteration is materialized, so query plans stay short and a lost
    executor costs at most one iteration.
    """
    directed_edges = edges.toDF("node", "other").where("node <> other")
    remaining_edges = materialize(
        directed_edges.union(directed_edges.select("other", "node")).distinct()
    )
    leader_history = []
    while not remaining_edges.isEmpty():
        leaders = materialize(
            _choose_leaders(remaining_edges, seed=len(leader_history))
        )
        remaining_edges = materialize(_contract_edges(remaining_edges, leaders))
        leader_history.append(leaders)

    labels = remaining_edges.select("node", col("other").alias("component"))
    for leaders in reversed(leader_history):
        leader_labels = labels.withColumnRenamed("node", "leader")
        labels = lookup_join(
            leaders, leader_labels, "leader", "left", no_larger_than=leaders
        ).select("node", coalesce("component", "leader").alias("component"))
    return labels


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    min_neighbours = edges.groupBy("node").agg(
        min_by("other", hash_node("other")).alias("other")
    )
    leader = when(hash_node("other") < hash_node("node"), col("other")).otherwise(
        col("node")
    )
    return min_neighbours.select("node", leader.alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace both endpoints of every edge with their leaders, swapping endpoints on each pass."""
    for _ in range(2):
        edges = (
            lookup_join(edges, leaders, "node")
            .select("other", "leader")
            .toDF("node", "other")
        )
    return edges.where("node <> other").distinct()
