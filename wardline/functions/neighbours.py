"""Approximate nearest neighbour search within groups, scaling linearly with the point count."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    pandas_udf,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from wardline.functions.columns import flag
from wardline.functions.frames import union_all
from wardline.functions.joins import lookup_join
from wardline.functions.quantiles import cumulative_counts
from wardline.storage.scratch import materialize

CELL_SIZE = 2048
SIGNATURE_BITS = 48


def nearest_neighbours(
    queries: DataFrame,
    targets: DataFrame,
    group_cols: Sequence[str],
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return each query's `id`, approximate nearest `neighbour` in its group and exact `distance`.

    Both inputs need the group columns, an `id` and a `vector` of z-scores. Each group is sorted by
    several random-hyperplane LSH signatures, and each ordering is split into cells of at most
    `cell_size` distinct targets. A query is matched to the closest target across its cells, so
    larger cells improve accuracy. Cells are balanced regardless of how the points cluster, and
    every query gets a match as long as its group has targets.
    """
    distinct_targets = targets.groupBy(*group_cols, "vector").agg(
        F.min("id").alias("id")
    )
    points = materialize(
        union_all(
            df.select(*group_cols, "id", "vector", lit(is_target).alias("is_target"))
            for df, is_target in ((queries, False), (distinct_targets, True))
        )
    )
    target_counts = points.where("is_target").groupBy(*group_cols).count()
    max_cells = (target_counts.agg(F.max("count")).first()[0] or 0) / cell_size
    # Each split can separate a query from its neighbours, so larger groups need more orderings.
    n_orderings = 3 + math.ceil(0.6 * math.log2(max(max_cells, 1)))
    cells = _partition_into_cells(points, group_cols, cell_size, n_orderings)
    candidates = _search_cells(cells, [*group_cols, "ordering", "cell"], cell_size)
    best = candidates.groupBy("id").agg(
        F.min(struct("distance", "neighbour")).alias("best")
    )
    return best.select("id", "best.neighbour", "best.distance")


def _lsh_signatures(vector: Column, n_orderings: int) -> Column:
    """Compute an integer LSH signature per ordering, with one bit per random hyperplane."""

    @pandas_udf("array<bigint>")
    def compute_signatures(vectors: pd.Series) -> pd.Series:
        points = np.stack(vectors.to_numpy())
        rng = np.random.default_rng(0)
        normals = rng.normal(size=(points.shape[1], n_orderings * SIGNATURE_BITS))
        is_above = points @ normals > rng.normal(size=normals.shape[1])
        bits = is_above.reshape(len(points), n_orderings, SIGNATURE_BITS)
        return pd.Series(list(bits @ (1 << np.arange(SIGNATURE_BITS))))

    return compute_signatures(vector)


def _partition_into_cells(
    points: DataFrame, group_cols: Sequence[str], cell_size: int, n_orderings: int
) -> DataFrame:
    hashed = materialize(
        points.withColumn("signatures", _lsh_signatures(col("vector"), n_orderings))
    )
    exploded = hashed.select(
        *points.columns,
        flag(col("is_target")).alias("count"),
        aggregate("vector", lit(0.0), lambda acc, x: acc + x).alias("height"),
        posexplode("signatures").alias("ordering", "signature"),
    )
    ranked = cumulative_counts(
        exploded, [*group_cols, "ordering"], ["signature", "height", "id"]
    )
    # Assign each query to the preceding target's cell, or to the first cell if there is none.
    rank = greatest(col("reached") - 1, lit(0))
    n = col("n")
    cell = floor(rank / n * ceil(n / cell_size)).cast("int")
    # If a group fits in one cell, all orderings produce the same cell, so keep only the first.
    distinct_cells = ranked.where((n > 0) & ((col("ordering") == 0) | (n > cell_size)))
    return distinct_cells.select(*points.columns, "ordering", cell.alias("cell"))


def _search_cells(points: DataFrame, cell_keys: list[str], cell_size: int) -> DataFrame:
    """Run a brute-force search per cell, sharding cells with many queries across tasks."""

    def find_nearest(pdf: pd.DataFrame) -> pd.DataFrame:
        queries = pdf[~pdf.is_target]
        targets = pdf[pdf.is_target].sort_values("id")
        if queries.empty or targets.empty:
            return pd.DataFrame()
        left = np.stack(queries.vector.to_numpy())
        right = np.stack(targets.vector.to_numpy())
        nearest = ((right**2).sum(axis=1) - 2 * left @ right.T).argmin(axis=1)
        return pd.DataFrame(
            {
                "id": queries.id.to_numpy(),
                "neighbour": targets.id.to_numpy()[nearest],
                "distance": np.linalg.norm(left - right[nearest], axis=1),
            }
        )

    skewed_cells = (
        points.where(~col("is_target"))
        .groupBy(cell_keys)
        .agg(ceil(count("*") / cell_size).alias("shards"))
        .where(col("shards") > 1)
    )
    n_shards = coalesce("shards", lit(1))
    all_shards = sequence(lit(0), n_shards - 1)
    query_shard = pmod(xxhash64("id"), n_shards)
    assigned_shards = when(col("is_target"), all_shards).otherwise(array(query_shard))
    id_type = dict(points.dtypes)["id"]
    return (
        lookup_join(points, materialize(skewed_cells), cell_keys, "left")
        .withColumn("shard", explode(assigned_shards))
        .groupBy(*cell_keys, "shard")
        .applyInPandas(
            find_nearest, f"id {id_type}, neighbour {id_type}, distance double"
        )
    )
