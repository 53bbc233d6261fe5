"""Cumulative counts and exact quantiles for groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, spark_partition_id, when

from wardline.functions.columns import any_of
from wardline.storage.scratch import materialize


def cumulative_counts(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    near: Sequence[Column] = (),
) -> DataFrame:
    """Add each group's running sum of `count` as `reached` and its total as `n`.

    A plain window would sort a whole group in one task. Instead, rows are range-partitioned into
    balanced blocks, each offset by the total of the preceding blocks. If `near` lists ranks
    (expressions over `n`), only the blocks containing those ranks are sorted and returned.
    """
    blocks = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_block", spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*keys)
    offset, size = col("_before"), col("_size")
    totals = (
        blocks.groupBy(*keys, "_block")
        .agg(F.sum("count").alias("_size"))
        .withColumn("_before", F.sum(size).over(group_window.orderBy("_block")) - size)
        .withColumn("n", F.sum(size).over(group_window))
    )
    if near:
        totals = totals.where(
            any_of(rank.between(offset + 1, offset + size) for rank in near)
        )
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    return (
        blocks.join(totals, [*keys, "_block"])
        .withColumn("reached", offset + F.sum("count").over(block_window))
        .drop("_block", "_before", "_size")
    )


def exact_quantiles(
    histogram: DataFrame, keys: Sequence[str], quantiles: Mapping[str, Fraction]
) -> DataFrame:
    """Return each group's size `n` and, for each quantile q, the value at rank ceil(q * n).

    `histogram` needs the key columns, a `value` and its `count`. A value may occur in several rows.
    """
    ranks = {
        name: _quantile_rank(col("n"), quantile) for name, quantile in quantiles.items()
    }
    agg_exprs = [
        F.min(when(col("reached") >= rank, col("value"))).alias(name)
        for name, rank in ranks.items()
    ]
    cumulative_df = cumulative_counts(
        histogram, keys, ["value"], near=list(ranks.values())
    )
    return cumulative_df.groupBy(*keys, "n").agg(*agg_exprs)


def _quantile_rank(count: Column, quantile: Fraction) -> Column:
    scaled = count * quantile.numerator + (quantile.denominator - 1)
    return call_function("div", scaled, lit(quantile.denominator))
