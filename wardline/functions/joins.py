"""Joins of a very large, skewed table with a lookup table of any size.

A lookup is broadcast only after its size has been checked. Above the broadcast limit, each function
falls back to a strategy that stays balanced when one key holds a large share of all rows. The join
strategy never changes the result: keys of different types match if they cast losslessly both ways.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from wardline.functions.sizing import (
    broadcast_limit,
    estimated_bytes,
    fits_broadcast,
    shuffle_partitions,
)
from wardline.storage.scratch import materialize, materialize_if_size_unknown

# Keys with at least this fraction of the rows are salted. There can be at most 1,000 of them.
HOT_KEY_SHARE = 0.001
# A key set larger than this multiple of the broadcast limit would saturate the Bloom filter.
BLOOM_MAX_SIZE_RATIO = 8
# This many keys per word gives a false positive rate of about 4%.
BLOOM_KEYS_PER_WORD = 8


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    no_larger_than: DataFrame | None = None,
    hot: Callable[[], list[int]] | None = None,
) -> DataFrame:
    """Join rows to a lookup, using a broadcast join if it is small and a salted join otherwise.

    `how` is inner, left, left_semi or left_anti. If Spark cannot estimate the size of a derived
    lookup, pass a table that bounds it as `no_larger_than`. `hot` returns a precomputed
    `find_hot_keys` result. Hot keys cannot be detected in a stream, so callers should pre-aggregate
    it to a few rows per key.
    """
    keys = [on] if isinstance(on, str) else list(on)
    can_broadcast = fits_broadcast(lookup if no_larger_than is None else no_larger_than)
    if not can_broadcast:
        lookup = materialize_if_size_unknown(lookup)
        can_broadcast = fits_broadcast(lookup)
    lookup = _align_key_types(rows, lookup, keys)
    if can_broadcast:
        return rows.join(broadcast(lookup), keys, how)
    if rows.isStreaming:
        return rows.join(lookup, keys, how)
    if how in ("inner", "left_semi"):
        rows = bloom_prefilter(rows, lookup, keys)
    return salted_join(rows, lookup, keys, how, hot() if hot else None)


def _align_key_types(rows: DataFrame, lookup: DataFrame, keys: list[str]) -> DataFrame:
    """Cast the lookup's join keys to the types in `rows`, dropping keys whose cast is lossy."""
    for key in keys:
        target_type = rows.schema[key].dataType
        source_type = lookup.schema[key].dataType
        if target_type.simpleString() != source_type.simpleString():
            cast_key = col(key).try_cast(target_type)
            castable_rows = lookup.where(cast_key.try_cast(source_type) == col(key))
            lookup = castable_rows.withColumn(key, cast_key)
    return lookup


def bloom_prefilter(rows: DataFrame, lookup: DataFrame, keys: list[str]) -> DataFrame:
    """Drop most unmatched rows with a Bloom filter, without a shuffle. All matching rows are kept.

    A cohort may be too large to broadcast and still be a small part of the warehouse.
    """
    max_key_bytes = BLOOM_MAX_SIZE_RATIO * broadcast_limit(rows.sparkSession)
    if (
        not bloom_filter_capacity(rows, lookup, keys)
        or estimated_bytes(lookup[keys]) > max_key_bytes
    ):
        return rows
    return rows.join(*build_bloom_filter(lookup, keys), "left_semi")


def bloom_filter_capacity(rows: DataFrame, lookup: DataFrame, keys: list[str]) -> int:
    """Return how many keys `build_bloom_filter` handles well, or 0 if the sides hash differently."""
    key_types_match = rows[keys].dtypes == lookup[keys].dtypes
    return _max_bloom_words(rows) * BLOOM_KEYS_PER_WORD if key_types_match else 0


def _max_bloom_words(rows: DataFrame) -> int:
    return max(broadcast_limit(rows.sparkSession) // 16, 0)


def build_bloom_filter(lookup: DataFrame, keys: list[str]) -> tuple[DataFrame, Column]:
    """Build a Bloom filter of the lookup's keys, as a broadcast table and a join condition.

    Every row whose key is in the lookup matches exactly once, with few false positives. Each key
    sets three bits in one 64-bit word. The number of words is fixed by the broadcast limit, so the
    filter can be broadcast for any number of keys. Callers should check `bloom_filter_capacity`
    first.
    """
    key_hash = xxhash64(*keys)
    n_words = _max_bloom_words(lookup)

    def build_bit_mask(shift: int) -> Column:
        bit_index = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("bigint"), bit_index)

    word_index = pmod(key_hash, n_words)
    mask = (
        build_bit_mask(46).bitwiseOR(build_bit_mask(52)).bitwiseOR(build_bit_mask(58))
    )
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    join_condition = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return broadcast(bloom_filter), join_condition


def find_hot_keys(rows: DataFrame, keys: list[str]) -> list[int]:
    """Return the hashes of all keys that reach `HOT_KEY_SHARE`, possibly with false positives."""
    hashes = rows.select(xxhash64(*keys).alias("hash"))
    return hashes.freqItems(["hash"], HOT_KEY_SHARE).first()[0]


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "inner",
    hot: list[int] | None = None,
) -> DataFrame:
    """Perform a shuffle join, salting hot keys to spread their rows over all partitions.

    One pass over the key columns finds the hot keys, and only their lookup rows are replicated. The
    salt comes from the input partition ID, so it separates even identical rows and is
    deterministic across task retries.
    """
    lookup = _align_key_types(rows, lookup, keys)
    is_hot = xxhash64(*keys).isin(find_hot_keys(rows, keys) if hot is None else hot)
    n_salts = when(is_hot, shuffle_partitions(rows.sparkSession)).otherwise(1)
    salted_rows = rows.withColumn("_salt", spark_partition_id() % n_salts)
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_rows.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def aggregate_with_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    by: Sequence[str],
    measures: Sequence[Column] = (),
    where: Column | None = None,
    how: str = "inner",
) -> DataFrame:
    """Aggregate rows per `key` and `by`, adding the columns of a lookup that has one row per key.

    `where` may use the grouping and lookup columns. A small lookup is joined before aggregating, so
    unmatched rows are never shuffled. A large one is joined afterwards, when even the hottest key
    has only one row per value of `by`. That may still be skewed, so the aggregate is materialized
    and its hot keys are detected and salted without a second scan of the input.
    """
    predicate = lit(True) if where is None else where
    lookup_cols = [name for name in lookup.columns if name != key]

    def aggregate(df: DataFrame, group_cols: list[str]) -> DataFrame:
        return (
            df.groupBy(group_cols).agg(*measures)
            if measures
            else df[group_cols].distinct()
        )

    lookup = lookup if fits_broadcast(lookup) else materialize_if_size_unknown(lookup)
    can_broadcast, lookup = fits_broadcast(lookup), _align_key_types(
        rows, lookup, [key]
    )
    if can_broadcast:
        joined = rows.join(broadcast(lookup), key, how).where(predicate)
        return aggregate(joined, [key, *by, *lookup_cols])
    if how == "inner":
        rows = bloom_prefilter(rows, lookup, [key])
    return salted_join(
        materialize(aggregate(rows, [key, *by])), lookup, [key], how
    ).where(predicate)
