"""Skew-tolerant lookup joins, for data where one key may account for a third of all rows.

A lookup table within the session's broadcast threshold is broadcast, which avoids a shuffle.
Larger ones use a salted shuffle join: each hot key is split into *salt buckets* in proportion to
its share of the rows, and its lookup rows are replicated to every bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.functions.numbers import scalar_aggregate
from lexitally.sources.sizes import (
    estimate_size_bytes,
    fits_broadcast,
    get_shuffle_partitions,
)
from lexitally.sources.workspace import materialize, pinned

# Caps each salt bucket of a hot key at 1/N of an average shuffle partition.
_SALT_BUCKETS_PER_PARTITION = 4
# Up to this many stored lookup bytes per partition, use a shuffle hash join to avoid sorting.
_MAX_HASHED_BYTES = 8 * 2**20
_N_RANGES = 16
# Bloom filter size in 64-bit words. Ten million keys give a false positive rate of about 1 in 12.
_BLOOM_WORDS = 2**20


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: str,
    how: str = "inner",
    *,
    rows_per_key: str | None = None,
    match_nulls: bool = False,
) -> DataFrame:
    """Join a skewed ``df`` to a ``lookup`` with few rows per key (inner, left, semi or anti).

    A lookup that might be too large to broadcast is materialized and measured first. Detecting hot
    keys takes an extra pass over ``df``, unless ``rows_per_key`` names a column of ``lookup`` that
    holds each key's row count. With ``match_nulls``, the join uses null-safe equality.
    """
    lookup = lookup.withColumnRenamed(on, "_key")
    if not fits_broadcast(lookup):
        lookup = materialize(lookup)
    key_match = (
        F.col(on).eqNullSafe(F.col("_key"))
        if match_nulls
        else F.col(on) == F.col("_key")
    )
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), key_match, how).drop("_key")

    hot_keys = (
        _find_hot_keys(lookup, "_key", F.col(rows_per_key))
        if rows_per_key
        else _find_hot_keys(df, on)
    )
    replicated = _replicate_for_salts(lookup, "_key", hot_keys).withColumnRenamed(
        "_piece", "_copy"
    )
    if estimate_size_bytes(lookup) <= _MAX_HASHED_BYTES * get_shuffle_partitions(
        df.sparkSession
    ):
        replicated = replicated.hint("shuffle_hash")
    salted_match = key_match & (F.col("_piece") == F.col("_copy"))
    return (
        _split(df, on, hot_keys)
        .join(replicated, salted_match, how)
        .drop("_key", "_piece", "_copy")
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, on: str) -> DataFrame:
    """Keep rows whose integer key is in the materialized ``keys_df``, plus some false positives.

    ``df`` is never shuffled, regardless of the number of keys. Key ranges are pushed down to the
    scan to skip files and row groups, and a fixed-size Bloom filter drops most other non-matches.
    """
    partitioned_keys = keys_df.select(on).repartitionByRange(_N_RANGES, on)
    ranges = (
        partitioned_keys.groupBy(F.spark_partition_id())
        .agg(F.min(on), F.max(on))
        .collect()
    )
    in_range = reduce(
        or_, (F.col(on).between(low, high) for _, low, high in ranges), F.lit(False)
    )

    slot = F.pmod(F.xxhash64(on), F.lit(_BLOOM_WORDS))
    offsets = (
        F.shiftright(F.xxhash64(on), shift).bitwiseAND(63).cast("int")
        for shift in (40, 48)
    )
    bit_a, bit_b = (
        F.call_function("shiftleft", F.lit(1).cast("long"), offset)
        for offset in offsets
    )
    mask = bit_a.bitwiseOR(bit_b)
    bloom = keys_df.groupBy(slot.alias("_slot")).agg(F.bit_or(mask).alias("_bits"))
    might_contain = (slot == F.col("_slot")) & (F.col("_bits").bitwiseAND(mask) == mask)
    return df.filter(in_range).join(F.broadcast(bloom), might_contain, "semi")


@contextmanager
def edge_lookup(
    edges: DataFrame, nodes: DataFrame, on: str, group_col: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins one value per node to the ``on`` endpoint of ``edges``.

    Intended for iterative algorithms: the edges, which must be distinct and materialized, are
    partitioned once, and only the values move in each iteration. ``nodes`` is a materialized table
    of the same size as the values. Results should be aggregated by ``group_col``, the other endpoint.
    """
    if fits_broadcast(nodes):
        # Partitioning by group_col also avoids a shuffle in the aggregation. Skew is bounded
        # because no node has more edges than there are nodes.
        with pinned(edges, [group_col]) as cached:
            yield lambda values: cached.join(F.broadcast(values), on)
    else:
        hot_keys = _find_hot_keys(edges, on)
        join_keys = [on, "_piece"]
        with pinned(_split(edges, on, hot_keys), join_keys) as cached:
            yield lambda values: cached.join(
                _replicate_for_salts(values, on, hot_keys).hint("merge"), join_keys
            )


def _find_hot_keys(df: DataFrame, key: str, weight: Column | None = None) -> DataFrame:
    """Return (_hash, _pieces): the keys too large for one salt bucket, and their bucket counts.

    Each hot key exceeds one bucket, so there are fewer hot keys than buckets for any input. Keys
    are hashed to bound their width too; a collision only salts a key that did not need it.
    """
    load = F.count("*") if weight is None else F.sum(weight)
    key_loads = df.groupBy(F.xxhash64(key).alias("_hash")).agg(load.alias("load"))
    share = F.col("load") / scalar_aggregate(key_loads, F.sum("load"))
    n_salts = F.ceil(
        share * get_shuffle_partitions(df.sparkSession) * _SALT_BUCKETS_PER_PARTITION
    )
    return materialize(
        key_loads.filter(n_salts > 1).select(
            "_hash", n_salts.cast("int").alias("_pieces")
        )
    )


def _split(df: DataFrame, key: str, hot_keys: DataFrame) -> DataFrame:
    # The salt must be deterministic across task retries, which rules out random numbers and
    # floating-point columns. The partition id spreads duplicate rows across buckets.
    salt_cols = [
        name for name, dtype in df.dtypes if dtype in ("int", "bigint", "string")
    ]
    salt = F.hash(*salt_cols, F.spark_partition_id())
    return _add_salt(df, key, hot_keys, lambda n_salts: F.pmod(salt, n_salts))


def _replicate_for_salts(lookup: DataFrame, key: str, hot_keys: DataFrame) -> DataFrame:
    return _add_salt(
        lookup,
        key,
        hot_keys,
        lambda n_salts: F.explode(F.sequence(F.lit(0), n_salts - 1)),
    )


def _add_salt(
    df: DataFrame, key: str, hot_keys: DataFrame, salt_fn: Callable[[Column], Column]
) -> DataFrame:
    joined = df.join(F.broadcast(hot_keys), F.xxhash64(key) == F.col("_hash"), "left")
    return joined.select(
        *df.columns, salt_fn(F.coalesce("_pieces", F.lit(1))).alias("_piece")
    )
