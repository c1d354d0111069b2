"""Null-safe and skew-aware joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    equal_null,
    lit,
    spark_partition_id,
    when,
)

from cabtally.functions.names import columns_except
from cabtally.functions.numbers import fingerprint
from cabtally.operators.ordering import top_k
from cabtally.sources.scratch import materialize

# Maximum number of keys to broadcast: tens of megabytes as a hash table.
MAX_BROADCAST_KEYS = 250_000

# A hash is a quarter the size of a key, and is enough to filter out most rows before a shuffle.
HASHES_PER_KEY = 4

# Any key outside the 10,000 most frequent accounts for less than 0.01% of the rows.
HEAVY_KEYS = 10_000


def join_on(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, keeping one copy of the key columns.

    Unless it can broadcast one side, Spark reshuffles both for a null-safe join, which lets
    adaptive query execution split skewed partitions.
    """
    aliases = {name: f"_right_{name}" for name in key}
    conditions = [equal_null(name, alias) for name, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def broadcast_if_small(keys_df: DataFrame, key_count: int) -> DataFrame:
    """Add a broadcast hint if ``key_count``, which may be an upper bound, is small enough."""
    return broadcast(keys_df) if key_count <= MAX_BROADCAST_KEYS else keys_df


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Left join a materialized lookup table with unique keys and numeric values.

    A small table is broadcast. Otherwise only the hot keys of ``df`` are broadcast, and their rows
    are salted to avoid skew in the shuffle join. Unmatched rows get nulls.
    """
    if lookup_df.count() <= broadcast_keys:
        return join_on(df, broadcast(lookup_df), key, "left")

    aliases = {name: f"_heavy_{name}" for name in columns_except(lookup_df, key)}
    hot_keys = top_k(df.groupBy(*key).count(), [desc("count"), *key], HEAVY_KEYS)
    hot_lookup = join_on(
        hot_keys.select(*key, lit(True).alias("_heavy")), lookup_df, key, "left"
    )
    flagged = join_on(
        df, broadcast(hot_lookup.withColumnsRenamed(aliases)), key, "left"
    )
    hashed_lookup = lookup_df.withColumn("_lane", fingerprint(*key))
    joined = join_on(
        flagged.withColumn("_lane", _skew_partition_key(key)),
        hashed_lookup,
        ["_lane", *key],
        "left",
    )
    merged = joined.withColumns(
        {name: coalesce(name, alias) for name, alias in aliases.items()}
    )
    return merged.drop("_lane", "_heavy", *aliases.values())


def filter_by_keys(
    df: DataFrame,
    key_counts: DataFrame,
    key: Sequence[str],
    broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Keep the rows of ``df`` whose key is in ``key_counts``, which has each key's row ``count``.

    A small key set is broadcast. Otherwise only the hot keys are broadcast, and their rows are
    salted to avoid skew in the shuffle join; every other key has a tiny fraction of the rows.
    """
    keys_df = materialize(key_counts, "keys")
    num_keys = keys_df.count()
    if num_keys <= broadcast_keys:
        return join_on(df, broadcast(keys_df), key, "left_semi")
    if num_keys <= HASHES_PER_KEY * broadcast_keys:
        hashes = broadcast(keys_df.select(fingerprint(*key).alias("_hash")))
        df = df.join(hashes, fingerprint(*key) == col("_hash"), "left_semi")

    hot_keys = top_k(keys_df, [desc("count"), *key], min(broadcast_keys, HEAVY_KEYS))
    hot_lookup = broadcast(hot_keys.select(*key, lit(True).alias("_heavy")))
    hashed_lookup = keys_df.select(
        fingerprint(*key).alias("_lane"), *key, lit(True).alias("_listed")
    )
    salted = join_on(df, hot_lookup, key, "left").withColumn(
        "_lane", _skew_partition_key(key)
    )
    matched = join_on(salted, hashed_lookup, ["_lane", *key], "left").filter(
        "_heavy OR _listed"
    )
    return matched.drop("_lane", "_heavy", "_listed")


def _skew_partition_key(key: Sequence[str]) -> Column:
    return when(col("_heavy"), spark_partition_id()).otherwise(fingerprint(*key))
