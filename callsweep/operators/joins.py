"""Skew-tolerant joins, for when one tenant, mailbox or file accounts for many of the rows.

Two session settings tune them:

``spark.callsweep.broadcastLimitBytes``
    the maximum stored size at which a lookup table, such as the tenant table, is broadcast;
``spark.callsweep.hotKeyRows``
    the row count above which a key is salted across several tasks.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from callsweep.operators.frames import create_local_df, get_shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.callsweep.broadcastLimitBytes"
HOT_KEY_SETTING = "spark.callsweep.hotKeyRows"
_DEFAULTS = {BROADCAST_LIMIT_SETTING: 16 * 1024 * 1024, HOT_KEY_SETTING: 10_000}

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1_000
_STREAM_SALTS = 16


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df``: its file size, or a very large value if unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def join_tenants(
    df: DataFrame,
    tenants_df: DataFrame,
    how: str = "inner",
    *,
    on: str = "domain_uuid",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a tenant table using ``join_lookup``."""
    return join_lookup(df, tenants_df, [on], how, sized_by=sized_by)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, broadcasting a small lookup and otherwise using ``join_skewed``.

    Spark cannot estimate the size of a table derived from joins and aggregations, and would shuffle
    ``df`` before finding that the lookup is small. In that case, pass a stored table that bounds
    its size as ``sized_by``.
    """
    size_bytes = estimate_size_bytes(lookup_df if sized_by is None else sized_by)
    if size_bytes <= _get_int_conf(df, BROADCAST_LIMIT_SETTING):
        return df.join(broadcast(lookup_df), list(on), how)
    return join_skewed(df, lookup_df, on, how)


def join_skewed(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join where ``df`` may have hot keys.

    ``lookup_df`` may be any size but should have few rows per key. Unless Spark will auto-broadcast
    it, the join keys of ``df`` are counted first and the hot ones are salted.
    """
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    if estimate_size_bytes(lookup_df) <= threshold:
        return df.join(lookup_df, list(on), how)
    df, lookup_df, salt_cols = salt_hot_keys(df, lookup_df, on)
    return df.join(lookup_df, [*on, *salt_cols], how).drop(*salt_cols)


def salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Detect hot keys in ``df`` by row count and salt them with ``salt_keys``.

    A stream's keys cannot be counted in advance, so they all get a small, fixed number of salts.
    """
    if df.isStreaming:
        return _salt_by_partition(df, lookup_df, lit(_STREAM_SALTS))
    key_hash = xxhash64(*on)
    threshold = _get_int_conf(df, HOT_KEY_SETTING)
    hot_keys_df = df.groupBy(key_hash).count().filter(col("count") > threshold)
    salts_by_key = {
        hash_value: min(math.ceil(count / threshold), get_shuffle_partitions(df))
        for hash_value, count in hot_keys_df.orderBy(desc("count")).take(_MAX_HOT_KEYS)
    }
    return salt_keys(df, lookup_df, key_hash, salts_by_key)


def salt_keys(
    df: DataFrame, lookup_df: DataFrame, key: Column, salts_by_key: Mapping[int, int]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt ``df`` with the given number of salts per key, and replicate the matching lookup rows.

    Returns both DataFrames and the salt columns to add to their shuffle keys (none if
    ``salts_by_key`` is empty).
    """
    if not salts_by_key:
        return df, lookup_df, []
    salts_df = broadcast(
        create_local_df(
            df.sparkSession, salts_by_key.items(), "_key bigint, _salts int"
        )
    )
    df, lookup_df = (
        side_df.join(salts_df, key == col("_key"), "left")
        for side_df in (df, lookup_df)
    )
    df, lookup_df, salt_cols = _salt_by_partition(
        df, lookup_df, coalesce("_salts", lit(1))
    )
    return df.drop(*salts_df.columns), lookup_df.drop(*salts_df.columns), salt_cols


def _salt_by_partition(
    df: DataFrame, lookup_df: DataFrame, num_salts: Column
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt by input partition id, which spreads even exact duplicates and is stable on task retry."""
    return (
        df.withColumn("_salt", spark_partition_id() % num_salts),
        lookup_df.withColumn("_salt", explode(sequence(lit(0), num_salts - 1))),
        ["_salt"],
    )


def _get_int_conf(df: DataFrame, key: str) -> int:
    return int(df.sparkSession.conf.get(key, str(_DEFAULTS[key])))
