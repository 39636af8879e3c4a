"""Dimension lookups that never multiply the rows they enrich."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def greatest_per_key(dim: DataFrame, key: str, value: str) -> DataFrame:
    """One row per non-null key with the greatest non-null value among its rows.

    Repeated or conflicting dimension rows collapse here, before any join, with map-side
    partial aggregation, so hot keys never reach one task as raw rows."""
    return (
        dim.where(F.col(key).isNotNull() & F.col(value).isNotNull())
        .groupBy(key)
        .agg(F.max(value).alias(value))
    )


# Rows with a null join key are spread over this many surrogate keys (see spread_null_keys).
NULL_KEY_SPREAD = 1024


def spread_null_keys(df: DataFrame, key: str, name: str = "_join_key") -> DataFrame:
    """Add ``name``: the key itself, or for a null key a surrogate that matches nothing.

    A null key never matches in a join, but all null-key rows hash to one shuffle partition;
    if nulls are a large share of the rows that partition becomes one huge task. The
    surrogate ('\\x00' plus a hash bucket of the row) spreads them over ``NULL_KEY_SPREAD``
    keys, deterministically, so retried tasks see the same partitioning."""
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(NULL_KEY_SPREAD)).cast("string")
    return df.withColumn(name, F.coalesce(F.col(key), F.concat(F.lit("\x00"), bucket)))


def left_join_on_key(df: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """``df`` left-joined with ``dim`` (unique on ``key``), keeping ``df``'s row count, with
    null keys of ``df`` spread as in :func:`spread_null_keys`."""
    spread = spread_null_keys(df, key)
    right = dim.withColumnRenamed(key, "_dim_key")
    joined = spread.join(right, spread["_join_key"] == right["_dim_key"], "left")
    return joined.drop("_join_key", "_dim_key")


def lookup(df: DataFrame, dim: DataFrame, key: str, value: str, dim_key: str | None = None) -> DataFrame:
    """Left-join ``value`` from ``dim`` onto ``df`` by key: no match (or a null key) gives null
    and the row count of ``df`` is kept. The join strategy is left to the optimizer: adaptive
    execution broadcasts the collapsed dimension only when its measured size is small, and
    splits partitions of ``df`` skewed by a hot key."""
    dim_key = dim_key or key
    collapsed = greatest_per_key(dim, dim_key, value)
    if dim_key != key:
        collapsed = collapsed.withColumnRenamed(dim_key, key)
    return left_join_on_key(df, collapsed, key)
