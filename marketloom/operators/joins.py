"""Equi-joins structured so that adaptive query execution (AQE) can split hot keys across tasks.

Spark only splits a skewed join partition when both inputs come directly from a shuffle, and
never on the null-supplying side of an outer join. A plain join to a ``groupBy`` on the same key
violates the first condition, and a one-to-many left join violates the second. These joins use no
hints: Spark broadcasts a side if it is small enough and shuffles it otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.session import checkpoint

BROADCAST_BYTES = 32 * 2**20


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize an aggregate and broadcast it if its estimated size is below ``BROADCAST_BYTES``.

    Otherwise, Spark would only learn its size after shuffling the large side of the join.
    """
    df = checkpoint(df)
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size_bytes < BROADCAST_BYTES else df


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns of ``left``."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def join_skewed(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Perform a skew-tolerant inner, left, semi or anti join. Null keys never match.

    The key may be skewed in ``left`` and, for inner joins, in ``right`` too. Spark partitions a
    null-safe join by derived key expressions, so an aggregated input is reshuffled rather than
    having its partitioning reused, and AQE can still split skewed partitions.
    """
    return join_null_safe(left, right.filter(F.col(key).isNotNull()), [key], how)


def left_join_many_to_many(
    left: DataFrame, right: DataFrame, key: str, keys: DataFrame
) -> DataFrame:
    """Left-join on a key that may be skewed on either side.

    ``right`` is padded with one row of nulls per missing key, so an inner join returns the same
    rows as the left join and can be split on both sides. ``keys`` must contain every key in
    ``left`` and should be cheap to read.
    """
    non_null_right_df = right.filter(F.col(key).isNotNull())
    missing_keys_df = (
        keys.select(key, F.lit(False).alias("found"))
        .union(non_null_right_df.select(key, F.lit(True)))
        .groupBy(key)
        .agg(F.max("found").alias("found"))
        .filter(~F.col("found"))
        .select(key)
    )
    return join_null_safe(
        left,
        non_null_right_df.unionByName(missing_keys_df, allowMissingColumns=True),
        [key],
    )


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same column names, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), parts)
