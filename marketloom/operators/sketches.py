"""Bounded-memory sketches for approximate distinct counts and heavy hitters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# 2**14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
REGISTER_BITS = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch, mergeable with ``hll_union_agg``.

    Values are hashed first to support every column type and to count empty strings, which the
    sketch would otherwise skip.
    """
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), REGISTER_BITS)


def distinct_estimate(sketch: Column) -> Column:
    """Estimate the number of distinct values in a sketch.

    The estimate of an unmerged sketch depends on insertion order. Merging the sketch with itself
    makes the estimate depend only on the set of values.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def find_heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return values found in at least ``min_share`` of the non-null rows, with their ``row_count``.

    The first pass uses a fixed number of counters to find candidates, with no false negatives. The
    second pass counts only those candidates, which avoids shuffling all distinct values.
    """
    values = df.select(F.col(column).alias("value")).filter(F.col("value").isNotNull())
    frequent_items = values.freqItems(["value"], min_share / 2)
    candidates = frequent_items.select(F.explode("value_freqItems").alias("candidate"))

    # At most 2 / min_share candidates are broadcast; all other rows fall into the null group.
    counts = (
        values.join(
            F.broadcast(candidates), F.col("value") == F.col("candidate"), "left"
        )
        .groupBy("candidate")
        .agg(F.count("*").alias("row_count"))
        .withColumn("total", F.sum("row_count").over(Window.partitionBy()))
    )
    is_frequent = F.col("candidate").isNotNull() & (
        F.col("row_count") / F.col("total") >= min_share
    )
    return counts.filter(is_frequent).select(
        F.col("candidate").alias("value"), "row_count"
    )
