"""Exact quantiles, summary statistics, histograms and value counts.

Spark's ``percentile`` collects every distinct value of a group in one task. This module derives
quantiles from cumulative counts instead, which :mod:`marketloom.operators.ordered` parallelizes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions.numbers import mean, coalesce_zero, safe_divide
from marketloom.operators.ordered import OrderedScan, rank_by_count
from marketloom.operators.profiles import profile_columns


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], small_groups: bool = False
) -> DataFrame:
    """Return each distinct ``value`` per group with the range of ranks it covers.

    ``copies`` is the value's row count. ``ranks`` is the same, but 0 for null. ``running_ranks``
    is the value's highest 1-based rank, and ``total_ranks`` is the highest rank in its group. Set
    ``small_groups`` when there are many groups and only a few of them can be large.
    """
    counts_df = df.groupBy(*keys, "value").agg(F.count("*").alias("copies"))
    non_null_count = F.when(F.col("value").isNotNull(), F.col("copies")).otherwise(0)
    counts_df = counts_df.withColumn("ranks", non_null_count)
    scan = OrderedScan(keys, ["value"], sums=["ranks"])
    return (
        scan.over_small_groups(counts_df)
        if small_groups
        else scan.over_large_groups(counts_df)
    )


def value_at_rank(rank: Column) -> Column:
    """Aggregate :func:`rank_distinct_values` output to the value at the 1-based ``rank``."""
    max_rank = F.col("running_ranks")
    return F.max(
        F.when((max_rank - F.col("ranks") < rank) & (rank <= max_rank), F.col("value"))
    )


def quantile(probability: float) -> Column:
    """Aggregate :func:`rank_distinct_values` output to an exact, linearly interpolated quantile."""
    offset = probability * (F.col("total_ranks") - 1)
    lower = value_at_rank(F.floor(offset) + 1)
    upper = value_at_rank(F.ceil(offset) + 1)
    return lower + (upper - lower) * F.max(offset - F.floor(offset))


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column: count, mean, sample standard deviation, range and exact quartiles.

    ``df`` is read twice, so pass a stored or checkpointed table.
    """
    stats_df = profile_columns(
        df.select(*columns),
        value_count=F.count,
        mean_value=mean,
        std_value=F.stddev_samp,
        min_value=lambda column: F.min(column).cast("double"),
        max_value=lambda column: F.max(column).cast("double"),
    ).withColumnRenamed("column_name", "metric")
    quartiles_df = (
        rank_distinct_values(
            df.unpivot([], list(columns), "metric", "value"), ["metric"]
        )
        .groupBy("metric")
        .agg(
            *(quantile(percent / 100).alias(f"p{percent}") for percent in (25, 50, 75))
        )
    )
    quantile_cols = ["min_value", "p25", "p50", "p75", "max_value"]
    summary_df = stats_df.join(quartiles_df, "metric", "left")
    return summary_df.select(
        "metric", "value_count", "mean_value", "std_value", *quantile_cols
    )


def compute_histograms(df: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Compute equal-width histograms of integer or decimal columns, including empty bins.

    Bins include their lower edge; the last also includes its upper edge. Binning uses decimal
    arithmetic to avoid rounding errors at the edges. A constant column gets a range of width 1.
    ``df`` is read twice, so pass a stored or checkpointed table.
    """
    decimal_df = df.select(*(F.col(name).cast("decimal(26,6)") for name in bins))
    values_df = decimal_df.unpivot([], list(bins), "metric", "value").filter(
        F.col("value").isNotNull()
    )

    min_value = F.min("value")
    max_value = F.max("value")
    padding = F.when(min_value == max_value, Decimal("0.5")).otherwise(0)
    num_bins_by_metric = F.create_map(
        *(F.lit(item) for entry in bins.items() for item in entry)
    )
    ranges_df = values_df.groupBy("metric").agg(
        (min_value - padding).alias("low"),
        (max_value - min_value + 2 * padding).alias("span"),
        num_bins_by_metric[F.col("metric")].alias("bins"),
    )

    # Safe to broadcast: there is only one row per entry in ``bins``.
    counts_df = (
        values_df.join(F.broadcast(ranges_df), "metric")
        .withColumn(
            "bin_no", F.expr("int(least((value - low) * bins div span, bins - 1))")
        )
        .groupBy("metric", "bin_no")
        .agg(F.count("*").alias("row_count"))
    )

    def get_bin_edge(bin_index: Column) -> Column:
        return safe_divide(
            F.col("low") * F.col("bins") + F.col("span") * bin_index, "bins"
        )

    all_bins_df = ranges_df.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), F.col("bins") - 1))
    )
    return all_bins_df.join(counts_df, ["metric", "bin_no"], "left").select(
        "metric",
        "bin_no",
        get_bin_edge(F.col("bin_no")).alias("lower_edge"),
        get_bin_edge(F.col("bin_no") + 1).alias("upper_edge"),
        coalesce_zero("row_count").alias("row_count"),
    )


def value_counts(
    df: DataFrame, label_col: str, count_col: str, *aggregates: Column
) -> DataFrame:
    """Count rows per non-null category, with its ``share`` of the total and rank (``place``)."""
    non_null_df = df.filter(F.col(label_col).isNotNull())
    counts_df = non_null_df.groupBy(label_col).agg(
        F.count("*").alias(count_col), *aggregates
    )
    share = safe_divide(count_col, F.sum(count_col).over(Window.partitionBy()))
    return counts_df.withColumns(
        {"share": share, "place": rank_by_count(count_col, label_col)}
    )
