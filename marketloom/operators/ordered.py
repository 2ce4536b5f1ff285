"""Row numbers, running sums and lag/lead values over groups too large for one task.

A window function sorts an entire group in a single task. This module splits large groups into
slices that are contiguous in sort order. Each slice is its own window partition, and one summary
row per slice propagates counts, sums and boundary values to the other slices.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions.numbers import coalesce_zero
from marketloom.operators.joins import join_null_safe
from marketloom.session import checkpoint

GROUP_LIMIT_SETTING = "spark.marketloom.maxRowsPerGroup"
DEFAULT_GROUP_LIMIT = 100_000

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class OrderedScan:
    """Specification of the window columns to compute for each group.

    ``order`` lists ascending sort columns that uniquely identify a row in its group. Every row gets
    a 1-based ``position``. Each non-null column ``c`` in ``sums`` adds ``running_c`` and
    ``total_c``; each column in ``neighbours`` adds ``previous_c``, ``next_c`` and ``first_c``.
    """

    keys: Sequence[str]
    order: Sequence[str]
    sums: Sequence[str] = ()
    neighbours: Sequence[str] = ()

    def over_whole_groups(self, df: DataFrame) -> DataFrame:
        """Scan groups that are each known to fit in a single task."""
        return df.withColumns(self._within(self.keys))

    def over_small_groups(self, df: DataFrame) -> DataFrame:
        """Scan groups that are usually small, slicing only those that exceed the row limit."""
        max_rows = int(
            df.sparkSession.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT))
        )
        df = checkpoint(df)
        sizes_df = df.groupBy(*self.keys).agg(F.count("*").alias("_rows"))
        hot_keys_df = sizes_df.filter(F.col("_rows") > max_rows).drop("_rows")
        if hot_keys_df.isEmpty():
            return self.over_whole_groups(df)
        hot_keys_df = checkpoint(hot_keys_df)
        small_groups_df = join_null_safe(df, hot_keys_df, self.keys, "anti")
        large_groups_df = join_null_safe(df, hot_keys_df, self.keys, "semi")
        return self.over_whole_groups(small_groups_df).unionByName(
            self.over_large_groups(large_groups_df)
        )

    def over_large_groups(self, df: DataFrame) -> DataFrame:
        """Scan a few large groups, or the whole table when there are no keys.

        Range partitioning samples the data to choose its boundaries, so the slices are
        checkpointed to ensure that the rows and their summaries use the same boundaries.
        """
        partitioned_df = df.repartitionByRange(*self.keys, *self.order)
        sliced_df = checkpoint(
            partitioned_df.withColumn("_slice", F.spark_partition_id())
        )
        return self.over_slices(sliced_df, "_slice").drop("_slice")

    def over_slices(self, df: DataFrame, slice_col: str) -> DataFrame:
        """Scan rows that are already split into bounded-size slices, ordered by ``slice_col``."""
        sliced_df = df.withColumn("_part", F.struct(*self.keys, slice_col))
        local_exprs = self._within(["_part"])
        scanned_df = sliced_df.withColumns(local_exprs).join(
            self._carried(sliced_df, slice_col), "_part"
        )

        position = F.col("position")
        global_exprs = {"position": position + F.col("_rows_before")}
        for name in self.sums:
            global_exprs[f"running_{name}"] = F.col(f"running_{name}") + F.col(
                f"_before_{name}"
            )
            global_exprs[f"total_{name}"] = F.col(f"_total_{name}")
        for name in self.neighbours:
            for direction, is_boundary in (
                ("previous", position == 1),
                ("next", position == F.col("_rows")),
            ):
                adjacent_value = F.when(is_boundary, F.col(f"_{direction}")[name])
                global_exprs[f"{direction}_{name}"] = adjacent_value.otherwise(
                    F.col(f"{direction}_{name}")
                )
            global_exprs[f"first_{name}"] = F.col("_first")[name]
        return scanned_df.withColumns(global_exprs).select(*df.columns, *local_exprs)

    def _within(self, partition_cols: Sequence[str]) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        columns = {"position": F.row_number().over(window).cast("bigint")}
        for name in self.sums:
            columns[f"running_{name}"] = F.sum(name).over(
                window.rowsBetween(*_CUMULATIVE_FRAME)
            )
            columns[f"total_{name}"] = F.sum(name).over(
                window.rowsBetween(*_UNBOUNDED_FRAME)
            )
        for name in self.neighbours:
            columns[f"previous_{name}"] = F.lag(name).over(window)
            columns[f"next_{name}"] = F.lead(name).over(window)
            columns[f"first_{name}"] = F.first(name).over(
                window.rowsBetween(*_CUMULATIVE_FRAME)
            )
        return columns

    def _carried(self, sliced_df: DataFrame, slice_col: str) -> DataFrame:
        """Return one row per slice with offsets, totals and boundary values from its group."""
        slice_key = F.col("_part")
        window = Window.partitionBy(*(slice_key[key] for key in self.keys)).orderBy(
            slice_key[slice_col]
        )
        preceding_window = window.rowsBetween(*_PRECEDING_FRAME)

        aggregates = [F.count("*").alias("_rows")]
        cross_slice_exprs = {
            "_rows_before": coalesce_zero(F.sum("_rows").over(preceding_window))
        }
        for name in self.sums:
            aggregates.append(F.sum(name).alias(name))
            cross_slice_exprs[f"_before_{name}"] = coalesce_zero(
                F.sum(name).over(preceding_window)
            )
            cross_slice_exprs[f"_total_{name}"] = F.sum(name).over(
                window.rowsBetween(*_UNBOUNDED_FRAME)
            )
        if self.neighbours:
            values = F.struct(*self.neighbours)
            sort_key = F.struct(*self.order)
            aggregates.append(F.min_by(values, sort_key).alias("_head"))
            aggregates.append(F.max_by(values, sort_key).alias("_tail"))
            cross_slice_exprs["_previous"] = F.lag("_tail").over(window)
            cross_slice_exprs["_next"] = F.lead("_head").over(window)
            cross_slice_exprs["_first"] = F.first("_head").over(window)
        summary_df = sliced_df.groupBy("_part").agg(*aggregates)
        return summary_df.withColumns(cross_slice_exprs).select(
            "_part", "_rows", *cross_slice_exprs
        )


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``place``.

    Spark also applies the row number limit before the shuffle, so each task emits at most
    ``n`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def rank_by_count(count_col: str, label_col: str) -> Column:
    """Rank a summary with one row per label by descending count, breaking ties by label."""
    return F.row_number().over(
        Window.orderBy(F.desc(count_col), F.asc_nulls_last(label_col))
    )
