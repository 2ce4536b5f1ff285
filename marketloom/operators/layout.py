"""Shuffle a table by its join key only once when sampling finds no hot keys.

Order and customer IDs are usually close to unique. A table partitioned by such an ID can be
deduplicated, aggregated and joined without another shuffle, but all rows for a key end up in one
task. If a key is hot, each of those steps uses its own shuffle instead, which either
pre-aggregates or can be split. Both layouts produce the same rows.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.operators.joins import join_skewed, left_join_many_to_many, union_all
from marketloom.session import SettingError

log = logging.getLogger(__name__)

LAYOUT_SETTING = "spark.marketloom.keyLayout"
LAYOUT_CHOICES = ("sampled", "even", "skewed")

SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42

# A key is hot if it would fill a shuffle partition or accounts for this fraction of its column.
HOT_KEY_FRACTION = 0.01

# Keys with fewer sampled rows are too rare to indicate skew or overload a task.
MIN_HOT_KEY_SAMPLES = 10


@dataclass(frozen=True)
class KeyLayout:
    """Partitioning and join strategy for the keys sampled by :func:`infer_key_layout`.

    Null keys never match. ``hot_tables`` names the tables with a hot key, if known.
    """

    is_even: bool
    hot_tables: frozenset[str] | None = None

    def of(self, *table_names: str) -> KeyLayout:
        """Return the layout for a step that reads only the given tables."""
        if self.hot_tables is None:
            return self
        return KeyLayout(is_even=self.hot_tables.isdisjoint(table_names))

    def gather(self, df: DataFrame, key: str) -> DataFrame:
        """Drop null keys and, unless skewed, repartition by ``key`` for downstream aggregations."""
        non_null_df = df.filter(F.col(key).isNotNull())
        return non_null_df.repartition(key) if self.is_even else non_null_df

    def distinct(self, df: DataFrame, key: str) -> DataFrame:
        """Apply :meth:`gather` and drop duplicate rows."""
        return self.gather(df, key).distinct()

    def join(
        self, left: DataFrame, right: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Inner-join two tables, or left-join :meth:`gather` output to at most one row per key."""
        return (
            left.join(right, key, how)
            if self.is_even
            else join_skewed(left, right, key, how)
        )

    def restrict(self, df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
        """Semi-join to ``keys_df`` on ``key``. Duplicate rows may or may not be preserved."""
        return self._filter(df.filter(F.col(key).isNotNull()), keys_df, key, "semi")

    def exclude(self, df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
        """Anti-join to ``keys_df`` on ``key``. Duplicate rows may or may not be preserved."""
        return self._filter(df, keys_df, key, "anti")

    def attach(self, df: DataFrame, key: str, *lookup_dfs: DataFrame) -> DataFrame:
        """Left-join tables that have at most one row per key."""
        if self.is_even:
            return _left_join_salting_nulls(df, key, *lookup_dfs)
        for lookup_df in lookup_dfs:
            df = join_skewed(df, lookup_df, key, "left")
        return df

    def left_join(
        self, left: DataFrame, right: DataFrame, key: str, keys: DataFrame
    ) -> DataFrame:
        """Left-join with any number of matches; see :func:`left_join_many_to_many` for ``keys``."""
        if self.is_even:
            return _left_join_salting_nulls(left, key, right)
        return left_join_many_to_many(left, right, key, keys)

    def look_up(
        self, left: DataFrame, right: DataFrame, key: str, keys: DataFrame
    ) -> DataFrame:
        """Like :meth:`left_join`, for a key that was sampled only in ``right``."""
        if self.is_even:
            return join_skewed(left, right, key, "left")
        return left_join_many_to_many(left, right, key, keys)

    def left_join_distinct(
        self, left: DataFrame, right: DataFrame, key: str
    ) -> DataFrame:
        """Deduplicate and left-join two tables. ``left`` is read twice."""
        if not self.is_even:
            return left_join_many_to_many(
                left.distinct(), self.distinct(right, key), key, left
            )
        joined_df = self.distinct(left, key).join(
            self.distinct(right, key), key, "left"
        )
        null_key_df = left.filter(F.col(key).isNull()).distinct()
        return joined_df.unionByName(null_key_df, allowMissingColumns=True)

    def _filter(
        self, df: DataFrame, keys_df: DataFrame, key: str, how: str
    ) -> DataFrame:
        distinct_keys_df = keys_df.select(key).distinct()
        if not self.is_even:
            # Deduplicate first: identical rows compress so well that Spark would miss the skew.
            return join_skewed(df.distinct(), distinct_keys_df, key, how)
        if how == "anti":
            # Sampling ignores null keys, so the join must remain splittable.
            return join_skewed(df, distinct_keys_df, key, how)
        return df.join(distinct_keys_df, key, how).select(*df.columns)


# Safe for any key distribution. Use it when sampling would cost more than it could save.
SKEWED_LAYOUT = KeyLayout(is_even=False)


def infer_key_layout(
    key_dfs: Iterable[DataFrame], table_names: Sequence[str] = ()
) -> KeyLayout:
    """Choose a layout by sampling single-column DataFrames of keys. Triggers a Spark job.

    Skew is relative to each column's own row count. ``table_names`` optionally names their tables.
    Set ``spark.marketloom.keyLayout`` to ``even`` or ``skewed`` to skip sampling.
    """
    values_df = union_all(
        key_df.toDF("value").withColumn("column_no", F.lit(index))
        for index, key_df in enumerate(key_dfs)
    )
    conf = values_df.sparkSession.conf
    mode = conf.get(LAYOUT_SETTING, "sampled")
    if mode not in LAYOUT_CHOICES:
        raise SettingError(
            f"{LAYOUT_SETTING} must be one of {', '.join(LAYOUT_CHOICES)}"
        )
    if mode != "sampled":
        return KeyLayout(mode == "even")

    counts_df = (
        values_df.sample(SAMPLE_FRACTION, SAMPLE_SEED)
        .dropna()
        .groupBy("column_no", "value")
        .count()
    )
    hot_fraction = min(
        HOT_KEY_FRACTION, 1 / int(conf.get("spark.sql.shuffle.partitions"))
    )
    stats = counts_df.groupBy("column_no").agg(F.max("count"), F.sum("count")).collect()
    hot_indices = [
        index
        for index, max_count, total in stats
        if max_count >= max(MIN_HOT_KEY_SAMPLES, hot_fraction * total)
    ]
    if hot_indices:
        log.info(
            "%d of the sampled columns have a hot key; spreading their steps out",
            len(hot_indices),
        )
    return KeyLayout(
        not hot_indices,
        frozenset(table_names[index] for index in hot_indices) if table_names else None,
    )


def expand_distinct_values(
    df: DataFrame, key: str, columns: Iterable[str]
) -> DataFrame:
    """Return one row per key and distinct value of each column, with the other columns null.

    Plain aggregates over the result equal distinct aggregates over ``df``. Several distinct
    aggregates in one ``agg`` would discard the existing partitioning and add two shuffles.
    """
    columns = list(columns)
    single_value_structs = (
        F.struct(
            *(
                name if name == target_col else F.lit(None).alias(name)
                for name in columns
            )
        )
        for target_col in columns
    )
    return df.select(key, F.inline(F.array(*single_value_structs))).distinct()


def _left_join_salting_nulls(
    left: DataFrame, key: str, *right_dfs: DataFrame
) -> DataFrame:
    """Left-join, salting null keys with a row hash to avoid skew. Salted rows never match."""
    df = left.withColumn(
        "_route", F.coalesce(key, F.xxhash64(*left.columns).cast("string"))
    )
    condition = (F.col("_route") == F.col("_match")) & F.col(key).isNotNull()
    for right in right_dfs:
        df = df.join(right.withColumnRenamed(key, "_match"), condition, "left").drop(
            "_match"
        )
    return df.drop("_route")
