"""Profile raw tables: shapes, null counts, frequent values and cardinalities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions.numbers import money_sum
from marketloom.models.staging import Staging
from marketloom.operators.distributions import value_counts
from marketloom.operators.joins import union_all
from marketloom.operators.profiles import prepend_labels, profile_nulls, profile_columns
from marketloom.operators.sketches import (
    distinct_estimate,
    distinct_sketch,
    find_heavy_hitters,
)
from marketloom.sources.schemas import SOURCE_SCHEMAS, raw_table_name

CORE_SOURCES = ("orders", "customers", "order_items", "order_payments")
HEAVY_HITTER_FRACTION = 0.005


def table_profiles(staged: Staging, sources: Sequence[str] = CORE_SOURCES) -> DataFrame:
    """Return the type, null count and table shape for each column of the unmodified raw tables."""
    return union_all(
        prepend_labels(
            profile_nulls(staged.raw(source)), table_name=raw_table_name(source)
        )
        for source in sources
    )


def status_distribution(staged: Staging) -> DataFrame:
    """Count order rows per status, most frequent first."""
    return value_counts(staged.orders, "order_status", "order_rows")


def payment_type_share(staged: Staging) -> DataFrame:
    """Return the count, share and total value of each payment type, most frequent first."""
    total = money_sum("payment_value").alias("total_value")
    counts = value_counts(staged.order_payments, "payment_type", "payments", total)
    return counts.select("payment_type", "payments", "share", "total_value", "place")


def estimate_column_cardinalities(staged: Staging) -> DataFrame:
    """Estimate the distinct count of every raw column in a single pass per table."""
    sketches = union_all(
        prepend_labels(
            profile_columns(
                staged.raw(source), value_count=F.count, sketch=distinct_sketch
            ),
            table_name=raw_table_name(source),
        )
        for source in SOURCE_SCHEMAS
    )
    estimate = distinct_estimate(F.col("sketch")).alias("distinct_estimate")
    return sketches.select("table_name", "column_name", "value_count", estimate)


def find_hot_keys(
    staged: Staging, min_share: float = HEAVY_HITTER_FRACTION
) -> DataFrame:
    """Find sellers and products that account for at least ``min_share`` of the raw item rows."""
    items = staged.raw("order_items")
    return union_all(
        prepend_labels(find_heavy_hitters(items, column, min_share), column_name=column)
        for column in ("seller_id", "product_id")
    ).toDF("column_name", "id_value", "estimated_rows")
