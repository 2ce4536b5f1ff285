"""Resolve the latest update per order by ``changed_at``, breaking ties by highest ``update_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.models.staging import get_staged_columns
from marketloom.operators.layout import KeyLayout

VERSION_COLUMNS = ("changed_at", "update_id")


def stage_updates(updates: DataFrame) -> DataFrame:
    """Drop updates with a null ``order_id`` and apply the staging column names."""
    valid_updates = updates.filter(F.col("order_id").isNotNull())
    return valid_updates.select(
        *get_staged_columns("orders"), "update_id", "changed_at"
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each order as a full staged row."""
    return _get_latest_per_order(stage_updates(updates), *VERSION_COLUMNS)


def with_null_version(orders: DataFrame) -> DataFrame:
    """Add null version columns to staged orders so that any update supersedes them."""
    return orders.withColumns(
        {
            "update_id": F.lit(None).cast("bigint"),
            "changed_at": F.lit(None).cast("timestamp_ntz"),
        }
    )


def filter_newer_updates(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each order's latest update if it is newer than all of its versions in ``stored``."""
    stored_versions = stored.filter(F.col("update_id").isNotNull()).select(
        "order_id", *VERSION_COLUMNS
    )
    candidates = stage_updates(updates).unionByName(
        stored_versions.withColumn("is_stored", F.lit(True)), allowMissingColumns=True
    )
    latest = _get_latest_per_order(candidates, *VERSION_COLUMNS, "is_stored")
    return latest.filter(F.col("is_stored").isNull()).drop("is_stored")


def current_orders(
    orders: DataFrame, latest_updates: DataFrame, layout: KeyLayout
) -> DataFrame:
    """Upsert the latest updates into the staged orders, replacing all rows of a matched order."""
    return layout.exclude(orders, latest_updates, "order_id").unionByName(
        latest_updates.drop(*VERSION_COLUMNS)
    )


def _get_latest_per_order(df: DataFrame, *sort_columns: str) -> DataFrame:
    value_columns = [
        name for name in df.columns if name not in ("order_id", *sort_columns)
    ]
    latest = df.groupBy("order_id").agg(
        F.max(F.struct(*sort_columns, *value_columns)).alias("winner")
    )
    return latest.select("order_id", "winner.*").select(*df.columns)
