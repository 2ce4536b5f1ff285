"""Quarantine rows that fail data quality tests and publish a validated order mart."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.models.marts import ORDER_MART_SOURCES, build_order_mart
from marketloom.models.staging import SPARSE_KEYS, Staging
from marketloom.operators.layout import KeyLayout
from marketloom.quality.rules import (
    STAGING_RULES,
    Rule,
    layout_for,
    outside_quarantine,
    quarantine,
    run_rules,
)
from marketloom.session import run_concurrently
from marketloom.sources.tables import Warehouse

MART_INPUTS = tuple(f"stg_{source}" for source in ORDER_MART_SOURCES)


def quarantine_table_name(model: str) -> str:
    """Return the table name for a model's failing rows and their ``model`` and ``failed_tests``."""
    return f"quarantined_{model}"


def publish_validated(
    staged: Staging, warehouse: Warehouse, rules: Sequence[Rule] = STAGING_RULES
) -> DataFrame:
    """Quarantine the rows that fail a test, publish ``mart_orders`` from the rest, and return it.

    The remaining rows are revalidated before publishing. If they fail, :class:`QualityError` is
    raised and the existing mart is left unchanged.
    """
    rules = [rule for rule in rules if rule.model in MART_INPUTS]
    layout = staged.layout(*ORDER_MART_SOURCES)
    validation_jobs = (
        partial(_quarantine_invalid_rows, staged, layout, warehouse, rules, name)
        for name in MART_INPUTS
    )
    valid_dfs = dict(
        zip(MART_INPUTS, run_concurrently(warehouse.spark, validation_jobs))
    )
    run_rules(valid_dfs.get, rules).require_pass()
    mart = build_order_mart(*valid_dfs.values(), layout)
    return warehouse.publish("mart_orders", mart)


def _quarantine_invalid_rows(
    staged: Staging,
    sampled: KeyLayout,
    warehouse: Warehouse,
    rules: Sequence[Rule],
    model: str,
) -> DataFrame:
    """Write a model's invalid rows to its quarantine table and return the valid rows."""
    model_rules = [rule for rule in rules if rule.model == model]
    df = staged.model_with_repeats(model)
    source = model.removeprefix("stg_")
    layout = layout_for(
        df, model_rules, SPARSE_KEYS[source] if sampled.of(source).is_even else ()
    )
    invalid_df = quarantine(df, model_rules, layout).withColumn("model", F.lit(model))
    quarantined_df = warehouse.write(quarantine_table_name(model), invalid_df)
    return outside_quarantine(df, model_rules, quarantined_df, layout)
