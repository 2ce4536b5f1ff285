"""Audits of order and payment amounts."""

from __future__ import annotations

import operator
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.numbers import (
    to_money,
    money_sum,
    money_sum_or_zero,
    coalesce_zero,
)
from marketloom.models import entities
from marketloom.models.staging import Staging

TOLERANCE = Decimal("0.01")


def reconcile_payments(staged: Staging, tolerance: Decimal = TOLERANCE) -> DataFrame:
    """Find orders with no payments, no items, or an over- or underpayment above ``tolerance``."""
    items, payments = _get_items_and_payments(staged)
    billed_total = money_sum(coalesce_zero("price") + coalesce_zero("freight_value"))
    billed_df = items.groupBy("order_id").agg(billed_total.alias("billed"))
    paid_df = payments.groupBy("order_id").agg(
        money_sum_or_zero("payment_value").alias("paid")
    )
    difference = to_money(coalesce_zero("paid") - coalesce_zero("billed"))
    finding = (
        F.when(F.col("paid").isNull(), "no_payment")
        .when(F.col("billed").isNull(), "no_items")
        .when(difference > tolerance, "overpaid")
        .when(difference < -tolerance, "underpaid")
    )
    return (
        billed_df.join(paid_df, "order_id", "full")
        .withColumns({"difference": difference, "finding": finding})
        .filter(F.col("finding").isNotNull())
    )


def compute_distinct_sum_loss(staged: Staging) -> DataFrame:
    """Find orders whose mart totals, which sum only distinct amounts, differ from the full sums."""
    items, payments = _get_items_and_payments(staged)
    paid_df = _compute_full_and_distinct_sums(payments, payment="payment_value")
    billed_df = _compute_full_and_distinct_sums(
        items, price="price", freight="freight_value"
    )
    mismatch_conditions = (
        F.col(f"full_{label}") != F.col(f"mart_{label}")
        for label in ("payment", "price", "freight")
    )
    return paid_df.join(billed_df, "order_id", "full").filter(
        reduce(operator.or_, mismatch_conditions)
    )


def _get_items_and_payments(staged: Staging) -> tuple[DataFrame, DataFrame]:
    layout = staged.layout("order_items", "order_payments")
    return entities.items(staged, layout), entities.get_payments(staged, layout)


def _compute_full_and_distinct_sums(df: DataFrame, **columns: str) -> DataFrame:
    """Compute the full sum and the distinct sum of each labelled column per order."""
    amounts_by_label = F.map_from_arrays(
        F.lit(list(columns)), F.array(*columns.values())
    )
    amounts = df.select("order_id", F.explode(amounts_by_label).alias("label", "mart"))
    distinct_amounts = amounts.groupBy("order_id", "label", "mart").agg(
        F.sum("mart").alias("full")
    )

    def sum_amounts(sum_type: str, label: str) -> Column:
        return money_sum(F.when(F.col("label") == label, F.col(sum_type))).alias(
            f"{sum_type}_{label}"
        )

    sums = (
        sum_amounts(sum_type, label)
        for label in columns
        for sum_type in ("full", "mart")
    )
    return distinct_amounts.groupBy("order_id").agg(*sums)
