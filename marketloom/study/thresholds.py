"""Fit the three thresholds of a segment rule to the learned clusters.

Spark counts each cluster's customers on a grid of candidate thresholds. A grid search over the
cumulative counts then finds the best rule. The grid size does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.numbers import to_money
from marketloom.functions.segments import SEGMENTS, DEFAULT_SEGMENT_RULE, SegmentRule

# At most 1/50 of any cluster falls between two adjacent candidate thresholds.
QUANTILE_STEPS = 50
CENT = Decimal("0.01")


def fit_rule(
    segments: DataFrame, fallback: SegmentRule = DEFAULT_SEGMENT_RULE
) -> SegmentRule:
    """Return the rule that matches the most ``segment`` labels, never fewer than ``fallback``."""
    amounts, days = _get_candidate_thresholds(segments, fallback)
    grid_cells = segments.groupBy(
        "segment",
        _count_below(amounts, F.col("monetary") + CENT).alias("amount"),
        _count_below(days, F.col("recency")).alias("day"),
    )
    counts = np.zeros((len(SEGMENTS), len(amounts) + 1, len(days) + 1), dtype=np.int64)
    for segment, amount_idx, day_idx, customer_count in grid_cells.count().collect():
        counts[SEGMENTS.index(segment), amount_idx, day_idx] = customer_count
    if not counts.any():
        return fallback

    # Per cluster and candidate pair, count customers with monetary < amount and recency <= day.
    vip, active, at_risk, lost = counts.cumsum(axis=1).cumsum(axis=2)[:, :-1]
    amount_scores = (counts[0].sum() - vip[:, -1] + lost[:, -1])[:, None]
    active_scores = (active - at_risk)[:, :-1]
    at_risk_scores = (at_risk - lost)[:, :-1]
    best_active_scores = np.maximum.accumulate(active_scores, axis=1)
    agreement = amount_scores + best_active_scores[:, :-1] + at_risk_scores[:, 1:]

    amount_idx, max_active_idx = np.unravel_index(agreement.argmax(), agreement.shape)
    active_idx = active_scores[amount_idx, : max_active_idx + 1].argmax()
    return SegmentRule(amounts[amount_idx], days[active_idx], days[max_active_idx + 1])


def compare_with_rule(segments: DataFrame, rule: SegmentRule) -> DataFrame:
    """Return each customer's cluster segment and rule-based segment, with the rule's thresholds."""
    return segments.select(
        "customer_unique_id",
        "recency",
        "monetary",
        F.col("segment").alias("cluster_segment"),
        rule.segment().alias("rule_segment"),
        to_money(F.lit(rule.vip_monetary)).alias("vip_monetary"),
        F.lit(rule.active_days).alias("active_days"),
        F.lit(rule.at_risk_days).alias("at_risk_days"),
    )


def _get_candidate_thresholds(
    segments: DataFrame, fallback: SegmentRule
) -> tuple[list[Decimal], list[int]]:
    """Return each cluster's quantiles, values just outside its range and the fallback thresholds."""
    probabilities = [step / QUANTILE_STEPS for step in range(QUANTILE_STEPS + 1)]
    amounts = {fallback.vip_monetary}
    days = {fallback.active_days, fallback.at_risk_days}
    quantiles = segments.groupBy("segment").agg(
        F.percentile_approx("monetary", probabilities),
        F.percentile_approx("recency", probabilities),
    )
    for _, monetary, recency in quantiles.collect():
        amounts.update([*monetary, monetary[-1] + CENT])
        days.update([recency[0] - 1, *recency])
    return sorted(amounts), sorted(days)


def _count_below(candidates: Sequence[Decimal | int], value: Column) -> Column:
    """Count the candidates that are less than ``value``."""
    candidate_array = F.expr(f"array({', '.join(map(str, candidates))})")
    return F.size(F.filter(candidate_array, lambda candidate: candidate < value))
