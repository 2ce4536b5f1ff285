"""Sample whole documents from each source, in queue order, until its quota is reached.

Stopping at the cutoff document, the one that crosses the quota, would miss the quota by up to half
that document's size, and long documents are the most likely to be the cutoff. A greedy pass
therefore visits its neighbours, longest first, and toggles each in or out of the sample if that
reduces the error. The pass runs both with and without the cutoff document. Documents further from
the cutoff are selected by queue order alone, so the sample has no length bias.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.operators.joins import broadcast_if_small, join_null_safe

# Number of documents on each side of the cutoff that may be toggled. They must fit in one task.
REBALANCE_NEIGHBOURS = 256


def apply_quotas(docs: DataFrame) -> DataFrame:
    """Add ``drawn_size``, the inclusive running total of sampled words, or null if not sampled.

    Each input row has a ``source``, a ``position`` in that source's queue, a ``size``, an inclusive
    ``running_size``, and the source's ``quota``, which must be less than its total word count.
    """
    size = F.col("size")
    running_size = F.col("running_size")
    quota = F.col("quota")
    cutoff_docs = docs.filter((running_size - size <= quota) & (running_size > quota))
    cutoffs = cutoff_docs.select("source", "position", size, running_size)
    cutoffs = broadcast_if_small(cutoffs.toDF("source", "cut", "cut_size", "cut_end"))
    joined = join_null_safe(docs, cutoffs, ["source"], "left")
    is_near = (
        F.abs(F.col("position") - F.col("cut")) <= REBALANCE_NEIGHBOURS
    ).eqNullSafe(True)

    far_docs = joined.filter(~is_near).withColumn(
        "drawn_size", F.when(running_size <= quota, running_size)
    )
    columns = [*docs.columns, "drawn_size"]
    return far_docs.select(columns).union(
        _rebalance_near_cutoff(joined.filter(is_near)).select(columns)
    )


def _rebalance_near_cutoff(near_docs: DataFrame) -> DataFrame:
    """Add ``drawn_size`` to the documents near each cutoff, using the better of two passes."""
    size, position = F.col("size"), F.col("position")
    is_before_cutoff = position < F.col("cut")
    move = F.struct(
        size, position, F.when(is_before_cutoff, -size).otherwise(size).alias("change")
    )
    moves = F.sort_array(
        F.collect_list(F.when(position != F.col("cut"), move)), asc=False
    )
    by_source = near_docs.groupBy("source", "quota", "cut", "cut_size", "cut_end")
    by_source = by_source.agg(moves.alias("offers"))

    surplus = F.col("cut_end") - F.col("quota")
    without_cutoff = _reduce_quota_error(
        surplus - F.col("cut_size"), F.array().cast("array<bigint>")
    )
    toggled = F.least(without_cutoff, _reduce_quota_error(surplus, F.array("cut")))[
        "moved"
    ].alias("moved")
    joined = join_null_safe(near_docs, by_source.select("source", toggled), ["source"])

    is_sampled = is_before_cutoff != F.array_contains("moved", position)
    window = Window.partitionBy("source").orderBy("position")
    start_offset = F.first(F.col("running_size") - size).over(window)
    sampled_size = start_offset + F.sum(F.when(is_sampled, size)).over(window)
    return joined.withColumn("drawn_size", F.when(is_sampled, sampled_size))


def _reduce_quota_error(surplus: Column, toggled: Column) -> Column:
    """Greedily apply moves; return the remaining error (``miss``) and the ``moved`` positions."""

    def apply_if_better(acc: Column, move: Column) -> Column:
        new_surplus = acc["surplus"] + move["change"]
        new_toggled = F.array_append(acc["moved"], move["position"])
        new_acc = F.struct(new_surplus.alias("surplus"), new_toggled.alias("moved"))
        return F.when(F.abs(new_surplus) < F.abs(acc["surplus"]), new_acc).otherwise(
            acc
        )

    def finish(acc: Column) -> Column:
        return F.struct(
            F.abs(acc["surplus"]).alias("miss"), acc["moved"].alias("moved")
        )

    initial = F.struct(surplus.alias("surplus"), toggled.alias("moved"))
    return F.aggregate("offers", initial, apply_if_better, finish)
