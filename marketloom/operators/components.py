"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a join, so no node's adjacency list is collected in a single task,
and the edge count never grows. Long paths shrink geometrically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.operators.joins import join_skewed
from marketloom.session import checkpoint


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's minimum node.

    ``edges_df`` must have two node columns, with no nulls or self-loops.
    """
    node_cols = edges_df.columns
    graph_df = edges_df.select(
        F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
    )
    while True:
        graph_df = checkpoint(_run_small_star(_run_large_star(graph_df)))
        if _is_star_forest(graph_df):
            break
    roots_df = graph_df.select("low").distinct().select("low", "low")
    return graph_df.union(roots_df).toDF("node", "component")


def _find_min_neighbour(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("least"))


def _run_large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour_df = _find_min_neighbour(edges_df).withColumnRenamed("high", "low")
    joined_df = join_skewed(edges_df, min_neighbour_df, "low", "left")
    return joined_df.select("high", F.coalesce("least", "low").alias("low"))


def _run_small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    high_node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = join_skewed(edges_df, _find_min_neighbour(edges_df), "high")
    return joined_df.select(
        high_node.alias("high"), F.col("least").alias("low")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    high_nodes_df = edges_df.select(
        F.col("high").alias("node"), F.lit(True).alias("downwards")
    )
    endpoints_df = high_nodes_df.union(edges_df.select("low", F.lit(False)))
    nodes_df = endpoints_df.groupBy("node").agg(
        (F.max("downwards") & (F.count("*") > 1)).alias("unsettled")
    )
    return nodes_df.filter("unsettled").isEmpty()
