"""Cluster customers on recency and monetary value, and map the clusters to segment names."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.numbers import rounded_mean
from marketloom.functions.segments import SEGMENTS, DEFAULT_SEGMENT_RULE, SegmentRule
from marketloom.operators import kmeans
from marketloom.operators.kmeans import KMeansResult
from marketloom.study.rfm import FEATURES, FeatureScaler

# Values of k compared by the elbow method, and the k-means settings used for each.
ELBOW_COUNTS = range(2, 11)
NUM_INITIALIZATIONS = 10
SEED = 42

REFINE_ITERATIONS = 20

_FEATURE_COLUMNS = list(FEATURES)
_ELBOW_SCHEMA = pa.schema(
    {
        "k": "int32",
        "cluster_id": "int32",
        **dict.fromkeys(_FEATURE_COLUMNS, "double"),
        "customers": "int64",
        "inertia": "double",
    }
)


class CustomerClusters:
    """Cluster a stored or checkpointed RFM table, reusing the scaled features across fits."""

    def __init__(self, rfm: DataFrame) -> None:
        self.scaling = FeatureScaler.fit(rfm)
        self.customers = self.scaling.apply(rfm)
        self._points = kmeans.build_weighted_points(self.customers, _FEATURE_COLUMNS)

    def fit(self, cluster_counts: Iterable[int]) -> dict[int, KMeansResult]:
        """Return the best of ``NUM_INITIALIZATIONS`` fits for each k.

        Values of k greater than the number of distinct points are skipped.
        """
        return kmeans.fit_kmeans(
            self._points, cluster_counts, NUM_INITIALIZATIONS, SEED
        )

    def elbow(self, fits: Mapping[int, KMeansResult]) -> DataFrame:
        """Return one row per k and cluster with its centroid, its size and the fit's inertia."""
        rows = [
            (
                k,
                cluster_id,
                *fit.centres[cluster_id],
                fit.sizes[cluster_id],
                fit.inertia,
            )
            for k, fit in fits.items()
            for cluster_id in range(k)
        ]
        records = [dict(zip(_ELBOW_SCHEMA.names, row)) for row in rows]
        table = pa.Table.from_pylist(records, _ELBOW_SCHEMA)
        return self.customers.sparkSession.createDataFrame(table)

    def segments(self, fits: Mapping[int, KMeansResult] | None = None) -> DataFrame:
        """Assign each customer a ``cluster_id`` and ``segment``.

        The result is empty if there are fewer than four distinct points.
        """
        fit = (self.fit([len(SEGMENTS)]) if fits is None else fits).get(len(SEGMENTS))
        if fit is None:
            placeholders = {
                "cluster_id": F.lit(0),
                "segment": F.lit(None).cast("string"),
            }
            return (
                self.customers.filter(F.lit(False))
                .withColumns(placeholders)
                .drop(*_FEATURE_COLUMNS)
            )
        return (
            self.customers.withColumn(
                "cluster_id",
                kmeans.find_nearest_centroid(_FEATURE_COLUMNS, fit.centres),
            )
            .withColumn(
                "segment",
                _lookup_name(assign_cluster_names(fit.means), F.col("cluster_id")),
            )
            .drop(*_FEATURE_COLUMNS)
        )

    def refine_rule(
        self,
        rule: SegmentRule = DEFAULT_SEGMENT_RULE,
        iterations: int = REFINE_ITERATIONS,
    ) -> DataFrame:
        """Initialize k-means from the rule's segments and count customers per segment transition."""
        labelled = self.customers.withColumn("rule_segment", rule.segment())
        segment_means = sorted(
            labelled.groupBy("rule_segment").avg(*_FEATURE_COLUMNS).collect()
        )
        final_segment = F.col("rule_segment")
        if segment_means:
            # The last iteration only assigns customers, so its centroid update is skipped.
            centroids = np.array([row[1:] for row in segment_means])
            centroids = kmeans.refine_centroids(self._points, centroids, iterations - 1)
            names = [row.rule_segment for row in segment_means]
            final_segment = _lookup_name(
                names, kmeans.find_nearest_centroid(_FEATURE_COLUMNS, centroids)
            )
        transitions = labelled.groupBy(
            "rule_segment", final_segment.alias("final_segment")
        )
        return transitions.agg(F.count("*").alias("customers"))


def summarize_clusters(segments: DataFrame) -> DataFrame:
    """Return each segment's size and mean RFM metrics, rounded half-even to one decimal place."""
    metrics = ("recency", "frequency", "monetary")
    means = (rounded_mean(metric).alias(f"avg_{metric}") for metric in metrics)
    return segments.groupBy("segment").agg(F.count("*").alias("customers"), *means)


def assign_cluster_names(means: np.ndarray) -> list[str]:
    """Label the top-spending cluster VIP and the rest active, at risk and lost by ascending recency."""
    recency, monetary = means.T
    vip_id = int(monetary.argmax())
    ranking = [
        vip_id,
        *(
            cluster_id
            for cluster_id in recency.argsort(kind="stable")
            if cluster_id != vip_id
        ),
    ]
    return [SEGMENTS[ranking.index(cluster_id)] for cluster_id in range(len(means))]


def _lookup_name(names: Sequence[str], index: Column) -> Column:
    return F.get(F.lit(list(names)), index)
