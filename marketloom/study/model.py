"""Save the fitted segmentation model so later runs can score customers without refitting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.segments import SEGMENTS
from marketloom.sources.tables import Warehouse, create_empty_df
from marketloom.study.clusters import CustomerClusters, assign_cluster_names
from marketloom.study.rfm import FEATURES, FeatureScaler

MODEL_TABLE = "segment_model"
SCORED_TABLE = "scored_customers"

_CUSTOMER_KEY = "customer_unique_id"
_SCORED_SCHEMA = (
    "customer_unique_id string, recency int, monetary decimal(18,2), is_new boolean, "
    "segment string, centre_recency double, centre_monetary double, distance double"
)


@dataclass(frozen=True)
class SegmentModel:
    """A fitted feature scaler and each segment's centroid in the scaled feature space."""

    scaling: FeatureScaler
    centres: Mapping[str, Sequence[float]]

    def nearest(self) -> Column:
        """Return a struct of the nearest centroid's ``distance``, ``segment`` and unscaled values.

        Input rows must already be scaled. Ties are broken by segment name.
        """

        def build_candidate(segment: str) -> Column:
            centroid = dict(zip(FEATURES, self.centres[segment]))
            squared_distance = sum(
                (F.col(name) - coord) * (F.col(name) - coord)
                for name, coord in centroid.items()
            )
            means = self.scaling.means
            stddevs = self.scaling.deviations
            unscaled = (
                F.lit(means[metric] + centroid[name] * stddevs[metric]).alias(
                    f"centre_{metric}"
                )
                for name, metric in FEATURES.items()
            )
            distance = F.sqrt(squared_distance).alias("distance")
            return F.struct(distance, F.lit(segment).alias("segment"), *unscaled)

        return F.least(*map(build_candidate, self.centres))


def save_model(rfm: DataFrame, warehouse: Warehouse) -> None:
    """Fit and label four clusters on a stored or checkpointed RFM table, and save the model.

    The model table holds the training customer IDs, with the scaler, centroids and segment names
    committed as its metadata. With fewer than four distinct points, the model has no centroids.
    """
    clusters = CustomerClusters(rfm)
    fit = clusters.fit([len(SEGMENTS)]).get(len(SEGMENTS))
    centroids = (
        dict(zip(assign_cluster_names(fit.means), fit.centres.tolist())) if fit else {}
    )
    model = asdict(SegmentModel(clusters.scaling, centroids))
    warehouse.table(MODEL_TABLE).replace(
        clusters.customers.select(_CUSTOMER_KEY), notes=model
    )


def score_customers(rfm: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Score customers with non-null recency using the saved model and publish their segments.

    ``is_new`` flags customers outside the training set. A model without centroids yields no rows.
    """
    table = warehouse.table(MODEL_TABLE)
    version = table.require_current()
    model = SegmentModel(
        FeatureScaler(**version.notes["scaling"]), version.notes["centres"]
    )
    scored = create_empty_df(warehouse.spark, _SCORED_SCHEMA)
    if model.centres:
        training_ids = table.read(version).withColumn("is_new", F.lit(False))
        customers = (
            model.scaling.apply(rfm)
            .join(training_ids, _CUSTOMER_KEY, "left")
            .fillna(True, "is_new")
        )
        predictions = customers.withColumn("nearest", model.nearest()).select(
            "*", "nearest.*"
        )
        scored = predictions.select(*scored.columns)
    return warehouse.publish(SCORED_TABLE, scored)
