"""Lower outlier thresholds for a corpus's compression ratios, by language and document length.

A single fixed range must accept prose in every language, so it also accepts text padded with
separators or markup. Such text is an outlier within its peer group: documents of the same language
and similar length. The method is unsupervised and assumes only that most documents are clean.

All documents contribute through a histogram aggregated in Spark. Each floor is fitted on a bounded
slice of it, regardless of corpus size: 17 length classes by fewer than 3000 ratio bins.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

PEER_GROUP_COLUMNS = ["language", "length_class"]

_CLASSES_PER_DOUBLING = 16
# Maximum distance from a document to its peers, in length classes.
_CLASS_RADIUS = _CLASSES_PER_DOUBLING // 2
# Histogram bin width, in log-ratio units.
_RATIO_STEP = 0.005
# Approximate minimum relative margin below the median, even if the peers have no variance.
_MIN_MARGIN = 0.05
# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
_FLOORS_SCHEMA = pa.schema(
    {"language": pa.string(), "length_class": pa.int64(), "floor": pa.float64()}
)


def length_class(size: Column) -> Column:
    """Bucket byte sizes on a log scale, so sizes within a class differ by at most about 4%."""
    return F.floor(F.log2(F.greatest(size, F.lit(1))) * _CLASSES_PER_DOUBLING).alias(
        "length_class"
    )


def compute_peer_floors(
    ratios: DataFrame, num_stddevs: float, trend: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Compute the ``floor`` for each ``language`` and ``length_class`` with a positive ``ratio``.

    The floor is ``num_stddevs`` robust standard deviations below the peer median, with an extra
    margin for small groups. ``trend`` approximates how the ratio decreases with size, and is used
    to detrend ratios so that peers of different lengths are comparable.
    """

    def expected_log_ratio(classes: np.ndarray) -> np.ndarray:
        return np.log(trend(2 ** ((classes + 0.5) / _CLASSES_PER_DOUBLING)))

    def fit_floor(peers: pa.Table) -> pa.Table:
        peers = peers.sort_by([("peer_class", "ascending"), ("step", "ascending")])
        classes, bins, counts = (
            peers[name].to_numpy() for name in ("peer_class", "step", "count")
        )
        # Weight classes equally, so duplicates in one class cannot dominate its neighbours.
        weights = counts / np.bincount(classes, counts)[classes]
        fence = _compute_lower_fence(
            bins * _RATIO_STEP - expected_log_ratio(classes), weights, num_stddevs
        )
        group_key = peers.select(PEER_GROUP_COLUMNS).slice(0, 1)
        floor = np.exp(expected_log_ratio(group_key["length_class"].to_numpy()) + fence)
        return pa.table([*group_key.columns, floor], _FLOORS_SCHEMA)

    ratio_bin = F.round(F.log("ratio") / _RATIO_STEP).alias("step")
    histogram = ratios.groupBy(
        "language", F.col("length_class").alias("peer_class"), ratio_bin
    ).count()
    nearby_classes = F.sequence(
        F.col("peer_class") - _CLASS_RADIUS, F.col("peer_class") + _CLASS_RADIUS
    )
    groups = histogram.withColumn("length_class", F.explode(nearby_classes)).groupBy(
        *PEER_GROUP_COLUMNS
    )
    return groups.applyInArrow(fit_floor, from_arrow_schema(_FLOORS_SCHEMA))


def _compute_lower_fence(
    values: np.ndarray, weights: np.ndarray, num_stddevs: float
) -> float:
    q1, median, q3 = np.percentile(
        values, [25, 50, 75], weights=weights, method="inverted_cdf"
    )
    margin = max(num_stddevs * (q3 - q1) / _NORMAL_IQR, _MIN_MARGIN)
    return median - margin - 1 / len(values)
