"""K-means on a few standardized features, with many runs sharing each pass over the data.

Choosing ``k`` takes ten initializations for each of nine values, or thousands of passes if run
sequentially. Instead, each pass over all points performs one Lloyd iteration for every run of
every ``k``, and the best run is selected only after all have converged. Only per-centroid sums
are collected to the driver. Initial centroids are sampled from a bounded-size grid summary.
Points are packed into tiles once, and each pass unpacks only the tiles on a cluster boundary.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.operators.tiles import Tiles, build_tiles
from marketloom.session import checkpoint

log = logging.getLogger(__name__)

MAX_ITERATIONS = 300
REASSIGNMENT_TOLERANCE = 0.002
CENTROID_SHIFT_TOLERANCE = 1e-4
GRID_RESOLUTION = 16
CELLS_PER_CLUSTER = 10

# Collect partial sums directly from up to this many tasks; above that, aggregate them first.
_FEW_TASKS = 64


@dataclass(frozen=True)
class KMeansResult:
    """A set of centroids evaluated against all points.

    ``sizes`` and ``means`` describe the points assigned to each centroid; an empty cluster's mean
    is its centroid. ``moved`` counts the points reassigned since the previous iteration.
    """

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    inertia: float
    moved: int

    @property
    def is_settled(self) -> bool:
        """Whether the run has converged, based on reassignments and the next centroid shift."""
        shift = ((self.means - self.centres) ** 2).sum()
        return shift == 0 or (
            shift <= CENTROID_SHIFT_TOLERANCE
            and self.moved <= REASSIGNMENT_TOLERANCE * self.sizes.sum()
        )


def build_weighted_points(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Return the distinct feature vectors, with their row counts in a final ``weight`` column."""
    return checkpoint(
        df.groupBy(*feature_cols).agg(F.count("*").cast("double").alias("weight"))
    )


def fit_kmeans(
    points_df: DataFrame, k_values: Iterable[int], num_runs: int = 10, seed: int = 42
) -> dict[int, KMeansResult]:
    """Return the best of ``num_runs`` runs for each ``k`` up to the number of distinct points.

    ``points_df`` comes from :func:`build_weighted_points`. Runs that have not converged after
    ``MAX_ITERATIONS`` are still considered, and a warning is logged.
    """
    k_values = list(k_values)
    cells, weights = _aggregate_grid_cells(points_df, CELLS_PER_CLUSTER * max(k_values))
    initial_centroids = [
        _init_centroids(cells, weights, k, np.random.default_rng([seed, k, run_index]))
        for k in k_values
        if k <= len(cells)
        for run_index in range(num_runs)
    ]
    tiles_df = build_tiles(points_df)
    converged, active = [], lloyd_pass(tiles_df, initial_centroids)
    for _ in range(MAX_ITERATIONS):
        # Deduplicate runs that have reached the same centroids.
        active = list({run.means.tobytes(): run for run in active}.values())
        results = lloyd_pass(
            tiles_df, [run.means for run in active], [run.centres for run in active]
        )
        converged += [run for run in results if run.is_settled]
        active = [run for run in results if not run.is_settled]
        if not active:
            break
    else:
        log.warning(
            "%d starts had not settled after %d steps", len(active), MAX_ITERATIONS
        )

    best_by_k: dict[int, KMeansResult] = {}
    for run in sorted(
        converged + active, key=lambda run: (not run.sizes.all(), run.inertia)
    ):
        best_by_k.setdefault(len(run.centres), run)
    return dict(sorted(best_by_k.items()))


def refine_centroids(
    points_df: DataFrame, centroids: np.ndarray, iterations: int
) -> np.ndarray:
    """Return the centroids after ``iterations`` Lloyd steps, stopping early at a fixed point."""
    tiles_df = build_tiles(points_df)
    for _ in range(iterations):
        (result,) = lloyd_pass(tiles_df, [centroids])
        if np.array_equal(result.means, centroids):
            break
        centroids = result.means
    return centroids


def find_nearest_centroid(feature_cols: Sequence[str], centroids: np.ndarray) -> Column:
    """Return the 0-based index of the nearest centroid, breaking ties by lowest index."""

    def squared_distance(centroid: list[float]) -> Column:
        deltas = [F.col(name) - value for name, value in zip(feature_cols, centroid)]
        return sum(delta * delta for delta in deltas)

    distances = F.array(
        *(squared_distance(centroid) for centroid in centroids.tolist())
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def lloyd_pass(
    tiles_df: DataFrame,
    centroid_sets: Sequence[np.ndarray],
    previous_sets: Sequence[np.ndarray] | None = None,
) -> list[KMeansResult]:
    """Evaluate several centroid sets in one pass; ``previous_sets`` holds their prior iteration.

    ``tiles_df`` comes from :func:`build_tiles`.
    """
    if not centroid_sets:
        return []
    num_features = centroid_sets[0].shape[1]
    metric_cols = [
        "size",
        "inertia",
        "moved",
        *(f"sum_{axis}" for axis in range(num_features)),
    ]
    steps = list(zip(centroid_sets, previous_sets or [None] * len(centroid_sets)))
    offsets = np.cumsum([0, *(len(centroids) for centroids in centroid_sets)])

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(metric_cols), offsets[-1]))
        for batch in batches:
            for row in zip(*batch.columns):
                tiles = Tiles(row, num_features)
                sums += np.hstack([tiles.measure(*step) for step in steps])
        yield pa.record_batch(
            [np.arange(offsets[-1]), *sums], names=["centre", *metric_cols]
        )

    schema = ", ".join(["centre bigint", *(f"{name} double" for name in metric_cols)])
    sums_df = tiles_df.mapInArrow(compute_partial_sums, schema)
    if tiles_df.rdd.getNumPartitions() > _FEW_TASKS:
        sums_df = sums_df.groupBy("centre").sum(*metric_cols)
    rows = np.array(sums_df.collect())
    totals = np.zeros((offsets[-1], len(metric_cols)))
    np.add.at(totals, rows[:, 0].astype(int), rows[:, 1:])
    return [
        _build_kmeans_result(*run)
        for run in zip(centroid_sets, np.split(totals, offsets[1:-1]))
    ]


def _build_kmeans_result(centroids: np.ndarray, totals: np.ndarray) -> KMeansResult:
    sizes, inertia, reassigned = totals[:, :3].T
    means = _means(totals[:, 3:], sizes, centroids)
    return KMeansResult(
        centroids, sizes.astype(int), means, float(inertia.sum()), int(reassigned.sum())
    )


def _means(sums: np.ndarray, sizes: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.divide(
        sums, sizes[:, None], out=centroids.copy(), where=sizes[:, None] > 0
    )


def _squared_distances(
    coords_by_axis: Sequence[np.ndarray], centroids: np.ndarray
) -> np.ndarray:
    return sum(
        (coords - centroid_coords[:, None]) ** 2
        for coords, centroid_coords in zip(coords_by_axis, centroids.T)
    )


def _aggregate_grid_cells(
    points_df: DataFrame, min_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weighted mean and total weight of the points in each non-empty grid cell.

    Cells widen with distance from 0. A value standardized over n rows is bounded by sqrt(n), so
    even a trillion rows span fewer than 500 cells per axis. If outliers compress the remaining
    points into fewer than ``min_cells`` cells, the grid resolution is increased.
    """
    feature_cols = points_df.columns[:-1]
    weight = F.col("weight")
    weighted_mean = F.array(
        *(F.sum(F.col(name) * weight) / F.sum(weight) for name in feature_cols)
    )
    resolution = float(GRID_RESOLUTION)
    while True:
        cell = F.array(*(F.floor(F.asinh(name) * resolution) for name in feature_cols))
        cells_df = points_df.groupBy(cell.alias("cell")).agg(
            weighted_mean.alias("at"),
            F.sum(weight).alias("weight"),
            F.count("*").alias("points"),
        )
        rows = sorted(cells_df.collect())
        if len(rows) >= min_cells or all(row.points == 1 for row in rows):
            return np.array([row.at for row in rows]), np.array(
                [row.weight for row in rows]
            )
        resolution *= GRID_RESOLUTION


def _init_centroids(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose initial centroids by running greedy k-means++ on the grid cells."""
    coords_by_axis = np.ascontiguousarray(cells.T)
    centroid_indices = [rng.choice(len(cells), p=weights / weights.sum())]
    min_sq_distances = _squared_distances(coords_by_axis, cells[centroid_indices])[0]
    while len(centroid_indices) < k:
        potentials = weights * min_sq_distances
        candidates = rng.choice(
            len(cells), size=2 + int(np.log(k)), p=potentials / potentials.sum()
        )
        candidate_sq_distances = np.minimum(
            min_sq_distances, _squared_distances(coords_by_axis, cells[candidates])
        )
        best_index = (candidate_sq_distances * weights).sum(axis=1).argmin()
        centroid_indices.append(candidates[best_index])
        min_sq_distances = candidate_sq_distances[best_index]

    centroids = cells[centroid_indices]
    return centroids[np.lexsort(centroids.T[::-1])]
