"""Tests comparing tiled Lloyd iterations with brute-force nearest-centroid assignment."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from marketloom.operators import kmeans, tiles


def make_tiled_df(spark, points, weights):
    points_pdf = pd.DataFrame(points).add_prefix("axis_").assign(weight=weights)
    return tiles.build_tiles(spark.createDataFrame(points_pdf))


def distances(points, centroids):
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


@pytest.mark.parametrize("features", [1, 2, 3])
def test_tiles_assign_each_point_to_nearest_centroid(
    spark, configure, monkeypatch, features
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 700)
    monkeypatch.setattr(tiles, "_BLOCK_POINTS", 2000)
    rng = np.random.default_rng(features)
    # Integer coordinates produce many ties, with points equidistant from two centroids.
    points = np.vstack([rng.integers(-30, 30, (5000, features)), [[1e4] * features]])
    weights = rng.integers(1, 5, len(points)).astype(float)
    centroid_sets = [points[:1], points[:2], points[:10], points[[0, 0, 1, -1]]]
    prev_sets = [centroids[::-1] + 1 for centroids in centroid_sets]

    steps = kmeans.lloyd_pass(
        make_tiled_df(spark, points, weights), centroid_sets, prev_sets
    )
    for step, centroids, prev_centroids in zip(
        steps, centroid_sets, prev_sets, strict=True
    ):
        squared_distances = distances(points, centroids)
        labels = squared_distances.argmin(axis=1)
        assert list(step.sizes) == list(np.bincount(labels, weights, len(centroids)))
        assert (
            step.moved
            == weights[labels != distances(points, prev_centroids).argmin(axis=1)].sum()
        )
        assert step.inertia == pytest.approx(
            weights @ squared_distances.min(axis=1), rel=1e-12
        )
        for cluster_id in set(labels):
            mean = np.average(points, axis=0, weights=weights * (labels == cluster_id))
            assert step.means[cluster_id] == pytest.approx(mean, rel=1e-12)


def test_distance_comparisons_scale_sublinearly_with_point_count(spark, monkeypatch):
    rng = np.random.default_rng(0)
    centroids, blocks = rng.normal(size=(4, 2)), []
    for count in (8_000, 64_000):
        (row,) = zip(
            *make_tiled_df(spark, rng.normal(size=(count, 2)), 1.0).toArrow().columns
        )
        blocks.append(tiles.Tiles(row, 2))
    comparison_counts = []
    original_assign = tiles._assign

    def assign_spy(axes, centroids):
        comparison_counts[-1] += axes[0].size
        return original_assign(axes, centroids)

    monkeypatch.setattr(tiles, "_assign", assign_spy)
    for block, count in zip(blocks, (8_000, 64_000)):
        comparison_counts.append(0)
        assert block.measure(centroids)[0].sum() == count
    assert comparison_counts[1] < min(4 * comparison_counts[0], 64_000 / 5)
