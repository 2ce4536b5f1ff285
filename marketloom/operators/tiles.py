"""Partition weighted points into small tiles to skip most point-to-centre distance computations.

The points nearest to a centre form a convex region, its Voronoi cell. A tile whose bounding box
lies within one cell contributes its precomputed sums. Only boundary tiles are scanned point by
point, and their share falls as density increases. Both paths assign points to their nearest centre.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketloom.session import checkpoint

POINTS_PER_TILE = 64

# A task buffers about this many points before splitting them into tiles stored as a single row.
_BLOCK_POINTS = 2**17
# Assign a whole tile to a centre only if its distance margin is too large to be rounding error.
_DISTANCE_SAFETY_FACTOR = 1 + 1e-9
_TILE_FIELDS = ("points", "low", "high", "totals")


def build_tiles(points: DataFrame) -> DataFrame:
    """Partition ``points`` (feature columns followed by a weight column) into rows of tiles."""

    def pack_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            tiles = np.stack(list(_split_into_tiles(block)), axis=1)
            coords, weights = tiles[:-1], tiles[-1]
            zero_labels = np.zeros(weights.shape, int)
            sizes, *sums = (
                _sum_by_tile_and_label(zero_labels, weights * value, 1)[:, 0]
                for value in (1, *coords)
            )
            sq_distances = ((coords - (sums / sizes)[:, :, None]) ** 2).sum(axis=0)
            totals = np.array([sizes, (weights * sq_distances).sum(axis=1), *sums])
            fields = (tiles, coords.min(axis=2), coords.max(axis=2), totals)
            yield pa.record_batch(
                [[field.tobytes()] for field in fields], names=_TILE_FIELDS
            )

    schema = ", ".join(f"{name} binary" for name in _TILE_FIELDS)
    return checkpoint(
        points.orderBy(*points.columns[:-1]).mapInArrow(pack_tiles, schema)
    )


class Tiles:
    """The tiles deserialized from one output row of :func:`build_tiles`."""

    def __init__(self, row: Iterable[pa.Scalar], num_features: int) -> None:
        points, low, high, totals = (np.frombuffer(field.as_buffer()) for field in row)
        self._points = points.reshape(num_features + 1, -1, POINTS_PER_TILE)
        self._low = low.reshape(num_features, -1)
        self._high = high.reshape(num_features, -1)
        totals = totals.reshape(num_features + 2, -1)
        self._sizes = totals[0]
        self._scatter = totals[1]
        self._sums = totals[2:]
        self._means = self._sums / self._sizes
        self._numbers = np.arange(len(self._sizes))

    def measure(
        self, centres: np.ndarray, prev_centres: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute each centre's total weight, inertia, reassigned weight and feature sums.

        Reassigned weight covers the points that had a different label under ``prev_centres``.
        """
        tile_labels, is_interior = self._owners(centres)
        prev_labels, was_interior = (
            (tile_labels, is_interior)
            if prev_centres is None
            else self._owners(prev_centres)
        )
        tile_sq_distances = ((self._means - centres.T[:, tile_labels]) ** 2).sum(axis=0)
        inertia = self._scatter + self._sizes * tile_sq_distances
        tile_stats = (
            self._sizes,
            inertia,
            self._sizes * (tile_labels != prev_labels),
            *self._sums,
        )

        boundary_tiles = np.flatnonzero(~(is_interior & was_interior))
        *coords, weights = self._points.take(boundary_tiles, axis=1)
        labels, sq_distances = _assign(coords, centres)
        reassigned = (
            0 if prev_centres is None else labels != _assign(coords, prev_centres)[0]
        )

        # Sum both interior and boundary tiles per tile, so equal labels give exactly equal sums.
        k = len(centres)
        flat_indices = self._numbers * len(centres) + tile_labels
        stats = np.zeros((len(tile_stats), len(tile_labels), k))
        for sums, precomputed, value in zip(
            stats, tile_stats, (1, sq_distances, reassigned, *coords)
        ):
            sums.put(flat_indices, precomputed)
            sums[boundary_tiles] = _sum_by_tile_and_label(labels, weights * value, k)
        return np.einsum("mtk->mk", stats)

    def _owners(self, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each tile mean's nearest centre and whether its cell contains the bounding box."""
        tile_labels, _ = _assign(self._means, centres)
        assigned_indices = tile_labels * len(tile_labels) + self._numbers
        margin = 0
        for low, high, centre_coords in zip(self._low, self._high, centres.T):
            bound_sq_distances = (
                (bound - centre_coords[:, None]) ** 2 for bound in (low, high)
            )
            margin += np.minimum(
                *(
                    d - _DISTANCE_SAFETY_FACTOR * d.take(assigned_indices)
                    for d in bound_sq_distances
                )
            )
        margin.put(assigned_indices, 1)
        return tile_labels, margin.min(axis=0) > 0


def _assign(
    coords: Sequence[np.ndarray], centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centre and squared distance, breaking ties by lowest index."""
    labels = np.zeros(coords[0].shape, int)
    min_sq_distances = np.full(coords[0].shape, np.inf)
    for label, centre in enumerate(centres.tolist()):
        sq_distances = sum(
            (coord - centre_coord) ** 2 for coord, centre_coord in zip(coords, centre)
        )
        np.putmask(labels, sq_distances < min_sq_distances, label)
        np.minimum(min_sq_distances, sq_distances, out=min_sq_distances)
    return labels, min_sq_distances


def _sum_by_tile_and_label(
    labels: np.ndarray, values: np.ndarray, k: int
) -> np.ndarray:
    """Sum the values by tile and label."""
    flat_indices = labels + k * np.arange(len(labels))[:, None]
    return np.bincount(flat_indices.ravel(), values.ravel(), k * len(labels)).reshape(
        -1, k
    )


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for batch in batches:
        buffer.append(np.array([column.to_numpy() for column in batch.columns], float))
        count += batch.num_rows
        if count >= _BLOCK_POINTS:
            yield np.hstack(buffer)
            buffer, count = [], 0
    if count:
        yield np.hstack(buffer)


def _split_into_tiles(points: np.ndarray) -> Iterator[np.ndarray]:
    """Recursively bisect along the widest axis, padding the last tile with zero-weight copies."""
    count = points.shape[1]
    if count <= POINTS_PER_TILE:
        tile = points.take(np.arange(POINTS_PER_TILE), axis=1, mode="clip")
        tile[-1, count:] = 0
        yield tile
        return
    split_index = (
        (count + POINTS_PER_TILE - 1) // POINTS_PER_TILE // 2 * POINTS_PER_TILE
    )
    order = points[np.ptp(points[:-1], axis=1).argmax()].argpartition(split_index)
    yield from _split_into_tiles(points.take(order[:split_index], axis=1))
    yield from _split_into_tiles(points.take(order[split_index:], axis=1))
