"""Approximate nearest neighbour search by Euclidean distance, using an inverted multi-index.

Each vector is assigned to a cell, and consecutive cells are grouped into evenly sized shards; a
large cell spans several. A query probes cells, nearest first, until it has enough candidates, and
is routed only to their shards, where the candidates are reranked by exact distance.

The number of candidates needed depends on the data. The index calibrates it on a sample of its
own vectors, by measuring how many entries must be scanned to reach the brute-force neighbours.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.llm.batches import Batches, rows_to_batch, map_batches
from marketloom.llm.columns import cast_id_to_long
from marketloom.llm.multi_index import MultiIndexQuantizer
from marketloom.operators.ordered import get_top_n_per_group
from marketloom.session import checkpoint
from marketloom.sources.tables import create_empty_df

DEFAULT_K = 10
TARGET_RECALL = 0.98
SAMPLE_ROWS = 32_768
CALIBRATION_QUERIES = 128
SHARD_ROWS = 4096
# Caps the cell size array, which is sent to every task, at 8 MiB.
MAX_CENTROIDS = 1024

_ROWS_PER_CELL = 8
_BLOCK_QUERIES = 128
_MIN_CANDIDATES_PER_NEIGHBOUR = 16
_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_PROBES_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "vec_id": pa.int64(),
        "vector": pa.list_(pa.float64()),
        "cells": pa.list_(pa.int32()),
    }
)
_MATCHES_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "cell": pa.int32(),
    }
)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = DEFAULT_K,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query, excluding its own id.

    Both inputs need ``vec_id`` and ``embedding``. The result has ``query_id``, a 1-based ``rank``,
    ``vec_id`` and ``score``, the exact distance in double precision. Ties go to the smaller id.
    ``recall`` is the target fraction of true neighbours to find; small inputs give exact results.

    Rows are dropped if the id is null, or if the vector is null, is all zeros, has a null or
    non-finite component or lacks the most common dimension. Duplicate ids keep the smallest
    vector. Other columns are ignored. The result is empty if there are no vectors or no queries.
    """
    index = VectorIndex.build(vectors)
    if index is None:
        return create_empty_df(vectors.sparkSession, _RESULT_SCHEMA)
    return index.search(queries, k, index.candidates_for(k, recall))


@dataclass(frozen=True)
class VectorIndex:
    """Inverted multi-index: a quantizer and ``entries``, the valid vectors with their ``cell``."""

    entries: DataFrame
    dimension: int
    grid: MultiIndexQuantizer
    cell_sizes: np.ndarray

    @classmethod
    def build(
        cls, vectors: DataFrame, sample_rows: int = SAMPLE_ROWS
    ) -> VectorIndex | None:
        """Train on up to ``sample_rows`` vectors and index all. Return ``None`` if none is valid."""
        dimension_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(F.size("vector").alias("dimension"))
            .count()
        )
        most_common = dimension_counts.orderBy(F.desc("count"), "dimension").first()
        if most_common is None:
            return None
        deduplicated = checkpoint(_deduplicate_vectors(vectors, most_common.dimension))
        row_count = deduplicated.count()
        num_centroids = min(math.isqrt(row_count // _ROWS_PER_CELL) + 1, MAX_CENTROIDS)
        quantizer = MultiIndexQuantizer.fit(
            _sample_vectors(deduplicated, row_count, sample_rows, "grid")[1],
            num_centroids,
        )

        @F.arrow_udf("int")
        def assign_cells(vectors: pa.Array) -> pa.Array:
            return pa.array(quantizer.cells(_to_matrix(vectors)), pa.int32())

        entries = checkpoint(deduplicated.withColumn("cell", assign_cells("vector")))
        cell_counts = entries.groupBy("cell").count().toArrow()
        cell_sizes = np.zeros(len(quantizer), np.int64)
        cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        return cls(entries, most_common.dimension, quantizer, cell_sizes)

    def candidates_for(
        self, k: int, recall: float, num_queries: int = CALIBRATION_QUERIES
    ) -> int:
        """Estimate the candidates per query needed for ``recall``, from ``num_queries`` samples.

        Ground-truth neighbours are computed in one brute-force pass over all entries.
        """
        query_ids, queries = _sample_vectors(
            self.entries, int(self.cell_sizes.sum()), num_queries, "trial"
        )

        def find_exact_neighbours(batches: Batches) -> Batches:
            for batch in batches:
                matches = _ShardEntries.of([batch]).nearest(
                    query_ids, queries, k, visited=repeat(None)
                )
                yield rows_to_batch(matches, _MATCHES_SCHEMA)

        true_cells = defaultdict(list)
        for match in _select_top_k(
            map_batches(self.entries, find_exact_neighbours, _MATCHES_SCHEMA), k
        ).collect():
            true_cells[match.query_id].append(match.cell)
        scan_counts = [0]
        for query_id, query in zip(query_ids.tolist(), queries):
            cell_dists = np.add.outer(*self.grid.distances(query)).ravel()
            scan_counts += [
                self.cell_sizes[cell_dists < cell_dists[cell]].sum()
                for cell in true_cells[query_id]
            ]
        required_candidates = int(np.quantile(scan_counts, recall, method="higher")) + 1
        return max(required_candidates, _MIN_CANDIDATES_PER_NEIGHBOUR * k)

    def search(
        self, queries: DataFrame, k: int, candidates: int, shard_rows: int = SHARD_ROWS
    ) -> DataFrame:
        """Return each query's top ``k`` from the nearest cells covering ``candidates`` entries."""
        spark = self.entries.sparkSession
        quantizer = self.grid
        layout = _ShardLayout(self.cell_sizes, shard_rows)
        # Both stages are CPU-heavy on little data, so Spark must not coalesce partitions by size.
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

        def route_queries(batches: Batches) -> Batches:
            for batch in batches:
                for query_id, query in zip(
                    batch["vec_id"].to_pylist(), _to_matrix(batch["vector"])
                ):
                    probes = layout.visits(
                        quantizer.traverse(query), candidates
                    ).items()
                    yield rows_to_batch(
                        ((shard, query_id, query, cells) for shard, cells in probes),
                        _PROBES_SCHEMA,
                    )

        @F.arrow_udf("bigint")
        def assign_shards(cells: pa.Array, hashes: pa.Array) -> pa.Array:
            return pa.array(layout.place(cells.to_numpy(), hashes.to_numpy()))

        queries = _deduplicate_vectors(queries, self.dimension).repartition(
            num_partitions, F.hash("vec_id")
        )
        entries = self.entries.withColumn(
            "shard", assign_shards("cell", F.xxhash64("vec_id"))
        )
        combined = entries.unionByName(
            map_batches(queries, route_queries, _PROBES_SCHEMA),
            allowMissingColumns=True,
        )
        combined = combined.withColumn("is_probe", F.col("cell").isNull())
        colocated = combined.repartition(num_partitions, "shard").sortWithinPartitions(
            "shard", "is_probe"
        )
        top_k = _select_top_k(
            map_batches(
                colocated, lambda batches: _rerank(batches, k), _MATCHES_SCHEMA
            ),
            k,
        )
        return top_k.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


class _ShardLayout:
    """Maps cells to consecutive slots, one per entry, and splits the slots into equal shards."""

    def __init__(self, cell_sizes: np.ndarray, shard_rows: int) -> None:
        self._edges = np.concatenate(([0], np.cumsum(cell_sizes)))
        self._shard_rows = shard_rows

    def place(self, cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Assign each entry to a shard by hashing it to one of its cell's slots."""
        start = self._edges[cells]
        end = self._edges[cells + 1]
        return (start + hashes % (end - start)) // self._shard_rows

    def visits(self, cells: Iterable[int], candidates: int) -> dict[int, list[int]]:
        """Return the leading cells that together cover ``candidates`` entries, grouped by shard."""
        cells_by_shard = defaultdict(list)
        for cell in cells:
            start = self._edges.item(cell)
            end = self._edges.item(cell + 1)
            if end > start:
                for shard in range(
                    start // self._shard_rows, (end - 1) // self._shard_rows + 1
                ):
                    cells_by_shard[shard].append(cell)
                candidates -= end - start
                if candidates <= 0:
                    break
        return cells_by_shard


@dataclass(frozen=True)
class _ShardEntries:
    """Index entries held in memory by a task."""

    ids: np.ndarray
    cells: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, batches: Iterable[pa.RecordBatch]) -> _ShardEntries:
        rows = pa.concat_batches(list(batches))
        return cls(
            rows["vec_id"].to_numpy(),
            rows["cell"].to_numpy(),
            _to_matrix(rows["vector"]),
        )

    def nearest(
        self,
        query_ids: Iterable[int],
        queries: np.ndarray,
        k: int,
        visited: Iterable[np.ndarray | None],
    ) -> Iterator[tuple]:
        """Yield each query's ``k`` nearest entries in its ``visited`` cells (``None`` means all).

        One matrix product estimates the distances for a block of queries. Exact distances are then
        computed only for entries that could be in the top ``k``, allowing for rounding error.
        """
        squared_norms = np.einsum("ij,ij->i", self.vectors, self.vectors)
        relative_error = 8 * (queries.shape[1] + 4) * np.finfo(np.float64).eps
        blocks = np.array_split(queries, len(queries) // _BLOCK_QUERIES + 1)
        dot_products = (row for block in blocks for row in block @ self.vectors.T)
        for query_id, query, dot_product, cells in zip(
            query_ids, queries, dot_products, visited
        ):
            is_visited = cells is None or np.isin(self.cells, cells)
            rows = np.flatnonzero(is_visited & (self.ids != query_id))
            if len(rows) > k:
                norm_sums = squared_norms[rows] + query @ query
                estimates = norm_sums - 2 * dot_product[rows]
                tolerance = relative_error * norm_sums
                rows = rows[
                    ~(
                        estimates - tolerance
                        > np.partition(estimates + tolerance, k - 1)[k - 1]
                    )
                ]
            differences = self.vectors[rows] - query
            scores = np.sqrt(np.einsum("ij,ij->i", differences, differences))
            for idx in np.lexsort((self.ids[rows], scores))[:k]:
                yield query_id, self.ids[rows[idx]], scores[idx], self.cells[rows[idx]]


def _rerank(batches: Batches, k: int) -> Batches:
    """Rerank candidates by exact distance, loading one shard at a time and streaming its probes."""
    loaded_shard, entries = None, None
    for (shard, is_probe), group in groupby(_split_by_shard(batches), itemgetter(0)):
        shard_batches = (batch for _, batch in group)
        if not is_probe:
            loaded_shard = shard
            entries = _ShardEntries.of(shard_batches)
        elif shard == loaded_shard:
            for batch in shard_batches:
                query_ids = batch["vec_id"].to_pylist()
                queries = _to_matrix(batch["vector"])
                visited = (cells.values.to_numpy() for cells in batch["cells"])
                yield rows_to_batch(
                    entries.nearest(query_ids, queries, k, visited), _MATCHES_SCHEMA
                )


def _split_by_shard(
    batches: Batches,
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """Split sorted batches wherever the ``(shard, is_probe)`` key changes."""
    for batch in batches:
        keys = 2 * batch["shard"].to_numpy() + batch["is_probe"].to_numpy(
            zero_copy_only=False
        )
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(keys, prepend=-1)), len(keys)]
        ):
            yield divmod(int(keys[start]), 2), batch.slice(start, stop - start)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    return vectors.filter(is_valid).select(
        cast_id_to_long("vec_id"), vector.alias("vector")
    )


def _deduplicate_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    valid_vectors = _filter_valid_vectors(vectors).filter(F.size("vector") == dimension)
    return valid_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _sample_vectors(
    vectors: DataFrame, row_count: int, sample_size: int, salt: str
) -> tuple[np.ndarray, np.ndarray]:
    """Sample the ids and vectors of up to ``sample_size`` rows, ordered by a salted id hash."""
    sample_key = F.xxhash64(F.lit(salt), "vec_id") / 2.0**64 + 0.5
    sample = (
        vectors.filter(sample_key < (2 * sample_size + 64) / row_count)
        .orderBy(sample_key, "vec_id")
        .limit(sample_size)
        .toArrow()
    )
    return sample["vec_id"].to_numpy(), _to_matrix(sample["vector"].combine_chunks())


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().cast(pa.float64()).to_numpy().reshape(len(vectors), -1)


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    return get_top_n_per_group(matches, ["query_id"], ["score", "vec_id"], k)
