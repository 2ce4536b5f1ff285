"""Tests comparing inverted multi-index nearest-neighbour search with brute force."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from marketloom.llm import queries
from marketloom.llm.multi_index import MultiIndexQuantizer
from marketloom.llm.neighbours import VectorIndex, find_nearest_neighbours
from tests.comparing import assert_rows_equal
from tests.llm.corpus import read_stored_rows, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"
EXPECTED_COLUMNS = [
    ("query_id", "bigint"),
    ("rank", "int"),
    ("vec_id", "bigint"),
    ("score", "double"),
]


def brute_force_neighbours(vectors: dict, query_ids) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        candidate_ids = (vec_id for vec_id in vectors if vec_id != query_id)
        ranked = sorted(
            (math.dist(vectors[query_id], vectors[i]), i) for i in candidate_ids
        )
        neighbours += [
            (query_id, rank, i, score) for rank, (score, i) in enumerate(ranked[:10], 1)
        ]
    return neighbours


def recall(actual, expected) -> float:
    actual, expected = (
        {(row[0], row[2]) for row in rows} for rows in (actual, expected)
    )
    return len(actual & expected) / len(expected)


@pytest.fixture(scope="module")
def clustered(spark) -> tuple[dict, VectorIndex]:
    """Generate and index vectors around 30 centroids; a third are duplicates of one vector."""
    rng = np.random.default_rng(1)
    points = rng.normal(size=(30, 9))[rng.integers(30, size=6000)]
    points += rng.normal(scale=0.2, size=points.shape)
    points[::3] = points[0]
    df = spark.createDataFrame(
        pa.table({"vec_id": range(6000), "embedding": points.tolist()})
    )
    return dict(enumerate(points.tolist())), VectorIndex.build(df, sample_rows=2000)


def sample_queries(index: VectorIndex):
    return index.entries.filter("vec_id % 100 = 0").withColumnRenamed(
        "vector", "embedding"
    )


def test_traversal_visits_all_cells_in_distance_order():
    rng = np.random.default_rng(2)
    quantizer = MultiIndexQuantizer(rng.normal(size=(7, 3)), rng.normal(size=(5, 2)))
    query = rng.normal(size=5)
    centroids = [
        [*first, *second] for first in quantizer.first for second in quantizer.second
    ]
    expected = sorted(range(35), key=lambda cell: math.dist(centroids[cell], query))
    assert list(quantizer.traverse(query)) == expected
    assert quantizer.cells(np.array([query])).tolist() == expected[:1]


def test_stored_embeddings_meet_recall_target_with_exact_scores(spark, large_dir):
    vectors = dict(read_stored_rows(large_dir, "embeddings", "vec_id", "embedding"))
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
    )
    result_df = queries.embedding_neighbours(spark, large_dir)
    actual = result_df.collect()
    assert result_df.dtypes == EXPECTED_COLUMNS
    assert [row[:2] for row in actual] == sorted(row[:2] for row in expected)
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, row.score, row.vec_id)
    )
    assert recall(actual, expected) >= 0.9
    for row in actual:
        distance = math.dist(vectors[row.query_id], vectors[row.vec_id])
        assert row.score == pytest.approx(distance, rel=1e-12)


def test_clustered_vectors_reach_high_recall_with_few_candidates(clustered):
    vectors, index = clustered
    assert index.cell_sizes.sum() == len(vectors)
    actual = index.search(
        sample_queries(index), 10, candidates=200, shard_rows=250
    ).collect()
    assert recall(actual, brute_force_neighbours(vectors, range(0, 6000, 100))) >= 0.95
    assert index.candidates_for(10, recall=0.9) < len(vectors) / 10


def test_exhaustive_search_is_exact_when_cell_spans_shards(clustered, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 97)
    vectors, index = clustered
    actual = index.search(
        sample_queries(index), 10, candidates=6000, shard_rows=250
    ).collect()
    assert_rows_equal(actual, brute_force_neighbours(vectors, range(0, 6000, 100)))


def test_close_vectors_far_from_origin_are_ranked_exactly(spark):
    """Computing these distances with dot products would lose them to floating-point rounding."""
    points = (1e9 + np.random.default_rng(3).integers(40, size=(120, 4)) / 8).tolist()
    df = spark.createDataFrame(pa.table({"vec_id": range(120), "embedding": points}))
    actual = find_nearest_neighbours(df, df).collect()
    assert_rows_equal(
        actual, brute_force_neighbours(dict(enumerate(points)), range(120))
    )


def test_ignores_invalid_and_duplicate_rows(spark):
    valid = {
        0: [1.0, 0.0, 0.0],
        5: [0.0, 1.0, 0.0],
        -7: [0.0, 0.0, 1.0],
        9: [2.0**100, 0.0, 0.0],
    }
    invalid = [
        (5, [0.0, 1.0, 0.0]),
        (5, [3.0, 1.0, 0.0]),
        (None, [1.0, 0.0, 0.0]),
        (10, None),
        (11, []),
        (12, [0.0, -0.0, 0.0]),
        (13, [1.0, None, 0.0]),
        (14, [1.0, math.nan, 0.0]),
        (15, [1.0, -math.inf, 0.0]),
        (16, [1.0] * 100_000),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame([*valid.items(), *invalid], EMBEDDINGS_SCHEMA)
    )
    assert_rows_equal(
        find_nearest_neighbours(df, df).collect(), brute_force_neighbours(valid, valid)
    )


def test_fewer_than_two_vectors_returns_no_rows(spark):
    single_row_df = spark.sql("SELECT 0L AS vec_id, array(1.0F) AS embedding")
    for vectors_df in (single_row_df, single_row_df.limit(0)):
        result_df = find_nearest_neighbours(vectors_df, single_row_df)
        assert (result_df.dtypes, result_df.collect()) == (EXPECTED_COLUMNS, [])
