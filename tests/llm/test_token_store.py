"""Tests for token store files and their Elias-Fano index."""

from __future__ import annotations

import io
import math
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from marketloom.llm import queries
from marketloom.llm.elias_fano import EliasFano
from marketloom.llm.shards import ShardFolder, compute_range_bounds
from marketloom.llm.token_store import read_token_store, write_token_store
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    plain_ids,
    generate_text,
    read_stored_rows,
)


def expected_documents(rows) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        return row[0] is None, row[0] or 0, xxh64_intdigest((row[1] or "").encode(), 42)

    expected, offset = [], 0
    for doc_id, text, *_ in sorted(rows, key=sort_key):
        token_ids = np.array(plain_ids(text), "<u4")
        expected.append((doc_id, offset, len(token_ids), token_ids.tobytes()))
        offset += len(token_ids)
    return expected


def read_back(spark, path, doc_id_range=None) -> list[tuple]:
    rows = read_token_store(spark, str(path), doc_id_range).collect()
    return [tuple(row) for row in sorted(rows, key=lambda row: row.start)]


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 20)).map(sorted))
def test_elias_fano_round_trip(values):
    encoded = EliasFano.read(
        io.BytesIO(EliasFano.encode(np.array(values, np.uint64)).to_bytes())
    )
    assert list(encoded) == values


def test_elias_fano_supports_range_select_in_near_minimal_space():
    values = np.cumsum(np.random.default_rng(1).geometric(1 / 700, 5000))
    encoded = EliasFano.encode(values)
    for start, stop in [
        (0, 5000),
        (255, 257),
        (256, 512),
        (511, 512),
        (1000, 3333),
        (4999, 5000),
    ]:
        assert encoded.select(start, stop).tolist() == values[start:stop].tolist()
    assert 8 * len(encoded.to_bytes()) / 5000 < math.log2(values[-1] / 5000) + 2.2


def test_elias_fano_rejects_decreasing_values():
    with pytest.raises(ValueError, match="decrease"):
        EliasFano.encode(np.array([2, 1]))


def test_corpus_round_trip(spark, small_dir):
    expected = expected_documents(
        read_stored_rows(small_dir, "documents", "doc_id", "text")
    )
    actual = collect_sorted_rows(queries.stored_tokens(spark, small_dir))
    assert actual == [(*row[:3], zlib.crc32(row[3])) for row in expected]


def test_edge_case_rows_round_trip_in_order(spark, odd_docs, tmp_path):
    write_token_store(odd_docs, str(tmp_path))
    assert read_back(spark, tmp_path) == expected_documents(make_edge_case_documents())


def test_sharded_files_are_contiguous_and_support_range_reads(spark, tmp_path):
    rows = [(3 * n, generate_text(n, n % 40), "web") for n in range(600)]
    write_token_store(
        documents(spark, rows), str(tmp_path), shard_bytes=20_000, file_tokens=20_000
    )
    assert len(list(tmp_path.glob("*-00000.ids"))) > 2 and list(
        tmp_path.glob("*-00001.ids")
    )

    expected = expected_documents(rows)
    assert read_back(spark, tmp_path) == expected
    assert read_back(spark, tmp_path, (301, 900)) == expected[101:301]
    assert read_back(spark, tmp_path, (4, 5)) == []
    token_bytes = b"".join(file.read_bytes() for file in sorted(tmp_path.glob("*.ids")))
    assert np.frombuffer(token_bytes, "<u2").astype("<u4").tobytes() == b"".join(
        r[3] for r in expected
    )
    assert sum(file.stat().st_size for file in tmp_path.glob("*.index")) < 2 * len(rows)


@pytest.mark.parametrize("hot_id", [-7, None])
def test_hot_key_rows_are_spread_across_shards(spark, tmp_path, hot_id):
    rows = [
        (n - 300 if n % 2 else hot_id, generate_text(n, 20), "web") for n in range(600)
    ]
    write_token_store(documents(spark, rows), str(tmp_path), shard_bytes=8000)
    assert read_back(spark, tmp_path) == expected_documents(rows)
    shard_counts_df = (
        ShardFolder(spark, str(tmp_path)).files().groupBy("shard").sum("n_docs")
    )
    assert max(dict(shard_counts_df.collect()).values()) < 120


def test_large_token_ids_are_stored_in_32_bits(spark, tmp_path):
    write_token_store(
        documents(spark, [(1, None, "web")]), str(tmp_path), end_id=70_000
    )
    assert read_back(spark, tmp_path) == [(1, 0, 1, (70_000).to_bytes(4, "little"))]


def test_empty_input_writes_empty_store(spark, no_docs, tmp_path):
    write_token_store(no_docs, str(tmp_path))
    assert read_back(spark, tmp_path) == []


def test_range_bounds_balance_shard_bytes_with_skewed_ids_and_sizes(spark):
    sizes_df = spark.range(20_000).selectExpr("id * id * id", "IF(id < 2000, 900, 100)")
    bounds = compute_range_bounds(sizes_df, 360_000)
    assert (
        bounds.tolist()
        == compute_range_bounds(sizes_df.repartition(3), 360_000).tolist()
    )
    ids, weights = np.array(sizes_df.collect()).T
    shard_bytes = np.bincount(np.searchsorted(bounds, ids, side="right"), weights)
    assert len(shard_bytes) == 10 and shard_bytes.max() < 1.5 * 360_000
