"""Tests for SimHash fingerprints, Golay keys and near-duplicate grouping."""

from __future__ import annotations

import random
from functools import cache
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marketloom.llm import queries
from marketloom.llm.golay import GolayCode
from marketloom.llm.hamming import find_hamming_edges
from marketloom.llm.simhash import (
    fingerprint,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    MAX_ID,
    documents,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
    split_words,
)


@cache
def plain_fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_groups(nodes, edges) -> dict[int, frozenset]:
    groups = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in groups[src]:
            merged = groups[src] | groups[dst]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def reference_groups(fingerprints, max_distance=2) -> dict[int, frozenset]:
    pairs = combinations(set(fingerprints), 2)
    return find_connected_groups(
        fingerprints, ((a, b) for a, b in pairs if (a ^ b).bit_count() <= max_distance)
    )


def reference_components(rows) -> list[tuple]:
    fingerprints = [(doc_id, plain_fingerprint(text)) for doc_id, text, *_ in rows]
    groups = reference_groups([value for _, value in fingerprints])
    rows_with_id = sorted(
        (row for row in fingerprints if row[0] is not None), reverse=True
    )
    min_id_by_group = {groups[value]: doc_id for doc_id, value in rows_with_id}
    return [
        (doc_id, value, min_id_by_group.get(groups[value]))
        for doc_id, value in fingerprints
    ]


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def compute_linked_groups(
    spark, fingerprints, *args
) -> tuple[dict[int, frozenset], int]:
    df = spark.createDataFrame(
        [(to_signed_int64(value),) for value in fingerprints], "fingerprint bigint"
    )
    edges = find_hamming_edges(df, *args).collect()
    return find_connected_groups(
        fingerprints, ((a % 2**64, b % 2**64) for a, b in edges)
    ), len(edges)


def test_words_within_hamming_distance_two_share_golay_key():
    code = GolayCode()
    words = np.arange(2**11) ^ 0x5A5800
    indices, keys = code.keys(words)
    assert set(np.bincount(indices)) == {1, 6}
    for first_mask, second_mask in combinations(
        [0, *(1 << bit for bit in range(23))], 2
    ):
        flipped_indices, flipped_keys = code.keys(words ^ first_mask ^ second_mask)
        shared = np.intersect1d(
            indices << 12 | keys, flipped_indices << 12 | flipped_keys
        )
        assert len(np.unique(shared >> 12)) == len(words)


def test_finds_edges_for_all_one_and_two_bit_flips(spark):
    rng = random.Random(1)
    masks = [
        1 << first | 1 << second for first in range(64) for second in range(first + 1)
    ]
    pairs = [(value, value ^ mask) for mask in masks for value in [rng.getrandbits(64)]]
    fingerprints = {value for pair in pairs for value in pair}
    assert compute_linked_groups(spark, fingerprints)[0] == find_connected_groups(
        fingerprints, pairs
    )


@pytest.mark.parametrize("distance, bucket_limit", [(2, 4096), (2, 40), (1, 4096)])
def test_preserves_connectivity_in_dense_near_duplicate_cluster(
    spark, distance, bucket_limit
):
    rng = random.Random(2)
    centre = rng.getrandbits(64)
    bit_flips = (rng.sample(range(64), rng.randint(2, 4)) for _ in range(1200))
    fingerprints = {centre ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    groups, num_edges = compute_linked_groups(
        spark, fingerprints, distance, bucket_limit
    )
    assert groups == reference_groups(fingerprints, distance)
    assert 1 < len(set(groups.values())) < len(fingerprints) and num_edges < 4 * len(
        fingerprints
    )


def test_rejects_unsupported_hamming_distance(spark):
    with pytest.raises(ValueError, match="up to 2"):
        find_hamming_edges(spark.range(1).toDF("fingerprint"), max_distance=3)


def test_single_shingle_fingerprint_equals_shingle_hash(spark):
    shingle_hash = F.xxhash64(F.lit("one École"))
    assert (
        spark.range(1)
        .filter(fingerprint(F.lit(" ONE\n\tÉCOLE ")) == shingle_hash)
        .count()
        == 1
    )


def test_corpus_groups_match_brute_force(spark, small_dir):
    expected = reference_components(
        read_stored_rows(small_dir, "documents", "doc_id", "text")
    )
    actual = queries.near_duplicates(spark, small_dir).collect()
    assert_rows_equal(
        actual,
        ((doc_id, f"{value:016x}", min_id) for doc_id, value, min_id in expected),
    )


def test_groups_near_duplicates_transitively(spark):
    words = split_words(generate_text(1, 3400))
    rows = [
        (start, " ".join(words[start : start + 3000]), "web")
        for start in range(0, 400, 4)
    ]
    expected = [
        (i, to_signed_int64(value), min_id)
        for i, value, min_id in reference_components(rows)
    ]
    fingerprints = {doc_id: value % 2**64 for doc_id, value, _ in expected}
    assert any(
        (fingerprints[doc_id] ^ fingerprints[min_id]).bit_count() > 2
        for doc_id, _, min_id in expected
    )
    assert_rows_equal(
        find_near_duplicate_groups(documents(spark, rows)).collect(), expected
    )


def test_edge_case_groups_match_brute_force(odd_docs):
    expected = [
        (i, to_signed_int64(value), min_id)
        for i, value, min_id in reference_components(make_edge_case_documents())
    ]
    assert_rows_equal(find_near_duplicate_groups(odd_docs).collect(), expected)


def test_deduplication_keeps_one_row_per_group(odd_docs):
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.dtypes == odd_docs.dtypes
    expected_ids = [None, -MAX_ID - 1, 1, 3, 6, 7, 7, 8, 9, MAX_ID]
    assert_rows_equal(deduped_df.select("doc_id").collect(), zip(expected_ids))


def test_empty_input_returns_no_rows(no_docs):
    assert find_near_duplicate_groups(no_docs).collect() == []
