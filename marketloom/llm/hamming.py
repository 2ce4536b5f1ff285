"""Link 64-bit fingerprints within Hamming distance 2 without an all-pairs comparison.

Each fingerprint is split into three segments, so two bit flips leave at least one unchanged. A
bucket key combines a segment with a Golay key of the next 23 bits. At about 33 bits, it keeps
buckets small across billions of fingerprints while guaranteeing that close pairs share a bucket.

Many near-duplicates can still cause skew. Oversized buckets are split by the same pigeonhole
argument: the unmasked bits are divided into three parts, and close pairs match on at least one.
Splitting loses no pairs, and it terminates because few free bits allow few distinct fingerprints.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.llm.batches import Batches, map_batches
from marketloom.llm.golay import INDEX_BITS, WORD_BITS, GolayCode
from marketloom.operators.joins import join_null_safe, union_all
from marketloom.session import checkpoint

MAX_DISTANCE = 2
BUCKET_LIMIT = 4096

# (start bit, width) of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_BUCKET_KEY = ["fixed", "bucket"]
_BUCKETED_SCHEMA = pa.schema(dict.fromkeys([*_BUCKET_KEY, "fingerprint"], pa.int64()))
_EDGES_SCHEMA = pa.schema(dict.fromkeys(["fingerprint", "other"], pa.int64()))


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return edges that form the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must be unique on ``fingerprint``. Each bucket of at most ``bucket_limit``
    members is verified in a single task and yields fewer edges than it has members.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"Golay keys are certain only up to {MAX_DISTANCE} differing bits"
        )
    if bucket_limit < 2**MAX_DISTANCE:
        raise ValueError(f"buckets cannot be split below {2**MAX_DISTANCE} members")
    bucketed = map_batches(
        fingerprints, partial(_assign_golay_buckets, code=GolayCode()), _BUCKETED_SCHEMA
    )
    masks = [_bit_mask(start, width) for start, width in _SEGMENTS]
    buckets = []
    while True:
        sizes = (
            bucketed.groupBy(*_BUCKET_KEY)
            .agg(F.count("*").alias("members"))
            .filter("members > 1")
        )
        candidates = checkpoint(join_null_safe(bucketed, sizes, _BUCKET_KEY))
        within_limit = candidates.filter(F.col("members") <= bucket_limit)
        buckets.append(
            within_limit.groupBy(*_BUCKET_KEY).agg(
                F.collect_list("fingerprint").alias("members")
            )
        )
        oversized = candidates.filter(F.col("members") > bucket_limit)
        if oversized.count() == 0:
            break
        bucketed, masks = _split_oversized_buckets(oversized, masks)
    members = union_all(buckets).select("members")
    return checkpoint(
        map_batches(
            members,
            partial(_verify_candidates, max_distance=max_distance),
            _EDGES_SCHEMA,
        )
    )


def _assign_golay_buckets(batches: Batches, code: GolayCode) -> Batches:
    for batch in batches:
        values = batch.column("fingerprint").to_numpy()
        for start, width in _SEGMENTS:
            row_idx, keys = code.keys(
                _extract_bits(values, (start + width) % 64, WORD_BITS)
            )
            buckets = _extract_bits(values, start, width)[row_idx] << INDEX_BITS | keys
            masks = np.full(len(row_idx), _bit_mask(start, width), np.int64)
            yield pa.record_batch([masks, buckets, values[row_idx]], _BUCKETED_SCHEMA)


def _split_oversized_buckets(
    oversized: DataFrame, masks: Sequence[int]
) -> tuple[DataFrame, list[int]]:
    """Assign each fingerprint to three buckets with wider masks. Return the rows and new masks."""
    extended_masks = {mask: _extend_mask(mask) for mask in masks}
    mask_lookup = F.map_from_arrays(
        _long_array(extended_masks), F.array(*map(_long_array, extended_masks.values()))
    )
    exploded = oversized.select(
        F.explode(mask_lookup[F.col("fixed")]).alias("fixed"), "fingerprint"
    )
    bucketed = exploded.distinct().selectExpr(
        "fixed", "fingerprint & fixed AS bucket", "fingerprint"
    )
    return bucketed, sorted(
        {mask for extensions in extended_masks.values() for mask in extensions}
    )


def _extend_mask(mask: int) -> list[int]:
    free_bits = [_bit_mask(bit, 1) for bit in range(64) if not mask >> bit & 1]
    return [
        mask | sum(free_bits[part :: MAX_DISTANCE + 1])
        for part in range(MAX_DISTANCE + 1)
    ]


def _verify_candidates(batches: Batches, max_distance: int) -> Batches:
    """Compare pairs within each bucket and link each fingerprint to its component's minimum."""
    for batch in batches:
        buckets = batch.column("members")
        values = buckets.flatten().to_numpy()
        sizes = buckets.value_lengths().to_numpy()
        nodes, node_idx = np.unique(values, return_inverse=True)
        roots = np.arange(len(nodes))
        left = np.arange(len(values))
        bucket_end = np.repeat(np.cumsum(sizes), sizes)
        for offset in count(1):
            left = left[left + offset < bucket_end[left]]
            if len(left) == 0:
                break
            distances = np.bitwise_count(
                (values[left] ^ values[left + offset]).view(np.uint64)
            )
            matched = left[distances <= max_distance]
            roots = _union_sets(roots, node_idx[matched], node_idx[matched + offset])
        has_parent = roots != np.arange(len(nodes))
        yield pa.record_batch(
            [nodes[has_parent], nodes[roots[has_parent]]], _EDGES_SCHEMA
        )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge node pairs with union-find. ``roots`` maps each node to the smallest in its set."""
    while np.any(roots[left] != roots[right]):
        edge_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while np.any(roots != (grandparents := roots[roots])):
            roots = grandparents
    return roots


def _extract_bits(values: np.ndarray, start: int, width: int) -> np.ndarray:
    """Extract ``width`` bits of each value from bit ``start``, wrapping around after bit 63."""
    unsigned = values.view(np.uint64)
    rotated = unsigned >> np.uint64(start) | unsigned << np.uint64(-start % 64)
    return rotated.view(np.int64) & (2**width - 1)


def _bit_mask(start: int, width: int) -> int:
    """Return a mask of ``width`` bits from bit ``start``, as a signed 64-bit integer."""
    mask = (2**width - 1) << start
    return mask - 2**64 if mask >= 2**63 else mask


def _long_array(values: Sequence[int]) -> Column:
    return F.array(*(F.lit(value).cast("bigint") for value in values))
