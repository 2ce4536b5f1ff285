"""Group near-duplicate documents by their SimHash fingerprints (Charikar, 2002).

Texts are scanned once to compute fingerprints. The fingerprints are then deduplicated, so exact
copies add no work to the similarity search.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marketloom.llm.batches import SLICE_BYTES, map_texts
from marketloom.llm.columns import row_key, deduplicate_with_key
from marketloom.llm.hamming import MAX_DISTANCE, find_hamming_edges
from marketloom.operators.components import connected_components
from marketloom.operators.joins import join_skewed
from marketloom.session import checkpoint

SHINGLE_WORDS = 3
HASH_SEED = 42

_WHITE_SPACE = re.compile(rb"\s")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one row per document with its ``doc_id``, :func:`fingerprint` and ``component_id``.

    Documents are connected if the Hamming distance between their fingerprints is at most
    ``max_distance``. ``component_id`` is the smallest ``doc_id`` in the connected component.

    Null texts and texts without words have fingerprint 0 and are matched like any other. Long
    texts are not truncated, and duplicate rows are preserved. A row with a null ``doc_id`` can
    connect other rows but never supplies the id, so a group of only such rows has a null
    ``component_id``. Other columns are ignored, and empty input returns no rows.
    """
    hashes = _compute_fingerprints(docs.select("doc_id", "text"), shingle_words)
    labelled = join_skewed(
        hashes, _find_group_representatives(hashes, max_distance), "fingerprint"
    )
    return labelled.selectExpr(
        "key.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest ``doc_id`` is kept, with ties broken by row hash.
    """
    groups = _find_group_representatives(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    representative_keys = groups.filter("first = leader").select(
        F.col("leader").alias("key")
    )
    return (
        deduplicate_with_key(docs)
        .join(representative_keys, "key", "semi")
        .select("row.*")
    )


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in over half of its shingles' XXH64 hashes.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces.
    Repeated shingles count each time. A text with fewer words forms a single shingle, and a text
    with no words hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def hash_batch(texts: pa.Array) -> pa.Array:
        lowercased = (text.lower() for text in texts.cast(pa.binary()).to_pylist())
        return pa.array(
            [
                _bitwise_majority(_iter_shingle_blocks(text, shingle_words))
                for text in lowercased
            ],
            pa.int64(),
        )

    return map_texts(text, hash_batch, pa.int64())


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    return checkpoint(docs.select(row_key(docs).alias("key"), fingerprint_col))


def _find_group_representatives(hashes: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct fingerprint to its min row key (``first``) and its group's (``leader``)."""
    nodes = checkpoint(hashes.groupBy("fingerprint").agg(F.min("key").alias("first")))
    components = connected_components(
        find_hamming_edges(nodes.select("fingerprint"), max_distance)
    )
    joined = nodes.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    joined = joined.withColumn("component", F.coalesce("component", "fingerprint"))
    representatives = joined.groupBy("component").agg(F.min("first").alias("leader"))
    return join_skewed(joined, representatives, "component").drop("component")


def _iter_shingle_blocks(text: bytes, width: int) -> Iterator[Iterable[bytes]]:
    """Yield shingles in blocks to avoid holding all the words of a long text in memory."""
    words, start, too_short = [], 0, True
    while start < len(text):
        delimiter = _WHITE_SPACE.search(text, start + SLICE_BYTES)
        stop = delimiter.end() if delimiter else len(text)
        words = words[max(len(words) - width + 1, 0) :] + text[start:stop].split()
        start = stop
        too_short = too_short and len(words) < width
        yield map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    if too_short and words:
        yield [b" ".join(words)]


def _bitwise_majority(blocks: Iterable[Iterable[bytes]]) -> int:
    bit_counts, n_hashes = np.zeros(64, np.int64), 0
    for shingles in blocks:
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little")
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
        n_hashes += len(hashes)
    return int(np.packbits(2 * bit_counts > n_hashes, bitorder="little").view("<i8")[0])
