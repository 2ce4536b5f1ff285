"""Pack documents into fixed context windows using best-fit decreasing (Ding et al., 2024).

A document is split only if it exceeds the window. Each full-window piece becomes its own sequence,
and the remainder is added to a pool. Pooled pieces are assigned, longest first, to the open
sequence with the tightest fit. Each task packs only its own documents, so no text or tokens are
shuffled and input locality is preserved.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.llm.batches import (
    SLICE_BYTES,
    Batches,
    rows_to_batch,
    map_batches,
    chunk_by_size,
)
from marketloom.llm.columns import text_or_empty, cast_id_to_long
from marketloom.llm.stored_order import with_stored_row_number
from marketloom.llm.tokens import TOKEN_ID_DTYPE, Encoder, broadcast_tokenizer

CONTEXT_WINDOW = 1024
POOL_TOKENS = 2**24
# Smaller partitions are coalesced, because packing is inefficient with only a few documents.
MIN_TASK_DOCUMENTS = 2048

# Each task allocates sequence ids from a disjoint range.
_SEQUENCES_PER_TASK = 2**32
# Upper bound on tokens per document, since a Spark string always has fewer bytes than this.
_MAX_DOCUMENT_TOKENS = 2**31
# Approximate memory overhead of a piece beyond its token ids, measured in tokens.
_PIECE_OVERHEAD = 64
_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
    }
)
_NUMBERED_PIECES_SCHEMA = _PIECES_SCHEMA.append(pa.field("row_no", pa.int64()))


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    window: int = CONTEXT_WINDOW,
    eos_id: int = 0,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Pack documents into sequences of at most ``window`` tokens, returning one row per piece.

    Each ``text`` is tokenized and terminated with ``eos_id``, giving ``doc_tokens`` tokens. A piece
    stores ``length`` tokens from ``start`` as little-endian 32-bit integers in ``ids``, and sits at
    ``offset`` in sequence ``sequence_id``. Pieces are contiguous, but sequence ids may have gaps.
    ``pool_tokens`` bounds memory use per task.

    Null or empty text yields only ``eos_id``. All rows are packed, including duplicates and rows
    with a null ``doc_id``. Equal-length pieces are ordered by ``doc_id``, so task retries are
    deterministic. Other columns are ignored, and empty input gives an empty result.
    """
    _validate_window(window)
    texts = docs.select(cast_id_to_long("doc_id"), text_or_empty().alias("text"))
    sorted_texts = texts.coalesce(_get_max_tasks(docs)).sortWithinPartitions(
        "doc_id", "text"
    )
    rows = sorted_texts.select(F.spark_partition_id(), "doc_id", "text")
    pack_fn = partial(_pack_by_task, window=window, pool_tokens=pool_tokens)
    return _encode_and_pack(rows, tokenizer_file, eos_id, pack_fn, _PIECES_SCHEMA)


def pack_in_stored_order(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    window: int = CONTEXT_WINDOW,
    eos_id: int = 0,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Pack like :func:`pack_documents`, preserving a Parquet table's order (e.g. a curriculum).

    Each piece also carries its document's ``row_no``, which distinguishes duplicate rows.
    ``sequence_id`` increases with the row number of the sequence's first piece. Its other pieces
    come from the same pool, so they are at most ``pool_tokens / 64`` rows away.

    If rows have no unique position in Parquet files, this falls back to :func:`pack_documents`
    with a null ``row_no``.
    """
    _validate_window(window)
    numbered = with_stored_row_number(
        docs, cast_id_to_long("doc_id"), text_or_empty().alias("text")
    )
    if numbered is None:
        pieces = pack_documents(docs, tokenizer_file, window, eos_id, pool_tokens)
        return pieces.withColumn("row_no", F.lit(None).cast("bigint"))
    rows = numbered.coalesce(_get_max_tasks(docs)).sortWithinPartitions("row_no")
    pack_fn = partial(_pack_by_row, window=window, pool_tokens=pool_tokens)
    return _encode_and_pack(
        rows, tokenizer_file, eos_id, pack_fn, _NUMBERED_PIECES_SCHEMA
    )


def build_padded_sequences(
    pieces: DataFrame, window: int = CONTEXT_WINDOW, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``ids``, unpadded ``length`` and piece ``offsets``.

    A sequence is padded to ``window`` unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "parts"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces
    )
    length = F.col("length")
    padded_bytes = (
        F.when(F.bit_count(length) == 1, length).otherwise(window)
        * TOKEN_ID_DTYPE.itemsize
    )
    concatenated = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated,
        padded_bytes.cast("int"),
        F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        padded_ids.alias("ids"),
        "length",
        F.col("parts.offset").alias("offsets"),
    )


def _validate_window(window: int) -> None:
    if window < 1:
        raise ValueError("a window holds at least one token")


def _get_max_tasks(docs: DataFrame) -> int:
    return min(docs.count() // MIN_TASK_DOCUMENTS + 1, np.iinfo(np.int32).max)


def _encode_and_pack(
    rows: DataFrame,
    tokenizer_file: str | None,
    eos_id: int,
    pack_fn: Callable[[Iterator[tuple]], Iterator[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    """Stream (partition or row number, id, text) rows through the tokenizer and ``pack_fn``."""
    tokenizer = broadcast_tokenizer(rows.sparkSession, tokenizer_file)

    def pack_batches(batches: Batches) -> Batches:
        pieces = pack_fn(Encoder(tokenizer.value).documents(batches, eos_id))
        for chunk in chunk_by_size(pieces, lambda piece: len(piece[3]), SLICE_BYTES):
            yield rows_to_batch(chunk, schema)

    return map_batches(rows, pack_batches, schema)


def _split_into_pools(
    documents: Iterable[tuple], pool_tokens: int
) -> Iterator[Iterator[tuple]]:
    return chunk_by_size(
        documents, lambda row: len(row[2]) + _PIECE_OVERHEAD, pool_tokens
    )


def _pack_by_task(
    documents: Iterator[tuple], window: int, pool_tokens: int
) -> Iterator[tuple]:
    for partition_id, partition_docs in groupby(documents, itemgetter(0)):
        sequence_ids = count(partition_id * _SEQUENCES_PER_TASK)
        for pool in _split_into_pools(partition_docs, pool_tokens):
            yield from pack_pool((row[1:] for row in pool), window, sequence_ids)


def _pack_by_row(
    documents: Iterator[tuple], window: int, pool_tokens: int
) -> Iterator[tuple]:
    """Pack rows, deriving each sequence id from its first piece. Pools never span distant files."""
    pool_rows = pool_tokens // _PIECE_OVERHEAD + 1
    ids_per_row = _MAX_DOCUMENT_TOKENS // window + 1
    for _, group in groupby(documents, lambda row: row[0] // pool_rows):
        for pool in _split_into_pools(group, pool_tokens):
            pieces = pack_pool(((row[:2], row[2]) for row in pool), window, count())
            global_ids = {}
            for (row_no, doc_id), start, *payload, local_id, offset in pieces:
                sequence_id = global_ids.setdefault(
                    local_id, row_no * ids_per_row + start // window
                )
                yield doc_id, start, *payload, sequence_id, offset, row_no


def pack_pool(
    documents: Iterable[tuple[object, np.ndarray]],
    window: int,
    sequence_ids: Iterator[int],
) -> Iterator[tuple]:
    """Pack one pool of documents, yielding pieces in the schema of :func:`pack_documents`."""
    remainders = []
    for doc_id, token_ids in documents:
        for start in range(0, len(token_ids), window):
            chunk = token_ids[start : start + window]
            piece = (doc_id, start, len(chunk), chunk.tobytes(), len(token_ids))
            if len(chunk) == window:
                yield *piece, next(sequence_ids), 0
            else:
                remainders.append(piece)

    sequences = OpenSequences(window)
    for piece in sorted(remainders, key=itemgetter(2), reverse=True):
        length = piece[2]
        sequence_id, capacity = sequences.take_tightest(length) or (
            next(sequence_ids),
            window,
        )
        yield *piece, sequence_id, window - capacity
        sequences.add(sequence_id, capacity - length)


class OpenSequences:
    """Partially filled sequences, indexed by remaining capacity.

    A segment tree has one leaf per capacity, and each node stores the maximum capacity of any
    sequence in its subtree. Lookups are O(log window) regardless of how many sequences are open.
    """

    def __init__(self, window: int) -> None:
        self._leaves = 1 << window.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._by_room: dict[int, list[int]] = {}

    def add(self, sequence_id: int, capacity: int) -> None:
        """Add a sequence if it has remaining capacity."""
        if capacity:
            self._by_room.setdefault(capacity, []).append(sequence_id)
            self._update(capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for ``length``. Return its id and capacity, or ``None``."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        capacity = node - self._leaves
        sequence_id = self._by_room[capacity].pop()
        self._update(capacity)
        return sequence_id, capacity

    def _update(self, capacity: int) -> None:
        tree = self._most_room
        node = self._leaves + capacity
        max_capacity = capacity if self._by_room[capacity] else 0
        while node and tree[node] != max_capacity:
            tree[node] = max_capacity
            max_capacity = max(max_capacity, tree[node ^ 1])
            node //= 2
