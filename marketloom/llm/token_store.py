"""Store token ids in flat binary files, with Elias-Fano encoded document offsets.

``NAME.ids`` holds the token ids of consecutive documents as little-endian integers: 16-bit if the
vocabulary fits, otherwise 32-bit. ``NAME.index`` holds two Elias-Fano sequences: the document
offsets in that file, from 0 to its length, and each ``doc_id`` relative to the first. Together
they take about two bytes per document instead of sixteen. Concatenated in file name order, the
files form a single array of all token ids.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketloom.llm.batches import (
    SLICE_BYTES,
    Batches,
    rows_to_batch,
    map_batches,
    chunk_by_size,
)
from marketloom.llm.columns import text_or_empty, cast_id_to_long
from marketloom.llm.elias_fano import EliasFano
from marketloom.llm.shards import (
    SHARD_BYTES,
    ShardFolder,
    repartition_by_shard,
    compute_range_bounds,
    range_key,
    range_partition_and_sort,
)
from marketloom.llm.tokens import TOKEN_ID_DTYPE, Encoder, broadcast_tokenizer
from marketloom.operators.ordered import OrderedScan
from marketloom.session import checkpoint
from marketloom.sources.task_files import create_file, open_file

FILE_TOKENS = 2**28

# Each document counts as at least this many tokens, so the file limit also bounds the index size.
_MIN_TOKENS = 256
_FILES_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "part": pa.int32(),
        "name": pa.string(),
        "n_docs": pa.int64(),
        "n_tokens": pa.int64(),
        "first_doc_id": pa.int64(),
        "last_doc_id": pa.int64(),
    }
)
_DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    shard_bytes: int = SHARD_BYTES,
    file_tokens: int = FILE_TOKENS,
) -> None:
    """Tokenize each ``text``, append ``end_id`` and write the ids in ascending ``doc_id`` order.

    Each task writes a range partition of about ``shard_bytes`` of text, rolling over to a new file
    before exceeding ``file_tokens``. The output is deterministic.

    Null or empty text produces only ``end_id``, and long text is never truncated. Every row is
    written, with null ``doc_id`` values last. Rows with the same id are ordered by the XXH64 hash
    of their text, so they can be split across tasks. Other columns are ignored, and empty input
    produces no files.
    """
    folder = ShardFolder(docs.sparkSession, path)
    folder.begin()
    uri = folder.uri
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    max_token_id = max(
        end_id, *Tokenizer.from_str(tokenizer.value).get_vocab().values()
    )
    storage_dtype = "<u2" if max_token_id < 2**16 else "<u4"

    def write_shards(batches: Batches) -> Batches:
        documents = Encoder(tokenizer.value).documents(batches, end_id)
        for shard, shard_rows in groupby(documents, itemgetter(0)):
            for part, file_docs in enumerate(
                _split_into_files((row[1:] for row in shard_rows), file_tokens)
            ):
                name = f"tokens-{shard:05}-{part:05}"
                file_stats = _write_file(uri, name, file_docs, storage_dtype)
                yield rows_to_batch([(shard, part, name, *file_stats)], _FILES_SCHEMA)

    texts = docs.select(cast_id_to_long("doc_id"), text_or_empty().alias("text"))
    tiebreaker = F.xxhash64("text")
    sizes = checkpoint(
        texts.select(range_key("doc_id", tiebreaker), F.octet_length("text") + 1)
    )
    sorted_df = range_partition_and_sort(
        texts, "doc_id", tiebreaker, compute_range_bounds(sizes, shard_bytes), ["text"]
    )
    files = map_batches(
        sorted_df.select("shard", "doc_id", "text"), write_shards, _FILES_SCHEMA
    )
    folder.commit(files, {"id_type": storage_dtype, "end_id": end_id})


def read_token_store(
    spark: SparkSession, path: str, doc_id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read one row per document, optionally limited to the inclusive ``doc_id_range``.

    ``start`` is the document's global token offset. ``ids`` holds its ``n_tokens`` token ids as
    little-endian 32-bit integers. A range query reads only the relevant parts of matching files.
    """
    folder = ShardFolder(spark, path)
    uri = folder.uri
    storage_dtype = np.dtype(folder.manifest()["id_type"])
    scan = OrderedScan(keys=[], order=["part"], sums=["n_tokens"])
    files = scan.over_slices(folder.files(), "shard")
    files = files.select(
        *_FILES_SCHEMA.names, F.expr("running_n_tokens - n_tokens AS start")
    )
    if doc_id_range:
        min_id, max_id = doc_id_range
        files = files.filter(
            (F.col("last_doc_id") >= min_id) & (F.col("first_doc_id") <= max_id)
        )

    def read_files(batches: Batches) -> Batches:
        for batch in batches:
            for file in batch.to_pylist():
                documents = _read_file(uri, file, storage_dtype, doc_id_range)
                for chunk in chunk_by_size(
                    documents, lambda document: len(document[3]), SLICE_BYTES
                ):
                    yield rows_to_batch(chunk, _DOCUMENTS_SCHEMA)

    return map_batches(repartition_by_shard(files), read_files, _DOCUMENTS_SCHEMA)


def _split_into_files(
    documents: Iterable[tuple], file_tokens: int
) -> Iterator[Iterator[tuple]]:
    """Split documents into files by token count, separating null ids as the index is numeric."""
    for _, group in groupby(documents, lambda document: document[0] is None):
        yield from chunk_by_size(
            group, lambda document: max(len(document[1]), _MIN_TOKENS), file_tokens
        )


def _write_file(
    uri: str, name: str, documents: Iterable[tuple], storage_dtype: str
) -> tuple:
    doc_ids, boundaries = [], [0]
    with create_file(uri, f"{name}.ids") as stream:
        for doc_id, ids in documents:
            stream.write(ids.astype(storage_dtype).tobytes())
            doc_ids.append(doc_id)
            boundaries.append(boundaries[-1] + len(ids))
    first_id, last_id = doc_ids[0], doc_ids[-1]
    relative_ids = [0 if first_id is None else doc_id - first_id for doc_id in doc_ids]
    with create_file(uri, f"{name}.index") as stream:
        for values in (boundaries, relative_ids):
            stream.write(EliasFano.encode(np.array(values, np.uint64)).to_bytes())
    return len(doc_ids), boundaries[-1], first_id, last_id


def _read_file(
    uri: str,
    file: dict[str, Any],
    storage_dtype: np.dtype,
    doc_id_range: tuple[int, int] | None,
) -> Iterator[tuple]:
    with open_file(uri, f"{file['name']}.index") as stream:
        boundaries = EliasFano.read(stream)
        relative_ids = EliasFano.read(stream)
    first_id = file["first_doc_id"]
    begin = 0
    end = len(relative_ids)
    if doc_id_range:
        begin = bisect_left(relative_ids, doc_id_range[0] - first_id)
        end = bisect_right(relative_ids, doc_id_range[1] - first_id)
    if begin >= end:
        return
    offsets = boundaries.select(begin, end + 1).tolist()
    with open_file(uri, f"{file['name']}.ids") as stream:
        if stream.size() != file["n_tokens"] * storage_dtype.itemsize:
            raise OSError(f"{file['name']}.ids does not have the size in the manifest")
        stream.seek(offsets[0] * storage_dtype.itemsize)
        reader = pa.BufferedInputStream(stream, SLICE_BYTES)
        for relative_id, (start, stop) in zip(
            relative_ids.select(begin, end), pairwise(offsets)
        ):
            ids = np.frombuffer(
                reader.read((stop - start) * storage_dtype.itemsize), storage_dtype
            )
            doc_id = None if first_id is None else first_id + int(relative_id)
            yield doc_id, file["start"] + start, len(ids), ids.astype(
                TOKEN_ID_DTYPE
            ).tobytes()
