"""Work on Arrow batches inside a task, in portions of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from marketloom.llm.columns import text_or_empty

T = TypeVar("T")
Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 2**20


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array without nulls, and the edges of its values there."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    edges = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return np.frombuffer(data or b"", np.uint8)[edges[0] : edges[-1]], edges - edges[0]


def from_byte_view(data: np.ndarray, edges: np.ndarray) -> pa.BinaryArray:
    """The reverse of :func:`byte_view`: the stretches of bytes between neighbouring edges."""
    buffers = [None, pa.array(edges, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, buffers)


def slice_by_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> list[slice]:
    """Cut an array into even parts, each of at most ``limit`` bytes plus one text."""
    _, edges = byte_view(texts)
    marks = np.linspace(0, edges[-1], edges[-1] // limit + 1, endpoint=False)
    cuts = sorted({*np.searchsorted(edges, marks).tolist(), len(texts)})
    return [slice(start, stop) for start, stop in pairwise(cuts)]


def chunk_by_size(
    items: Iterable[T], size_of: Callable[[T], int], limit: int
) -> Iterator[Iterator[T]]:
    """Cut a stream into runs whose sizes add up to at most ``limit``, or that hold one item."""
    run = used = 0

    def run_of(item: T) -> int:
        nonlocal run, used
        size = size_of(item)
        if used and used + size > limit:
            run, used = run + 1, 0
        used += size
        return run

    return (members for _, members in groupby(items, run_of))


def batch_to_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """The rows of a batch as tuples."""
    return zip(*(column.to_pylist() for column in batch.columns))


def rows_to_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """The reverse of :func:`rows_in`."""
    return pa.RecordBatch.from_struct_array(pa.array(list(rows), pa.struct(schema)))


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Stream each partition through a function that yields batches of an Arrow schema."""
    return rows.mapInArrow(function, from_arrow_schema(schema))


def map_texts(
    text: Column | str, function: Callable[[pa.Array], pa.Array], result: pa.DataType
) -> Column:
    """A column computed from whole texts, a slice at a time. Null counts as the empty text."""

    @F.arrow_udf(from_arrow_type(result))
    def over_slices(texts: pa.Array) -> pa.Array:
        parts = [function(texts[part]) for part in slice_by_bytes(texts)]
        return pa.chunked_array(parts, result).combine_chunks()

    return over_slices(text_or_empty(text))
