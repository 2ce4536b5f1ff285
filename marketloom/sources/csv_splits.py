"""Merge CSV lines into records within each input split, without a shuffle.

A split may start inside a quoted field, but its first unambiguous line with quotes determines the
quote state. From there all record boundaries are known, and only the lines of a trailing
incomplete record are left unmerged.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

_OUTPUT_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "slice": pa.int64(),
        "line_no": pa.int64(),
        "line_text": pa.string(),
    }
)
# Quote state: whether a quoted field is open between two lines.
_CLOSED, _OPEN, _UNKNOWN = 0.0, 1.0, np.nan


def merge_lines_within_splits(lines_df: DataFrame) -> DataFrame:
    """Return complete records (null ``line_no``) and unmerged lines numbered from 0 per ``slice``.

    ``lines_df`` must be in file order and have ``swaps``, ``sets`` and ``closes`` columns. The
    unmerged lines, which include each file's first line, assemble into the same records with or
    without the merged lines.
    """
    return lines_df.mapInArrow(_merge_line_batches, from_arrow_schema(_OUTPUT_SCHEMA))


def _merge_line_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current_split, offset, state = None, 0, _UNKNOWN
    for lines in _slice_at_split_boundaries(batches):
        split_key = (lines["file_name"][0].as_py(), lines["slice"][0].as_py())
        if split_key != current_split:
            current_split = split_key
            offset = 0
            state = _CLOSED if split_key[1] == 0 else _UNKNOWN
        states = _states(lines, state)
        boundaries = np.flatnonzero(states == _CLOSED)
        boundaries = boundaries[boundaries + offset > 0]
        start, stop = (boundaries[0], boundaries[-1]) if len(boundaries) else (0, 0)
        if start < stop:
            records = _assemble_records(
                lines.slice(start, stop - start), states[start:stop]
            )
            yield _build_record_batch(
                split_key, pa.nulls(len(records), pa.int64()), records
            )
        unmerged_idx = np.r_[:start, stop : len(lines)]
        yield _build_record_batch(
            split_key,
            pa.array(unmerged_idx + offset),
            lines["line_text"].take(unmerged_idx),
        )
        offset, state = offset + len(lines), states[-1]


def _slice_at_split_boundaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that each contains lines from a single split."""
    for batch in filter(len, batches):
        file_names = batch["file_name"]
        slices = batch["slice"].to_numpy()
        file_changed = pc.not_equal(file_names[1:], file_names[:-1]).to_numpy(
            zero_copy_only=False
        )
        boundaries = np.flatnonzero(file_changed | (np.diff(slices) != 0)) + 1
        for start, stop in pairwise([0, *boundaries, len(batch)]):
            yield batch.slice(start, stop - start)


def _states(lines: pa.RecordBatch, initial_state: float) -> np.ndarray:
    """Return the quote state before each line and after the last one.

    Each state is the last explicitly set state plus the toggles since, modulo 2.
    """
    toggle_counts = np.r_[0, np.cumsum(lines["swaps"].to_numpy())]
    anchors = (
        np.r_[initial_state, lines["sets"].to_numpy(zero_copy_only=False)]
        + toggle_counts
    )
    return (_forward_fill(anchors) + toggle_counts) % 2


def _assemble_records(lines: pa.RecordBatch, states_before: np.ndarray) -> pa.Array:
    """Append each line to the previous one if it continues a quoted field that will be closed."""
    closes = lines["closes"].cast(pa.float64()).to_numpy(zero_copy_only=False)
    is_continuation = (states_before == _OPEN) & (
        _forward_fill(closes[::-1])[::-1] == 1
    )
    offsets = np.r_[np.flatnonzero(~is_continuation), len(lines)]
    texts = lines["line_text"].cast(pa.string())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, texts), "\n")


def _forward_fill(values: np.ndarray) -> np.ndarray:
    """Replace each NaN with the last preceding non-NaN value, if any."""
    return values[
        np.maximum.accumulate(np.where(np.isnan(values), 0, np.arange(len(values))))
    ]


def _build_record_batch(
    split_key: tuple[str, int], line_numbers: pa.Array, texts: pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        [*(pa.repeat(key, len(texts)) for key in split_key), line_numbers, texts],
        _OUTPUT_SCHEMA,
    )
