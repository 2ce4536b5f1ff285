"""Filter out repetitive and incompressible texts by their Zstandard compression ratio.

The compression ratio of prose lies in a narrow band that decreases with text length. Boilerplate
and looping text fall below it; encoded data and noise fall above. Fixed-size chunks are also
checked, to catch documents whose good and bad parts average out. A first pass raises the band's
lower bound to what is typical for each language and length in the corpus. Each task then
evaluates its own rows, so no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.llm.batches import map_texts
from marketloom.llm.columns import text_or_empty
from marketloom.llm.peer_floors import (
    PEER_GROUP_COLUMNS,
    length_class,
    compute_peer_floors,
)
from marketloom.operators.joins import broadcast_if_small

# (length in UTF-8 bytes, min ratio, max ratio), where ratio is compressed size / original size.
COMPRESSION_BANDS = (
    (16, 0.50, 2.00),
    (64, 0.45, 1.30),
    (128, 0.40, 1.15),
    (256, 0.35, 1.00),
    (512, 0.30, 0.88),
    (1024, 0.26, 0.78),
    (2048, 0.23, 0.72),
    (4096, 0.21, 0.68),
    (16384, 0.17, 0.62),
    (65536, 0.14, 0.58),
)

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 5
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRICS_TYPE = pa.struct(
    dict.fromkeys(_COUNT_COLUMNS, pa.int64())
    | {"base_failed": pa.bool_(), "kept": pa.bool_(), "reason": pa.string()}
    | dict.fromkeys(("ratio", "repetitive_share", "incompressible_share"), pa.float64())
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a text must meet to pass the quality filter.

    Ratio bounds are interpolated on a log scale between the lengths in ``bands`` and clamped
    outside that range. A text also fails if more than ``max_chunk_share`` of its bytes are in
    chunks below their band, or in chunks above it; or if its ratio is more than
    ``peer_deviations`` standard deviations below that of its peer group (same language and length
    class). Set ``peer_deviations`` to ``None`` to evaluate each text independently, in one pass.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    bands: Sequence[tuple[int, float, float]] = COMPRESSION_BANDS
    chunk_bytes: int = 2048
    max_chunk_share: float = 0.3
    level: int = 3
    peer_deviations: float | None = 4.0

    def band_at(self, sizes: np.ndarray) -> list[np.ndarray]:
        """Return the lower and upper compression ratio bounds for each size."""
        lengths, *bounds = np.array(self.bands).T
        return [
            np.interp(np.log(np.maximum(sizes, 1)), np.log(lengths), bound)
            for bound in bounds
        ]

    def side_of_band(
        self, sizes: np.ndarray, compressed_sizes: np.ndarray
    ) -> np.ndarray:
        """Return -1 for each text below its band, 1 for each above it, and 0 otherwise."""
        low, high = self.band_at(sizes)
        # Below the smallest band length, the frame header dominates the compressed size.
        is_above = compressed_sizes > high * np.maximum(sizes, self.bands[0][0])
        return is_above.astype(int) - (compressed_sizes < low * sizes)


def measure_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return one row per document with its ``doc_id``, quality metrics and ``kept`` flag.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points,
    ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate
    an earlier line, and ``n_repeat_words`` the words covered by 5-grams that occur more than
    once. ``base_failed`` flags too few words or too many repeated words. ``ratio`` is compressed
    size divided by original size, and ``reason`` is the rejection reason, if any.

    Null and empty texts have no words and a null ratio, and are rejected. Long texts are not
    truncated, and a value exactly at a threshold passes. Duplicate rows each get the same result,
    and null ids have no effect. Texts with a null, empty or missing ``lang`` are grouped as one
    language. Other columns are ignored, and empty input returns no rows.
    """
    return _with_quality_metrics(docs, rules).select("row.doc_id", "measures.*")


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that :func:`measure_quality` marks as ``kept``, with all their columns."""
    return _with_quality_metrics(docs, rules).filter("measures.kept").select("row.*")


def _with_quality_metrics(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return each input row as a ``row`` struct, with its metrics in a ``measures`` struct."""
    language = text_or_empty("lang") if "lang" in docs.columns else F.lit("")
    size = F.octet_length(text_or_empty())
    df = docs.select(
        F.struct("*").alias("row"), language.alias("language"), length_class(size)
    )
    metrics = map_texts(
        "row.text", partial(_evaluate_quality, rules=rules), _METRICS_TYPE
    ).alias("measures")
    if rules.peer_deviations is None:
        return df.select("row", metrics)

    floors = broadcast_if_small(_compute_floors(df, rules))
    with_metrics = df.join(floors, PEER_GROUP_COLUMNS, "left").select(
        "row", "floor", metrics
    )
    is_below_floor = F.col("measures.ratio") < F.col("floor")
    reason = F.coalesce("measures.reason", F.when(is_below_floor, "below_peers"))
    final_metrics = (
        F.col("measures").withField("kept", reason.isNull()).withField("reason", reason)
    )
    return with_metrics.select("row", final_metrics.alias("measures"))


def _compute_floors(df: DataFrame, rules: QualityRules) -> DataFrame:
    def compute_ratios(texts: pa.Array) -> pa.Array:
        sizes, compressed_sizes = _sizes(
            texts.cast(pa.binary()).to_pylist(), rules.level
        )
        return pa.array(compressed_sizes / np.maximum(sizes, 1))

    ratio = map_texts("row.text", compute_ratios, pa.float64()).alias("ratio")
    ratios = df.filter(text_or_empty("row.text") != "").select(
        *PEER_GROUP_COLUMNS, ratio
    )
    return compute_peer_floors(
        ratios, rules.peer_deviations, trend=lambda sizes: rules.band_at(sizes)[1]
    )


def _evaluate_quality(texts: pa.Array, rules: QualityRules) -> pa.Array:
    encoded = texts.cast(pa.binary()).to_pylist()
    metrics = _compute_word_counts(texts)
    metrics["n_symbols"] = [
        len(text) - len(text.translate(None, _SYMBOLS)) for text in encoded
    ]
    metrics["n_dup_lines"] = [_count_duplicate_lines(text) for text in encoded]
    ratio, band_side, repetitive_share, incompressible_share = _measure_compression(
        encoded, rules
    )

    n_words = metrics["n_words"]
    n_repeat_words = metrics["n_repeat_words"]
    failures = {
        "few_words": n_words < rules.min_words,
        "repeated_words": 100 * n_repeat_words > rules.max_repeat_percent * n_words,
        "repetitive": band_side < 0,
        "incompressible": band_side > 0,
        "repetitive_chunks": repetitive_share > rules.max_chunk_share,
        "incompressible_chunks": incompressible_share > rules.max_chunk_share,
    }
    reason = np.select(list(failures.values()), list(failures), "")
    metrics |= {
        "base_failed": failures["few_words"] | failures["repeated_words"],
        "kept": reason == "",
        "reason": pa.array(reason, mask=reason == ""),
        "ratio": pa.array(ratio, mask=np.isnan(ratio)),
        "repetitive_share": repetitive_share,
        "incompressible_share": incompressible_share,
    }
    return pa.RecordBatch.from_pydict(
        metrics, pa.schema(_METRICS_TYPE)
    ).to_struct_array()


def _measure_compression(
    texts: Sequence[bytes], rules: QualityRules
) -> tuple[np.ndarray, ...]:
    """Return each text's ratio, band side, and byte shares of chunks below and above their band."""
    sizes, compressed_sizes = _sizes(texts, rules.level)
    step = rules.chunk_bytes
    chunks = [
        text[start : start + step]
        for text in texts
        for start in range(0, len(text), step)
    ]
    chunk_sizes = _sizes(chunks, rules.level)
    doc_idx = np.repeat(np.arange(len(texts)), -(-sizes // step))
    sides = rules.side_of_band(*chunk_sizes)
    share_below, share_above = (
        np.bincount(doc_idx, chunk_sizes[0] * (sides == side), len(texts))
        / np.maximum(sizes, 1)
        for side in (-1, 1)
    )
    ratio = compressed_sizes / np.where(sizes > 0, sizes, np.nan)
    return ratio, rules.side_of_band(sizes, compressed_sizes), share_below, share_above


def _sizes(texts: Sequence[bytes], level: int) -> np.ndarray:
    """Return a 2 x n array of the original and compressed size of each text, in bytes."""
    compress = zstandard.ZstdCompressor(level=level, write_content_size=False).compress
    return (
        np.array([(len(text), len(compress(text))) for text in texts]).reshape(-1, 2).T
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _compute_word_counts(texts: pa.Array) -> dict[str, Sequence]:
    tokens = pc.ascii_split_whitespace(texts)
    lengths = pc.utf8_length(tokens.flatten()).to_numpy()
    is_word = lengths > 0
    doc_idx = pc.list_parent_indices(tokens).to_numpy()[is_word]
    word_ids = tokens.flatten().dictionary_encode().indices.to_numpy()[is_word]

    def sum_per_doc(weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(doc_idx, weights, len(texts)).astype(np.int64)

    return {
        "n_words": sum_per_doc(),
        "word_chars": sum_per_doc(lengths[is_word]),
        "n_repeat_words": sum_per_doc(
            _mark_repeated_ngrams(_factorize_pairs(doc_idx, word_ids))
        ),
    }


def _mark_repeated_ngrams(word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words in repeated n-grams. Word ids must not be shared across texts.

    Two overlapping n-grams uniquely identify a longer one, so there is no risk of hash collisions.
    """
    ngram_ids, width = word_ids, 1
    while width < _REPEAT_WINDOW:
        step = min(width, _REPEAT_WINDOW - width)
        ngram_ids = _factorize_pairs(ngram_ids[:-step], ngram_ids[step:])
        width = width + step
    is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
    word_mask = np.zeros(len(word_ids), bool)
    for offset in range(_REPEAT_WINDOW):
        word_mask[offset : offset + len(is_repeated)] |= is_repeated
    return word_mask


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Encode each distinct ``(first, second)`` pair as a dense integer id."""
    return (
        pa.array(first.astype(np.int64) << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )
