"""Pseudonymize PII with a keyed, format-preserving permutation.

A pseudonym depends only on the key and the value. Equal values therefore get the same pseudonym
across documents, tasks and runs without a lookup table or a shuffle, and distinct values never
collide. This is not anonymisation: anyone with the key can recover the values, and value
frequencies remain visible.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.llm.batches import map_texts
from marketloom.llm.feistel import KeyedPermutation
from marketloom.llm.personal_formats import PII_FORMATS, PiiFormat

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_RESULT_TYPE = pa.struct({"text": pa.string(), "spans": _SPANS_TYPE})

# Every PII format has an anchor character within _MAX_ANCHOR_DISTANCE of its start.
_ANCHOR_PATTERN = re.compile("[0-9@]")
_MAX_ANCHOR_DISTANCE = 64


def pseudonymize(
    docs: DataFrame, key: bytes, kinds: Sequence[str] | None = None
) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms and record their offsets in ``pii_spans``.

    ``kinds`` selects from email, iban, card, ssn, ip, date and phone, and defaults to all. Values
    that fail validation, such as 30 February, are left unchanged. A pseudonym passes the same
    validation, has the same length as the original and never equals it. Each span has a ``kind``,
    a ``start`` and an exclusive ``end``, in code points. If matches overlap, the leftmost is used.

    Null and empty texts are returned unchanged with no spans, and long texts are not truncated.
    Rows are processed independently, so duplicate rows and null ids have no effect. All rows and
    other columns are preserved, an existing ``pii_spans`` column is overwritten, and empty input
    returns no rows.
    """
    return _rewrite_documents(docs, PiiRewriter(KeyedPermutation(key, 1), kinds))


def depseudonymize(
    docs: DataFrame, key: bytes, kinds: Sequence[str] | None = None
) -> DataFrame:
    """Reverse :func:`pseudonymize`, given the same key and kinds."""
    return _rewrite_documents(docs, PiiRewriter(KeyedPermutation(key, -1), kinds))


class PiiRewriter:
    """Detects PII in a text and applies a format-preserving permutation to each value."""

    def __init__(
        self, permutation: KeyedPermutation, kinds: Sequence[str] | None = None
    ) -> None:
        formats = [fmt for fmt in PII_FORMATS if kinds is None or fmt.kind in kinds]
        if kinds is not None and not 0 < len(formats) == len(set(kinds)):
            raise ValueError(f"choose kinds from {[fmt.kind for fmt in PII_FORMATS]}")
        self._shift = permutation
        self._formats = [(fmt, re.compile(fmt.pattern)) for fmt in formats]
        self._any_format = re.compile("|".join(fmt.pattern for fmt in formats))

    def rewrite(self, text: str) -> tuple[str, list[tuple[str, int, int]]]:
        """Return the rewritten text and the spans that were replaced."""
        parts, spans, last_end = [], [], 0
        for fmt, start, replacement in self._replacements(text):
            parts += [text[last_end:start], replacement]
            last_end = start + len(replacement)
            spans.append((fmt.kind, start, last_end))
        return "".join([*parts, text[last_end:]]), spans

    def _replacements(self, text: str) -> Iterator[tuple[PiiFormat, int, str]]:
        last_end = 0
        for start in self._starts(text):
            for fmt, pattern in self._formats if start >= last_end else ():
                match = pattern.match(text, start)
                if match and (replacement := fmt.replace(match[0], self._shift)):
                    yield fmt, start, replacement
                    last_end = match.end()
                    break

    def _starts(self, text: str) -> Iterator[int]:
        """Yield match start offsets. Only checks near anchors, which skips most of the text."""
        position = 0
        while anchor := _ANCHOR_PATTERN.search(text, position):
            for start in range(
                max(position, anchor.start() - _MAX_ANCHOR_DISTANCE), anchor.end()
            ):
                if self._any_format.match(text, start):
                    yield start
            position = anchor.end()


def _rewrite_documents(docs: DataFrame, rewriter: PiiRewriter) -> DataFrame:
    def rewrite_batch(texts: pa.Array) -> pa.Array:
        results = map(rewriter.rewrite, texts.to_pylist())
        return pa.array(
            [(text if spans else None, spans) for text, spans in results], _RESULT_TYPE
        )

    change_col = map_texts("text", rewrite_batch, _RESULT_TYPE).alias("change")
    columns = {
        name: F.col("row")[name] for name in docs.columns if name.lower() != "pii_spans"
    }
    columns["text"] = F.coalesce("change.text", columns["text"])
    columns["pii_spans"] = F.col("change.spans")
    rewritten = docs.select(F.struct("*").alias("row"), change_col)
    return rewritten.select(*(column.alias(name) for name, column in columns.items()))
