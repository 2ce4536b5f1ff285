"""Find and redact credentials using a single automaton for all rules.

One backward pass over the bytes finds the start offset of every match of every rule, so adding
rules does not add passes. Forward matching runs only from those offsets, to find the bounds of
each secret. Each task scans its own rows, so there is no shuffle.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.llm.automaton import SEPARATOR, compile_matcher, compile_start_finder
from marketloom.llm.batches import SLICE_BYTES, map_texts

PLACEHOLDER = "[REDACTED]"

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class SecretRule:
    """A ``secret`` pattern and the ``context`` pattern that must immediately precede it.

    Both match greedily and must be followed by the literal ``closing``. A rule's matches are found
    left to right without overlap, and secrets shorter than ``min_length`` characters are then
    dropped. Filtering afterwards keeps the automaton smaller than counted repetition would.

    A span covers only the secret, unless ``spans_context`` is set to include the context.
    """

    kind: str
    secret: str
    min_length: int = 1
    context: str = ""
    closing: str = ""
    spans_context: bool = False


# Credential assignments, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        8,
        context=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# The published formats of widely used credentials.
FORMAT_RULES = (
    SecretRule("github", r"(gh[opsur]|github_pat)_[A-Za-z0-9_]+", 40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 24),
    SecretRule("google", r"AIza[A-Za-z0-9_-]+", 39),
    SecretRule("stripe", r"[rs]k_(live|test)_[A-Za-z0-9]+", 24),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*"),
    SecretRule(
        "bearer", r"[A-Za-z0-9._~+/-]+=*", 16, r"(?i:authorization: *(bearer|basic) +)"
    ),
    SecretRule("url_password", r"[^\s/?#@]+", context=r"://[^\s/?#@:]+:", closing="@"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(-?[\w\s+/=:,\\])*-----END [A-Z ]*PRIVATE KEY-----",
    ),
)
RULES = BASE_RULES + FORMAT_RULES


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return one row per document with its ``doc_id`` and the ``spans`` of secrets in ``text``.

    Each span has a ``kind``, a ``start`` and an exclusive ``end``, in code points. Spans are sorted
    by start, then by rule order. Spans from different rules may overlap.

    Null and empty texts have no spans, and long texts are not truncated. Rows are scanned
    independently, so duplicate rows and null ids have no effect. Other columns are ignored, and
    empty input returns no rows.
    """
    scanner = SecretScanner(rules)

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(scanner.scan(texts.cast(pa.binary()).to_pylist()), _SPANS_TYPE)

    return docs.select(
        "doc_id", map_texts("text", scan_batch, _SPANS_TYPE).alias("spans")
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace each secret, or run of overlapping secrets, in ``text`` with ``placeholder``.

    All rows and columns are preserved. Rows without secrets, including null texts, are unchanged.
    If the table has an ``n_chars`` column, it is recomputed for redacted rows.
    """
    scanner = SecretScanner(rules)

    def redact_batch(texts: pa.Array) -> pa.Array:
        results = zip(texts, scanner.scan(texts.cast(pa.binary()).to_pylist()))
        redacted = [
            _redact(text.as_py(), spans, placeholder) if spans else None
            for text, spans in results
        ]
        return pa.array(redacted, pa.string())

    redacted_col = map_texts("text", redact_batch, pa.string()).alias("changed")
    columns = {name: F.col("row")[name] for name in docs.columns}
    columns["text"] = F.coalesce("changed", columns["text"])
    if "n_chars" in columns:
        columns["n_chars"] = F.coalesce(F.length("changed"), columns["n_chars"])
    scanned = docs.select(F.struct("*").alias("row"), redacted_col)
    return scanned.select(*(column.alias(name) for name, column in columns.items()))


class SecretScanner:
    """A scanner that is compiled once and shipped to tasks. Its size depends only on the rules."""

    def __init__(self, rules: Sequence[SecretRule]) -> None:
        self._rules = tuple(rules)
        patterns = [f"(?:{rule.secret}){re.escape(rule.closing)}" for rule in rules]
        full_patterns = [
            f"(?:{rule.context}){pattern}" for rule, pattern in zip(rules, patterns)
        ]
        self._starts = compile_start_finder(full_patterns)
        self._contexts = [compile_matcher(rule.context) for rule in rules]
        self._secrets = [compile_matcher(pattern) for pattern in patterns]
        if any(matcher.accepts[0, 0] for matcher in self._secrets):
            raise ValueError("a secret cannot be empty")

    def scan(self, texts: Sequence[bytes]) -> list[list[tuple[str, int, int]]]:
        """Return the secret spans in each UTF-8 encoded text."""
        data = SEPARATOR.join(texts)
        offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        positions, states = self._match_starts(data)
        spans = defaultdict(list)
        for rule_idx in range(len(self._rules)):
            starts = positions[self._starts.accepts[states, rule_idx]]
            for start, end in self._secrets_from(data, starts, rule_idx):
                doc_idx = int(np.searchsorted(offsets, start, side="right")) - 1
                spans[doc_idx].append(
                    (start - offsets[doc_idx], rule_idx, end - offsets[doc_idx])
                )
        return [
            self._in_code_points(text, spans.get(i, ())) for i, text in enumerate(texts)
        ]

    def _match_starts(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return all match start offsets in ascending order, and the automaton state at each."""
        reversed_data = np.frombuffer(data, np.uint8)[::-1]
        is_accepting = self._starts.accepts.any(axis=1)
        hits, state = [np.empty((2, 0), np.int64)], 0
        for offset in range(0, len(data), 2 * SLICE_BYTES):
            states = self._starts.run(
                reversed_data[offset : offset + 2 * SLICE_BYTES], state
            )
            hit_indices = np.flatnonzero(is_accepting.take(states))
            hits.append(
                np.array([len(data) - 1 - offset - hit_indices, states[hit_indices]])
            )
            state = states[-1]
        positions, states = np.concatenate(hits, axis=1)[:, ::-1]
        return positions, states

    def _secrets_from(
        self, data: bytes, starts: np.ndarray, rule_idx: int
    ) -> Iterator[tuple]:
        """Yield the byte range of each of a rule's spans, given all of its match start offsets."""
        cursor = 0
        while cursor < len(starts):
            match_start = starts[cursor]
            for start in reversed(
                list(self._contexts[rule_idx].match_ends(data, match_start))
            ):
                if end := max(
                    self._secrets[rule_idx].match_ends(data, start), default=0
                ):
                    break
            cursor = np.searchsorted(starts, end)
            end -= len(self._rules[rule_idx].closing.encode())
            if _count_code_points(data[start:end]) >= self._rules[rule_idx].min_length:
                yield (
                    match_start if self._rules[rule_idx].spans_context else start
                ), end

    def _in_code_points(
        self, text: bytes, spans: Sequence[tuple]
    ) -> list[tuple[str, int, int]]:
        byte_offsets = sorted(
            {offset for start, _, end in spans for offset in (start, end)}
        )
        counts = (
            _count_code_points(text[start:end])
            for start, end in pairwise([0, *byte_offsets])
        )
        char_offsets = dict(zip(byte_offsets, accumulate(counts)))
        return [
            (self._rules[i].kind, char_offsets[start], char_offsets[end])
            for start, i, end in sorted(spans)
        ]


def _count_code_points(data: bytes) -> int:
    return len(data.translate(None, bytes(range(0x80, 0xC0))))


def _redact(text: str, spans: Sequence[tuple[str, int, int]], placeholder: str) -> str:
    parts, last_end = [], 0
    for _, start, end in spans:
        if start >= last_end:
            parts += [text[last_end:start], placeholder]
        last_end = max(last_end, end)
    return "".join([*parts, text[last_end:]])
