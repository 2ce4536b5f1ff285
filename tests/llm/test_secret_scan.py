"""Tests for the multi-pattern automaton and secret scanning. All credentials here are fake."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from marketloom.llm import queries
from marketloom.llm.automaton import compile_matcher, compile_start_finder
from marketloom.llm.secret_scan import (
    BASE_RULES,
    RULES,
    SecretScanner,
    SecretRule,
    find_secrets,
    redact_secrets,
)
from tests.comparing import assert_rows_equal, get_final_plan
from tests.llm.corpus import documents, generate_text, read_stored_rows

REFERENCE_RULES = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
)
PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "b", "(?i:a)", "[ab]", "[^a]", ".", r"\d", r"[^\sb]", "(?s:.)"]
    ),
    lambda inner: st.builds("{}{}".format, inner, inner)
    | st.builds("({}|{})".format, inner, inner)
    | st.builds(
        "(?:{}){}".format,
        inner,
        st.sampled_from(["?", "*", "+", "{2}", "{1,3}", "{2,}"]),
    ),
    max_leaves=5,
)
HEX = "0123456789abcdef" * 2


@cache
def scanner(rules=RULES) -> SecretScanner:
    return SecretScanner(rules)


def plain_spans(text: str | None, whole_matches: bool = False) -> list[tuple]:
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@given(st.lists(PATTERNS, min_size=1, max_size=3), st.text("abA1\n", max_size=10))
def test_automata_match_regex_reference(patterns, text):
    data = text.encode()
    expected_ends = [
        end for end in range(len(text) + 1) if re.fullmatch(patterns[0], text[:end])
    ]
    assert list(compile_matcher(patterns[0]).match_ends(data, 0)) == expected_ends

    finder = compile_start_finder(patterns)
    actual = finder.accepts[finder.run(np.frombuffer(data, np.uint8)[::-1])][::-1]
    suffixes = (text[start:] for start in range(len(text)))
    assert actual.tolist() == [
        [bool(re.match(p, suffix)) for p in patterns] for suffix in suffixes
    ]


def test_automaton_is_minimal():
    assert len(compile_matcher("(a|b)*abb").moves) == 5
    assert len(compile_matcher("(ab|ab|ac)+|ab").moves) == len(
        compile_matcher("(a[bc])+").moves
    )


@pytest.mark.parametrize("secret", [r"(a)\1", r"\bkey", "a(?=b)", "a+?", "[äö]", "a*"])
def test_rejects_unsupported_patterns(secret):
    with pytest.raises(ValueError, match="cannot"):
        SecretScanner([SecretRule("odd", secret)])


def test_overlapping_and_failed_matches_follow_regex_semantics():
    rng = random.Random(1)
    fragments = [
        *"=:'\" \né😀",
        "TOKEN=",
        "secret",
        "Api_Key:",
        "paſſwd=",
        "AKIA",
        "ABC123",
        HEX[:15],
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(4000)]
    texts += [
        "token=secret: swallowed_by_a_short_match",
        f"token{' ' * 5000}={HEX * 200}",
    ]
    assert scanner(BASE_RULES).scan([text.encode() for text in texts]) == [
        *map(plain_spans, texts)
    ]


@pytest.mark.parametrize(
    "kind, before, secret, after",
    [
        ("github", "see ", "ghp_" + "Xy1" * 12, "."),
        ("slack", "(", "xoxb-" + "1234-" * 3 + "madeup", ")"),
        ("google", "?k=", "AIza" + "Xy1_-" * 7, "&"),
        ("stripe", "", "sk_test_" + "Xy1" * 8, ""),
        ("jwt", "é ", "eyJhIjoxfQ.eyJiIjoyfQ.madeup", " é"),
        ("bearer", "Authorization: Bearer ", "made.up" * 3 + "==", "\n"),
        ("url_password", "ftp://user:", "made:üp", "@example.com/a@b"),
        (
            "private_key",
            "",
            "-----BEGIN PRIVATE KEY-----\nbWFkZQ==\n-----END PRIVATE KEY-----",
            "",
        ),
    ],
)
def test_detects_known_secret_formats(kind, before, secret, after):
    actual = scanner().scan([(before + secret + after).encode()])
    assert actual == [[(kind, len(before), len(before + secret))]]


def test_corpus_findings_match_brute_force(spark, small_dir):
    expected = []
    for doc_id, text in read_stored_rows(small_dir, "documents", "doc_id", "text"):
        spans = plain_spans(text, whole_matches=True)
        span_str = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_RULES
        ]
        expected.append(
            (doc_id, *counts, hashlib.sha256(span_str.encode()).hexdigest(), span_str)
        )
    findings_df = queries.secret_findings(spark, small_dir)
    assert any(row[-1] for row in expected)
    assert_rows_equal(findings_df.collect(), expected)
    assert "Exchange" not in get_final_plan(findings_df)


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    # These credentials are fake test data.
    cases = [
        (f'😀 Token = "{HEX}"', 1, 0, 1, "assign:2:43,hex:11:43"),
        (f"API_KEY:AKIA{'Z' * 12}", 1, 1, 0, "assign:0:24,access:8:24"),
        ("password = 1234567 passwd=12345678", 1, 0, 0, "assign:19:34"),
        (None, 0, 0, 0, ""),
    ]
    docs_df = documents(
        spark, [(doc_id, case[0], None) for doc_id, case in enumerate(cases)]
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (doc_id, *counts, hashlib.sha256(span_str.encode()).hexdigest(), span_str)
        for doc_id, (_, *counts, span_str) in enumerate(cases)
    ]
    assert_rows_equal(queries.secret_findings(spark, str(tmp_path)).collect(), expected)


def test_scans_long_text_without_truncation(spark):
    text = f"{generate_text(1, 30)} password = '{HEX}'\n" * 20_000
    (row,) = find_secrets(documents(spark, [(None, text, None)])).collect()
    assert [tuple(span) for span in row.spans] == plain_spans(text)


def test_redaction_merges_overlaps_and_recomputes_char_count(spark):
    raw_text = f'é token = "x{HEX}" AKIA{"A" * 16}!'
    rows = [(1, raw_text, 0), (1, raw_text, 0), (2, "clean", 99), (3, None, None)]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint")
    redacted_df = redact_secrets(docs_df)
    expected = 'é token = "[REDACTED]" [REDACTED]!'
    assert redacted_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        redacted_df.collect(), [(1, expected, len(expected))] * 2 + rows[2:]
    )
    assert not any(row.spans for row in find_secrets(redacted_df).collect())


def test_edge_case_rows_are_unchanged(odd_docs):
    assert redact_secrets(odd_docs).collect() == odd_docs.collect()
    assert [row.spans for row in find_secrets(odd_docs).collect()] == [
        []
    ] * odd_docs.count()


def test_empty_input_returns_no_rows(no_docs):
    assert find_secrets(no_docs).collect() == redact_secrets(no_docs).collect() == []
