"""Tests for format-preserving pseudonymization. All keys and PII here are fake."""

from __future__ import annotations

import re
from datetime import datetime

import pytest

from marketloom.llm import queries
from marketloom.llm.feistel import KeyedPermutation
from marketloom.llm.pseudonyms import PiiRewriter, pseudonymize, depseudonymize
from tests.comparing import assert_rows_equal, get_final_plan
from tests.llm.corpus import documents, generate_text, read_stored_rows

KEY = b"a key made up for the tests"
PII_VALUES = [
    ("email", "Jo.Doe+7@mail.example.com"),
    ("email", "élan.иван@example.org"),
    ("iban", "DE89 3704 0044 0532 0130 00"),
    ("iban", "GB82WEST12345698765432"),
    ("card", "4111 1111 1111 1111"),
    ("card", "378282246310005"),
    ("card", "4111111111111112"),
    ("ssn", "123-45-6789"),
    ("ip", "192.0.2.44"),
    ("date", "2024-02-29"),
    ("date", "31.12.1999"),
    ("date", "07/04/1976"),
    ("phone", "+1 (017) 555-0113"),
    ("phone", "202-555-0143"),
    ("phone", "+44 20 7946 0958"),
]


def rewritten(text: str, key: bytes = KEY, steps: int = 1) -> str:
    return PiiRewriter(KeyedPermutation(key, steps)).rewrite(text)[0]


def shape(text: str) -> list[str]:
    checks = {"9": str.isdigit, "A": str.isupper, "a": str.islower}
    return [
        next((label for label, check in checks.items() if check(char)), char)
        for char in text
    ]


@pytest.mark.parametrize("size", [2, 3, 10, 26, 101, 1000])
def test_permutation_is_invertible_and_has_no_fixed_points(size):
    permuted = [
        KeyedPermutation(KEY).number(value, size, "tweak") for value in range(size)
    ]
    assert sorted(permuted) == list(range(size))
    assert all(new != old for old, new in enumerate(permuted))
    assert [
        KeyedPermutation(KEY, -1).number(value, size, "tweak") for value in permuted
    ] == [*range(size)]


@pytest.mark.parametrize("kind, value", PII_VALUES)
def test_pseudonym_preserves_format_and_is_reversible(kind, value):
    text = f"😀 see {value}, then!"
    pseudonymized, spans = PiiRewriter(KeyedPermutation(KEY)).rewrite(text)
    assert spans == [(kind, 6, 6 + len(value))]
    assert value not in pseudonymized and shape(pseudonymized) == shape(text)
    assert pseudonymized.startswith("😀 see ") and pseudonymized.endswith(", then!")
    assert rewritten(pseudonymized, steps=-1) == text
    assert rewritten(text, key=KEY + b"!") != pseudonymized


def test_pseudonyms_have_valid_checksums_and_dates():
    digits = [int(digit) for digit in rewritten("4111111111111111")]
    assert (sum(digits[1::2]) + sum(2 * d - 9 * (d > 4) for d in digits[::2])) % 10 == 0
    iban = rewritten("GB82WEST12345698765432")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert datetime.fromisoformat(rewritten("2024-02-29T10:30")).hour == 10


def test_pseudonyms_are_consistent_across_formats():
    for variants in (
        ["4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111111"],
        ["+1 (202) 555-0143", "+12025550143", "202.555.0143"],
    ):
        assert (
            len({re.sub(r"\D", "", rewritten(value))[-10:] for value in variants}) == 1
        )
    assert rewritten("JO.7@EXAMPLE.COM").lower() == rewritten("jo.7@example.com")
    assert (
        rewritten("1999-12-31").split("-") == rewritten("31.12.1999").split(".")[::-1]
    )


def test_replaces_all_adjacent_values():
    values = [value for _, value in PII_VALUES]
    assert rewritten("; ".join(values)) == "; ".join(map(rewritten, values))
    adjacent = [
        "4111111111111111",
        "4111111111111112",
        "+1 (017) 555-0113",
        "192.0.2.44",
    ]
    assert rewritten(" ".join(adjacent)) == " ".join(map(rewritten, adjacent))


@pytest.mark.parametrize(
    "text",
    [
        "2023-02-30 1066-10-14 31/12/1999",
        "999.1.1.1 1.2.3.4.5 01.2.3.4",
        "666-12-3456 123-00-4567",
        "GB83 WEST 1234 5698 7654 32",
        "1700000000001 3.1415926535897932 a4111111111111111",
        "version 4.0, 1,234,567.89, 12:30 and @name",
    ],
)
def test_pii_lookalikes_are_unchanged(text):
    assert PiiRewriter(KeyedPermutation(KEY)).rewrite(text) == (text, [])


def test_rejects_short_keys_and_unknown_pii_types(no_docs):
    with pytest.raises(ValueError, match="16 bytes"):
        pseudonymize(no_docs, b"short")
    with pytest.raises(ValueError, match="choose kinds"):
        pseudonymize(no_docs, KEY, ["card", "shoe_size"])
    assert KEY.decode() not in repr(KeyedPermutation(KEY))


def test_replaces_corpus_pii_and_preserves_other_text(spark, small_dir, configure):
    configure(queries.KEY_SETTING, KEY.decode())
    pii_pattern = (
        r"[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\d+\.\d+\.\d+\.\d+"
    )
    texts = dict(read_stored_rows(small_dir, "documents", "doc_id", "text"))
    result_df = queries.pseudonymized_texts(spark, small_dir)
    for row in result_df.collect():
        values = re.findall(pii_pattern, texts[row.doc_id])
        assert row.n_pii == len(values) and not any(
            value in row.text for value in values
        )
        assert re.sub(pii_pattern, "", row.text) == re.sub(
            pii_pattern, "", texts[row.doc_id]
        )
    assert_rows_equal(
        depseudonymize(result_df, KEY).select("doc_id", "text").collect(), texts.items()
    )
    assert "Exchange" not in get_final_plan(result_df)


def test_pseudonyms_are_consistent_across_long_and_duplicate_documents(spark):
    texts = [f"{generate_text(1, 300_000)} 123-45-6789", "123-45-6789", "123-45-6789"]
    docs_df = documents(spark, [(None, text, None) for text in texts])
    assert {row.text[-11:] for row in pseudonymize(docs_df, KEY).collect()} == {
        rewritten(texts[1])
    }
    assert [row.text for row in pseudonymize(docs_df, KEY, ["card"]).collect()] == texts


def test_edge_case_rows_are_unchanged(odd_docs):
    result_df = pseudonymize(odd_docs.selectExpr("1 AS pii_spans", "*"), KEY)
    assert result_df.collect() == [(*row, []) for row in odd_docs.collect()]


def test_empty_input_returns_no_rows(no_docs):
    assert pseudonymize(no_docs, KEY).collect() == []
