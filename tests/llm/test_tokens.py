"""Tests that the encoder produces the same token IDs as the reference tokenizer."""

from __future__ import annotations

from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketloom.llm.batches import chunk_by_size, slice_by_bytes
from marketloom.llm.tokens import Encoder, broadcast_tokenizer
from marketloom.session import SettingError
from tests.llm.corpus import plain_tokenizer, tokenizer_path

_EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000'!1aé×日😀",
    "  ",
    "'s",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(_EDGE_CASE_FRAGMENTS)).map("".join) | st.text()


@cache
def encoder(name: str) -> Encoder:
    return Encoder(Path(tokenizer_path(name)).read_text(encoding="utf-8"))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=300)
@given(texts=st.lists(TEXTS, min_size=1, max_size=6))
def test_token_ids_match_reference_tokenizer(name, texts):
    expected = plain_tokenizer(name).encode_batch(texts, add_special_tokens=False)
    actual = encoder(name).encode(pa.array(["before", *texts])[1:])
    assert [ids.tolist() for ids in actual] == [encoding.ids for encoding in expected]


@given(st.lists(st.text(max_size=30)), st.integers(1, 40))
def test_slice_by_bytes_preserves_texts_and_respects_limit(texts, limit):
    chunks = [
        texts[text_slice]
        for text_slice in slice_by_bytes(pa.array(texts, pa.string()), limit)
    ]
    assert sum(chunks, []) == texts
    assert all(len("".join(chunk[:-1]).encode()) <= limit for chunk in chunks)


def test_chunk_by_size_respects_limit_except_for_oversized_items():
    assert [list(chunk) for chunk in chunk_by_size([2, 3, 1, 9, 5], int, 5)] == [
        [2, 3],
        [1],
        [9],
        [5],
    ]


def test_missing_tokenizer_dir_raises_setting_error(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(SettingError, match="TOKENIZER_DIR"):
        broadcast_tokenizer(spark)
