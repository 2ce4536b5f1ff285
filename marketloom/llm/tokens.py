"""Encode full texts as token ids using a ``tokenizers`` file."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from marketloom.llm.batches import Batches, byte_view, from_byte_view, slice_by_bytes
from marketloom.session import SettingError

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")

# Larger slices contain more repeated words, so deduplication saves more work.
_SLICE_BYTES = 32 * 2**20
_WORDS_PER_CALL = 256


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast[str]:
    """Broadcast a tokenizer file to the executors, defaulting to the one in ``$TOKENIZER_DIR``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise SettingError("name a tokenizer file, or set TOKENIZER_DIR")
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class Encoder:
    """A faster way to compute the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level BPE tokenizer never merges a word with trailing whitespace, so texts can be split
    at word ends and each distinct word encoded once. Other tokenizer types fall back to encoding
    the full text.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(tokenizer_json))

    def documents(self, batches: Batches, end_id: int) -> Iterator[tuple]:
        """Yield each row, replacing the text in its last column with token ids plus ``end_id``."""
        end_token = np.array([end_id], TOKEN_ID_DTYPE)
        for batch in batches:
            *other_columns, texts = batch.columns
            for part in slice_by_bytes(texts, _SLICE_BYTES):
                ids = (
                    np.concatenate((text_ids, end_token))
                    for text_ids in self.encode(texts[part])
                )
                yield from zip(
                    *(column[part].to_pylist() for column in other_columns), ids
                )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text in a non-empty array."""
        if self._token_bytes is None:
            return [np.array(ids, TOKEN_ID_DTYPE) for ids in self._encode_each(texts)]
        data, text_offsets = byte_view(texts)
        is_boundary = _mark_word_ends(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = from_byte_view(data, word_offsets).dictionary_encode()
        ids, id_offsets = byte_view(
            self._encode_words(words.dictionary).take(words.indices)
        )
        split_indices = (
            id_offsets[np.searchsorted(word_offsets, text_offsets[1:-1])]
            // TOKEN_ID_DTYPE.itemsize
        )
        return np.split(ids.view(TOKEN_ID_DTYPE), split_indices)

    def _encode_words(self, words: pa.Array) -> pa.BinaryArray:
        """Encode words with one call per chunk, then split the ids per word by byte length."""
        data, offsets = byte_view(words)
        is_chunk_boundary = ~_mark_word_ends(data)[offsets]
        is_chunk_boundary[::_WORDS_PER_CALL] = True
        chunks = from_byte_view(data, offsets[is_chunk_boundary]).cast(pa.string())
        ids = np.fromiter(
            chain.from_iterable(self._encode_each(chunks)), TOKEN_ID_DTYPE
        )
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets, side="right"
        )
        return from_byte_view(
            ids.view(np.uint8), token_offsets * TOKEN_ID_DTYPE.itemsize
        )

    def _encode_each(self, texts: pa.Array) -> Iterator[list[int]]:
        for text in texts:
            yield self._tokenizer.encode_batch_fast(
                [text.as_py()], add_special_tokens=False
            )[0].ids


def _mark_word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces and line feeds that follow a known non-whitespace character.

    Known characters are printable ASCII, 2-byte UTF-8 from U+00C0 and 3-byte UTF-8 from U+4000.
    """
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[1:-1] = (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    is_word_end[2:-1] |= data[:-2] >= 0xC3
    is_word_end[3:-1] |= data[:-3] >= 0xE4
    is_word_end[:-1] &= (data == 0x20) | (data == 0x0A)
    return is_word_end


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return each token's byte length by id, or None unless this is plain byte-level BPE."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    is_plain_bpe = (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(symbol in model["vocab"] for symbol in ByteLevel.alphabet())
        and all(
            [token["content"]] == token["content"].split() for token in added_tokens
        )
        and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
    )
    if not is_plain_bpe:
        return None
    sizes = {token_id: len(token) for token, token_id in model["vocab"].items()}
    sizes.update(
        (token["id"], len(token["content"].encode())) for token in added_tokens
    )
    return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])
