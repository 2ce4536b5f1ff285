"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable
from functools import cache

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
MAX_ID = 2**63 - 1

_SYLLABLES = (
    "an ber cho dé en fi gor hu in ja kel lo mi nü or pa qui ro sa ti ul ve wa yo zen"
).split()
# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    "key row size shard part lot slice position positions rank cell vector fingerprint bytes "
    "content payload original found best blocked page change changed measures spans kept start "
    "length ids offset target taken component first leader count language floor ratio quota cut"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic text with twelve words per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, num_words, 12)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_documents() -> list[tuple]:
    """Return edge cases: nulls in each column, empty and huge texts, duplicate texts, rows, IDs."""
    return [
        (1, generate_text(1, 300), "web"),
        (1, generate_text(1, 300), "web"),
        (2, generate_text(1, 300), "books"),
        (3, None, "web"),
        (4, "", None),
        (5, " \t\r\n\x0b\x0c", "web"),
        (6, "Two words", "Web"),
        (7, generate_text(7, 50), None),
        (7, generate_text(8, 60), "web"),
        (
            8,
            "日本語 の\u3000文 \u00a0 😀 naïve\x00 İß <|endoftext|> it's  \n\n end ",
            "école",
        ),
        (9, generate_text(9, 220_000), "books"),
        (None, generate_text(10, 80), "web"),
        (None, None, None),
        (-MAX_ID - 1, generate_text(11, 40), ""),
        (MAX_ID, generate_text(12, 40), "web"),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text`` and ``source``, plus conflicting columns."""
    return with_conflicting_columns(spark.createDataFrame(list(rows), DOCUMENTS_SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {name: F.lit("extra") for name in _CONFLICTING_COLUMNS}
    return df.withColumns(extra_columns | {"a.b`c": F.create_map(F.lit(1), F.lit(2))})


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table without Spark."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*(arrow_table[name].to_pylist() for name in columns)))


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def plain_tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def plain_ids(text: str | None) -> tuple[int, ...]:
    """Return a document's token IDs from the reference tokenizer, followed by the end token."""
    return (*plain_tokenizer().encode(text or "", add_special_tokens=False).ids, 0)
