"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    text = F.col(text) if isinstance(text, str) else text
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def cast_id_to_long(col_name: str) -> Column:
    """Cast an ID column to a 64-bit integer, keeping its name."""
    return F.col(col_name).cast("bigint").alias(col_name)


def row_key(docs: DataFrame) -> Column:
    """Build a compact key shared only by identical rows. It sorts by ``doc_id``, nulls last."""
    escaped_names = (name.replace("`", "``") for name in docs.columns if name != "text")
    metadata_json = F.to_json(F.struct(*(f"`{name}`" for name in escaped_names)))
    content_hash = F.xxhash64("text", F.col("text").isNull(), metadata_json)
    return F.struct(
        F.col("doc_id").isNull().alias("anonymous"),
        cast_id_to_long("doc_id"),
        content_hash.alias("content"),
    )


def deduplicate_with_key(docs: DataFrame) -> DataFrame:
    """Deduplicate rows, returning each one's ``key`` and all its columns in a ``row`` struct."""
    keyed = docs.select(row_key(docs).alias("key"), F.struct("*").alias("row"))
    return keyed.dropDuplicates(["key"])
