"""Queries that run each corpus operator on a full table in a data directory."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.llm.curriculum import plan_mix
from marketloom.llm.neighbours import find_nearest_neighbours
from marketloom.llm.packing import pack_documents
from marketloom.llm.pseudonyms import pseudonymize
from marketloom.llm.quality import measure_quality
from marketloom.llm.secret_scan import BASE_RULES, FORMAT_RULES, find_secrets
from marketloom.llm.simhash import find_near_duplicate_groups
from marketloom.llm.token_store import read_token_store, write_token_store
from marketloom.llm.url_filter import ALLOW, BLOCK, classify_urls
from marketloom.llm.warc import read_archive, write_archive
from marketloom.session import QUERY_DEFAULTS, new_work_dir, set_defaults

log = logging.getLogger(__name__)

# Spark redacts a config value from logs if its key contains "secret".
KEY_SETTING = "spark.marketloom.pseudonymSecret"
CORPUS_DEFAULTS = QUERY_DEFAULTS | {
    # Each task holds several off-heap copies of a batch, and text fills Spark's 64 MB default.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
QUERY_STRIDE = 100
# Each rule is (verdict, host, path).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)

_DEMO_KEY = "a public key, for trials only"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Apply the corpus session defaults and read ``<data_dir>/<name>.parquet``."""
    set_defaults(spark, CORPUS_DEFAULTS)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each id divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return find_nearest_neighbours(embeddings, queries).orderBy("query_id", "rank")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return the position of each piece."""
    return with_checksum(pack_documents(read_table(spark, data_dir, "documents"))).drop(
        "ids"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule."""
    rule_structs = (F.struct(*map(F.lit, rule)) for rule in URL_RULES)
    rules = (
        spark.range(1)
        .select(F.inline(F.array(*rule_structs)))
        .toDF("verdict", "host", "path")
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, rules).drop("url")


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back and return the record metadata."""
    out_dir = out_dir or new_work_dir(spark, "archive")
    write_archive(read_table(spark, data_dir, "pages"), out_dir)
    records = read_archive(spark, out_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents' token ids to binary files, read them back and return their metadata."""
    out_dir = out_dir or new_work_dir(spark, "tokens")
    write_token_store(read_table(spark, data_dir, "documents"), out_dir)
    return with_checksum(read_token_store(spark, out_dir)).drop("ids")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of its base-rule spans.

    Base-rule spans cover the full match, so the span of an assignment starts at the keyword.
    """
    base_kinds = [rule.kind for rule in BASE_RULES]
    rules = [*(replace(rule, spans_context=True) for rule in BASE_RULES), *FORMAT_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return find_secrets(read_table(spark, data_dir, "documents"), rules).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize each document's text with the key from the ``KEY_SETTING`` session config."""
    key = spark.conf.get(KEY_SETTING, None)
    if key is None:
        log.warning(
            "%s is not set, so anyone can reverse these pseudonyms", KEY_SETTING
        )
        key = _DEMO_KEY
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymize(docs, key.encode()).withColumn(
        "n_pii", F.size("pii_spans").cast("bigint")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words the curriculum samples from each document, and at which positions."""
    return plan_mix(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, line and compression metrics and its ``kept`` flag."""
    return measure_quality(read_table(spark, data_dir, "documents"))


def with_checksum(df: DataFrame) -> DataFrame:
    """Insert ``ids_crc32``, the unsigned CRC-32 of ``ids``, in its place and move ``ids`` last."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return df.select(
        *(checksum if name == "ids" else name for name in df.columns), "ids"
    )
