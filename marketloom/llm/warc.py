"""Write pages to sharded, byte-for-byte reproducible WARC files, and read them back.

Payloads are shuffled only once, by the range sort. Revisits are detected from digests alone, and
the small reference rows are unioned and sorted with the pages instead of joined to them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.llm.batches import (
    SLICE_BYTES,
    Batches,
    rows_to_batch,
    map_batches,
    chunk_by_size,
    batch_to_rows,
)
from marketloom.llm.columns import text_or_empty, cast_id_to_long
from marketloom.llm.shards import (
    SHARD_BYTES,
    ShardFolder,
    repartition_by_shard,
    compute_range_bounds,
    range_key,
    range_partition_and_sort,
)
from marketloom.llm.warc_records import (
    Page,
    build_warcinfo_record,
    build_page_record,
    read_captures,
)
from marketloom.operators.joins import join_skewed
from marketloom.session import checkpoint
from marketloom.sources.task_files import create_file, open_file

FILE_BYTES = 10**9
MIN_REVISIT_BYTES = 1000
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=timezone.utc)

# Approximate size of a record's headers.
_HEADER_BYTES = 500
_FILES_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "part": pa.int32(),
        "name": pa.string(),
        "n_records": pa.int64(),
        "file_bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
_CAPTURES_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "file_name": pa.string(),
    }
)


def write_archive(
    pages: DataFrame,
    path: str,
    captured_at: datetime = UNKNOWN_TIME,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    shard_bytes: int = SHARD_BYTES,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write one WARC record per ``page_id``, ``url`` and ``html`` row, sorted by ``page_id``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as a response and the others as revisits. Each task writes a range partition of about
    ``shard_bytes``, rolling over to a new file before the compressed records exceed
    ``file_bytes``. Only pages with the same id and payload are guaranteed to share a task.

    A null ``html`` becomes an empty payload, and long payloads are never truncated. A null or
    empty ``url`` becomes ``about:blank``; whitespace in URLs is percent-encoded. Pages with a null
    id are written last, as responses. Duplicate rows each get a record of the same type. Other
    columns are ignored, and empty input produces an archive with no files.
    """
    folder = ShardFolder(pages.sparkSession, path)
    folder.begin()
    uri = folder.uri
    date = f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"

    def write_shards(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in batch_to_rows(batch))
        for shard, shard_rows in groupby(rows, itemgetter(0)):
            records = _serialize_records((row[1:] for row in shard_rows), date)
            for part, file_records in enumerate(
                chunk_by_size(records, len, file_bytes)
            ):
                name = f"pages-{shard:05}-{part:05}.warc.gz"
                file_stats = _write_file(uri, name, date, file_records)
                yield rows_to_batch([(shard, part, name, *file_stats)], _FILES_SCHEMA)

    payload = text_or_empty("html").cast("binary").alias("payload")
    pages = pages.select(
        cast_id_to_long("page_id"), text_or_empty("url").alias("url"), payload
    )
    # Deduplicate on SHA-256, because the SHA-1 digest used by WARC has known collisions.
    pages = pages.withColumn("content", F.unhex(F.sha2("payload", 256)))
    digest_index = checkpoint(
        pages.withColumn("bytes", F.length("payload")).drop("payload")
    )
    tiebreaker = F.substring("content", 1, 8)
    sizes = digest_index.select(
        range_key("page_id", tiebreaker), F.col("bytes") + _HEADER_BYTES
    )
    bounds = compute_range_bounds(sizes, shard_bytes)

    pages_and_refs = pages.unionByName(
        _find_revisit_references(digest_index, min_revisit_bytes),
        allowMissingColumns=True,
    )
    sorted_df = range_partition_and_sort(
        pages_and_refs, "page_id", tiebreaker, bounds, ["content", "url"]
    )
    df = sorted_df.select("shard", "page_id", "content", "url", "payload", "original")
    folder.commit(
        map_batches(df, write_shards, _FILES_SCHEMA),
        {"format": "WARC/1.1", "date": date},
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per page from a committed archive, validating digests and record counts.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-1) describe the full payload. A revisit has
    a null ``payload``, and ``refers_to`` identifies the page that stores it.
    """
    folder = ShardFolder(spark, path)
    uri = folder.uri

    def read_files(batches: Batches) -> Batches:
        for batch in batches:
            for file in batch.to_pylist():
                rows = _read_file(uri, file["name"], file["n_records"])
                for chunk in chunk_by_size(
                    rows, lambda row: row[5] + _HEADER_BYTES, SLICE_BYTES
                ):
                    yield rows_to_batch(chunk, _CAPTURES_SCHEMA)

    return map_batches(
        repartition_by_shard(folder.files()), read_files, _CAPTURES_SCHEMA
    )


def restore_pages(captures: DataFrame) -> DataFrame:
    """Return each capture's ``page_id``, ``url`` and ``html``, resolving revisit payloads."""
    responses = captures.filter(F.col("record_type") == "response")
    revisits = captures.filter(F.col("record_type") == "revisit")
    references = revisits.select(
        "page_id", "url", F.col("refers_to_record").alias("record_id")
    )
    resolved = join_skewed(
        references, responses.select("record_id", "payload"), "record_id"
    )
    columns = ("page_id", "url", F.col("payload").cast("string").alias("html"))
    return responses.select(*columns).union(resolved.select(*columns))


def _find_revisit_references(digest_index: DataFrame, min_bytes: int) -> DataFrame:
    """Return a reference row linking each revisit to its ``original`` page."""
    eligible = digest_index.filter(
        (F.col("bytes") >= min_bytes) & F.col("page_id").isNotNull()
    )
    originals = eligible.groupBy("content").agg(
        F.max(F.struct("page_id", "url")).alias("original"),
        F.count("*").alias("copies"),
    )
    duplicates = join_skewed(
        eligible.select("page_id", "content"), originals.filter("copies > 1"), "content"
    )
    return duplicates.filter("page_id <> original.page_id").drop("copies")


def _serialize_records(rows: Iterable[tuple], date: str) -> Iterator[bytes]:
    """Serialize sorted rows as response or revisit records.

    Reference rows have a null URL, so they sort immediately before the pages they apply to.
    """
    for (page_id, _), page_rows in groupby(rows, itemgetter(0, 1)):
        original = None
        for url, url_rows in groupby(page_rows, itemgetter(2)):
            for duplicate_index, (*_, payload, reference) in enumerate(url_rows):
                if reference:
                    original = Page(**reference)
                else:
                    yield build_page_record(
                        Page(page_id, url), payload, date, duplicate_index, original
                    )


def _write_file(
    uri: str, name: str, date: str, records: Iterable[bytes]
) -> tuple[int, int, str]:
    warcinfo = build_warcinfo_record(name, date)
    count = 0
    size = len(warcinfo)
    checksum = hashlib.sha256(warcinfo)
    with create_file(uri, name) as stream:
        stream.write(warcinfo)
        for record in records:
            stream.write(record)
            checksum.update(record)
            count, size = count + 1, size + len(record)
    return count, size, checksum.hexdigest()


def _read_file(uri: str, name: str, expected_count: int) -> Iterator[tuple]:
    count = 0
    with open_file(uri, name) as stream:
        for capture in read_captures(pa.BufferedInputStream(stream, SLICE_BYTES)):
            count += 1
            yield *capture, name
    if count != expected_count:
        raise ValueError(
            f"{name} holds {count} records, but the manifest lists {expected_count}"
        )
