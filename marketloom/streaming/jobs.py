"""Shared streaming utilities: sources, deduplication and base classes for resumable jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marketloom.session import (
    QUERY_DEFAULTS,
    is_local,
    set_defaults,
    temporary_defaults,
)
from marketloom.sources.changing_tables import KeyedTable
from marketloom.sources.schemas import get_table_schema
from marketloom.sources.tables import Table

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_ROCKSDB_DEFAULTS = {
    # Duplicates can arrive at any time, so state grows with the data and must stay off the heap.
    STATE_STORE_SETTING: ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Use one state store per join partition instead of four. Only RocksDB supports this.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def get_stream_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the default streaming config, used where the session has no explicit setting."""
    # No job depends on a watermark to emit rows, so no-data micro-batches are unnecessary.
    defaults = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    if spark.conf.get(STATE_STORE_SETTING, ROCKSDB_PROVIDER) == ROCKSDB_PROVIDER:
        defaults |= _ROCKSDB_DEFAULTS
    if is_local(spark):
        # State partitions are never coalesced, and the default 200 would overload one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return defaults


def read_table_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the declared schema of ``table_name``."""
    reader = spark.readStream.schema(get_table_schema(table_name))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream in update mode, emitting each row in the first batch that contains it.

    ``dropDuplicates`` would shuffle every duplicate to the task that holds its state, whereas
    partial aggregation combines a batch's duplicates before the shuffle. A row is new when its
    min and max batch timestamps are equal. A replayed batch keeps its original timestamp.
    """
    grouped = stream.withColumn("_batch_time", F.current_timestamp()).groupBy(
        *stream.columns
    )
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return grouped.agg(is_new.alias("_is_new")).filter("_is_new").drop("_is_new")


def without_repeats(stream: DataFrame) -> DataFrame:
    """Deduplicate in append mode, which disallows the aggregation in :func:`deduplicate_stream`.

    Each Arrow batch is deduplicated before the shuffle instead.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()


class StreamJob(ABC):
    """A resumable streaming job that stores its checkpoint and output tables in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        set_defaults(spark, QUERY_DEFAULTS)
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current result from the output tables."""

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start or resume the stream, with a trigger such as ``processingTime="1 minute"``."""
        writer = self._writer().option("checkpointLocation", f"{self.folder}/progress")
        with temporary_defaults(self.spark, get_stream_defaults(self.spark)):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Build the stream writer with its output mode and sink."""


class StreamMergeJob(StreamJob):
    """A streaming job that merges each micro-batch of changes into tables.

    Each batch is materialized before the merge, so the stateful part of the query runs once per
    batch and the merge is planned with accurate size statistics and adaptive query execution.
    """

    @abstractmethod
    def _changes(self) -> DataFrame:
        """Return the change stream, which is consumed in update mode."""

    @abstractmethod
    def _merge(self, changes: DataFrame, batch_id: int) -> None:
        """Merge a batch. Must be idempotent because the batch is replayed after a failure."""

    def _table(
        self, name: str, key_columns: Sequence[str], schema: str, month_col: str
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/{name}", key_columns, schema, month_col
        )

    def _look_up(
        self, name: str, static_df: DataFrame, changes: DataFrame, join_key: str
    ) -> DataFrame:
        """Look up the rows matching a batch in the job's bucketed copy of a static table."""
        return KeyedTable.copy_of(static_df, f"{self.folder}/{name}", join_key).lookup(
            changes
        )

    def _writer(self) -> DataStreamWriter:
        def merge_batch(batch: DataFrame, batch_id: int) -> None:
            incoming = Table(self.spark, f"{self.folder}/incoming")
            self._merge(incoming.read(incoming.replace(batch)), batch_id)

        return (
            self._changes().writeStream.outputMode("update").foreachBatch(merge_batch)
        )
