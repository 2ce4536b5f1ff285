"""Upsert and append-only tables for incremental batch writes.

Writes to both are idempotent, so a restarted job or stream can safely replay a batch.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketloom.functions.numbers import coalesce_zero
from marketloom.operators.joins import join_null_safe
from marketloom.session import checkpoint
from marketloom.sources.files import Folder
from marketloom.sources.schemas import UnknownTableError
from marketloom.sources.tables import Table, create_empty_df

BUCKETS_SETTING = "spark.marketloom.tableBuckets"
DEFAULT_BUCKETS = 4

# A batch's keys are broadcast if their estimated size is below this, and shuffled otherwise.
BROADCAST_KEY_BYTES = 32 * 2**20
_KEY_OVERHEAD_BYTES = 32


class KeyedTable:
    """A table that supports upserts and deletes by key. Key matching is null-safe.

    The table is partitioned by a hash bucket of the key and, if ``month_of`` names a timestamp
    column, by its month. A batch reads only the buckets of its keys and rewrites only the
    partitions containing their old or new rows. These are few, as changes cluster in recent
    months. Each commit is atomic, and the current files never contain stale rows (copy-on-write).

    ``spark.marketloom.tableBuckets`` sets the number of buckets when the table is first written.
    Until then, reads return an empty DataFrame with ``schema``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: str | None = None,
        month_of: str | None = None,
    ) -> None:
        self.spark = spark
        self.key = list(key)
        self._table = Table(spark, path)
        self._schema = schema
        self._month_of = month_of

    @classmethod
    def copy_of(
        cls, df: DataFrame, path: str, key: str, afresh: bool = False
    ) -> KeyedTable:
        """Materialize the rows of ``df`` with a non-null ``key``, bucketed for lookups.

        ``df`` must be read or derived from stored tables. An existing copy is reused unless
        ``afresh`` is set or the list of input files has changed.
        """
        fingerprint = hashlib.sha256(repr(sorted(df.inputFiles())).encode()).hexdigest()
        table = cls(df.sparkSession, path, [key])
        if afresh or table.notes().get("files") != fingerprint:
            table.replace(df.filter(F.col(key).isNotNull()), {"files": fingerprint})
        return table

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._table.current() is not None

    def notes(self) -> Mapping[str, Any]:
        """Return the commit metadata accumulated so far."""
        version = self._table.current()
        return version.notes if version else {}

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self._table.read() if self.exists() else self._nothing()

    def read_with_latest(self) -> tuple[DataFrame, Column]:
        """Return the current rows and a scalar subquery for their latest ``month_of`` timestamp.

        The subquery scans only the latest month and month 0, which also holds null timestamps.
        """
        version = self._table.current()
        if version is None:
            df = latest_df = self._nothing()
        else:
            num_buckets = version.notes["buckets"]
            latest_month = max(
                {part // num_buckets for part in version.part_folders} - {0}, default=0
            )
            latest_df = self._table.read_parts(
                version, lambda part: part // num_buckets in (0, latest_month)
            )
            df = self._table.read(version)
        return df, latest_df.agg(F.max(self._month_of)).scalar()

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the current rows whose key appears in ``keys``."""
        return self._find(self._keys_in(keys))[1]

    def replace(self, df: DataFrame, notes: Mapping[str, Any] | None = None) -> None:
        """Overwrite the table with ``df``."""
        notes = dict(notes or {})
        notes.setdefault(
            "buckets", int(self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
        )
        self._table.replace_parts(df, self._part(notes["buckets"]), (), notes)

    def merge(
        self,
        df: DataFrame,
        replaced: DataFrame | None = None,
        notes: Mapping[str, Any] | None = None,
        looked_up: DataFrame | None = None,
    ) -> None:
        """Upsert ``df``, replacing all existing rows whose key appears in ``replaced``.

        ``replaced`` must include every key in ``df`` and defaults to those keys. Rows for any
        additional keys in it are deleted.

        ``looked_up`` avoids scanning the table for the partitions to rewrite. It must be a
        :meth:`lookup` result covering at least these keys, obtained since the last commit. Only
        the key and ``month_of`` columns are required.
        """
        df = checkpoint(df)
        keys, existing = self._find(
            self._keys_in(df if replaced is None else replaced), looked_up
        )
        self._exchange(df, keys, existing, notes or {})

    def extend(self, df: DataFrame) -> DataFrame:
        """Insert the rows of ``df`` not already stored, and return all rows for its keys."""
        keys, existing = self._find(self._keys_in(df))
        merged = checkpoint(existing.unionByName(df).distinct())
        self._exchange(merged, keys, existing, {})
        return merged

    def accumulate(
        self, df: DataFrame, aggregates: Sequence[Column], batch_id: int
    ) -> None:
        """Incrementally aggregate ``df`` into a table with one row per key.

        ``aggregates`` run over both new and existing rows, so they must support partial
        aggregation, as sum and max do. Batch IDs must increase; replayed batches are skipped.
        """
        if batch_id <= self.notes().get("batch_id", -1):
            return
        totals = checkpoint(df.groupBy(*self.key).agg(*aggregates))
        keys, existing = self._find(totals.select(*self.key))
        if self.exists():
            existing = checkpoint(existing)
            totals = checkpoint(
                totals.unionByName(existing).groupBy(*self.key).agg(*aggregates)
            )
        self._exchange(totals, keys, existing, {"batch_id": batch_id})

    def _keys_in(self, df: DataFrame) -> DataFrame:
        """Return the distinct keys in ``df``.

        If the table exists, they are checkpointed for reuse in size estimation and joins.
        """
        keys = df.select(*self.key).distinct()
        return checkpoint(keys) if self.exists() else keys

    def _find(
        self, keys: DataFrame, candidates: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return ``keys``, with a broadcast hint if small enough, and the rows matching them.

        ``keys`` must be distinct. Searches ``candidates`` if given, otherwise the table.
        """
        version = self._table.current()
        if version is None:
            return keys, self._nothing()
        num_buckets = version.notes["buckets"]
        key_size = (
            F.octet_length(F.concat_ws("", *self._key_texts())) + _KEY_OVERHEAD_BYTES
        )
        bytes_by_bucket = dict(
            keys.groupBy(self._bucket(num_buckets)).agg(F.sum(key_size)).collect()
        )
        if sum(bytes_by_bucket.values()) < BROADCAST_KEY_BYTES:
            keys = F.broadcast(keys)
        if candidates is None:
            candidates = self._table.read_parts(
                version, lambda part: part % num_buckets in bytes_by_bucket
            )
        return keys, join_null_safe(candidates, keys, self.key, "semi")

    def _exchange(
        self,
        df: DataFrame,
        keys: DataFrame,
        existing: DataFrame,
        notes: Mapping[str, Any],
    ) -> None:
        """Replace the ``existing`` rows for ``keys`` with ``df``, which must be checkpointed."""
        version = self._table.current()
        if version is None:
            self.replace(df, notes)
            return
        partition_expr = self._part(version.notes["buckets"])
        partitions = (
            existing.select(partition_expr).union(df.select(partition_expr)).distinct()
        )
        affected_parts = {row[0] for row in partitions.collect()}
        affected_df = self._table.read_parts(version, affected_parts.__contains__)
        merged = join_null_safe(affected_df, keys, self.key, "anti").unionByName(df)
        unchanged_parts = version.part_folders.keys() - affected_parts
        self._table.replace_parts(
            merged, partition_expr, unchanged_parts, {**version.notes, **notes}
        )

    def _nothing(self) -> DataFrame:
        if self._schema is None:
            raise UnknownTableError(f"no finished table at {self._table.folder.path}")
        return create_empty_df(self.spark, self._schema)

    def _key_texts(self) -> list[Column]:
        """Cast the key columns to strings so a number's hash does not depend on its type width."""
        return [F.col(name).cast("string") for name in self.key]

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self._key_texts()), F.lit(num_buckets))

    def _part(self, num_buckets: int) -> Column:
        if self._month_of is None:
            return self._bucket(num_buckets)
        month = coalesce_zero(12 * F.year(self._month_of) + F.month(self._month_of))
        return month.cast("bigint") * num_buckets + self._bucket(num_buckets)


class BatchLog:
    """An append-only table with one subdirectory per batch. Replayed batches are ignored.

    ``schema`` is a DDL string defining the columns to write and read.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch atomically, skipping it if ``batch_id`` has already been written."""
        folder = Folder(self.spark, self.path)
        batch_dir = f"batch={batch_id:d}"
        if not folder.contains(batch_dir):
            temp_dir = f".{uuid.uuid4().hex}.draft"
            df.select(*self._columns).write.parquet(f"{folder.path}/{temp_dir}")
            folder.promote(temp_dir, batch_dir)

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        if not Folder(self.spark, self.path).exists():
            return create_empty_df(self.spark, self._schema)
        return (
            self.spark.read.schema(self._schema)
            .parquet(self.path)
            .select(*self._columns)
        )
