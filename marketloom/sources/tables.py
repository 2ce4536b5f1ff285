"""Versioned Parquet tables with atomic overwrites, and a warehouse that manages them by name."""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketloom.session import is_in_work_dir, temporary_defaults
from marketloom.sources.files import Folder
from marketloom.sources.schemas import UnknownTableError
from marketloom.sources.sql_names import CatalogTableName

_VERSION_MARKERS_DIR = "_versions"
_PARTITION_COLUMN = "_part"
_ACCEPTED = "rejected=false"
_REJECTED = "rejected=true"
# Each file has a fixed creation cost, so avoid coalescing all small partitions into one task.
_PARTITIONED_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame from a DDL schema string."""
    return spark.sql(f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>)) LIMIT 0")


@dataclass(frozen=True)
class TableVersion:
    """A committed table version, whose new files are stored in the subfolder ``slot``.

    ``notes`` is writer-supplied metadata committed with the data. ``rejects`` is the schema of the
    rejected rows, if the write stored them separately. ``parts`` maps each partition number to its
    slot, if the table is overwritten by partition.
    """

    number: int
    slot: str
    schema: dict[str, Any]
    notes: Mapping[str, Any]
    partition_by: Sequence[str] = ()
    rejects: dict[str, Any] | None = None
    parts: Mapping[str, str] | None = None
    written_at: float = 0

    @property
    def subfolder(self) -> str:
        """The data path relative to the table folder, unless the version uses ``parts``."""
        return f"{self.slot}/{_ACCEPTED}" if self.rejects else self.slot

    @property
    def part_folders(self) -> dict[int, str]:
        """The path of each numbered partition, relative to the table folder."""
        return {
            int(part): f"{slot}/{_PARTITION_COLUMN}={part}"
            for part, slot in (self.parts or {}).items()
        }


class Table:
    """A versioned Parquet table with immutable data files.

    Overwriting a Parquet folder deletes the old rows before the new ones exist. This class writes
    new rows to a new subfolder and commits them by writing a marker file. A failed write therefore
    leaves the previous version intact, a table can be rewritten from itself, and readers get
    snapshot isolation. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)

    def current(self) -> TableVersion | None:
        """Return the latest committed version, if any."""
        return next(self._history(), None)

    def require_current(self) -> TableVersion:
        """Like :meth:`current`, but raise :class:`UnknownTableError` when there is none."""
        version = self.current()
        if version is None:
            raise UnknownTableError(f"no finished table at {self.folder.path}")
        return version

    def spare_location(self) -> str:
        """Return an unused path named like the next version's folder."""
        return f"{self.folder.path}/{self._next()[1]}"

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read the given version, defaulting to the current one."""
        version = version or self.require_current()
        if version.parts is not None:
            return self.read_parts(version, lambda part: True)
        schema = StructType.fromJson(version.schema)
        df = self.spark.read.schema(schema).parquet(
            f"{self.folder.path}/{version.subfolder}"
        )
        return df.select(*schema.names) if version.partition_by else df

    def read_parts(
        self, version: TableVersion, partition_filter: Callable[[int], bool]
    ) -> DataFrame:
        """Read the partitions matching the filter, pruning the rest without listing their files."""
        schema = StructType.fromJson(version.schema).toNullable()
        folders = version.part_folders
        paths = [
            f"{self.folder.path}/{folders[part]}"
            for part in folders
            if partition_filter(part)
        ]
        if not paths:
            return create_empty_df(self.spark, schema.toDDL())
        # Cap the listing parallelism; otherwise Spark starts one task per folder.
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        with temporary_defaults(
            self.spark, {_LISTING_PARALLELISM_SETTING: parallelism}
        ):
            return self.spark.read.schema(schema).parquet(*paths)

    def rejects(self) -> DataFrame:
        """Read the rows that :meth:`replace_with_rejects` quarantined in the current version."""
        version = self.require_current()
        if version.rejects is None:
            raise UnknownTableError(f"no rows were set aside at {self.folder.path}")
        reader = self.spark.read.schema(StructType.fromJson(version.rejects))
        return reader.parquet(f"{self.folder.path}/{version.slot}/{_REJECTED}")

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> TableVersion:
        """Atomically overwrite the table with ``df``."""
        version = TableVersion(
            *self._next(), df.schema.jsonValue(), notes or {}, partition_by
        )
        self._write(df, version, partition_by)
        return self._commit(version)

    def replace_parts(
        self,
        df: DataFrame,
        partition_expr: Column,
        retained_parts: Collection[int],
        notes: Mapping[str, Any],
    ) -> TableVersion:
        """Write ``df`` partitioned by ``partition_expr``, replacing all but ``retained_parts``.

        No row may belong to a retained partition, whose files are left unchanged.
        """
        current = self.current()
        version = TableVersion(*self._next(), df.schema.jsonValue(), notes)
        self._write(
            df.withColumn(_PARTITION_COLUMN, partition_expr),
            version,
            [_PARTITION_COLUMN],
        )
        written_parts = (
            name.partition(f"{_PARTITION_COLUMN}=")[2]
            for name in self.folder.names(version.slot)
        )
        parts = {str(number): current.parts[str(number)] for number in retained_parts}
        parts.update(dict.fromkeys(filter(None, written_parts), version.slot))
        return self._commit(replace(version, parts=parts))

    def replace_with_rejects(self, df: DataFrame, error_column: str) -> TableVersion:
        """Like :meth:`replace`, but quarantine the rows where ``error_column`` is not null.

        Accepted and rejected rows are written in one pass and committed together.
        """
        accepted_schema = df.drop(error_column).schema.jsonValue()
        version = TableVersion(
            *self._next(), accepted_schema, {}, rejects=df.schema.jsonValue()
        )
        flagged_df = df.withColumn("rejected", F.col(error_column).isNotNull())
        flagged_df.write.partitionBy("rejected").parquet(
            f"{self.folder.path}/{version.slot}"
        )
        for name in (_ACCEPTED, _REJECTED):
            self.folder.create(f"{version.slot}/{name}")
        return self._commit(version)

    def expired(self, keep_seconds: float) -> list[str]:
        """List paths not referenced by any version that was current in the last ``keep_seconds``.

        Nothing is deleted; cleanup is left to the storage administrator.
        """
        referenced, oldest_retained = set(), 0
        for version in self._history():
            referenced.update(
                version.part_folders.values() if version.parts else [version.slot]
            )
            oldest_retained = version.number
            if version.written_at <= time.time() - keep_seconds:
                break
        expired_paths = [
            f"{_VERSION_MARKERS_DIR}/{name}"
            for name in self._markers()
            if int(name) < oldest_retained
        ]
        for slot in self.folder.names():
            version_match = re.fullmatch("v([0-9]{8})-[0-9a-f]{8}", slot)
            if (
                version_match
                and int(version_match[1]) < oldest_retained
                and slot not in referenced
            ):
                children = {f"{slot}/{name}" for name in self.folder.names(slot)}
                expired_paths += (
                    children - referenced if children & referenced else [slot]
                )
        return sorted(f"{self.folder.path}/{name}" for name in expired_paths)

    def _write(
        self, df: DataFrame, version: TableVersion, partition_by: Sequence[str]
    ) -> None:
        path = f"{self.folder.path}/{version.slot}"
        if not partition_by:
            df.write.parquet(path)
            return
        # Rebalancing writes few files per partition while splitting skewed ones across tasks.
        with temporary_defaults(self.spark, _PARTITIONED_WRITE_SETTINGS):
            df.hint("rebalance", *partition_by).write.partitionBy(
                *partition_by
            ).parquet(path)

    def _commit(self, version: TableVersion) -> TableVersion:
        version = replace(version, written_at=time.time())
        self.folder.write_marker(
            f"{_VERSION_MARKERS_DIR}/{version.number:08d}", asdict(version)
        )
        return version

    def _markers(self) -> list[str]:
        names = (
            self.folder.names(_VERSION_MARKERS_DIR)
            if self.folder.contains(_VERSION_MARKERS_DIR)
            else []
        )
        return [name for name in names if name.isdigit()]

    def _history(self) -> Iterator[TableVersion]:
        for name in reversed(self._markers()):
            yield TableVersion(
                **self.folder.read_marker(f"{_VERSION_MARKERS_DIR}/{name}")
            )

    def _next(self) -> tuple[int, str]:
        number = max(map(int, self._markers()), default=0) + 1
        return number, f"v{number:08d}-{uuid.uuid4().hex[:8]}"


def find_tables(spark: SparkSession, path: str) -> Iterator[Table]:
    """Recursively yield the tables under a folder."""
    folder = Folder(spark, path)
    if folder.contains(_VERSION_MARKERS_DIR):
        yield Table(spark, path)
    else:
        for name in folder.subfolders():
            yield from find_tables(spark, f"{folder.path}/{name}")


class Warehouse:
    """The tables in one output folder, each stored in a subfolder named after it."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which need not exist yet."""
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
            raise ValueError(f"not a table name: {name!r}")
        return Table(self.spark, f"{self.root}/{name}")

    def read(self, name: str) -> DataFrame:
        """Read a table, raising :class:`UnknownTableError` if it has no committed version."""
        return self.table(name).read()

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads the new version."""
        table = self.table(name)
        return table.read(table.replace(df))

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Like :meth:`write`, but also expose the table to SQL via :meth:`register`."""
        table = self.table(name)
        if not is_in_work_dir(self.spark, self.root):
            CatalogTableName(table.folder, name).require_own()
        table.replace(df, partition_by)
        return self.register(name)

    def register(self, name: str) -> DataFrame:
        """Register a committed table for SQL queries under its name and return its DataFrame.

        A name already registered for another location is rejected. A table in a work directory is
        meant to expire, so it gets a temporary view instead of a catalog entry.
        """
        table = self.table(name)
        version = table.require_current()
        df = table.read(version)
        if is_in_work_dir(self.spark, self.root):
            df.createOrReplaceTempView(name)
        else:
            catalog_entry = CatalogTableName(table.folder, name)
            catalog_entry.point_at(version.subfolder, df.schema, version.partition_by)
        return df
