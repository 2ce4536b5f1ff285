"""Spark catalog entries that point to the current version of a table."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql.types import StructType

from marketloom.sources.files import Folder


class NameTakenError(RuntimeError):
    """Raised when a catalog name is already registered for data in another location."""


class CatalogTableName:
    """A name in the current database for an external table located under ``folder``."""

    def __init__(self, folder: Folder, name: str) -> None:
        self._spark = folder.spark
        self._folder = folder
        self._name = name
        self._entry = self._qualified(name)

    def require_own(self) -> bool:
        """Return whether the name is registered in the catalog.

        Raise :class:`NameTakenError` if it refers to anything other than this table.
        """
        catalog = self._spark.catalog
        if not catalog.tableExists(self._entry):
            return False
        if catalog.getTable(self._entry).tableType == "EXTERNAL":
            details = self._spark.sql(
                f"DESCRIBE TABLE EXTENDED {self._entry}"
            ).collect()
            location = {row.col_name: row.data_type for row in details}.get("Location")
            if location and self._folder.encloses(location):
                return True
        raise NameTakenError(
            f"{self._entry} exists and does not lie in {self._folder.path}"
        )

    def point_at(
        self, subfolder: str, schema: StructType, partition_by: Sequence[str]
    ) -> None:
        """Point the catalog entry at the Parquet files in a subfolder.

        This usually takes a single ``ALTER TABLE``. A schema change or a partitioned table requires
        a new entry, which is first built under a staging name.
        """
        spark, table_name = self._spark, self._entry
        exists = self.require_own()
        location = re.sub(r"(['\\])", r"\\\1", f"{self._folder.uri()}/{subfolder}")
        if exists and not partition_by and self._is_plain_with(schema):
            spark.sql(f"ALTER TABLE {table_name} SET LOCATION '{location}'")
            spark.catalog.refreshTable(table_name)
        else:
            staging_name = (
                self._qualified(f"{self._name}_{uuid.uuid4().hex}")
                if exists
                else table_name
            )
            partition_clause = (
                f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
            )
            definition = f"({schema.toDDL()}) USING parquet {partition_clause} LOCATION '{location}'"
            spark.sql(f"CREATE TABLE {staging_name} {definition}")
            if partition_by:
                spark.catalog.recoverPartitions(staging_name)
            if exists:
                # Dropping an external table does not delete its files.
                spark.sql(f"DROP TABLE {table_name}")
                spark.sql(f"ALTER TABLE {staging_name} RENAME TO {table_name}")
        # A temporary view from a run without an output folder would shadow the table.
        spark.catalog.dropTempView(self._name)

    def _is_plain_with(self, schema: StructType) -> bool:
        """Return whether the table is unpartitioned and matches ``schema``.

        Partitioning adds rows to the ``DESCRIBE`` output, so a partitioned table never matches.
        """
        describe_rows = self._spark.sql(f"DESCRIBE TABLE {self._entry}").collect()
        expected_columns = [
            (field.name, field.dataType.simpleString()) for field in schema
        ]
        return [row[:2] for row in describe_rows] == expected_columns

    def _qualified(self, name: str) -> str:
        return f"`{self._spark.catalog.currentDatabase()}`.`{name}`"
