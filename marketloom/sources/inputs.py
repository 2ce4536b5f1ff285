"""Look up the input tables of a data folder by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketloom.session import QUERY_DEFAULTS, set_defaults
from marketloom.sources.files import Folder
from marketloom.sources.schemas import get_table_schema
from marketloom.sources.tables import Warehouse


class InputTables:
    """A folder of input tables, stored as ``NAME.parquet`` or written by the load job."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        set_defaults(spark, QUERY_DEFAULTS)
        self.spark = spark
        self._folder = Folder(spark, data_dir)

    def has(self, name: str) -> bool:
        """Return whether the table exists in the folder."""
        warehouse_table = Warehouse(self.spark, self._folder.path).table(name)
        return (
            self._folder.contains(f"{name}.parquet")
            or warehouse_table.current() is not None
        )

    def read(self, name: str) -> DataFrame:
        """Read a declared table, raising an error if it is unknown or missing."""
        schema = get_table_schema(name)
        if self._folder.contains(f"{name}.parquet"):
            return self.spark.read.schema(schema).parquet(
                f"{self._folder.path}/{name}.parquet"
            )
        return Warehouse(self.spark, self._folder.path).read(name)
