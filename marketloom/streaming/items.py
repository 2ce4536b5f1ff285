"""Streaming order item jobs: CSV ingestion and monthly sales per seller."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from marketloom.functions.numbers import money_sum_or_zero
from marketloom.functions.times import month_start
from marketloom.session import cached
from marketloom.sources import csv_fields, csv_records
from marketloom.sources.changing_tables import BatchLog
from marketloom.sources.schemas import SOURCE_SCHEMAS, raw_table_name, get_table_schema
from marketloom.streaming.jobs import StreamMergeJob, StreamJob, deduplicate_stream


class CsvIngest(StreamJob):
    """Ingest a source's CSV files exactly once as they arrive in a watched folder.

    Valid records are appended to ``rows`` and invalid records to ``rejects``.
    """

    def __init__(
        self,
        spark: SparkSession,
        watched: str,
        source: str,
        folder: str,
        files_per_batch: int | None = None,
        patterns: Mapping[str, str] = csv_records.FILE_PATTERNS,
    ) -> None:
        super().__init__(spark, folder)
        table_name = raw_table_name(source)
        schema = f"file_name string, {get_table_schema(table_name)}"
        self.rows = BatchLog(spark, f"{self.folder}/{table_name}", schema)
        self.rejects = BatchLog(
            spark, f"{self.folder}/rejected", csv_fields.REJECTED_SCHEMA
        )
        self._columns = SOURCE_SCHEMAS[source]
        self._lines = csv_records.read_lines_stream(
            spark, watched, patterns[source], files_per_batch
        )

    def read(self) -> DataFrame:
        """Return the accepted records with their ``file_name``."""
        return self.rows.read()

    def file_report(self, **totals: str) -> DataFrame:
        """Count accepted and rejected records per file and sum each ``alias=column`` in ``totals``."""
        records = self.rows.read().unionByName(
            self.rejects.read(), allowMissingColumns=True
        )
        return records.groupBy("file_name").agg(
            F.count_if(F.col("reason").isNull()).alias("accepted"),
            F.count("reason").alias("rejected"),
            *(
                money_sum_or_zero(column).alias(alias)
                for alias, column in totals.items()
            ),
        )

    def _writer(self) -> DataStreamWriter:
        def load_batch(lines: DataFrame, batch_id: int) -> None:
            records = csv_records.parse_file_records(lines, list(self._columns))
            with cached(
                csv_fields.validate_records(records, self._columns)
            ) as validated:
                self.rows.append(csv_fields.get_accepted_rows(validated), batch_id)
                self.rejects.append(
                    csv_fields.get_rejected_records(validated), batch_id
                )

        return self._lines.writeStream.foreachBatch(load_batch)


class SellerSales(StreamMergeJob):
    """Aggregate item count, revenue and freight by seller and shipping deadline month.

    Duplicate item rows are counted once, no matter how late they arrive.
    """

    _SCHEMA = (
        "seller_id string, limit_month date, item_count bigint, "
        "revenue decimal(18,2), freight decimal(18,2)"
    )

    def __init__(self, items: DataFrame, folder: str) -> None:
        super().__init__(items.sparkSession, folder)
        key_columns = ["seller_id", "limit_month"]
        self._sales = self._table("sales", key_columns, self._SCHEMA, "limit_month")
        self._items = items

    def read(self) -> DataFrame:
        """Return one row per seller and month."""
        return self._sales.read()

    def _changes(self) -> DataFrame:
        return deduplicate_stream(self._items).select(
            "seller_id",
            month_start("shipping_limit_date").alias("limit_month"),
            F.lit(1).alias("item_count"),
            F.col("price").alias("revenue"),
            F.col("freight_value").alias("freight"),
        )

    def _merge(self, changes: DataFrame, batch_id: int) -> None:
        aggregations = [
            F.sum("item_count").alias("item_count"),
            money_sum_or_zero("revenue").alias("revenue"),
            money_sum_or_zero("freight").alias("freight"),
        ]
        self._sales.accumulate(changes, aggregations, batch_id)
