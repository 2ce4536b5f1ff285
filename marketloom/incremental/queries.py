"""Apply the order updates in a data directory to tables built from its raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketloom.incremental.segments import SegmentTable
from marketloom.models.staging import Staging
from marketloom.session import new_work_dir
from marketloom.sources.inputs import InputTables


def segment_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the segments from the order updates and return customers whose segment changed."""
    inputs = InputTables(spark, data_dir)
    output_path = out_dir or new_work_dir(spark, "segments")
    segments = SegmentTable(spark, output_path, Staging(inputs.read))
    segments.start()
    return segments.refresh(inputs.read("order_updates"))
