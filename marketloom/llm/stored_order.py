"""Recover the row order of a sorted Parquet table, since Spark reads files largest first."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.operators.joins import broadcast_if_small
from marketloom.operators.ordered import OrderedScan
from marketloom.session import checkpoint


def with_stored_row_number(df: DataFrame, *columns: Column) -> DataFrame | None:
    """Select a zero-based ``row_no``, ordered by file and row index, followed by ``columns``.

    Only row positions are shuffled, unless there are too many files to broadcast their offsets.
    Returns ``None`` if the input is not backed by Parquet files or a stored row appears twice.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        position_cols = (
            metadata["file_path"].alias("file"),
            metadata["row_index"].alias("index"),
        )
        indexed = df.select(*position_cols, F.struct(*columns).alias("row"))
    except AnalysisException:
        return None
    files = checkpoint(
        # Sort by name length first, so that part 100000 follows part 99999.
        indexed.groupBy(F.length("file").alias("name_length"), "file").agg(
            (F.max("index") + 1).alias("places"),
            (F.count("*") > F.count_distinct("index")).alias("repeats"),
        )
    )
    if not files.filter("repeats").isEmpty():
        return None
    cumulative = OrderedScan(
        [], ["name_length", "file"], sums=["places"]
    ).over_large_groups(files)
    offsets = broadcast_if_small(
        cumulative.selectExpr("file", "running_places - places AS first")
    )
    return indexed.join(offsets, "file").selectExpr("first + index AS row_no", "row.*")
