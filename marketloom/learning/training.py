"""Time-based train/test split shared by the models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_CUTOFF = "2023-09-01"


def is_before(timestamp_col: str, cutoff: str) -> Column:
    """Return whether a row predates ``cutoff`` and so belongs to the training set."""
    return F.col(timestamp_col) < F.lit(cutoff).cast("timestamp_ntz")
