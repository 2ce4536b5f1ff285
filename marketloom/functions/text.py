"""Normalize text for comparison. Uses pandas because Spark lacks Unicode normalization."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_case(text: Column) -> Column:
    """Case-fold text and normalize it to NFD, which decomposes accents into combining marks."""

    @F.pandas_udf("string")
    def casefold_udf(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFD").str.casefold().str.normalize("NFD")

    return casefold_udf(text)


def normalize_text(text: Column) -> Column:
    """Apply :func:`fold_case`, strip accents, and collapse and trim whitespace."""
    unaccented = F.regexp_replace(fold_case(text), r"\p{M}+", "")
    return F.trim(F.regexp_replace(unaccented, r"[\s\p{Z}]+", " "))
