"""Detect inconsistent spellings of categorical values.

All jobs compare strings exactly, so a status of ``Delivered`` is excluded from the marts and a
lowercase state gets its own row in every report. This audit shows what to correct at the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions.text import normalize_text
from marketloom.models.staging import Staging
from marketloom.operators.joins import join_null_safe, union_all
from marketloom.operators.profiles import prepend_labels
from marketloom.session import checkpoint
from marketloom.sources.schemas import raw_table_name

# The categorical (non-identifier) columns of each source.
LABEL_COLUMNS = {
    "orders": ["order_status"],
    "order_payments": ["payment_type"],
    "products": ["product_category_name"],
    "customers": ["customer_city", "customer_state"],
    "sellers": ["seller_city", "seller_state"],
    "geolocation": ["geolocation_city", "geolocation_state"],
}


def find_spelling_variants(staged: Staging) -> DataFrame:
    """Find spellings that differ from the canonical one only in case, accents or whitespace.

    The canonical ``usual_spelling`` is the variant with the most raw rows in its column. Ties are
    broken by ascending sort order.
    """

    def unpivot_spellings(source: str, columns: list[str]) -> DataFrame:
        values = staged.raw(source).unpivot([], columns, "column_name", "spelling")
        return prepend_labels(values.dropna(), table_name=raw_table_name(source))

    # Aggregate first, so that each spelling is normalized in Python only once.
    counts = checkpoint(
        union_all(unpivot_spellings(*entry) for entry in LABEL_COLUMNS.items())
        .groupBy("table_name", "column_name", "spelling")
        .agg(F.count("*").alias("row_count"))
        .withColumn("plain", normalize_text(F.col("spelling")))
    )
    group_keys = ["table_name", "column_name", "plain"]
    most_common = F.min_by("spelling", F.struct(-F.col("row_count"), "spelling"))
    canonical_df = counts.groupBy(*group_keys).agg(most_common.alias("usual_spelling"))
    variants = join_null_safe(counts, canonical_df, group_keys).filter(
        "spelling <> usual_spelling"
    )
    return variants.select(
        "table_name", "column_name", "spelling", "usual_spelling", "row_count"
    )
