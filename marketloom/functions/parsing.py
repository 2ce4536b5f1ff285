"""Strict parsing of exported strings into typed values.

Spark's casts are lenient: they trim whitespace and accept ``1e3``, ``+5`` or a date with no time.
These helpers only cast values that exactly match the export format for the target type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Export format for each type. Year 0000 is not a valid calendar year.
VALUE_PATTERNS = {
    "int": r"-?[0-9]+",
    "bigint": r"-?[0-9]+",
    "double": r"-?[0-9]+(\.[0-9]+)?",
    "decimal(12,2)": r"-?[0-9]{1,10}(\.[0-9]{1,2})?",
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_sql(column: str, data_type: str) -> str:
    """Build SQL to cast a string column to ``data_type``; null if malformed or out of range."""
    if data_type == "string":
        return column
    is_well_formed = rf"{column} RLIKE r'\A{VALUE_PATTERNS[data_type]}\z'"
    return f"CASE WHEN {is_well_formed} THEN try_cast({column} AS {data_type}) END"


def parse_time(column: str) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null if it is invalid."""
    return F.expr(parse_sql(column, "timestamp_ntz"))


def require_time(column: str) -> Column:
    """Like :func:`parse_time`, but fail the job on an invalid non-null value."""
    parse_error = F.raise_error(F.concat(F.lit(f"{column} is not a time: "), column))
    return F.when(
        F.col(column).isNotNull(), F.coalesce(parse_time(column), parse_error)
    )
