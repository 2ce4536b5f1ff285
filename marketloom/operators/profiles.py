"""Profile every column of a table in a single pass."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Named metric functions that take a column and the name of its data type.
TypedMeasures = Mapping[str, Callable[[Column, str], Column]]


def profile_columns(
    df: DataFrame,
    typed_metrics: TypedMeasures | None = None,
    **metrics: Callable[[Column], Column],
) -> DataFrame:
    """Return one row per column with its name, position, type and metrics, even if ``df`` is empty.

    A metric is a function that maps a column to an aggregate expression, such as ``F.count``.
    """
    columns, types = zip(*((F.col(name), data_type) for name, data_type in df.dtypes))
    agg_exprs = {label: map(metric, columns) for label, metric in metrics.items()}
    agg_exprs |= {
        label: map(metric, columns, types)
        for label, metric in (typed_metrics or {}).items()
    }
    metric_arrays = (
        F.array(*aggregates).alias(label) for label, aggregates in agg_exprs.items()
    )
    metadata_sql = ", ".join(
        f"struct({name!r}, {position}, {data_type!r})"
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    )
    return (
        df.agg(*metric_arrays)
        .selectExpr(
            f"inline(array({metadata_sql})) AS (column_name, column_no, data_type)", "*"
        )
        .withColumns({label: F.expr(f"{label}[column_no - 1]") for label in agg_exprs})
    )


def profile_nulls(
    df: DataFrame,
    typed_metrics: TypedMeasures | None = None,
    **metrics: Callable[[Column], Column],
) -> DataFrame:
    """Profile the table's shape and each column's type and null count, plus any extra metrics."""
    column_count = F.lit(len(df.columns))
    row_count = F.count("*")
    return profile_columns(
        df,
        typed_metrics,
        column_count=lambda _: column_count,
        row_count=lambda _: row_count,
        null_count=lambda column: row_count - F.count(column),
        **metrics,
    )


def prepend_labels(df: DataFrame, **labels: object) -> DataFrame:
    """Prepend literal columns that identify each input of a union."""
    return df.select(*(F.lit(value).alias(name) for name, value in labels.items()), "*")
