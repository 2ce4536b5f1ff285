"""Compare Spark results with expected rows and with SQL statements run by DuckDB."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

# Map engine-specific type names to a common Spark type family. Spark and DuckDB widen sums
# differently, so numeric widths are checked in the example-based tests instead.
_TYPE_FAMILIES = {
    **dict.fromkeys(
        ["tinyint", "smallint", "integer", "bigint", "ubigint", "hugeint"], "long"
    ),
    "varchar": "string",
    "list": "array",
}


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query the tables in ``data_dir`` with DuckDB; return (name, type family) pairs and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_glob = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"create view {table_path.stem} as select * from '{file_glob}'"
            )
        result = connection.sql(sql)
        type_map = _TYPE_FAMILIES | {"timestamp": "timestamp_ntz"}
        column_types = [
            type_map.get(data_type.id, data_type.id) for data_type in result.types
        ]
        return list(zip(result.columns, column_types)), result.fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return _sort_rows(df.collect())


def assert_rows_equal(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, type families and rows match the DuckDB query result."""
    expected_schema, expected_rows = run_sql(sql, data_dir)
    types = [field.dataType.typeName() for field in df.schema]
    schema = [
        (name, _TYPE_FAMILIES.get(dtype, dtype))
        for name, dtype in zip(df.columns, types)
    ]
    assert schema == expected_schema, f"{schema} != {expected_schema}"
    assert_rows_equal(df.collect(), expected_rows)


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list[tuple]:
        return [
            (v is not None, round(v, 6) if isinstance(v, float) else v) for v in row
        ]

    return sorted(map(tuple, rows), key=sort_key)
