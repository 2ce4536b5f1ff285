"""Validate CSV records against the declared schema of their source.

A record is accepted when it has the declared number of fields, every field parses as its type and
its quotes are balanced. Whitespace is not trimmed, a backslash is not an escape character, and an
empty field is null.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.parsing import parse_sql

REJECTED_SCHEMA = (
    "file_name string, first_field string, field_count int, reason string, "
    "bad_column string, bad_value string, record string"
)

# The pattern matches a comma and the following field. Its possessive quantifiers prevent a regex
# stack overflow on long fields.
_FIELDS_SQL = """
    CASE WHEN contains(record, '"') THEN transform(
        regexp_extract_all(',' || record, ',("(?:[^"]++|"")*+"|[^,]*+)'),
        field -> CASE
            WHEN startswith(field, '"') THEN replace(substr(field, 2, length(field) - 2), '""', '"')
            ELSE field
        END
    ) ELSE split(record, ',') END
"""

_FAULT_SQL_TEMPLATE = """
    CASE WHEN is_unbalanced OR field_count <> {expected} OR misfit IS NOT NULL THEN named_struct(
        'first_field', nullif(fields[0], ''),
        'field_count', field_count,
        'reason', CASE
            WHEN is_unbalanced THEN 'unbalanced_quote'
            WHEN field_count < {expected} THEN 'too_few_fields'
            WHEN field_count > {expected} THEN 'too_many_fields'
            ELSE 'bad_value'
        END,
        'bad_column', get(array({names}), misfit),
        'bad_value', get(fields, misfit),
        'record', record
    ) END AS fault
"""

# Candidate types for schema inference, narrowest first, keyed by reported name.
_INFERRED_TYPES = {
    "int": "int",
    "bigint": "bigint",
    "double": "double",
    "timestamp": "timestamp_ntz",
}
STORED_TYPES = {**_INFERRED_TYPES, "string": "string"}


def parse_record_fields() -> Column:
    """Split ``record`` into fields, stripping enclosing quotes and unescaping doubled quotes."""
    return F.expr(_FIELDS_SQL)


def has_unbalanced_quote() -> Column:
    """Check whether ``record`` contains an odd number of quotes."""
    return F.expr(
        """(octet_length(record) - octet_length(replace(record, '"'))) % 2 = 1"""
    )


def parse_header_names(headers_df: DataFrame) -> DataFrame:
    """Parse each header ``record`` into ``names``; empty if any name is empty or duplicated."""
    names = F.col("names")
    is_valid = F.size(F.array_distinct(F.array_remove(names, ""))) == F.size(names)
    valid_names = (
        F.when(is_valid, names)
        .otherwise(F.array().cast("array<string>"))
        .alias("names")
    )
    return headers_df.withColumn("names", parse_record_fields()).select(
        "file_name", valid_names
    )


def with_raw_fields(records_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``fields``, ``field_count`` and each column's raw string value to the records."""
    # The generator stops the optimizer from rewriting a later filter to split once per column.
    split_df = records_df.withColumn(
        "fields", F.explode(F.array(parse_record_fields()))
    )
    value_exprs = (
        f"nullif(get(fields, {index}), '') AS {name}"
        for index, name in enumerate(columns)
    )
    return split_df.selectExpr("*", "size(fields) AS field_count", *value_exprs)


def validate_records(records_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Return each record's ``file_name``, typed values and ``fault`` (null if accepted)."""
    value_exprs = (
        f"{parse_sql(name, data_type)} AS {name}" for name, data_type in columns.items()
    )
    typed_df = with_raw_fields(records_df, list(columns)).selectExpr(
        "file_name", "record", "fields", "field_count", *value_exprs
    )
    invalid_cases = " ".join(
        f"WHEN {name} IS NULL AND get(fields, {index}) <> '' THEN {index}"
        for index, name in enumerate(columns)
    )
    first_invalid_index = F.expr(
        f"CASE WHEN field_count <> {len(columns)} THEN NULL {invalid_cases} END"
    )
    fault_sql = _FAULT_SQL_TEMPLATE.format(
        expected=len(columns), names=", ".join(map(repr, columns))
    )
    checks = {"misfit": first_invalid_index, "is_unbalanced": has_unbalanced_quote()}
    return typed_df.withColumns(checks).selectExpr("file_name", *columns, fault_sql)


def get_accepted_rows(validated_df: DataFrame) -> DataFrame:
    """Return the typed rows that passed validation, with their ``file_name``."""
    return validated_df.filter(F.col("fault").isNull()).drop("fault")


def get_rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return invalid records with their text and rejection reason, as in ``REJECTED_SCHEMA``."""
    return validated_df.filter(F.col("fault").isNotNull()).select(
        "file_name", "fault.*"
    )


def infer_types(records_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Infer the narrowest type that fits all values of each column, ignoring its declared type.

    Records with the wrong number of fields are excluded.
    """
    complete_df = with_raw_fields(records_df, columns).filter(
        F.col("field_count") == len(columns)
    )
    return infer_narrowest_types(complete_df, columns)


def infer_narrowest_types(raw_df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return one row per string column, in order, with the narrowest type that fits its values."""

    def build_inference_sql(position: int, name: str) -> str:
        type_cases = " ".join(
            f"WHEN count({parse_sql(name, data_type)}) THEN '{reported_type}'"
            for reported_type, data_type in _INFERRED_TYPES.items()
        )
        type_sql = (
            f"CASE count({name}) WHEN 0 THEN 'string' {type_cases} ELSE 'string' END"
        )
        return f"struct({position}, '{name}', count({name}), {type_sql})"

    structs_sql = ", ".join(
        build_inference_sql(*column) for column in enumerate(columns, start=1)
    )
    inferred_df = raw_df.selectExpr(f"array({structs_sql}) AS findings").select(
        F.inline("findings")
    )
    return inferred_df.toDF("column_no", "column_name", "value_count", "inferred_type")
