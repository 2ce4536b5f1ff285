"""Load CSV exports with schema inference: column names from headers, types from values."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from functools import partial
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.parsing import parse_sql
from marketloom.operators.joins import join_skewed, union_all
from marketloom.operators.profiles import profile_nulls
from marketloom.session import checkpoint, run_concurrently, temporary_defaults
from marketloom.sources import csv_fields, csv_records
from marketloom.sources.files import Folder
from marketloom.sources.landing import csv_files
from marketloom.sources.schemas import SOURCE_SCHEMAS, raw_table_name
from marketloom.sources.tables import Table, Warehouse, create_empty_df

log = logging.getLogger(__name__)

_REPORT_SCHEMA = (
    "table_name string, column_name string, column_type string, row_count bigint, "
    "rejected_count bigint, null_count bigint, distinct_count bigint, total double"
)


def load_by_header(csv_dir: str, warehouse: Warehouse) -> DataFrame:
    """Overwrite ``raw_SOURCE`` from the files matching ``SOURCE.*.csv``, for every source found.

    Each table has the union of its files' header columns, with nulls where a file lacks a column.
    Each column gets the narrowest type that fits all its values. A header with an empty or
    duplicate name contributes no columns. Records whose field count does not match the header go
    to ``rejected_SOURCE`` with their file name. A header that differs from its source's declared
    schema is loaded with a warning.

    Returns one row per written column, with its type, counts and, if numeric, its sum.
    """
    spark = warehouse.spark
    name_parts = (
        file.base_name.split(".") for file in csv_files(Folder(spark, csv_dir))
    )
    sources = sorted({parts[0] for parts in name_parts if parts[0] and len(parts) > 2})
    # Headers are case-sensitive, so two column names may differ only in case.
    with temporary_defaults(spark, {"spark.sql.caseSensitive": "true"}):
        load_jobs = (
            partial(_load_source, csv_dir, warehouse, source) for source in sources
        )
        return union_all(
            [
                create_empty_df(spark, _REPORT_SCHEMA),
                *run_concurrently(spark, load_jobs),
            ]
        )


def _load_source(csv_dir: str, warehouse: Warehouse, source: str) -> DataFrame:
    spark = warehouse.spark
    declared_cols = list(SOURCE_SCHEMAS.get(source, ()))
    pattern = re.sub(r"[][{}*?\\,]", r"\\\g<0>", source) + ".*.csv"
    lines = csv_records.read_lines(spark, csv_dir, pattern)
    headers = checkpoint(
        csv_fields.parse_header_names(csv_records.extract_header_records(lines))
    )
    header_cols = {
        row.col for row in headers.select(F.explode("names")).distinct().collect()
    }
    columns = [name for name in declared_cols if name in header_cols] + sorted(
        header_cols.difference(declared_cols)
    )

    most_common_header = (
        headers.groupBy("names").count().orderBy(F.desc("count"), "names").first()
    )
    records = csv_records.parse_file_records(
        lines, declared_cols or (most_common_header.names if most_common_header else [])
    )
    records = join_skewed(csv_fields.with_raw_fields(records, []), headers, "file_name")
    is_valid = (
        F.col("field_count") == F.size("names")
    ) & ~csv_fields.has_unbalanced_quote()
    records = records.withColumn(
        "by_name", F.when(is_valid, F.map_from_arrays("names", "fields"))
    )
    # Use positional aliases until the write, since header names may contain any character.
    aliases = {f"c{i}": name for i, name in enumerate(columns)}
    values = (
        F.nullif(F.col("by_name")[name], F.lit("")).alias(c)
        for c, name in aliases.items()
    )
    malformed_record = F.when(~is_valid, F.col("record")).alias("record")
    records = checkpoint(records.select("file_name", malformed_record, *values))

    def get_table(name: str) -> Table:
        return Table(spark, f"{warehouse.root}/{quote(name, safe='')}")

    raw_table = get_table(raw_table_name(source))
    rejected_table = get_table(f"rejected_{source}")
    rejected_table.replace(
        records.select("file_name", "record").filter(F.col("record").isNotNull())
    )
    if not columns:
        log.warning("no file of %s has a usable header, so no table is written", source)
        return create_empty_df(spark, _REPORT_SCHEMA)
    valid_df = records.filter(F.col("record").isNull())
    types = [
        row.inferred_type
        for row in csv_fields.infer_narrowest_types(valid_df, aliases).collect()
    ]
    cast_exprs = map(
        parse_sql, aliases, (csv_fields.STORED_TYPES[type_name] for type_name in types)
    )
    raw_table.replace(valid_df.selectExpr(*cast_exprs).toDF(*columns))
    if re.fullmatch("[a-z0-9_]+", source) and len(
        {name.lower() for name in header_cols}
    ) == len(header_cols):
        warehouse.register(raw_table_name(source))
    return _build_load_report(
        raw_table_name(source), raw_table.read(), types, rejected_table.read().count()
    )


def _build_load_report(
    table_name: str, df: DataFrame, types: Sequence[str], rejected_count: int
) -> DataFrame:
    def lookup_by_column_no(values: Sequence[str]) -> Column:
        return F.element_at(F.lit(list(values)), F.col("column_no"))

    def sum_if_numeric(column: Column, data_type: str) -> Column:
        if data_type in ("int", "bigint"):
            return F.sum(column.cast("decimal(38,0)")).cast("double")
        return F.sum(column) if data_type == "double" else F.lit(None).cast("double")

    aliased_df = df.toDF(*(f"c{i}" for i in range(len(types))))
    profile = profile_nulls(
        aliased_df, {"total": sum_if_numeric}, distinct_count=F.count_distinct
    )
    report = profile.select(
        F.lit(table_name).alias("table_name"),
        lookup_by_column_no(df.columns).alias("column_name"),
        lookup_by_column_no(types).alias("column_type"),
        "row_count",
        F.lit(rejected_count).cast("bigint").alias("rejected_count"),
        "null_count",
        "distinct_count",
        "total",
    )
    return checkpoint(report)
