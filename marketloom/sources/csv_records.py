"""Parse records from CSV files whose quoted fields may span multiple lines.

Spark's CSV reader handles such files poorly: by default it ends a record at every line break, and
with ``multiLine`` it reads each file, however large, in one task. This module reads the files as
lines, in as many splits as their size requires. A line's quote state transition depends only on
that line, so running sums identify the record boundaries. Each task assembles the records within
its split, and only the lines near split boundaries are shuffled.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from marketloom.functions.numbers import coalesce_zero
from marketloom.functions.parsing import matches_fully
from marketloom.operators.joins import broadcast_if_small
from marketloom.session import checkpoint
from marketloom.sources.csv_splits import merge_lines_within_splits
from marketloom.sources.files import Folder
from marketloom.sources.schemas import SOURCE_SCHEMAS, get_source_columns

log = logging.getLogger(__name__)

FILE_TEMPLATE = "{source}.*.csv"
LINES_PER_SLICE = 10_000
MAX_LISTED_FILES = 1000

_READ_OPTIONS = {
    "lineSep": "\n",
    # Disable partition discovery, which would read a subfolder like "day=old" instead of the
    # top-level files.
    "recursiveFileLookup": "true",
    # Hadoop's checksum layer for local files fails on a name with a colon.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Patterns for a well-formed first, middle or last line of a multiline record.
_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_FIELD_PATTERN = f'(?:"{_QUOTED_CONTENT_PATTERN}"|[^",]*+)'
_OPENS_QUOTE_PATTERN = f'(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}'
_CONTINUES_QUOTE_PATTERN = f'{_QUOTED_CONTENT_PATTERN}(?:",{_OPENS_QUOTE_PATTERN})?'
_CLOSES_QUOTE_PATTERN = f'{_QUOTED_CONTENT_PATTERN}"(?:,{_FIELD_PATTERN})*+\r?'


def build_file_patterns(
    template: str = FILE_TEMPLATE, **overrides: str
) -> dict[str, str]:
    """Map each source to its file name glob, using ``template`` unless set in ``overrides``."""
    for source in overrides:
        get_source_columns(source)
    return {
        source: template.replace("{source}", source) for source in SOURCE_SCHEMAS
    } | overrides


FILE_PATTERNS = build_file_patterns()


def read_lines(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Read lines from top-level files matching a glob, as input to :func:`parse_file_records`."""
    lines_df = spark.read.options(**_READ_OPTIONS).text(folder, pathGlobFilter=pattern)
    return _with_file_metadata(lines_df, Folder(spark, folder))


def read_lines_stream(
    spark: SparkSession, folder: str, pattern: str, files_per_batch: int | None = None
) -> DataFrame:
    """Like :func:`read_lines`, but streaming. A micro-batch always contains whole files."""
    reader = spark.readStream.options(**_READ_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_file_metadata(
        reader.text(folder, pathGlobFilter=pattern), Folder(spark, folder)
    )


def _with_file_metadata(lines_df: DataFrame, folder: Folder) -> DataFrame:
    root_pattern = "^[^:/]+:(//[^/]*)?+"
    depth = len(re.findall("/[^/]+", re.sub(root_pattern, "", folder.uri()))) + 1
    lines_df = lines_df.filter(
        F.col("_metadata.file_path").rlike(f"{root_pattern}(/[^/]+){{{depth}}}$")
    )
    # Spark reports the name percent-encoded, and ``url_decode`` would read a plus as a space.
    encoded_name = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    return lines_df.select(
        F.url_decode(encoded_name).alias("file_name"),
        F.col("_metadata.file_block_start").alias("slice"),
        F.col("value").alias("line_text"),
    )


def parse_file_records(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each ``record`` with its ``file_name``, excluding headers and empty lines.

    ``lines_df`` must come directly from the file scan to preserve line order. Most files have the
    expected header and one record per line. An initial scan finds the irregular files, and only
    those go through multiline assembly, unless there are too many to list.
    """
    record = _strip_trailing_cr(F.col("line_text"))
    is_header = record.isin(
        ",".join(columns), ",".join(f'"{name}"' for name in columns)
    )
    irregular_files = (
        _find_irregular_files(lines_df, is_header)
        .orderBy("has_header")
        .take(MAX_LISTED_FILES + 1)
    )
    irregular_names = [row.file_name for row in irregular_files]
    if bad_header_files := sorted(
        row.file_name for row in irregular_files if not row.has_header
    ):
        log.warning(
            "the header is not %s in %s", ",".join(columns), ", ".join(bad_header_files)
        )

    if len(irregular_names) > MAX_LISTED_FILES:
        return _assemble_records_by_split(lines_df)
    single_line_df = lines_df.filter(~is_header & (record != "")).select(
        "file_name", record.alias("record")
    )
    if not irregular_names:
        return single_line_df
    is_irregular = F.col("file_name").isin(irregular_names)
    return single_line_df.filter(~is_irregular).union(
        _assemble_records_by_split(lines_df.filter(is_irregular))
    )


def _assemble_records_by_split(lines_df: DataFrame) -> DataFrame:
    """Like :func:`join_lines` for lines in file order, but avoid shuffling most of them."""
    # The rows depend on how the files were split, so checkpoint them before reading them twice.
    merged_df = checkpoint(merge_lines_within_splits(_with_quote_transitions(lines_df)))
    complete_df = _to_records(merged_df.filter("line_no IS NULL"))
    unmerged_df = merged_df.filter("line_no IS NOT NULL")
    if unmerged_df.filter("slice > 0 OR line_no > 0").isEmpty():
        return complete_df
    unmerged_df = unmerged_df.join(
        broadcast_if_small(_count_leading_plain_lines(unmerged_df)),
        ["file_name", "slice"],
    )
    boundary_df = checkpoint(
        unmerged_df.filter("line_no >= plain_lines").drop("plain_lines")
    )
    return complete_df.union(
        _to_records(unmerged_df.filter("line_no < plain_lines"))
    ).union(join_lines(boundary_df))


def _count_leading_plain_lines(unmerged_df: DataFrame) -> DataFrame:
    """Count the leading lines known to be single-line records in each slice after the first."""
    transition_line = F.when(F.col("closes").isNotNull(), F.col("line_no"))
    leading_count = F.coalesce(F.min(transition_line), F.max("line_no") + 1).alias(
        "head"
    )
    ends_closed = F.max_by(F.col("sets").eqNullSafe(0), transition_line).alias(
        "ends_closed"
    )
    slices_df = (
        _with_quote_transitions(unmerged_df)
        .groupBy("file_name", "slice")
        .agg(leading_count, ends_closed)
    )
    _, preceding, _ = _build_window_specs("file_name", "slice")
    starts_closed = F.coalesce(
        F.last("ends_closed", True).over(preceding), F.col("slice") > 0
    )
    plain_lines = F.when(starts_closed, F.col("head")).otherwise(0)
    return slices_df.select("file_name", "slice", plain_lines.alias("plain_lines"))


def extract_header_records(lines_df: DataFrame) -> DataFrame:
    """Return each file's first line as its ``record``. ``lines_df`` must be in file order."""
    by_file = _with_line_numbers(lines_df.filter(F.col("slice") == 0)).groupBy(
        "file_name"
    )
    return by_file.agg(
        _strip_trailing_cr(F.min_by("line_text", "line_no")).alias("record")
    )


def _with_line_numbers(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumn("line_no", F.monotonically_increasing_id())


def _find_irregular_files(lines_df: DataFrame, is_header: Column) -> DataFrame:
    first_slice_line = F.when(F.col("slice") == 0, F.col("line_no"))
    starts_with_header = F.min(F.when(is_header, first_slice_line)).eqNullSafe(
        F.min(first_slice_line)
    )
    is_regular = (
        starts_with_header
        & (F.count_if(is_header) == 1)
        & (F.max(_quote_parity()) == 0)
    )
    checks = (is_regular.alias("is_plain"), starts_with_header.alias("has_header"))
    return (
        _with_line_numbers(lines_df)
        .groupBy("file_name")
        .agg(*checks)
        .filter(~F.col("is_plain"))
    )


def parse_archived_records(lines_df: DataFrame) -> DataFrame:
    """Parse records from an archive table of ``file_name``, ``line_no`` and ``line_text``."""
    return join_lines(
        lines_df.withColumn("slice", F.floor(F.col("line_no") / LINES_PER_SLICE))
    )


def join_lines(lines_df: DataFrame) -> DataFrame:
    """Assemble records from lines ordered by ``slice`` and ``line_no`` within each file.

    Lines are concatenated only from one that opens a quoted field to one that closes it, and only
    if all lines in between are valid continuations. A line with a stray quote therefore becomes
    its own record and does not affect other lines.
    """
    body_df = _with_record_numbers(lines_df).filter(~F.col("is_first"))
    sorted_lines = F.array_sort(
        F.collect_list(F.struct("slice", "line_no", "line_text"))
    )
    multiline_df = (
        body_df.filter(F.col("record_no").isNotNull())
        .groupBy("file_name", "record_no")
        .agg(F.array_join(sorted_lines["line_text"], "\n").alias("line_text"))
    )
    return _to_records(body_df.filter(F.col("record_no").isNull())).union(
        _to_records(multiline_df)
    )


def _to_records(texts: DataFrame) -> DataFrame:
    records_df = texts.select(
        "file_name", _strip_trailing_cr(F.col("line_text")).alias("record")
    )
    return records_df.filter(F.col("record") != "")


def _with_quote_transitions(lines_df: DataFrame) -> DataFrame:
    """Add each line's effect on the quote state (1 inside a quoted field, 0 outside).

    ``swaps`` marks a line that toggles the state because it could either open or close a field.
    ``sets`` holds the new state for any other line that is not a valid continuation. For both
    kinds, ``closes`` indicates whether the line can close a field.
    """
    text = F.col("line_text")
    is_transition = text.contains('"') & ~matches_fully(text, _CONTINUES_QUOTE_PATTERN)
    patterns = {"opens": _OPENS_QUOTE_PATTERN, "closes": _CLOSES_QUOTE_PATTERN}
    flagged_df = lines_df.withColumns(
        {n: F.when(is_transition, matches_fully(text, p)) for n, p in patterns.items()}
    )
    is_toggle = F.col("opens") & F.col("closes")
    new_state = F.when(~is_toggle, F.col("opens").cast("int"))
    return flagged_df.withColumns(
        {"swaps": coalesce_zero(is_toggle.cast("int")), "sets": new_state}
    ).drop("opens")


def _with_record_numbers(lines_df: DataFrame) -> DataFrame:
    """Flag the header as ``is_first`` and assign a ``record_no`` to lines of multiline records.

    The quote state after a line is the last explicitly set state plus the toggles since, modulo 2.
    An ``anchor`` is that set state plus the running toggle count at the line that set it, so adding
    a later line's running count gives its state. This is computed within each slice, and per-slice
    aggregates propagate the state across slices.
    """
    transitions_df = _with_quote_transitions(lines_df).withColumn(
        "part", F.struct("file_name", "slice")
    )
    anchor = F.col("sets") + F.col("swapped")
    cumulative, preceding, following = _build_window_specs("part", "line_no")
    running_counts = {
        "swapped": F.sum("swaps").over(cumulative),
        "turns": F.count("closes").over(cumulative),
    }
    counts_df = transitions_df.withColumns(running_counts)
    line_state_df = counts_df.withColumn("anchor", F.last(anchor, True).over(preceding))
    line_state_df = line_state_df.withColumn(
        "next_closes", F.last("closes", True).over(following)
    )

    slices_df = counts_df.groupBy("part").agg(
        F.min("line_no").alias("first_line"),
        *(F.max(name).alias(name) for name in running_counts),
        F.max_by(anchor, F.when(anchor.isNotNull(), F.col("line_no"))).alias("anchor"),
        F.min_by("closes", F.when(F.col("closes").isNotNull(), F.col("line_no"))).alias(
            "closes"
        ),
    )
    _, preceding, following = _build_window_specs("part.file_name", "part.slice")
    prior_toggles = F.col("swapped_before")
    slice_state_df = slices_df.withColumn(
        "swapped_before", coalesce_zero(F.sum("swapped").over(preceding))
    ).select(
        "part",
        F.when(F.count("*").over(preceding) == 0, F.col("first_line")).alias(
            "header_no"
        ),
        (
            coalesce_zero(F.last(F.col("anchor") + prior_toggles, True).over(preceding))
            + prior_toggles
        ).alias("entry"),
        coalesce_zero(F.sum("turns").over(preceding)).alias("turns_before"),
        F.last("closes", True).over(following).alias("later_closes"),
    )

    state = F.coalesce("anchor", "entry") + F.col("swapped")
    was_open = (state - F.col("swaps")) % 2 == 1
    is_open = F.coalesce("sets", state % 2) == 1
    transition_no = F.col("turns_before") + F.col("turns")
    will_close = F.coalesce("next_closes", "later_closes")
    record_no = F.when(was_open & F.col("closes"), transition_no - 1).when(
        is_open & will_close, transition_no
    )
    is_first = F.col("line_no").eqNullSafe(F.col("header_no"))
    return line_state_df.join(slice_state_df, "part").withColumns(
        {"record_no": record_no, "is_first": is_first}
    )


def _build_window_specs(
    group: str, order: str
) -> tuple[WindowSpec, WindowSpec, WindowSpec]:
    """Return the cumulative, preceding-rows and following-rows (in reverse order) windows."""
    ascending, descending = (
        Window.partitionBy(group).orderBy(key) for key in (order, F.desc(order))
    )
    start = Window.unboundedPreceding
    return ascending.rowsBetween(start, 0), *(
        w.rowsBetween(start, -1) for w in (ascending, descending)
    )


def _quote_parity() -> Column:
    return F.expr(
        """(octet_length(line_text) - octet_length(replace(line_text, '"'))) % 2"""
    )


def _strip_trailing_cr(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)
