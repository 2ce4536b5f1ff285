"""Data quality audits of the raw tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.numbers import coalesce_zero
from marketloom.functions.orders import is_delivered
from marketloom.functions.times import whole_seconds_between
from marketloom.models.staging import Staging
from marketloom.operators.joins import union_all
from marketloom.operators.profiles import prepend_labels
from marketloom.sources.csv_fields import parse_record_fields
from marketloom.sources.csv_records import parse_archived_records
from marketloom.sources.schemas import SOURCE_SCHEMAS, raw_table_name

# (child source, column, parent source); the column has the same name on both sides.
FOREIGN_KEYS = (
    ("orders", "customer_id", "customers"),
    ("order_items", "order_id", "orders"),
    ("order_items", "product_id", "products"),
    ("order_items", "seller_id", "sellers"),
    ("order_payments", "order_id", "orders"),
    ("order_reviews", "order_id", "orders"),
    ("products", "product_category_name", "category_translation"),
)

# Maps each violation to its two timestamp columns, in the expected chronological order.
TIMESTAMP_ORDER_CHECKS = {
    "approved_before_purchase": ("ordered_at", "approved_at"),
    "shipped_before_approval": ("approved_at", "shipped_at"),
    "delivered_before_shipping": ("shipped_at", "delivered_at"),
}


def count_duplicate_rows(staged: Staging) -> DataFrame:
    """Count distinct rows and their surplus duplicates, by raw table and number of copies."""

    def count_copies(source: str) -> DataFrame:
        counts = (
            staged.raw(source)
            .groupBy(*SOURCE_SCHEMAS[source])
            .agg(F.count("*").alias("copies"))
        )
        return prepend_labels(
            counts.select("copies"), table_name=raw_table_name(source)
        )

    return (
        union_all(count_copies(source) for source in SOURCE_SCHEMAS)
        .groupBy("table_name", "copies")
        .agg(F.count("*").alias("distinct_rows"))
        .withColumn("surplus_rows", F.col("distinct_rows") * (F.col("copies") - 1))
    )


def count_orphan_keys(staged: Staging) -> DataFrame:
    """Count the distinct child rows, and those with no matching parent, for each foreign key.

    Child and parent keys are unioned and aggregated instead of joined, so a hot key is reduced to
    one row per task before the shuffle, and a parent's keys are shuffled once for all its children.
    """
    keys_by_child: dict[str, list[str]] = {}
    for child, column, _ in FOREIGN_KEYS:
        keys_by_child.setdefault(child, []).append(column)
    parent_by_key = {column: parent for _, column, parent in FOREIGN_KEYS}

    def unpivot_keys(df: DataFrame, columns: list[str], role: str) -> DataFrame:
        return prepend_labels(df.unpivot([], columns, "column", "value"), role=role)

    child_dfs = [
        unpivot_keys(staged.raw(name).distinct(), keys, name)
        for name, keys in keys_by_child.items()
    ]
    parent_dfs = [
        unpivot_keys(staged.raw(name), [key], "parent")
        for key, name in parent_by_key.items()
    ]
    count_exprs = (
        F.count_if(F.col("role") == role).alias(role)
        for role in (*keys_by_child, "parent")
    )
    key_counts = (
        union_all(child_dfs + parent_dfs).groupBy("column", "value").agg(*count_exprs)
    )

    is_null = F.col("value").isNull()
    is_orphan = ~is_null & (F.col("parent") == 0)

    def build_check(child: str, column: str, parent: str) -> Column:
        row_count = F.when(F.col("column") == column, F.col(child))
        return F.struct(
            F.lit(raw_table_name(child)).alias("child_table"),
            F.lit(column).alias("column_name"),
            F.lit(raw_table_name(parent)).alias("parent_table"),
            coalesce_zero(F.sum(row_count)).alias("child_rows"),
            coalesce_zero(F.sum(F.when(is_null, row_count))).alias("null_rows"),
            coalesce_zero(F.sum(F.when(is_orphan, row_count))).alias("orphan_rows"),
            F.count_if(is_orphan & (row_count > 0)).alias("orphan_values"),
        )

    checks = F.array(*(build_check(*foreign_key) for foreign_key in FOREIGN_KEYS))
    return key_counts.agg(checks.alias("checks")).select(F.inline("checks"))


def find_timeline_violations(staged: Staging) -> DataFrame:
    """Return one row per order and violation for out-of-sequence or missing required timestamps."""

    def build_violation(
        name: str, condition: Column, seconds: Column | None = None
    ) -> Column:
        gap = (F.lit(None) if seconds is None else seconds).cast("bigint")
        return F.when(
            condition, F.struct(F.lit(name).alias("fault"), gap.alias("seconds"))
        )

    violations = [
        build_violation(
            name, F.col(later) < F.col(earlier), whole_seconds_between(later, earlier)
        )
        for name, (earlier, later) in TIMESTAMP_ORDER_CHECKS.items()
    ]
    violations.append(
        build_violation("missing_purchase_time", F.col("ordered_at").isNull())
    )
    violations.append(
        build_violation(
            "missing_delivery_time", is_delivered() & F.col("delivered_at").isNull()
        )
    )
    return (
        staged.with_repeats("orders")
        .filter(F.col("order_id").isNotNull())
        .select("order_id", F.inline(F.array(*violations)))
        .filter(F.col("fault").isNotNull())
        .groupBy("order_id", "fault")
        .agg(F.max("seconds").alias("worst_seconds"))
    )


def audit_csv_quoting(lines: DataFrame) -> DataFrame:
    """Count the records in each CSV file that a line-based parser would split or misalign.

    ``lines`` holds the files as rows of ``file_name``, ``line_no`` and ``line_text``.
    """
    lines = lines.filter(F.col("file_name").endswith(".csv"))
    record = F.col("record")
    is_multiline = record.contains("\n")
    has_escaped_quote = record.contains('""') & F.array_join(
        parse_record_fields(), ""
    ).contains('"')
    count_exprs = {
        "record_count": F.count("*"),
        "multiline_records": F.count_if(is_multiline),
        "quote_records": F.count_if(has_escaped_quote),
        "at_risk_records": F.count_if(is_multiline | has_escaped_quote),
    }
    records = parse_archived_records(lines).groupBy("file_name")
    records = records.agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    line_counts = lines.groupBy("file_name").agg(F.count("*").alias("line_count"))
    return line_counts.join(records, "file_name", "left").fillna(0, list(count_exprs))
