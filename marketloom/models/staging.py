"""Staging models: deduplicated raw tables with shorter column names.

Replaying a load produces exact duplicates, so every model deduplicates on all columns. Rows that
share an ID but differ in other columns are kept for the data quality tests to detect.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.parsing import parse_time, require_time
from marketloom.operators.layout import KeyLayout, infer_key_layout
from marketloom.sources.inputs import InputTables
from marketloom.sources.schemas import SOURCE_SCHEMAS, UnknownTableError, raw_table_name

# Raw-to-staged column name mapping for each source. Unlisted columns keep their names.
STAGING_COLUMN_RENAMES: Mapping[str, Mapping[str, str]] = {
    "orders": {
        "order_purchase_timestamp": "ordered_at",
        "order_approved_at": "approved_at",
        "order_delivered_carrier_date": "shipped_at",
        "order_delivered_customer_date": "delivered_at",
        "order_estimated_delivery_date": "estimated_delivery_at",
    },
    "customers": {
        "customer_zip_code_prefix": "zip_code",
        "customer_city": "city",
        "customer_state": "state",
    },
    "order_items": {},
    "order_payments": {},
    "order_reviews": {
        "review_comment_title": "comment_title",
        "review_comment_message": "comment_message",
        "review_creation_date": "created_at",
        "review_answer_timestamp": "answered_at",
    },
    "products": {
        "product_category_name": "category_name",
        "product_name_lenght": "name_length",
        "product_description_lenght": "description_length",
        "product_photos_qty": "photos_qty",
        "product_weight_g": "weight_g",
        "product_length_cm": "length_cm",
        "product_height_cm": "height_cm",
        "product_width_cm": "width_cm",
    },
    "sellers": {
        "seller_zip_code_prefix": "zip_code",
        "seller_city": "city",
        "seller_state": "state",
    },
    "category_translation": {"product_category_name_english": "category_name_english"},
}

STAGING_MODELS = tuple(f"stg_{source}" for source in STAGING_COLUMN_RENAMES)

# High-cardinality join keys for each source: each value usually appears in only a few rows.
SPARSE_KEYS = {
    "orders": ("order_id", "customer_id"),
    "customers": ("customer_id",),
    "order_items": ("order_id",),
    "order_payments": ("order_id",),
    "order_reviews": ("order_id",),
    "sellers": ("seller_id",),
}

VALID_REVIEW_SCORES = ("1", "2", "3", "4", "5")
LOW_SCORE_THRESHOLD = 2


def has_valid_score() -> Column:
    """Return whether a raw review score exactly matches one of ``VALID_REVIEW_SCORES``."""
    return F.col("review_score").isin(*VALID_REVIEW_SCORES)


def get_staged_columns(source: str) -> list[Column]:
    """Return the columns in a source's schema, aliased to their staged names."""
    return [
        F.col(name).alias(STAGING_COLUMN_RENAMES[source].get(name, name))
        for name in SOURCE_SCHEMAS[source]
    ]


class Staging:
    """The eight staging models, built from the raw tables that ``read_raw`` loads by name.

    Unparseable review timestamps become null or, with ``strict``, fail the job that reads them.
    """

    def __init__(
        self, read_raw: Callable[[str], DataFrame], strict: bool = False
    ) -> None:
        self._read_raw = read_raw
        self._strict = strict
        self._raw: dict[str, DataFrame] = {}

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str, strict: bool = False) -> Staging:
        """Create a staging layer over the raw tables in a data directory."""
        return cls(InputTables(spark, data_dir).read, strict)

    def raw(self, source: str) -> DataFrame:
        """Return a source's raw table with only its schema columns, including duplicate rows."""
        if source not in self._raw:
            self._raw[source] = self._read_raw(raw_table_name(source)).selectExpr(
                *SOURCE_SCHEMAS[source]
            )
        return self._raw[source]

    def with_repeats(self, source: str) -> DataFrame:
        """Apply the staged column names only, saving a shuffle when duplicates don't matter."""
        return self.raw(source).withColumnsRenamed(dict(STAGING_COLUMN_RENAMES[source]))

    def scored_reviews(self) -> DataFrame:
        """Return reviews with a valid score, including duplicates."""
        parse_timestamp = require_time if self._strict else parse_time
        typed_columns = {
            "review_score": F.col("review_score").try_cast("int"),
            "created_at": parse_timestamp("created_at"),
            "answered_at": parse_timestamp("answered_at"),
        }
        return (
            self.with_repeats("order_reviews")
            .filter(has_valid_score())
            .withColumns(typed_columns)
        )

    def layout(self, *sources: str, batch: DataFrame | None = None) -> KeyLayout:
        """Choose a partitioning and join strategy by sampling the sources' ``SPARSE_KEYS``.

        ``batch`` holds additional order rows that will be joined to these sources.
        """
        tables = [(name, self.raw(name)) for name in sources]
        if batch is not None:
            tables.append(("orders", batch))
        table_keys = [
            (name, df.select(key)) for name, df in tables for key in SPARSE_KEYS[name]
        ]
        table_names, key_dfs = zip(*table_keys)
        return infer_key_layout(key_dfs, table_names)

    def model_with_repeats(self, name: str) -> DataFrame:
        """Return a staging model before deduplication."""
        if name not in STAGING_MODELS:
            raise UnknownTableError(f"unknown staging model {name!r}")
        source = name.removeprefix("stg_")
        return (
            self.scored_reviews()
            if source == "order_reviews"
            else self.with_repeats(source)
        )

    def model(self, name: str) -> DataFrame:
        """Return a staging model by name, such as ``stg_orders``."""
        return self.model_with_repeats(name).distinct()

    def create_view(self, name: str) -> DataFrame:
        """Register a model as a temporary view of the same name and return it."""
        df = self.model(name)
        df.createOrReplaceTempView(name)
        return df

    def create_views(self) -> None:
        """Register all eight models as temporary views."""
        for name in STAGING_MODELS:
            self.create_view(name)

    @cached_property
    def orders(self) -> DataFrame:
        """Orders, with shorter names for the five timestamp columns."""
        return self.with_repeats("orders").distinct()

    @cached_property
    def customers(self) -> DataFrame:
        """The customer and address for each order; ``customer_unique_id`` identifies the person."""
        return self.with_repeats("customers").distinct()

    @cached_property
    def order_items(self) -> DataFrame:
        """Order items, with one row per unit sold."""
        return self.with_repeats("order_items").distinct()

    @cached_property
    def order_payments(self) -> DataFrame:
        """Payments; equal amounts with different sequence numbers in an order are all kept."""
        return self.with_repeats("order_payments").distinct()

    @cached_property
    def order_reviews(self) -> DataFrame:
        """Reviews that have a valid score, with scores and timestamps parsed."""
        return self.scored_reviews().distinct()

    @cached_property
    def products(self) -> DataFrame:
        """The product catalogue."""
        return self.with_repeats("products").distinct()

    @cached_property
    def sellers(self) -> DataFrame:
        """Sellers and their addresses."""
        return self.with_repeats("sellers").distinct()

    @cached_property
    def category_translation(self) -> DataFrame:
        """English names of the product categories."""
        return self.with_repeats("category_translation").distinct()
