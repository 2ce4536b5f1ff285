"""Schemas of the nine source exports and the order change feed."""

from __future__ import annotations

from collections.abc import Mapping

TIMESTAMP_TYPE = "timestamp_ntz"
AMOUNT_TYPE = "decimal(12,2)"

# Column names and types of each export, in file order. "lenght" is how the exports spell it.
# Zip prefixes are strings to preserve their leading zeros.
SOURCE_SCHEMAS: Mapping[str, Mapping[str, str]] = {
    "orders": {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        "order_purchase_timestamp": TIMESTAMP_TYPE,
        "order_approved_at": TIMESTAMP_TYPE,
        "order_delivered_carrier_date": TIMESTAMP_TYPE,
        "order_delivered_customer_date": TIMESTAMP_TYPE,
        "order_estimated_delivery_date": TIMESTAMP_TYPE,
    },
    "customers": {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "string",
        "customer_city": "string",
        "customer_state": "string",
    },
    "order_items": {
        "order_id": "string",
        "order_item_id": "int",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": TIMESTAMP_TYPE,
        "price": AMOUNT_TYPE,
        "freight_value": AMOUNT_TYPE,
    },
    "order_payments": {
        "order_id": "string",
        "payment_sequential": "int",
        "payment_type": "string",
        "payment_installments": "int",
        "payment_value": AMOUNT_TYPE,
    },
    "order_reviews": {
        "review_id": "string",
        "order_id": "string",
        "review_score": "string",
        "review_comment_title": "string",
        "review_comment_message": "string",
        "review_creation_date": "string",
        "review_answer_timestamp": "string",
    },
    "products": {
        "product_id": "string",
        "product_category_name": "string",
        "product_name_lenght": "int",
        "product_description_lenght": "int",
        "product_photos_qty": "int",
        "product_weight_g": "int",
        "product_length_cm": "int",
        "product_height_cm": "int",
        "product_width_cm": "int",
    },
    "sellers": {
        "seller_id": "string",
        "seller_zip_code_prefix": "string",
        "seller_city": "string",
        "seller_state": "string",
    },
    "geolocation": {
        "geolocation_zip_code_prefix": "string",
        "geolocation_lat": "double",
        "geolocation_lng": "double",
        "geolocation_city": "string",
        "geolocation_state": "string",
    },
    "category_translation": {
        "product_category_name": "string",
        "product_category_name_english": "string",
    },
}


class UnknownTableError(LookupError):
    """Raised when a table is not declared or has no committed version."""


def raw_table_name(source: str) -> str:
    """Return the name of the raw table that a source is loaded into."""
    return f"raw_{source}"


def get_source_columns(source: str) -> Mapping[str, str]:
    """Return the column names and types of a source."""
    if source not in SOURCE_SCHEMAS:
        raise UnknownTableError(
            f"unknown source {source!r}; expected one of {', '.join(SOURCE_SCHEMAS)}"
        )
    return SOURCE_SCHEMAS[source]


TABLE_SCHEMAS = {
    **{raw_table_name(source): columns for source, columns in SOURCE_SCHEMAS.items()},
    "order_updates": {
        "update_id": "bigint",
        "changed_at": TIMESTAMP_TYPE,
        "received_at": TIMESTAMP_TYPE,
        **SOURCE_SCHEMAS["orders"],
    },
    "numbered_reviews": {
        "file_id": "bigint",
        "record_no": "bigint",
        **SOURCE_SCHEMAS["order_reviews"],
    },
    "inbox_lines": {"file_name": "string", "line_no": "bigint", "line_text": "string"},
}


def get_table_schema(name: str) -> str:
    """Return the schema of an input table as a DDL string."""
    if name not in TABLE_SCHEMAS:
        raise UnknownTableError(
            f"unknown table {name!r}; expected one of {', '.join(TABLE_SCHEMAS)}"
        )
    return ", ".join(
        f"{column} {data_type}" for column, data_type in TABLE_SCHEMAS[name].items()
    )
