"""Declared schemas of the nine raw marketplace exports.

Raw tables are faithful typed copies of the exports, so the source column
names are kept, including the misspelt ``lenght`` of the product table.
Zip prefixes are strings to keep their leading zeros, money is an exact
decimal and timestamps carry no zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()
STR = T.StringType()
LONG = T.LongType()
DOUBLE = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(
        ("order_id", STR), ("customer_id", STR), ("order_status", STR),
        ("order_purchase_timestamp", TS), ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS)),
    "order_items": _schema(
        ("order_id", STR), ("order_item_id", LONG), ("product_id", STR), ("seller_id", STR),
        ("shipping_limit_date", TS), ("price", MONEY), ("freight_value", MONEY)),
    "order_payments": _schema(
        ("order_id", STR), ("payment_sequential", LONG), ("payment_type", STR),
        ("payment_installments", LONG), ("payment_value", MONEY)),
    "order_reviews": _schema(
        ("review_id", STR), ("order_id", STR), ("review_score", LONG),
        ("review_comment_title", STR), ("review_comment_message", STR),
        ("review_creation_date", TS), ("review_answer_timestamp", TS)),
    "products": _schema(
        ("product_id", STR), ("product_category_name", STR), ("product_name_lenght", LONG),
        ("product_description_lenght", LONG), ("product_photos_qty", LONG),
        ("product_weight_g", LONG), ("product_length_cm", LONG), ("product_height_cm", LONG),
        ("product_width_cm", LONG)),
    "sellers": _schema(
        ("seller_id", STR), ("seller_zip_code_prefix", STR), ("seller_city", STR),
        ("seller_state", STR)),
    "customers": _schema(
        ("customer_id", STR), ("customer_unique_id", STR), ("customer_zip_code_prefix", STR),
        ("customer_city", STR), ("customer_state", STR)),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", STR), ("geolocation_lat", DOUBLE),
        ("geolocation_lng", DOUBLE), ("geolocation_city", STR), ("geolocation_state", STR)),
    "product_category_translation": _schema(
        ("product_category_name", STR), ("product_category_name_english", STR)),
}

# Load order of the raw tables; a failed load stops the tables after it.
RAW_TABLES: tuple[str, ...] = tuple(SCHEMAS)

# The export file each raw table is loaded from, by default.
DEFAULT_FILE_NAMES: dict[str, str] = {name: f"{name}.csv" for name in RAW_TABLES}

# Allowed values of the enumerated columns.
ORDER_STATUSES = ("created", "approved", "invoiced", "processing", "shipped", "delivered",
                  "canceled", "unavailable")
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")
REVIEW_SCORES = (1, 2, 3, 4, 5)

# How the exports are written. Records that do not fit their schema stop the read.
CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    "nullValue": "\u0000",  # cannot occur, so a quoted empty text stays a text
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "true",
}
