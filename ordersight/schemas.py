"""Schemas of the raw exports, the clean tables and the order document.

Raw exports are read with these explicit schemas (no inference), so a
changed export fails loudly instead of silently re-typing a column.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
D = T.DoubleType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw export schemas, keyed by the export's table name.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "customers": _struct(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
        ("customer_city", S), ("customer_state", S)),
    "sellers": _struct(
        ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S)),
    "products": _struct(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", I),
        ("product_description_lenght", I), ("product_photos_qty", I), ("product_weight_g", D),
        ("product_length_cm", D), ("product_height_cm", D), ("product_width_cm", D)),
    "order_headers": _struct(
        ("order_id", S), ("customer_id", S), ("order_status", S), ("order_purchase_timestamp", TS),
        ("order_approved_at", TS), ("order_delivered_carrier_date", TS),
        ("order_delivered_customer_date", TS), ("order_estimated_delivery_date", TS)),
    "order_items": _struct(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", TS), ("price", D), ("freight_value", D)),
    "order_reviews": _struct(
        ("review_id", S), ("order_id", S), ("review_score", I), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", TS), ("review_answer_timestamp", TS)),
    "order_payments": _struct(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", D)),
}

# Raw header -> clean column name, per export. Two product headers are misspelt in the source.
RENAMES: dict[str, dict[str, str]] = {
    "customers": {"customer_zip_code_prefix": "zip_code", "customer_city": "city",
                  "customer_state": "state"},
    "sellers": {"seller_zip_code_prefix": "zip_code", "seller_city": "city", "seller_state": "state"},
    "products": {"product_category_name": "category_name", "product_name_lenght": "name_length",
                 "product_description_lenght": "description_length",
                 "product_photos_qty": "photos_qty", "product_weight_g": "weight_g",
                 "product_length_cm": "length_cm", "product_height_cm": "height_cm",
                 "product_width_cm": "width_cm"},
    "order_headers": {"order_purchase_timestamp": "purchase_timestamp",
                      "order_approved_at": "approved_at",
                      "order_delivered_carrier_date": "carrier_delivery_timestamp",
                      "order_delivered_customer_date": "customer_delivery_timestamp",
                      "order_estimated_delivery_date": "estimated_delivery_date"},
    "order_items": {"order_item_id": "item_seq", "shipping_limit_date": "shipping_limit"},
    "order_reviews": {"review_comment_title": "comment_title",
                      "review_comment_message": "comment_message",
                      "review_creation_date": "creation_date",
                      "review_answer_timestamp": "answer_timestamp"},
    "order_payments": {},
}

# Clean table columns, in output order.
CLEAN_COLUMNS: dict[str, list[str]] = {
    "customers": ["customer_id", "customer_unique_id", "zip_code", "city", "state"],
    "sellers": ["seller_id", "zip_code", "city", "state"],
    "products": ["product_id", "category_name", "name_length", "description_length", "photos_qty",
                 "weight_g", "length_cm", "height_cm", "width_cm"],
    "orders": ["order_id", "customer_id", "order_status", "purchase_timestamp", "approved_at",
               "carrier_delivery_timestamp", "customer_delivery_timestamp",
               "estimated_delivery_date"],
    "order_items": ["order_id", "item_seq", "product_id", "seller_id", "shipping_limit", "price",
                    "freight_value"],
    "order_reviews": ["review_id", "order_id", "review_score", "comment_title", "comment_message",
                      "creation_date", "answer_timestamp"],
}

# Clean table -> raw export it is loaded from.
CLEAN_SOURCE = {"customers": "customers", "sellers": "sellers", "products": "products",
                "orders": "order_headers", "order_items": "order_items",
                "order_reviews": "order_reviews"}

# Load order: parents before children.
LOAD_ORDER = ["customers", "sellers", "products", "orders", "order_items", "order_reviews"]

# Declared decimal types of the clean tables.
DECIMALS = {
    "products": {"weight_g": "decimal(10,2)", "length_cm": "decimal(8,2)",
                 "height_cm": "decimal(8,2)", "width_cm": "decimal(8,2)"},
    "order_items": {"price": "decimal(10,2)", "freight_value": "decimal(10,2)"},
}

# Declared constraints of the clean tables.
PRIMARY_KEYS = {"customers": ["customer_id"], "sellers": ["seller_id"],
                "products": ["product_id"], "orders": ["order_id"],
                "order_items": ["order_id", "item_seq"], "order_reviews": ["review_id"]}

NOT_NULL = [
    ("customers", "customer_id"), ("customers", "customer_unique_id"),
    ("sellers", "seller_id"),
    ("products", "product_id"),
    ("orders", "order_id"), ("orders", "customer_id"),
    ("order_items", "order_id"), ("order_items", "item_seq"), ("order_items", "product_id"),
    ("order_items", "seller_id"), ("order_items", "price"), ("order_items", "freight_value"),
    ("order_reviews", "review_id"), ("order_reviews", "order_id"),
]

# Declared text lengths (characters) per clean table and column.
TEXT_LIMITS = {
    "customers": {"customer_id": 50, "customer_unique_id": 50, "zip_code": 10, "city": 100,
                  "state": 2},
    "sellers": {"seller_id": 50, "zip_code": 10, "city": 100, "state": 2},
    "products": {"product_id": 50, "category_name": 100},
    "orders": {"order_id": 50, "customer_id": 50, "order_status": 30},
    "order_items": {"order_id": 50, "product_id": 50, "seller_id": 50},
    "order_reviews": {"review_id": 50, "order_id": 50},
}

# Declared decimal magnitudes: absolute value must stay below this bound.
DECIMAL_LIMITS = {
    "products": {"weight_g": 1e8, "length_cm": 1e6, "height_cm": 1e6, "width_cm": 1e6},
    "order_items": {"price": 1e8, "freight_value": 1e8},
}

# Foreign keys: (child export, column, parent export, column).
FOREIGN_KEYS = [
    ("order_headers", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "order_headers", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("order_reviews", "order_id", "order_headers", "order_id"),
]

DOCUMENT_SCHEMA = T.StructType([
    T.StructField("order_id", S), T.StructField("status", S), T.StructField("purchased_at", S),
    T.StructField("customer", _struct(("id", S), ("city", S), ("state", S))),
    T.StructField("seller", _struct(("id", S), ("city", S), ("state", S))),
    T.StructField("product", _struct(("id", S), ("category", S), ("weight_g", D),
                                      ("volume_cm3", D))),
    T.StructField("payment", _struct(("type", S), ("value", D), ("installments", I))),
    T.StructField("delivery", _struct(("promised_days", I), ("actual_days", I),
                                       ("late", T.BooleanType()))),
    T.StructField("review", _struct(("score", I), ("title", S), ("text", S))),
])

# Flat model input: document path -> column name, in model-table order.
MODEL_INPUT_FIELDS = [
    ("order_id", "order_id"),
    ("delivery.promised_days", "promised_days"), ("delivery.actual_days", "actual_days"),
    ("product.category", "category"), ("product.weight_g", "weight_g"),
    ("product.volume_cm3", "volume_cm3"), ("customer.state", "customer_state"),
    ("seller.state", "seller_state"), ("payment.type", "payment_type"),
    ("payment.value", "payment_value"), ("payment.installments", "payment_installments"),
    ("review.score", "review_score"),
]
