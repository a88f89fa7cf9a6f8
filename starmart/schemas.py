"""Declared schemas of the raw sources and of the warehouse tables.

Sources are read by column name against these schemas, so files may carry
extra columns in any order.  Warehouse schemas fix column order and types;
``WIDTHS`` and ``RANGES`` hold the declared bounds that are checked before a
value is narrowed on load.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Whole values that stand for a missing value in text columns.  This is the
# default missing-value list of the common CSV readers: compared exactly,
# case-sensitive and untrimmed.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
    "None", "<NA>", "#NA", "#N/A", "#N/A N/A",
    "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

NOT_INFORMED = "Not informed"
NOT_DEFINED = "Not defined"

S, I, TS, D = T.StringType(), T.IntegerType(), T.TimestampNTZType(), T.DateType()
MONEY = T.DecimalType(10, 2)
SMALL = T.ShortType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SOURCES: dict[str, T.StructType] = {
    "order_headers": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", S), ("order_approved_at", S),
        ("order_delivered_carrier_date", S), ("order_delivered_customer_date", S),
        ("order_estimated_delivery_date", S)),
    "order_lines": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", S), ("price", MONEY), ("freight_value", MONEY)),
    "order_payments": _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", MONEY)),
    "shop_customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
        ("customer_city", S), ("customer_state", S)),
    "catalog_products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_length", I),
        ("product_description_length", I), ("product_photos_qty", I),
        ("product_weight_g", I), ("product_length_cm", I), ("product_height_cm", I),
        ("product_width_cm", I)),
    "order_reviews": _schema(
        ("_id", S), ("review_id", S), ("order_id", S), ("review_score", S),
        ("review_comment_title", S), ("review_comment_message", S),
        ("review_creation_date", TS), ("review_answer_timestamp", TS)),
    "category_names": _schema(
        ("product_category_name", S), ("product_category_name_english", S)),
}

# The six sources the warehouse load reads, and the key column whose NULLs and
# distinct values the ingest report counts.
LOAD_SOURCES = ("order_headers", "order_lines", "order_payments",
                "shop_customers", "catalog_products", "order_reviews")
SOURCE_KEY = {
    "order_headers": "order_id", "order_lines": "order_id",
    "order_payments": "order_id", "shop_customers": "customer_id",
    "catalog_products": "product_id", "order_reviews": "_id",
}

# Columns that hold identifiers which must be UUIDs (32 hex digits).
ID_COLUMNS = ("order_id", "customer_id", "customer_unique_id", "product_id",
              "seller_id", "review_id")

WAREHOUSE: dict[str, T.StructType] = {
    "dim_order_status": _schema(("status_id", S), ("order_status", S)),
    "dim_customer": _schema(("customer_id", S), ("customer_city", S), ("customer_state", S)),
    "dim_product": _schema(("product_id", S), ("product_category", S)),
    "dim_payment_method": _schema(("payment_method_id", S), ("payment_method", S)),
    "dim_time": _schema(
        ("order_time_id", S), ("order_datetime", TS), ("order_day", S), ("order_month", S),
        ("order_trimester", I), ("order_year", I), ("order_date", D), ("order_hour", S)),
    "fact_order": _schema(
        ("order_id", S), ("score", I), ("payment_value", MONEY), ("product_price", MONEY),
        ("freight_value", MONEY), ("installments", SMALL), ("number_of_items", SMALL),
        ("order_time_id", S), ("order_customer_id", S), ("order_product_id", S),
        ("order_payment_method_id", S), ("order_status_id", S)),
}

# Load order: dimensions before the fact that points at them.
TABLE_ORDER = ("dim_order_status", "dim_time", "dim_customer", "dim_product",
               "dim_payment_method", "fact_order")

# Primary key and natural key of each table.  A row is appended only when its
# natural key is new.
PRIMARY_KEY = {
    "dim_order_status": "status_id", "dim_customer": "customer_id",
    "dim_product": "product_id", "dim_payment_method": "payment_method_id",
    "dim_time": "order_time_id", "fact_order": "order_id",
}
NATURAL_KEY = {
    "dim_order_status": "order_status", "dim_customer": "customer_id",
    "dim_product": "product_id", "dim_payment_method": "payment_method",
    "dim_time": "order_datetime", "fact_order": "order_id",
}

# Fact foreign keys: fact column -> (dimension, dimension key column).
FOREIGN_KEYS = {
    "order_time_id": ("dim_time", "order_time_id"),
    "order_customer_id": ("dim_customer", "customer_id"),
    "order_product_id": ("dim_product", "product_id"),
    "order_payment_method_id": ("dim_payment_method", "payment_method_id"),
    "order_status_id": ("dim_order_status", "status_id"),
}

# Declared text widths (characters).  customer_state allows the 12-character
# 'Not informed' label.
WIDTHS = {
    ("dim_order_status", "order_status"): 40,
    ("dim_customer", "customer_city"): 80,
    ("dim_customer", "customer_state"): 12,
    ("dim_product", "product_category"): 80,
    ("dim_payment_method", "payment_method"): 50,
    ("dim_time", "order_day"): 20,
    ("dim_time", "order_month"): 20,
}
# Columns narrowed to SMALLINT and to DECIMAL(10,2) on load.
SMALLINT_COLUMNS = ("number_of_items", "installments")
MONEY_COLUMNS = ("payment_value", "product_price", "freight_value")
