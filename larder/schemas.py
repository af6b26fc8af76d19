"""Schemas, required fields and storage sort keys for every table.

Types follow the warehouse declaration: unsigned 8-bit values widen to
smallint, unsigned 16-bit to int and unsigned 32-bit to bigint, so every
stored value fits without loss.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Name of the field that receives the raw text of a payload Spark cannot
# parse into PAYLOAD_SCHEMA.
CORRUPT_FIELD = "_corrupt_payload"

PRODUCT_FIELDS = [
    ("product_id", T.LongType()),
    ("product_name", T.StringType()),
    ("aisle_id", T.IntegerType()),
    ("aisle", T.StringType()),
    ("department_id", T.IntegerType()),
    ("department", T.StringType()),
    ("add_to_cart_order", T.IntegerType()),
    ("reordered", T.ShortType()),
]

ORDER_FIELDS = [
    ("order_id", T.LongType()),
    ("user_id", T.LongType()),
    ("order_number", T.IntegerType()),
    ("order_dow", T.ShortType()),
    ("order_hour_of_day", T.ShortType()),
    ("days_since_prior_order", T.DoubleType()),
    ("eval_set", T.StringType()),
]

# Every field of a product element is required; these order fields are too.
REQUIRED_ORDER_FIELDS = ["order_id", "user_id", "order_number", "order_dow", "order_hour_of_day"]
REQUIRED_PRODUCT_FIELDS = [name for name, _ in PRODUCT_FIELDS]

PRODUCT_STRUCT = T.StructType([T.StructField(n, t) for n, t in PRODUCT_FIELDS])
ORDER_STRUCT = T.StructType(
    [T.StructField(n, t) for n, t in ORDER_FIELDS]
    + [T.StructField("products", T.ArrayType(PRODUCT_STRUCT))]
)

# One order batch as delivered by the upstream service.
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("total_orders", T.LongType()),
        T.StructField("orders", T.ArrayType(ORDER_STRUCT)),
        T.StructField(CORRUPT_FIELD, T.StringType()),
    ]
)

# The landing log: one row per payload file that arrived.
PAYLOAD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

# Warehouse fact tables.
ORDERS_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in ORDER_FIELDS] + [T.StructField("product_count", T.IntegerType())]
)
ORDER_PRODUCTS_SCHEMA = T.StructType(
    [T.StructField("order_id", T.LongType())] + [T.StructField(n, t) for n, t in PRODUCT_FIELDS]
)

# The staged lake as written by earlier loads, with wide inferred types.
STAGED_ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("order_number", T.LongType()),
        T.StructField("order_dow", T.LongType()),
        T.StructField("order_hour_of_day", T.LongType()),
        T.StructField("days_since_prior_order", T.DoubleType()),
        T.StructField("eval_set", T.StringType()),
        T.StructField("product_count", T.LongType()),
        T.StructField("source_file", T.StringType()),
    ]
)
STAGED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("aisle_id", T.LongType()),
        T.StructField("aisle", T.StringType()),
        T.StructField("department_id", T.LongType()),
        T.StructField("department", T.StringType()),
        T.StructField("add_to_cart_order", T.LongType()),
        T.StructField("reordered", T.LongType()),
        T.StructField("source_file", T.StringType()),
    ]
)
PRODUCT_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("aisle_id", T.LongType()),
        T.StructField("aisle", T.StringType()),
        T.StructField("department_id", T.LongType()),
        T.StructField("department", T.StringType()),
    ]
)

# Summary tables.
TOP_PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("order_count", T.LongType()),
        T.StructField("reorder_count", T.LongType()),
        T.StructField("reorder_rate", T.DoubleType()),
    ]
)
DEPARTMENT_STATS_SCHEMA = T.StructType(
    [
        T.StructField("department_id", T.IntegerType()),
        T.StructField("department", T.StringType()),
        T.StructField("total_products_ordered", T.LongType()),
        T.StructField("unique_products", T.LongType()),
        T.StructField("reorder_count", T.LongType()),
        T.StructField("order_count", T.LongType()),
        T.StructField("reorder_rate", T.DoubleType()),
    ]
)
AISLE_STATS_SCHEMA = T.StructType(
    [
        T.StructField("aisle_id", T.IntegerType()),
        T.StructField("aisle", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("total_products_ordered", T.LongType()),
        T.StructField("unique_products", T.LongType()),
    ]
)
HOURLY_DISTRIBUTION_SCHEMA = T.StructType(
    [T.StructField("order_hour_of_day", T.ShortType()), T.StructField("order_count", T.LongType())]
)
DOW_DISTRIBUTION_SCHEMA = T.StructType(
    [T.StructField("order_dow", T.ShortType()), T.StructField("order_count", T.LongType())]
)

# The seven warehouse tables, in load order, with their storage sort keys.
WAREHOUSE_TABLES = {
    "orders": (ORDERS_SCHEMA, ["order_id"]),
    "order_products": (ORDER_PRODUCTS_SCHEMA, ["order_id", "product_id"]),
    "top_products": (TOP_PRODUCTS_SCHEMA, ["order_count"]),
    "department_stats": (DEPARTMENT_STATS_SCHEMA, ["total_products_ordered"]),
    "aisle_stats": (AISLE_STATS_SCHEMA, ["total_products_ordered"]),
    "hourly_distribution": (HOURLY_DISTRIBUTION_SCHEMA, ["order_hour_of_day"]),
    "dow_distribution": (DOW_DISTRIBUTION_SCHEMA, ["order_dow"]),
}

# Largest value each declared column may hold: the warehouse stores these as
# unsigned 8, 16 and 32-bit integers.
UNSIGNED_LIMITS = {
    "order_id": 4294967295,
    "user_id": 4294967295,
    "order_number": 65535,
    "order_dow": 255,
    "order_hour_of_day": 255,
    "product_count": 65535,
    "product_id": 4294967295,
    "aisle_id": 65535,
    "department_id": 65535,
    "add_to_cart_order": 65535,
    "reordered": 255,
}


def ddl(schema: T.StructType) -> str:
    """Column list of a schema in SQL DDL form, e.g. ``order_id BIGINT, ...``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)
