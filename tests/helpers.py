"""Builders of small made-up inputs shared by the tests."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from larder.schemas import PAYLOAD_LOG_SCHEMA, STAGED_LINES_SCHEMA, STAGED_ORDERS_SCHEMA


def product(pid, name, aisle_id, aisle, dept_id, dept, pos, reordered):
    return {
        "product_id": pid,
        "product_name": name,
        "aisle_id": aisle_id,
        "aisle": aisle,
        "department_id": dept_id,
        "department": dept,
        "add_to_cart_order": pos,
        "reordered": reordered,
    }


PEAR = ("Pear", 1, "fruit", 1, "produce")
MILK = ("Milk", 2, "milk", 2, "dairy")

# A made-up order batch: wrong total_orders, null and absent days, absent
# eval_set, empty and absent products, two product ids sharing a name.
EDGE_PAYLOAD = {
    "total_orders": 99,
    "orders": [
        {"order_id": 1, "user_id": 10, "order_number": 1, "order_dow": 0, "order_hour_of_day": 5,
         "days_since_prior_order": None, "eval_set": "prior",
         "products": [product(100, *PEAR, 1, 0), product(200, *MILK, 2, 0)]},
        {"order_id": 2, "user_id": 10, "order_number": 2, "order_dow": 6, "order_hour_of_day": 10,
         "days_since_prior_order": 6.0,
         "products": [product(100, *PEAR, 1, 1), product(101, *PEAR, 2, 0), product(200, *MILK, 3, 1)]},
        {"order_id": 3, "user_id": 11, "order_number": 4, "order_dow": 1, "order_hour_of_day": 12,
         "eval_set": "train", "products": []},
        {"order_id": 4, "user_id": 12, "order_number": 7, "order_dow": 1, "order_hour_of_day": 23,
         "days_since_prior_order": 30.0, "eval_set": "prior"},
        {"order_id": 5, "user_id": 13, "order_number": 3, "order_dow": 3, "order_hour_of_day": 17,
         "days_since_prior_order": 0.0, "eval_set": "prior", "products": [product(100, *PEAR, 1, 1)]},
    ],
}


def payload_log(spark: SparkSession, texts, start_batch: int = 1) -> DataFrame:
    """A landing log with one row per payload text (dict or raw string)."""
    import datetime as dt

    rows = []
    for i, text in enumerate(texts):
        body = text if isinstance(text, str) else json.dumps(text)
        fetched = dt.datetime(2026, 3, 6, 0, 0) + dt.timedelta(minutes=30 * i)
        rows.append((start_batch + i, fetched, fetched + dt.timedelta(seconds=20), f"landing/p{i}.json", body))
    return spark.createDataFrame(rows, PAYLOAD_LOG_SCHEMA)


def staged_orders(spark: SparkSession, rows) -> DataFrame:
    """Staged order rows: (order_id, user_id, order_number, dow, hour, days, eval_set, product_count, file)."""
    return spark.createDataFrame(rows, STAGED_ORDERS_SCHEMA)


def staged_lines(spark: SparkSession, rows) -> DataFrame:
    """Staged line rows: (order_id, product_id, name, aisle_id, aisle, dept_id, dept, pos, reordered, file)."""
    return spark.createDataFrame(rows, STAGED_LINES_SCHEMA)


def rows(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
