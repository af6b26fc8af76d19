"""The five summary tables and their uncut rankings.

Input is basket lines (``order_id, product_id, product_name, aisle_id, aisle,
department_id, department, reordered``) or orders (``order_hour_of_day,
order_dow``), in any integer widths; outputs carry the warehouse types.
Nothing is deduplicated: a line staged twice counts twice.

All aggregations are hash aggregations with a partial (map-side) step, so a
product, aisle or department holding a large share of the lines is combined
inside each task before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import rate_divide_first
from larder.operators.ranking import global_row_number, top_k

# Orderings: measure descending, then the grouping keys ascending, nulls first.


def product_order() -> list:
    """Best sellers first; ties by product_id, then product_name (null first)."""
    return [F.desc("order_count"), F.asc("product_id"), F.asc_nulls_first("product_name")]


def department_order() -> list:
    """Largest departments first; ties by department_id, then department."""
    return [F.desc("total_products_ordered"), F.asc("department_id"), F.asc_nulls_first("department")]


def aisle_order() -> list:
    """Busiest aisles first; ties by aisle_id, aisle, then department."""
    return [
        F.desc("total_products_ordered"),
        F.asc("aisle_id"),
        F.asc_nulls_first("aisle"),
        F.asc_nulls_first("department"),
    ]


def product_summary(lines: DataFrame) -> DataFrame:
    """Per (product_id, product_name): lines, summed reorder flags and rate."""
    grouped = lines.groupBy("product_id", "product_name").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("reordered").cast("long").alias("reorder_count"),
    )
    return grouped.select(
        F.col("product_id").cast("long"),
        F.col("product_name").cast("string"),
        "order_count",
        "reorder_count",
        rate_divide_first("reorder_count", "order_count").alias("reorder_rate"),
    )


def top_products(lines: DataFrame, n: int | None = 30) -> DataFrame:
    """The ``n`` products with the most lines (all of them when ``n`` is None)."""
    return top_k(product_summary(lines), product_order(), n)


def product_ranking(lines: DataFrame) -> DataFrame:
    """Every product group numbered 1..n by lines; the first 30 equal top_products."""
    ranked = global_row_number(product_summary(lines), product_order())
    return ranked.select(
        "ranking", "product_id", "product_name", "order_count", "reorder_count", "reorder_rate"
    )


def department_stats(lines: DataFrame) -> DataFrame:
    """Per (department_id, department): lines, distinct products, reorders, distinct orders, rate."""
    grouped = lines.groupBy("department_id", "department").agg(
        F.count(F.lit(1)).alias("total_products_ordered"),
        F.count_distinct("product_id").alias("unique_products"),
        F.sum("reordered").cast("long").alias("reorder_count"),
        F.count_distinct("order_id").alias("order_count"),
    )
    return grouped.select(
        F.col("department_id").cast("int"),
        F.col("department").cast("string"),
        "total_products_ordered",
        "unique_products",
        "reorder_count",
        "order_count",
        rate_divide_first("reorder_count", "total_products_ordered").alias("reorder_rate"),
    ).orderBy(*department_order())


def aisle_summary(lines: DataFrame) -> DataFrame:
    """Per (aisle_id, aisle, department): lines and distinct products."""
    grouped = lines.groupBy("aisle_id", "aisle", "department").agg(
        F.count(F.lit(1)).alias("total_products_ordered"),
        F.count_distinct("product_id").alias("unique_products"),
    )
    return grouped.select(
        F.col("aisle_id").cast("int"),
        F.col("aisle").cast("string"),
        F.col("department").cast("string"),
        "total_products_ordered",
        "unique_products",
    )


def aisle_stats(lines: DataFrame, n: int | None = 30) -> DataFrame:
    """The ``n`` aisles with the most lines (all of them when ``n`` is None)."""
    return top_k(aisle_summary(lines), aisle_order(), n)


def aisle_ranking(lines: DataFrame) -> DataFrame:
    """Every aisle group numbered 1..n by lines; the first 30 equal aisle_stats."""
    ranked = global_row_number(aisle_summary(lines), aisle_order())
    return ranked.select(
        "ranking", "aisle_id", "aisle", "department", "total_products_ordered", "unique_products"
    )


def hourly_distribution(orders: DataFrame) -> DataFrame:
    """Order rows per hour of day, ascending; hours without orders have no row."""
    return (
        orders.groupBy("order_hour_of_day")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .select(F.col("order_hour_of_day").cast("smallint"), "order_count")
        .orderBy("order_hour_of_day")
    )


def dow_distribution(orders: DataFrame) -> DataFrame:
    """Order rows per day of week (0 = Sunday), ascending; days without orders have no row."""
    return (
        orders.groupBy("order_dow")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .select(F.col("order_dow").cast("smallint"), "order_count")
        .orderBy("order_dow")
    )
