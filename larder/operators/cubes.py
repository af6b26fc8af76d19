"""Small pre-aggregated cubes of the fact tables, and the summaries derived from them.

Each fact table is read once into a cube:

* orders by (hour, day, basket size) with their row count, bounded by the
  number of hour, day and size values;
* lines by product variant (id, name, aisle, department) and reorder flag,
  bounded by the number of variants.

Two narrow passes add what a cube cannot carry: distinct orders per
department and distinct customers. The results are small; each is written
once to the shared work folder and read back, which cuts the lineage, and every summary table and dashboard figure is derived from them with
exact integer sums, so a question never reads the facts again.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import rate_divide_first, reorder_label
from larder.operators.marts import aisle_order, department_order, product_order
from larder.operators.ranking import top_k
from larder.session import materialize

ORDER_CUBE_KEYS = ["order_hour_of_day", "order_dow", "product_count"]
LINE_CUBE_KEYS = ["product_id", "product_name", "aisle_id", "aisle", "department_id", "department", "reordered"]


def fact_cubes(orders: DataFrame, lines: DataFrame, with_users: bool = True) -> dict[str, DataFrame]:
    """The two cubes and the distinct counts everything else is derived from, written once."""
    parts = {
        "orders": orders.groupBy(*ORDER_CUBE_KEYS).agg(F.count(F.lit(1)).alias("n")),
        "lines": lines.groupBy(*LINE_CUBE_KEYS).agg(F.count(F.lit(1)).alias("n")),
        "department_orders": lines.groupBy("department_id", "department").agg(
            F.count_distinct("order_id").alias("order_count")
        ),
    }
    if with_users:
        parts["users"] = orders.agg(F.count_distinct("user_id").alias("users"))
    # four independent jobs; submitted together they share the executors
    with ThreadPoolExecutor(max_workers=len(parts)) as pool:
        done = {name: pool.submit(materialize, df, f"cube_{name}") for name, df in parts.items()}
        return {name: future.result() for name, future in done.items()}


def snapshot_summaries(cubes: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five summary tables and the fact figures the dashboards read, from the cubes."""
    oc, lc = cubes["orders"], cubes["lines"]
    weighted_reorders = F.sum(F.col("reordered") * F.col("n")).cast("long")
    products = lc.groupBy("product_id", "product_name").agg(
        F.sum("n").alias("order_count"), weighted_reorders.alias("reorder_count")
    )
    top_products = top_k(
        products.select(
            "product_id", "product_name", "order_count", "reorder_count",
            rate_divide_first("reorder_count", "order_count").alias("reorder_rate"),
        ),
        product_order(),
        30,
    )
    departments = lc.groupBy("department_id", "department").agg(
        F.sum("n").alias("total_products_ordered"),
        F.count_distinct("product_id").alias("unique_products"),
        weighted_reorders.alias("reorder_count"),
    ).join(cubes["department_orders"], ["department_id", "department"])
    department_stats = departments.select(
        F.col("department_id").cast("int"), "department", "total_products_ordered", "unique_products",
        "reorder_count", "order_count",
        rate_divide_first("reorder_count", "total_products_ordered").alias("reorder_rate"),
    ).orderBy(*department_order())
    aisles = lc.groupBy("aisle_id", "aisle", "department").agg(
        F.sum("n").alias("total_products_ordered"), F.count_distinct("product_id").alias("unique_products")
    )
    aisle_stats = top_k(
        aisles.select(F.col("aisle_id").cast("int"), "aisle", "department", "total_products_ordered", "unique_products"),
        aisle_order(),
        30,
    )

    def per(key: str, alias: str) -> DataFrame:
        return (
            oc.groupBy(F.col(key).cast("smallint").alias(alias))
            .agg(F.sum("n").alias("order_count"))
            .orderBy(alias)
        )

    basket_sizes = (
        oc.groupBy(F.col("product_count").cast("int").alias("basket_size"))
        .agg(F.sum("n").alias("order_count"))
        .orderBy("basket_size")
    )
    flags = (
        lc.groupBy("reordered")
        .agg(F.sum("n").alias("count"))
        .orderBy(F.desc("count"), F.asc("reordered"))
        .select(reorder_label("reordered").alias("order_type"), "count")
    )
    order_totals = oc.agg(
        F.sum("n").alias("rows"), F.sum(F.col("product_count") * F.col("n")).alias("products")
    )
    line_totals = lc.agg(
        F.sum("n").alias("rows"), weighted_reorders.alias("reorders"), F.count_distinct("product_name").alias("names")
    )
    return {
        "top_products": top_products,
        "department_stats": department_stats,
        "aisle_stats": aisle_stats,
        "hourly_distribution": per("order_hour_of_day", "order_hour_of_day"),
        "dow_distribution": per("order_dow", "order_dow"),
        "order_totals": order_totals,
        "users": cubes.get("users"),
        "basket_sizes": basket_sizes,
        "line_totals": line_totals,
        "reorder_flags": flags,
    }
