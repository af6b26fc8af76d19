"""Recompute every dashboard result from one snapshot in one job.

The facts are read into small cubes written once to the shared folder (see ``larder.operators.cubes``)
and the five summary tables and all 27 answers are derived from them, so the
facts are read four times in all rather than once per question. The answers
are returned together as one long table, one row per result row:
(dashboard, question, position, row), where ``row`` is the result row as JSON
and ``position`` its 1-based place in the question's order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.columns import exact_mean_2dp, rate_multiply_first
from larder.operators import dashboards as D
from larder.operators.cubes import fact_cubes, snapshot_summaries
from larder.operators.quality import clean_order_lines, clean_orders
from larder.sources.tables import staged_order_lines, staged_orders

EXECUTIVE = "executive summary"
WHEN_WHERE = "when and where"
INSIGHTS = "business insights"


def dashboard_results(s: dict[str, DataFrame]) -> dict[tuple[str, str], DataFrame]:
    """All 27 dashboard results from the snapshot summaries."""
    o, ln, users = s["order_totals"], s["line_totals"], s["users"]
    tp, ds, ais = s["top_products"], s["department_stats"], s["aisle_stats"]
    hd, dd = s["hourly_distribution"], s["dow_distribution"]
    return {
        (EXECUTIVE, "total_orders"): o.select(F.col("rows").alias("total_orders")),
        (EXECUTIVE, "total_products_ordered"): ln.select(F.col("rows").alias("total_products_ordered")),
        (EXECUTIVE, "unique_users"): users.select(F.col("users").alias("unique_users")),
        (EXECUTIVE, "avg_basket_size"): o.select(exact_mean_2dp("products", "rows").alias("avg_basket_size")),
        (EXECUTIVE, "overall_reorder_rate"): ln.select(rate_multiply_first("reorders", "rows").alias("reorder_rate_pct")),
        (EXECUTIVE, "unique_products"): ln.select(F.col("names").alias("unique_products")),
        (EXECUTIVE, "total_departments"): D.total_departments(ds),
        (EXECUTIVE, "total_aisles"): D.total_aisles(ais),
        (EXECUTIVE, "top_departments"): D.top_departments(ds),
        (EXECUTIVE, "department_top_n_others"): D.department_top_n_others(ds),
        (EXECUTIVE, "best_selling_products"): D.best_selling_products(tp),
        (WHEN_WHERE, "orders_by_period"): D.orders_by_period(hd),
        (WHEN_WHERE, "weekday_vs_weekend"): D.weekday_vs_weekend(dd),
        (WHEN_WHERE, "orders_by_day"): D.orders_by_day(dd),
        (WHEN_WHERE, "orders_by_hour"): D.orders_by_hour(hd),
        (WHEN_WHERE, "top_aisles"): D.top_aisles(ais),
        (WHEN_WHERE, "top_aisles_in_department"): D.top_aisles_in_department(ais),
        (WHEN_WHERE, "basket_size_distribution"): s["basket_sizes"],
        (WHEN_WHERE, "peak_vs_off_peak"): D.peak_vs_off_peak(hd),
        (INSIGHTS, "department_reorder_ranking"): D.department_reorder_ranking(ds),
        (INSIGHTS, "highest_reorder_products"): D.highest_reorder_products(tp),
        (INSIGHTS, "loyalty_distribution"): D.loyalty_distribution(tp),
        (INSIGHTS, "department_volume_vs_reorder"): D.department_volume_vs_reorder(ds),
        (INSIGHTS, "product_leaderboard"): D.product_leaderboard(tp),
        (INSIGHTS, "bottom_products"): D.bottom_products(tp),
        (INSIGHTS, "product_orders_vs_reorder"): D.product_orders_vs_reorder(tp),
        (INSIGHTS, "reorder_vs_new"): s["reorder_flags"],
    }


def _long_form(dashboard: str, question: str, result: DataFrame) -> DataFrame:
    # The result is small and sorted. In a single partition the generated ids
    # are 0, 1, 2, ... in row order, so they number the rows without a window.
    single = result.coalesce(1)
    return single.select(
        F.lit(dashboard).alias("dashboard"),
        F.lit(question).alias("question"),
        (F.monotonically_increasing_id() + F.lit(1)).cast("int").alias("position"),
        F.to_json(F.struct(*result.columns), {"ignoreNullFields": "false"}).alias("row"),
    )


def refresh_dashboards(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every dashboard result in long form, from one snapshot of ``orders`` and ``lines``."""
    summaries = snapshot_summaries(fact_cubes(clean_orders(orders), clean_order_lines(lines)))
    parts = [_long_form(d, q, df) for (d, q), df in dashboard_results(summaries).items()]
    return reduce(DataFrame.unionByName, parts)


def warehouse_summaries(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """The dashboards' inputs read from a loaded warehouse instead of the lake.

    The five summary tables are used as stored; the fact figures come from one
    small cube per fact table, as in the refresh.
    """
    from larder.sources.warehouse import table_name

    def table(name: str) -> DataFrame:
        return spark.table(table_name(database, name))

    cubes = fact_cubes(table("orders"), table("order_products"))
    derived = snapshot_summaries(cubes)
    for name in ("top_products", "department_stats", "aisle_stats", "hourly_distribution", "dow_distribution"):
        derived[name] = table(name)
    return derived


def warehouse_dashboards(spark: SparkSession, database: str) -> DataFrame:
    """Every dashboard result in long form, answered from the warehouse tables."""
    parts = [_long_form(d, q, df) for (d, q), df in dashboard_results(warehouse_summaries(spark, database)).items()]
    return reduce(DataFrame.unionByName, parts)


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """All 27 dashboard results over the staged lake of ``folder``."""
    return refresh_dashboards(staged_orders(spark, folder), staged_order_lines(spark, folder))
