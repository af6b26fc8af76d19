"""Report jobs over the staged lake.

Each function takes a session and a folder holding the tables
(``staged_orders``, ``staged_order_lines``, ...) and returns the answer as a
DataFrame. They read the whole staged lake, repeats included: the lake holds
everything loaded since the last snapshot, and the dashboards count what was
loaded. Spark prunes each scan to the columns a question uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.columns import loyalty_60_30, rate_divide_first
from larder.operators import dashboards as D
from larder.operators import marts as M
from larder.operators import repurchases as R
from larder.operators.shares import share_of_total
from larder.sources.tables import product_catalog, staged_order_lines, staged_orders


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return staged_order_lines(spark, folder)


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return staged_orders(spark, folder)


# -- summary tables ----------------------------------------------------------


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 30 best-selling products by lines, with reorder counts and rates."""
    return M.top_products(_lines(spark, folder))


def department_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per department: lines, distinct products, reorders, distinct orders, rate."""
    return M.department_stats(_lines(spark, folder))


def aisle_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The 30 busiest aisles with department and distinct products."""
    return M.aisle_stats(_lines(spark, folder))


def hourly_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per hour of day."""
    return M.hourly_distribution(_orders(spark, folder))


def dow_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per day of week, 0 = Sunday."""
    return M.dow_distribution(_orders(spark, folder))


def full_product_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Every product ranked by lines, without the cut at 30."""
    return M.product_ranking(_lines(spark, folder))


def full_aisle_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Every aisle ranked by lines, without the cut at 30."""
    return M.aisle_ranking(_lines(spark, folder))


# -- executive summary -------------------------------------------------------


def executive_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row of headline numbers."""
    return D.executive_summary(_orders(spark, folder), _lines(spark, folder))


def total_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Number of orders loaded."""
    return D.total_orders(_orders(spark, folder))


def total_products_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """Number of basket lines loaded."""
    return D.total_products_ordered(_lines(spark, folder))


def unique_users(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct customers."""
    return D.unique_users(_orders(spark, folder))


def avg_basket_size(spark: SparkSession, folder: str) -> DataFrame:
    """Mean basket size, empty baskets included."""
    return D.avg_basket_size(_orders(spark, folder))


def overall_reorder_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Percentage of basket lines that are reorders."""
    return D.overall_reorder_rate(_lines(spark, folder))


def unique_products(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct product names among basket lines."""
    return D.unique_products(_lines(spark, folder))


def total_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct departments among basket lines."""
    return D.total_departments(M.department_stats(_lines(spark, folder)))


def total_aisles(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the 30-aisle summary."""
    return D.total_aisles(M.aisle_stats(_lines(spark, folder)))


def top_departments(spark: SparkSession, folder: str) -> DataFrame:
    """The ten departments with the most lines."""
    return D.top_departments(M.department_stats(_lines(spark, folder)))


def department_top_n_others(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest departments and the rest as Others."""
    return D.department_top_n_others(M.department_stats(_lines(spark, folder)))


def best_selling_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best sellers."""
    return D.best_selling_products(M.top_products(_lines(spark, folder)))


# -- when and where ----------------------------------------------------------


def orders_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per part of the day."""
    return D.orders_by_period(M.hourly_distribution(_orders(spark, folder)))


def weekday_vs_weekend(spark: SparkSession, folder: str) -> DataFrame:
    """Orders on weekend days versus weekdays."""
    return D.weekday_vs_weekend(M.dow_distribution(_orders(spark, folder)))


def orders_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per day of week with the day's name."""
    return D.orders_by_day(M.dow_distribution(_orders(spark, folder)))


def orders_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per hour of day."""
    return D.orders_by_hour(M.hourly_distribution(_orders(spark, folder)))


def top_aisles(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen busiest aisles."""
    return D.top_aisles(M.aisle_stats(_lines(spark, folder)))


def top_aisles_in_department(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest produce aisles among the 30 busiest aisles."""
    return D.top_aisles_in_department(M.aisle_stats(_lines(spark, folder)))


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per exact basket size."""
    return D.basket_size_distribution(_orders(spark, folder))


def peak_vs_off_peak(spark: SparkSession, folder: str) -> DataFrame:
    """Orders in peak hours versus the other hours."""
    return D.peak_vs_off_peak(M.hourly_distribution(_orders(spark, folder)))


# -- business insights -------------------------------------------------------


def department_reorder_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """All departments by reorder rate."""
    return D.department_reorder_ranking(M.department_stats(_lines(spark, folder)))


def highest_reorder_products(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty highest reorder rates among the 30 best sellers."""
    return D.highest_reorder_products(M.top_products(_lines(spark, folder)))


def loyalty_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Best sellers per reorder-rate tier."""
    return D.loyalty_distribution(M.top_products(_lines(spark, folder)))


def department_volume_vs_reorder(spark: SparkSession, folder: str) -> DataFrame:
    """Every department's lines beside its reorder rate."""
    return D.department_volume_vs_reorder(M.department_stats(_lines(spark, folder)))


def product_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """The 30 best sellers numbered 1 to 30."""
    return D.product_leaderboard(M.top_products(_lines(spark, folder)))


def bottom_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten least-ordered of the 30 best sellers."""
    return D.bottom_products(M.top_products(_lines(spark, folder)))


def product_orders_vs_reorder(spark: SparkSession, folder: str) -> DataFrame:
    """Volume beside reorder rate for the 30 best sellers."""
    return D.product_orders_vs_reorder(M.top_products(_lines(spark, folder)))


def reorder_vs_new(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that are reorders versus first-time purchases."""
    return D.reorder_vs_new(_lines(spark, folder))


def avg_top_product_reorder_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted mean reorder rate of the 30 best sellers."""
    return D.avg_top_product_reorder_rate(M.top_products(_lines(spark, folder)))


def top_department_volume_vs_reorder(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest departments' lines beside their reorder rate."""
    return D.top_department_volume_vs_reorder(M.department_stats(_lines(spark, folder)))


def tiered_product_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """The numbered leaderboard with a reorder tier."""
    return D.tiered_product_leaderboard(M.top_products(_lines(spark, folder)))


def loyalty_tiers_with_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Best sellers per 60/40 tier with the tier's mean order count."""
    return D.loyalty_tiers_with_volume(M.top_products(_lines(spark, folder)))


def top_products_with_rate(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best sellers with order counts and reorder rates."""
    return D.top_products_with_rate(M.top_products(_lines(spark, folder)))


# -- shares of total ---------------------------------------------------------


def department_share_of_total(spark: SparkSession, folder: str) -> DataFrame:
    """Share of lines for the five largest departments and Others."""
    return share_of_total(department_top_n_others(spark, folder), "total")


def period_share_of_total(spark: SparkSession, folder: str) -> DataFrame:
    """Share of orders per part of the day."""
    return share_of_total(orders_by_period(spark, folder).withColumnRenamed("total_orders", "total"), "total")


def day_type_share_of_total(spark: SparkSession, folder: str) -> DataFrame:
    """Share of orders on weekend days versus weekdays."""
    return share_of_total(weekday_vs_weekend(spark, folder).withColumnRenamed("total_orders", "total"), "total")


def peak_share_of_total(spark: SparkSession, folder: str) -> DataFrame:
    """Share of orders in peak versus off-peak hours."""
    return share_of_total(peak_vs_off_peak(spark, folder).withColumnRenamed("total_orders", "total"), "total")


def loyalty_share_of_total(spark: SparkSession, folder: str) -> DataFrame:
    """Share of the 30 best sellers in each reorder-rate tier."""
    return share_of_total(loyalty_distribution(spark, folder).withColumnRenamed("product_count", "total"), "total")


def order_type_share_of_total(spark: SparkSession, folder: str) -> DataFrame:
    """Share of lines that are reorders versus new purchases."""
    return share_of_total(reorder_vs_new(spark, folder).withColumnRenamed("count", "total"), "total")


def all_product_loyalty_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Reorder-rate tiers over every product group, with their lines."""
    groups = _lines(spark, folder).groupBy("product_id", "product_name").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("reordered").alias("reorders")
    )
    tiered = groups.select(loyalty_60_30(rate_divide_first("reorders", "lines")).alias("loyalty_level"), "lines")
    return (
        tiered.groupBy("loyalty_level")
        .agg(F.count(F.lit(1)).alias("product_count"), F.sum("lines").cast("long").alias("line_count"))
        .orderBy(F.desc("product_count"), F.asc("loyalty_level"))
    )


# -- further views -----------------------------------------------------------


def reorder_rate_by_cart_position(spark: SparkSession, folder: str) -> DataFrame:
    """Reorder rate per position in the cart."""
    return D.reorder_rate_by_cart_position(_lines(spark, folder))


def department_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per department and hour of day, with each hour's share of the department."""
    return D.department_hour_profile(_orders(spark, folder), _lines(spark, folder))


def order_gap_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per days since the customer's previous order."""
    return D.order_gap_distribution(_orders(spark, folder))


def catalog_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 30 best sellers by catalog product, with the catalog's current names."""
    return D.catalog_top_products(_lines(spark, folder), product_catalog(spark, folder))


def user_reorder_cadence(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: orders, median days between orders, reorder share of lines."""
    return D.user_reorder_cadence(_orders(spark, folder), _lines(spark, folder))


def department_reorder_by_dow(spark: SparkSession, folder: str) -> DataFrame:
    """Reorder rate per department and day of week."""
    return D.department_reorder_by_dow(_orders(spark, folder), _lines(spark, folder))


def basket_size_by_tenure(spark: SparkSession, folder: str) -> DataFrame:
    """Mean basket size per band of the customer's order number."""
    return D.basket_size_by_tenure(_orders(spark, folder))


def aisle_reorder_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Each aisle's reorder rate relative to its department's, showing which aisles drive loyalty."""
    return D.aisle_reorder_lift(_lines(spark, folder))


def first_item_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of baskets that start with an item of each department."""
    return D.first_item_share(_lines(spark, folder))


def product_repurchase_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers come back for each product, and after how many orders."""
    return R.repurchase_cycle(_orders(spark, folder), _lines(spark, folder), product_catalog(spark, folder))
