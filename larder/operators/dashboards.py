"""The dashboard questions, each a function of one fact or summary table.

Three dashboards read these: an executive summary (totals, departments, best
sellers), a "when and where" view (hours, days, aisles, basket sizes) and
business insights (reorder loyalty). Most read a summary table, so they touch
at most a few hundred rows; the few that read facts are single aggregations.

Rankings use the summary's deterministic order (measure, then keys).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.columns import (
    DEFAULT_PEAK_HOURS,
    day_name,
    day_type,
    exact_mean_2dp,
    half_up,
    hundredths,
    loyalty_60_30,
    loyalty_60_40,
    peak_category,
    period_label,
    rate_multiply_first,
    reorder_label,
    reorder_tier,
)
from larder.operators.marts import aisle_order, department_order, product_order
from larder.operators.ranking import numbered_top_k, top_k

# -- executive summary -------------------------------------------------------


def total_orders(orders: DataFrame) -> DataFrame:
    """Number of order rows loaded."""
    return orders.agg(F.count(F.lit(1)).alias("total_orders"))


def total_products_ordered(lines: DataFrame) -> DataFrame:
    """Number of basket lines loaded."""
    return lines.agg(F.count(F.lit(1)).alias("total_products_ordered"))


def unique_users(orders: DataFrame) -> DataFrame:
    """Exact number of distinct customers."""
    return orders.agg(F.count_distinct("user_id").alias("unique_users"))


def avg_basket_size(orders: DataFrame) -> DataFrame:
    """Exact mean basket size, empty baskets included, half-up to 2 places."""
    return orders.agg(
        exact_mean_2dp(F.sum("product_count"), F.count(F.lit(1))).alias("avg_basket_size")
    )


def overall_reorder_rate(lines: DataFrame) -> DataFrame:
    """Reorder flags summed, times 100, over all lines (multiply first)."""
    return lines.agg(
        rate_multiply_first(F.sum("reordered"), F.count(F.lit(1))).alias("reorder_rate_pct")
    )


def unique_products(lines: DataFrame) -> DataFrame:
    """Distinct non-null product names (names, not ids)."""
    return lines.agg(F.count_distinct("product_name").alias("unique_products"))


def total_departments(department_stats: DataFrame) -> DataFrame:
    """Distinct department names."""
    return department_stats.agg(F.count_distinct("department").alias("total_departments"))


def total_aisles(aisle_stats: DataFrame) -> DataFrame:
    """Rows of the (cut) aisle summary."""
    return aisle_stats.agg(F.count(F.lit(1)).alias("total_aisles"))


def executive_summary(orders: DataFrame, lines: DataFrame, aisle_limit: int = 30) -> DataFrame:
    """The eight headline numbers in one row, from one aggregate over both fact tables.

    Orders and lines are tagged and unioned (only the columns the figures use),
    so a single aggregation job reads each table once. ``total_aisles`` is the
    row count of the aisle summary cut at ``aisle_limit``, i.e. the smaller of
    the limit and the number of aisle groups.
    """
    tag = F.col("_from_orders")
    both = orders.select(F.lit(True).alias("_from_orders"), "user_id", "product_count").unionByName(
        lines.select(
            F.lit(False).alias("_from_orders"), "reordered", "product_name", "department", "aisle_id", "aisle"
        ),
        allowMissingColumns=True,
    )
    order_rows = F.count(F.when(tag, F.lit(1)))
    line_rows = F.count(F.when(~tag, F.lit(1)))

    def on_lines(c: str):
        return F.when(~tag, F.col(c))

    figures = both.agg(
        order_rows.alias("total_orders"),
        line_rows.alias("total_products_ordered"),
        F.count_distinct(F.when(tag, F.col("user_id"))).alias("unique_users"),
        exact_mean_2dp(F.sum(F.when(tag, F.col("product_count"))), order_rows).alias("avg_basket_size"),
        rate_multiply_first(F.sum(on_lines("reordered")), line_rows).alias("reorder_rate_pct"),
        F.count_distinct(on_lines("product_name")).alias("unique_products"),
        F.count_distinct(on_lines("department")).alias("total_departments"),
        F.count_distinct(on_lines("aisle_id"), on_lines("aisle"), on_lines("department")).alias("aisle_groups"),
    )
    return figures.select(
        *[c for c in figures.columns if c != "aisle_groups"],
        F.least(F.col("aisle_groups"), F.lit(aisle_limit)).cast("long").alias("total_aisles"),
    )


def top_departments(department_stats: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` departments with the most lines."""
    return top_k(department_stats, department_order(), n).select("department", "total_products_ordered")


def department_top_n_others(department_stats: DataFrame, n: int = 5) -> DataFrame:
    """Lines of the ``n`` largest departments; the rest summed as 'Others'.

    'Others' is an ordinary label: a real department of that name merges with it.
    """
    keys = ["department_id", "department"]
    leaders = top_k(department_stats, department_order(), n).select(*keys, F.lit(True).alias("_leader"))
    labelled = department_stats.join(leaders, keys, "left").select(
        F.when(F.col("_leader"), F.col("department")).otherwise(F.lit("Others")).alias("category"),
        "total_products_ordered",
    )
    return (
        labelled.groupBy("category")
        .agg(F.sum("total_products_ordered").cast("long").alias("total"))
        .orderBy(F.desc("total"), F.asc_nulls_first("category"))
    )


def best_selling_products(top_products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best sellers: product name and lines."""
    return top_k(top_products, product_order(), n).select(
        F.col("product_name").alias("product"), F.col("order_count").alias("total_orders")
    )


# -- when and where ----------------------------------------------------------


def _labelled_totals(df: DataFrame, label, label_name: str, value: str, out: str) -> DataFrame:
    return (
        df.groupBy(label.alias(label_name))
        .agg(F.sum(value).cast("long").alias(out))
        .orderBy(F.desc(out), F.asc_nulls_first(label_name))
    )


def orders_by_period(hourly_distribution: DataFrame) -> DataFrame:
    """Orders per part of the day; hours outside 0..23 share one null period."""
    return _labelled_totals(
        hourly_distribution, period_label("order_hour_of_day"), "period", "order_count", "total_orders"
    )


def weekday_vs_weekend(dow_distribution: DataFrame) -> DataFrame:
    """Orders on weekend days (0 and 6) versus every other day value."""
    return _labelled_totals(dow_distribution, day_type("order_dow"), "day_type", "order_count", "total_orders")


def orders_by_day(dow_distribution: DataFrame) -> DataFrame:
    """Orders per day number with its name; out-of-range days keep a row with a null name."""
    return dow_distribution.select(
        day_name("order_dow").alias("day"),
        F.col("order_count").alias("total_orders"),
        F.col("order_dow").cast("smallint"),
    ).orderBy("order_dow")


def orders_by_hour(hourly_distribution: DataFrame) -> DataFrame:
    """The hourly series."""
    return hourly_distribution.select(
        F.col("order_hour_of_day").cast("smallint").alias("hour"), F.col("order_count").alias("total_orders")
    ).orderBy("hour")


def top_aisles(aisle_stats: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` busiest aisles of the aisle summary."""
    return top_k(aisle_stats, aisle_order(), n).select(
        F.col("aisle").alias("aisle_name"), "department", F.col("total_products_ordered").alias("total_products")
    )


def top_aisles_in_department(aisle_stats: DataFrame, department: str = "produce", n: int = 10) -> DataFrame:
    """The ``n`` busiest aisles of one department among the aisle summary's rows."""
    return top_k(aisle_stats.where(F.col("department") == F.lit(department)), aisle_order(), n).select(
        F.col("aisle").alias("aisle_name"), F.col("total_products_ordered").alias("total_products")
    )


def basket_size_distribution(orders: DataFrame) -> DataFrame:
    """Order rows per exact basket size, ascending."""
    return (
        orders.groupBy(F.col("product_count").cast("int").alias("basket_size"))
        .agg(F.count(F.lit(1)).alias("order_count"))
        .orderBy("basket_size")
    )


def peak_vs_off_peak(hourly_distribution: DataFrame, peak_hours: Iterable[int] = DEFAULT_PEAK_HOURS) -> DataFrame:
    """Orders in the peak hours versus every other hour value."""
    return _labelled_totals(
        hourly_distribution,
        peak_category("order_hour_of_day", peak_hours),
        "category",
        "order_count",
        "total_orders",
    )


# -- business insights -------------------------------------------------------


def department_reorder_ranking(department_stats: DataFrame) -> DataFrame:
    """All departments with their reorder rate, highest first."""
    return department_stats.orderBy(
        F.desc("reorder_rate"), F.asc("department_id"), F.asc_nulls_first("department")
    ).select("department", half_up("reorder_rate").alias("reorder_rate_pct"))


def highest_reorder_products(top_products: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` highest reorder rates among the summary's products."""
    order = [F.desc("reorder_rate"), F.asc("product_id"), F.asc_nulls_first("product_name")]
    return top_k(top_products, order, n).select(
        F.col("product_name").alias("product"),
        F.col("order_count").alias("total_orders"),
        half_up("reorder_rate").alias("reorder_rate_pct"),
    )


def loyalty_distribution(top_products: DataFrame) -> DataFrame:
    """Products per loyalty tier (above 60, above 30, the rest)."""
    return (
        top_products.groupBy(loyalty_60_30("reorder_rate").alias("loyalty_level"))
        .agg(F.count(F.lit(1)).alias("product_count"))
        .orderBy(F.desc("product_count"), F.asc("loyalty_level"))
    )


def department_volume_vs_reorder(department_stats: DataFrame, n: int | None = None) -> DataFrame:
    """Each department's lines beside its reorder rate, by volume."""
    return top_k(department_stats, department_order(), n).select(
        "department",
        F.col("total_products_ordered").alias("total_products"),
        half_up("reorder_rate").alias("reorder_rate_pct"),
    )


def top_department_volume_vs_reorder(department_stats: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest departments' lines beside their reorder rate."""
    return department_volume_vs_reorder(department_stats, n)


def product_leaderboard(top_products: DataFrame, n: int = 30) -> DataFrame:
    """Best sellers numbered 1..n by lines; ties get different numbers."""
    return numbered_top_k(top_products, product_order(), n).select(
        "ranking",
        F.col("product_name").alias("product"),
        F.col("order_count").alias("total_orders"),
        half_up("reorder_rate").alias("reorder_rate_pct"),
    )


def tiered_product_leaderboard(top_products: DataFrame, n: int = 30) -> DataFrame:
    """The numbered leaderboard with a reorder tier (70 / 50 / 30, strict)."""
    return numbered_top_k(top_products, product_order(), n).select(
        "ranking",
        F.col("product_name").alias("product"),
        F.col("order_count").alias("total_orders"),
        half_up("reorder_rate").alias("reorder_rate_pct"),
        reorder_tier("reorder_rate").alias("reorder_category"),
    )


def bottom_products(top_products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` least-ordered rows of the summary (the tail of the best sellers)."""
    order = [F.asc("order_count"), F.asc("product_id"), F.asc_nulls_first("product_name")]
    return top_k(top_products, order, n).select(
        F.col("product_name").alias("product"), F.col("order_count").alias("total_orders")
    )


def product_orders_vs_reorder(top_products: DataFrame) -> DataFrame:
    """Volume beside reorder rate for each summary row, by volume."""
    return top_k(top_products, product_order(), None).select(
        F.col("product_name").alias("product"),
        F.col("order_count").alias("total_orders"),
        half_up("reorder_rate").alias("reorder_rate_pct"),
    )


def reorder_vs_new(lines: DataFrame) -> DataFrame:
    """Lines per reorder flag value: 1 'Reorder', 0 'New Order', other values unlabelled."""
    return (
        lines.groupBy("reordered")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc("reordered"))
        .select(reorder_label("reordered").alias("order_type"), "count")
    )


def avg_top_product_reorder_rate(top_products: DataFrame) -> DataFrame:
    """Unweighted mean of the summary's rounded rates, half-up to 2 places.

    Rates are summed as exact hundredths, so the order of summation cannot
    change the result.
    """
    h = F.sum(hundredths("reorder_rate"))
    n = F.count("reorder_rate")
    floor_q = (F.lit(2) * h + n - F.pmod(F.lit(2) * h + n, F.lit(2) * n)).cast("decimal(38,0)") / (
        F.lit(2) * n
    ).cast("decimal(38,0)")
    return top_products.agg(
        F.when(n > 0, floor_q.cast("long").cast("double") / F.lit(100.0)).alias("avg_reorder_rate")
    )


def loyalty_tiers_with_volume(top_products: DataFrame) -> DataFrame:
    """Products per 60/40 loyalty tier with the tier's exact mean order count."""
    return (
        top_products.groupBy(loyalty_60_40("reorder_rate").alias("loyalty_level"))
        .agg(
            F.count(F.lit(1)).alias("product_count"),
            exact_mean_2dp(F.sum("order_count"), F.count(F.lit(1))).alias("avg_order_count"),
        )
        .orderBy("loyalty_level")
    )


def top_products_with_rate(top_products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best sellers with lines and reorder rate."""
    return top_k(top_products, product_order(), n).select("product_name", "order_count", "reorder_rate")



# -- further views -----------------------------------------------------------


def reorder_rate_by_cart_position(lines: DataFrame) -> DataFrame:
    """Lines, reorders and reorder rate per position in the cart, by position.

    Products put in the cart first are the habitual ones; the rate falling with
    position shows how much of a basket is routine.
    """
    from larder.functions.columns import rate_divide_first

    return (
        lines.groupBy(F.col("add_to_cart_order").cast("int").alias("add_to_cart_order"))
        .agg(F.count(F.lit(1)).alias("line_count"), F.sum("reordered").cast("long").alias("reorder_count"))
        .withColumn("reorder_rate", rate_divide_first("reorder_count", "line_count"))
        .orderBy("add_to_cart_order")
    )


def department_hour_profile(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines per department and hour of day, with the hour's share of the department's lines.

    Each order's hour comes from its distinct (order_id, hour) rows, so an order
    staged in several files does not multiply its lines; lines whose order is
    not staged are left out. The join is on order_id and is left to the
    optimizer (sort-merge for two large inputs).
    """
    from pyspark.sql import Window

    hours = orders.select("order_id", "order_hour_of_day").distinct()
    counted = (
        lines.select("order_id", "department_id", "department")
        .join(hours, "order_id")
        .groupBy(
            F.col("department_id").cast("int").alias("department_id"),
            "department",
            F.col("order_hour_of_day").cast("smallint").alias("order_hour_of_day"),
        )
        .agg(F.count(F.lit(1)).alias("line_count"))
    )
    # at most one row per hour value within a department
    per_department = Window.partitionBy("department_id", "department")
    return counted.withColumn(
        "share_pct", rate_multiply_first(F.col("line_count"), F.sum("line_count").over(per_department))
    ).orderBy("department_id", "department", "order_hour_of_day")


def order_gap_distribution(orders: DataFrame) -> DataFrame:
    """Order rows per days since the customer's previous order; null for first orders.

    NaN and infinite gaps count as unknown (null), like a first order.
    """
    from larder.functions.columns import finite_or_null

    return (
        orders.groupBy(finite_or_null("days_since_prior_order").alias("days_since_prior_order"))
        .agg(F.count(F.lit(1)).alias("order_count"))
        .orderBy(F.asc_nulls_first("days_since_prior_order"))
    )


def catalog_top_products(lines: DataFrame, catalog: DataFrame, n: int = 30) -> DataFrame:
    """Best sellers by catalog product, under the catalog's current name.

    Lines are first summed per product_id (every spelling of a product merges),
    then joined to the catalog by id; a product missing from the catalog keeps
    a null name. The join sees one row per product, not per line.
    """
    from larder.functions.columns import rate_divide_first

    per_product = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("reordered").cast("long").alias("reorder_count")
    )
    named = per_product.join(catalog.select("product_id", "product_name"), "product_id", "left")
    ranked = named.select(
        F.col("product_id").cast("long"),
        "product_name",
        "order_count",
        "reorder_count",
        rate_divide_first("reorder_count", "order_count").alias("reorder_rate"),
    )
    return top_k(ranked, [F.desc("order_count"), F.asc("product_id")], n)


def user_reorder_cadence(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per customer: orders, median days between orders and the share of lines that are reorders.

    Orders count once per order_id (repeated staged rows collapse); the median
    is the exact median of the finite gaps of those orders (null when there
    are none). Lines are summed per order first, then per customer, so no
    customer's lines are gathered.
    """
    from larder.functions.columns import finite_or_null, rate_multiply_first

    per_order = orders.select(
        "order_id", "user_id", finite_or_null("days_since_prior_order").alias("gap")
    ).distinct()
    order_lines = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.when(F.col("reordered") == 1, 1).otherwise(0)).alias("reorders")
    )
    joined = per_order.join(order_lines, "order_id", "left")
    return joined.groupBy("user_id").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.median("gap").alias("median_days_between"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("line_count"),
        rate_multiply_first(F.sum("reorders"), F.sum("lines")).alias("reorder_share_pct"),
    )


def department_reorder_by_dow(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines, reorders and reorder rate per department and day of week.

    Tells weekend stocking-up from weekday top-ups. Each order's day comes
    from its distinct (order_id, day) rows; lines whose order is not staged are
    left out.
    """
    from larder.functions.columns import rate_divide_first

    days = orders.select("order_id", "order_dow").distinct()
    counted = (
        lines.select("order_id", "department_id", "department", "reordered")
        .join(days, "order_id")
        .groupBy(
            F.col("department_id").cast("int").alias("department_id"),
            "department",
            F.col("order_dow").cast("smallint").alias("order_dow"),
        )
        .agg(F.count(F.lit(1)).alias("line_count"), F.sum("reordered").cast("long").alias("reorder_count"))
    )
    return counted.withColumn("reorder_rate", rate_divide_first("reorder_count", "line_count")).orderBy(
        "department_id", "department", "order_dow"
    )


def basket_size_by_tenure(orders: DataFrame) -> DataFrame:
    """Order rows and exact mean basket size per band of the customer's order number."""
    from larder.functions.columns import tenure_band

    return (
        orders.groupBy(tenure_band("order_number").alias("tenure"))
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            exact_mean_2dp(F.sum("product_count"), F.count(F.lit(1))).alias("avg_basket_size"),
            F.min("order_number").cast("long").alias("first_order_number"),
        )
        .orderBy(F.asc_nulls_first("first_order_number"))
        .drop("first_order_number")
    )


def aisle_reorder_lift(lines: DataFrame) -> DataFrame:
    """Every aisle's reorder rate relative to its department's, unrounded.

    Above 1 the aisle is reordered more than its department; null where the
    department has no reorders. Department figures are summed from the aisles'.
    """
    keys = [F.col("aisle_id").cast("int").alias("aisle_id"), "aisle", F.col("department_id").cast("int").alias("department_id"), "department"]
    aisles = lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("total_products_ordered"), F.sum("reordered").alias("reorders"))
    department = Window.partitionBy("department_id", "department")
    of_department = F.sum("reorders").over(department) / F.sum("total_products_ordered").over(department) * 100
    rates = aisles.withColumns({"reorder_rate": F.col("reorders") / F.col("total_products_ordered") * 100, "department_reorder_rate": of_department})
    return rates.drop("reorders").withColumn("reorder_lift", F.try_divide("reorder_rate", "department_reorder_rate"))


def first_item_share(lines: DataFrame) -> DataFrame:
    """Per department, the baskets whose first cart item comes from it and their share of all baskets.

    An order staged several times is one basket. Ties for the first place go to
    the smallest product_id. Departments that never come first have 0.
    """
    from larder.functions.columns import rate_multiply_first

    department = [F.col("department_id").cast("int").alias("department_id"), "department"]
    first = F.min(F.struct("add_to_cart_order", "product_id", "department_id", "department")).alias("first")
    firsts = lines.groupBy("order_id").agg(first).select("first.*").groupBy(*department).agg(F.count(F.lit(1)).alias("baskets"))
    present = lines.select(*department).distinct().withColumn("baskets", F.lit(0).cast("long"))
    counted = present.unionByName(firsts).groupBy("department_id", "department").agg(F.sum("baskets").alias("first_item_baskets"))
    baskets = firsts.agg(F.sum("baskets")).scalar()
    return counted.withColumn("share_pct", rate_multiply_first("first_item_baskets", baskets))
