"""Products that a customer has never bought, but might like.

Customers are alike if most of what they buy comes from the same department. Each
such group has its own best sellers; where a group placed few orders, those of all
customers count for more. A customer gets the best sellers of their group that are
new to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.session import materialize

#: All customers' share of orders with a product weighs as much as so many orders of the group.
PRIOR_ORDERS = 200


def _past_purchases(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each product on each past order, with the order's customers and the product's department."""
    kinds = F.bool_or(F.col("eval_set") == "prior").alias("prior"), F.bool_or(F.col("eval_set").isin("train", "test")).alias("upcoming")
    placed = orders.groupBy("order_id").agg(*kinds, F.collect_set(F.struct("user_id")).alias("customers"))
    placed = placed.where(F.col("prior") & ~F.coalesce("upcoming", F.lit(False))).select("order_id", F.inline("customers"))
    return lines.groupBy("order_id", "product_id").agg(F.min("department_id").alias("department_id")).join(placed.hint("merge"), "order_id")


def new_products(orders: DataFrame, lines: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` products for each customer with past purchases, best first: user_id, rank, product_id, score.

    An order is past if a row gives it the eval_set prior and none gives it train or
    test. Repeated rows add nothing. The score estimates the share of the group's
    orders that hold the product. Ties go to the smaller product_id. A customer who
    has bought nearly everything gets what is left.

    Tables that grow with the customers are merged, never broadcast: as compressed
    files they look far smaller than they are in memory.
    """
    bought = materialize(_past_purchases(orders, lines), "past_purchases")
    tastes = bought.groupBy("user_id", "department_id").agg(F.count(F.lit(1)).alias("n"))
    customers = tastes.groupBy("user_id").agg(F.max_by("department_id", F.struct("n", -F.col("department_id"))).alias("taste"))

    grouped = materialize(bought.join(customers.hint("merge"), "user_id").select("user_id", "taste", "order_id", "product_id"), "purchases_by_taste")
    sizes = grouped.select("taste", "order_id").distinct().groupBy("taste").agg(F.count(F.lit(1)).alias("group_orders"))
    sold = grouped.select("taste", "product_id", "order_id").distinct().groupBy("taste", "product_id").agg(F.count(F.lit(1)).alias("n"))
    everyone = bought.select("product_id", "order_id").distinct().groupBy("product_id").agg(F.count(F.lit(1)).alias("all_n"))
    every = bought.agg(F.count_distinct("order_id")).first()[0]
    tastes_found = [F.struct(F.lit(r.taste).alias("taste"), F.lit(r.group_orders).alias("group_orders")) for r in sizes.orderBy("taste").collect()]  # one for each department
    if not tastes_found:
        return bought.select("user_id", F.lit(1).alias("rank"), "product_id", F.lit(0.0).alias("score"))
    listed = everyone.select("product_id", "all_n", F.inline(F.array(*tastes_found))).join(sold.hint("merge"), ["taste", "product_id"], "left")
    score = (F.coalesce("n", F.lit(0)) + PRIOR_ORDERS * F.col("all_n") / every) / (F.col("group_orders") + PRIOR_ORDERS)
    best = Window.partitionBy("taste").orderBy(F.desc("score"), "product_id")
    listed = materialize(listed.withColumn("score", score).withColumn("place", F.row_number().over(best)).select("taste", "place", "product_id", "score"), "best_sellers")

    # the customer's own products take places in the list; the new product of rank r is
    # as many places further down as own products have fewer than r new ones before them
    own = grouped.select("user_id", "taste", "product_id").distinct().join(listed.drop("score").hint("merge"), ["taste", "product_id"], "left")
    new_before = F.col("place") - F.row_number().over(Window.partitionBy("user_id").orderBy(F.asc_nulls_last("place")))
    places = [F.struct(F.lit(r).alias("rank"), (r + F.count_if(F.col("new_before") < r)).cast("int").alias("place")) for r in range(1, top + 1)]
    offered = own.withColumn("new_before", new_before).groupBy("user_id", "taste").agg(F.array(*places).alias("places"))
    offered = offered.select("user_id", "taste", F.inline("places"))
    return offered.join(listed.hint("merge"), ["taste", "place"]).select("user_id", "rank", "product_id", "score")
