"""Which products each customer will buy again in the upcoming order.

Candidates are the products on a customer's past orders. What a customer bought
often, and lately, returns; and some products are bought again by nearly everyone.
How much each of these says is learned from the past alone: the last past order of
each customer is predicted from the ones before it, and the same formula, fitted
there, then predicts the upcoming order from all past ones.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.session import materialize

_SIGNS = ["share", "since", "often", "loyalty", "popularity"]
#: The products of a customer with more upcoming orders are dealt over several tasks.
ORDERS_PER_SHARE = 32


def _loyalty(bought: DataFrame) -> DataFrame:
    """How often customers who bought a product have bought it again."""
    each = bought.groupBy("product_id", "user_id").agg(F.countDistinct("order_id").alias("n"))
    return each.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"), F.sum("n").alias("purchases"))


def _signs(bought: DataFrame, targets: DataFrame, products: DataFrame) -> DataFrame:
    """What the purchases before each target order say about each product that its customer has bought.

    ``bought`` has user_id, order_id, order_number and product_id; ``targets`` has
    user_id, target (an order) and before (only lower order numbers count).
    """
    past = bought.join(targets.hint("merge"), "user_id").where("order_number < before")
    orders = past.groupBy("target").agg(F.countDistinct("order_id").alias("orders"))
    own = past.groupBy("target", "product_id").agg(F.countDistinct("order_id").alias("times"), F.min(F.col("before") - F.col("order_number")).alias("gap"))
    return own.join(orders.hint("merge"), "target").join(products, "product_id").select(
        "target", "product_id",
        (F.col("times") / (F.col("orders") + 1)).alias("share"),
        F.log1p("gap").alias("since"),
        F.log("times").alias("often"),
        (F.col("purchases") / (F.col("buyers") + 5)).alias("loyalty"),
        F.log1p("buyers").alias("popularity"),
    )


def _for_every_order(scored: DataFrame, alike: DataFrame) -> DataFrame:
    """Give each order the probabilities of the order ``target`` that stands for it.

    A customer with very many upcoming orders and products has the product of both
    in rows, so their products are dealt over several tasks.
    """
    many = alike.groupBy("target").agg(F.ceil(F.count(F.lit(1)) / ORDERS_PER_SHARE).alias("shares")).where("shares > 1")
    many = materialize(many, "customers_with_many_orders")
    shares = F.coalesce("shares", F.lit(1))
    orders = alike.join(many, "target", "left").select("target", "order_id", F.explode(F.sequence(F.lit(0).cast("long"), shares - 1)).alias("share"))
    dealt = scored.join(many, "target", "left").withColumn("share", F.pmod(F.xxhash64("product_id"), shares))
    return dealt.join(orders.hint("merge"), ["target", "share"]).select("order_id", "product_id", "probability")


def next_basket_reorders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per upcoming order and product that its customer has bought before, the probability that it is bought again.

    An order is upcoming if a row gives it the eval_set train or test, and past if
    it isn't and a row gives it prior. Repeated rows add nothing. Lines of upcoming
    orders are never read. Customers without past lines get no rows. All upcoming
    orders of a customer have the same past, which is judged once.
    """
    kind = F.when(F.bool_or(F.col("eval_set").isin("train", "test")), "upcoming").when(F.bool_or(F.col("eval_set") == "prior"), "past")
    kinds = orders.groupBy("order_id").agg(kind.alias("kind")).where("kind is not null")
    placed = orders.groupBy("order_id", "user_id").agg(F.max("order_number").alias("order_number")).join(kinds.hint("merge"), "order_id")
    past = placed.where("kind = 'past'").drop("kind")
    bought = materialize(lines.select("order_id", "product_id").distinct().join(past.hint("merge"), "order_id"), "past_purchases")
    products = materialize(_loyalty(bought), "product_loyalty")

    last = bought.groupBy("user_id").agg(F.max(F.struct("order_number", "order_id")).alias("last"))
    rehearsed = last.select("user_id", F.col("last.order_id").alias("target"), F.col("last.order_number").alias("before"))
    again = bought.select(F.col("order_id").alias("target"), "product_id", F.lit(1.0).alias("again")).distinct()
    known = _signs(bought, rehearsed, products).join(again.hint("merge"), ["target", "product_id"], "left").fillna(0.0, ["again"])
    # all past orders count for an upcoming one, whatever their numbers
    latest = bought.groupBy("user_id").agg((F.max("order_number") + 1).alias("before"))
    upcoming = placed.where("kind = 'upcoming'").select("user_id", "order_id").join(latest.hint("merge"), "user_id")
    # one order stands for all with the same customers
    alike = upcoming.groupBy("order_id").agg(F.array_sort(F.collect_set(F.struct("user_id", "before"))).alias("customers"))
    alike = materialize(alike.withColumn("target", F.min("order_id").over(Window.partitionBy("customers"))), "upcoming_orders")
    wanted = _signs(bought, alike.where("order_id = target").select("target", F.inline("customers")), products)
    alike = alike.select("target", "order_id")

    vectors = VectorAssembler(inputCols=_SIGNS, outputCol="signs")
    known = materialize(known.select("target", "product_id", *_SIGNS, "again"), "rehearsed_orders").orderBy("target", "product_id")
    if known.agg(F.count_distinct("again")).first()[0] < 2:  # nothing to learn from: the share of past orders decides
        return _for_every_order(wanted.select("target", "product_id", F.least("share", F.lit(1.0)).alias("probability")), alike)
    model = LogisticRegression(featuresCol="signs", labelCol="again", regParam=0.001, maxIter=50).fit(vectors.transform(known))
    scored = model.transform(vectors.transform(wanted))
    scored = scored.select("target", "product_id", F.round(vector_to_array("probability")[1], 9).alias("probability"))
    return _for_every_order(scored, alike)
