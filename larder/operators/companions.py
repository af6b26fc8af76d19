"""Which products belong together, slow sellers included.

Counting shared baskets alone would name the best sellers as everyone's companion.
The log-likelihood ratio asks instead how surprising the shared baskets are if the
two products were bought independently, and stays reliable for rare products.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.itemsets import baskets
from larder.session import materialize


def _surprise(observed: Column, one: Column, other: Column, total: Column) -> Column:
    """A group's part of the log-likelihood ratio; ``one`` and ``other`` are the sums that it belongs to."""
    expected = one.cast("double") * other / total
    return F.when(observed == 0, 0.0).otherwise(observed * F.log(observed / expected))


def companions(lines: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` products most strongly tied to each product, by log-likelihood ratio.

    Repeated lines add nothing. Only products that meet more often than by chance
    are companions; of equally strong ones the smaller id comes first. The work
    grows with the square of a basket's different products, not with a product's
    baskets: pairs are counted within each task before they are shuffled.
    """
    sold = materialize(baskets(lines).select(F.array_sort("items").alias("items")), "baskets")
    counts = materialize(sold.select(F.explode("items").alias("product_id")).groupBy("product_id").agg(F.count(F.lit(1)).alias("n")), "product_baskets")
    # each pair once, smaller id first
    first = sold.select("items", F.posexplode("items").alias("place", "one"))
    pairs = first.select("one", F.explode(F.expr("slice(items, place + 2, size(items))")).alias("other"))
    together = pairs.groupBy("one", "other").agg(F.count(F.lit(1)).alias("t"))
    for side in ("one", "other"):
        together = together.join(counts.select(F.col("product_id").alias(side), F.col("n").alias(f"n_{side}")), side)

    total = F.lit(sold.count())
    exact = "decimal(19,0)"
    tied = together.where(F.col("t").cast(exact) * total.cast(exact) > F.col("n_one").cast(exact) * F.col("n_other").cast(exact))

    def side(own: str, its: str) -> Column:
        columns = {own: "product_id", its: "companion_id", f"n_{own}": "baskets", f"n_{its}": "companion_baskets", "t": "baskets_together"}
        return F.struct(*(F.col(c).alias(name) for c, name in columns.items()))

    both = tied.select(F.inline(F.array(side("one", "other"), side("other", "one"))))
    # worked out from each product's side, so that equal counts give equal strengths to the last bit
    a, b, t = (F.col(c) for c in ("baskets", "companion_baskets", "baskets_together"))
    groups = [(t, a, b), (a - t, a, total - b), (b - t, total - a, b), (total - a - b + t, total - a, total - b)]
    both = both.withColumn("strength", 2 * reduce(add, (_surprise(*group, total) for group in groups)))
    rank = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("strength"), "companion_id"))
    ranked = both.withColumn("rank", rank).where(F.col("rank") <= top)
    return ranked.select("product_id", "rank", "companion_id", "baskets", "companion_baskets", "baskets_together", "strength")
