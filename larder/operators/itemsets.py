"""Frequent product sets: products bought together in a share of baskets.

A basket is the set of distinct products of one order. Mining uses Spark
ML's FP-Growth, which is the parallel FP-growth algorithm: transactions are
sharded by item group and every shard grows its conditional trees
independently, so no task sees all baskets. Only the list of frequent single
items (at most 1 / min_support of them) is gathered.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import shuffle_partitions


def baskets(lines: DataFrame, order: str = "order_id", item: str = "product_id") -> DataFrame:
    """One row per order with its distinct products (repeats collapse)."""
    return lines.groupBy(order).agg(F.collect_set(item).alias("items"))


def _model(lines: DataFrame, min_support: float, min_confidence: float, num_partitions: int | None):
    spark = lines.sparkSession
    parts = num_partitions or shuffle_partitions(spark)
    return FPGrowth(
        itemsCol="items", minSupport=min_support, minConfidence=min_confidence, numPartitions=parts
    ).fit(baskets(lines))


def association_rules(
    lines: DataFrame, min_support: float = 0.01, min_confidence: float = 0.2, num_partitions: int | None = None
) -> DataFrame:
    """Rules "baskets with these products also hold that one" among frequent product sets.

    One row per rule with a single consequent: antecedent (ascending ids),
    consequent, order_count (baskets holding both), confidence (share of the
    antecedent's baskets that hold the consequent) and lift (confidence over
    the consequent's share of all baskets).
    """
    model = _model(lines, min_support, min_confidence, num_partitions)
    rules = model.associationRules
    return rules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].cast("long").alias("consequent"),
        F.col("confidence").cast("double"),
        F.col("lift").cast("double"),
        F.col("support").cast("double"),
    )


def frequent_itemsets(lines: DataFrame, min_support: float = 0.01, num_partitions: int | None = None) -> DataFrame:
    """Every product set contained in at least ceil(min_support * baskets) baskets.

    Columns: items (ascending product ids), size, order_count.
    """
    found = _model(lines, min_support, 1.0, num_partitions).freqItemsets
    return found.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("long").alias("order_count"),
    )
