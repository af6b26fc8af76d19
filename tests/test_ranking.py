"""Rankings; the random rows are made up for the test."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from larder.operators import marts as M
from larder.operators.ranking import global_row_number
from larder.sources.tables import staged_order_lines


def test_global_row_number_equals_a_single_window(spark):
    rnd = random.Random(7)
    data = [(rnd.randint(0, 20), i, rnd.choice(["a", "b", None])) for i in range(3000)]
    df = spark.createDataFrame(data, "v int, k int, s string")
    order = [F.desc("v"), F.asc("k"), F.asc_nulls_first("s")]
    got = sorted(tuple(r) for r in global_row_number(df, order, num_partitions=7).collect())
    want = sorted(tuple(r) for r in df.withColumn("ranking", F.row_number().over(Window.orderBy(*order)).cast("long")).collect())
    assert got == want


def test_full_ranking_starts_with_the_cut_summary(spark, sf001):
    lines = staged_order_lines(spark, sf001)
    full = M.product_ranking(lines).where("ranking <= 30").orderBy("ranking").drop("ranking").collect()
    assert [tuple(r) for r in full] == [tuple(r) for r in M.top_products(lines).collect()]
    aisles = M.aisle_ranking(lines).where("ranking <= 30").orderBy("ranking").drop("ranking").collect()
    assert [tuple(r) for r in aisles] == [tuple(r) for r in M.aisle_stats(lines).collect()]


def test_cut_at_thirty_breaks_ties_by_keys(spark):
    from tests.helpers import staged_lines

    rows = [(i, 100 - (i % 35), f"p{100 - (i % 35)}", 1, "a", 1, "d", 1, 1, "f") for i in range(70)]
    lines = staged_lines(spark, rows)
    top = M.top_products(lines).collect()
    assert len(top) == 30
    assert [r.product_id for r in top] == list(range(66, 96))
