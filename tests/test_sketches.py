from pyspark.sql import functions as F

from larder.operators import sketches as S


def _check_heavy_hitters(df, got):
    n = df.count()
    exact = {r[0]: r[1] for r in df.groupBy("product_id").count().collect()}
    for pid, c in exact.items():
        if c >= 0.01 * n:
            assert pid in got
        if c < 0.009 * n:
            assert pid not in got
    for pid, est in got.items():
        assert abs(est - exact[pid]) <= 0.001 * n


def test_heavy_hitters_with_one_product_holding_a_third(spark):
    # made-up skew: product 1 on a third of rows, a long tail elsewhere
    rows = spark.range(60000).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise((F.col("id") * 7919) % 5000 + 2).cast("long").alias("product_id")
    ).repartition(9)
    got = {r.product_id: r.estimated_lines for r in S.approx_heavy_hitters(rows, "product_id", 0.01).collect()}
    _check_heavy_hitters(rows, got)
    assert 1 in got
