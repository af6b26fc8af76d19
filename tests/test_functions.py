"""Column expressions on made-up values."""

from pyspark.sql import functions as F

from larder.functions import (
    day_name,
    day_type,
    exact_mean_2dp,
    finite_or_null,
    loyalty_60_30,
    loyalty_60_40,
    peak_category,
    period_label,
    rate_divide_first,
    rate_multiply_first,
    reorder_label,
    reorder_tier,
)


def test_rates_divide_first_and_multiply_first_differ_at_23_of_160(spark):
    df = spark.createDataFrame([(23, 160), (1, 32), (0, 0), (2, 1)], "k long, n long")
    out = df.select(rate_divide_first("k", "n"), rate_multiply_first("k", "n")).collect()
    assert tuple(out[0]) == (14.37, 14.38)
    assert tuple(out[1]) == (3.13, 3.13)
    assert tuple(out[2]) == (None, None)
    assert tuple(out[3]) == (200.0, 200.0)


def test_exact_mean_rounds_half_up_on_integers(spark):
    df = spark.createDataFrame([(1, 8), (5, 8), (2, 3), (0, 0), (-1, 8)], "s long, n long")
    got = [r[0] for r in df.select(exact_mean_2dp("s", "n")).collect()]
    # 0.125 -> 0.13, 0.625 -> 0.63, 0.666.. -> 0.67, no rows -> null, -0.125 -> -0.12
    assert got == [0.13, 0.63, 0.67, None, -0.12]


def test_tiers_put_boundaries_in_the_lower_tier(spark):
    df = spark.createDataFrame([(r,) for r in (70.0, 60.0, 50.0, 40.0, 30.0, 70.01, 0.0)], "r double")
    got = df.select(loyalty_60_30("r"), loyalty_60_40("r"), reorder_tier("r")).collect()
    assert [tuple(x) for x in got] == [
        ("High Loyalty (>60%)", "High Loyalty", "Good"),
        ("Medium Loyalty (30-60%)", "Medium Loyalty", "Good"),
        ("Medium Loyalty (30-60%)", "Medium Loyalty", "Average"),
        ("Medium Loyalty (30-60%)", "Low Loyalty", "Average"),
        ("Low Loyalty (<30%)", "Low Loyalty", "Low"),
        ("High Loyalty (>60%)", "High Loyalty", "Excellent"),
        ("Low Loyalty (<30%)", "Low Loyalty", "Low"),
    ]


def test_hour_and_day_labels_with_out_of_range_values(spark):
    hours = spark.createDataFrame([(h,) for h in (5, 6, 11, 12, 13, 17, 18, 23, 24)], "h int")
    got = hours.select(period_label("h"), peak_category("h")).collect()
    assert [tuple(x) for x in got] == [
        ("Late Night (00-05)", "Off-Peak Hours"),
        ("Morning (06-11)", "Off-Peak Hours"),
        ("Morning (06-11)", "Peak Hours"),
        ("Afternoon (12-17)", "Off-Peak Hours"),
        ("Afternoon (12-17)", "Off-Peak Hours"),
        ("Afternoon (12-17)", "Peak Hours"),
        ("Evening (18-23)", "Off-Peak Hours"),
        ("Evening (18-23)", "Off-Peak Hours"),
        (None, "Off-Peak Hours"),
    ]
    days = spark.createDataFrame([(d,) for d in (0, 3, 6, 7)], "d int")
    assert [tuple(x) for x in days.select(day_name("d"), day_type("d")).collect()] == [
        ("Sunday", "Weekend"),
        ("Wednesday", "Weekday"),
        ("Saturday", "Weekend"),
        (None, "Weekday"),
    ]


def test_reorder_label_and_non_finite(spark):
    df = spark.createDataFrame([(1, 1.0), (0, float("nan")), (2, float("inf")), (1, float("-inf"))], "f int, d double")
    got = df.select(reorder_label("f"), finite_or_null("d")).collect()
    assert [tuple(x) for x in got] == [("Reorder", 1.0), ("New Order", None), (None, None), ("Reorder", None)]


def test_labels_stay_in_the_jvm(spark):
    df = spark.range(3).select(period_label(F.col("id")), rate_divide_first(F.col("id"), F.lit(3)))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
