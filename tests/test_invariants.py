"""Laws that hold for any input, checked on generated staged rows.

Generated rows are made up for the test; they include out-of-range hours and
days, reorder flag 2, repeated lines and empty baskets.
"""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from larder.operators import dashboards as D
from larder.operators import marts as M
from larder.sources import payloads as P
from larder.schemas import PAYLOAD_LOG_SCHEMA
from tests.helpers import staged_lines, staged_orders

NAMES = ["Pear", "Milk", "Tea", None, "tea ", "Oats"]
DEPTS = [(1, "produce"), (2, "dairy"), (3, "Others"), (4, "pantry"), (5, "frozen"), (6, "bakery"), (7, "deli")]


@st.composite
def baskets(draw):
    n_orders = draw(st.integers(1, 25))
    orders, lines = [], []
    for oid in range(1, n_orders + 1):
        hour = draw(st.sampled_from([0, 5, 6, 11, 12, 13, 17, 18, 23, 24]))
        dow = draw(st.sampled_from([0, 1, 3, 6, 7]))
        size = draw(st.integers(0, 6))
        orders.append((oid, draw(st.integers(1, 6)), oid, dow, hour, None, "prior", size, "f"))
        for pos in range(1, size + 1):
            pid = draw(st.integers(1, 12))
            dept_id, dept = DEPTS[pid % len(DEPTS)]
            name = NAMES[pid % len(NAMES)]
            flag = draw(st.sampled_from([0, 1, 1, 2]))
            lines.append((oid, pid, name, pid % 4, f"aisle {pid % 4}", dept_id, dept, pos, flag, "f"))
    return orders, lines


SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _total(df, col):
    return df.agg(F.coalesce(F.sum(col), F.lit(0))).first()[0]


@SETTINGS
@given(baskets())
def test_line_and_order_totals_are_conserved(spark, data):
    order_rows, line_rows = data
    orders, lines = staged_orders(spark, order_rows), staged_lines(spark, line_rows)
    n_lines, n_orders = len(line_rows), len(order_rows)
    ds = M.department_stats(lines)
    assert _total(orders, "product_count") == n_lines
    assert _total(ds, "total_products_ordered") == n_lines
    assert _total(D.department_top_n_others(ds), "total") == n_lines
    assert _total(D.reorder_vs_new(lines), "count") == n_lines
    hourly, daily = M.hourly_distribution(orders), M.dow_distribution(orders)
    for df, col in [
        (hourly, "order_count"), (daily, "order_count"), (D.orders_by_period(hourly), "total_orders"),
        (D.weekday_vs_weekend(daily), "total_orders"), (D.basket_size_distribution(orders), "order_count"),
        (D.peak_vs_off_peak(hourly), "total_orders"),
    ]:
        assert _total(df, col) == n_orders
    rates = [r.reorder_rate for r in M.top_products(lines).collect()] + [r.reorder_rate for r in ds.collect()]
    assert all(0 <= r <= 200 for r in rates)


@SETTINGS
@given(baskets(), st.integers(1, 7))
def test_repartitioning_changes_no_result(spark, data, parts):
    order_rows, line_rows = data
    lines = staged_lines(spark, line_rows)
    shuffled = lines.repartition(parts)
    for build in (M.top_products, M.department_stats, M.aisle_stats):
        assert [tuple(r) for r in build(lines).collect()] == [tuple(r) for r in build(shuffled).collect()]
    ranked = sorted(map(tuple, M.product_ranking(lines).collect()))
    assert ranked == sorted(map(tuple, M.product_ranking(shuffled).collect()))


def _nest(orders, lines, per_batch=4):
    """Nest order and line rows back into landing-log payload rows."""
    products = lines.groupBy("order_id").agg(
        F.sort_array(F.collect_list(F.struct(
            "add_to_cart_order", "product_id", "product_name", "aisle_id", "aisle", "department_id", "department", "reordered"
        ))).alias("products")
    )
    nested = orders.join(products, "order_id", "left").select(
        ((F.col("order_id") - 1) / per_batch).cast("long").alias("batch_id"),
        F.struct(
            "order_id", "user_id", "order_number", "order_dow", "order_hour_of_day", "days_since_prior_order",
            "eval_set", "products",
        ).alias("o"),
    )
    docs = nested.groupBy("batch_id").agg(F.to_json(F.struct(F.collect_list("o").alias("orders"))).alias("payload"))
    return docs.select(
        "batch_id",
        F.lit("2026-03-06 00:00:00").cast("timestamp_ntz").alias("fetched_at"),
        F.lit("2026-03-06 00:00:20").cast("timestamp_ntz").alias("landed_at"),
        F.lit("landing/x.json").alias("source_file"),
        "payload",
    )


@SETTINGS
@given(baskets())
def test_nesting_then_flattening_returns_the_input(spark, data):
    order_rows, line_rows = data
    # payload fields are required, so the round trip uses named products only
    line_rows = [r for r in line_rows if r[2] is not None]
    orders, lines = staged_orders(spark, order_rows), staged_lines(spark, line_rows)
    counts = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    orders = orders.drop("product_count").join(counts, "order_id", "left").select(
        *[c for c in orders.columns if c != "product_count"], F.coalesce("n", F.lit(0)).alias("product_count")
    ).drop("source_file")
    log = spark.createDataFrame(_nest(orders, lines.drop("source_file")).collect(), PAYLOAD_LOG_SCHEMA)
    valid = P.valid_payloads(log)
    back_orders = sorted(tuple(r)[1:] for r in P.flatten_orders(valid).collect())
    back_lines = sorted(tuple(r)[1:] for r in P.flatten_order_products(valid).collect())
    assert back_orders == sorted(tuple(r) for r in orders.collect())
    assert back_lines == sorted(tuple(r) for r in lines.drop("source_file").collect())
