"""Typing and audits of staged rows; every row here is made up for the test."""

import pytest

from larder.operators import quality as Q
from tests.helpers import staged_lines, staged_orders


def test_clean_orders_types_and_fails_out_of_range(spark):
    ok = staged_orders(spark, [
        (1, 2, 3, 0, 24, float("nan"), None, 0, "f1"),
        (2, 2, 4, 7, 5, float("-inf"), "prior", 3, "f1"),
    ])
    got = [tuple(r) for r in Q.clean_orders(ok).collect()]
    assert got == [(1, 2, 3, 0, 24, None, "unknown", 0), (2, 2, 4, 7, 5, None, "prior", 3)]
    bad = staged_orders(spark, [(1, 2, 3, 256, 1, 1.0, "prior", 0, "f1")])
    with pytest.raises(Exception):
        Q.clean_orders(bad).collect()


def test_duplicates_across_and_within_files(spark):
    o = staged_orders(spark, [
        (1, 1, 1, 0, 1, None, "prior", 1, "a"), (1, 1, 1, 0, 1, None, "prior", 1, "b"),
        (2, 1, 1, 0, 1, None, "prior", 1, "a"), (2, 1, 1, 0, 1, None, "prior", 1, "a"),
        (3, 1, 1, 0, 1, None, "prior", 1, "a"),
    ])
    got = sorted(tuple(r) for r in Q.duplicate_orders(o).collect())
    assert got == [(1, 2, 2, False), (2, 2, 1, True)]


def test_name_conflicts_and_catalog_mismatches(spark):
    lines = staged_lines(spark, [
        (1, 10, "Tea", 3, "tea", 7, "bev", 1, 1, "f"),
        (1, 10, "tea ", 3, "tea", 7, "bev", 2, 0, "f"),
        (2, 10, None, 3, "tea", 7, "bev", 1, 0, "f"),
        (2, 11, "Jam", 4, "spreads", 8, "pantry", 2, 0, "f"),
        (3, 12, "Oat", 5, "cereal", 9, "breakfast", 1, 1, "f"),
    ])
    assert [tuple(r) for r in Q.product_name_conflicts(lines).collect()] == [(10, 2, 3, 1)]
    catalog = spark.createDataFrame(
        [(10, "Tea", 3, "tea", 7, "bev"), (11, "Jam", 2, "spreads", 8, "pantry")],
        "product_id long, product_name string, aisle_id long, aisle string, department_id long, department string",
    )
    got = sorted((tuple(r) for r in Q.catalog_mismatches(lines, catalog).collect()), key=repr)
    assert got == sorted([
        (10, "tea ", 3, 7, "Tea", 3, 7, 1),
        (10, None, 3, 7, "Tea", 3, 7, 1),
        (11, "Jam", 4, 8, "Jam", 2, 8, 1),
        (12, "Oat", 5, 9, None, None, None, 1),
    ], key=repr)


def test_out_of_range_values_group_nan_together(spark):
    o = staged_orders(spark, [
        (1, 1, 1, 7, 24, float("nan"), "prior", 1, "f"),
        (2, 1, 1, 7, 3, float("nan"), "prior", -1, "f"),
        (3, 1, 1, 2, 3, 31.0, "prior", 1, "f"),
        (4, 1, 1, 2, 3, None, "prior", 1, "f"),
    ])
    ln = staged_lines(spark, [(1, 1, "a", 1, "a", 1, "d", 0, 2, "f"), (1, 2, "b", 1, "a", 1, "d", 1, 1, "f")])
    got = {(r.table_name, r.column_name, "nan" if r.bad_value != r.bad_value else r.bad_value): r.row_count
           for r in Q.out_of_range_values(o, ln).collect()}
    assert got == {
        ("staged_orders", "order_dow", 7.0): 2,
        ("staged_orders", "order_hour_of_day", 24.0): 1,
        ("staged_orders", "days_since_prior_order", "nan"): 2,
        ("staged_orders", "days_since_prior_order", 31.0): 1,
        ("staged_orders", "product_count", -1.0): 1,
        ("staged_order_lines", "reordered", 2.0): 1,
        ("staged_order_lines", "add_to_cart_order", 0.0): 1,
    }


def test_late_and_redelivered_payloads(spark):
    import datetime as dt

    from larder.schemas import PAYLOAD_LOG_SCHEMA

    t0 = dt.datetime(2026, 3, 6, 10, 0, 0)
    log = spark.createDataFrame([
        (1, t0, t0 + dt.timedelta(minutes=30), "a", "{}"),
        (2, t0, t0 + dt.timedelta(minutes=30, microseconds=1), "b", "{}"),
        (3, t0, t0 + dt.timedelta(days=2, seconds=5, microseconds=999999), "c", "{}"),
        (3, t0, t0 + dt.timedelta(days=2, seconds=5, microseconds=999999), "c", "{}"),
        (4, t0, t0 + dt.timedelta(seconds=1), "d", "{}"),
        (4, t0, t0 + dt.timedelta(hours=1), "d", '{"x": 1}'),
    ], PAYLOAD_LOG_SCHEMA)
    late = sorted((r.batch_id, r.delay_seconds) for r in Q.late_payloads(log).collect())
    assert late == [(2, 1800), (3, 172805), (4, 3600)]
    again = sorted((r.batch_id, r.row_count, r.landing_count, r.same_payload) for r in Q.redelivered_payloads(log).collect())
    assert again == [(3, 2, 1, True), (4, 2, 2, False)]
