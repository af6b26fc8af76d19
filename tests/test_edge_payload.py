"""The hand-written edge payload, flattened and summarised end to end."""

import pytest

from larder.operators import dashboards as D
from larder.operators import marts as M
from larder.sources import payloads as P
from tests.helpers import EDGE_PAYLOAD, payload_log, rows


@pytest.fixture(scope="module")
def flat(spark):
    valid = P.valid_payloads(payload_log(spark, [EDGE_PAYLOAD]))
    orders = P.flatten_orders(valid).drop("batch_id")
    lines = P.flatten_order_products(valid).drop("batch_id")
    return orders.cache(), lines.cache()


def test_flatten_orders_defaults_and_counts(flat):
    orders, _ = flat
    got = {r.order_id: r for r in orders.collect()}
    assert [got[i].product_count for i in range(1, 6)] == [2, 3, 0, 0, 1]
    assert got[2].eval_set == "unknown"
    assert got[1].days_since_prior_order is None and got[3].days_since_prior_order is None


def test_flatten_lines_skip_empty_baskets(flat):
    _, lines = flat
    assert lines.count() == 6
    assert {r.order_id for r in lines.collect()} == {1, 2, 5}


def test_summary_tables(flat):
    orders, lines = flat
    assert rows(M.top_products(lines)) == [(100, "Pear", 3, 2, 66.67), (200, "Milk", 2, 1, 50.0), (101, "Pear", 1, 0, 0.0)]
    assert rows(M.department_stats(lines)) == [(1, "produce", 4, 2, 2, 3, 50.0), (2, "dairy", 2, 1, 1, 2, 50.0)]
    assert rows(M.aisle_stats(lines)) == [(1, "fruit", "produce", 4, 2), (2, "milk", "dairy", 2, 1)]
    assert rows(M.dow_distribution(orders)) == [(0, 1), (1, 2), (3, 1), (6, 1)]


def test_headline_numbers(flat):
    orders, lines = flat
    summary = rows(D.executive_summary(orders, lines))
    assert summary == [(5, 6, 4, 1.2, 50.0, 2, 2, 2)]
    assert rows(D.department_top_n_others(M.department_stats(lines))) == [("produce", 4), ("dairy", 2)]


def test_when_and_where(flat):
    orders, _ = flat
    hourly = M.hourly_distribution(orders)
    assert dict(rows(D.orders_by_period(hourly))) == {
        "Late Night (00-05)": 1, "Morning (06-11)": 1, "Afternoon (12-17)": 2, "Evening (18-23)": 1,
    }
    assert rows(D.weekday_vs_weekend(M.dow_distribution(orders))) == [("Weekday", 3), ("Weekend", 2)]
    assert rows(D.peak_vs_off_peak(hourly)) == [("Off-Peak Hours", 3), ("Peak Hours", 2)]


def test_unweighted_mean_of_top_rates(flat):
    _, lines = flat
    assert rows(D.avg_top_product_reorder_rate(M.top_products(lines))) == [(38.89,)]
