"""The order history on made-up copies of orders."""

import datetime as dt
import json

from larder.sources import history
from larder.sources.history import merge_orders, order_history, order_history_lines, payload_copies, staged_copies
from tests.helpers import MILK, PEAR, payload_log, product, staged_lines, staged_orders


def _order(order_id, hour, products, **more):
    return {"order_id": order_id, "user_id": 7, "order_number": 1, "order_dow": 1, "order_hour_of_day": hour, "products": products, **more}


def _state(spark, root):
    orders = sorted(map(repr, map(tuple, order_history(spark, root).collect())))
    return orders, sorted(map(tuple, order_history_lines(spark, root).collect()))


def test_last_fetched_copy_stays_in_any_order_of_merges(spark, scratch):
    early, late = "raw_orders/w00/orders_20260105_010006.parquet", "raw_orders/w01/orders_20260406_000000.parquet"
    orders = staged_orders(spark, [(1, 7, 1, 1, 8, float("inf"), None, 1, early), (1, 7, 1, 1, 8, float("inf"), None, 1, early), (2, 7, 2, 1, 9, 3.0, "prior", 1, late), (3, 8, 1, 24, 7, None, "test", 0, early)])
    line = (*PEAR[:3], *PEAR[3:], 1, 0)
    lines = staged_lines(spark, [(1, 100, *line, early.replace("orders", "products")), (1, 100, *line, early.replace("orders", "products")), (2, 100, *line, late.replace("orders", "products"))])
    texts = [{"orders": [_order(1, 10, [product(200, *MILK, 1, 1)]), _order(1, 11, [])]}, {"orders": [_order(2, 12, [product(200, *MILK, 1, 1)], eval_set="train")]}, "{", {"orders": [_order(9, None, [])]}]
    log = payload_log(spark, [t if isinstance(t, str) else json.dumps(t) for t in texts])
    staged, landed = staged_copies(orders, lines), payload_copies(log)
    states = []
    for name, merges in (("a", [staged, landed]), ("b", [landed, staged]), ("c", [staged, landed, landed, staged]), ("d", [staged.unionByName(landed)])):
        for copies in merges:
            merge_orders(spark, copies, f"{scratch}/{name}", parts=4)
        states.append(_state(spark, f"{scratch}/{name}"))
    assert states[0] == states[1] == states[2] == states[3]
    rows = {r.order_id: r for r in order_history(spark, f"{scratch}/a").collect()}
    assert sorted(rows) == [1, 2, 3]
    # the later place in the same payload wins; the late staged file wins over the payload
    assert (rows[1].order_hour_of_day, rows[1].product_count, rows[1].eval_set) == (11, 0, "unknown")
    assert (rows[1].first_fetched_at, rows[1].last_fetched_at) == (dt.datetime(2026, 1, 5, 1, 0, 6), dt.datetime(2026, 3, 6))
    assert (rows[2].order_hour_of_day, rows[2].days_since_prior_order) == (9, 3.0)
    assert [(r[0], r[1]) for r in states[0][1]] == [(2, 100)]


def test_copies_are_shuffled_once_as_they_are_written(spark, scratch, monkeypatch, capsys):
    write, plans = history.materialize, []

    def keep(df, name):
        df.explain()
        plans.append((name, capsys.readouterr().out))
        return write(df, name)

    monkeypatch.setattr(history, "materialize", keep)
    for _ in range(2):
        merge_orders(spark, payload_copies(payload_log(spark, [{"orders": [_order(1, 10, [product(200, *MILK, 1, 1)])]}])), scratch, parts=4)
    merged = [plan for name, plan in plans if name == "merged_orders"]
    assert len(merged) == 2 and all("REPARTITION_BY_COL" in plan and "hashpartitioning(order_id" not in plan for plan in merged)
