"""Recommending new products, on made-up orders."""

from larder.operators.recommendations import new_products
from tests.helpers import staged_lines, staged_orders

FILE = "raw_orders/w00/orders_20260105_010006.parquet"


def _input(spark, baskets):
    """Orders from (order_id, user_id, eval_set, products); products from 100 on are in department 2."""
    orders = [(o, u, 1, 1, 8, None, kind, len(products), FILE) for o, u, kind, products in baskets]
    lines = [(o, p, "x", 1, "x", 1 + p // 100, "x", 1, 0, FILE) for o, _, _, products in baskets for p in products]
    return staged_orders(spark, orders * 2), staged_lines(spark, lines * 2)


def test_similar_customers_decide(spark):
    fruit = [(i, i, "prior", [1, 2, 3]) for i in range(10, 30)]
    dairy = [(i, i, "prior", [101, 102, 103]) for i in range(30, 52)]
    baskets = [*fruit, *dairy, (1, 1, "prior", [1]), (2, 2, "prior", [101]), (3, 1, "train", [102, 50]), (4, 4, "test", [1])]
    got = {}
    for r in sorted(new_products(*_input(spark, baskets), top=2).collect()):
        got.setdefault(r.user_id, []).append((r.rank, r.product_id))
    assert got[1] == [(1, 2), (2, 3)]
    assert got[2] == [(1, 102), (2, 103)]
    assert 4 not in got  # only an upcoming order


def test_everything_left_is_listed(spark):
    rows = new_products(*_input(spark, [(1, 1, "prior", [1, 2, 3]), (2, 2, "prior", [3, 4])])).collect()
    assert {(r.user_id, r.product_id) for r in rows} == {(1, 4), (2, 1), (2, 2)}
    assert new_products(*_input(spark, [(1, 1, "train", [1])])).count() == 0


def test_customers_are_never_broadcast(spark, capsys):
    new_products(*_input(spark, [(1, 1, "prior", [1, 2, 3]), (2, 2, "prior", [3, 4])])).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
