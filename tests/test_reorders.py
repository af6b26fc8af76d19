"""Next-basket predictions on made-up customers."""

from larder.operators import reorders
from larder.operators.reorders import next_basket_reorders
from tests.helpers import PEAR, staged_lines, staged_orders

FILE = "raw_orders/w00/orders_20260105_010006.parquet"


def _tables(spark, customers=40):
    """Customers who buy product 1 always and one of the products 2 to 9 once each; their last order is upcoming."""
    orders, lines = [], []
    for user in range(customers):
        for number in range(1, 7):
            order = user * 10 + number
            kind = "prior" if number < 6 else ("train", "test")[user % 2]
            orders.append((order, user, number, 1, 8, None, kind, 2, FILE))
            lines += [(order, product, *PEAR, 1, 0, FILE) for product in (1, 2 + (user + number) % 8)]
    return staged_orders(spark, orders), staged_lines(spark, lines)


def test_habits_rank_above_single_purchases(spark):
    orders, lines = _tables(spark)
    got = {(r.order_id, r.product_id): r.probability for r in next_basket_reorders(orders, lines).collect()}
    assert {order for order, _ in got} == {user * 10 + 6 for user in range(40)}
    assert all(0 <= p <= 1 for p in got.values())
    for order in {order for order, _ in got}:
        own = {product: p for (o, product), p in got.items() if o == order}
        assert len(own) == 6 and max(own, key=own.get) == 1


def test_repeats_and_upcoming_lines_change_nothing(spark):
    orders, lines = _tables(spark)
    want = sorted(map(tuple, next_basket_reorders(orders, lines).collect()))
    more = lines.unionByName(lines).where("order_id % 10 <> 6")
    assert sorted(map(tuple, next_basket_reorders(orders.unionByName(orders), more).collect())) == want


def test_no_past_orders(spark):
    orders, lines = _tables(spark, 4)
    assert next_basket_reorders(orders.where("eval_set <> 'prior'"), lines).isEmpty()
    assert next_basket_reorders(orders.limit(0), lines.limit(0)).isEmpty()


def test_many_upcoming_orders_of_a_customer_are_judged_once(spark, monkeypatch):
    orders, lines = _tables(spark)
    one = {r.product_id: r.probability for r in next_basket_reorders(orders, lines).where("order_id = 76").collect()}
    more = staged_orders(spark, [(1000 + i, 7, 7 + i, 1, 8, None, "test", 0, FILE) for i in range(70)])
    signs, judged = reorders._signs, []

    def count(bought, targets, *rest):
        judged.append(targets.groupBy("user_id").count().where("count > 1").count())
        return signs(bought, targets, *rest)

    monkeypatch.setattr(reorders, "_signs", count)
    got = {}
    for r in next_basket_reorders(orders.unionByName(more), lines).where("order_id = 76 or order_id >= 1000").collect():
        got.setdefault(r.order_id, {})[r.product_id] = r.probability
    assert judged == [0, 0]
    assert len(got) == 71 and all(own == one for own in got.values())
