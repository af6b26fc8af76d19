import uuid

from larder.plans.snapshot import load_snapshot
from larder.sources import warehouse as W
from larder.sources.tables import staged_order_lines, staged_orders
from tests.helpers import staged_lines
from tests.helpers import staged_orders as orders_rows


def _counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_load_is_idempotent_and_empty_lake_keeps_snapshot(spark, odd, scratch):
    db = f"wh_{uuid.uuid4().hex[:8]}"
    orders, lines = staged_orders(spark, odd), staged_order_lines(spark, odd)
    first = _counts(load_snapshot(spark, orders, lines, db, f"{scratch}/wh"))
    assert first["orders"] == orders.count() and first["order_products"] == lines.count()
    assert first["top_products"] == 30 and first["aisle_stats"] == 30
    before = sorted(tuple(r) for r in spark.table(W.table_name(db, "department_stats")).collect())
    again = _counts(load_snapshot(spark, orders, lines, db, f"{scratch}/wh"))
    assert again == first
    assert sorted(tuple(r) for r in spark.table(W.table_name(db, "department_stats")).collect()) == before
    empty = _counts(load_snapshot(spark, orders.limit(0), lines.limit(0), db, f"{scratch}/wh"))
    assert empty == first


def test_load_replaces_and_bad_values_change_nothing(spark, scratch):
    db = f"wh_{uuid.uuid4().hex[:8]}"
    o1 = orders_rows(spark, [(1, 1, 1, 0, 5, None, "prior", 1, "f")])
    l1 = staged_lines(spark, [(1, 9, "Tea", 1, "a", 1, "d", 1, 0, "f")])
    load_snapshot(spark, o1, l1, db, f"{scratch}/wh")
    o2 = orders_rows(spark, [(2, 1, 2, 1, 6, 3.0, None, 0, "f"), (3, 1, 3, 1, 6, 3.0, None, 0, "f")])
    counts = _counts(load_snapshot(spark, o2, l1.limit(0), db, f"{scratch}/wh"))
    assert counts["orders"] == 2 and counts["order_products"] == 0 and counts["top_products"] == 0
    bad = orders_rows(spark, [(4, 1, 70000, 1, 6, 3.0, None, 0, "f")])
    try:
        load_snapshot(spark, bad, l1, db, f"{scratch}/wh")
        raised = False
    except Exception:
        raised = True
    assert raised
    assert _counts(W.load_audit(spark, db))["orders"] == 2
    assert spark.table(W.table_name(db, "orders")).schema.simpleString().startswith("struct<order_id:bigint,user_id:bigint,order_number:int")
