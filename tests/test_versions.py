"""Publishing complete warehouse versions, on made-up orders."""

import pytest

from larder.operators import quality as Q
from larder.plans.snapshot import snapshot_tables
from larder.schemas import WAREHOUSE_TABLES
from larder.sources import versions as V
from tests.helpers import MILK, PEAR, staged_lines, staged_orders

FILE = "raw_orders/w00/orders_20260105_010006.parquet"


def _tables(spark, order_ids):
    orders = staged_orders(spark, [(i, 7, 1, 1, 8, None, None, 2, FILE) for i in order_ids])
    lines = staged_lines(spark, [(i, n, *product, n, 0, FILE) for i in order_ids for n, product in ((1, PEAR), (2, MILK))])
    return snapshot_tables(Q.clean_orders(orders), Q.clean_order_lines(lines))


def _ids(tables):
    assert sorted(tables) == sorted(WAREHOUSE_TABLES)
    return sorted(r.order_id for r in tables["orders"].collect()), tables["order_products"].count()


def test_readers_see_whole_versions(spark, scratch):
    with pytest.raises(LookupError):
        V.read_version(spark, scratch)
    assert V.list_versions(spark, scratch).count() == 0
    assert V.publish_version(spark, _tables(spark, [1, 2]), scratch) == 1
    early = V.read_version(spark, scratch)
    assert V.publish_version(spark, _tables(spark, [3]), scratch) == 2
    assert _ids(early) == ([1, 2], 4)  # a reader that began before keeps its version
    assert _ids(V.read_version(spark, scratch)) == ([3], 2)
    assert V.publish_version(spark, _tables(spark, []), scratch) is None

    V.restore_version(spark, scratch, 1)
    assert _ids(V.read_version(spark, scratch)) == ([1, 2], 4)
    assert V.publish_version(spark, _tables(spark, [4, 5, 6]), scratch) == 3
    assert _ids(V.read_version(spark, scratch, 2)) == ([3], 2)
    listed = {(r.version, r.table_name): (r.row_count, r.is_current) for r in V.list_versions(spark, scratch).collect()}
    assert len(listed) == 21
    assert [listed[v, "orders"] for v in (1, 2, 3)] == [(2, False), (1, False), (3, True)]
    with pytest.raises(LookupError):
        V.restore_version(spark, scratch, 9)


def test_failed_load_publishes_nothing(spark, scratch, monkeypatch):
    V.publish_version(spark, _tables(spark, [1]), scratch)
    conform = V.conform

    def fail(rows, name):
        if name == "dow_distribution":
            raise OSError("made-up failure at the last table")
        return conform(rows, name)

    with monkeypatch.context() as broken:
        broken.setattr(V, "conform", fail)
        with pytest.raises(OSError, match="made-up"):
            V.publish_version(spark, _tables(spark, [2, 3]), scratch)
    assert _ids(V.read_version(spark, scratch)) == ([1], 2)
    assert V.publish_version(spark, _tables(spark, [2, 3]), scratch) == 2
