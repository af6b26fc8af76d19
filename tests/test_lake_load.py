"""Loading the warehouse from the lake, on made-up payloads."""

import pytest

from larder.plans import lake_load
from larder.sources import warehouse as W
from tests.helpers import EDGE_PAYLOAD, PEAR, payload_log, staged_lines, staged_orders


def test_backlog_and_new_rows_load_once(spark, scratch, monkeypatch):
    lake, database = f"{scratch}/lake", "lake_load_test"
    file = "raw_orders/w00/orders_20260105_010006.parquet"
    lake_load.import_backlog(staged_orders(spark, [(50, 7, 1, 1, 8, None, None, 1, file)]), staged_lines(spark, [(50, 100, *PEAR, 1, 1, file)]), lake)
    log = payload_log(spark, [EDGE_PAYLOAD, EDGE_PAYLOAD, "{"])

    def fail(*_):
        raise OSError("made-up failure before the last table")

    with monkeypatch.context() as broken:
        write = W.snapshot_overwrite
        broken.setattr(W, "snapshot_overwrite", lambda df, db, name: fail() if name == "dow_distribution" else write(df, db, name))
        with pytest.raises(OSError, match="made-up"):
            lake_load.ingest_and_load(spark, log, lake, database, f"{scratch}/warehouse")
    assert lake_load.pending_rows(spark, lake)[0].count() == 11  # nothing is retired

    loaded = lake_load.load_pending(spark, lake, database, f"{scratch}/warehouse")
    assert sorted((r.order_rows, r.line_rows) for r in loaded.collect()) == [(1, 1), (10, 12)]
    before = sorted(map(tuple, W.load_audit(spark, database).collect()))
    assert ("orders", 11) in before and ("order_products", 13) in before
    report = lake_load.ingest_and_load(spark, log.limit(0), lake, database, f"{scratch}/warehouse").first()
    assert tuple(report)[1:] == (0, 0, 0, 0, 0, 0)
    assert sorted(map(tuple, W.load_audit(spark, database).collect())) == before
    more = lake_load.ingest_and_load(spark, log, lake, database, f"{scratch}/warehouse").first()
    assert tuple(more)[1:] == (3, 1, 10, 12, 10, 12)
    assert ("orders", 10) in [tuple(r) for r in W.load_audit(spark, database).collect()]


def test_rows_of_a_run_are_not_brought_together(spark, scratch, capsys):
    file = "raw_orders/w00/orders_20260105_010006.parquet"
    lake_load.import_backlog(staged_orders(spark, [(50, 7, 1, 1, 8, None, None, 1, file)]), staged_lines(spark, [(50, 100, *PEAR, 1, 1, file)]), f"{scratch}/lake")
    for rows in lake_load.pending_rows(spark, f"{scratch}/lake"):
        rows.explain()
        assert "hashpartitioning(ingest_run" not in capsys.readouterr().out
        assert rows.count() == 1
