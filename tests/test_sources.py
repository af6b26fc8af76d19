"""Reading landed payload files and listing the warehouse (payload files are made up for the test)."""

import json
import os
import uuid

from larder.plans.snapshot import load_snapshot
from larder.sources import payloads as P
from larder.sources import warehouse as W
from larder.sources.tables import staged_order_lines, staged_orders
from tests.helpers import EDGE_PAYLOAD


def test_landed_json_files_read_as_landing_log(spark, scratch):
    folder = os.path.join(scratch, "landing", "w00")
    os.makedirs(folder)
    with open(os.path.join(folder, "orders_20260306_035026.json"), "w") as f:
        json.dump(EDGE_PAYLOAD, f, indent=2)
    with open(os.path.join(folder, "orders_20260306_040011.json"), "w") as f:
        f.write('{"total_orders": 1, "orders": [')
    log = P.read_landed_files(spark, os.path.join(scratch, "landing"))
    rows = {r.batch_id: r for r in log.collect()}
    assert set(rows) == {20260306035026, 20260306040011}
    assert str(rows[20260306035026].fetched_at) == "2026-03-06 03:50:26"
    status = {r.batch_id: r.status for r in P.payload_validation(log).collect()}
    assert status == {20260306035026: "ok", 20260306040011: "unparseable"}
    assert P.flatten_orders(P.valid_payloads(log)).count() == 5


def test_warehouse_listing_names_every_column(spark, odd, scratch):
    db = f"wh_{uuid.uuid4().hex[:8]}"
    load_snapshot(spark, staged_orders(spark, odd), staged_order_lines(spark, odd), db, f"{scratch}/wh")
    listing = W.warehouse_listing(spark, db).collect()
    tables = {r.table_name for r in listing}
    assert tables == set(W.WAREHOUSE_TABLES)
    orders = [(r.column_name, r.data_type) for r in listing if r.table_name == "orders"]
    assert orders[0] == ("order_id", "bigint") and ("product_count", "int") in orders


def test_command_line_lists_jobs(capsys):
    from larder.__main__ import main

    main(["list"])
    out = capsys.readouterr().out
    assert "top_products:" in out and "dashboard_refresh:" in out


def test_attach_registers_a_stored_warehouse(spark, odd, scratch):
    first, second = f"wh_{uuid.uuid4().hex[:8]}", f"wh_{uuid.uuid4().hex[:8]}"
    location = f"{scratch}/wh"
    load_snapshot(spark, staged_orders(spark, odd), staged_order_lines(spark, odd), first, location)
    W.warehouse_attach(spark, second, location)
    for name in W.WAREHOUSE_TABLES:
        a = sorted(map(tuple, spark.table(W.table_name(first, name)).collect()), key=repr)
        b = sorted(map(tuple, spark.table(W.table_name(second, name)).collect()), key=repr)
        assert a == b, name


def test_command_line_runs_a_job_to_parquet(spark, data_root, scratch):
    from larder.__main__ import main

    out = f"{scratch}/top"
    main(["run", "top_products", "--data", f"{data_root}/sf0.01", "--out", out])
    written = spark.read.parquet(out)
    assert written.count() == 30
    assert written.columns == ["product_id", "product_name", "order_count", "reorder_count", "reorder_rate"]
