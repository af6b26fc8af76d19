import uuid

from pyspark.sql import functions as F

from larder.plans.snapshot import load_snapshot
from larder.sources import payloads as P
from larder.sources import warehouse as W
from larder.sources.tables import order_payloads
from larder.streaming.aggregates import department_totals, orders_per_window, read_result, start_complete_to_folder
from larder.streaming.refresh import SnapshotRefresh, load_counts, start_refresh
from larder.streaming.sources import payload_stream


def _tables(spark, db):
    return {name: sorted(map(tuple, spark.table(W.table_name(db, name)).collect()), key=repr) for name in W.WAREHOUSE_TABLES}


def test_streamed_snapshot_equals_batch_and_restart_reloads_nothing(spark, odd, scratch):
    log = order_payloads(spark, odd)
    landing = f"{scratch}/landing"
    log.write.parquet(landing)
    streamed_db, batch_db = f"s_{uuid.uuid4().hex[:8]}", f"b_{uuid.uuid4().hex[:8]}"
    refresh = SnapshotRefresh(spark, streamed_db, f"{scratch}/s", f"{scratch}/log")
    start_refresh(payload_stream(spark, landing), refresh, f"{scratch}/ck").awaitTermination()
    valid = P.valid_payloads(log)
    load_snapshot(spark, P.flatten_orders(valid, keep_non_finite=False), P.flatten_order_products(valid), batch_db, f"{scratch}/b")
    streamed = _tables(spark, streamed_db)
    assert streamed == _tables(spark, batch_db)
    # a trigger with no new input changes nothing
    start_refresh(payload_stream(spark, landing), refresh, f"{scratch}/ck").awaitTermination()
    assert _tables(spark, streamed_db) == streamed
    counts = {(r.batch_id, r.landed_at): r.load_count for r in load_counts(spark, f"{scratch}/log").collect()}
    want = valid.groupBy("batch_id", "landed_at").count().collect()
    assert counts == {(r.batch_id, r.landed_at): r["count"] for r in want}
    # a new file replaces the snapshot with only the new input
    with_orders = P.flatten_orders(valid).agg(F.max("batch_id")).first()[0]
    log.where(F.col("batch_id") == F.lit(with_orders)).write.mode("append").parquet(landing)
    start_refresh(payload_stream(spark, landing), refresh, f"{scratch}/ck").awaitTermination()
    replaced = spark.table(W.table_name(streamed_db, "orders"))
    assert replaced.count() == P.flatten_orders(valid).where(F.col("batch_id") == with_orders).count()


def test_window_counts_and_running_totals_equal_batch(spark, odd, scratch):
    log = order_payloads(spark, odd)
    landing = f"{scratch}/landing"
    log.write.parquet(landing)
    start_complete_to_folder(orders_per_window(payload_stream(spark, landing)), f"{scratch}/w", f"{scratch}/wck").awaitTermination()
    got = sorted(map(tuple, spark.read.parquet(f"{scratch}/w").collect()))
    assert got == sorted(map(tuple, orders_per_window(log).collect()))
    start_complete_to_folder(department_totals(payload_stream(spark, landing)), f"{scratch}/d", f"{scratch}/dck").awaitTermination()
    got = sorted(map(tuple, read_result(spark, f"{scratch}/d", "department_id INT, department STRING, total_products_ordered BIGINT, reorder_count BIGINT, reorder_rate DOUBLE").collect()))
    assert got == sorted(map(tuple, department_totals(log).collect()))


def _brute_force(spark, folder):
    """Window and department figures from the payload text with Python's json module."""
    import datetime as dt
    import json

    required_orders = ["order_id", "user_id", "order_number", "order_dow", "order_hour_of_day"]
    required_products = ["product_id", "product_name", "aisle_id", "aisle", "department_id", "department",
                         "add_to_cart_order", "reordered"]
    windows, departments = {}, {}
    for row in order_payloads(spark, folder).collect():
        try:
            doc = json.loads(row.payload)
        except ValueError:
            continue
        orders = doc.get("orders") or []
        if any(o.get(f) is None for o in orders for f in required_orders):
            continue
        if any(p.get(f) is None for o in orders for p in (o.get("products") or []) for f in required_products):
            continue
        start = row.fetched_at.replace(minute=30 if row.fetched_at.minute >= 30 else 0, second=0, microsecond=0)
        w = windows.setdefault(start, [0, 0, 0])
        w[0] += 1
        w[1] += len(orders)
        w[2] += sum(len(o.get("products") or []) for o in orders)
        for o in orders:
            for p in o.get("products") or []:
                d = departments.setdefault((p["department_id"], p["department"]), [0, 0])
                d[0] += 1
                d[1] += p["reordered"]
    windows = {(k, k + dt.timedelta(minutes=30), *v) for k, v in windows.items()}
    return windows, departments


def test_streaming_aggregates_equal_a_plain_json_count(spark, odd):
    from larder.plans import streams

    windows, departments = _brute_force(spark, odd)
    assert set(map(tuple, streams.landed_orders_per_window(spark, odd).collect())) == windows
    got = {(r.department_id, r.department): [r.total_products_ordered, r.reorder_count]
           for r in streams.running_department_totals(spark, odd).collect()}
    assert got == departments


def test_failed_run_is_replayed_once_and_committed_input_never_reloads(spark, odd, scratch):
    log = order_payloads(spark, odd)
    valid = P.valid_payloads(log)
    ok_batches = sorted(r.batch_id for r in valid.select("batch_id").distinct().collect())
    first, second = ok_batches[: len(ok_batches) // 2], ok_batches[len(ok_batches) // 2:]
    landing, ck, load_log = f"{scratch}/landing", f"{scratch}/ck", f"{scratch}/log"
    refresh = SnapshotRefresh(spark, f"r_{uuid.uuid4().hex[:8]}", f"{scratch}/wh", load_log)

    def failing(batch, epoch_id):
        refresh(batch, epoch_id)
        raise RuntimeError("made-up failure after the run's writes")

    log.where(F.col("batch_id").isin(first)).write.mode("append").parquet(landing)
    start_refresh(payload_stream(spark, landing), refresh, ck).awaitTermination()
    log.where(F.col("batch_id").isin(second)).write.mode("append").parquet(landing)
    try:
        start_refresh(payload_stream(spark, landing), failing, ck).awaitTermination()
    except Exception:
        pass
    start_refresh(payload_stream(spark, landing), refresh, ck).awaitTermination()
    start_refresh(payload_stream(spark, landing), refresh, ck).awaitTermination()
    counts = {(r.batch_id, r.landed_at): r.load_count for r in load_counts(spark, load_log).collect()}
    want = {(r.batch_id, r.landed_at): r["count"] for r in valid.groupBy("batch_id", "landed_at").count().collect()}
    assert counts == want
