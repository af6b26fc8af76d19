"""Payload texts that only look valid, and landed values that must not stop the refresh. All input is made up."""

import json
import uuid

import pytest

from larder.plans import streams
from larder.plans.snapshot import ingest_payloads
from larder.sources import payloads as P
from larder.sources import warehouse as W
from larder.streaming.refresh import SnapshotRefresh, start_refresh
from larder.streaming.sources import payload_stream
from tests.helpers import EDGE_PAYLOAD, MILK, payload_log, product

GOOD = json.dumps({"orders": [{"order_id": 1, "user_id": 1, "order_number": 1, "order_dow": 1, "order_hour_of_day": 9, "products": [product(200, *MILK, 1, 0)]}]})


@pytest.mark.parametrize(
    ("text", "status"),
    [
        (GOOD, "ok"),
        (f"\n{GOOD}\n", "ok"),
        (f"{GOOD} {GOOD}", "unparseable"),
        (f"{GOOD},{GOOD}", "unparseable"),
        (f"{GOOD} junk}}", "unparseable"),
        (f"[{GOOD}]", "unparseable"),
        (f'{GOOD}],"end":1}} junk', "unparseable"),
        (GOOD.replace('"Milk"', "7"), "unparseable"),
        (GOOD.replace('"milk"', '{"a": 1}'), "unparseable"),
        (GOOD.replace('"order_id"', '"days_since_prior_order": "NaN", "order_id"'), "unparseable"),
        (GOOD.replace('"order_id"', '"days_since_prior_order": NaN, "order_id"'), "ok"),
        (GOOD.replace('"Milk"', "null"), "missing_field"),
        ("", "unparseable"),
    ],
)
def test_status_of_payload_text(spark, text, status):
    assert [r.status for r in P.payload_validation(payload_log(spark, [text])).collect()] == [status]


def test_out_of_range_order_loads_and_later_input_follows(spark, scratch):
    landing, database = f"{scratch}/landing", f"r_{uuid.uuid4().hex[:8]}"
    refresh = SnapshotRefresh(spark, database, f"{scratch}/w")
    for text, day in ((GOOD.replace('"order_dow": 1', '"order_dow": -1'), -1), (GOOD, 1)):
        payload_log(spark, [text]).write.mode("append").parquet(landing)
        start_refresh(payload_stream(spark, landing), refresh, f"{scratch}/ck").awaitTermination()
        assert [r.order_dow for r in spark.table(W.table_name(database, "orders")).collect()] == [day]


@pytest.mark.parametrize("files", [1, 3])
def test_streams_read_a_table_of_any_number_of_files(spark, scratch, files):
    log = payload_log(spark, [EDGE_PAYLOAD, GOOD, GOOD])
    log.repartition(files).write.parquet(f"{scratch}/order_payloads.parquet")
    assert sum(r.payload_count for r in streams.landed_orders_per_window(spark, scratch).collect()) == 3
    assert {r.table_name: r.row_count for r in streams.refresh_order_snapshot(spark, scratch).collect()}["orders"] == 7


def test_repeated_ingest_of_a_run_leaves_one_copy(spark, scratch):
    log = payload_log(spark, [EDGE_PAYLOAD, "not json"])
    for _ in range(2):
        done = ingest_payloads(spark, log, f"{scratch}/lake", "one")
    assert (done["orders"].count(), done["rejected"].count()) == (5, 1)
