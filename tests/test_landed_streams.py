"""Staging landed files and recording runs across stops, on made-up payloads."""

import datetime as dt
import json
import os

from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from larder.sources import warehouse as W
from larder.streaming.kpi_history import RunHistory, run_history, start_history
from larder.streaming.sources import payload_stream
from tests.helpers import EDGE_PAYLOAD, payload_log


def _land(folder, files):
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "w") as out:
            out.write(text)


def _run_failing_once(start, work):
    """Start a stream whose work is done but not committed, and start it again."""

    def fail(batch, epoch):
        work(batch, epoch)
        raise RuntimeError("made-up failure after the writes")

    try:
        start(fail).awaitTermination()
    except StreamingQueryException:
        pass
    start(work).awaitTermination()


def test_run_history_survives_stops_and_split_runs(spark, scratch):
    landing = f"{scratch}/landing"
    one = {"orders": EDGE_PAYLOAD["orders"][:1]}
    log = payload_log(spark, [EDGE_PAYLOAD, one, "{", one]).withColumn("landed_at", F.element_at(F.array(*(F.lit(dt.datetime(2026, 3, 6, h, m)) for h, m in ((0, 0), (0, 29), (0, 30), (2, 0)))), F.col("batch_id").cast("int")).cast("timestamp_ntz"))
    history = RunHistory(spark, f"{scratch}/history", "run_history_test", f"{scratch}/warehouse")

    def start(work):
        return start_history(payload_stream(spark, landing), work, f"{scratch}/checkpoint")

    log.where("batch_id in (1, 3)").write.parquet(landing)
    _run_failing_once(start, history)
    log.where("batch_id in (2, 4)").write.mode("append").parquet(landing)  # the first run's other half comes late
    start(history).awaitTermination()
    start(history).awaitTermination()
    rows = sorted(map(tuple, run_history(spark, f"{scratch}/history").collect()))
    assert rows == [(dt.datetime(2026, 3, 6, 0, 30), 6, 8, 4, 2, 1.33, 37.5), (dt.datetime(2026, 3, 6, 2, 30), 1, 2, 1, 2, 2.0, 0.0)]
    assert ("orders", 1) in [tuple(r) for r in W.load_audit(spark, "run_history_test").collect()]
