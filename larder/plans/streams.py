"""Streaming jobs over a folder's landing log, each run to completion.

Each job streams ``order_payloads`` with all rows pending as one backlog
(``availableNow``), waits for the stream to finish, and returns what it
published. In production the same queries run with a processing-time trigger.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from larder.plans.snapshot import DEFAULT_DATABASE
from larder.session import new_run_dir
from larder.sources import warehouse as W
from larder.streaming.aggregates import department_totals, orders_per_window, read_result, start_complete_to_folder
from larder.streaming.kpi_history import RunHistory, run_history, start_history
from larder.streaming.refresh import SnapshotRefresh, start_refresh
from larder.streaming.sources import table_stream

WINDOW_SCHEMA = (
    "window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, payload_count BIGINT, order_count BIGINT, line_count BIGINT"
)
DEPARTMENT_TOTALS_SCHEMA = (
    "department_id INT, department STRING, total_products_ordered BIGINT, reorder_count BIGINT, reorder_rate DOUBLE"
)


def refresh_order_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landing log into a fresh warehouse; rows per table after the run."""
    run_dir = new_run_dir(spark, "refresh")
    database = f"{DEFAULT_DATABASE}_{uuid.uuid4().hex[:12]}"
    refresh = SnapshotRefresh(spark, database, f"{run_dir}/warehouse", f"{run_dir}/load_log")
    query = start_refresh(table_stream(spark, folder), refresh, f"{run_dir}/checkpoint")
    query.awaitTermination()
    return W.load_audit(spark, database)


def landed_orders_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming counts of valid payloads, orders and lines per 30-minute fetch window."""
    run_dir = new_run_dir(spark, "windows")
    result = orders_per_window(table_stream(spark, folder))
    start_complete_to_folder(result, f"{run_dir}/result", f"{run_dir}/checkpoint").awaitTermination()
    return read_result(spark, f"{run_dir}/result", WINDOW_SCHEMA)


def running_department_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming running lines, reorders and rate per department over every payload."""
    run_dir = new_run_dir(spark, "department_totals")
    result = department_totals(table_stream(spark, folder))
    start_complete_to_folder(result, f"{run_dir}/result", f"{run_dir}/checkpoint").awaitTermination()
    return read_result(spark, f"{run_dir}/result", DEPARTMENT_TOTALS_SCHEMA)


def refresh_kpi_history(spark: SparkSession, folder: str) -> DataFrame:
    """Headline numbers of every half-hourly refresh over the whole landing log."""
    run_dir = new_run_dir(spark, "kpi_history")
    database = f"{DEFAULT_DATABASE}_{uuid.uuid4().hex[:12]}"
    history = RunHistory(spark, f"{run_dir}/history", database, f"{run_dir}/warehouse")
    start_history(table_stream(spark, folder), history, f"{run_dir}/checkpoint").awaitTermination()
    return run_history(spark, f"{run_dir}/history")
