"""Loading a snapshot into the warehouse, and ingesting payloads into the lake.

``load_snapshot`` is the batch load: clean and type the staged rows, build the
five summary tables, and replace all seven warehouse tables. Values are
checked before the first write, so bad data fails the load without changing
any table; every overwrite is idempotent, so replaying a load repairs one that
stopped half-way. A lake without order rows leaves the previous snapshot.

``ingest_payloads`` parses landed payloads, rejects invalid ones whole (and
records why), and appends the orders and lines of the valid ones to the lake.
"""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import marts as M
from larder.operators import quality as Q
from larder.session import new_run_dir
from larder.sources import lake as L
from larder.sources import payloads as P
from larder.sources import warehouse as W
from larder.sources.history import merge_orders, order_history, payload_copies, staged_copies
from larder.sources.tables import order_payloads, staged_order_lines, staged_orders
from larder.sources.versions import list_versions, publish_version

DEFAULT_DATABASE = "orders_analytics"

_log = logging.getLogger(__name__)


def snapshot_tables(orders: DataFrame, lines: DataFrame) -> dict[str, DataFrame]:
    """The seven warehouse tables built from typed orders and lines.

    Each summary is its own pruned aggregation (three to five columns of the
    lines, one of the orders); they run concurrently with the two fact writes,
    which dominate the load's reading.
    """
    return {
        "orders": orders,
        "order_products": lines,
        "top_products": M.top_products(lines),
        "department_stats": M.department_stats(lines),
        "aisle_stats": M.aisle_stats(lines),
        "hourly_distribution": M.hourly_distribution(orders),
        "dow_distribution": M.dow_distribution(orders),
    }


def _range_check(orders: DataFrame, lines: DataFrame) -> None:
    """Fail before any write when a value does not fit its declared column; log rows read."""
    with ThreadPoolExecutor(max_workers=2) as pool:
        checks = {name: pool.submit(Q.range_check, df) for name, df in (("orders", orders), ("order_products", lines))}
        for name, check in checks.items():
            rows, bad = check.result()
            if bad:
                raise ValueError(f"{name}: values out of range per column: {bad}")
            _log.info("%s: %s rows read", name, rows)


def load_snapshot(
    spark: SparkSession,
    orders: DataFrame,
    lines: DataFrame,
    database: str = DEFAULT_DATABASE,
    location: str | None = None,
    check_ranges: bool = True,
) -> DataFrame:
    """Replace the seven warehouse tables with a snapshot of ``orders`` and ``lines``.

    With ``check_ranges``, a value out of its documented range fails the load
    before it writes anything; without, the rows must have their final types
    and are loaded as they are.
    Returns (table_name, row_count) for every table after the load.
    """
    W.warehouse_create(spark, database, location)
    if orders.isEmpty():
        return W.load_audit(spark, database)
    if check_ranges:
        _range_check(orders, lines)
        orders, lines = Q.clean_orders(orders), Q.clean_order_lines(lines)
    tables = snapshot_tables(orders, lines)
    # the seven overwrites are independent jobs; submitted together they share the executors
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        writes = [pool.submit(W.snapshot_overwrite, df, database, name) for name, df in tables.items()]
        for write in writes:
            write.result()
    return W.load_audit(spark, database)


def ingest_payloads(spark: SparkSession, log: DataFrame, lake_root: str, run_id: str | None = None) -> dict:
    """Append the orders and lines of valid payloads in ``log`` to the lake.

    Returns a dict with the run id, the appended ``orders`` and ``lines`` (read
    back from the lake) and ``rejected`` payloads (batch_id, landed_at, status,
    read back from the rejection record). The parsed payloads are persisted
    for the three writes, so the text is parsed once; a lost block is simply
    parsed again from its payload file.
    """
    run_id = run_id or uuid.uuid4().hex
    rejected_dir = f"{lake_root.rstrip('/')}/rejected/{L.RUN_COLUMN}={run_id}"
    checked = P.with_payload_status(log).drop("payload").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejected = checked.where(F.col("status") != P.OK).select("batch_id", "landed_at", "status")
        valid = checked.where(F.col("status") == P.OK)
        L.lake_append(P.flatten_orders(valid, keep_non_finite=False), P.flatten_order_products(valid), lake_root, run_id)
        rejected.write.mode("overwrite").parquet(rejected_dir)
    finally:
        checked.unpersist()
    appended_orders, appended_lines = L.lake_run(spark, lake_root, run_id)
    return {
        "run_id": run_id,
        "orders": appended_orders,
        "lines": appended_lines,
        "rejected": spark.read.schema("batch_id BIGINT, landed_at TIMESTAMP_NTZ, status STRING").parquet(rejected_dir),
    }


# -- jobs over a folder of tables ------------------------------------------------


def load_order_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Load the staged lake of ``folder`` into a fresh warehouse; rows per table."""
    run_dir = new_run_dir(spark, "warehouse")
    database = f"{DEFAULT_DATABASE}_{uuid.uuid4().hex[:12]}"
    return load_snapshot(
        spark, staged_orders(spark, folder), staged_order_lines(spark, folder), database, run_dir
    )


def ingest_order_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every landed payload of ``folder`` into a fresh lake; the order rows appended."""
    lake_root = new_run_dir(spark, "lake")
    result = ingest_payloads(spark, order_payloads(spark, folder), lake_root)
    return result["orders"].select(
        "batch_id",
        "order_id",
        "user_id",
        "order_number",
        "order_dow",
        "order_hour_of_day",
        "days_since_prior_order",
        "eval_set",
        "product_count",
    )


def merge_order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the staged lake and then the landed payloads into a fresh order history; one current row per order."""
    root = new_run_dir(spark, "history")
    merge_orders(spark, staged_copies(staged_orders(spark, folder), staged_order_lines(spark, folder)), root)
    merge_orders(spark, payload_copies(order_payloads(spark, folder)), root)
    return order_history(spark, root)


def publish_warehouse_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the staged lake and then the landed payloads as two versions of a fresh warehouse; what each version holds."""
    root = new_run_dir(spark, "versions")
    orders, lines = staged_orders(spark, folder), staged_order_lines(spark, folder)
    _range_check(orders, lines)
    publish_version(spark, snapshot_tables(Q.clean_orders(orders), Q.clean_order_lines(lines)), root)
    landed = ingest_payloads(spark, order_payloads(spark, folder), f"{root}/lake")
    publish_version(spark, snapshot_tables(landed["orders"], landed["lines"]), root)
    return list_versions(spark, root)
