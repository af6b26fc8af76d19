"""Loading the warehouse from the lake that ingests fill.

Ingests and imported backlogs are runs of the lake, and stay pending until a load
has written all seven warehouse tables. Only then are they retired: a record names
them, and later loads leave them out. Nothing is deleted, so a load that fails at
any table is simply run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import quality as Q
from larder.plans.snapshot import DEFAULT_DATABASE, ingest_payloads, load_snapshot
from larder.schemas import ORDER_PRODUCTS_SCHEMA, ORDERS_SCHEMA
from larder.session import new_run_dir
from larder.sources import lake as L
from larder.sources import warehouse as W
from larder.sources.tables import order_payloads, read_or_empty, staged_order_lines, staged_orders

_RETIRED = f"{L.RUN_COLUMN} string, order_rows long, line_rows long"


def import_backlog(orders: DataFrame, lines: DataFrame, lake_root: str, run_id: str = "backlog") -> None:
    """Add rows staged elsewhere to the lake as one pending run."""
    none = F.lit(None).cast("long")
    L.lake_append(Q.clean_orders(orders).withColumn("batch_id", none), Q.clean_order_lines(lines).withColumn("batch_id", none), lake_root, run_id)


def retired_runs(spark: SparkSession, lake_root: str) -> DataFrame:
    """The lake's runs that a load has taken, with the rows loaded from each."""
    return read_or_empty(spark, f"{lake_root.rstrip('/')}/retired", _RETIRED)


def pending_rows(spark: SparkSession, lake_root: str) -> tuple[DataFrame, DataFrame]:
    """The lake's orders and lines that no load has taken yet."""
    # a row for each load's runs; shuffling by run instead would bring all rows of a run to one task
    done = F.broadcast(retired_runs(spark, lake_root).select(L.RUN_COLUMN))
    orders, lines = L.lake_scan(spark, lake_root)
    return orders.join(done, L.RUN_COLUMN, "left_anti"), lines.join(done, L.RUN_COLUMN, "left_anti")


def load_pending(spark: SparkSession, lake_root: str, database: str = DEFAULT_DATABASE, location: str | None = None) -> DataFrame:
    """Replace the warehouse's tables with the pending rows, then retire them; returns what was loaded, by run.

    Without pending orders no table changes.
    """
    orders, lines = pending_rows(spark, lake_root)
    counts = orders.groupBy(L.RUN_COLUMN).agg(F.count(F.lit(1)).alias("order_rows"))
    counts = counts.join(lines.groupBy(L.RUN_COLUMN).agg(F.count(F.lit(1)).alias("line_rows")), L.RUN_COLUMN, "left").fillna(0, ["line_rows"])
    loaded = spark.createDataFrame(counts.collect(), _RETIRED)  # one row for each pending run
    names = [[f.name for f in schema.fields] for schema in (ORDERS_SCHEMA, ORDER_PRODUCTS_SCHEMA)]
    load_snapshot(spark, orders.select(*names[0]), lines.select(*names[1]), database, location, check_ranges=False)
    loaded.write.mode("append").parquet(f"{lake_root.rstrip('/')}/retired")
    return loaded


def ingest_and_load(spark: SparkSession, log: DataFrame, lake_root: str, database: str = DEFAULT_DATABASE, location: str | None = None) -> DataFrame:
    """Stage a landing log's valid payloads and load everything pending; one row of what came in and what was loaded."""
    run = ingest_payloads(spark, log, lake_root)
    loaded = load_pending(spark, lake_root, database, location)
    counts = loaded.agg(F.coalesce(F.sum("order_rows"), F.lit(0)).alias("orders_loaded"), F.coalesce(F.sum("line_rows"), F.lit(0)).alias("lines_loaded")).first()
    row = (run["run_id"], log.count(), run["rejected"].count(), run["orders"].count(), run["lines"].count(), *counts)
    return spark.createDataFrame([row], "run_id string, payloads long, rejected long, orders_staged long, lines_staged long, orders_loaded long, lines_loaded long")


def ingest_and_load_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Stage a folder's landed payloads beside its backlog, and load the warehouse from that lake; its department statistics."""
    run_dir = new_run_dir(spark, "lake_load")
    database = f"{DEFAULT_DATABASE}_{uuid.uuid4().hex[:12]}"
    import_backlog(staged_orders(spark, folder), staged_order_lines(spark, folder), f"{run_dir}/lake")
    report = ingest_and_load(spark, order_payloads(spark, folder), f"{run_dir}/lake", database, f"{run_dir}/warehouse")
    report.write.mode("overwrite").parquet(f"{run_dir}/report")
    return spark.table(W.table_name(database, "department_stats"))
