"""The recurring snapshot refresh as a Structured Streaming query.

Each micro-batch is one refresh run: the payloads landed since the last run
are validated (invalid ones contribute nothing), flattened, summarised and
loaded into the warehouse, replacing all seven tables with a snapshot of that
run's input only. A run whose input holds no orders leaves the previous
snapshot. Spark runs one micro-batch at a time per query, so runs never
overlap.

Exactly-once loading: the file source's checkpoint records which files each
batch consumed, and the commit log records which batches finished. A run that
fails before committing is replayed with the same files and the same batch id
after a restart. Every write a run makes is an overwrite keyed by that batch
id (warehouse tables, the load log partition), so a replay replaces what the
failed attempt wrote instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.plans.snapshot import DEFAULT_DATABASE, load_snapshot
from larder.sources import payloads as P
from larder.sources import warehouse as W


class SnapshotRefresh:
    """The per-run work of the refresh, for ``foreachBatch``.

    ``load_log`` (a folder) receives one row per valid payload row loaded, in
    a partition per batch id: (batch_id, landed_at, epoch).
    """

    def __init__(self, spark: SparkSession, database: str = DEFAULT_DATABASE, location: str | None = None,
                 load_log: str | None = None):
        self.spark = spark
        self.database = database
        self.location = location
        self.load_log = load_log
        W.warehouse_create(spark, database, location)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        checked = P.with_payload_status(batch).drop("payload").persist()
        try:
            valid = checked.where(F.col("status") == P.OK)
            orders = P.flatten_orders(valid, keep_non_finite=False).drop("batch_id")
            lines = P.flatten_order_products(valid).drop("batch_id")
            # a value out of range must not stop all later input
            load_snapshot(self.spark, orders, lines, self.database, self.location, check_ranges=False)
            if self.load_log:
                (
                    valid.select("batch_id", "landed_at", F.lit(epoch_id).cast("long").alias("epoch"))
                    .write.mode("overwrite")
                    .parquet(f"{self.load_log}/epoch={epoch_id}")
                )
        finally:
            checked.unpersist()


def start_refresh(
    stream: DataFrame,
    refresh: SnapshotRefresh,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "30 minutes",
    name: str | None = None,
) -> StreamingQuery:
    """Start the refresh: all pending input then stop, or every ``interval``."""
    writer = stream.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def load_counts(spark: SparkSession, load_log: str) -> DataFrame:
    """How many times committed runs loaded each (batch_id, landed_at)."""
    logged = spark.read.schema("batch_id BIGINT, landed_at TIMESTAMP_NTZ, epoch BIGINT").parquet(load_log)
    return logged.groupBy("batch_id", "landed_at").agg(F.count(F.lit(1)).alias("load_count"))
