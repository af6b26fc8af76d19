"""Headline numbers of every half-hourly refresh, kept while the warehouse is overwritten.

A run covers the payloads that landed since the run before it. What a stream
hands over at once may hold many runs, after an outage, or only part of one. So
the rows of each run are stored below the history's folder, and a run's numbers
are worked out again from all of its rows whenever more arrive. Each write
replaces what an earlier attempt left, so that stops, failures and restarts don't
change the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.functions.columns import exact_mean_2dp, rate_multiply_first
from larder.plans.snapshot import load_snapshot
from larder.schemas import ORDER_PRODUCTS_SCHEMA, ORDERS_SCHEMA
from larder.sources import payloads as P
from larder.sources import warehouse as W

INTERVAL_SECONDS = 1800
HISTORY = "total_orders long, total_products_ordered long, unique_users long, unique_products long, avg_basket_size double, reorder_rate_pct double, run long"


def headline_numbers(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per run: orders, basket lines, customers, product names, mean basket and reorder rate; runs without orders have no row."""
    totals = orders.groupBy("run").agg(F.count(F.lit(1)).alias("total_orders"))
    users = orders.groupBy("run", "user_id").count().groupBy("run").agg(F.count(F.lit(1)).alias("unique_users"))
    # one row per run and name first, so that a popular name is counted within each task
    names = lines.groupBy("run", "product_name").agg(F.count(F.lit(1)).alias("n"), F.sum("reordered").alias("again"))
    products = names.groupBy("run").agg(F.sum("n").alias("n"), F.sum("again").alias("again"), F.count("product_name").alias("unique_products"))
    rows = totals.join(users, "run").join(products, "run", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    return rows.select(
        "total_orders", F.col("n").alias("total_products_ordered"), "unique_users", F.coalesce("unique_products", F.lit(0)).alias("unique_products"),
        exact_mean_2dp("n", "total_orders").alias("avg_basket_size"), rate_multiply_first("again", "n").alias("reorder_rate_pct"), "run",
    )


class RunHistory:
    """The work of each refresh, for ``foreachBatch``: store its rows, record its runs, load the last one into the warehouse."""

    def __init__(self, spark: SparkSession, root: str, database: str, location: str | None = None):
        self.spark, self.root, self.database, self.location = spark, root.rstrip("/"), database, location
        W.warehouse_create(spark, database, location)

    def _rows(self, name: str, schema) -> DataFrame:
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
        return self.spark.read.schema(f"{columns}, run long, batch long").parquet(f"{self.root}/{name}")

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        landed = F.unix_seconds(F.col("landed_at").cast("timestamp"))
        run = (F.floor(landed / INTERVAL_SECONDS) + 1) * INTERVAL_SECONDS
        # the flattened rows carry their run in place of the payload's batch
        valid = P.valid_payloads(batch.withColumn("batch_id", run.cast("long"))).persist()
        try:
            for name, rows in (("run_orders", P.flatten_orders(valid, keep_non_finite=False)), ("run_lines", P.flatten_order_products(valid))):
                stored = rows.withColumnRenamed("batch_id", "run").withColumn("batch", F.lit(epoch).cast("long"))
                stored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run", "batch").parquet(f"{self.root}/{name}")
            # runs that hold orders; a batch covers few
            runs = [row.run for row in valid.where(F.size("doc.orders") > 0).select(F.col("batch_id").alias("run")).distinct().collect()]
        finally:
            valid.unpersist()
        if not runs:
            return
        orders, lines = self._rows("run_orders", ORDERS_SCHEMA), self._rows("run_lines", ORDER_PRODUCTS_SCHEMA)
        numbers = headline_numbers(*(rows.where(F.col("run").isin(runs)) for rows in (orders, lines)))
        numbers.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(f"{self.root}/history")
        last = self.spark.read.schema(HISTORY).parquet(f"{self.root}/history").agg(F.max("run")).first()[0]
        if last in runs:
            load_snapshot(self.spark, *(rows.where(F.col("run") == last).drop("run", "batch") for rows in (orders, lines)), self.database, self.location, check_ranges=False)


def start_history(stream: DataFrame, history: RunHistory, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the recurring refresh: all pending input then stop, or every half hour."""
    writer = stream.writeStream.foreachBatch(history).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{INTERVAL_SECONDS} seconds")).start()


def run_history(spark: SparkSession, root: str) -> DataFrame:
    """Every recorded run, by its time."""
    rows = spark.read.schema(HISTORY).parquet(f"{root.rstrip('/')}/history")
    at = F.timestamp_seconds("run").cast("timestamp_ntz").alias("run_at")
    return rows.select(at, "total_orders", "total_products_ordered", "unique_users", "unique_products", "avg_basket_size", "reorder_rate_pct")
