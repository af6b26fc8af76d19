"""Streaming aggregates over landed payloads: per fetch window and running totals.

Both keep their state in Spark's state store and are written in complete
mode through ``foreachBatch`` as an overwrite of a result folder, so every run
leaves the full, current answer, and a replayed run rewrites the same answer.

No watermark is set: a payload that lands days late still counts in its fetch
window. The state is one row per 30-minute window (about 17,500 a year) or per
department, so it stays small without expiry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.functions.columns import rate_divide_first, size_or_zero
from larder.sources import payloads as P


def orders_per_window(payloads: DataFrame, width: str = "30 minutes") -> DataFrame:
    """Valid payload rows, their orders and lines per window of fetch time.

    Works on a stream or a batch DataFrame of the landing log.
    """
    valid = P.valid_payloads(payloads)
    counted = valid.select(
        "fetched_at",
        size_or_zero(F.col("doc.orders")).cast("long").alias("orders"),
        F.aggregate(
            F.coalesce(F.col("doc.orders"), F.array()),
            F.lit(0).cast("long"),
            lambda acc, o: acc + size_or_zero(o["products"]).cast("long"),
        ).alias("lines"),
    )
    return counted.groupBy(F.window("fetched_at", width).alias("w")).agg(
        F.count(F.lit(1)).alias("payload_count"),
        F.sum("orders").cast("long").alias("order_count"),
        F.sum("lines").cast("long").alias("line_count"),
    ).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "payload_count",
        "order_count",
        "line_count",
    )


def department_totals(payloads: DataFrame) -> DataFrame:
    """Lines and reorders per department over every valid payload, with the rate."""
    lines = P.flatten_order_products(P.valid_payloads(payloads))
    totals = lines.groupBy("department_id", "department").agg(
        F.count(F.lit(1)).alias("total_products_ordered"),
        F.sum("reordered").cast("long").alias("reorder_count"),
    )
    return totals.select(
        "department_id",
        "department",
        "total_products_ordered",
        "reorder_count",
        rate_divide_first("reorder_count", "total_products_ordered").alias("reorder_rate"),
    )


def start_complete_to_folder(
    result: DataFrame, folder: str, checkpoint: str, available_now: bool = True, interval: str = "30 minutes"
) -> StreamingQuery:
    """Run a streaming aggregate in complete mode, overwriting ``folder`` with each run's answer."""

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(folder)

    writer = (
        result.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_result(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The answer last published to ``folder``."""
    return spark.read.schema(schema).parquet(folder)
