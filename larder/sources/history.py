"""The order history: one current row per order over everything ever staged or landed.

Each load replaces the last snapshot, and the lake counts an order as often as it
was delivered. The history keeps every order once, as its copy fetched last gives
it, with the basket lines of that copy in a second table.

A merge takes new copies of orders, in any order and as often as they come, and
rewrites only the partitions that hold their ids. Of equally late copies, landed
payloads win over staged rows, then the later landing, the larger batch and the
later place in the payload, or the greater file name. What decided is stored with
the row, so that merging again, or older input later, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.columns import finite_or_null, size_or_zero
from larder.schemas import ORDER_FIELDS, ORDERS_SCHEMA, PRODUCT_FIELDS
from larder.session import materialize
from larder.sources.lake import staged_folder, staged_time
from larder.sources.payloads import valid_payloads
from larder.sources.tables import read_or_empty

PART = "order_part"
_BASKET = "array<struct<" + ",".join(f"{name}:{kind.simpleString()}" for name, kind in PRODUCT_FIELDS) + ">>"
_VERSION = "struct<fetched_at:timestamp_ntz,from_payload:boolean,landed_at:timestamp_ntz,batch_id:bigint,place:int,source_file:string>"
_COLUMNS = [f.name for f in ORDERS_SCHEMA.fields]
_ORDERS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ORDERS_SCHEMA.fields) + f", first_fetched_at timestamp_ntz, last_fetched_at timestamp_ntz, version {_VERSION}, {PART} int"
_LINES = "order_id long, " + ", ".join(f"{name} {kind.simpleString()}" for name, kind in PRODUCT_FIELDS) + f", {PART} int"


def _copies(rows: DataFrame, version: list[Column]) -> DataFrame:
    attributes = [F.col(f.name).cast(f.dataType).alias(f.name) for f in ORDERS_SCHEMA.fields]
    return rows.select(F.struct(*version).cast(_VERSION).alias("version"), *attributes, F.col("basket").cast(_BASKET).alias("basket"))


def staged_copies(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Copies of orders from staged rows, each with the lines of the same batch; repeated lines count once."""
    batch = [staged_folder("source_file").alias("folder"), staged_time("source_file").alias("fetched_at")]
    product = F.struct(*(F.col(name).cast(kind).alias(name) for name, kind in PRODUCT_FIELDS))
    baskets = lines.groupBy("order_id", *batch).agg(F.array_sort(F.collect_set(product)).alias("basket"))
    rows = orders.select("*", *batch).join(baskets, ["order_id", "folder", "fetched_at"], "left")
    rows = rows.withColumns({"days_since_prior_order": finite_or_null("days_since_prior_order"), "eval_set": F.coalesce("eval_set", F.lit("unknown"))})
    none = F.lit(None)
    return _copies(rows, [F.col("fetched_at"), F.lit(False), none, none, none, F.col("source_file")])


def payload_copies(log: DataFrame) -> DataFrame:
    """Copies of orders from the valid payloads of a landing log."""
    rows = valid_payloads(log).select("fetched_at", "landed_at", "batch_id", F.posexplode("doc.orders").alias("place", "o"))
    kept = [F.col(f"o.{name}") for name, _ in ORDER_FIELDS if name not in ("days_since_prior_order", "eval_set")]
    rows = rows.select(
        "fetched_at", "landed_at", "batch_id", "place", *kept, finite_or_null(F.col("o.days_since_prior_order")).alias("days_since_prior_order"),
        F.coalesce("o.eval_set", F.lit("unknown")).alias("eval_set"), size_or_zero(F.col("o.products")).alias("product_count"), F.col("o.products").alias("basket"),
    )
    return _copies(rows, [F.col("fetched_at"), F.lit(True), F.col("landed_at"), F.col("batch_id"), F.col("place"), F.lit(None)])


def _stored_lines(spark: SparkSession, root: str) -> DataFrame:
    """Stored basket lines, without the rows that stand for empty baskets."""
    return read_or_empty(spark, f"{root.rstrip('/')}/lines", _LINES).where("product_id is not null")


def merge_orders(spark: SparkSession, copies: DataFrame, root: str, parts: int = 64) -> None:
    """Merge copies of orders into the history below ``root``, rewriting only the partitions that hold their ids.

    ``parts`` must stay the same over a history's life. Both tables are
    overwritten by partition, so a merge that stopped half-way is put right by
    running it again.
    """
    part = F.pmod(F.xxhash64("order_id"), F.lit(parts)).cast("int").alias(PART)
    fetched = F.col("version.fetched_at")
    new = materialize(copies.select("*", part), "order_copies")
    touched = F.broadcast(new.select(PART).distinct())  # at most ``parts`` rows
    orders, lines = (stored.join(touched, PART, "left_semi") for stored in (read_or_empty(spark, f"{root.rstrip('/')}/orders", _ORDERS), _stored_lines(spark, root)))
    basket = F.array_sort(F.coalesce("basket", F.array().cast(_BASKET))).alias("basket")
    # new copies, stored orders and their stored lines meet in one shuffle, already dealt as they are written
    every = new.select("order_id", PART, F.struct("version", *_COLUMNS[1:], basket).alias("copy"), fetched.alias("first_fetched_at"), fetched.alias("last_fetched_at"))
    for rows in (
        orders.select("order_id", PART, F.struct("version", *_COLUMNS[1:]).alias("stored"), "first_fetched_at", "last_fetched_at"),
        lines.select("order_id", PART, F.struct(*(name for name, _ in PRODUCT_FIELDS)).alias("product")),
    ):
        every = every.unionByName(rows, allowMissingColumns=True)
    latest = [F.max("copy").alias("copy"), F.max("stored").alias("stored"), F.collect_list("product").alias("basket")]
    merged = every.repartition(PART).groupBy("order_id", PART).agg(*latest, F.min("first_fetched_at").alias("first_fetched_at"), F.max("last_fetched_at").alias("last_fetched_at"))
    stored = F.when(F.col("stored").isNotNull(), F.struct("stored.version", *(f"stored.{c}" for c in _COLUMNS[1:]), basket))
    merged = materialize(merged.select("order_id", PART, F.greatest("copy", stored).alias("kept"), "first_fetched_at", "last_fetched_at"), "merged_orders")
    for name, rows in (
        ("orders", merged.select("order_id", *(f"kept.{c}" for c in _COLUMNS[1:]), "first_fetched_at", "last_fetched_at", "kept.version", PART)),
        # an empty basket has a row too, so that every touched partition is replaced
        ("lines", merged.select("order_id", F.inline_outer("kept.basket"), PART)),
    ):
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PART).parquet(f"{root.rstrip('/')}/{name}")


def order_history(spark: SparkSession, root: str) -> DataFrame:
    """The current row of every order, with when it was first and last fetched."""
    return read_or_empty(spark, f"{root.rstrip('/')}/orders", _ORDERS).drop("version", PART)


def order_history_lines(spark: SparkSession, root: str) -> DataFrame:
    """The basket lines of every order's current copy."""
    return _stored_lines(spark, root).drop(PART)
