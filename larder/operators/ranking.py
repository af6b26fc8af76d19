"""Deterministic top-k and global row numbers.

Every ranking sorts on its measure and then on the table's grouping keys, so
ties always resolve the same way.

``top_k`` is a sort followed by a limit, which Spark plans as
TakeOrderedAndProject: each task keeps its own k best rows and only those
reach the final merge, so no task ever holds more than k rows per partition.

``global_row_number`` numbers every row of an arbitrarily large table without
gathering it into one task: rows are range-partitioned on the sort keys, the
partitioning is pinned with a reliable checkpoint, each range is numbered
locally, and the per-range row counts (one small row per partition) turn into
offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.session import ensure_checkpoint_dir, shuffle_partitions


def top_k(df: DataFrame, order: Sequence[Column], k: int | None) -> DataFrame:
    """The first ``k`` rows in ``order`` (all rows, sorted, when ``k`` is None)."""
    ordered = df.orderBy(*order)
    return ordered if k is None else ordered.limit(k)


def numbered_top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "ranking") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k as a bigint column ``name``.

    The window runs after the limit, so it sees at most ``k`` rows.
    """
    limited = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return limited.withColumn(name, F.row_number().over(w).cast("long"))


def global_row_number(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "ranking",
    num_partitions: int | None = None,
) -> DataFrame:
    """Number all rows 1..n in ``order`` (which must be a total order).

    Distributed: no task holds more than one range of rows.
    """
    spark = df.sparkSession
    if num_partitions is None:
        num_partitions = shuffle_partitions(spark)
    part = "__range_part"
    keyed = df.repartitionByRange(num_partitions, *order).withColumn(part, F.spark_partition_id())
    # pin the range boundaries so both uses below see the same partitioning
    ensure_checkpoint_dir(spark)
    keyed = keyed.checkpoint(eager=True)
    sizes = keyed.groupBy(part).agg(F.count(F.lit(1)).alias("__rows"))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    # one row per range partition: a bounded, broadcastable table
    offsets = sizes.select(part, F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset"))
    local = keyed.withColumn("__local", F.row_number().over(Window.partitionBy(part).orderBy(*order)))
    numbered = local.join(F.broadcast(offsets), part)
    return numbered.withColumn(name, (F.col("__offset") + F.col("__local")).cast("long")).drop(
        part, "__offset", "__local"
    )
