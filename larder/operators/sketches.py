"""Approximate answers with bounded error for very large order volumes.

Distinct counts use Spark's HyperLogLog++ aggregate and percentiles its
Greenwald-Khanna aggregate; both keep a fixed-size sketch per task and merge
sketches, never values.

Heavy hitters use Spark's frequent-items sketch, which tracks a fixed number of
items and whose estimates are off by at most 3.5 in that number of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import _col


def approx_distinct(df: DataFrame, column: str, name: str, rsd: float = 0.01) -> DataFrame:
    """One row: the HyperLogLog++ estimate of distinct ``column`` values."""
    return df.agg(F.approx_count_distinct(column, rsd).cast("long").alias(name))


def approx_distinct_by(df: DataFrame, keys: list[str], column: str, name: str, rsd: float = 0.01) -> DataFrame:
    """Per group of ``keys``: the HyperLogLog++ estimate of distinct ``column`` values."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(column, rsd).cast("long").alias(name))


def approx_percentiles(
    df: DataFrame, column: str, percentiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """One row per percentile p: a value of ``column`` whose rank is within 1/accuracy of p."""
    values = F.percentile_approx(_col(column), list(percentiles), accuracy)
    wanted = F.array(*[F.lit(float(p)) for p in percentiles])
    return df.agg(F.arrays_zip(wanted.alias("percentile"), values.alias("value")).alias("z")).select(
        F.inline("z")
    )


def approx_heavy_hitters(df: DataFrame, column: str, min_share: float = 0.01, tracked: int = 16384) -> DataFrame:
    """Items holding at least ``min_share`` of rows, with estimated counts.

    Reports every item at or above ``min_share`` and none 5% or more below it, as
    long as ``3.5 / tracked`` is under a twentieth of ``min_share``. Null items
    count as rows and are never reported.
    """
    most = int(1.2 / min_share) + 1  # so many items can reach the share, estimates included
    found = df.agg(F.expr(f"approx_top_k(`{column}`, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total"))
    items = found.select("total", F.inline("top")).where(F.col("item").isNotNull())
    return items.where(F.col("count") >= F.col("total") * (0.975 * min_share)).select(F.col("item").alias(column), F.col("count").alias("estimated_lines"))
