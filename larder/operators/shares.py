"""Share of total: each labelled value as a percentage of all values.

The dashboards draw donut charts over labelled totals; this turns any such
table into explicit percentages. The total is a scalar subquery, evaluated
once and used as a constant, so no row is joined or gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import rate_multiply_first


def share_of_total(df: DataFrame, value: str, name: str = "share_pct") -> DataFrame:
    """Add ``name`` = ``value * 100 / sum(value)``, half-up to 2 places; null when the sum is 0."""
    total = df.agg(F.sum(value)).scalar()
    return df.withColumn(name, rate_multiply_first(F.col(value), total))
