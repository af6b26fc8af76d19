"""Scalar column expressions built only from Spark's built-in functions.

Rounding is half-up to two places everywhere. Spark's ``round`` rounds the
shortest decimal form of a double half-up, which is what a reader of the
printed value expects. Means are computed with exact integer arithmetic so
that summation order can never move the last digit.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-of-week names, 0 = Sunday .. 6 = Saturday.
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

# Parts of the day: (label, first hour, last hour), bounds inclusive.
PERIOD_BANDS = [
    ("Late Night (00-05)", 0, 5),
    ("Morning (06-11)", 6, 11),
    ("Afternoon (12-17)", 12, 17),
    ("Evening (18-23)", 18, 23),
]

# Customer tenure bands by order number: (label, first, last), bounds inclusive.
TENURE_BANDS = [("first order", 1, 1), ("2-5", 2, 5), ("6-20", 6, 20), ("over 20", 21, None)]

# Peak shopping hours; 12 and 13 are off-peak.
DEFAULT_PEAK_HOURS = (10, 11, 14, 15, 16, 17)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_up(c: str | Column, places: int = 2) -> Column:
    """Round half-up to ``places`` decimals."""
    return F.round(_col(c), places)


def rate_divide_first(part: str | Column, whole: str | Column) -> Column:
    """``part / whole * 100`` in double arithmetic, rounded half-up to 2 places.

    Null when ``whole`` is zero or null.
    """
    return half_up(F.try_divide(_col(part).cast("double"), _col(whole).cast("double")) * F.lit(100.0))


def rate_multiply_first(part: str | Column, whole: str | Column) -> Column:
    """``part * 100 / whole`` in double arithmetic, rounded half-up to 2 places.

    Null when ``whole`` is zero or null.
    """
    return half_up(F.try_divide(_col(part).cast("double") * F.lit(100.0), _col(whole).cast("double")))


def exact_mean_2dp(total: str | Column, count: str | Column) -> Column:
    """Exact mean of integers, ``total / count``, rounded half-up to 2 places.

    Computed as ``floor((200 * total + count) / (2 * count)) / 100`` on longs,
    so it is exact for any number of rows. Null when ``count`` is zero.
    """
    t = _col(total).cast("long")
    n = _col(count).cast("long")
    num = F.lit(200) * t + n
    den = F.lit(2) * n
    # floor division on longs, exact for negative totals as well
    floor_q = F.when(den > 0, (num - F.pmod(num, den)).cast("decimal(38,0)") / den.cast("decimal(38,0)"))
    return (floor_q.cast("long").cast("double") / F.lit(100.0)).cast("double")


def hundredths(c: str | Column) -> Column:
    """A two-place value as an exact count of hundredths."""
    return F.round(_col(c) * F.lit(100.0), 0).cast("long")


def size_or_zero(arr: str | Column) -> Column:
    """Length of an array, 0 when the array is null (whatever the session's size-of-null rule)."""
    a = _col(arr)
    return F.when(a.isNull(), F.lit(0)).otherwise(F.size(a))


def finite_or_null(c: str | Column) -> Column:
    """NaN, +Infinity and -Infinity become null; other values pass unchanged."""
    x = _col(c)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def period_label(hour: str | Column) -> Column:
    """Part of the day for an hour; null outside 0..23."""
    h = _col(hour)
    expr = None
    for label, lo, hi in PERIOD_BANDS:
        expr = (F.when if expr is None else expr.when)(h.between(lo, hi), F.lit(label))
    return expr


def tenure_band(order_number: str | Column) -> Column:
    """Tenure band of an order number; null below 1."""
    n = _col(order_number)
    expr = None
    for label, lo, hi in TENURE_BANDS:
        cond = n >= lo if hi is None else n.between(lo, hi)
        expr = (F.when if expr is None else expr.when)(cond, F.lit(label))
    return expr


def day_name(dow: str | Column) -> Column:
    """Name of a day number, 0 = Sunday; null for any other value."""
    d = _col(dow)
    expr = None
    for number, name in enumerate(DAY_NAMES):
        expr = (F.when if expr is None else expr.when)(d == number, F.lit(name))
    return expr


def day_type(dow: str | Column) -> Column:
    """'Weekend' for days 0 and 6, 'Weekday' for every other value."""
    return F.when(_col(dow).isin(0, 6), F.lit("Weekend")).otherwise(F.lit("Weekday"))


def peak_category(hour: str | Column, peak_hours: Iterable[int] = DEFAULT_PEAK_HOURS) -> Column:
    """'Peak Hours' for a peak hour, 'Off-Peak Hours' for every other value."""
    return F.when(_col(hour).isin(*list(peak_hours)), F.lit("Peak Hours")).otherwise(F.lit("Off-Peak Hours"))


def reorder_label(flag: str | Column) -> Column:
    """'Reorder' for 1, 'New Order' for 0, null for any other value."""
    f = _col(flag)
    return F.when(f == 1, F.lit("Reorder")).when(f == 0, F.lit("New Order"))


def loyalty_60_30(rate: str | Column) -> Column:
    """Three loyalty tiers with strict bounds at 60 and 30."""
    r = _col(rate)
    return (
        F.when(r > 60, F.lit("High Loyalty (>60%)"))
        .when(r > 30, F.lit("Medium Loyalty (30-60%)"))
        .otherwise(F.lit("Low Loyalty (<30%)"))
    )


def loyalty_60_40(rate: str | Column) -> Column:
    """Three loyalty tiers with strict bounds at 60 and 40."""
    r = _col(rate)
    return (
        F.when(r > 60, F.lit("High Loyalty"))
        .when(r > 40, F.lit("Medium Loyalty"))
        .otherwise(F.lit("Low Loyalty"))
    )


def reorder_tier(rate: str | Column) -> Column:
    """Four reorder tiers with strict bounds at 70, 50 and 30."""
    r = _col(rate)
    return (
        F.when(r > 70, F.lit("Excellent"))
        .when(r > 50, F.lit("Good"))
        .when(r > 30, F.lit("Average"))
        .otherwise(F.lit("Low"))
    )
