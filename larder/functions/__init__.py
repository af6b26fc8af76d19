"""Column expressions shared by the operators: rates, rounding and labels."""

from larder.functions.columns import (
    DAY_NAMES,
    DEFAULT_PEAK_HOURS,
    PERIOD_BANDS,
    day_name,
    day_type,
    exact_mean_2dp,
    finite_or_null,
    half_up,
    hundredths,
    loyalty_60_30,
    loyalty_60_40,
    peak_category,
    period_label,
    rate_divide_first,
    rate_multiply_first,
    reorder_label,
    reorder_tier,
    size_or_zero,
)

__all__ = [
    "DAY_NAMES",
    "DEFAULT_PEAK_HOURS",
    "PERIOD_BANDS",
    "day_name",
    "day_type",
    "exact_mean_2dp",
    "finite_or_null",
    "half_up",
    "hundredths",
    "loyalty_60_30",
    "loyalty_60_40",
    "peak_category",
    "period_label",
    "rate_divide_first",
    "rate_multiply_first",
    "reorder_label",
    "reorder_tier",
    "size_or_zero",
]
