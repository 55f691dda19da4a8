"""Financial ratios and cleaning expressions used across the analyses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """NaN means 'not reported': turn it into SQL NULL so statistics skip it."""
    return F.when(~F.isnan(c), c)


def zero_to_null(c: Column) -> Column:
    """Treat an exact zero as 'not reported'."""
    return F.nullif(c, F.lit(0.0))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``; NULL when either side is NULL or ``den`` is 0."""
    return F.when(den != 0, num / den)


def plan_variance(expected: Column, actual: Column) -> tuple[Column, Column]:
    """Shortfall against plan: ``delta = expected - actual`` (positive is a
    shortfall) and ``delta_pct = delta / expected`` as a fraction."""
    delta = expected - actual
    return delta, safe_ratio(delta, expected)


def cagr(first: Column, last: Column, years: int, on_sign_flip: float | None = -1.0) -> Column:
    """Compound growth ``(last / first) ** (1 / years) - 1``.

    When the two endpoints have opposite signs the ratio is negative and the
    growth rate has no real value; ``on_sign_flip`` is returned instead (the
    analysis keeps such deals in its regressions as -1).  A zero ratio or a
    missing endpoint gives NULL.
    """
    ratio = safe_ratio(last, first)
    flip = F.lit(on_sign_flip).cast("double")
    return (F.when(ratio > 0, F.pow(ratio, F.lit(1.0 / years)) - 1)
            .when(ratio < 0, flip))


def margin(profit: Column, revenue: Column) -> Column:
    return safe_ratio(profit, revenue)
