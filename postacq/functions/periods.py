"""Calendar arithmetic on date columns, all as built-in Spark expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative months are encoded as a date counted from this origin: month
# offset 0 is 2000-01, offset -1 is 1999-12, offset 12 is 2001-01.
RELATIVE_ORIGIN = dt.date(2000, 1, 1)


def month_label(d: Column) -> Column:
    """Format a date as ``YYYY-MM``."""
    return F.date_format(d, "yyyy-MM")


def month_diff(start: Column, end: Column) -> Column:
    """Signed count of calendar-month boundaries from ``start`` to ``end``.

    Days are ignored: 31 January to 1 February is one month.
    """
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast("int")


def relative_date(offset: Column) -> Column:
    """The month offset encoded as a date counted from 2000-01-01."""
    return F.add_months(F.lit(RELATIVE_ORIGIN), offset)


def relative_year(offset: Column) -> Column:
    """Year since acquisition of a month offset: -12..-1 -> -1, 0..11 -> 0."""
    return F.floor(offset / F.lit(12)).cast("int")


def anniversary(d: Column, years: Column) -> Column:
    """``d`` plus a number of years; 29 February falls back to 28 February."""
    return F.add_months(d, years * 12)
