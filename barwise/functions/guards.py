"""Null-safe numeric guards.

The library uses NULL as its only missing value: NaN and infinities become
NULL on entry and after any operation that can create them.  All helpers are
plain Catalyst expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPS = 1e-8  # magnitudes under this count as zero in indicator guards

MS_PER_MINUTE = 60_000
MS_PER_DAY = 86_400_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: str | Column) -> Column:
    """The value when it is a finite number, else NULL."""
    x = col(c)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def safe_div(num: str | Column, den: str | Column) -> Column:
    """num / den; NULL when either side is NULL, the divisor is 0, or the
    result is not finite."""
    return finite(F.try_divide(col(num), col(den)))


def div_or_zero(num: str | Column, den: str | Column, eps: float = 0.0) -> Column:
    """num / den, or 0 when abs(den) <= eps (den = 0 when eps is 0)."""
    d = col(den)
    zero = (F.abs(d) < F.lit(eps)) if eps > 0 else (d == 0)
    return F.when(d.isNull() | col(num).isNull(), F.lit(None).cast("double")).when(
        zero, F.lit(0.0)
    ).otherwise(col(num) / d)


def ts_from_millis(c: str | Column) -> Column:
    """Epoch milliseconds to a timestamp (an instant; independent of the
    session time zone)."""
    return F.timestamp_millis(col(c))


def epoch_day(ts: str | Column) -> Column:
    """UTC day number of a timestamp, independent of the session zone."""
    return F.floor(F.unix_millis(col(ts)) / F.lit(MS_PER_DAY)).cast("long")


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(epoch_day(ts).cast("int"))
