"""The keyed-series spec and window builders.

A series table is long: one row per key (``coin`` by default) and bar time
``ts``.  Windows count rows, not time, and always partition by the key, so
each series is processed independently and in parallel.  A bar table holds at
most one row per key and minute, so one series grows only with the time span
(525,600 rows a year), never with the number of symbols; parallelism comes
from the number of keys.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SeriesSpec:
    keys: tuple[str, ...] = ("coin",)
    ts: str = "ts"

    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(self.ts)

    def trailing(self, n: int) -> WindowSpec:
        """The row and up to n-1 earlier rows."""
        return self.window().rowsBetween(-(n - 1), 0)

    def before(self, n: int) -> WindowSpec:
        """Up to n rows strictly before the row."""
        return self.window().rowsBetween(-n, -1)

    def running(self) -> WindowSpec:
        return self.window().rowsBetween(Window.unboundedPreceding, 0)

    def whole(self) -> WindowSpec:
        """Every row of the series."""
        return Window.partitionBy(*self.keys).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def with_keys(self, *extra: str) -> "SeriesSpec":
        return SeriesSpec(tuple(self.keys) + tuple(extra), self.ts)


BARS = SeriesSpec()


def row_number0(spec: SeriesSpec = BARS) -> Column:
    """Zero-based row position within the series."""
    return F.row_number().over(spec.window()) - 1


def masked(value: Column, rn: Column, first: int) -> Column:
    """NULL on rows before ``first`` (warm-up rows)."""
    return F.when(rn >= F.lit(first), value)


def check_period(n: int, name: str = "period", minimum: int = 2, maximum: int = 100_000) -> int:
    if not isinstance(n, int) or n < minimum or n > maximum:
        raise ValueError(f"{name} must be an integer in [{minimum}, {maximum}], got {n!r}")
    return n


def require_columns(df: DataFrame, cols: Sequence[str]) -> None:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}; have {df.columns}")
