"""Candlestick patterns over each series, all as native window expressions.

The shared columns are computed once: the trailing means of body, range and
shadows over the rows before each candle (first window layer), then lags 0
to 4 of the prices and of those means (second layer, same partitioning and
order, so no extra shuffle or sort).  Each pattern is then one ``CASE``
expression; any number of patterns share the two window layers.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.functions.candles import MAX_BACK, PATTERNS, SETTINGS, Candles, average_columns, part_columns
from barwise.operators.series import BARS, SeriesSpec

PRICES = ("open", "high", "low", "close")


LOOKBACK_ROWS = 14  # four candles back plus a ten-row threshold average


def candle_frame(bars: DataFrame, settings=SETTINGS, spec: SeriesSpec = BARS, pos: Column | None = None, carry=()) -> DataFrame:
    """Lagged prices, candle parts and thresholds; ``pos`` is the row's
    position in its series (row number by default) and ``carry`` lists
    extra columns to keep."""
    avgs = average_columns(settings)
    position = (F.row_number().over(spec.window()) - 1) if pos is None else pos
    stage1 = bars.select(
        *spec.keys,
        spec.ts,
        *PRICES,
        *carry,
        position.alias("_rn"),
        *[F.avg(expr).over(spec.before(int(name.rsplit("_", 1)[1]))).alias(name) for name, expr in avgs.items()],
    )
    w = spec.window()
    lagged = []
    for p in PRICES:
        for k in range(MAX_BACK + 1):
            lagged.append((F.col(p) if k == 0 else F.lag(p, k).over(w)).alias(f"{p[0]}{k}"))
    for name in avgs:
        base = name[len("_avg_"):]
        for k in range(MAX_BACK + 1):
            lagged.append((F.col(name) if k == 0 else F.lag(name, k).over(w)).alias(f"_t_{base}_{k}"))
    stage2 = stage1.select(*spec.keys, spec.ts, "_rn", *carry, *lagged)
    parts = part_columns(settings)
    keep = [f"{p[0]}{k}" for p in PRICES for k in range(MAX_BACK + 1)]
    return stage2.select(*spec.keys, spec.ts, "_rn", *carry, *keep, *[c.alias(n) for n, c in parts.items()])


def pattern_column(p, c: Candles) -> Column:
    value = F.when(p.rule(c), p.result(c)).otherwise(F.lit(0))
    return F.when(F.col("_rn") >= p.lookback, value).cast("int")


def hikkake_columns(frame: DataFrame, c: Candles, spec: SeriesSpec = BARS) -> DataFrame:
    """CDLHIKKAKE and CDLHIKKAKEMOD.  A setup row gives +-100; the first
    close within three rows beyond the inside bar's high (bullish) or low
    (bearish) gives +-200.  A newer setup replaces a pending one and a setup
    on the confirming row wins."""
    inside = (c.H(1) < c.H(2)) & (c.L(1) > c.L(2))
    simple = (
        F.when(inside & (c.H(0) < c.H(1)) & (c.L(0) < c.L(1)), F.lit(1))
        .when(inside & (c.H(0) > c.H(1)) & (c.L(0) > c.L(1)), F.lit(-1))
    )
    inside2 = (c.H(2) < c.H(3)) & (c.L(2) > c.L(3)) & inside
    modified = (
        F.when(inside2 & (c.H(0) < c.H(1)) & (c.L(0) < c.L(1)) & (c.C(2) <= c.L(2) + c.T("Near", 2)), F.lit(1))
        .when(inside2 & (c.H(0) > c.H(1)) & (c.L(0) > c.L(1)) & (c.C(2) >= c.H(2) - c.T("Near", 2)), F.lit(-1))
    )
    d = frame.withColumns(
        {
            "_hk": F.when(simple.isNotNull(), F.struct(F.col("_rn").alias("rn"), simple.alias("dir"), c.H(1).alias("hi"), c.L(1).alias("lo"))),
            "_hkm": F.when(modified.isNotNull(), F.struct(F.col("_rn").alias("rn"), modified.alias("dir"), c.H(1).alias("hi"), c.L(1).alias("lo"))),
        }
    )
    prev3 = spec.window().rowsBetween(-3, -1)
    out = {}
    for col_name, setup, lookback in (("cdlhikkake", "_hk", 5), ("cdlhikkakemod", "_hkm", 10)):
        s = F.last(F.col(setup), ignorenulls=True).over(prev3)
        d = d.withColumn("_s", s)
        beyond_now = F.when(F.col("_s.dir") == 1, c.C(0) > F.col("_s.hi")).otherwise(c.C(0) < F.col("_s.lo"))

        def beyond(k):
            ck = c.C(k)
            hit = F.when(F.col("_s.dir") == 1, ck > F.col("_s.hi")).otherwise(ck < F.col("_s.lo"))
            return (F.col("_rn") - k > F.col("_s.rn")) & hit

        confirmed = F.col("_s").isNotNull() & beyond_now & ~F.coalesce(beyond(1), F.lit(False)) & ~F.coalesce(beyond(2), F.lit(False))
        value = (
            F.when(F.col(setup).isNotNull(), F.col(setup + ".dir") * 100)
            .when(confirmed, F.col("_s.dir") * 200)
            .otherwise(F.lit(0))
        )
        d = d.withColumn(col_name, F.when(F.col("_rn") >= lookback, value).cast("int")).drop("_s")
        out[col_name] = col_name
    return d


def patterns(
    bars: DataFrame,
    names: Iterable[str] | None = None,
    settings=SETTINGS,
    spec: SeriesSpec = BARS,
    chunk_ms: int | None = None,
    carry: Iterable[str] = (),
) -> DataFrame:
    """One int column per requested pattern (lower-case name), NULL during
    each pattern's warm-up.  ``carry`` lists further columns to keep.  With
    ``chunk_ms`` each series is evaluated in time-bucket chunks with an exact
    14-row halo (see ``operators.chunks``)."""
    carry = tuple(carry)
    if chunk_ms is not None:
        from barwise.operators.chunks import chunked

        def build(rows, cspec, pos):
            return _patterns(rows, names, settings, cspec, pos, ("_own", *carry))

        out = chunked(bars.select(*spec.keys, spec.ts, *PRICES, *carry), spec, LOOKBACK_ROWS, chunk_ms, build)
        return out
    return _patterns(bars, names, settings, spec, None, carry)


def _patterns(bars, names, settings, spec, pos, carry) -> DataFrame:
    wanted = [n.upper() for n in names] if names is not None else [p.name for p in PATTERNS] + ["CDLHIKKAKE", "CDLHIKKAKEMOD"]
    c = Candles(settings)
    frame = candle_frame(bars, settings, spec, pos, carry)
    stateful = [n for n in wanted if n in ("CDLHIKKAKE", "CDLHIKKAKEMOD")]
    if stateful:
        frame = hikkake_columns(frame, c, spec)
    cols = []
    by_name = {p.name: p for p in PATTERNS}
    for n in wanted:
        if n in by_name:
            cols.append(pattern_column(by_name[n], c).alias(n.lower()))
        else:
            cols.append(F.col(n.lower()))
    return frame.select(*spec.keys, spec.ts, *carry, *cols)


def pattern_names(bars_in_pattern: set[int]) -> list[str]:
    names = [p.name for p in PATTERNS if p.bars in bars_in_pattern]
    if 3 in bars_in_pattern:
        names += ["CDLHIKKAKE", "CDLHIKKAKEMOD"]
    return sorted(names)
