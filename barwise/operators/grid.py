"""Time-grid operators: the common grid of all series, gap filling, the
coin-by-time panel and the market basket.

``align_grid`` gives every key a row at every time any key has a bar.  It is
built as (distinct times) x (distinct keys) -- both are small aggregates of
the bar table: times grow with the span and keys with the number of symbols,
so the product is the size of the output itself -- then a left join of the
bars on ``(key, ts)``.  No per-key group is collected anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.guards import finite
from barwise.operators.series import BARS, SeriesSpec


def align_grid(bars: DataFrame, values=("open", "volume", "number_of_trades"), spec: SeriesSpec = BARS) -> DataFrame:
    """One row per (key, ts) for every key and every ts present for any key;
    ``present`` marks a real bar, values are NULL elsewhere."""
    times = bars.select(spec.ts).distinct()
    keys = bars.select(*spec.keys).distinct()
    grid = keys.join(times, how="cross")
    vals = bars.select(*spec.keys, spec.ts, *values).withColumn("present", F.lit(True))
    out = grid.join(vals, on=[*spec.keys, spec.ts], how="left")
    return out.select(
        *spec.keys,
        spec.ts,
        F.coalesce(F.col("present"), F.lit(False)).alias("present"),
        *values,
    )


def forward_fill(x: str, spec: SeriesSpec = BARS):
    """The last non-null value at or before the row."""
    return F.last(F.col(x), ignorenulls=True).over(spec.running())


def interpolate(df: DataFrame, x: str, out: str = "interp", spec: SeriesSpec = BARS) -> DataFrame:
    """Linear interpolation by row position between the previous and next
    non-null values; trailing gaps repeat the last value and leading gaps
    stay NULL.  Two running frames, forward and backward in time, give the
    neighbours' positions and values.  A frame that ends with the series would be
    read to its end for every row."""
    rn = "_rn"
    d = df.withColumn(rn, F.row_number().over(spec.window()))
    pos = F.when(F.col(x).isNotNull(), F.col(rn))
    prev_pos = F.last(pos, ignorenulls=True).over(spec.running())
    prev_val = F.last(F.col(x), ignorenulls=True).over(spec.running())
    back = Window.partitionBy(*spec.keys).orderBy(F.col(spec.ts).desc()).rowsBetween(Window.unboundedPreceding, 0)
    nxt_pos = F.last(pos, ignorenulls=True).over(back)
    nxt_val = F.last(F.col(x), ignorenulls=True).over(back)
    d = d.withColumns({"_pp": prev_pos, "_pv": prev_val, "_np": nxt_pos, "_nv": nxt_val})
    value = (
        F.when(F.col(x).isNotNull(), F.col(x))
        .when(F.col("_pv").isNull(), F.lit(None).cast("double"))
        .when(F.col("_nv").isNull(), F.col("_pv"))
        .otherwise(
            F.col("_pv")
            + (F.col("_nv") - F.col("_pv")) * (F.col(rn) - F.col("_pp")) / (F.col("_np") - F.col("_pp"))
        )
    )
    return d.withColumn(out, value).drop(rn, "_pp", "_pv", "_np", "_nv")


def gap_fill(grid: DataFrame, x: str = "open", spec: SeriesSpec = BARS) -> DataFrame:
    d = grid.select(*spec.keys, spec.ts, F.col(x).alias("x"))
    d = d.withColumn("ffill", forward_fill("x", spec))
    d = interpolate(d, "x", "interp", spec)
    return d.select(*spec.keys, spec.ts, "x", "ffill", "interp")


def basket_average(bars: DataFrame, price: str = "open", ts: str = "ts") -> DataFrame:
    """Mean price over the series that have a bar at each time."""
    return bars.groupBy(ts).agg(
        F.avg(price).alias("basket_price"), F.count(price).alias("coins")
    )


def pivot_long(raw_bars: DataFrame, key: str = "coin", ts: str = "ts") -> DataFrame:
    """Long form of the wide panel: the mean of repeated rows per (key, ts),
    NaN and infinities skipped."""
    return raw_bars.groupBy(key, ts).agg(
        F.avg(finite("open")).alias("price"),
        F.avg(finite("volume")).alias("volume"),
        F.avg(finite(F.col("number_of_trades").cast("double"))).alias("num_trades"),
    )


def pivot_wide(long: DataFrame, symbols: list[str], key: str = "coin", ts: str = "ts") -> DataFrame:
    """The wide export: one row per ts and ``{coin}``, ``{coin}_VOLUME`` and
    ``{coin}_NUM_TRADES`` columns for the chosen symbols.  The symbol list is
    explicit so the plan has a fixed schema and no extra job to find the
    pivot values."""
    aggs = []
    for s in symbols:
        sel = F.col(key) == F.lit(s)
        aggs += [
            F.max(F.when(sel, F.col("price"))).alias(s),
            F.max(F.when(sel, F.col("volume"))).alias(f"{s}_VOLUME"),
            F.max(F.when(sel, F.col("num_trades"))).alias(f"{s}_NUM_TRADES"),
        ]
    return long.filter(F.col(key).isin(symbols)).groupBy(ts).agg(*aggs)


def keep_latest(df: DataFrame, n: int, spec: SeriesSpec = BARS) -> DataFrame:
    """The last n rows of each series."""
    w = Window.partitionBy(*spec.keys).orderBy(F.col(spec.ts).desc())
    return df.withColumn("_rk", F.row_number().over(w)).filter(F.col("_rk") <= n).drop("_rk")


def add_data(frame: DataFrame, other: DataFrame, on=("coin", "ts"), lsuffix: str = "", rsuffix: str = "_right") -> DataFrame:
    """Left join of ``other`` on the key and time, renaming clashing value
    columns with the given suffixes."""
    keys = list(on)
    clash = [c for c in other.columns if c in frame.columns and c not in keys]
    left = frame.select(*[F.col(c).alias(c + lsuffix) if c in clash and lsuffix else F.col(c) for c in frame.columns])
    right = other.select(*[F.col(c).alias(c + rsuffix) if c in clash else F.col(c) for c in other.columns])
    return left.join(right, on=keys, how="left")


def dedup_keep_first(df: DataFrame, keys, priority: str) -> DataFrame:
    """One row per key: the row with the smallest ``priority`` (the earlier
    source wins), as one aggregate rather than a sort of each group."""
    cols = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(F.min(F.struct(F.col(priority), *[F.col(c) for c in cols if c != priority])).alias("_r"))
    return best.select(*keys, *[F.col("_r." + c).alias(c) for c in cols])


def time_slice(df: DataFrame, start=None, end=None, ts: str = "ts") -> DataFrame:
    """Rows with start <= ts <= end (either bound optional), as a filter the
    optimizer can push down."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(ts) >= F.lit(start).cast("timestamp"))
    if end is not None:
        cond = cond & (F.col(ts) <= F.lit(end).cast("timestamp"))
    return df.filter(cond)
