"""Rolling features over the last n rows of each series (``min_periods=1``
semantics: values from the first row on), day-restarted windows and period
changes.  All are native window expressions; Catalyst merges windows with the
same partitioning and order into one Window operator over one sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.functions.guards import epoch_day, safe_div
from barwise.operators.series import BARS, SeriesSpec, check_period


def rolling_columns(x: str, n: int, spec: SeriesSpec = BARS) -> dict[str, Column]:
    """mean, var, std, min, max, median, sum, count and bias-corrected skew
    of x over the row and up to n-1 earlier rows."""
    check_period(n, minimum=1)
    w = spec.trailing(n)
    v = F.col(x)
    m = F.count(v).over(w)
    lo = F.min(v).over(w)
    hi = F.max(v).over(w)
    skew_pop = F.skewness(v).over(w)
    skew = (
        F.when(m < 3, F.lit(None).cast("double"))
        .when(lo == hi, F.lit(0.0))
        .otherwise(skew_pop * F.sqrt(m * (m - 1)) / (m - 2))
    )
    return {
        "mean": F.avg(v).over(w),
        "var": F.when(m >= 2, F.var_samp(v).over(w)),
        "std": F.when(m >= 2, F.stddev_samp(v).over(w)),
        "min": lo,
        "max": hi,
        "median": F.percentile(v, F.lit(0.5)).over(w),
        "sum": F.sum(v).over(w),
        "count": m,
        "skew": skew,
    }


def rolling_other_columns(x: str, n: int, spec: SeriesSpec = BARS) -> dict[str, Column]:
    """Further rolling statistics over the row and up to n-1 earlier rows:
    bias-corrected excess kurtosis (NULL under four values or a constant
    frame), standard error of the mean as ``std / sqrt(m - 1)`` (NULL under
    two values), and the
    average rank of the row's value within its frame (ties share the mean
    rank)."""
    check_period(n, minimum=1)
    w = spec.trailing(n)
    v = F.col(x)
    m = F.count(v).over(w)
    g2 = F.kurtosis(v).over(w)
    kurt = F.when((m >= 4) & (F.max(v).over(w) != F.min(v).over(w)),
                  ((m + 1) * g2 + 6) * (m - 1) / ((m - 2) * (m - 3)))
    vals = F.collect_list(v).over(w)
    below = F.aggregate(vals, F.lit(0), lambda acc, e: acc + F.when(e < v, 1).otherwise(0))
    equal = F.aggregate(vals, F.lit(0), lambda acc, e: acc + F.when(e == v, 1).otherwise(0))
    return {
        "kurt": kurt,
        "sem": F.when(m >= 2, F.stddev_samp(v).over(w) / F.sqrt(m - 1)),
        "rank": F.when(v.isNotNull(), below + (equal + 1) / 2.0),
    }


def rolling_stats(df: DataFrame, x: str = "open", n: int = 60, spec: SeriesSpec = BARS, chunk_ms: int | None = None) -> DataFrame:
    """Rolling statistics of ``x``.  With ``chunk_ms`` each series is cut
    into time buckets of that width and evaluated per (key, bucket) with an
    exact halo of the previous n-1 rows, so one long or hot series is spread
    over many tasks; results are identical."""
    names = list(rolling_columns(x, n, spec))
    if chunk_ms is None:
        cols = rolling_columns(x, n, spec)
        return df.select(*spec.keys, spec.ts, *[c.alias(k) for k, c in cols.items()])
    from barwise.operators.chunks import chunked

    def build(rows, cspec, _pos):
        return rows.withColumns(rolling_columns(x, n, cspec))

    out = chunked(df.select(*spec.keys, spec.ts, x), spec, n - 1, chunk_ms, build)
    return out.select(*spec.keys, spec.ts, *names)


def daily_rolling(df: DataFrame, x: str = "open", n: int = 60, k: int = 5, spec: SeriesSpec = BARS) -> DataFrame:
    """Mean and sample deviation over n rows, and k-row change, with frames
    and lags restarting at each UTC date."""
    day = "_utc_day"
    dspec = spec.with_keys(day)
    w = dspec.trailing(n)
    d = df.withColumn(day, epoch_day(spec.ts))
    prev = F.lag(F.col(x), k).over(dspec.window())
    return d.select(
        *spec.keys,
        spec.ts,
        F.avg(x).over(w).alias(f"mean_{n}"),
        F.when(F.count(x).over(w) >= 2, F.stddev_samp(x).over(w)).alias(f"std_{n}"),
        (safe_div(F.col(x), prev) - 1).alias(f"pct_change_{k}"),
        (F.col(x) - prev).alias(f"diff_{k}"),
    )


PERIODS = (1, 5, 10, 60, 180)


def period_change_columns(
    price: str = "open",
    volume: str = "volume",
    trades: str = "number_of_trades",
    periods=PERIODS,
    spec: SeriesSpec = BARS,
) -> dict[str, Column]:
    w = spec.window()
    out: dict[str, Column] = {}
    for k in periods:
        out[f"pct_change_{k}"] = safe_div(F.col(price), F.lag(price, k).over(w)) - 1
    for k in periods:
        out[f"volume_diff_{k}"] = F.col(volume) - F.lag(volume, k).over(w)
    for k in periods:
        out[f"trades_diff_{k}"] = F.col(trades) - F.lag(trades, k).over(w)
    return out


def period_changes(df: DataFrame, periods=PERIODS, spec: SeriesSpec = BARS) -> DataFrame:
    cols = period_change_columns(periods=periods, spec=spec)
    return df.select(*spec.keys, spec.ts, *[c.alias(k) for k, c in cols.items()])
