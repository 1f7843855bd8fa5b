"""Feature jobs: rolling statistics, period changes, gap filling, basket beta
and the moving-average crossover flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators import grid
from barwise.operators import rolling
from barwise.operators.series import BARS, masked
from barwise.plans.common import CLEAN_BARS_SQL, PRICES_ONLY, WITH_TRADES, clean_bars

# ---------------------------------------------------------------- rolling


def rolling_window_stats(spark: SparkSession, base_dir: str, n: int = 60, chunk_ms: int | None = None) -> DataFrame:
    """Rolling statistics of the open over the row and up to n-1 earlier
    rows of each coin, from the first row on.  ``chunk_ms`` spreads each
    coin's history over time-bucket chunks (see ``operators.chunks``)."""
    return rolling.rolling_stats(clean_bars(spark, base_dir, PRICES_ONLY), "open", n, chunk_ms=chunk_ms)


ROLLING_WINDOW_STATS_SQL = f"""WITH {CLEAN_BARS_SQL}
SELECT coin, ts,
  avg(open) OVER w AS mean,
  CASE WHEN count(open) OVER w >= 2 THEN var_samp(open) OVER w END AS var,
  CASE WHEN count(open) OVER w >= 2 THEN stddev_samp(open) OVER w END AS std,
  min(open) OVER w AS min, max(open) OVER w AS max,
  quantile_cont(open, 0.5) OVER w AS median,
  sum(open) OVER w AS sum, count(open) OVER w AS count,
  CASE WHEN count(open) OVER w < 3 THEN NULL
       WHEN min(open) OVER w = max(open) OVER w THEN 0.0
       ELSE skewness(open) OVER w END AS skew
FROM clean
WINDOW w AS (PARTITION BY coin ORDER BY ts ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)"""


def daily_rolling_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, deviation and 5-row change of the open with frames restarting
    at each UTC date."""
    return rolling.daily_rolling(clean_bars(spark, base_dir, PRICES_ONLY), "open", 60, 5)


DAILY_ROLLING_STATS_SQL = f"""WITH {CLEAN_BARS_SQL},
d AS (SELECT *, CAST(ts AS DATE) AS day FROM clean)
SELECT coin, ts,
  avg(open) OVER w AS mean_60,
  CASE WHEN count(open) OVER w >= 2 THEN stddev_samp(open) OVER w END AS std_60,
  CASE WHEN lag(open, 5) OVER p <> 0 THEN open / lag(open, 5) OVER p - 1 END AS pct_change_5,
  open - lag(open, 5) OVER p AS diff_5
FROM d
WINDOW w AS (PARTITION BY coin, day ORDER BY ts ROWS BETWEEN 59 PRECEDING AND CURRENT ROW),
       p AS (PARTITION BY coin, day ORDER BY ts)"""


def period_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relative price change and absolute volume and trade-count changes over
    1, 5, 10, 60 and 180 rows."""
    return rolling.period_changes(clean_bars(spark, base_dir, WITH_TRADES))


def _period_changes_sql() -> str:
    cols = []
    for k in rolling.PERIODS:
        cols.append(f"CASE WHEN lag(open, {k}) OVER w <> 0 THEN open / lag(open, {k}) OVER w - 1 END AS pct_change_{k}")
    for k in rolling.PERIODS:
        cols.append(f"volume - lag(volume, {k}) OVER w AS volume_diff_{k}")
    for k in rolling.PERIODS:
        cols.append(f"number_of_trades - lag(number_of_trades, {k}) OVER w AS trades_diff_{k}")
    return (
        f"WITH {CLEAN_BARS_SQL}\nSELECT coin, ts,\n  "
        + ",\n  ".join(cols)
        + "\nFROM clean WINDOW w AS (PARTITION BY coin ORDER BY ts)"
    )


PERIOD_CHANGES_SQL = _period_changes_sql()


# ---------------------------------------------------------------- grid fills


def gap_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forward fill and linear interpolation (by row) of each coin's open on
    the common time grid."""
    g = grid.align_grid(clean_bars(spark, base_dir, PRICES_ONLY), values=("open",))
    return grid.gap_fill(g, "open")


GRID_SQL = f"""{CLEAN_BARS_SQL},
times AS (SELECT DISTINCT ts FROM clean), coins AS (SELECT DISTINCT coin FROM clean),
grid AS (
  SELECT c.coin, t.ts, b.open AS x
  FROM coins c CROSS JOIN times t LEFT JOIN clean b ON b.coin = c.coin AND b.ts = t.ts
)"""

GAP_FILL_SQL = f"""WITH {GRID_SQL},
g AS (SELECT *, row_number() OVER (PARTITION BY coin ORDER BY ts) AS rn FROM grid),
n AS (
  SELECT *,
    last_value(x IGNORE NULLS) OVER (PARTITION BY coin ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
    last_value(CASE WHEN x IS NOT NULL THEN rn END IGNORE NULLS) OVER (PARTITION BY coin ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pp,
    first_value(x IGNORE NULLS) OVER (PARTITION BY coin ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv,
    first_value(CASE WHEN x IS NOT NULL THEN rn END IGNORE NULLS) OVER (PARTITION BY coin ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS np
  FROM g
)
SELECT coin, ts, x, pv AS ffill,
  CASE WHEN x IS NOT NULL THEN x WHEN pv IS NULL THEN NULL WHEN nv IS NULL THEN pv
       ELSE pv + (nv - pv) * (rn - pp) / (np - pp) END AS interp
FROM n"""


# ---------------------------------------------------------------- basket beta


def basket_beta_frame(bars: DataFrame, n: int = 60) -> DataFrame:
    """60-row beta of each coin's forward-filled open returns against the
    returns of the all-coin mean price, on the common grid."""
    g = grid.align_grid(bars, values=("open",))
    basket = grid.basket_average(bars).select("ts", F.col("basket_price").alias("bx"))
    d = g.join(basket, on="ts", how="left")
    w = BARS.window()
    d = d.withColumns(
        {
            "y": grid.forward_fill("open"),
            "rn": F.row_number().over(w) - 1,
        }
    )
    d = d.withColumn("first_rn", F.min(F.when(F.col("y").isNotNull(), F.col("rn"))).over(BARS.whole()))
    py = F.lag("y").over(w)
    px = F.lag("bx").over(w)
    d = d.withColumns(
        {
            "ry": F.when(py == 0, F.lit(0.0)).otherwise((F.col("y") - py) / py),
            "rx": F.when(px == 0, F.lit(0.0)).otherwise((F.col("bx") - px) / px),
        }
    )
    wn = BARS.trailing(n)
    sx = F.sum("rx").over(wn)
    sy = F.sum("ry").over(wn)
    sxy = F.sum(F.col("rx") * F.col("ry")).over(wn)
    sxx = F.sum(F.col("rx") * F.col("rx")).over(wn)
    den = F.lit(n) * sxx - sx * sx
    beta = F.when(F.abs(den) < 1e-8, F.lit(0.0)).otherwise((F.lit(n) * sxy - sx * sy) / den)
    return d.select("coin", "ts", F.when(F.col("rn") >= F.col("first_rn") + n, beta).alias("beta_avg"))


def basket_beta(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per coin, 60-row beta of its forward-filled returns against the all-coin basket's returns."""
    return basket_beta_frame(clean_bars(spark, base_dir, PRICES_ONLY))


BASKET_BETA_SQL = f"""WITH {GRID_SQL},
basket AS (SELECT ts, avg(open) AS bx FROM clean GROUP BY ts),
g AS (
  SELECT grid.coin, grid.ts, basket.bx,
    last_value(grid.x IGNORE NULLS) OVER (PARTITION BY grid.coin ORDER BY grid.ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS y,
    row_number() OVER (PARTITION BY grid.coin ORDER BY grid.ts) - 1 AS rn
  FROM grid JOIN basket ON basket.ts = grid.ts
),
r AS (
  SELECT *, min(CASE WHEN y IS NOT NULL THEN rn END) OVER (PARTITION BY coin) AS first_rn,
    CASE WHEN lag(y) OVER o = 0 THEN 0.0 ELSE (y - lag(y) OVER o) / lag(y) OVER o END AS ry,
    CASE WHEN lag(bx) OVER o = 0 THEN 0.0 ELSE (bx - lag(bx) OVER o) / lag(bx) OVER o END AS rx
  FROM g WINDOW o AS (PARTITION BY coin ORDER BY ts)
),
s AS (
  SELECT coin, ts, rn, first_rn,
    sum(rx) OVER w AS sx, sum(ry) OVER w AS sy, sum(rx * ry) OVER w AS sxy, sum(rx * rx) OVER w AS sxx
  FROM r WINDOW w AS (PARTITION BY coin ORDER BY ts ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
)
SELECT coin, ts,
  CASE WHEN rn >= first_rn + 60 THEN
    CASE WHEN abs(60 * sxx - sx * sx) < 1e-8 THEN 0.0 ELSE (60 * sxy - sx * sy) / (60 * sxx - sx * sx) END
  END AS beta_avg
FROM s"""


# ---------------------------------------------------------------- crossover


def sma_cross_frame(bars: DataFrame, fast: int = 60, slow: int = 180, keep: int = 1440, price: str = "open") -> DataFrame:
    """Whether the fast average is above the slow one, on each coin's latest
    ``keep`` rows, with buy and sell crossings.  No signal is given until
    both averages exist (the crossing is not computed from zero-filled
    averages)."""
    w = BARS.window()
    rn = F.row_number().over(w) - 1
    d = bars.select(
        "coin",
        "ts",
        masked(F.avg(price).over(BARS.trailing(fast)), rn, fast - 1).alias("fast"),
        masked(F.avg(price).over(BARS.trailing(slow)), rn, slow - 1).alias("slow"),
        rn.alias("rn"),
        F.count(F.lit(1)).over(BARS.whole()).alias("cnt"),
    )
    d = d.withColumn("cross", F.col("fast") > F.col("slow"))
    kept = d.filter(F.col("rn") >= F.col("cnt") - keep)
    prev = F.lag("cross").over(w)
    return kept.select(
        "coin",
        "ts",
        "cross",
        F.coalesce(~prev & F.col("cross"), F.lit(False)).alias("buy"),
        F.coalesce(prev & ~F.col("cross"), F.lit(False)).alias("sell"),
    )


def sma_cross(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per coin, on its latest 1440 bars: whether the 60-row mean is above the 180-row mean, with crossings."""
    return sma_cross_frame(clean_bars(spark, base_dir, PRICES_ONLY))


SMA_CROSS_SQL = f"""WITH {CLEAN_BARS_SQL},
a AS (
  SELECT coin, ts,
    row_number() OVER o - 1 AS rn, count(*) OVER (PARTITION BY coin) AS cnt,
    CASE WHEN row_number() OVER o >= 60 THEN avg(open) OVER (PARTITION BY coin ORDER BY ts ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) END AS fast,
    CASE WHEN row_number() OVER o >= 180 THEN avg(open) OVER (PARTITION BY coin ORDER BY ts ROWS BETWEEN 179 PRECEDING AND CURRENT ROW) END AS slow
  FROM clean WINDOW o AS (PARTITION BY coin ORDER BY ts)
),
k AS (SELECT coin, ts, fast > slow AS above FROM a WHERE rn >= cnt - 1440)
SELECT coin, ts, above AS "cross",
  coalesce(NOT lag(above) OVER o AND above, false) AS buy,
  coalesce(lag(above) OVER o AND NOT above, false) AS sell
FROM k WINDOW o AS (PARTITION BY coin ORDER BY ts)"""
