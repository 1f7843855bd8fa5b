"""Indicator jobs built from native window expressions.

Each job reads the clean bars and computes its columns in one or two
``select`` layers over a single partitioning by coin, so Catalyst plans one
shuffle and one sort per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators import indicators as ind
from barwise.operators.series import BARS, masked
from barwise.plans.common import CLEAN_BARS_SQL, PRICES_ONLY, WITH_VOLUME, clean_bars

ANCHOR = "ORBXUSDT"


def _w(n: int) -> str:
    return f"(PARTITION BY coin ORDER BY ts ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


_RN = "row_number() OVER (PARTITION BY coin ORDER BY ts) - 1"


def _lag_sum_sql(x: str, weights: list[float]) -> str:
    terms = [f"{weights[0]} * {x}"] + [f"{weights[k]} * lag({x}, {k}) OVER o" for k in range(1, len(weights))]
    return " + ".join(terms)


# ---------------------------------------------------------------- averages


def ta_sma_wma_trima(spark: SparkSession, base_dir: str, n: int = 30) -> DataFrame:
    """Simple, weighted and triangular 30-row averages of the close."""
    b = clean_bars(spark, base_dir, PRICES_ONLY)
    m1, m2 = ind.trima_periods(n)
    r = ind.rn()
    d = b.select(
        "coin",
        "ts",
        r.alias("_rn"),
        ind.sma("close", n).alias("sma"),
        ind.wma("close", n).alias("wma"),
        masked(F.avg("close").over(BARS.trailing(m1)), r, m1 - 1).alias("_inner"),
    )
    return d.select(
        "coin",
        "ts",
        "sma",
        "wma",
        masked(F.avg("_inner").over(BARS.trailing(m2)), F.col("_rn"), n - 1).alias("trima"),
    )


TA_SMA_WMA_TRIMA_SQL = f"""WITH {CLEAN_BARS_SQL},
a AS (
  SELECT coin, ts, {_RN} AS rn,
    avg(close) OVER {_w(30)} AS sma30,
    ({_lag_sum_sql("close", [float(30 - k) for k in range(30)])}) / 465.0 AS wma30,
    CASE WHEN {_RN} >= 14 THEN avg(close) OVER {_w(15)} END AS inner15
  FROM clean WINDOW o AS (PARTITION BY coin ORDER BY ts)
)
SELECT coin, ts,
  CASE WHEN rn >= 29 THEN sma30 END AS sma,
  CASE WHEN rn >= 29 THEN wma30 END AS wma,
  CASE WHEN rn >= 29 THEN avg(inner15) OVER {_w(16)} END AS trima
FROM a"""


def ta_bbands(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """Bollinger bands of the close: 20-row simple mean and two population deviations."""
    b = clean_bars(spark, base_dir, PRICES_ONLY)
    cols = ind.bbands("close", n, 2.0, 2.0)
    return b.select("coin", "ts", *[c.alias(k) for k, c in cols.items()])


TA_BBANDS_SQL = f"""WITH {CLEAN_BARS_SQL},
a AS (
  SELECT coin, ts, {_RN} AS rn, avg(close) OVER {_w(20)} AS mid, var_pop(close) OVER {_w(20)} AS v
  FROM clean
)
SELECT coin, ts,
  CASE WHEN rn >= 19 THEN mid + 2 * (CASE WHEN v < 1e-8 THEN 0.0 ELSE sqrt(v) END) END AS upper,
  CASE WHEN rn >= 19 THEN mid END AS middle,
  CASE WHEN rn >= 19 THEN mid - 2 * (CASE WHEN v < 1e-8 THEN 0.0 ELSE sqrt(v) END) END AS lower
FROM a"""


def ta_midpoint_midprice(spark: SparkSession, base_dir: str, n: int = 14) -> DataFrame:
    """Midpoint of the close range and of the high-low range over 14 rows."""
    b = clean_bars(spark, base_dir, PRICES_ONLY)
    return b.select(
        "coin", "ts", ind.midpoint("close", n).alias("midpoint"), ind.midprice("high", "low", n).alias("midprice")
    )


TA_MIDPOINT_MIDPRICE_SQL = f"""WITH {CLEAN_BARS_SQL}
SELECT coin, ts,
  CASE WHEN {_RN} >= 13 THEN (max(close) OVER {_w(14)} + min(close) OVER {_w(14)}) / 2 END AS midpoint,
  CASE WHEN {_RN} >= 13 THEN (max(high) OVER {_w(14)} + min(low) OVER {_w(14)}) / 2 END AS midprice
FROM clean"""


def ta_apo_ppo(spark: SparkSession, base_dir: str) -> DataFrame:
    """Absolute and percentage price oscillators of 12- and 26-row simple averages."""
    b = clean_bars(spark, base_dir, PRICES_ONLY)
    return b.select("coin", "ts", *[c.alias(k) for k, c in ind.apo_ppo("close", 12, 26).items()])


TA_APO_PPO_SQL = f"""WITH {CLEAN_BARS_SQL},
a AS (SELECT coin, ts, {_RN} AS rn, avg(close) OVER {_w(12)} AS f, avg(close) OVER {_w(26)} AS s FROM clean)
SELECT coin, ts,
  CASE WHEN rn >= 25 THEN f - s END AS apo,
  CASE WHEN rn >= 25 THEN CASE WHEN s = 0 THEN 0.0 ELSE 100 * (f - s) / s END END AS ppo
FROM a"""


# ---------------------------------------------------------------- oscillators


def ta_aroon(spark: SparkSession, base_dir: str, n: int = 14) -> DataFrame:
    """Aroon down, up and oscillator over 14 rows (latest extreme wins ties)."""
    b = clean_bars(spark, base_dir, PRICES_ONLY)
    return b.select("coin", "ts", *[c.alias(k) for k, c in ind.aroon("high", "low", n).items()])


TA_AROON_SQL = f"""WITH {CLEAN_BARS_SQL},
a AS (SELECT coin, ts, high, low, {_RN} AS rn FROM clean),
b AS (
  SELECT coin, ts, rn,
    arg_max(rn, (high, rn)) OVER {_w(15)} AS hp,
    arg_max(rn, (-low, rn)) OVER {_w(15)} AS lp
  FROM a
)
SELECT coin, ts,
  CASE WHEN rn >= 14 THEN 100.0 * (14 - (rn - lp)) / 14 END AS aroon_down,
  CASE WHEN rn >= 14 THEN 100.0 * (14 - (rn - hp)) / 14 END AS aroon_up,
  CASE WHEN rn >= 14 THEN 100.0 * (14 - (rn - hp)) / 14 - 100.0 * (14 - (rn - lp)) / 14 END AS aroon_osc
FROM b"""


def ta_bop_cci_willr(spark: SparkSession, base_dir: str, n: int = 14) -> DataFrame:
    """Balance of power, 14-row commodity channel index and Williams %R."""
    b = clean_bars(spark, base_dir, PRICES_ONLY)
    return b.select(
        "coin",
        "ts",
        ind.bop().alias("bop"),
        ind.cci(n=n).alias("cci"),
        ind.willr(n=n).alias("willr"),
    )


TA_BOP_CCI_WILLR_SQL = f"""WITH {CLEAN_BARS_SQL},
a AS (SELECT *, (high + low + close) / 3 AS tp, {_RN} AS rn FROM clean),
b AS (
  SELECT *, avg(tp) OVER {_w(14)} AS m, list(tp) OVER {_w(14)} AS tps,
    max(high) OVER {_w(14)} AS hh, min(low) OVER {_w(14)} AS ll
  FROM a
),
c AS (SELECT *, list_avg(list_transform(tps, lambda v: abs(v - m))) AS md FROM b)
SELECT coin, ts,
  CASE WHEN high - low < 1e-8 THEN 0.0 ELSE (close - open) / (high - low) END AS bop,
  CASE WHEN rn >= 13 THEN CASE WHEN md = 0 THEN 0.0 ELSE (tp - m) / (0.015 * md) END END AS cci,
  CASE WHEN rn >= 13 THEN CASE WHEN hh - ll < 1e-8 THEN 0.0 ELSE -100 * (hh - close) / (hh - ll) END END AS willr
FROM c"""


def ta_momentum(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Momentum and rate-of-change measures of the close over 10 rows."""
    b = clean_bars(spark, base_dir, PRICES_ONLY)
    return b.select("coin", "ts", *[c.alias(k) for k, c in ind.momentum("close", n).items()])


TA_MOMENTUM_SQL = f"""WITH {CLEAN_BARS_SQL},
a AS (SELECT coin, ts, close AS x, lag(close, 10) OVER (PARTITION BY coin ORDER BY ts) AS p, {_RN} AS rn FROM clean)
SELECT coin, ts,
  CASE WHEN rn >= 10 THEN x - p END AS mom,
  CASE WHEN rn >= 10 THEN CASE WHEN p = 0 THEN 0.0 ELSE 100 * (x / p - 1) END END AS roc,
  CASE WHEN rn >= 10 THEN CASE WHEN p = 0 THEN 0.0 ELSE (x - p) / p END END AS rocp,
  CASE WHEN rn >= 10 THEN CASE WHEN p = 0 THEN 0.0 ELSE x / p END END AS rocr,
  CASE WHEN rn >= 10 THEN CASE WHEN p = 0 THEN 0.0 ELSE 100 * x / p END END AS rocr100
FROM a"""


def ta_regression(spark: SparkSession, base_dir: str, n: int = 14) -> DataFrame:
    """14-row least-squares line of the close: end value, slope, intercept, angle and forecast."""
    b = clean_bars(spark, base_dir, PRICES_ONLY)
    return b.select("coin", "ts", *[c.alias(k) for k, c in ind.linear_regression("close", n).items()])


TA_REGRESSION_SQL = f"""WITH {CLEAN_BARS_SQL},
a AS (
  SELECT coin, ts, {_RN} AS rn, sum(close) OVER {_w(14)} AS sy,
    ({_lag_sum_sql("close", [float(13 - k) for k in range(14)])}) AS sxy
  FROM clean WINDOW o AS (PARTITION BY coin ORDER BY ts)
),
b AS (SELECT *, (14 * sxy - 91.0 * sy) / (14 * 819.0 - 91.0 * 91.0) AS m FROM a),
c AS (SELECT *, (sy - m * 91.0) / 14 AS b0 FROM b)
SELECT coin, ts,
  CASE WHEN rn >= 13 THEN b0 + m * 13 END AS linearreg,
  CASE WHEN rn >= 13 THEN m END AS slope,
  CASE WHEN rn >= 13 THEN b0 END AS intercept,
  CASE WHEN rn >= 13 THEN degrees(atan(m)) END AS angle,
  CASE WHEN rn >= 13 THEN b0 + m * 14 END AS tsf
FROM c"""


def ta_rolling_extremes(spark: SparkSession, base_dir: str, n: int = 30) -> DataFrame:
    """30-row maximum, minimum, their row positions and the sum of the close."""
    b = clean_bars(spark, base_dir, PRICES_ONLY)
    return b.select("coin", "ts", *[c.alias(k) for k, c in ind.rolling_extremes("close", n).items()])


TA_ROLLING_EXTREMES_SQL = f"""WITH {CLEAN_BARS_SQL},
a AS (SELECT coin, ts, close, {_RN} AS rn FROM clean)
SELECT coin, ts,
  CASE WHEN rn >= 29 THEN max(close) OVER {_w(30)} END AS max,
  CASE WHEN rn >= 29 THEN min(close) OVER {_w(30)} END AS min,
  CASE WHEN rn >= 29 THEN arg_max(rn, (close, rn)) OVER {_w(30)} END AS maxindex,
  CASE WHEN rn >= 29 THEN arg_max(rn, (-close, rn)) OVER {_w(30)} END AS minindex,
  CASE WHEN rn >= 29 THEN sum(close) OVER {_w(30)} END AS sum
FROM a"""


def ta_stddev_var(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """5-row population deviation (0 under 1e-8 variance) and variance of the close."""
    b = clean_bars(spark, base_dir, PRICES_ONLY)
    v = ind.var_pop("close", n)
    return b.select("coin", "ts", ind.stddev_guarded(v, 1.0).alias("stddev"), v.alias("var"))


TA_STDDEV_VAR_SQL = f"""WITH {CLEAN_BARS_SQL},
a AS (SELECT coin, ts, {_RN} AS rn, var_pop(close) OVER {_w(5)} AS v FROM clean)
SELECT coin, ts,
  CASE WHEN rn >= 4 THEN CASE WHEN v < 1e-8 THEN 0.0 ELSE sqrt(v) END END AS stddev,
  CASE WHEN rn >= 4 THEN v END AS var
FROM a"""


def ta_mfi(spark: SparkSession, base_dir: str, n: int = 14) -> DataFrame:
    """14-row money flow index from typical price and volume."""
    b = clean_bars(spark, base_dir, WITH_VOLUME)
    d = b.select("coin", "ts", *[c.alias(k) for k, c in ind.mfi_inputs().items()])
    return d.select("coin", "ts", ind.mfi(n=n).alias("mfi"))


TA_MFI_SQL = f"""WITH {CLEAN_BARS_SQL},
a AS (SELECT coin, ts, (high + low + close) / 3 AS tp, coalesce(volume, 0.0) AS v, {_RN} AS rn FROM clean),
b AS (
  SELECT coin, ts, rn,
    CASE WHEN tp > lag(tp) OVER o THEN tp * v ELSE 0.0 END AS pf,
    CASE WHEN tp < lag(tp) OVER o THEN tp * v ELSE 0.0 END AS nf
  FROM a WINDOW o AS (PARTITION BY coin ORDER BY ts)
),
c AS (SELECT coin, ts, rn, sum(pf) OVER {_w(14)} AS p, sum(nf) OVER {_w(14)} AS m FROM b)
SELECT coin, ts, CASE WHEN rn >= 14 THEN CASE WHEN p + m < 1 THEN 0.0 ELSE 100 * p / (p + m) END END AS mfi
FROM c"""


def ta_ultosc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ultimate oscillator over 7, 14 and 28 rows."""
    b = clean_bars(spark, base_dir, PRICES_ONLY)
    d = b.select("coin", "ts", *[c.alias(k) for k, c in ind.ultosc_inputs().items()])
    return d.select("coin", "ts", ind.ultosc(7, 14, 28).alias("ultosc"))


TA_ULTOSC_SQL = f"""WITH {CLEAN_BARS_SQL},
a AS (
  SELECT coin, ts, {_RN} AS rn,
    close - least(low, lag(close) OVER o) AS bp,
    greatest(high, lag(close) OVER o) - least(low, lag(close) OVER o) AS tr
  FROM clean WINDOW o AS (PARTITION BY coin ORDER BY ts)
),
b AS (
  SELECT coin, ts, rn,
    CASE WHEN sum(tr) OVER {_w(7)} = 0 THEN 0.0 ELSE sum(bp) OVER {_w(7)} / sum(tr) OVER {_w(7)} END AS a7,
    CASE WHEN sum(tr) OVER {_w(14)} = 0 THEN 0.0 ELSE sum(bp) OVER {_w(14)} / sum(tr) OVER {_w(14)} END AS a14,
    CASE WHEN sum(tr) OVER {_w(28)} = 0 THEN 0.0 ELSE sum(bp) OVER {_w(28)} / sum(tr) OVER {_w(28)} END AS a28
  FROM a
)
SELECT coin, ts, CASE WHEN rn >= 28 THEN 100 * (4 * a7 + 2 * a14 + a28) / 7 END AS ultosc FROM b"""


# ---------------------------------------------------------------- vs anchor


def beta_correl_frame(bars: DataFrame, anchor: str = ANCHOR, beta_n: int = 5, correl_n: int = 30) -> DataFrame:
    """Each coin against the anchor coin on the times both have a bar: beta
    of returns over ``beta_n`` return pairs and correlation of closes over
    ``correl_n`` rows.  The anchor is one series, so its side of the join
    grows only with the span; AQE picks a broadcast when its measured size
    allows."""
    a = bars.filter(F.col("coin") == F.lit(anchor)).select("ts", F.col("close").alias("x"))
    d = bars.select("coin", "ts", F.col("close").alias("y")).join(a, on="ts", how="inner")
    d = d.select("coin", "ts", "x", "y", ind.one_row_return("x").alias("rx"), ind.one_row_return("y").alias("ry"))
    return d.select("coin", "ts", ind.beta("rx", "ry", beta_n).alias("beta"), ind.correl("x", "y", correl_n).alias("correl"))


def ta_beta_correl(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per coin against the anchor coin on common times: 5-row beta of returns and 30-row correlation of closes."""
    return beta_correl_frame(clean_bars(spark, base_dir, PRICES_ONLY))


TA_BETA_CORREL_SQL = f"""WITH {CLEAN_BARS_SQL},
j AS (
  SELECT c.coin, c.ts, c.close AS y, a.close AS x
  FROM clean c JOIN clean a ON a.ts = c.ts AND a.coin = '{ANCHOR}'
),
r AS (
  SELECT coin, ts, x, y, {_RN} AS rn,
    CASE WHEN lag(x) OVER o = 0 THEN 0.0 ELSE (x - lag(x) OVER o) / lag(x) OVER o END AS rx,
    CASE WHEN lag(y) OVER o = 0 THEN 0.0 ELSE (y - lag(y) OVER o) / lag(y) OVER o END AS ry
  FROM j WINDOW o AS (PARTITION BY coin ORDER BY ts)
),
s AS (
  SELECT coin, ts, rn,
    sum(rx) OVER {_w(5)} AS sx, sum(ry) OVER {_w(5)} AS sy,
    sum(rx * ry) OVER {_w(5)} AS sxy, sum(rx * rx) OVER {_w(5)} AS sxx,
    var_pop(x) OVER {_w(30)} AS vx, var_pop(y) OVER {_w(30)} AS vy, covar_pop(x, y) OVER {_w(30)} AS cxy
  FROM r
)
SELECT coin, ts,
  CASE WHEN rn >= 5 THEN CASE WHEN 5 * sxx - sx * sx = 0 THEN 0.0 ELSE (5 * sxy - sx * sy) / (5 * sxx - sx * sx) END END AS beta,
  CASE WHEN rn >= 29 THEN CASE WHEN vx * vy < 1e-8 THEN 0.0 ELSE cxy / sqrt(vx * vy) END END AS correl
FROM s"""


# ---------------------------------------------------------------- candles


def candle_doji(spark: SparkSession, base_dir: str) -> DataFrame:
    """100 where the body is at most a tenth of the mean range of the ten previous bars, else 0."""
    b = clean_bars(spark, base_dir, PRICES_ONLY)
    return b.select("coin", "ts", ind.doji().alias("doji"))


CANDLE_DOJI_SQL = f"""WITH {CLEAN_BARS_SQL},
a AS (
  SELECT coin, ts, abs(close - open) AS body, {_RN} AS rn,
    avg(high - low) OVER (PARTITION BY coin ORDER BY ts ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS ar
  FROM clean
)
SELECT coin, ts, CAST(CASE WHEN rn >= 10 THEN CASE WHEN body <= 0.1 * ar THEN 100 ELSE 0 END END AS INTEGER) AS doji
FROM a"""


# ---------------------------------------------------------------- candle patterns


def candle_patterns_one_bar(spark: SparkSession, base_dir: str, chunk_ms: int | None = None) -> DataFrame:
    """Single-candle patterns (hammer, hanging man, marubozu, spinning top,
    long and short lines, doji variants and others) as -100, 0 or 100."""
    from barwise.operators import candles

    return candles.patterns(clean_bars(spark, base_dir, PRICES_ONLY), candles.pattern_names({1}), chunk_ms=chunk_ms)


def candle_patterns_two_bar(spark: SparkSession, base_dir: str, chunk_ms: int | None = None) -> DataFrame:
    """Two-candle patterns (engulfing, harami, piercing, dark cloud, kicking,
    counterattack, necks and others)."""
    from barwise.operators import candles

    return candles.patterns(clean_bars(spark, base_dir, PRICES_ONLY), candles.pattern_names({2}), chunk_ms=chunk_ms)


def candle_patterns_multi_bar(spark: SparkSession, base_dir: str, chunk_ms: int | None = None) -> DataFrame:
    """Three- to five-candle patterns (stars, three soldiers and crows, three
    methods, breakaway, hikkake and others); hikkake confirmations are
    +-200."""
    from barwise.operators import candles

    return candles.patterns(clean_bars(spark, base_dir, PRICES_ONLY), candles.pattern_names({3, 4, 5}), chunk_ms=chunk_ms)
