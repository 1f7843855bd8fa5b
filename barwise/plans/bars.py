"""Jobs over bars: ingest, loading, validation, reshaping, resampling, joins
and element-wise transforms."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.config import workspace_path
from barwise.functions import mathfn, prices
from barwise.functions.guards import safe_div, ts_from_millis
from barwise.operators import bars as bar_ops
from barwise.operators import grid
from barwise.operators.rolling import period_change_columns
from barwise.plans.common import CLEAN_BARS_SQL, PRICES_ONLY, WITH_QUOTE, WITH_TRADES, clean_bars, raw_klines
from barwise.sources import klines as kl
from barwise.sources import tables

# ---------------------------------------------------------------- ingest


def ingest_klines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resolve versions, clean, validate and write the clean bar table and the
    quarantine, both partitioned by UTC date; return the clean table as
    written."""
    clean_path = workspace_path(spark, base_dir, "clean_bars")
    quarantine_path = workspace_path(spark, base_dir, "klines_quarantine")
    kl.write_clean_and_quarantine(raw_klines(spark, base_dir), clean_path, quarantine_path)
    return spark.read.parquet(clean_path).where("ts is not null").select(
        "coin", "ts", *kl.PRICE_COLS, *kl.MEASURE_COLS, "number_of_trades", "loaded_at"
    )


INGEST_KLINES_SQL = f"""WITH {CLEAN_BARS_SQL}
SELECT coin, ts, open, high, low, close, volume, quote_volume, taker_buy_base_volume,
       taker_buy_quote_volume, number_of_trades, loaded_at FROM clean"""


def load_bars_range(spark: SparkSession, base_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Clean bars whose UTC date lies in an optional inclusive range.

    The range is applied to the raw ``open_time`` before version resolution
    (all versions of a bar share its open_time), so it reaches the parquet
    scan as a pushed filter."""
    raw = raw_klines(spark, base_dir).filter(kl.date_range_filter(start_date, end_date))
    return kl.clean_bars_from(raw, WITH_TRADES).select(
        "coin", "ts", "open", "high", "low", "close", "volume", "number_of_trades"
    )


def load_bars_from_second_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """``load_bars_range`` from the day after the earliest bar, open-ended."""
    first_ms = raw_klines(spark, base_dir).agg(F.min("open_time")).first()[0]
    if first_ms is None:  # no bars
        return load_bars_range(spark, base_dir)
    start = dt.datetime.fromtimestamp(first_ms / 1000, tz=dt.timezone.utc).date() + dt.timedelta(days=1)
    return load_bars_range(spark, base_dir, start_date=start, end_date=None)


LOAD_BARS_RANGE_SQL = f"""WITH {CLEAN_BARS_SQL}
SELECT coin, ts, open, high, low, close, volume, number_of_trades FROM clean
WHERE CAST(ts AS DATE) >= (SELECT CAST(epoch_ms(min(open_time)) AS DATE) + 1 FROM klines)"""


# ---------------------------------------------------------------- validate


def validate_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-coin health of the raw series: repeats, non-finite prices, null
    measures, misaligned times, time range and missing minutes."""
    raw = raw_klines(spark, base_dir)
    nonfinite = None
    for c in kl.PRICE_COLS:
        cond = F.isnan(c) | (F.abs(F.col(c)) == F.lit(float("inf")))
        nonfinite = cond if nonfinite is None else (nonfinite | cond)
    misaligned = ((F.col("open_time") % 60000) != 0) | (F.col("close_time") != F.col("open_time") + 59999)
    per_time = raw.groupBy("coin", "open_time").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.coalesce(nonfinite, F.lit(False)), 1).otherwise(0)).alias("nonfinite"),
        F.sum(F.when(F.col("volume").isNull() | F.col("number_of_trades").isNull(), 1).otherwise(0)).alias("nullm"),
        F.sum(F.when(F.coalesce(misaligned, F.lit(False)), 1).otherwise(0)).alias("misaligned"),
    )
    per_coin = per_time.groupBy("coin").agg(
        F.sum("n").alias("rows"),
        F.count("open_time").alias("distinct_times"),
        F.sum(F.when(F.col("n") > 1, 1).otherwise(0)).cast("long").alias("duplicate_times"),
        F.sum("nonfinite").cast("long").alias("nonfinite_rows"),
        F.sum("nullm").cast("long").alias("null_measure_rows"),
        F.min("open_time").alias("_first"),
        F.max("open_time").alias("_last"),
        F.sum("misaligned").cast("long").alias("misaligned_rows"),
    )
    return per_coin.select(
        "coin",
        F.col("rows").cast("long").alias("rows"),
        "distinct_times",
        "duplicate_times",
        "nonfinite_rows",
        "null_measure_rows",
        ts_from_millis("_first").alias("first_ts"),
        ts_from_millis("_last").alias("last_ts"),
        (F.floor((F.col("_last") - F.col("_first")) / 60000).cast("long") + 1 - F.col("distinct_times")).alias(
            "missing_minutes"
        ),
        "misaligned_rows",
        ((F.col("duplicate_times") == 0) & (F.col("nonfinite_rows") == 0) & (F.col("misaligned_rows") == 0)).alias(
            "passes"
        ),
    )


VALIDATE_SERIES_SQL = """
WITH per_time AS (
  SELECT coin, open_time, count(*) AS n,
    sum(CASE WHEN CAST(open AS VARCHAR) IN ('nan', '-nan', 'inf', '-inf')
              OR CAST(high AS VARCHAR) IN ('nan', '-nan', 'inf', '-inf')
              OR CAST(low AS VARCHAR) IN ('nan', '-nan', 'inf', '-inf')
              OR CAST(close AS VARCHAR) IN ('nan', '-nan', 'inf', '-inf') THEN 1 ELSE 0 END) AS nonfinite,
    sum(CASE WHEN volume IS NULL OR number_of_trades IS NULL THEN 1 ELSE 0 END) AS nullm,
    sum(CASE WHEN open_time % 60000 <> 0 OR close_time <> open_time + 59999 THEN 1 ELSE 0 END) AS misaligned
  FROM klines GROUP BY coin, open_time
), per_coin AS (
  SELECT coin, sum(n) AS rows, count(open_time) AS distinct_times,
    sum(CASE WHEN n > 1 THEN 1 ELSE 0 END) AS duplicate_times,
    sum(nonfinite) AS nonfinite_rows, sum(nullm) AS null_measure_rows,
    min(open_time) AS f, max(open_time) AS l, sum(misaligned) AS misaligned_rows
  FROM per_time GROUP BY coin
)
SELECT coin, CAST(rows AS BIGINT) AS rows, CAST(distinct_times AS BIGINT) AS distinct_times,
  CAST(duplicate_times AS BIGINT) AS duplicate_times, CAST(nonfinite_rows AS BIGINT) AS nonfinite_rows,
  CAST(null_measure_rows AS BIGINT) AS null_measure_rows,
  epoch_ms(f) AS first_ts, epoch_ms(l) AS last_ts,
  CAST(floor((l - f) / 60000) AS BIGINT) + 1 - distinct_times AS missing_minutes,
  CAST(misaligned_rows AS BIGINT) AS misaligned_rows,
  duplicate_times = 0 AND nonfinite_rows = 0 AND misaligned_rows = 0 AS passes
FROM per_coin"""


# ---------------------------------------------------------------- arithmetic


def column_arithmetic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product and ratio columns; a zero or missing divisor gives NULL."""
    b = clean_bars(spark, base_dir, WITH_QUOTE)
    return b.select(
        "coin",
        "ts",
        (F.col("close") * F.col("volume")).alias("close_times_volume"),
        safe_div("quote_volume", "volume").alias("quote_by_volume"),
    )


COLUMN_ARITHMETIC_SQL = f"""WITH {CLEAN_BARS_SQL}
SELECT coin, ts, close * volume AS close_times_volume,
  CASE WHEN volume <> 0 THEN quote_volume / volume END AS quote_by_volume
FROM clean"""


def vector_math(spark: SparkSession, base_dir: str) -> DataFrame:
    """Element-wise maths of bar values and of the one-bar return r; NULL
    outside each function's domain."""
    b = clean_bars(spark, base_dir, PRICES_ONLY)
    r = period_change_columns(periods=(1,))["pct_change_1"]
    b = b.withColumn("r", r)
    return b.select("coin", "ts", *[c.alias(k) for k, c in mathfn.vector_math_columns("close", "open", "r").items()])


def _finite_sql(expr: str) -> str:
    return f"CASE WHEN CAST(({expr}) AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf') THEN ({expr}) END"


VECTOR_MATH_SQL = f"""WITH {CLEAN_BARS_SQL},
r AS (
  SELECT coin, ts, open, close,
    CASE WHEN lag(open) OVER w <> 0 THEN open / lag(open) OVER w - 1 END AS x
  FROM clean WINDOW w AS (PARTITION BY coin ORDER BY ts)
)
SELECT coin, ts,
  {_finite_sql("close + open")} AS add, {_finite_sql("close - open")} AS sub,
  {_finite_sql("close * open")} AS mult,
  CASE WHEN open <> 0 THEN {_finite_sql("close / open")} END AS div,
  CASE WHEN x BETWEEN -1 AND 1 THEN acos(x) END AS acos,
  CASE WHEN x BETWEEN -1 AND 1 THEN asin(x) END AS asin,
  atan(x) AS atan, cos(x) AS cos, sin(x) AS sin, {_finite_sql("tan(x)")} AS tan,
  {_finite_sql("cosh(x)")} AS cosh, {_finite_sql("sinh(x)")} AS sinh, tanh(x) AS tanh,
  CAST(ceil(x) AS DOUBLE) AS ceil, CAST(floor(x) AS DOUBLE) AS floor,
  {_finite_sql("exp(x)")} AS exp,
  CASE WHEN x > 0 THEN ln(x) END AS ln,
  CASE WHEN x > 0 THEN log10(x) END AS log10,
  CASE WHEN x >= 0 THEN sqrt(x) END AS sqrt
FROM r"""


def ta_price_transforms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average, median, typical and weighted-close price of every bar."""
    b = clean_bars(spark, base_dir, PRICES_ONLY)
    return b.select("coin", "ts", *[c.alias(k) for k, c in prices.price_transform_columns().items()])


TA_PRICE_TRANSFORMS_SQL = f"""WITH {CLEAN_BARS_SQL}
SELECT coin, ts, (open + high + low + close) / 4 AS avgprice, (high + low) / 2 AS medprice,
  (high + low + close) / 3 AS typprice, (high + low + 2 * close) / 4 AS wclprice
FROM clean"""


# ---------------------------------------------------------------- reshaping


def pivot_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long form of the coin-by-time panel from raw klines, repeated rows
    averaged (use ``operators.grid.pivot_wide`` for the wide export)."""
    raw = raw_klines(spark, base_dir).withColumn("ts", ts_from_millis("open_time"))
    return grid.pivot_long(raw).select("coin", "ts", "price", "volume", "num_trades")


PIVOT_WIDE_SQL = """
SELECT coin, epoch_ms(open_time) AS ts,
  avg(CASE WHEN CAST(open AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf') THEN open END) AS price,
  avg(CASE WHEN CAST(volume AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf') THEN volume END) AS volume,
  avg(CAST(number_of_trades AS DOUBLE)) AS num_trades
FROM klines GROUP BY coin, open_time"""


def align_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every coin at every time any coin has a bar, with ``present`` marking real bars."""
    b = clean_bars(spark, base_dir, WITH_TRADES)
    return grid.align_grid(b)


ALIGN_GRID_SQL = f"""WITH {CLEAN_BARS_SQL},
times AS (SELECT DISTINCT ts FROM clean), coins AS (SELECT DISTINCT coin FROM clean)
SELECT c.coin, t.ts, b.coin IS NOT NULL AS present, b.open, b.volume, b.number_of_trades
FROM coins c CROSS JOIN times t LEFT JOIN clean b ON b.coin = c.coin AND b.ts = t.ts"""


def resample_bars(spark: SparkSession, base_dir: str, minutes: int = 60) -> DataFrame:
    """OHLCV bars over epoch-aligned buckets of ``minutes`` (hourly by default) per coin."""
    b = clean_bars(spark, base_dir, WITH_QUOTE)
    return bar_ops.resample(b, minutes).select(
        "coin", "bucket", "open", "high", "low", "close", "volume", "quote_volume", "number_of_trades", "bars"
    )


RESAMPLE_BARS_SQL = f"""WITH {CLEAN_BARS_SQL}
SELECT coin, epoch_ms(CAST(floor(epoch_ms(ts) / 3600000) AS BIGINT) * 3600000) AS bucket,
  arg_min(open, ts) AS open, max(high) AS high, min(low) AS low, arg_max(close, ts) AS close,
  sum(volume) AS volume, sum(quote_volume) AS quote_volume,
  CAST(sum(number_of_trades) AS BIGINT) AS number_of_trades, count(*) AS bars
FROM clean GROUP BY 1, 2"""


def basket_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean open over the coins that have a bar at each time, and how many they are."""
    return grid.basket_average(clean_bars(spark, base_dir, PRICES_ONLY))


BASKET_AVERAGE_SQL = f"""WITH {CLEAN_BARS_SQL}
SELECT ts, avg(open) AS basket_price, count(open) AS coins FROM clean GROUP BY ts"""


EXT_SERIES_NAMES = ("mkt_breadth", "funding_pulse", "stable_flow")


def join_external_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attach external readings by exact time: corrections are averaged per
    (series, obs_time), the series are pivoted to columns with a fixed list,
    then one left join on ts."""
    b = clean_bars(spark, base_dir, PRICES_ONLY).select("coin", "ts", "open")
    ext = tables.read_ext_series(spark, base_dir).filter(F.col("series").isin(*EXT_SERIES_NAMES))
    wide = ext.groupBy(F.col("obs_time").alias("ts")).agg(
        *[F.avg(F.when(F.col("series") == s, F.col("value"))).alias(s) for s in EXT_SERIES_NAMES]
    )
    return b.join(wide, on="ts", how="left").select("coin", "ts", "open", *EXT_SERIES_NAMES)


JOIN_EXTERNAL_SERIES_SQL = f"""WITH {CLEAN_BARS_SQL},
ext AS (
  SELECT obs_time AT TIME ZONE 'UTC' AS ts,
    avg(CASE WHEN series = 'mkt_breadth' THEN value END) AS mkt_breadth,
    avg(CASE WHEN series = 'funding_pulse' THEN value END) AS funding_pulse,
    avg(CASE WHEN series = 'stable_flow' THEN value END) AS stable_flow
  FROM ext_series GROUP BY 1
)
SELECT c.coin, c.ts, c.open, e.mkt_breadth, e.funding_pulse, e.stable_flow
FROM clean c LEFT JOIN ext e ON e.ts = c.ts"""


def merge_bar_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exchange minute bars united with bars built from trade prints; the exchange bar wins a shared key."""
    k = clean_bars(spark, base_dir, WITH_TRADES)
    t = bar_ops.bars_from_trades(tables.read_trades(spark, base_dir))
    return bar_ops.merge_sources(k, t)


TRADE_BARS_SQL = """
tb AS (
  SELECT coin, epoch_ms(CAST(floor(trade_time / 60000) AS BIGINT) * 60000) AS ts,
    arg_min(price, (trade_time, trade_id)) AS open, max(price) AS high, min(price) AS low,
    arg_max(price, (trade_time, trade_id)) AS close, sum(qty) AS volume,
    sum(price * qty) AS quote_volume, count(*) AS number_of_trades,
    coalesce(sum(CASE WHEN NOT is_buyer_maker THEN qty END), 0.0) AS taker_buy_base_volume
  FROM (
    SELECT DISTINCT trade_id, upper(trim(coin)) AS coin, price, qty, trade_time, is_buyer_maker
    FROM trades
    WHERE trade_time IS NOT NULL AND price IS NOT NULL AND qty IS NOT NULL AND price > 0 AND qty > 0
  ) p
  GROUP BY 1, 2
)"""

MERGE_BAR_SOURCES_SQL = f"""WITH {CLEAN_BARS_SQL}, {TRADE_BARS_SQL}
SELECT coalesce(c.coin, t.coin) AS coin, coalesce(c.ts, t.ts) AS ts,
  CASE WHEN c.coin IS NOT NULL THEN c.open ELSE t.open END AS open,
  CASE WHEN c.coin IS NOT NULL THEN c.high ELSE t.high END AS high,
  CASE WHEN c.coin IS NOT NULL THEN c.low ELSE t.low END AS low,
  CASE WHEN c.coin IS NOT NULL THEN c.close ELSE t.close END AS close,
  CASE WHEN c.coin IS NOT NULL THEN c.volume ELSE t.volume END AS volume,
  CASE WHEN c.coin IS NOT NULL THEN c.number_of_trades ELSE t.number_of_trades END AS number_of_trades,
  CASE WHEN c.coin IS NOT NULL THEN 'klines' ELSE 'trades' END AS source
FROM clean c FULL OUTER JOIN tb t ON c.coin = t.coin AND c.ts = t.ts"""


def kline_quarantine_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data-quality report of the kline ingest: per coin and rejection
    reason, how many bars were dropped and over which time range (only the
    latest version of a bar is judged)."""
    q = kl.quarantine_from(raw_klines(spark, base_dir))
    return q.groupBy("coin", "reason").agg(
        F.count(F.lit(1)).alias("bars"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


KLINE_QUARANTINE_REPORT_SQL = """
WITH v AS (
  SELECT coin, open_time,
    CASE WHEN CAST(open AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf') THEN open END AS open,
    CASE WHEN CAST(high AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf') THEN high END AS high,
    CASE WHEN CAST(low AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf') THEN low END AS low,
    CASE WHEN CAST(close AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf') THEN close END AS close,
    row_number() OVER (PARTITION BY coin, open_time
                       ORDER BY loaded_at DESC, open DESC, high DESC, low DESC, close DESC,
                                volume DESC, number_of_trades DESC, quote_volume DESC,
                                taker_buy_base_volume DESC, taker_buy_quote_volume DESC, close_time DESC) AS version_rank
  FROM klines
),
r AS (
  SELECT coin, epoch_ms(open_time) AS ts,
    CASE WHEN coin IS NULL OR open_time IS NULL THEN 'missing key'
         WHEN open IS NULL OR open <= 0 OR high IS NULL OR high <= 0 OR low IS NULL OR low <= 0
              OR close IS NULL OR close <= 0 THEN 'price missing or not positive'
         WHEN high < low THEN 'high below low' END AS reason
  FROM v WHERE version_rank = 1
)
SELECT coin, reason, count(*) AS bars, min(ts) AS first_ts, max(ts) AS last_ts
FROM r WHERE reason IS NOT NULL GROUP BY coin, reason"""
