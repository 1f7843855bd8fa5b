"""Lead/lag jobs: lagged correlation profiles for listed pairs and the
best-lag leader/follower edges between coins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.config import workspace_path
from barwise.operators import leadlag as ll
from barwise.plans.common import CLEAN_BARS_SQL, PRICES_ONLY, clean_bars
from barwise.sources import tables

#: Leaders are searched up to so many rows back: two days of minute bars.
MAX_LAG = 2880


def listed_pairs(spark: SparkSession, base_dir: str, purpose: str) -> DataFrame:
    """Listed coin pairs of one purpose with two distinct coins."""
    pairs = tables.read_coin_pairs(spark, base_dir)
    return pairs.filter((F.col("purpose") == purpose) & (F.col("left_coin") != F.col("right_coin"))).select(
        "pair_id", "left_coin", "right_coin"
    )


def cross_corr_range(spark: SparkSession, base_dir: str, max_lag: int = 60) -> DataFrame:
    """Correlation of the left coin's open with the right coin's shifted by
    each lag from -max_lag to max_lag rows (positive: right leads)."""
    pairs = listed_pairs(spark, base_dir, "leadlag")
    series = ll.pair_series(clean_bars(spark, base_dir, PRICES_ONLY), pairs)
    return ll.lagged_correlations(series, list(range(-max_lag, max_lag + 1)))


CROSS_CORR_RANGE_SQL = f"""WITH {CLEAN_BARS_SQL},
pairs AS (SELECT pair_id, left_coin, right_coin FROM coin_pairs WHERE purpose = 'leadlag' AND left_coin <> right_coin),
s AS (
  SELECT p.pair_id, l.ts, l.open AS lp, r.open AS rp,
    row_number() OVER (PARTITION BY p.pair_id ORDER BY l.ts) AS rn
  FROM pairs p JOIN clean l ON l.coin = p.left_coin JOIN clean r ON r.coin = p.right_coin AND r.ts = l.ts
),
lags AS (SELECT range AS lag FROM range(-60, 61)),
j AS (
  SELECT a.pair_id, g.lag, a.lp, b.rp
  FROM s a CROSS JOIN lags g JOIN s b ON b.pair_id = a.pair_id AND b.rn = a.rn - g.lag
),
agg AS (
  SELECT pair_id, lag, count(*) AS rows, covar_pop(lp, rp) AS c, var_pop(lp) AS vx, var_pop(rp) AS vy
  FROM j GROUP BY pair_id, lag
)
SELECT pair_id, CAST(lag AS INTEGER) AS lag, rows,
  CASE WHEN rows >= 2 AND vx > 0 AND vy > 0 THEN c / sqrt(vx * vy) END AS corr
FROM agg"""


def lead_lag_edges(bars: DataFrame, max_lag: int, threshold: float = 0.5, pairs: DataFrame | None = None) -> DataFrame:
    """Best-lag edges for every pair of coins, or for the given pair table
    (pair_id, left_coin, right_coin)."""
    lags = ll.lag_grid(max_lag, 10)
    if pairs is None:
        return ll.best_lag_edges(ll.all_lagged_correlations(bars, lags), threshold)
    pairs = pairs.filter(F.col("left_coin") != F.col("right_coin")).select("pair_id", "left_coin", "right_coin")
    corrs = ll.lagged_correlations(ll.pair_series(bars, pairs), lags).join(pairs, "pair_id")
    return ll.best_lag_edges(corrs, threshold, ("pair_id", "left_coin", "right_coin"))


def lead_lag_discovery(spark: SparkSession, base_dir: str, max_lag: int = MAX_LAG) -> DataFrame:
    """Leader/follower edges between every pair of coins at the best of ten
    lags spread over [-max_lag, max_lag] rows; the edge table is written and
    read back."""
    edges = lead_lag_edges(clean_bars(spark, base_dir, PRICES_ONLY), max_lag)
    path = workspace_path(spark, base_dir, "lead_lag_edges")
    edges.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def short_history_lead_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """``lead_lag_discovery`` for histories of a few days: lags up to 48 rows."""
    return lead_lag_discovery(spark, base_dir, max_lag=48)


def influential_leaders(edges: DataFrame, target: str) -> DataFrame:
    """The target coin's leaders with abs(corr) above the threshold."""
    return edges.filter((F.col("follower") == target) & F.col("influential")).select("leader", "lag", "corr")


LEAD_LAG_DISCOVERY_SQL = f"""WITH {CLEAN_BARS_SQL},
coins AS (SELECT DISTINCT coin FROM clean),
pairs AS (SELECT a.coin AS left_coin, b.coin AS right_coin FROM coins a JOIN coins b ON a.coin < b.coin),
s AS (
  SELECT p.left_coin, p.right_coin, l.ts, l.open AS lp, r.open AS rp,
    row_number() OVER (PARTITION BY p.left_coin, p.right_coin ORDER BY l.ts) AS rn
  FROM pairs p JOIN clean l ON l.coin = p.left_coin JOIN clean r ON r.coin = p.right_coin AND r.ts = l.ts
),
lags AS (SELECT CAST(round(-48 + i * 96 / 9.0) AS INTEGER) AS lag FROM range(0, 10) t(i)),
j AS (
  SELECT a.left_coin, a.right_coin, g.lag, a.lp, b.rp
  FROM s a CROSS JOIN lags g
  JOIN s b ON b.left_coin = a.left_coin AND b.right_coin = a.right_coin AND b.rn = a.rn - g.lag
),
agg AS (
  SELECT left_coin, right_coin, lag, count(*) AS n, covar_pop(lp, rp) AS c, var_pop(lp) AS vx, var_pop(rp) AS vy
  FROM j GROUP BY 1, 2, 3
),
corrs AS (
  SELECT left_coin, right_coin, lag, c / sqrt(vx * vy) AS corr FROM agg WHERE n >= 2 AND vx > 0 AND vy > 0
),
best AS (
  SELECT *, row_number() OVER (PARTITION BY left_coin, right_coin ORDER BY corr DESC, lag ASC) AS rk FROM corrs
)
SELECT CASE WHEN lag < 0 THEN left_coin ELSE right_coin END AS leader,
  CASE WHEN lag < 0 THEN right_coin ELSE left_coin END AS follower,
  CAST(abs(lag) AS INTEGER) AS lag, corr, abs(corr) > 0.5 AS influential
FROM best WHERE rk = 1"""
