"""Signal-processing jobs: frequency bands, zero-phase filters, phase
synchrony of coin pairs and daily dynamic time warping.

All of them read future rows (zero-phase filters, whole-series Hilbert
transform, whole-day warping) and are therefore not causal; they are kept
out of default model inputs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType, TimestampType

from barwise.functions.guards import epoch_day
from barwise.operators import grid
from barwise.operators import signal as sg
from barwise.operators.filters import zero_phase_columns
from barwise.operators.kernels import dealt_out, double_outputs, run_kernel
from barwise.operators.scan import CHUNK_MS
from barwise.plans.common import PRICES_ONLY, clean_bars
from barwise.plans.leadlag import listed_pairs
from barwise.sources import tables

FS_MINUTES = 1440.0  # rows per day for one-minute bars


def band_split_frame(bars: DataFrame, fs: float = FS_MINUTES, low: float = 10.0, high: float = 50.0, order: int = 6, chunk_ms: int = CHUNK_MS) -> DataFrame:
    filters = {
        "low": sg.butter_sos(order, low, fs, "lowpass"),
        "middle": sg.butter_sos(order, (low, high), fs, "bandpass"),
        "high": sg.butter_sos(order, high, fs, "highpass"),
    }
    return zero_phase_columns(bars, "open", filters, chunk_ms=chunk_ms)


def band_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Low (< 10 cycles a day), middle (10-50) and high (> 50) frequency
    parts of each coin's open."""
    return band_split_frame(clean_bars(spark, base_dir, PRICES_ONLY))


def frequency_filters_frame(
    bars: DataFrame, fs: float = FS_MINUTES, low_cut: float = 10.0, high_cut: float = 50.0, order: int = 5, chunk_ms: int = CHUNK_MS
) -> DataFrame:
    filters = {
        "lowpass": sg.butter_sos(order, low_cut, fs, "lowpass"),
        "highpass": sg.butter_sos(order, high_cut, fs, "highpass"),
        "bandpass": sg.butter_sos(order, (low_cut, high_cut), fs, "bandpass"),
    }
    return zero_phase_columns(bars, "open", filters, chunk_ms=chunk_ms)


def frequency_filters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero-phase low-, high- and band-pass filtering of each coin's open
    (fs 1440 rows a day, cutoffs 10 and 50 cycles a day, order 5)."""
    return frequency_filters_frame(clean_bars(spark, base_dir, PRICES_ONLY))


def _interpolated_pair_coins(bars: DataFrame, pairs: DataFrame) -> DataFrame:
    """The common grid for the coins named by the pairs, with each coin's
    open linearly interpolated by row and rows before its first bar
    dropped."""
    g = grid.align_grid(bars, values=("open",))
    coins = pairs.select(F.col("left_coin").alias("coin")).union(pairs.select(F.col("right_coin").alias("coin"))).distinct()
    g = dealt_out(g.join(coins, on="coin", how="left_semi"), "coin")
    filled = grid.gap_fill(g, "open")
    return filled.filter(F.col("interp").isNotNull()).select("coin", "ts", F.col("interp").alias("x"))


def _paired(series: DataFrame, pairs: DataFrame) -> DataFrame:
    """The series of both coins of every pair, with ``pair_id`` and ``side`` (0 for the
    left coin).  The pairs go to the rows, which are derived once."""
    sides = F.inline(F.array(*[F.struct(F.col(c).alias("coin"), F.lit(i).alias("side")) for i, c in enumerate(("left_coin", "right_coin"))]))
    return series.join(F.broadcast(pairs.select("pair_id", sides)), on="coin")


def phase_synchrony_frame(bars: DataFrame, pairs: DataFrame, fs: float = FS_MINUTES, low: float = 10.0, high: float = 50.0, order: int = 6) -> DataFrame:
    """1 - sin(|phase_left - phase_right| / 2) at every common time, with
    each phase taken once per coin (not per pair) from the band-passed,
    interpolated series."""
    valid = pairs.filter(F.col("left_coin") != F.col("right_coin"))
    series = _interpolated_pair_coins(bars, valid)
    bp = sg.butter_sos(order, (low, high), fs, "bandpass")

    def kern(a):
        y = sg.zero_phase(bp, a["x"])
        if y is None:
            return {"phase": np.full(len(a["x"]), np.nan)}
        return {"phase": sg.analytic_phase(y)}

    phase = run_kernel(series, kern, ["x"], double_outputs("phase"))
    left, right = (F.max(F.when(F.col("side") == side, F.col("phase"))) for side in (0, 1))
    both = _paired(phase, valid).groupBy("pair_id", "ts").agg(left.alias("pl"), right.alias("pr"), F.count(F.lit(1)).alias("sides"))
    return both.where(F.col("sides") == 2).select("pair_id", "ts", (F.lit(1.0) - F.sin(F.abs(F.col("pl") - F.col("pr")) / 2)).alias("sync"))


def phase_synchrony(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per listed pair, phase synchrony of the coins' 10-50 cycles-a-day components at each common time."""
    pairs = tables.read_coin_pairs(spark, base_dir).select("pair_id", "left_coin", "right_coin")
    return phase_synchrony_frame(clean_bars(spark, base_dir, PRICES_ONLY), pairs)


DTW_SCHEMA = StructType(
    [
        StructField("pair_id", LongType()),
        StructField("ts", TimestampType()),
        StructField("match_row", LongType()),
        StructField("match_ts", TimestampType()),
        StructField("x_left", DoubleType()),
        StructField("x_right", DoubleType()),
    ]
)


def _warp_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("ts").reset_index(drop=True)
    left = pdf[pdf["side"] == 0].reset_index(drop=True)
    right = pdf[pdf["side"] == 1].reset_index(drop=True)
    out = pd.DataFrame(
        {
            "pair_id": left["pair_id"].astype("int64"),
            "ts": left["ts"],
            "match_row": pd.array([None] * len(left), dtype="Int64"),
            "match_ts": pd.Series([pd.NaT] * len(left), dtype=left["ts"].dtype),
            "x_left": left["x"],
            "x_right": np.nan,
        }
    )
    if len(left) == 0 or len(right) == 0:
        return out
    a = sg.zscore(left["x"].to_numpy(dtype=float))
    b = sg.zscore(right["x"].to_numpy(dtype=float))
    last = sg.dtw_last_match(a, b)
    if last is None:
        return out
    out["match_row"] = pd.array(last, dtype="Int64")
    out["match_ts"] = right["ts"].to_numpy()[last]
    out["x_right"] = right["x"].to_numpy()[last]
    return out


def dtw_alignment_frame(bars: DataFrame, pairs: DataFrame, daily: bool = True) -> DataFrame:
    """Per pair and UTC day, warp the left coin's z-scored interpolated open
    onto the right coin's and give each left row the largest matched right
    row (its index within the day and its time).  A day whose series cannot
    be z-scored (constant) is left blank."""
    valid = pairs.filter(F.col("left_coin") != F.col("right_coin"))
    series = _interpolated_pair_coins(bars, valid)
    both = _paired(series, valid).withColumn("day", epoch_day("ts") if daily else F.lit(0))
    return dealt_out(both.select("pair_id", "day", "side", "ts", "x"), "pair_id", "day").groupBy("pair_id", "day").applyInPandas(_warp_group, DTW_SCHEMA)


def dtw_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per listed 'dtw' pair and UTC day, each left row's last matched right row under time warping."""
    pairs = listed_pairs(spark, base_dir, "dtw")
    return dtw_alignment_frame(clean_bars(spark, base_dir, PRICES_ONLY), pairs)
