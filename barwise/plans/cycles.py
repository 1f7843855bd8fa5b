"""Stop-and-reverse, adaptive-average and cycle indicator jobs (per-series
state machines), and the variable-period moving average."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from barwise.functions.guards import ts_from_millis
from barwise.functions.prices import medprice
from barwise.operators import cycles as cy
from barwise.operators.kernels import double_outputs, run_kernel
from barwise.operators.series import BARS, masked
from barwise.plans.common import PRICES_ONLY, clean_bars
from barwise.sources import tables

MAMA_LOOKBACK = 32
CYCLE_LOOKBACK = 63


def ta_sar(spark: SparkSession, base_dir: str, acceleration: float = 0.02, maximum: float = 0.2) -> DataFrame:
    """Parabolic SAR from highs and lows, acceleration 0.02 up to 0.2."""
    b = clean_bars(spark, base_dir, PRICES_ONLY)

    def kern(a):
        return {
            "sar": cy.parabolic_sar(
                a["high"], a["low"], 0.0, 0.0, acceleration, acceleration, maximum, acceleration, acceleration, maximum
            )
        }

    return run_kernel(b, kern, ["high", "low"], double_outputs("sar"))


def ta_sarext(
    spark: SparkSession,
    base_dir: str,
    start_value: float = 0.0,
    offset_on_reverse: float = 0.0,
    af_init_long: float = 0.02,
    af_long: float = 0.02,
    af_max_long: float = 0.2,
    af_init_short: float = 0.02,
    af_short: float = 0.02,
    af_max_short: float = 0.2,
) -> DataFrame:
    """Extended SAR with separate long and short accelerations, a start
    value and a reversal offset; values are negative while short."""
    b = clean_bars(spark, base_dir, PRICES_ONLY)

    def kern(a):
        return {
            "sarext": cy.parabolic_sar(
                a["high"], a["low"], start_value, offset_on_reverse,
                af_init_long, af_long, af_max_long, af_init_short, af_short, af_max_short, signed=True,
            )
        }

    return run_kernel(b, kern, ["high", "low"], double_outputs("sarext"))


def _median_price(bars: DataFrame) -> DataFrame:
    return bars.select("coin", "ts", medprice().alias("x"))


def ta_mama(spark: SparkSession, base_dir: str, fast_limit: float = 0.5, slow_limit: float = 0.05) -> DataFrame:
    """MESA adaptive moving average and its following average of the median
    price, from row 32."""

    def kern(a):
        h = cy.hilbert(a["x"], fast_limit, slow_limit)
        return {k: cy.masked_from(h[k], MAMA_LOOKBACK) for k in ("mama", "fama")}

    return run_kernel(_median_price(clean_bars(spark, base_dir, PRICES_ONLY)), kern, ["x"], double_outputs("mama", "fama"))


def ta_hilbert_cycles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dominant cycle period (from row 32) and phase, phasor (from row 32),
    sine and lead sine, instantaneous trendline and trend mode (from row 63)
    of the median price."""

    def kern(a):
        h = cy.hilbert(a["x"])
        return {
            "dcperiod": cy.masked_from(h["smooth_period"], MAMA_LOOKBACK),
            "dcphase": cy.masked_from(h["dcphase"], CYCLE_LOOKBACK),
            "inphase": cy.masked_from(h["inphase"], MAMA_LOOKBACK),
            "quadrature": cy.masked_from(h["quadrature"], MAMA_LOOKBACK),
            "sine": cy.masked_from(h["sine"], CYCLE_LOOKBACK),
            "leadsine": cy.masked_from(h["leadsine"], CYCLE_LOOKBACK),
            "trendline": cy.masked_from(h["trendline"], CYCLE_LOOKBACK),
            "trendmode": cy.masked_from(h["trendmode"], CYCLE_LOOKBACK),
        }

    outputs = double_outputs("dcperiod", "dcphase", "inphase", "quadrature", "sine", "leadsine", "trendline")
    outputs.append(("trendmode", IntegerType()))
    return run_kernel(_median_price(clean_bars(spark, base_dir, PRICES_ONLY)), kern, ["x"], outputs)


def mavp_frame(df: DataFrame, x: str, period: str, min_period: int = 2, max_period: int = 30) -> DataFrame:
    """Simple moving average whose length is each row's own period
    (truncated, clamped to [min_period, max_period]).  The frame's values are
    gathered once over ``max_period`` rows and each row averages the tail it
    needs; NULL before row max_period - 1 or without a period."""
    w = BARS.trailing(max_period)
    rn = F.row_number().over(BARS.window()) - 1
    p = F.when(
        F.col(period).isNotNull(),
        F.least(F.greatest(F.floor(F.col(period)).cast("int"), F.lit(min_period)), F.lit(max_period)),
    )
    d = df.select("coin", "ts", F.col(x).alias("_x"), p.alias("_p"), rn.alias("_rn"), F.collect_list(x).over(w).alias("_vals"))
    tail = F.slice(F.col("_vals"), -F.col("_p"), F.col("_p"))
    avg = F.aggregate(tail, F.lit(0.0), lambda acc, v: acc + v) / F.col("_p")
    return d.select("coin", "ts", F.col("_p").alias("period"), masked(F.when(F.col("_p").isNotNull(), avg), F.col("_rn"), max_period - 1).alias("mavp"))


def with_periods(bars: DataFrame, periods: DataFrame) -> DataFrame:
    """``bars`` with the ``period`` set for their coin and minute, NULL where none is.
    Repeated settings count once; of different ones for a minute the longest does."""
    once = periods.groupBy("coin", ts_from_millis("open_time").alias("ts")).agg(F.max("period").alias("period"))
    return bars.join(once, ["coin", "ts"], "left")


def ta_mavp(spark: SparkSession, base_dir: str, min_period: int = 2, max_period: int = 30) -> DataFrame:
    """Moving average of the close over as many bars as the table ``ma_periods`` sets
    for the coin and minute: whole bars only, held within [2, 30].

    Columns: coin, ts, period (as used), mavp.  Both are NULL in minutes without a
    period, and mavp also on a coin's first 29 bars.
    """
    bars = clean_bars(spark, base_dir, PRICES_ONLY).select("coin", "ts", "close")
    return mavp_frame(with_periods(bars, tables.read_ma_periods(spark, base_dir)), "close", "period", min_period, max_period)
