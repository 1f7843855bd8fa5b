"""Indicator jobs whose core is a recurrence.

Exponential and Wilder smoothing run as an exact scan over chunks of each series
(``operators.scan``), so a long or heavily traded coin spreads over many tasks.
Rolling extremes and deviations are window expressions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.config import stored
from barwise.functions.guards import EPS
from barwise.operators import indicators as ind
from barwise.operators import recurrences as rec
from barwise.operators.chunks import chunked
from barwise.operators.kernels import double_outputs, run_kernel
from barwise.operators.scan import CHUNK_MS, Arrays, Smoother, chain, ema, running_sum, scan, wilder, wilder_sum
from barwise.operators.series import BARS, masked
from barwise.plans.common import PRICES_ONLY, WITH_VOLUME, clean_bars


def _t3(a: Arrays, v: float = 0.7) -> np.ndarray:
    """Tillson's average from the third to sixth of a chain ``t1`` to ``t6``: (1 + v)
    times each average less v times the next, three times over."""
    return (1 + v) ** 3 * a["t3"] - 3 * v * (1 + v) ** 2 * a["t4"] + 3 * v**2 * (1 + v) * a["t5"] - v**3 * a["t6"]


def ta_ema_family(spark: SparkSession, base_dir: str, n: int = 30, chunk_ms: int = CHUNK_MS) -> DataFrame:
    """EMA, DEMA, TEMA (n = 30) and T3 (5, 0.7) of the close."""
    b = clean_bars(spark, base_dir, PRICES_ONLY).select("coin", "ts", "close")

    def finish(a: Arrays) -> Arrays:
        e1, e2, e3 = a["e1"], a["e2"], a["e3"]
        return {"ema": e1, "dema": 2 * e1 - e2, "tema": 3 * e1 - 3 * e2 + e3, "t3": _t3(a)}

    smoothers = chain("close", n, 3, "e") | chain("close", 5, 6, "t")
    return scan(b, ["close"], smoothers, ["ema", "dema", "tema", "t3"], finish=finish, chunk_ms=chunk_ms)


def _macd(name: str, fast: int, slow: int, signal: int, k_fast: float | None = None, k_slow: float | None = None) -> dict[str, Smoother]:
    """Both averages start where the slow one has its first value."""
    line = {f"{name}_fast": 1.0, f"{name}_slow": -1.0}
    return {
        f"{name}_fast": ema("close", fast, slow - fast, k_fast),
        f"{name}_slow": ema("close", slow, 0, k_slow),
        f"{name}_signal": ema(line, signal, slow - 1),
    }


def ta_macd(spark: SparkSession, base_dir: str, chunk_ms: int = CHUNK_MS) -> DataFrame:
    """MACD (12, 26, 9) of the close and its fixed-factor variant."""
    b = clean_bars(spark, base_dir, PRICES_ONLY).select("coin", "ts", "close")

    def finish(a: Arrays) -> Arrays:
        line, fixed = (np.where(np.isnan(a[f"{m}_signal"]), np.nan, a[f"{m}_fast"] - a[f"{m}_slow"]) for m in ("macd", "fix"))
        return {"macd": line, "signal": a["macd_signal"], "hist": line - a["macd_signal"], "macdfix": fixed, "macdfix_signal": a["fix_signal"]}

    smoothers = _macd("macd", 12, 26, 9) | _macd("fix", 12, 26, 9, 0.15, 0.075)
    return scan(b, ["close"], smoothers, ["macd", "signal", "hist", "macdfix", "macdfix_signal"], finish=finish, chunk_ms=chunk_ms)


def _moves(price: str):
    """Rises and falls of a price from row to row, as inputs for ``scan``."""

    def prepare(a: Arrays) -> Arrays:
        change = np.diff(a[price])
        return {price: a[price][1:], "rise": np.maximum(change, 0.0), "fall": np.maximum(-change, 0.0)}

    return prepare


def _strength(n: int) -> dict[str, Smoother]:
    return {"up": wilder("rise", n, 1), "down": wilder("fall", n, 1)}


def _rsi_cmo(a: Arrays) -> Arrays:
    """0 to 100 and -100 to 100; both 0 where the price hardly moves."""
    total = a["up"] + a["down"]
    return {k: np.where(total < EPS, 0.0, 100.0 * part / total) for k, part in (("rsi", a["up"]), ("cmo", a["up"] - a["down"]))}


def ta_rsi_cmo(spark: SparkSession, base_dir: str, n: int = 14, chunk_ms: int = CHUNK_MS) -> DataFrame:
    """Wilder-smoothed 14-row RSI and Chande momentum oscillator of the close."""
    b = clean_bars(spark, base_dir, PRICES_ONLY).select("coin", "ts", "close")
    return scan(b, ["close"], _strength(n), ["rsi", "cmo"], _moves("close"), _rsi_cmo, chunk_ms=chunk_ms)


DIRECTIONAL_COLUMNS = ("plus_dm", "minus_dm", "plus_di", "minus_di", "dx", "adx", "adxr")


def directional_system(bars: DataFrame, n: int, high: str = "high", low: str = "low", close: str = "close", chunk_ms: int = CHUNK_MS) -> DataFrame:
    """Wilder's directional movement system: smoothed movements and true range, the
    indicators and DX they give, and DX smoothed again (ADX)."""

    def prepare(a: Arrays) -> Arrays:
        up, down, before = np.diff(a[high]), -np.diff(a[low]), a[close][:-1]
        top, bottom = np.fmax(a[high][1:], before), np.fmin(a[low][1:], before)
        return {"rise": np.where((up > down) & (up > 0), up, 0.0), "fall": np.where((down > up) & (down > 0), down, 0.0), "range": top - bottom}

    def finish(a: Arrays) -> Arrays:
        later = np.isnan(np.concatenate([[np.nan], a["span"][:-1]]))  # indicators start a row after the movements
        plus, minus = (np.where(later, np.nan, np.where(a["span"] < EPS, 0.0, 100.0 * a[k] / a["span"])) for k in ("plus_dm", "minus_dm"))
        both = plus + minus
        return {"plus_dm": a["plus_dm"], "minus_dm": a["minus_dm"], "plus_di": plus, "minus_di": minus, "dx": np.where(both < EPS, 0.0, 100.0 * np.abs(plus - minus) / both)}

    first = {"plus_dm": wilder_sum("rise", n, 1), "minus_dm": wilder_sum("fall", n, 1), "span": wilder_sum("range", n, 1)}
    names = ["plus_dm", "minus_dm", "plus_di", "minus_di", "dx"]
    moves = scan(bars, [high, low, close], first, names, prepare, finish, chunk_ms=chunk_ms)
    return scan(stored(moves, "moves"), ["dx"], {"adx": wilder("dx", n)}, ["adx"], passthrough=names, chunk_ms=chunk_ms)


def ta_directional(spark: SparkSession, base_dir: str, n: int = 14, chunk_ms: int = CHUNK_MS) -> DataFrame:
    """Wilder's directional system over 14 rows: movements, indicators, DX, ADX and
    ADXR, the mean of ADX and its value n - 1 rows before."""
    b = clean_bars(spark, base_dir, PRICES_ONLY).select("coin", "ts", "high", "low", "close")
    system = directional_system(b, n, chunk_ms=chunk_ms)

    def rated(rows, chunk_spec, position):
        return rows.withColumn("adxr", (F.col("adx") + F.lag("adx", n - 1).over(chunk_spec.window())) / 2)

    return chunked(system.checkpoint(), BARS, n - 1, chunk_ms, rated).select("coin", "ts", *DIRECTIONAL_COLUMNS)


def ta_volatility(spark: SparkSession, base_dir: str, n: int = 14, chunk_ms: int = CHUNK_MS) -> DataFrame:
    """True range, Wilder-smoothed ATR and NATR, the ATR in percent of the close."""
    b = clean_bars(spark, base_dir, PRICES_ONLY).select("coin", "ts", "high", "low", "close")

    def ranges(a: Arrays) -> np.ndarray:
        before = a["close"][:-1]
        return np.maximum(a["high"][1:], before) - np.minimum(a["low"][1:], before)

    def finish(a: Arrays) -> Arrays:
        relative = np.where(np.isnan(a["atr"]), np.nan, np.where(a["close"] < EPS, 0.0, 100.0 * a["atr"] / a["close"]))
        return {"trange": np.concatenate([[np.nan], ranges(a)]), "atr": a["atr"], "natr": relative}

    return scan(b, ["high", "low", "close"], {"atr": wilder("range", n, 1)}, ["trange", "atr", "natr"], lambda a: {"range": ranges(a)}, finish, chunk_ms=chunk_ms)


def ta_trix(spark: SparkSession, base_dir: str, n: int = 30, chunk_ms: int = CHUNK_MS) -> DataFrame:
    """One-row percentage change of the triple-smoothed 30-row EMA of the close."""
    b = clean_bars(spark, base_dir, PRICES_ONLY).select("coin", "ts", "close")

    def finish(a: Arrays) -> Arrays:
        before, now = a["e3"][:-1], a["e3"][1:]
        return {"trix": np.concatenate([[np.nan], np.where((before == 0) & ~np.isnan(now), 0.0, 100.0 * (now / before - 1))])}

    return scan(b, ["close"], chain("close", n, 3, "e"), ["trix"], finish=finish, chunk_ms=chunk_ms)


def ta_kama(spark: SparkSession, base_dir: str, n: int = 30) -> DataFrame:
    """Kaufman's adaptive 30-row average of the close."""
    b = clean_bars(spark, base_dir, PRICES_ONLY)
    return run_kernel(b, lambda a: {"kama": rec.kama(a["close"], n)}, ["close"], double_outputs("kama"))


def ta_volume_flow(spark: SparkSession, base_dir: str, chunk_ms: int = CHUNK_MS) -> DataFrame:
    """Accumulation/distribution line, its 3-10 row oscillator and on-balance volume.
    A missing volume counts as 0."""
    b = clean_bars(spark, base_dir, WITH_VOLUME).select("coin", "ts", "high", "low", "close", F.coalesce("volume", F.lit(0.0)).alias("volume"))

    def prepare(a: Arrays) -> Arrays:
        high, low, close, volume = (a[c][1:] for c in ("high", "low", "close", "volume"))
        span = high - low
        place = np.divide(2 * close - high - low, span, out=np.zeros_like(span), where=span != 0)
        change = np.nan_to_num(np.diff(a["close"]), nan=1.0)  # the first row counts as a rise
        return {"flow": place * volume, "signed": np.sign(change) * volume}

    smoothers = {"ad": running_sum("flow"), "obv": running_sum("signed")}
    smoothers |= {f"ad{n}": Smoother("ad", 0, 1, 1.0, 1 - 2 / (n + 1), 2 / (n + 1), hidden=9) for n in (3, 10)}
    return scan(b, ["high", "low", "close", "volume"], smoothers, ["ad", "adosc", "obv"], prepare, lambda a: a | {"adosc": a["ad3"] - a["ad10"]}, chunk_ms=chunk_ms)


def ta_stochastic(spark: SparkSession, base_dir: str, chunk_ms: int = CHUNK_MS) -> DataFrame:
    """Slow and fast stochastics and stochastic RSI, which is the same over RSI."""
    b = clean_bars(spark, base_dir, PRICES_ONLY)
    k = scan(b, ["close"], _strength(14), ["rsi"], _moves("close"), _rsi_cmo, passthrough=["high", "low", "close"], chunk_ms=chunk_ms)
    rn = ind.rn()
    w5 = BARS.trailing(5)
    hh, ll = F.max("high").over(w5), F.min("low").over(w5)
    k_raw = masked(F.when(hh == ll, F.lit(0.0)).otherwise(100 * (F.col("close") - ll) / (hh - ll)), rn, 4)
    rmax, rmin = F.max("rsi").over(w5), F.min("rsi").over(w5)
    srsi = F.when(F.count("rsi").over(w5) == 5, F.when(rmax == rmin, F.lit(0.0)).otherwise(100 * (F.col("rsi") - rmin) / (rmax - rmin)))
    d = k.select("coin", "ts", rn.alias("_rn"), k_raw.alias("k_raw"), srsi.alias("srsi"))
    w3 = BARS.trailing(3)
    d = d.select(
        "coin",
        "ts",
        "_rn",
        "k_raw",
        "srsi",
        F.avg("k_raw").over(w3).alias("slow_k0"),
        F.avg("srsi").over(w3).alias("srsi_d"),
    )
    return d.select(
        "coin",
        "ts",
        masked(F.col("slow_k0"), F.col("_rn"), 8).alias("slow_k"),
        masked(F.avg("slow_k0").over(w3), F.col("_rn"), 8).alias("slow_d"),
        masked(F.col("k_raw"), F.col("_rn"), 6).alias("fast_k"),
        masked(F.col("slow_k0"), F.col("_rn"), 6).alias("fast_d"),
        masked(F.col("srsi"), F.col("_rn"), 20).alias("stochrsi_k"),
        masked(F.col("srsi_d"), F.col("_rn"), 20).alias("stochrsi_d"),
    )


# ---------------------------------------------------------------- application features


def rsi_bollinger_frame(bars: DataFrame, price: str = "open") -> DataFrame:
    """RSI(14) and T3(20, 0.7)-centred bands at one and two population
    deviations over 20 rows, with each band's %B."""
    w20 = BARS.trailing(20)
    var = F.var_pop(price).over(w20)
    sd = masked(F.when(var < EPS, F.lit(0.0)).otherwise(F.sqrt(var)), ind.rn(), 19)
    d = bars.select("coin", "ts", F.col(price).alias("x"), sd.alias("sd"))

    smoothers = _strength(14) | chain("x", 20, 6, "t")
    k = scan(d, ["x"], smoothers, ["rsi", "mid"], _moves("x"), lambda a: {"rsi": _rsi_cmo(a)["rsi"], "mid": _t3(a)}, passthrough=["x", "sd"])
    cols = {"rsi": F.col("rsi"), "mid": F.col("mid")}
    for m in (1, 2):
        cols[f"up_{m}"] = F.col("mid") + m * F.col("sd")
        cols[f"low_{m}"] = F.col("mid") - m * F.col("sd")
    out = k.select("coin", "ts", "x", *[c.alias(n) for n, c in cols.items()])
    bbp = {}
    for m in (1, 2):
        width = F.col(f"up_{m}") - F.col(f"low_{m}")
        bbp[f"bbp_{m}"] = F.when(width != 0, (F.col("x") - F.col(f"low_{m}")) / width)
    return out.select(
        "coin", "ts", "rsi", "mid", "up_1", "low_1", "up_2", "low_2", bbp["bbp_1"].alias("bbp_1"), bbp["bbp_2"].alias("bbp_2")
    )


def rsi_bollinger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per coin, RSI(14) and T3-centred bands at one and two deviations with %B, on the open."""
    return rsi_bollinger_frame(clean_bars(spark, base_dir, PRICES_ONLY))


def directional_movement_frame(bars: DataFrame, n: int = 60, price: str = "open") -> DataFrame:
    """Directional system over n rows with the n-row maximum and minimum of
    the price as high and low (the application's variant)."""
    rn = ind.rn()
    w = BARS.trailing(n)
    d = bars.select(
        "coin",
        "ts",
        F.col(price).alias("c"),
        masked(F.max(price).over(w), rn, n - 1).alias("h"),
        masked(F.min(price).over(w), rn, n - 1).alias("l"),
    )
    return directional_system(d, n, "h", "l", "c").select("coin", "ts", "dx", "adx", "minus_dm", "plus_dm")


def directional_movement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per coin, DX, ADX and smoothed movements over 60 rows from the open's rolling extremes."""
    return directional_movement_frame(clean_bars(spark, base_dir, PRICES_ONLY))
