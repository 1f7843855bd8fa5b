"""Composite jobs: the model feature frame and indicators chosen by name.

Both follow the same plan shape: one projection of window expressions over
the coin partitioning, then one fused per-coin kernel for every recurrence
(carrying the window columns through), so the bars are shuffled and sorted
once however many features are requested.
"""

from __future__ import annotations

from collections import Counter
from typing import Any, Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.config import workspace_path
from barwise.functions import mathfn, prices
from barwise.functions.guards import EPS, utc_date
from barwise.operators import candles
from barwise.operators import cycles as cy
from barwise.operators import indicators as ind
from barwise.operators import moving as mv
from barwise.operators import recurrences as rec
from barwise.operators import rolling
from barwise.operators.rolling import rolling_columns, rolling_other_columns
from barwise.operators.kernels import double_outputs, run_kernel
from barwise.operators.series import BARS, masked
from barwise.plans.common import WITH_TRADES, WITH_VOLUME, clean_bars
from barwise.plans.features import basket_beta_frame
from barwise.plans.signals import dtw_alignment_frame

ANCHOR_PAIR = ("ORBXUSDT", "KELQUSDT")

# ---------------------------------------------------------------- feature frame


def feature_frame_of(bars: DataFrame) -> DataFrame:
    """Per (coin, ts): open changes and means over 1, 5, 10, 60 and 180 rows,
    volume and trade-count changes, basket beta, RSI and T3-centred bands,
    directional movement over 60 rows, and the anchor pair's daily warping
    (the last matched row of the second anchor), which is non-causal."""
    spec = BARS
    rn = ind.rn()
    w60 = spec.trailing(60)
    w20 = spec.trailing(20)
    var20 = F.var_pop("open").over(w20)
    cols: dict[str, Column] = dict(rolling.period_change_columns())
    for k in rolling.PERIODS:
        cols[f"mean_{k}"] = F.avg("open").over(spec.trailing(k))
    cols["_sd20"] = masked(F.when(var20 < EPS, F.lit(0.0)).otherwise(F.sqrt(var20)), rn, 19)
    cols["_h60"] = masked(F.max("open").over(w60), rn, 59)
    cols["_l60"] = masked(F.min("open").over(w60), rn, 59)
    layer = bars.select("coin", "ts", "open", *[c.alias(n) for n, c in cols.items()])

    def kern(a):
        x = a["open"]
        d = rec.directional(a["_h60"], a["_l60"], x, 60)
        return {
            "rsi": rec.rsi_cmo(x, 14)["rsi"],
            "mid": rec.t3(x, 20, 0.7),
            "dx": d["dx"],
            "adx": d["adx"],
            "minus_dm": d["minus_dm"],
            "plus_dm": d["plus_dm"],
        }

    carry = [c for c in layer.columns if c not in ("coin", "ts")]
    k = run_kernel(layer, kern, ["open", "_h60", "_l60"], double_outputs("rsi", "mid", "dx", "adx", "minus_dm", "plus_dm"), passthrough=carry)
    bands = {}
    for m in (1, 2):
        up = F.col("mid") + m * F.col("_sd20")
        low = F.col("mid") - m * F.col("_sd20")
        bands[f"up_{m}"] = up
        bands[f"low_{m}"] = low
        bands[f"bbp_{m}"] = F.when(up - low != 0, (F.col("open") - low) / (up - low))
    feat = k.select("*", *[c.alias(n) for n, c in bands.items()]).drop("_sd20", "_h60", "_l60")
    beta = basket_beta_frame(bars)
    pairs = bars.sparkSession.createDataFrame([(0, ANCHOR_PAIR[0], ANCHOR_PAIR[1])], "pair_id bigint, left_coin string, right_coin string")
    warp = dtw_alignment_frame(bars, pairs).select("ts", F.col("match_row").alias("anchor_dtw"))
    return feat.join(beta, on=["coin", "ts"], how="left").join(warp, on="ts", how="left")


def feature_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the feature frame from raw klines and write it partitioned by
    UTC date; return the table as written."""
    frame = feature_frame_of(clean_bars(spark, base_dir, WITH_TRADES))
    path = workspace_path(spark, base_dir, "feature_frame")
    frame.withColumn("date", utc_date("ts")).write.mode("overwrite").partitionBy("date").parquet(path)
    return spark.read.parquet(path).drop("date")


# ---------------------------------------------------------------- by name

WindowBuilder = Callable[[dict], dict[str, Column]]
KernelBuilder = Callable[[dict[str, np.ndarray], dict], dict[str, np.ndarray]]


def _p(params: dict, key: str, default: Any):
    return params.get(key, default)


WINDOW: dict[str, WindowBuilder] = {
    "SMA": lambda q: {"": ind.sma(_p(q, "x", "close"), _p(q, "n", 30))},
    "WMA": lambda q: {"": ind.wma(_p(q, "x", "close"), _p(q, "n", 30))},
    "BBANDS": lambda q: ind.bbands(_p(q, "x", "close"), _p(q, "n", 5), _p(q, "up", 2.0), _p(q, "dn", 2.0)),
    "MIDPOINT": lambda q: {"": ind.midpoint(_p(q, "x", "close"), _p(q, "n", 14))},
    "MIDPRICE": lambda q: {"": ind.midprice("high", "low", _p(q, "n", 14))},
    "APO": lambda q: {"": ind.apo_ppo(_p(q, "x", "close"), _p(q, "fast", 12), _p(q, "slow", 26))["apo"]},
    "PPO": lambda q: {"": ind.apo_ppo(_p(q, "x", "close"), _p(q, "fast", 12), _p(q, "slow", 26))["ppo"]},
    "AROON": lambda q: {k: v for k, v in ind.aroon("high", "low", _p(q, "n", 14)).items() if k != "aroon_osc"},
    "AROONOSC": lambda q: {"": ind.aroon("high", "low", _p(q, "n", 14))["aroon_osc"]},
    "BOP": lambda q: {"": ind.bop()},
    "CCI": lambda q: {"": ind.cci(n=_p(q, "n", 14))},
    "WILLR": lambda q: {"": ind.willr(n=_p(q, "n", 14))},
    "MOM": lambda q: {"": ind.momentum(_p(q, "x", "close"), _p(q, "n", 10))["mom"]},
    "ROC": lambda q: {"": ind.momentum(_p(q, "x", "close"), _p(q, "n", 10))["roc"]},
    "ROCP": lambda q: {"": ind.momentum(_p(q, "x", "close"), _p(q, "n", 10))["rocp"]},
    "ROCR": lambda q: {"": ind.momentum(_p(q, "x", "close"), _p(q, "n", 10))["rocr"]},
    "ROCR100": lambda q: {"": ind.momentum(_p(q, "x", "close"), _p(q, "n", 10))["rocr100"]},
    "LINEARREG": lambda q: {"": ind.linear_regression(_p(q, "x", "close"), _p(q, "n", 14))["linearreg"]},
    "LINEARREG_SLOPE": lambda q: {"": ind.linear_regression(_p(q, "x", "close"), _p(q, "n", 14))["slope"]},
    "LINEARREG_INTERCEPT": lambda q: {"": ind.linear_regression(_p(q, "x", "close"), _p(q, "n", 14))["intercept"]},
    "LINEARREG_ANGLE": lambda q: {"": ind.linear_regression(_p(q, "x", "close"), _p(q, "n", 14))["angle"]},
    "TSF": lambda q: {"": ind.linear_regression(_p(q, "x", "close"), _p(q, "n", 14))["tsf"]},
    "MAX": lambda q: {"": ind.rolling_extremes(_p(q, "x", "close"), _p(q, "n", 30))["max"]},
    "MIN": lambda q: {"": ind.rolling_extremes(_p(q, "x", "close"), _p(q, "n", 30))["min"]},
    "MAXINDEX": lambda q: {"": ind.rolling_extremes(_p(q, "x", "close"), _p(q, "n", 30))["maxindex"]},
    "MININDEX": lambda q: {"": ind.rolling_extremes(_p(q, "x", "close"), _p(q, "n", 30))["minindex"]},
    "SUM": lambda q: {"": ind.rolling_extremes(_p(q, "x", "close"), _p(q, "n", 30))["sum"]},
    "STDDEV": lambda q: {"": ind.stddev_guarded(ind.var_pop(_p(q, "x", "close"), _p(q, "n", 5)), _p(q, "nbdev", 1.0))},
    "VAR": lambda q: {"": ind.var_pop(_p(q, "x", "close"), _p(q, "n", 5))},
    "TRANGE": lambda q: {"": ind.true_range()},
    "AVGPRICE": lambda q: {"": prices.avgprice()},
    "MEDPRICE": lambda q: {"": prices.medprice()},
    "TYPPRICE": lambda q: {"": prices.typprice()},
    "WCLPRICE": lambda q: {"": prices.wclprice()},
}
for _name in ("ACOS", "ASIN", "ATAN", "COS", "SIN", "TAN", "COSH", "SINH", "TANH", "CEIL", "FLOOR", "EXP", "LN", "LOG10", "SQRT"):
    WINDOW[_name] = (lambda fn: lambda q: {"": mathfn.unary_columns(_p(q, "x", "close"))[fn]})(_name.lower())
for _name in ("ADD", "SUB", "MULT", "DIV"):
    WINDOW[_name] = (lambda fn: lambda q: {"": mathfn.binary_columns(_p(q, "x", "close"), _p(q, "y", "open"))[fn]})(_name.lower())

for _metric in ("mean", "var", "std", "min", "max", "median", "sum", "count", "skew"):
    WINDOW["ROLLING_" + _metric.upper()] = (lambda key: lambda q: {"": rolling_columns(_p(q, "x", "open"), _p(q, "n", 60))[key]})(_metric)
for _metric in ("kurt", "sem", "rank"):
    WINDOW["ROLLING_" + _metric.upper()] = (lambda key: lambda q: {"": rolling_other_columns(_p(q, "x", "open"), _p(q, "n", 60))[key]})(_metric)

WINDOW["MINMAX"] = lambda q: {k: ind.rolling_extremes(_p(q, "x", "close"), _p(q, "n", 30))[k] for k in ("min", "max")}
WINDOW["MINMAXINDEX"] = lambda q: {k: ind.rolling_extremes(_p(q, "x", "close"), _p(q, "n", 30))[k] for k in ("minindex", "maxindex")}
WINDOW["AD"] = lambda q: {"": ind.ad_line()}
WINDOW["OBV"] = lambda q: {"": ind.obv(_p(q, "x", "close"))}
WINDOW["MFI"] = lambda q: {"": ind.mfi(n=_p(q, "n", 14))}
WINDOW["ULTOSC"] = lambda q: {"": ind.ultosc(_p(q, "p1", 7), _p(q, "p2", 14), _p(q, "p3", 28))}
WINDOW["BETA"] = lambda q: {"": ind.beta("_return_" + _p(q, "x", "high"), "_return_" + _p(q, "y", "low"), _p(q, "n", 5))}
WINDOW["CORREL"] = lambda q: {"": ind.correl(_p(q, "x", "high"), _p(q, "y", "low"), _p(q, "n", 30))}

#: Columns that an indicator's windows read besides the bars' own.
INPUTS: dict[str, WindowBuilder] = {
    "MFI": lambda q: ind.mfi_inputs(),
    "ULTOSC": lambda q: ind.ultosc_inputs(),
    "BETA": lambda q: {"_return_" + x: ind.one_row_return(x) for x in (_p(q, "x", "high"), _p(q, "y", "low"))},
}

KERNEL: dict[str, tuple[list[str], KernelBuilder]] = {
    "EMA": (["close"], lambda a, q: {"": rec.ema(_x(a, q), _p(q, "n", 30))}),
    "DEMA": (["close"], lambda a, q: {"": rec.ema_family(_x(a, q), _p(q, "n", 30))["dema"]}),
    "TEMA": (["close"], lambda a, q: {"": rec.ema_family(_x(a, q), _p(q, "n", 30))["tema"]}),
    "T3": (["close"], lambda a, q: {"": rec.t3(_x(a, q), _p(q, "n", 5), _p(q, "v", 0.7))}),
    "KAMA": (["close"], lambda a, q: {"": rec.kama(_x(a, q), _p(q, "n", 30))}),
    "RSI": (["close"], lambda a, q: {"": rec.rsi_cmo(_x(a, q), _p(q, "n", 14))["rsi"]}),
    "CMO": (["close"], lambda a, q: {"": rec.rsi_cmo(_x(a, q), _p(q, "n", 14))["cmo"]}),
    "MACD": (["close"], lambda a, q: rec.macd(_x(a, q), _p(q, "fast", 12), _p(q, "slow", 26), _p(q, "signal", 9))),
    "MACDFIX": (["close"], lambda a, q: rec.macd(_x(a, q), 12, 26, _p(q, "signal", 9), k_fast=0.15, k_slow=0.075)),
    "TRIX": (["close"], lambda a, q: {"": rec.trix(_x(a, q), _p(q, "n", 30))}),
    "ATR": (["high", "low", "close"], lambda a, q: {"": rec.atr(_trange(a), _p(q, "n", 14))}),
    "NATR": (["high", "low", "close"], lambda a, q: {"": _natr(a, _p(q, "n", 14))}),
    "SAR": (["high", "low"], lambda a, q: {"": cy.parabolic_sar(a["high"], a["low"], 0.0, 0.0, _p(q, "acceleration", 0.02), _p(q, "acceleration", 0.02), _p(q, "maximum", 0.2), _p(q, "acceleration", 0.02), _p(q, "acceleration", 0.02), _p(q, "maximum", 0.2))}),
    "MAMA": (["high", "low"], lambda a, q: {k: cy.masked_from(cy.hilbert(_median(a, q), _p(q, "fast_limit", 0.5), _p(q, "slow_limit", 0.05))[k], 32) for k in ("mama", "fama")}),
    "HT_DCPERIOD": (["high", "low"], lambda a, q: {"": cy.masked_from(cy.hilbert(_median(a, q))["smooth_period"], 32)}),
    "HT_TRENDLINE": (["high", "low"], lambda a, q: {"": cy.masked_from(cy.hilbert(_median(a, q))["trendline"], 63)}),
}
KERNEL["MA"] = (["close"], lambda a, q: {"": mv.ma(_x(a, q), _p(q, "n", 30), _p(q, "matype", 0))})
KERNEL["TRIMA"] = (["close"], lambda a, q: {"": mv.trima(_x(a, q), _p(q, "n", 30))})
KERNEL["MACDEXT"] = (["close"], lambda a, q: mv.macd_ext(
    _x(a, q), _p(q, "fast", 12), _p(q, "fast_matype", 0), _p(q, "slow", 26), _p(q, "slow_matype", 0),
    _p(q, "signal", 9), _p(q, "signal_matype", 0)))
KERNEL["BBANDS_MA"] = (["close"], lambda a, q: mv.bbands(_x(a, q), _p(q, "n", 5), _p(q, "up", 2.0), _p(q, "dn", 2.0), _p(q, "matype", 0)))
for _name in ("PLUS_DM", "MINUS_DM", "PLUS_DI", "MINUS_DI", "DX", "ADX", "ADXR"):
    KERNEL[_name] = (["high", "low", "close"], (lambda key: lambda a, q: {"": rec.directional(a["high"], a["low"], a["close"], _p(q, "n", 14))[key]})(_name.lower()))
for _name, _parts, _first in (
    ("HT_DCPHASE", {"": "dcphase"}, 63),
    ("HT_PHASOR", {"inphase": "inphase", "quadrature": "quadrature"}, 32),
    ("HT_SINE", {"sine": "sine", "leadsine": "leadsine"}, 63),
    ("HT_TRENDMODE", {"": "trendmode"}, 63),
):
    KERNEL[_name] = (["high", "low"], (lambda parts, first: lambda a, q: _cycle_parts(a, q, parts, first))(_parts, _first))
for _name in ("APO", "PPO"):
    KERNEL[_name + "_MA"] = (["close"], (lambda key: lambda a, q: {"": mv.average_gap(_x(a, q), _p(q, "fast", 12), _p(q, "slow", 26), _p(q, "matype", 0))[key]})(_name.lower()))
KERNEL["ADOSC"] = (["high", "low", "close", "volume"], lambda a, q: {"": rec.adosc(_ad_line(a), _p(q, "fast", 3), _p(q, "slow", 10))})
KERNEL["MAVP"] = (["high", "low", "close"], lambda a, q: {"": mv.variable_ma(_x(a, q), _periods(a, q), _p(q, "shortest", 2), _p(q, "longest", 30), _p(q, "matype", 0))})
KERNEL["SAREXT"] = (["high", "low"], lambda a, q: {"": cy.parabolic_sar(
    a["high"], a["low"], _p(q, "start_value", 0.0), _p(q, "offset_on_reverse", 0.0),
    _p(q, "af_init_long", 0.02), _p(q, "af_long", 0.02), _p(q, "af_max_long", 0.2),
    _p(q, "af_init_short", 0.02), _p(q, "af_short", 0.02), _p(q, "af_max_short", 0.2), signed=True)})
KERNEL["STOCH"] = (["high", "low", "close"], lambda a, q: _stochastic(a, q))
KERNEL["STOCHF"] = (["high", "low", "close"], lambda a, q: _fast_stochastic(a["high"], a["low"], a["close"], q))
KERNEL["STOCHRSI"] = (["close"], lambda a, q: _fast_stochastic(*[rec.rsi_cmo(_x(a, q), _p(q, "n", 14))["rsi"]] * 3, q))


def _x(a, q):
    return a[_p(q, "x", "close")]


def _median(a, q):
    return a[q["x"]] if "x" in q else (a["high"] + a["low"]) / 2


def _cycle_parts(a, q, parts, first):
    found = cy.hilbert(_median(a, q))
    return {part: cy.masked_from(found[key], first) for part, key in parts.items()}


def _periods(a, q):
    """The column that ``periods`` names, else the median price's own cycle."""
    return a[q["periods"]] if "periods" in q else cy.masked_from(cy.hilbert((a["high"] + a["low"]) / 2)["smooth_period"], 32)


def _ad_line(a):
    span = a["high"] - a["low"]
    place = np.divide(2 * a["close"] - a["high"] - a["low"], span, out=np.zeros(len(span)), where=span != 0)
    return np.cumsum(place * np.nan_to_num(a["volume"]))


def _stochastic(a, q):
    raw = mv.place_in_range(a["high"], a["low"], a["close"], _p(q, "fast_k", 5))
    k, d = mv.smoothed_pair(mv.ma(raw, _p(q, "slow_k", 3), _p(q, "slow_k_matype", 0)), _p(q, "slow_d", 3), _p(q, "slow_d_matype", 0))
    return {"k": k, "d": d}


def _fast_stochastic(high, low, close, q):
    k, d = mv.smoothed_pair(mv.place_in_range(high, low, close, _p(q, "fast_k", 5)), _p(q, "fast_d", 3), _p(q, "fast_d_matype", 0))
    return {"k": k, "d": d}


def _trange(a):
    h, l, c = a["high"], a["low"], a["close"]
    tr = np.full(len(c), np.nan)
    if len(c) > 1:
        tr[1:] = np.maximum(h[1:], c[:-1]) - np.minimum(l[1:], c[:-1])
    return tr


def _natr(a, n):
    atr = rec.atr(_trange(a), n)
    c = a["close"]
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.where(np.isnan(atr), np.nan, np.where(c < EPS, 0.0, 100.0 * atr / c))


def _column_name(name: str, params: dict, part: str, spelled: bool = False) -> str:
    """The indicator, its parameters (with their names if ``spelled``) and the part."""
    values = [(k + "_" if spelled else "") + (v if isinstance(v, str) else f"{v:g}".replace(".", "p").replace("-", "m")) for k, v in sorted(params.items())]
    return "_".join(filter(None, (name.lower(), *values, part)))


def _alike(specs: list[tuple[str, dict]]) -> set[str]:
    """Names that different settings would share if only their values were given."""
    settings = {(name.upper(), tuple(sorted(params.items()))) for name, params in specs}
    counted = Counter(_column_name(name, dict(params), "") for name, params in settings)
    return {name for name, n in counted.items() if n > 1}


def with_indicators(bars: DataFrame, specs: list[tuple[str, dict]]) -> DataFrame:
    """Apply indicators chosen by name with default or given parameters.

    Text parameters (``x``, ``y``, ``periods``) name columns of ``bars``.
    Window-class indicators are one projection, candle patterns (``CDL...``)
    share two window layers, and recurrence-class indicators share one kernel
    call per coin that carries the other columns through.  Unknown names, and
    parameters for a candle pattern, raise ``ValueError`` when the plan is
    built.

    Columns are named for the indicator and its values, as ``sma_20``; where that
    would be the same for two settings, parameters are named too, as ``apo_fast_5``."""
    alike = _alike(specs)
    shapes = {*candles.pattern_names({1, 2, 3, 4, 5})}
    win: dict[str, Column] = {}
    inputs: dict[str, Column] = {}
    chosen: dict[str, None] = {}
    kern_specs = []
    for name, params in specs:
        key = name.upper()
        if params.get("matype", 0) != 0 and key + "_MA" in KERNEL:
            key += "_MA"
        spelled = _column_name(name, params, "") in alike
        if key in WINDOW:
            inputs |= INPUTS.get(key, lambda q: {})(params)
            for part, col in WINDOW[key](params).items():
                win[_column_name(key, params, part, spelled)] = col
        elif key in KERNEL:
            kern_specs.append((key, params, spelled))
        elif key in shapes and not params:
            chosen[key.lower()] = None
        else:
            raise ValueError(f"unknown indicator {name!r}" if key not in shapes else f"{name!r} takes no parameters")
    named = [v for _, params in specs for v in params.values() if isinstance(v, str)]
    base_cols = list(dict.fromkeys(["open", "high", "low", "close", "volume", *named]))
    layer = bars.select("coin", "ts", *base_cols, *[c.alias(n) for n, c in inputs.items()])
    layer = layer.select("coin", "ts", *base_cols, *[c.alias(n) for n, c in win.items()])
    if chosen:
        kept = {"_" + c: c for c in candles.PRICES}
        others = [c for c in layer.columns if c not in ("coin", "ts", *candles.PRICES)]
        layer = layer.withColumns({k: F.col(c) for k, c in kept.items()})
        layer = candles.patterns(layer, chosen, carry=[*others, *kept]).withColumnsRenamed(kept)
    carry = [*win, *chosen]
    if not kern_specs:
        return layer.select("coin", "ts", *carry)
    # a kernel's output parts are known only after a call, so each one is
    # run once on a three-row series to name the output columns
    probe = {c: np.linspace(1.0, 2.0, 3) for c in base_cols}
    plan = {}
    for key, params, spelled in kern_specs:
        fn = KERNEL[key][1]
        plan[_column_name(key, params, "", spelled)] = (fn, params, {part: _column_name(key, params, part, spelled) for part in fn(probe, params)})
    outputs = [column for _, _, parts in plan.values() for column in parts.values()]

    def kernel(a):
        out = {}
        for fn, params, parts in plan.values():
            found = fn(a, params)
            out |= {column: found[part] for part, column in parts.items()}
        return out

    needed = sorted({c for key, params, _ in kern_specs for c in (*KERNEL[key][0], *(v for v in params.values() if isinstance(v, str)))})
    k = run_kernel(layer, kernel, needed, double_outputs(*outputs), passthrough=carry)
    return k.select("coin", "ts", *carry, *outputs)


DEFAULT_SPECS = [
    ("SMA", {"n": 20}),
    ("EMA", {"n": 20}),
    ("BBANDS", {"n": 20, "up": 2.0, "dn": 2.0}),
    ("RSI", {"n": 14}),
    ("MACD", {}),
    ("ATR", {"n": 14}),
    ("ADX", {"n": 14}),
    ("CCI", {"n": 14}),
    ("WILLR", {"n": 14}),
    ("AROONOSC", {"n": 14}),
    ("SAR", {}),
    ("LINEARREG_SLOPE", {"n": 14}),
]


def indicator_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """A typical list of indicators chosen by name (trend, momentum,
    volatility and stops) over every coin's bars in one job."""
    return with_indicators(clean_bars(spark, base_dir, WITH_VOLUME), DEFAULT_SPECS)
