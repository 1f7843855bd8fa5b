"""Moving averages chosen by type, for one series (NumPy; run in the
per-series kernel), and the indicators built on them.

``matype``: 0 SMA, 1 EMA, 2 WMA, 3 DEMA, 4 TEMA, 5 TRIMA, 6 KAMA, 7 MAMA,
8 T3.  Each returns NaN before its first defined row; a period of 1 copies
the input.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from barwise.operators import cycles as cy
from barwise.operators import recurrences as rec

MATYPES = {0: "SMA", 1: "EMA", 2: "WMA", 3: "DEMA", 4: "TEMA", 5: "TRIMA", 6: "KAMA", 7: "MAMA", 8: "T3"}


def _windowed(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """sum(weights[j] * x[t - n + 1 + j]) for each t from the first full
    window of valid values (weights oldest first)."""
    n = len(weights)
    out = np.full(len(x), np.nan)
    f = rec.first_valid(x)
    if f + n > len(x):
        return out
    out[f + n - 1 :] = np.convolve(x[f:], weights[::-1], mode="valid")
    return out


def sma(x, n):
    return _windowed(x, np.full(n, 1.0 / n))


def wma(x, n):
    w = np.arange(1, n + 1, dtype=float)
    return _windowed(x, w / w.sum())


def trima(x, n):
    if n % 2 == 1:
        a = b = (n + 1) // 2
    else:
        a, b = n // 2, n // 2 + 1
    return sma(sma(x, a), b)


def ma(x: np.ndarray, n: int, matype: int = 0) -> np.ndarray:
    if n == 1:
        return np.array(x, dtype=float)
    kind = MATYPES[int(matype)]
    if kind == "SMA":
        return sma(x, n)
    if kind == "EMA":
        return rec.ema(x, n)
    if kind == "WMA":
        return wma(x, n)
    if kind == "DEMA":
        return rec.ema_family(x, n)["dema"]
    if kind == "TEMA":
        return rec.ema_family(x, n)["tema"]
    if kind == "TRIMA":
        return trima(x, n)
    if kind == "KAMA":
        return rec.kama(x, n)
    if kind == "MAMA":
        return cy.masked_from(cy.hilbert(x)["mama"], 32)
    return rec.t3(x, n, 0.7)


def macd_ext(x, fast=12, fast_matype=0, slow=26, slow_matype=0, signal=9, signal_matype=0) -> dict[str, np.ndarray]:
    """MACD with a chosen average for each of its three parts; the line
    starts where both averages exist and the signal averages the line from
    there."""
    if slow < fast:
        fast, slow = slow, fast
        fast_matype, slow_matype = slow_matype, fast_matype
    line = ma(x, fast, fast_matype) - ma(x, slow, slow_matype)
    sig = ma(line, signal, signal_matype)
    line = np.where(np.isnan(sig), np.nan, line)
    return {"macd": line, "signal": sig, "hist": line - sig}


def bbands(x, n=5, up=2.0, dn=2.0, matype=0) -> dict[str, np.ndarray]:
    """Bands around the chosen average; the deviation is always the
    population deviation around the simple mean, 0 under 1e-8 variance."""
    mid = ma(x, n, matype)
    mean = sma(x, n)
    mean2 = sma(x * x, n)
    var = np.maximum(mean2 - mean * mean, 0.0)
    sd = np.where(var < 1e-8, 0.0, np.sqrt(var))
    return {"upper": mid + up * sd, "middle": mid, "lower": mid - dn * sd}


def average_gap(x, fast=12, slow=26, matype=0) -> dict[str, np.ndarray]:
    """Distance between a fast and a slow average of the chosen kind (apo), and
    the same in percent of the slow one (ppo, 0 where that is 0)."""
    quick, steady = (ma(x, n, matype) for n in sorted((fast, slow)))
    gap = quick - steady
    return {"apo": gap, "ppo": 100.0 * np.divide(gap, steady, out=np.where(np.isnan(gap), np.nan, 0.0), where=steady != 0)}


def variable_ma(x, periods, shortest=2, longest=30, matype=0) -> np.ndarray:
    """The chosen average over each row's own period, held within the bounds."""
    n = np.clip(np.trunc(periods), shortest, longest)
    out = rec.nan_array(len(x))
    for period in np.unique(n[~np.isnan(n)]):
        out[n == period] = ma(x, int(period), matype)[n == period]
    out[: longest - 1] = np.nan
    return out


def place_in_range(high, low, close, n=5) -> np.ndarray:
    """Where the close stands between the lowest low (0) and the highest high
    (100) of ``n`` rows; 0 where both are equal."""
    top, bottom = pd.Series(high).rolling(n).max().to_numpy(), pd.Series(low).rolling(n).min().to_numpy()
    span = top - bottom
    return 100.0 * np.divide(close - bottom, span, out=np.where(np.isnan(span), np.nan, 0.0), where=span != 0)


def smoothed_pair(k, n=3, matype=0) -> tuple[np.ndarray, np.ndarray]:
    """A line and its average, both from the row where the average starts."""
    d = ma(k, n, matype)
    return np.where(np.isnan(d), np.nan, k), d
