"""Recurrence kernels on one series (NumPy arrays, NaN = missing).

Conventions: an output is NaN before its first defined row.  A missing input
after the start leaves that row's output missing and carries the state over
it.  ``first_valid`` is the first row where the input is present, so chained
averages (an average of an average) start where their input starts.

Smoothing rules, written from their definitions:

* EMA(n): ``k = 2 / (n + 1)``; seeded with the mean of its first n inputs;
  then ``y += k * (v - y)``.
* Wilder(n): seeded with the mean of the first n values, then
  ``y = (y * (n - 1) + v) / n``.
* WilderSum(n): seeded with the sum of the first n - 1 values, then
  ``y = y - y / n + v``.
"""

from __future__ import annotations

import math

import numpy as np

EPS = 1e-8


def nan_array(n: int) -> np.ndarray:
    return np.full(n, np.nan)


def first_valid(x: np.ndarray) -> int:
    idx = np.flatnonzero(~np.isnan(x))
    return int(idx[0]) if len(idx) else len(x)


def ema_seeded(x: np.ndarray, k: float, seed_at: int, seed_from: int) -> np.ndarray:
    """EMA with factor k whose first value, at ``seed_at``, is the mean of
    x[seed_from .. seed_at]."""
    out = nan_array(len(x))
    if seed_at >= len(x) or seed_from < 0:
        return out
    window = x[seed_from : seed_at + 1]
    if np.isnan(window).any():
        window = window[~np.isnan(window)]
        if len(window) == 0:
            return out
    y = float(window.mean())
    out[seed_at] = y
    vals = x.tolist()
    for i in range(seed_at + 1, len(vals)):
        v = vals[i]
        if v != v:
            continue
        y = y + k * (v - y)
        out[i] = y
    return out


def ema(x: np.ndarray, n: int, k: float | None = None) -> np.ndarray:
    f = first_valid(x)
    return ema_seeded(x, 2.0 / (n + 1) if k is None else k, f + n - 1, f)


def ema_first_value(x: np.ndarray, n: int) -> np.ndarray:
    """EMA seeded with its first input (no averaging warm-up)."""
    f = first_valid(x)
    return ema_seeded(x, 2.0 / (n + 1), f, f)


def t3(x: np.ndarray, n: int = 5, v: float = 0.7) -> np.ndarray:
    e1 = ema(x, n)
    e2 = ema(e1, n)
    e3 = ema(e2, n)
    e4 = ema(e3, n)
    e5 = ema(e4, n)
    e6 = ema(e5, n)
    c1 = -(v**3)
    c2 = 3 * v**2 + 3 * v**3
    c3 = -6 * v**2 - 3 * v - 3 * v**3
    c4 = 1 + 3 * v + v**3 + 3 * v**2
    return c1 * e6 + c2 * e5 + c3 * e4 + c4 * e3


def ema_family(x: np.ndarray, n: int = 30, t3_n: int = 5, t3_v: float = 0.7) -> dict[str, np.ndarray]:
    e1 = ema(x, n)
    e2 = ema(e1, n)
    e3 = ema(e2, n)
    return {
        "ema": e1,
        "dema": 2 * e1 - e2,
        "tema": 3 * e1 - 3 * e2 + e3,
        "t3": t3(x, t3_n, t3_v),
    }


def wilder_seeded_mean(v: np.ndarray, n: int, start: int) -> np.ndarray:
    """Wilder(n) over v from row ``start``: the mean of v[start .. start+n-1]
    at row start+n-1, then ``y = (y * (n - 1) + v) / n``."""
    out = nan_array(len(v))
    seed = start + n - 1
    if seed >= len(v):
        return out
    y = float(np.nanmean(v[start : seed + 1]))
    out[seed] = y
    vals = v.tolist()
    for i in range(seed + 1, len(vals)):
        val = vals[i]
        if val != val:
            continue
        y = (y * (n - 1) + val) / n
        out[i] = y
    return out


def rsi_cmo(x: np.ndarray, n: int = 14) -> dict[str, np.ndarray]:
    """Wilder-smoothed gains and losses of one-row changes; RSI and CMO from
    row f + n (f = first present row); 0 when g + l is under 1e-8."""
    f = first_valid(x)
    d = np.full(len(x), np.nan)
    if len(x) > f + 1:
        d[f + 1 :] = np.diff(x[f:])
    gains = np.where(np.isnan(d), np.nan, np.maximum(d, 0.0))
    losses = np.where(np.isnan(d), np.nan, np.maximum(-d, 0.0))
    g = wilder_seeded_mean(gains, n, f + 1)
    l = wilder_seeded_mean(losses, n, f + 1)
    s = g + l
    small = s < EPS
    with np.errstate(invalid="ignore", divide="ignore"):
        rsi = np.where(small, 0.0, 100.0 * g / s)
        cmo = np.where(small, 0.0, 100.0 * (g - l) / s)
    rsi[np.isnan(s)] = np.nan
    cmo[np.isnan(s)] = np.nan
    return {"rsi": rsi, "cmo": cmo}


def macd(x: np.ndarray, fast: int = 12, slow: int = 26, signal: int = 9,
         k_fast: float | None = None, k_slow: float | None = None) -> dict[str, np.ndarray]:
    """MACD with both averages starting on row f + slow - 1: the slow one
    seeded with the mean of its ``slow`` rows and the fast one with the mean
    of the ``fast`` rows ending there."""
    if slow < fast:
        fast, slow = slow, fast
    f = first_valid(x)
    start = f + slow - 1
    kf = 2.0 / (fast + 1) if k_fast is None else k_fast
    ks = 2.0 / (slow + 1) if k_slow is None else k_slow
    ef = ema_seeded(x, kf, start, start - fast + 1)
    es = ema_seeded(x, ks, start, f)
    line = ef - es
    sig = ema_seeded(line, 2.0 / (signal + 1), start + signal - 1, start)
    report = start + signal - 1
    line_r = line.copy()
    line_r[:report] = np.nan
    return {"macd": line_r, "signal": sig, "hist": line_r - sig}


def wilder_sum(v: np.ndarray, n: int, start: int) -> np.ndarray:
    """WilderSum(n): the sum of v[start .. start+n-2] at row start+n-2, then
    ``s = s - s / n + v``."""
    out = nan_array(len(v))
    seed = start + n - 2
    if seed >= len(v) or n < 2:
        return out
    s = float(np.nansum(v[start : seed + 1]))
    out[seed] = s
    vals = v.tolist()
    for i in range(seed + 1, len(vals)):
        val = vals[i]
        if val != val:
            continue
        s = s - s / n + val
        out[i] = s
    return out


def directional(h: np.ndarray, l: np.ndarray, c: np.ndarray, n: int = 14) -> dict[str, np.ndarray]:
    """Wilder's directional movement system starting from the first row f
    where high, low and close are all present.

    One-row values from row f + 1; smoothed movements from f + n - 1; DI and
    DX from f + n; ADX (Wilder(n) of DX) from f + 2n - 1; ADXR from
    f + 3n - 2."""
    m = len(h)
    f = first_valid(np.where(np.isnan(h) | np.isnan(l) | np.isnan(c), np.nan, 0.0))
    up = np.full(m, np.nan)
    dn = np.full(m, np.nan)
    tr = np.full(m, np.nan)
    if m > f + 1:
        hh, ll, cc = h[f:], l[f:], c[f:]
        u = hh[1:] - hh[:-1]
        d = ll[:-1] - ll[1:]
        up[f + 1 :] = np.where((u > d) & (u > 0), u, 0.0)
        dn[f + 1 :] = np.where((d > u) & (d > 0), d, 0.0)
        pc = cc[:-1]
        tr[f + 1 :] = np.maximum(hh[1:] - ll[1:], np.maximum(np.abs(hh[1:] - pc), np.abs(ll[1:] - pc)))
    pdm = wilder_sum(up, n, f + 1)
    mdm = wilder_sum(dn, n, f + 1)
    str_ = wilder_sum(tr, n, f + 1)
    with np.errstate(invalid="ignore", divide="ignore"):
        pdi = np.where(str_ < EPS, 0.0, 100.0 * pdm / str_)
        mdi = np.where(str_ < EPS, 0.0, 100.0 * mdm / str_)
        ssum = pdi + mdi
        dx = np.where(ssum < EPS, 0.0, 100.0 * np.abs(pdi - mdi) / ssum)
    di_from = f + n
    for arr in (pdi, mdi, dx):
        arr[np.isnan(str_)] = np.nan
        arr[: min(di_from, m)] = np.nan
    adx = wilder_seeded_mean(dx, n, di_from)
    adxr = np.full(m, np.nan)
    lag = n - 1
    if m > lag:
        adxr[lag:] = (adx[lag:] + adx[:-lag]) / 2 if lag > 0 else adx
    return {
        "plus_dm": pdm,
        "minus_dm": mdm,
        "plus_di": pdi,
        "minus_di": mdi,
        "dx": dx,
        "adx": adx,
        "adxr": adxr,
    }


def atr(tr: np.ndarray, n: int = 14) -> np.ndarray:
    """Wilder(n) of the true range, which starts one row after the series."""
    return wilder_seeded_mean(tr, n, first_valid(tr))


def trix(x: np.ndarray, n: int = 30) -> np.ndarray:
    e3 = ema(ema(ema(x, n), n), n)
    out = nan_array(len(x))
    prev = e3[:-1]
    cur = e3[1:]
    with np.errstate(invalid="ignore", divide="ignore"):
        out[1:] = np.where(prev == 0, 0.0, 100.0 * (cur / prev - 1))
    out[1:][np.isnan(prev) | np.isnan(cur)] = np.nan
    return out


def kama(x: np.ndarray, n: int = 30, fast: int = 2, slow: int = 30) -> np.ndarray:
    """Kaufman's adaptive average: efficiency ratio over n changes, smoothing
    ``(er * (2/(fast+1) - 2/(slow+1)) + 2/(slow+1))^2``, seeded with x at row
    f + n - 1."""
    m = len(x)
    out = nan_array(m)
    f = first_valid(x)
    seed = f + n - 1
    if seed + 1 >= m:
        return out
    fast_k = 2.0 / (fast + 1)
    slow_k = 2.0 / (slow + 1)
    vals = x.tolist()
    absdiff = [0.0] + [abs(vals[i] - vals[i - 1]) for i in range(1, m)]
    y = vals[seed]
    noise = sum(absdiff[seed - n + 2 : seed + 1])
    for t in range(seed + 1, m):
        noise += absdiff[t]
        if t - n >= f + 1:
            noise -= absdiff[t - n]
        direction = abs(vals[t] - vals[t - n])
        er = 1.0 if noise < EPS else direction / noise
        sc = (er * (fast_k - slow_k) + slow_k) ** 2
        y = y + sc * (vals[t] - y)
        out[t] = y
    return out


def adosc(ad: np.ndarray, fast: int = 3, slow: int = 10) -> np.ndarray:
    """EMA(fast) - EMA(slow) of the A/D line, both seeded with its first
    value; reported from row f + slow - 1 (periods are not swapped)."""
    f = first_valid(ad)
    out = ema_first_value(ad, fast) - ema_first_value(ad, slow)
    out[: min(f + max(fast, slow) - 1, len(out))] = np.nan
    return out


def _finite(a: np.ndarray) -> np.ndarray:
    return np.where(np.isfinite(a), a, np.nan)


def isclose(a: float, b: float) -> bool:
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=0.0)
