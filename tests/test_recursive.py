"""Recurrence jobs against straightforward per-row Python versions written
from the indicator definitions (no shared code with the library)."""

import math

import numpy as np
import pandas as pd
import pytest
from _oracle import assert_frames_match, duck

from barwise.plans import recursive as R
from barwise.plans.common import CLEAN_BARS_SQL


@pytest.fixture(scope="module")
def bars(sf001):
    return duck(sf001, f"WITH {CLEAN_BARS_SQL} SELECT * FROM clean ORDER BY coin, ts")


def per_coin(bars, fn):
    frames = []
    for coin, g in bars.groupby("coin", sort=True):
        g = g.sort_values("ts").reset_index(drop=True)
        out = fn(g)
        out.insert(0, "ts", g["ts"].values)
        out.insert(0, "coin", coin)
        frames.append(out)
    return pd.concat(frames, ignore_index=True)


def ema_list(vals, n, start):
    """EMA seeded by the mean of vals[start:start+n]."""
    out = [None] * len(vals)
    if start + n > len(vals):
        return out
    k = 2 / (n + 1)
    e = sum(vals[start : start + n]) / n
    out[start + n - 1] = e
    for i in range(start + n, len(vals)):
        e = e + k * (vals[i] - e)
        out[i] = e
    return out


def first_index(vals):
    for i, v in enumerate(vals):
        if v is not None:
            return i
    return len(vals)


def chain(vals, n):
    f = first_index(vals)
    return ema_list(vals, n, f) if f < len(vals) else [None] * len(vals)


def lin(a, b, ca, cb):
    return [None if x is None or y is None else ca * x + cb * y for x, y in zip(a, b)]


def expected_ema_family(g):
    x = g["close"].tolist()
    e1 = chain(x, 30)
    e2 = chain(e1, 30)
    e3 = chain(e2, 30)
    t = [chain(x, 5)]
    for _ in range(5):
        t.append(chain(t[-1], 5))
    v = 0.7
    c = [-(v**3), 3 * v * v + 3 * v**3, -6 * v * v - 3 * v - 3 * v**3, 1 + 3 * v + v**3 + 3 * v * v]
    t3 = [
        None if t[5][i] is None else c[0] * t[5][i] + c[1] * t[4][i] + c[2] * t[3][i] + c[3] * t[2][i]
        for i in range(len(x))
    ]
    dema = lin(e1, e2, 2, -1)
    tema = [None if e3[i] is None else 3 * e1[i] - 3 * e2[i] + e3[i] for i in range(len(x))]
    return pd.DataFrame({"ema": e1, "dema": dema, "tema": tema, "t3": t3}, dtype="float64")


def expected_rsi(g, col="close"):
    x = g[col].tolist()
    rsi, cmo = [None] * len(x), [None] * len(x)
    if len(x) > 14:
        gains = [max(x[i] - x[i - 1], 0) for i in range(1, len(x))]
        losses = [max(x[i - 1] - x[i], 0) for i in range(1, len(x))]
        ag, al = sum(gains[:14]) / 14, sum(losses[:14]) / 14
        for t in range(14, len(x)):
            if t > 14:
                ag = (13 * ag + gains[t - 1]) / 14
                al = (13 * al + losses[t - 1]) / 14
            s = ag + al
            rsi[t] = 0.0 if s < 1e-8 else 100 * ag / s
            cmo[t] = 0.0 if s < 1e-8 else 100 * (ag - al) / s
    return pd.DataFrame({"rsi": rsi, "cmo": cmo}, dtype="float64")


def expected_macd(g):
    x = g["close"].tolist()
    n = len(x)
    out = {k: [None] * n for k in ["macd", "signal", "hist", "macdfix", "macdfix_signal"]}
    if n < 26:
        return pd.DataFrame(out, dtype="float64")
    for name, kf, ks in [("", 2 / 13, 2 / 27), ("fix", 0.15, 0.075)]:
        slow = sum(x[0:26]) / 26
        fast = sum(x[14:26]) / 12
        line = [None] * n
        line[25] = fast - slow
        for t in range(26, n):
            slow += ks * (x[t] - slow)
            fast += kf * (x[t] - fast)
            line[t] = fast - slow
        sig = [None] * n
        if n >= 34:
            s = sum(line[25:34]) / 9
            sig[33] = s
            for t in range(34, n):
                s += 0.2 * (line[t] - s)
                sig[t] = s
        for t in range(33, n):
            out["macd" + name][t] = line[t]
            out["signal" if not name else "macdfix_signal"][t] = sig[t]
            if not name:
                out["hist"][t] = line[t] - sig[t]
    return pd.DataFrame(out, dtype="float64")


def expected_directional(h, l, c, n, f):
    m = len(h)
    res = {k: [None] * m for k in R.DIRECTIONAL_COLUMNS}
    pdm1, mdm1, tr1 = {}, {}, {}
    for t in range(f + 1, m):
        up, dn = h[t] - h[t - 1], l[t - 1] - l[t]
        pdm1[t] = up if (up > dn and up > 0) else 0.0
        mdm1[t] = dn if (dn > up and dn > 0) else 0.0
        tr1[t] = max(h[t] - l[t], abs(h[t] - c[t - 1]), abs(l[t] - c[t - 1]))
    seed = f + n - 1
    if seed >= m:
        return res
    sp = sum(pdm1[t] for t in range(f + 1, seed + 1))
    sm = sum(mdm1[t] for t in range(f + 1, seed + 1))
    st = sum(tr1[t] for t in range(f + 1, seed + 1))
    res["plus_dm"][seed], res["minus_dm"][seed] = sp, sm
    dxs = {}
    for t in range(seed + 1, m):
        sp = sp - sp / n + pdm1[t]
        sm = sm - sm / n + mdm1[t]
        st = st - st / n + tr1[t]
        res["plus_dm"][t], res["minus_dm"][t] = sp, sm
        pdi = 0.0 if st < 1e-8 else 100 * sp / st
        mdi = 0.0 if st < 1e-8 else 100 * sm / st
        res["plus_di"][t], res["minus_di"][t] = pdi, mdi
        dx = 0.0 if pdi + mdi < 1e-8 else 100 * abs(pdi - mdi) / (pdi + mdi)
        res["dx"][t] = dx
        dxs[t] = dx
    first_dx = f + n
    if first_dx + n - 1 < m:
        adx = sum(dxs[t] for t in range(first_dx, first_dx + n)) / n
        res["adx"][first_dx + n - 1] = adx
        for t in range(first_dx + n, m):
            adx = ((n - 1) * adx + dxs[t]) / n
            res["adx"][t] = adx
    for t in range(m):
        if t - (n - 1) >= 0 and res["adx"][t] is not None and res["adx"][t - (n - 1)] is not None:
            res["adxr"][t] = (res["adx"][t] + res["adx"][t - (n - 1)]) / 2
    return res


def expected_ta_directional(g):
    r = expected_directional(g["high"].tolist(), g["low"].tolist(), g["close"].tolist(), 14, 0)
    return pd.DataFrame(r, dtype="float64")


def expected_directional_movement(g):
    o = g["open"].tolist()
    h = [None] * len(o)
    l = [None] * len(o)
    for t in range(59, len(o)):
        h[t] = max(o[t - 59 : t + 1])
        l[t] = min(o[t - 59 : t + 1])
    if len(o) <= 59:
        r = {k: [None] * len(o) for k in R.DIRECTIONAL_COLUMNS}
    else:
        r = expected_directional(h, l, o, 60, 59)
    return pd.DataFrame({k: r[k] for k in ["dx", "adx", "minus_dm", "plus_dm"]}, dtype="float64")


def expected_volatility(g):
    hi, lo, c = g["high"].tolist(), g["low"].tolist(), g["close"].tolist()
    n = len(c)
    tr, atr, natr = [None] * n, [None] * n, [None] * n
    for t in range(1, n):
        tr[t] = max(hi[t], c[t - 1]) - min(lo[t], c[t - 1])
    if n > 14:
        a = sum(tr[1:15]) / 14
        for t in range(14, n):
            if t > 14:
                a = (13 * a + tr[t]) / 14
            atr[t] = a
            natr[t] = 0.0 if c[t] < 1e-8 else 100 * a / c[t]
    return pd.DataFrame({"trange": tr, "atr": atr, "natr": natr}, dtype="float64")


def expected_trix(g):
    x = g["close"].tolist()
    e3 = chain(chain(chain(x, 30), 30), 30)
    out = [None] * len(x)
    for t in range(1, len(x)):
        if e3[t] is not None and e3[t - 1] is not None:
            out[t] = 0.0 if e3[t - 1] == 0 else 100 * (e3[t] / e3[t - 1] - 1)
    return pd.DataFrame({"trix": out}, dtype="float64")


def expected_kama(g):
    x = g["close"].tolist()
    n = 30
    out = [None] * len(x)
    if len(x) > n:
        k = x[n - 1]
        for t in range(n, len(x)):
            noise = sum(abs(x[i] - x[i - 1]) for i in range(t - n + 1, t + 1))
            er = 1.0 if noise < 1e-8 else abs(x[t] - x[t - n]) / noise
            sc = (er * (2 / 3 - 2 / 31) + 2 / 31) ** 2
            k = k + sc * (x[t] - k)
            out[t] = k
    return pd.DataFrame({"kama": out}, dtype="float64")


def expected_volume_flow(g):
    hi, lo, c = g["high"].tolist(), g["low"].tolist(), g["close"].tolist()
    v = [0.0 if (x is None or (isinstance(x, float) and math.isnan(x))) else x for x in g["volume"].tolist()]
    n = len(c)
    ad, obv, adosc = [None] * n, [None] * n, [None] * n
    run = 0.0
    for t in range(n):
        rng = hi[t] - lo[t]
        run += 0.0 if rng == 0 else ((c[t] - lo[t]) - (hi[t] - c[t])) / rng * v[t]
        ad[t] = run
    o = v[0]
    obv[0] = o
    for t in range(1, n):
        o += v[t] if c[t] > c[t - 1] else (-v[t] if c[t] < c[t - 1] else 0.0)
        obv[t] = o
    f3 = f10 = ad[0]
    for t in range(n):
        if t > 0:
            f3 += 0.5 * (ad[t] - f3)
            f10 += (2 / 11) * (ad[t] - f10)
        if t >= 9:
            adosc[t] = f3 - f10
    return pd.DataFrame({"ad": ad, "adosc": adosc, "obv": obv}, dtype="float64")


CASES = [
    ("ta_ema_family", R.ta_ema_family, expected_ema_family),
    ("ta_rsi_cmo", R.ta_rsi_cmo, expected_rsi),
    ("ta_macd", R.ta_macd, expected_macd),
    ("ta_directional", R.ta_directional, expected_ta_directional),
    ("directional_movement", R.directional_movement, expected_directional_movement),
    ("ta_volatility", R.ta_volatility, expected_volatility),
    ("ta_trix", R.ta_trix, expected_trix),
    ("ta_kama", R.ta_kama, expected_kama),
    ("ta_volume_flow", R.ta_volume_flow, expected_volume_flow),
]


@pytest.mark.parametrize("name,job,expected", CASES, ids=[c[0] for c in CASES])
def test_recurrence_matches_definition(spark, sf001, bars, name, job, expected):
    got = job(spark, sf001).toPandas()
    want = per_coin(bars, expected)
    assert_frames_match(got, want[got.columns.tolist()], ["coin", "ts"], rtol=1e-7, atol=1e-7)


def test_rsi_bollinger_bands_are_symmetric(spark, sf001):
    d = R.rsi_bollinger(spark, sf001).toPandas()
    ok = d.dropna(subset=["mid", "up_2"])
    assert len(ok) > 0
    assert np.allclose(ok["up_2"] - ok["mid"], ok["mid"] - ok["low_2"])
    first = d.dropna(subset=["mid"]).groupby("coin").size()
    counts = d.groupby("coin").size()
    assert ((counts - first) == 114).all()


def test_stochastic_ranges(spark, sf001):
    # Price stochastics can leave [0, 100] when a revised close lies outside
    # its bar's range, so only the RSI-based pair is checked here.
    d = R.ta_stochastic(spark, sf001).toPandas()
    for c in ["stochrsi_k", "stochrsi_d"]:
        v = d[c].dropna()
        assert len(v) > 0 and v.between(-1e-9, 100 + 1e-9).all(), c


def test_stochastics_match_definition(spark, sf001, bars):
    got = R.ta_stochastic(spark, sf001).toPandas()
    frames = []
    for coin, g in bars.groupby("coin", sort=True):
        g = g.sort_values("ts").reset_index(drop=True)
        hh = g["high"].rolling(5).max()
        ll = g["low"].rolling(5).min()
        k_raw = np.where(hh == ll, 0.0, 100 * (g["close"] - ll) / (hh - ll))
        k_raw = pd.Series(np.where(hh.isna(), np.nan, k_raw))
        slow_k = k_raw.rolling(3).mean()
        slow_d = slow_k.rolling(3).mean()
        rsi = expected_rsi(g)["rsi"]
        rmax, rmin = rsi.rolling(5).max(), rsi.rolling(5).min()
        srsi = pd.Series(np.where(rmax == rmin, 0.0, 100 * (rsi - rmin) / (rmax - rmin)))
        srsi[rmax.isna()] = np.nan
        idx = pd.Series(np.arange(len(g)))
        frames.append(
            pd.DataFrame(
                {
                    "coin": coin,
                    "ts": g["ts"],
                    "slow_k": slow_k.where(idx >= 8),
                    "slow_d": slow_d.where(idx >= 8),
                    "fast_k": k_raw.where(idx >= 6),
                    "fast_d": slow_k.where(idx >= 6),
                    "stochrsi_k": srsi.where(idx >= 20),
                    "stochrsi_d": srsi.rolling(3).mean().where(idx >= 20),
                }
            )
        )
    want = pd.concat(frames, ignore_index=True)
    assert_frames_match(got, want[got.columns.tolist()], ["coin", "ts"], rtol=1e-7, atol=1e-7)
