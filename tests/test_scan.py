"""The chunked scan against recurrences written row by row."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from barwise.operators.scan import chain, decayed, ema, running_sum, scan, wilder, wilder_sum

START = dt.datetime(2024, 1, 1)


def series(n, seed, gaps=()):
    rng = np.random.default_rng(seed)
    values = np.round(100 + rng.normal(size=n).cumsum(), 4).tolist()
    return [None if i in gaps else v for i, v in enumerate(values)]


def averaged(values, n, k):
    """Mean of the first n values, then y += k * (v - y); missing rows don't count."""
    out, seen, y = [], [], None
    for v in values:
        if v is None:
            out.append(None)
            continue
        seen.append(v)
        if len(seen) == n:
            y = sum(seen) / n
        elif len(seen) > n:
            y += k * (v - y)
        out.append(y)
    return out


def test_decay_over_many_blocks():
    rng = np.random.default_rng(0)
    x = rng.normal(size=5000)
    for keep in (0.0, 0.05, 2 / 3, 0.999, 1.0):
        y, want = 3.0, []
        for v in x:
            y = keep * y + v
            want.append(y)
        assert np.allclose(decayed(x, keep, 3.0), want, rtol=1e-12, atol=1e-12)


@pytest.mark.parametrize("minutes", [3, 60, 10_000])
def test_chunks_shorter_and_longer_than_the_warm_up(spark, minutes):
    """One coin with most rows, one with gaps, one shorter than the warm-up."""
    coins = {"HOT": series(900, 1), "GAPS": series(200, 2, gaps={0, 1, 30, 31, 32, 33, 90, 199}), "SHORT": series(4, 3), "EMPTY": [None] * 5}
    rows = [(c, START + dt.timedelta(minutes=i), v, i) for c, vs in coins.items() for i, v in enumerate(vs)]
    bars = spark.createDataFrame(rows, "coin string, ts timestamp, x double, row int").repartition(4)
    smoothers = chain("x", 10, 3, "e") | {"w": wilder("x", 7), "gap": ema({"e1": 1.0, "e2": -1.0}, 5, 18), "sum": running_sum("x"), "ws": wilder_sum("x", 6)}
    got = scan(bars, ["x"], smoothers, list(smoothers), passthrough=["row"], chunk_ms=minutes * 60_000).toPandas().sort_values(["coin", "row"])
    assert len(got) == len(rows)
    for coin, values in coins.items():
        want = {"e1": averaged(values, 10, 2 / 11), "w": averaged(values, 7, 1 / 7)}
        want["e2"] = averaged(want["e1"], 10, 2 / 11)
        want["e3"] = averaged(want["e2"], 10, 2 / 11)
        want["gap"] = averaged([None if b is None else a - b for a, b in zip(want["e1"], want["e2"], strict=True)], 5, 1 / 3)
        total, wilders, seen = 0.0, None, []
        want["sum"], want["ws"] = [], []
        for v in values:
            if v is not None:
                total += v
                seen.append(v)
                wilders = sum(seen) if len(seen) == 5 else wilders - wilders / 6 + v if len(seen) > 5 else None
            want["sum"].append(None if v is None else total)
            want["ws"].append(None if v is None else wilders)
        mine = got[got["coin"] == coin]
        for name, expected in want.items():
            for a, b in zip(mine[name], expected, strict=True):
                assert (pd.isna(a) and b is None) or math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-11), (coin, name)


def test_no_rows(spark):
    empty = spark.createDataFrame([], "coin string, ts timestamp, x double")
    assert scan(empty, ["x"], {"e": ema("x", 3)}, ["e"]).count() == 0
