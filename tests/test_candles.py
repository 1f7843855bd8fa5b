"""A hit and a near miss for candlestick patterns, on candles built here
after ten quiet warm-up bars."""

import datetime as dt

import pytest

from barwise.functions.candles import PATTERNS
from barwise.operators import candles

T0 = dt.datetime(2026, 3, 2)

# Ten ordinary candles: body 1, range 2, so BodyLong ~ 1, BodyDoji ~ 0.2.
WARMUP = [(100.0, 101.5, 99.5, 101.0) if i % 2 == 0 else (101.0, 101.5, 99.5, 100.0) for i in range(10)]


def run(spark, tail, names):
    rows = [("TESTUSDT", T0 + dt.timedelta(minutes=i), *ohlc) for i, ohlc in enumerate(WARMUP + tail)]
    df = spark.createDataFrame(rows, "coin string, ts timestamp, open double, high double, low double, close double")
    out = candles.patterns(df, names).toPandas().sort_values("ts")
    return out.iloc[-1]


CASES = [
    # name, candles after warm-up, expected on the last row
    ("CDLDOJI", [(100.0, 101.0, 99.0, 100.05)], 100),
    ("CDLDOJI", [(100.0, 101.0, 99.0, 100.5)], 0),
    ("CDLENGULFING", [(101.0, 101.2, 99.8, 100.0), (99.5, 102.0, 99.4, 101.8)], 100),
    ("CDLENGULFING", [(101.0, 101.2, 99.8, 100.0), (100.2, 102.0, 99.4, 101.8)], 0),
    ("CDLHAMMER", [(100.0, 100.5, 99.5, 100.0), (99.9, 100.05, 97.0, 100.0)], 100),
    ("CDLHAMMER", [(100.0, 100.5, 99.5, 100.0), (99.9, 100.8, 97.0, 100.0)], 0),
    ("CDLMARUBOZU", [(100.0, 103.0, 100.0, 103.0)], 100),
    ("CDLMARUBOZU", [(100.0, 104.0, 99.0, 103.0)], 0),
    ("CDLMORNINGSTAR", [(104.0, 104.1, 100.9, 101.0), (100.5, 100.7, 100.2, 100.6), (101.0, 103.6, 100.9, 103.5)], 100),
    ("CDLMORNINGSTAR", [(104.0, 104.1, 100.9, 101.0), (100.5, 100.7, 100.2, 100.6), (101.0, 102.0, 100.9, 101.5)], 0),
    ("CDL3WHITESOLDIERS", [(100.0, 101.55, 99.9, 101.5), (101.4, 103.05, 101.3, 103.0), (102.9, 104.55, 102.8, 104.5)], 100),
    ("CDL3WHITESOLDIERS", [(100.0, 101.55, 99.9, 101.5), (101.4, 103.05, 101.3, 103.0), (102.9, 106.0, 102.8, 104.5)], 0),
]


@pytest.mark.parametrize("name,tail,expected", CASES, ids=[f"{c[0]}-{c[2]}-{i}" for i, c in enumerate(CASES)])
def test_hit_and_near_miss(spark, name, tail, expected):
    assert run(spark, tail, [name])[name.lower()] == expected


def test_every_pattern_has_a_rule_and_warm_up(spark):
    names = [p.name for p in PATTERNS] + ["CDLHIKKAKE", "CDLHIKKAKEMOD"]
    assert len(set(names)) == 61
    rows = [("TESTUSDT", T0 + dt.timedelta(minutes=i), *ohlc) for i, ohlc in enumerate(WARMUP * 2)]
    df = spark.createDataFrame(rows, "coin string, ts timestamp, open double, high double, low double, close double")
    out = candles.patterns(df).toPandas()
    assert len(out.columns) == 63
    assert out.iloc[0, 2:].isna().all()
    assert out.iloc[-1, 2:].notna().all()


def test_hikkake_setup_then_confirmation(spark):
    tail = [
        (100.0, 103.0, 97.0, 101.0),  # mother bar
        (100.5, 102.0, 98.0, 101.0),  # inside bar
        (100.0, 101.5, 97.5, 99.0),  # lower high and lower low: bullish setup
        (99.5, 102.5, 99.0, 102.4),  # closes above the inside bar's high: confirmation
    ]
    rows = [("TESTUSDT", T0 + dt.timedelta(minutes=i), *ohlc) for i, ohlc in enumerate(WARMUP + tail)]
    df = spark.createDataFrame(rows, "coin string, ts timestamp, open double, high double, low double, close double")
    out = candles.patterns(df, ["CDLHIKKAKE"]).toPandas().sort_values("ts")
    assert out["cdlhikkake"].iloc[-2] == 100
    assert out["cdlhikkake"].iloc[-1] == 200
