"""Rolling extras against pandas, and the small table helpers on rows built
here."""

import datetime as dt
import os
import tempfile

import numpy as np
import pytest
import pandas as pd

from barwise.operators import bars as bar_ops
from barwise.operators import grid
from barwise.operators.rolling import rolling_other_columns
from barwise.sources import tables

T0 = dt.datetime(2026, 3, 2)


def test_rolling_extras_match_pandas(spark):
    rng = np.random.default_rng(8)
    x = np.round(rng.normal(size=80), 1)
    x[10:16] = 1.0  # a constant stretch
    rows = [("AUSDT", T0 + dt.timedelta(minutes=i), float(v)) for i, v in enumerate(x)]
    df = spark.createDataFrame(rows, "coin string, ts timestamp, x double")
    got = df.select("ts", *[c.alias(k) for k, c in rolling_other_columns("x", 8).items()]).toPandas().sort_values("ts")
    s = pd.Series(x)
    want_sem = s.rolling(8, min_periods=1).sem()
    want_rank = s.rolling(8, min_periods=1).rank()
    want_kurt = s.rolling(8, min_periods=1).kurt()
    assert np.allclose(got["sem"].to_numpy(dtype=float)[1:], want_sem.to_numpy()[1:], equal_nan=True)
    assert np.allclose(got["rank"].to_numpy(dtype=float), want_rank.to_numpy())
    ok = ~np.isnan(want_kurt.to_numpy()) & ~np.isnan(got["kurt"].to_numpy(dtype=float))
    assert ok.sum() > 50
    assert np.allclose(got["kurt"].to_numpy(dtype=float)[ok], want_kurt.to_numpy()[ok])


def test_add_data_suffixes_and_keeps_rows(spark):
    a = spark.createDataFrame([("A", T0, 1.0), ("A", T0 + dt.timedelta(minutes=1), 2.0)], "coin string, ts timestamp, v double")
    b = spark.createDataFrame([("A", T0, 9.0)], "coin string, ts timestamp, v double")
    out = grid.add_data(a, b).toPandas().sort_values("ts")
    assert list(out.columns) == ["coin", "ts", "v", "v_right"]
    assert out["v_right"].isna().tolist() == [False, True]


def test_dedup_keep_first(spark):
    rows = [("A", T0, 2, 10.0), ("A", T0, 1, 20.0), ("B", T0, 5, 30.0)]
    df = spark.createDataFrame(rows, "coin string, ts timestamp, source int, v double")
    out = grid.dedup_keep_first(df, ["coin", "ts"], "source").toPandas().set_index("coin")
    assert out.loc["A", "v"] == 20.0 and out.loc["B", "v"] == 30.0


def test_aggregate_by_name(spark):
    rows = [("A", T0 + dt.timedelta(minutes=i), float(i), float(10 - i)) for i in range(10)]
    df = spark.createDataFrame(rows, "coin string, ts timestamp, open double, close double")
    out = bar_ops.aggregate(df, 5, {"open": "first", "close": "last"}).toPandas().sort_values("bucket")
    assert out["open"].tolist() == [0.0, 5.0] and out["close"].tolist() == [6.0, 1.0]
    sums = bar_ops.aggregate(df, 10).toPandas()
    assert sums["open"].iloc[0] == 45.0


def test_csv_series_and_time_slice(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "series.csv")
    with open(path, "w") as f:
        f.write("ts,value\n2026-03-02 00:00:00,1.5\n2026-03-02 00:01:00,not a number\n2026-03-02 00:02:00,2.5\n")
    df = tables.read_csv_series(spark, path, "ts timestamp, value double")
    assert df.count() == 3
    sliced = grid.time_slice(df, "2026-03-02 00:01:00", None).toPandas()
    assert len(sliced) == 2 and sliced["value"].isna().sum() == 1


def test_indicators_by_name_mix_windows_and_kernels(spark):
    from barwise.plans.pipeline import with_indicators

    rng = np.random.default_rng(1)
    close = 100 + np.cumsum(rng.normal(size=120))
    rows = [("AUSDT", T0 + dt.timedelta(minutes=i), float(c), float(c + 1), float(c - 1), float(c), 10.0) for i, c in enumerate(close)]
    df = spark.createDataFrame(rows, "coin string, ts timestamp, open double, high double, low double, close double, volume double")
    out = with_indicators(df, [("SMA", {"n": 10}), ("ROLLING_KURT", {"n": 20}), ("MA", {"n": 10, "matype": 1}), ("MACDEXT", {}), ("BBANDS", {"n": 10, "matype": 2})]).toPandas()
    assert {"sma_10", "rolling_kurt_20", "ma_1_10", "macdext_macd", "bbands_ma_2_10_upper"} <= set(out.columns)
    assert out["sma_10"].notna().sum() == 111


def _random_bars(spark, rows=150):
    rng = np.random.default_rng(5)
    close = 100 + np.cumsum(rng.normal(size=rows))
    start = np.concatenate([[100.0], close[:-1]])
    pdf = pd.DataFrame({"coin": "AUSDT", "ts": pd.date_range("2026-03-02", periods=rows, freq="min"), "open": start, "close": close})
    pdf["high"] = pdf[["open", "close"]].max(axis=1) + rng.random(rows)
    pdf["low"] = pdf[["open", "close"]].min(axis=1) - rng.random(rows)
    pdf["volume"] = rng.integers(1, 50, rows).astype(float)
    return pdf, spark.createDataFrame(pdf)


def test_every_indicator_has_a_name(spark):
    from barwise.operators.candles import pattern_names
    from barwise.plans.pipeline import KERNEL, WINDOW, with_indicators

    _, bars = _random_bars(spark)
    shapes = pattern_names({1, 2, 3, 4, 5})
    assert len(shapes) == 61
    out = with_indicators(bars, [(name, {}) for name in (*WINDOW, *KERNEL, *shapes)]).toPandas()
    assert len(out) == 150
    # prices lie outside the domain of these two
    assert [c for c in out.columns if out[c].isna().all()] == ["acos", "asin"]
    with pytest.raises(ValueError, match="unknown"):
        with_indicators(bars, [("NO_SUCH", {})])


def test_indicators_by_name_follow_their_parameters(spark):
    from barwise.plans.pipeline import with_indicators

    pdf, bars = _random_bars(spark)
    specs = [
        ("SMA", {"n": 5, "x": "open"}), ("SMA", {"n": 5, "x": "close"}), ("RSI", {"n": 9, "x": "open"}), ("RSI", {"n": 9, "x": "close"}),
        ("STOCH", {"fast_k": 7}), ("MFI", {"n": 10}), ("BETA", {"n": 6}), ("CORREL", {"n": 12, "x": "open", "y": "close"}),
        ("AD", {}), ("OBV", {}), ("ADOSC", {}), ("MAVP", {"periods": "volume", "longest": 20}), ("APO", {"fast": 3, "slow": 8, "matype": 2}), ("CDLDOJI", {}),
    ]
    out = with_indicators(bars, specs).toPandas().sort_values("ts").reset_index(drop=True)

    def same(column, expected):
        np.testing.assert_allclose(out[column].astype(float), np.asarray(expected, dtype=float), rtol=1e-7, atol=1e-7)

    o, h, l, c, v = (pdf[k] for k in ("open", "high", "low", "close", "volume"))
    same("sma_5_open", o.rolling(5).mean())
    same("sma_5_close", c.rolling(5).mean())
    assert not np.allclose(out["rsi_9_open"].iloc[20:], out["rsi_9_close"].iloc[20:])
    low, high = l.rolling(7).min(), h.rolling(7).max()
    k = (100 * (c - low) / (high - low)).rolling(3).mean()
    same("stoch_7_k", k.where(k.rolling(3).mean().notna()))
    same("stoch_7_d", k.rolling(3).mean())
    typical = (h + l + c) / 3
    up, down = ((typical * v).where(side, 0.0).rolling(10).sum() for side in (typical.diff() > 0, typical.diff() < 0))
    same("mfi_10", (100 * up / (up + down)).where(np.arange(150) >= 10))
    rh, rl = h.pct_change(), l.pct_change()
    same("beta_6", rh.rolling(6).cov(rl) / rh.rolling(6).var())
    same("correl_12_open_close", o.rolling(12).corr(c))
    same("ad", (((c - l) - (h - c)) / (h - l) * v).cumsum())
    same("obv", (np.sign(c.diff()).fillna(1.0) * v).cumsum())
    assert out["adosc"].notna().sum() == 141
    n = v.clip(2, 20).astype(int)
    same("mavp_20_volume", [np.nan if i < 19 else c[i - n[i] + 1 : i + 1].mean() for i in range(150)])

    def weighted(size):
        return c.rolling(size).apply(lambda x: np.average(x, weights=np.arange(1, size + 1)), raw=True)

    same("apo_ma_3_2_8", weighted(3) - weighted(8))
    assert set(out["cdldoji"].dropna()) <= {0, 100}


def test_stored_forests_isolate_outliers(spark):
    from barwise.operators import learners
    from barwise.operators.regimes import FEATURES
    from barwise.plans.regimes import outlier_forests

    rng = np.random.default_rng(2)
    rows = pd.DataFrame(rng.normal(size=(400, len(FEATURES))), columns=list(FEATURES))
    rows.iloc[0, 0] = np.nan
    rows["coin"], rows["ts"] = np.repeat(["AUSDT", "BUSDT"], 200), pd.date_range("2026-03-02", periods=400, freq="min")
    nodes = outlier_forests(spark.createDataFrame(rows), trees=50).toPandas()
    assert nodes.groupby("coin")["tree"].nunique().to_dict() == {"AUSDT": 50, "BUSDT": 50}
    forest = {"nodes": nodes[nodes["coin"] == "BUSDT"].drop(columns="coin").to_numpy(float), "psi": np.array([100]), "trees": np.array([50])}
    usual, far = learners.forest_scores(forest, np.array([[0.0] * len(FEATURES), [9.0] * len(FEATURES)]))
    assert usual < 0.5 < far


def test_settings_with_equal_values_keep_their_columns(spark):
    import datetime as dt

    from barwise.plans.pipeline import with_indicators

    rows = [("A", dt.datetime(2024, 1, 1, 0, i), *[float(i % 7 + 1)] * 4, 1.0) for i in range(40)]
    bars = spark.createDataFrame(rows, "coin string, ts timestamp, open double, high double, low double, close double, volume double")
    got = with_indicators(bars, [("APO", {"fast": 5}), ("APO", {"slow": 5}), ("SMA", {"n": 5})])
    assert got.columns == ["coin", "ts", "apo_fast_5", "apo_slow_5", "sma_5"]


def test_stored_rows_leave_no_shuffle_files(spark):
    from barwise.config import CLEANUP_CONF, stored

    def shuffles() -> int:
        return spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker().shuffleStatuses().size()

    before, setting = shuffles(), spark.conf.get(CLEANUP_CONF)
    rows = stored(spark.range(1000).selectExpr("id % 7 AS k").groupBy("k").count(), "counts")
    assert shuffles() <= before
    assert sorted(map(tuple, rows.collect())) == [(k, 143 if k < 6 else 142) for k in range(7)]
    assert spark.conf.get(CLEANUP_CONF) == setting
