"""Properties of the stop-and-reverse and cycle indicators on series built
here, and on the sample tables."""

import datetime as dt

import numpy as np

from barwise.operators import cycles as cy
from barwise.plans import cycles as C

T0 = dt.datetime(2026, 3, 2)


def test_sar_trails_a_rising_market_from_below():
    n = 60
    high = np.arange(n, dtype=float) + 101.0
    low = np.arange(n, dtype=float) + 99.0
    sar = cy.parabolic_sar(high, low)
    assert np.isnan(sar[0])
    assert (sar[1:] <= low[1:]).all()
    assert (np.diff(sar[1:]) > 0).all()


def test_sar_reverses_when_touched():
    high = np.array([10, 11, 12, 13, 14, 15, 12, 10, 9, 8, 7, 6], dtype=float)
    low = high - 1.0
    sar = cy.parabolic_sar(high, low)
    signed = cy.parabolic_sar(high, low, signed=True)
    # long while rising, short after the fall: the stop moves above the highs
    assert (sar[1:6] <= low[1:6]).all()
    assert (sar[-3:] >= high[-3:]).all()
    assert (signed[-3:] < 0).all() and (signed[1:6] > 0).all()


def test_sarext_start_value_sets_the_side():
    high = np.linspace(100, 110, 30)
    low = high - 1
    assert (cy.parabolic_sar(high, low, start_value=-200.0, signed=True)[1:3] < 0).all()
    assert (cy.parabolic_sar(high, low, start_value=90.0, signed=True)[1:3] > 0).all()


def test_sar_stays_outside_the_bar_on_sample_data(spark, sf001):
    d = C.ta_sar(spark, sf001).toPandas()
    assert d["sar"].notna().sum() > 0
    ext = C.ta_sarext(spark, sf001).toPandas().merge(d, on=["coin", "ts"])
    ok = ext.dropna()
    assert np.allclose(np.abs(ok["sarext"]), ok["sar"])


def test_hilbert_finds_the_cycle_of_a_sine():
    n = 400
    x = 100 + 5 * np.sin(2 * np.pi * np.arange(n) / 20.0)
    h = cy.hilbert(x)
    assert abs(np.nanmedian(h["smooth_period"][200:]) - 20) < 2
    mama = h["mama"][100:]
    assert np.all(np.abs(mama - 100) < 6)


def test_hilbert_outputs_warm_up(spark, sf001):
    d = C.ta_hilbert_cycles(spark, sf001).toPandas().sort_values(["coin", "ts"])
    first = d.groupby("coin").head(63)
    assert first[["dcphase", "sine", "leadsine", "trendline", "trendmode"]].isna().all().all()
    assert d["trendmode"].dropna().isin([0, 1]).all()
    assert d["sine"].dropna().between(-1, 1).all()


def test_mavp_with_constant_period_is_a_simple_average(spark):
    rows = [("AUSDT", T0 + dt.timedelta(minutes=i), float(i), 4.0) for i in range(40)]
    df = spark.createDataFrame(rows, "coin string, ts timestamp, close double, p double")
    d = C.mavp_frame(df, "close", "p", 2, 10).toPandas().sort_values("ts")
    assert d["mavp"].iloc[:9].isna().all()
    assert np.allclose(d["mavp"].iloc[9:], np.arange(9, 40) - 1.5)


def test_sar_steps_worked_out_by_hand():
    """Long from the low of 9 with the best price at 10.  Row 1 makes a new best
    of 12 (acceleration 0.04), so the next stop is 9 + 0.04 * 3 = 9.12; row 2 makes
    14 (0.06): 9.12 + 0.06 * 4.88 = 9.4128.  Row 3 falls to 9 and turns the trade:
    its stop is the old best of 14.  Then 14 - 0.02 * (14 - 9) = 13.9 would be below
    the high of row 2, so the stop stays at 14."""
    high, low = np.array([10.0, 12.0, 14.0, 11.0, 10.0]), np.array([9.0, 10.0, 12.0, 9.0, 8.0])
    assert np.allclose(cy.parabolic_sar(high, low, signed=True)[1:], [9.0, 9.12, -14.0, -14.0])


def test_cycle_measures_follow_waves_of_known_period():
    rows = np.arange(600)
    for length in (12, 20, 35):
        h = cy.hilbert(100 + np.sin(2 * np.pi * rows / length))
        assert abs(np.median(h["smooth_period"][300:]) - length) < 0.1 * length
        advance = np.mod(np.diff(h["dcphase"][300:]), 360)
        assert abs(np.median(advance) - 360 / length) < 0.15 * 360 / length
        assert np.abs(h["trendline"][300:] - 100).max() < 0.3
        assert h["trendmode"][300:].mean() < 0.3
    assert cy.hilbert(100 * 1.01**rows)["trendmode"][300:].mean() > 0.9


def test_reversal_stop_lies_beyond_the_reversal_bar():
    """The last bar makes a new high of 15 and falls through the stop."""
    high, low = np.array([10.0, 11, 12, 13, 15]), np.array([9.0, 10, 11, 12, 5])
    assert cy.parabolic_sar(high, low, signed=True)[-1] == -15.0


def test_mavp_takes_periods_from_their_table(spark, tmp_path):
    """Closes 1 to 6: a repeated period, a fraction, bounds, NULL and none at all."""
    minute = 60_000
    bars = [("A", i * minute, *[float(i + 1)] * 4, 1.0, i * minute + 59_999) for i in range(6)]
    spark.createDataFrame(bars, "coin string, open_time long, open double, high double, low double, close double, volume double, close_time long").selectExpr(
        "*", "volume as quote_volume", "1L as number_of_trades", "volume as taker_buy_base_volume", "volume as taker_buy_quote_volume", "'0' as na", "timestamp'2024-01-01' as loaded_at"
    ).write.parquet(f"{tmp_path}/klines.parquet")
    periods = [("A", 0, 2.0), ("A", minute, 2.0), ("A", 2 * minute, 2.9), ("A", 2 * minute, 2.9), ("A", 3 * minute, 45.0), ("A", 4 * minute, None), ("B", 5 * minute, 3.0)]
    spark.createDataFrame(periods, "coin string, open_time long, period double").write.parquet(f"{tmp_path}/ma_periods.parquet")
    got = C.ta_mavp(spark, str(tmp_path), 1, 3).orderBy("ts").collect()
    assert [r["period"] for r in got] == [2, 2, 2, 3, None, None]
    assert [r["mavp"] for r in got] == [None, None, 2.5, 3.0, None, None]
