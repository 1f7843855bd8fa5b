"""Known-answer checks for the frequency, phase and warping jobs on series
built here."""

import datetime as dt

import numpy as np

from barwise.operators import signal as sg
from barwise.operators.filters import zero_phase_columns
from barwise.plans import signals as S

T0 = dt.datetime(2026, 3, 2)


def sine_bars(spark, coins_freqs, n=2880, phase=None):
    rows = []
    for coin, f in coins_freqs.items():
        shift = (phase or {}).get(coin, 0.0)
        for i in range(n):
            v = 100 + np.sin(2 * np.pi * f * i / 1440 + shift)
            rows.append((coin, T0 + dt.timedelta(minutes=i), float(v)))
    return spark.createDataFrame(rows, "coin string, ts timestamp, open double")


def test_sines_land_in_their_band(spark):
    bars = sine_bars(spark, {"LOWUSDT": 5, "MIDUSDT": 25, "HIGHUSDT": 100})
    d = S.band_split_frame(bars).toPandas()
    for coin, band in [("LOWUSDT", "low"), ("MIDUSDT", "middle"), ("HIGHUSDT", "high")]:
        g = d[d.coin == coin].sort_values("ts").iloc[200:-200]
        x = g[["low", "middle", "high"]].copy()
        x["low"] -= 100  # the constant level lives in the low band
        energy = (x**2).sum()
        assert energy[band] / energy.sum() > 0.99, (coin, energy.to_dict())


def test_constant_series_filters(spark):
    rows = [("FLATUSDT", T0 + dt.timedelta(minutes=i), 42.0) for i in range(400)]
    bars = spark.createDataFrame(rows, "coin string, ts timestamp, open double")
    d = S.frequency_filters_frame(bars).toPandas()
    assert np.allclose(d["lowpass"], 42.0)
    assert np.allclose(d["highpass"], 0.0, atol=1e-9)
    assert np.allclose(d["bandpass"], 0.0, atol=1e-9)


def test_too_short_series_gives_null(spark):
    rows = [("TINYUSDT", T0 + dt.timedelta(minutes=i), 1.0 + i) for i in range(10)]
    bars = spark.createDataFrame(rows, "coin string, ts timestamp, open double")
    d = S.band_split_frame(bars).toPandas()
    assert d[["low", "middle", "high"]].isna().all().all()


def test_filters_in_chunks_equal_the_whole_series(spark):
    """Also where the first and last chunks hold fewer rows than the padding."""
    walk = 100 + np.cumsum(np.random.default_rng(4).normal(size=700))
    rows = [("AUSDT", T0 + dt.timedelta(minutes=i + 55), float(v)) for i, v in enumerate(walk)]
    rows += [("BUSDT", T0 + dt.timedelta(minutes=i), None if i == 90 else 1.0) for i in range(200)]
    rows += [("CUSDT", T0 + dt.timedelta(minutes=i), float(i % 9)) for i in range(30)]
    filters = {"low": sg.butter_sos(6, 10, 1440, "lowpass"), "middle": sg.butter_sos(6, (10, 50), 1440, "bandpass"), "high": sg.butter_sos(5, 50, 1440, "highpass")}
    bars = spark.createDataFrame(rows, "coin string, ts timestamp, open double")
    got = zero_phase_columns(bars, "open", filters, chunk_ms=60 * 60_000).toPandas().sort_values(["coin", "ts"]).set_index("coin")
    assert len(got) == len(rows)
    for name, sos in filters.items():
        np.testing.assert_allclose(got.loc["AUSDT", name], sg.zero_phase(sos, walk), atol=1e-6)
        assert got.loc["BUSDT", name].isna().all()
        short = sg.zero_phase(sos, np.arange(30) % 9.0)
        assert got.loc["CUSDT", name].isna().all() if short is None else np.allclose(got.loc["CUSDT", name], short, atol=1e-6)


def test_identical_series_are_in_sync(spark):
    bars = sine_bars(spark, {"AUSDT": 20, "BUSDT": 20})
    pairs = spark.createDataFrame([(1, "AUSDT", "BUSDT"), (2, "AUSDT", "AUSDT")], "pair_id bigint, left_coin string, right_coin string")
    d = S.phase_synchrony_frame(bars, pairs).toPandas()
    assert set(d.pair_id) == {1}
    assert np.allclose(d["sync"], 1.0)


def test_dtw_follows_a_shifted_copy(spark):
    n = 300
    walk = np.cumsum(np.random.default_rng(7).normal(size=n + 5))
    rows = []
    for i in range(n):
        ts = T0 + dt.timedelta(minutes=i)
        rows.append(("AUSDT", ts, float(walk[i + 5])))
        rows.append(("BUSDT", ts, float(walk[i])))
    bars = spark.createDataFrame(rows, "coin string, ts timestamp, open double")
    pairs = spark.createDataFrame([(7, "AUSDT", "BUSDT")], "pair_id bigint, left_coin string, right_coin string")
    d = S.dtw_alignment_frame(bars, pairs).toPandas().sort_values("ts").reset_index(drop=True)
    assert len(d) == n
    inner = d.iloc[20:-20]
    # B lags A by 5 rows, so A's row i is matched to B's row i + 5
    offset = inner["match_row"].astype(int) - inner.index
    assert 4 <= offset.median() <= 6
    assert (d["match_row"].astype(int).diff().dropna() >= 0).all()


def plan_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_pairs_share_one_series_a_coin_without_frames_to_its_end(spark):
    bars = sine_bars(spark, {"AUSDT": 20, "BUSDT": 30}, n=300)
    pairs = spark.createDataFrame([(1, "AUSDT", "BUSDT"), (2, "BUSDT", "AUSDT")], "pair_id long, left_coin string, right_coin string")
    plan = plan_of(S.phase_synchrony_frame(bars, pairs))
    assert plan.count("FlatMapGroupsInPandas") == 1
    assert "unboundedfollowing" not in plan.lower()


def test_warping_takes_the_cheapest_path_with_ties_to_the_diagonal():
    rng = np.random.default_rng(3)
    for n, m in rng.integers(1, 12, (60, 2)):
        a, b = rng.integers(0, 3, n).astype(float), rng.integers(0, 3, m).astype(float)
        cost = {(0, 0): (abs(a[0] - b[0]), None)}
        for i in range(n):
            for j in range(m):
                ways = [(i - 1, j - 1, 2), (i - 1, j, 1), (i, j - 1, 1)]
                known = [(cost[p, q][0] + w * abs(a[i] - b[j]), (p, q)) for p, q, w in ways if p >= 0 and q >= 0]
                if known:
                    cost[i, j] = min(known, key=lambda way: way[0])
        last, at = {}, (n - 1, m - 1)
        while at:
            last[at[0]] = max(last.get(at[0], 0), at[1])
            at = cost[at][1]
        assert sg.dtw_last_match(a, b).tolist() == [last[i] for i in range(n)]


def test_warping_a_day_of_minutes_needs_little_memory():
    import tracemalloc

    a, b = np.random.default_rng(5).normal(size=(2, 1440)).cumsum(axis=1)
    tracemalloc.start()
    sg.dtw_last_match(a, b)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8e6  # a byte for each cell
