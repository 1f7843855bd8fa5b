"""Chunked window evaluation gives exactly the per-series result."""

import datetime as dt

import numpy as np
from _oracle import assert_frames_match

from pyspark.sql import functions as F

from barwise.operators.chunks import chunked
from barwise.operators.series import BARS, masked
from barwise.plans import features as Fe

HOUR_MS = 3_600_000


def test_rolling_stats_chunked_equal_unchunked(spark, sf001):
    plain = Fe.rolling_window_stats(spark, sf001).toPandas()
    # hourly chunks hold at most 60 rows, so 59-row halos span several chunks
    split = Fe.rolling_window_stats(spark, sf001, chunk_ms=HOUR_MS).toPandas()
    assert_frames_match(split, plain, ["coin", "ts"], rtol=1e-9, atol=1e-9)


def test_chunked_positions_and_warm_up(spark):
    t0 = dt.datetime(2026, 3, 2)
    # a sparse series: gaps make some chunks smaller than the lookback
    rows = [("AUSDT", t0 + dt.timedelta(minutes=int(m)), float(i)) for i, m in enumerate(np.cumsum([1] * 30 + [90] * 10 + [1] * 30))]
    df = spark.createDataFrame(rows, "coin string, ts timestamp, close double")

    def build(d, spec, pos):
        return d.withColumns({"pos": pos, "sma": masked(F.avg("close").over(spec.trailing(20)), pos, 19)})

    out = chunked(df, BARS, 19, HOUR_MS, build).toPandas().sort_values("ts").reset_index(drop=True)
    assert list(out["pos"]) == list(range(len(rows)))
    want = [None] * 19 + [np.mean(np.arange(i - 19, i + 1)) for i in range(19, len(rows))]
    assert out["sma"].iloc[:19].isna().all()
    assert np.allclose(out["sma"].iloc[19:].to_numpy(dtype=float), np.array(want[19:], dtype=float))


def test_decaying_recurrences_chunked_equal_whole_series(spark, sf001):
    from barwise.plans import recursive as R

    whole = R.ta_ema_family(spark, sf001, n=5).toPandas()
    # hourly chunks with a 240-row halo: from the fifth hour on, a chunk's
    # state is rebuilt from its halo, not from the start of the series
    split = R.ta_ema_family(spark, sf001, n=5, chunk_ms=HOUR_MS).toPandas()
    assert_frames_match(split, whole, ["coin", "ts"], rtol=1e-9, atol=1e-9)


def test_candle_patterns_chunked_equal_whole_series(spark, sf001):
    from barwise.operators import candles
    from barwise.plans.common import clean_bars

    bars = clean_bars(spark, sf001, ())
    names = candles.pattern_names({1, 2, 3, 4, 5})
    whole = candles.patterns(bars, names).toPandas()
    split = candles.patterns(bars, names, chunk_ms=HOUR_MS).toPandas()
    assert_frames_match(split[whole.columns.tolist()], whole, ["coin", "ts"])


def test_other_decaying_recurrences_chunked(spark, sf001):
    from barwise.plans import recursive as R

    for whole, split in [
        (R.ta_rsi_cmo(spark, sf001, n=5), R.ta_rsi_cmo(spark, sf001, n=5, chunk_ms=HOUR_MS)),
        (R.ta_directional(spark, sf001, n=3), R.ta_directional(spark, sf001, n=3, chunk_ms=HOUR_MS)),
        (R.ta_macd(spark, sf001), R.ta_macd(spark, sf001, chunk_ms=HOUR_MS)),
    ]:
        w = whole.toPandas()
        assert_frames_match(split.toPandas()[w.columns.tolist()], w, ["coin", "ts"], rtol=1e-9, atol=1e-9)
