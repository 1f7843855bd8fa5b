"""Dates that lose their last bar, rules that don't judge one bar, and windows with
flat or missing values."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwise.operators import indicators as ind
from barwise.operators.leadlag import all_lagged_correlations, lagged_correlations, pair_series
from barwise.plans import bars
from barwise.plans.leadlag import lead_lag_edges
from barwise.sources.schemas import KLINES
from barwise.streaming.kline_upsert import KlineUpsertStream

T0 = dt.datetime(2026, 3, 2)


def kline(day, close, loaded):
    values = dict.fromkeys(KLINES.fieldNames())
    start = 86_400_000 * (20_000 + day)
    values |= {"coin": "AUSDT", "open_time": start, "close_time": start + 59_999, "open": 1.0, "high": 2.0, "low": 1.0, "close": close, "volume": 1.0, "number_of_trades": 1, "loaded_at": T0 + dt.timedelta(hours=loaded)}
    return tuple(values[f] for f in KLINES.fieldNames())


def test_a_revision_that_rejects_a_dates_only_bar_removes_it(spark, tmp_path):
    first = spark.createDataFrame([kline(0, 1.5, 0), kline(1, 1.5, 0), kline(2, -1.0, 0)], KLINES)
    second = spark.createDataFrame([kline(0, 1.5, 0), kline(1, 1.5, 0), kline(2, -1.0, 0), kline(1, -1.0, 1), kline(2, 1.5, 1)], KLINES)
    base = str(tmp_path / "tables")
    days = []
    for table in (first, second):
        table.write.mode("overwrite").parquet(f"{base}/klines.parquet")
        days.append(sorted(r["ts"].toordinal() for r in bars.ingest_klines(spark, base).collect()))
    assert [d - days[0][0] for d in days[0]] == [0, 1] and [d - days[0][0] for d in days[1]] == [0, 2]
    stream = KlineUpsertStream(spark, str(tmp_path / "stream"))
    stream.process(first, 0)
    stream.process(second.where("loaded_at > timestamp'2026-03-02 00:30:00'"), 1)
    assert sorted(r["ts"].toordinal() for r in stream.clean_bars().collect()) == days[1]
    rejected = spark.read.parquet(stream.quarantine_path).where("reason is not null")
    assert rejected.count() == 1


def series(spark, values):
    return spark.createDataFrame([("A", T0 + dt.timedelta(minutes=i), v) for i, v in enumerate(values)], "coin string, ts timestamp, x double")


@pytest.mark.parametrize("n", [64, 65])
def test_weighted_average_with_a_missing_value(spark, n):
    values = [float(i % 7) for i in range(150)]
    values[10] = None
    got = [r["w"] for r in series(spark, values).select("ts", ind.wma("x", n).alias("w")).orderBy("ts").collect()]
    assert all(v is None for v in got[: 10 + n])
    want = np.average(values[150 - n :], weights=np.arange(1, n + 1))
    assert got[-1] == pytest.approx(want)


def test_cci_of_flat_bars_is_zero(spark):
    flat = series(spark, [0.1 + 0.2] * 20 + [0.7] * 20).withColumns({c: F.col("x") for c in ("high", "low", "close")})
    got = [r["c"] for r in flat.select("ts", ind.cci().alias("c")).orderBy("ts").collect()]
    assert got[13:20] == [0.0] * 7 and got[33:] == [0.0] * 7


def test_lead_lag_finds_a_known_shift(spark):
    rng = np.random.default_rng(4)
    path = 100 + rng.normal(size=400).cumsum()
    rows = [("AUSDT", T0 + dt.timedelta(minutes=i), float(path[i + 9])) for i in range(380)] + [("BUSDT", T0 + dt.timedelta(minutes=i), float(path[i])) for i in range(380)]
    edge = lead_lag_edges(spark.createDataFrame(rows, "coin string, ts timestamp, open double"), max_lag=9).collect()
    assert [(e["leader"], e["follower"], e["lag"]) for e in edge] == [("AUSDT", "BUSDT", 9)]
    assert edge[0]["corr"] == pytest.approx(1.0)


def test_all_pairs_agree_with_listed_pairs_in_any_groups_and_chunks(spark):
    rng = np.random.default_rng(8)
    rows = [(c, T0 + dt.timedelta(minutes=i), 7.0 if c == "DUSDT" else float(rng.uniform(1, 2))) for c in ("AUSDT", "BUSDT", "CUSDT", "DUSDT", "EUSDT") for i in range(200) if rng.uniform() < 0.7]
    bars = spark.createDataFrame(rows, "coin string, ts timestamp, open double")
    coins = sorted({r[0] for r in rows})
    pairs = spark.createDataFrame([(10 * i + j, a, b) for i, a in enumerate(coins) for j, b in enumerate(coins) if a < b], "pair_id bigint, left_coin string, right_coin string")
    lags = [-30, -3, 0, 4, 50]
    columns = ["left_coin", "right_coin", "lag", "rows", "corr"]
    want = lagged_correlations(pair_series(bars, pairs), lags).join(pairs, "pair_id").select(columns).toPandas().sort_values(columns[:3], ignore_index=True)
    everything = all_lagged_correlations(bars, lags, size=2, chunk_ms=17 * 60_000)
    got = everything.toPandas().sort_values(columns[:3], ignore_index=True)
    assert len(got) == 50 and got[columns[:4]].equals(want[columns[:4]].astype(got[columns[:4]].dtypes))
    np.testing.assert_allclose(got["corr"], want["corr"], atol=1e-12)
    assert got["corr"].isna().sum() == 20
