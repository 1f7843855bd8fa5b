"""Bar coverage and the all-in ledger on bars worked out by hand."""

import datetime as dt

import pytest

from barwise.plans import coverage

T0 = dt.datetime(2026, 3, 2)


def at(minute):
    return T0 + dt.timedelta(minutes=minute)


def bars(spark, rows):
    return spark.createDataFrame([(c, at(m), p, v) for c, m, p, v in rows], "coin string, ts timestamp, close double, volume double")


def test_missing_runs(spark):
    """A misses minutes 2-4 and, as B has a bar at 9, also 6-9.  Prints exist for 3,
    4, 7 and, past the end, 12.  Minute 0 lies before A's first bar."""
    clean = bars(spark, [("A", m, 1.0, 1.0) for m in (1, 5)] + [("B", m, 1.0, 1.0) for m in (8, 9)])
    trades = bars(spark, [("A", m, 1.0, 1.0) for m in (0, 3, 4, 5, 7, 12)] + [("C", 3, 1.0, 1.0)])
    got = sorted(tuple(r) for r in coverage.missing_runs(clean.select("coin", "ts"), trades.select("coin", "ts")).collect())
    assert got == [("A", at(2), at(4), 3, 2), ("A", at(6), at(9), 4, 1)]


def test_sources_are_compared_where_both_reach(spark):
    clean = bars(spark, [("A", 0, 9.0, 9.0), ("A", 2, 10.0, 5.0), ("A", 3, 10.0, None), ("A", 4, 10.0, 1.0)])
    trades = bars(spark, [("A", 2, 11.0, 4.0), ("A", 3, 10.0, 7.0), ("B", 3, 1.0, 1.0), ("A", 9, 1.0, 1.0)])
    got = {r["coin"]: r for r in coverage.compare_sources(clean, trades).collect()}
    assert tuple(got["A"])[1:6] == (2, 1, 0, 5.0, 4.0)
    assert got["A"]["mean_close_gap"] == pytest.approx(0.05) and got["A"]["max_close_gap"] == pytest.approx(0.1)
    assert tuple(got["B"])[1:] == (0, 0, 1, None, None, None, None)
    assert coverage.compare_sources(clean, trades.limit(0)).count() == 0
