import pytest
from _oracle import check_against_sql

from barwise.plans import bars as P

CASES = [
    ("validate_series", P.validate_series, P.VALIDATE_SERIES_SQL, ["coin"]),
    ("column_arithmetic", P.column_arithmetic, P.COLUMN_ARITHMETIC_SQL, ["coin", "ts"]),
    ("pivot_wide", P.pivot_wide, P.PIVOT_WIDE_SQL, ["coin", "ts"]),
    ("align_grid", P.align_grid, P.ALIGN_GRID_SQL, ["coin", "ts"]),
    ("resample_bars", P.resample_bars, P.RESAMPLE_BARS_SQL, ["coin", "bucket"]),
    ("basket_average", P.basket_average, P.BASKET_AVERAGE_SQL, ["ts"]),
    ("join_external_series", P.join_external_series, P.JOIN_EXTERNAL_SERIES_SQL, ["coin", "ts"]),
    ("merge_bar_sources", P.merge_bar_sources, P.MERGE_BAR_SOURCES_SQL, ["coin", "ts"]),
    ("vector_math", P.vector_math, P.VECTOR_MATH_SQL, ["coin", "ts"]),
    ("ta_price_transforms", P.ta_price_transforms, P.TA_PRICE_TRANSFORMS_SQL, ["coin", "ts"]),
    ("load_bars_range", P.load_bars_from_second_day, P.LOAD_BARS_RANGE_SQL, ["coin", "ts"]),
    ("ingest_klines", P.ingest_klines, P.INGEST_KLINES_SQL, ["coin", "ts"]),
    ("kline_quarantine_report", P.kline_quarantine_report, P.KLINE_QUARANTINE_REPORT_SQL, ["coin", "reason"]),
]


@pytest.mark.parametrize("name,fn,sql,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, request, scale, name, fn, sql, keys):
    base = request.getfixturevalue(scale)
    check_against_sql(fn(spark, base), base, sql, keys)


def test_ingest_rerun_is_idempotent(spark, sf0001):
    first = P.ingest_klines(spark, sf0001).count()
    second = P.ingest_klines(spark, sf0001)
    assert second.count() == first
    assert second.select("coin", "ts").distinct().count() == first


def test_load_bars_range_bounds(spark, sf0001):
    everything = P.load_bars_range(spark, sf0001).count()
    assert everything == P.column_arithmetic(spark, sf0001).count()
    assert P.load_bars_range(spark, sf0001, "2030-01-02", "2030-01-01").count() == 0


def test_load_bars_range_pushes_filter(spark, sf0001):
    plan = P.load_bars_range(spark, sf0001, "2026-01-01", None)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(open_time), GreaterThanOrEqual(open_time" in plan


def test_no_bars_no_rows(spark, tmp_path):
    from barwise.plans import bars
    from barwise.sources import schemas

    spark.createDataFrame([], schemas.KLINES).write.parquet(f"{tmp_path}/klines.parquet")
    assert bars.load_bars_from_second_day(spark, str(tmp_path)).count() == 0
