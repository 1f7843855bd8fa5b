"""Kline ingest: versions, cleaning, validation, quarantine and the clean bar
table.

Raw klines carry exact repeats from re-run loads, revised versions of a bar
(same coin and ``open_time``, later ``loaded_at``) and invalid prices.  The
clean bar table holds one row per ``(coin, ts)``: the latest version, with
NaN and infinities turned into NULL, kept only when its prices are valid.
A rejected latest version goes to quarantine with a reason and the bar is
absent; an older valid version never stands in for it.

Version resolution is one aggregate keyed by ``(coin, open_time)`` with a
map-side partial ``max`` over a struct led by ``loaded_at``: the shuffle moves
one row per key and map task, never whole groups, and the struct order makes
the choice deterministic even when two revisions share a load time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions.guards import MS_PER_DAY, finite, ts_from_millis, utc_date

PRICE_COLS = ["open", "high", "low", "close"]
MEASURE_COLS = [
    "volume",
    "quote_volume",
    "taker_buy_base_volume",
    "taker_buy_quote_volume",
]
# Fields of a bar version in the order that breaks ties between versions
# loaded at the same time.  A job that needs only some measures keeps a
# prefix of this list: the maximum of a prefix is the prefix of the maximum,
# so every job picks the same version, and the scan reads only the columns
# of the prefix.
VERSION_FIELDS = [
    "loaded_at",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "number_of_trades",
    "quote_volume",
    "taker_buy_base_volume",
    "taker_buy_quote_volume",
    "close_time",
]
OHLC_PREFIX = 5


def version_prefix(measures=None) -> list[str]:
    """The shortest prefix of VERSION_FIELDS holding the prices and the
    requested measures (all fields when ``measures`` is None)."""
    if measures is None:
        return list(VERSION_FIELDS)
    unknown = [m for m in measures if m not in VERSION_FIELDS]
    if unknown:
        raise ValueError(f"unknown bar columns {unknown}")
    last = max([OHLC_PREFIX - 1] + [VERSION_FIELDS.index(m) for m in measures])
    return VERSION_FIELDS[: last + 1]


def latest_versions(raw: DataFrame, fields=None) -> DataFrame:
    """One row per (coin, open_time): the version with the latest loaded_at."""
    fields = list(VERSION_FIELDS) if fields is None else fields
    agg = raw.groupBy("coin", "open_time").agg(F.max(F.struct(*[F.col(c) for c in fields])).alias("v"))
    return agg.select("coin", "open_time", *[F.col("v." + c).alias(c) for c in fields])


def _finite_cols(df: DataFrame) -> DataFrame:
    doubles = set(PRICE_COLS + MEASURE_COLS)
    return df.select(
        "coin",
        "open_time",
        *[finite(c).alias(c) if c in doubles else F.col(c) for c in df.columns if c not in ("coin", "open_time")],
    )


def reject_reason():
    """Why a bar version is rejected, or NULL when it is valid."""
    bad_price = None
    for c in PRICE_COLS:
        cond = F.col(c).isNull() | (F.col(c) <= 0)
        bad_price = cond if bad_price is None else (bad_price | cond)
    return (
        F.when(F.col("coin").isNull() | F.col("open_time").isNull(), F.lit("missing key"))
        .when(bad_price, F.lit("price missing or not positive"))
        .when(F.col("high") < F.col("low"), F.lit("high below low"))
    )


def classify_versions(raw: DataFrame, fields=None) -> DataFrame:
    """Latest versions with NaN/inf nulled, a ``reason`` column (NULL for
    valid bars), the bar time ``ts`` and its UTC ``date``."""
    kept = _finite_cols(latest_versions(raw, fields))
    return kept.withColumns(
        {
            "reason": reject_reason(),
            "ts": ts_from_millis("open_time"),
        }
    ).withColumn("date", utc_date("ts"))


CLEAN_ORDER = ["open", "high", "low", "close", "volume", "quote_volume", "taker_buy_base_volume",
               "taker_buy_quote_volume", "number_of_trades", "loaded_at"]


def clean_bars_from(raw: DataFrame, measures=None) -> DataFrame:
    """The clean bars computed from raw klines (no table written).  With
    ``measures`` only the prices and those measure columns are read and
    returned; by default every column is."""
    fields = version_prefix(measures)
    c = classify_versions(raw, fields)
    keep = [f for f in CLEAN_ORDER if f in fields]
    return c.filter(F.col("reason").isNull()).select("coin", "ts", *keep)


def quarantine_from(raw: DataFrame) -> DataFrame:
    c = classify_versions(raw)
    return c.filter(F.col("reason").isNotNull()).select(
        "coin",
        "open_time",
        "ts",
        *PRICE_COLS,
        *MEASURE_COLS,
        "number_of_trades",
        "close_time",
        "loaded_at",
        "reason",
        "date",
    )


def with_cleared_dates(kept: DataFrame, touched: DataFrame) -> DataFrame:
    """``kept`` and, for each date of ``touched`` without a kept row, one row with
    only the date.  Dynamic overwrite replaces just the dates that have rows, so
    this row is what removes a date's last bar.  Readers skip it: it has no ts."""
    gone = touched.select("date").distinct().join(kept.select("date").distinct(), "date", "left_anti").where("date is not null")
    return kept.unionByName(gone, allowMissingColumns=True)


def write_clean_and_quarantine(raw: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write both outputs partitioned by UTC date.

    Dynamic partition overwrite replaces exactly the dates present in this
    input, also those that have no clean or no rejected bar left, so a rerun
    never duplicates or keeps stale bars.  The version
    resolution is checkpointed to a shared folder once (``classified``), so
    the two writes do not repeat the aggregation and a lost executor
    recomputes from that table, not from the raw scan.
    """
    spark = raw.sparkSession
    classified = classify_versions(raw).checkpoint(eager=True)
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        (
            with_cleared_dates(
                classified.filter(F.col("reason").isNull())
                .select("coin", "ts", *PRICE_COLS, *MEASURE_COLS, "number_of_trades", "loaded_at", "date"),
                classified,
            )
            .repartition(F.col("date"), F.hash("coin") % 4)
            .write.mode("overwrite")
            .partitionBy("date")
            .parquet(clean_path)
        )
        (
            with_cleared_dates(
                classified.filter(F.col("reason").isNotNull())
                .select(
                    "coin", "open_time", "ts", *PRICE_COLS, *MEASURE_COLS,
                    "number_of_trades", "close_time", "loaded_at", "reason", "date",
                ),
                classified,
            )
            .repartition(F.col("date"), F.hash("coin") % 4)
            .write.mode("overwrite")
            .partitionBy("date")
            .parquet(quarantine_path)
        )
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)


def date_range_filter(start_date=None, end_date=None):
    """Predicate on raw ``open_time`` for an inclusive UTC date range; it
    compares the raw column so that parquet row groups are skipped."""
    cond = F.lit(True)
    if start_date is not None:
        cond = cond & (F.col("open_time") >= _day_ms(start_date))
    if end_date is not None:
        cond = cond & (F.col("open_time") < _day_ms(end_date) + MS_PER_DAY)
    return cond


def _day_ms(d) -> int:
    import datetime as _dt

    if isinstance(d, str):
        d = _dt.date.fromisoformat(d)
    if isinstance(d, _dt.datetime):
        d = d.date()
    return (d - _dt.date(1970, 1, 1)).days * MS_PER_DAY
