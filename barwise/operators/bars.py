"""Bar construction: resampling minute bars, minute bars from trade prints,
and merging bar sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions.guards import MS_PER_MINUTE, ts_from_millis
from barwise.sources.strategies import strip_ws


def resample(bars: DataFrame, minutes: int = 60, key: str = "coin", ts: str = "ts") -> DataFrame:
    """OHLCV bars over buckets of ``minutes`` aligned to the Unix epoch.

    One hash aggregate with map-side partial aggregation; ``min_by`` /
    ``max_by`` on the bar time pick the open and close, so the result does not
    depend on row order."""
    if minutes < 1:
        raise ValueError("minutes must be >= 1")
    width = minutes * MS_PER_MINUTE
    bucket = ts_from_millis(F.floor(F.unix_millis(F.col(ts)) / F.lit(width)).cast("long") * F.lit(width))
    return (
        bars.withColumn("bucket", bucket)
        .groupBy(key, "bucket")
        .agg(
            F.min_by("open", ts).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", ts).alias("close"),
            F.sum("volume").alias("volume"),
            F.sum("quote_volume").alias("quote_volume"),
            F.sum("number_of_trades").alias("number_of_trades"),
            F.count(F.lit(1)).alias("bars"),
        )
    )


def normalize_trades(trades: DataFrame) -> DataFrame:
    """Trim and upper-case the symbol; add ``reason`` (NULL for a valid
    print) and the print's minute ``ts``."""
    reason = (
        F.when(F.col("trade_time").isNull(), F.lit("missing trade_time"))
        .when(F.col("price").isNull() | F.col("qty").isNull(), F.lit("missing price or qty"))
        .when(F.isnan("price") | F.isnan("qty"), F.lit("price or qty not a number"))
        .when(F.col("price") <= 0, F.lit("price not positive"))
        .when(F.col("qty") <= 0, F.lit("qty not positive"))
    )
    minute = F.floor(F.col("trade_time") / F.lit(MS_PER_MINUTE)).cast("long") * F.lit(MS_PER_MINUTE)
    return trades.withColumns(
        {
            "coin": F.upper(strip_ws(F.col("coin"))),
            "reason": reason,
            "ts": ts_from_millis(minute),
        }
    )


def trade_minute_bars(valid_prints: DataFrame, tasks: int | None = None) -> DataFrame:
    """One-minute OHLCV bars from valid prints, each trade_id counted once.

    The prints are hash-partitioned once by ``(coin, ts)``; copies of a print
    are identical rows and land in the same partition, so removing them and
    building the bar reuse that one shuffle.  A heavily traded symbol spreads
    over its minutes, so no single task holds a whole symbol.  ``tasks`` replaces the
    session's number of partitions."""
    order = F.struct("trade_time", "trade_id")
    distinct_prints = valid_prints.repartition(*([tasks] if tasks else []), "coin", "ts").dropDuplicates(["coin", "ts", "trade_id"])
    return distinct_prints.groupBy("coin", "ts").agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("qty").alias("volume"),
        F.sum(F.col("price") * F.col("qty")).alias("quote_volume"),
        F.count(F.lit(1)).alias("number_of_trades"),
        F.coalesce(F.sum(F.when(~F.col("is_buyer_maker"), F.col("qty"))), F.lit(0.0)).alias(
            "taker_buy_base_volume"
        ),
    )


def bars_from_trades(trades: DataFrame) -> DataFrame:
    norm = normalize_trades(trades)
    return trade_minute_bars(norm.filter(F.col("reason").isNull()))


MERGED_COLUMNS = ["open", "high", "low", "close", "volume", "number_of_trades"]


def merge_sources(clean_bars: DataFrame, trade_bars: DataFrame) -> DataFrame:
    """One bar per (coin, ts) from either source; the exchange bar wins
    entirely where both have the key."""
    k = clean_bars.select("coin", "ts", *MERGED_COLUMNS, F.lit(True).alias("_k"))
    t = trade_bars.select("coin", "ts", *[F.col(c).alias("t_" + c) for c in MERGED_COLUMNS])
    j = k.join(t, on=["coin", "ts"], how="full_outer")
    from_k = F.col("_k").isNotNull()
    return j.select(
        "coin",
        "ts",
        *[F.when(from_k, F.col(c)).otherwise(F.col("t_" + c)).alias(c) for c in MERGED_COLUMNS],
        F.when(from_k, F.lit("klines")).otherwise(F.lit("trades")).alias("source"),
    )


AGGREGATES = {
    "first": lambda c, ts: F.min_by(c, ts),
    "last": lambda c, ts: F.max_by(c, ts),
    "max": lambda c, ts: F.max(c),
    "min": lambda c, ts: F.min(c),
    "sum": lambda c, ts: F.sum(c),
    "mean": lambda c, ts: F.avg(c),
    "count": lambda c, ts: F.count(c),
    "std": lambda c, ts: F.stddev_samp(c),
    "median": lambda c, ts: F.percentile(c, 0.5),
}


def aggregate(df: DataFrame, minutes: int, spec: dict[str, str] | None = None, key: str = "coin", ts: str = "ts") -> DataFrame:
    """Group each series into buckets of ``minutes`` and apply one named
    aggregate per column (default: the sum of every floating-point column).
    Names: first, last, max, min, sum, mean, count, std, median."""
    width = minutes * MS_PER_MINUTE
    bucket = ts_from_millis(F.floor(F.unix_millis(F.col(ts)) / F.lit(width)).cast("long") * F.lit(width))
    if spec is None:
        spec = {f.name: "sum" for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    unknown = [v for v in spec.values() if v not in AGGREGATES]
    if unknown:
        raise ValueError(f"unknown aggregates {unknown}")
    return df.withColumn("bucket", bucket).groupBy(key, "bucket").agg(
        *[AGGREGATES[fn](F.col(c), F.col(ts)).alias(c) for c, fn in spec.items()]
    )
