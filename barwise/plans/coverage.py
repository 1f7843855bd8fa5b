"""How well the two bar sources cover each coin's minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.operators.bars import bars_from_trades
from barwise.plans.common import PRICES_ONLY, WITH_VOLUME, clean_bars
from barwise.sources import tables


def missing_runs(clean: DataFrame, trades: DataFrame) -> DataFrame:
    """Each unbroken run of minutes without a clean bar, from a coin's first bar
    to the latest minute of any coin, with the minutes that have a trade bar.

    Takes (coin, ts) of both sources.  A trade bar belongs to the run after the
    last clean bar before it.
    """
    minute = F.floor(F.unix_timestamp("ts") / 60)
    bars = clean.select("coin", minute.alias("m"), F.lit(1).alias("bar")).union(trades.select("coin", minute.alias("m"), F.lit(0).alias("bar")))
    seen = bars.groupBy("coin", "m").agg(F.max("bar").alias("bar"))
    latest = F.lit(clean.agg(F.max(minute)).first()[0]).cast("long")
    by_time = Window.partitionBy("coin").orderBy("m")
    after = seen.withColumn("start", F.last(F.when(F.col("bar") == 1, F.col("m")), ignorenulls=True).over(by_time)).where("start is not null")
    runs = after.groupBy("coin", "start").agg(F.count_if((F.col("bar") == 0) & (F.col("m") <= latest)).alias("fillable_minutes"))
    end = F.coalesce(F.lead("start").over(Window.partitionBy("coin").orderBy("start")), latest + 1)
    gaps = runs.withColumn("end", end).where(F.col("end") - F.col("start") > 1)
    return gaps.select("coin", F.timestamp_seconds((F.col("start") + 1) * 60).alias("gap_start"), F.timestamp_seconds((F.col("end") - 1) * 60).alias("gap_end"), (F.col("end") - F.col("start") - 1).alias("minutes"), "fillable_minutes")


def backfill_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The work list for reloading bars: every stretch of missing minutes per
    coin, and how many of them trade prints could fill."""
    trades = bars_from_trades(tables.read_trades(spark, base_dir))
    return missing_runs(clean_bars(spark, base_dir, PRICES_ONLY).select("coin", "ts"), trades.select("coin", "ts"))


def compare_sources(clean: DataFrame, trades: DataFrame) -> DataFrame:
    """Per coin, over the time that both sources cover: how many minutes each has,
    their volumes, and how far their closes are apart."""
    since, until = (F.lit(x).cast("timestamp") for x in (trades.agg(F.min("ts")).first()[0], clean.agg(F.max("ts")).first()[0]))
    k = clean.select("coin", "ts", F.lit(True).alias("k"), F.col("close").alias("kc"), F.col("volume").alias("kv"))
    t = trades.select("coin", "ts", F.lit(True).alias("t"), F.col("close").alias("tc"), F.col("volume").alias("tv"))
    united = k.join(t, ["coin", "ts"], "full").where(F.col("ts").between(since, until))
    both = F.col("k").isNotNull() & F.col("t").isNotNull()
    volumes = both & F.col("kv").isNotNull() & F.col("tv").isNotNull()
    gap = F.when(both, F.abs(F.col("tc") / F.col("kc") - 1))
    return united.groupBy("coin").agg(
        F.count_if(both).alias("both"),
        F.count_if(F.col("t").isNull()).alias("only_klines"),
        F.count_if(F.col("k").isNull()).alias("only_trades"),
        F.sum(F.when(volumes, F.col("kv"))).alias("kline_volume"),
        F.sum(F.when(volumes, F.col("tv"))).alias("trade_volume"),
        F.avg(gap).alias("mean_close_gap"),
        F.max(gap).alias("max_close_gap"),
    )


def bar_source_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether bars built from trade prints can stand in for exchange bars."""
    trades = bars_from_trades(tables.read_trades(spark, base_dir))
    return compare_sources(clean_bars(spark, base_dir, WITH_VOLUME), trades)
