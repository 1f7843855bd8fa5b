"""Trade prints -> one-minute bars, as a restartable stream, optionally
followed by live rule signals on the updated bars.

Per micro-batch: invalid prints go to the quarantine log; valid prints are
appended to the prints log (one slice per batch id); the (date, hour)
partitions of the bar table the batch touches are rebuilt from every logged
print of those hours, each trade_id counted once.  Late prints simply touch
an older hour, which is rebuilt with them.  When signals are requested, the
signal table is recomputed from the earliest touched hour onward, seeded
with each (strategy, coin) position just before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.config import workspace_path
from barwise.functions.guards import utc_date
from barwise.operators import bars as bar_ops
from barwise.operators import rules as ru
from barwise.sources import schemas
from barwise.streaming import common as sc

BAR_COLUMNS = [
    "coin", "ts", "open", "high", "low", "close", "volume", "quote_volume", "number_of_trades", "taker_buy_base_volume",
]
#: A task sorts about so many prints: some 300 MB.
PRINTS_A_TASK = 250_000
SIGNAL_COLUMNS = ["strategy_id", "coin", "ts", "enter", "exit", "signal"]


class TradeBarStream:
    def __init__(self, spark: SparkSession, root: str, rules_loader=None):
        self.spark = spark
        self.root = root
        self.prints_log = f"{root}/prints_log"
        self.quarantine_log = f"{root}/prints_quarantine"
        self.bars_path = f"{root}/trade_bars"
        self.signals_path = f"{root}/signals"
        self.signal_days_path = f"{root}/signal_days"
        self.checkpoint = f"{root}/_checkpoint"
        self.rules_loader = rules_loader

    # -- per batch
    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        norm = bar_ops.normalize_trades(batch).persist()
        bad = norm.filter(F.col("reason").isNotNull()).withColumn("date", utc_date("received_at"))
        bad.write.mode("overwrite").partitionBy("date").parquet(f"{self.quarantine_log}/batch_id={batch_id}")
        good = sc.with_partition_cols(norm.filter(F.col("reason").isNull()).drop("reason"))
        sc.write_batch_slice(good, self.prints_log, batch_id)
        touched = sc.affected(good).persist()
        norm.unpersist()
        if touched.isEmpty():
            touched.unpersist()
            return
        prints = sc.read_log(spark, self.prints_log).filter(sc.partition_filter(touched))
        tasks = -(-prints.count() // PRINTS_A_TASK)
        usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
        new_bars = sc.with_partition_cols(bar_ops.trade_minute_bars(prints, tasks if tasks > usual else None))
        with sc.dynamic_overwrite(spark):
            new_bars.select(*BAR_COLUMNS, *sc.PART_COLS).write.mode("overwrite").partitionBy(*sc.PART_COLS).parquet(
                self.bars_path
            )
        if self.rules_loader is not None:
            start = touched.select(
                F.min(F.make_timestamp(F.year("date"), F.month("date"), F.dayofmonth("date"), F.col("hour"), F.lit(0), F.lit(0), F.lit("UTC")))
            ).first()[0]
            self.update_signals(start)
        touched.unpersist()

    def update_signals(self, start) -> None:
        """Recompute signals for bars at or after ``start`` (the first touched
        hour), seeded with each (strategy, coin) position before it."""
        spark = self.spark
        rules = ru.collect_rules(self.rules_loader())
        bars = spark.read.parquet(self.bars_path).filter(
            (F.col("date") >= utc_date(F.lit(start).cast("timestamp"))) & (F.col("ts") >= F.lit(start))
        )
        ev = ru.evaluate_rules(bars, rules)
        seed = self.seeds(start)
        if seed is not None:
            ev = ev.join(seed, on=["strategy_id", "coin"], how="left")
        else:
            ev = ev.withColumn("seed", F.lit(None).cast("int"))
        spec = ru.RULE_SERIES
        event = F.when(F.col("exit"), F.lit(0)).when(F.col("enter"), F.lit(1))
        latched = F.coalesce(F.last(event, ignorenulls=True).over(spec.running()), F.col("seed"), F.lit(0))
        plain = F.when(F.col("enter"), F.lit(1)).otherwise(F.lit(0))
        out = ev.select(
            "strategy_id",
            "coin",
            "ts",
            "enter",
            F.coalesce(F.col("exit"), F.lit(False)).alias("exit"),
            F.when(F.col("has_exit"), latched).otherwise(plain).cast("int").alias("signal"),
        )
        with sc.dynamic_overwrite(spark):
            sc.with_partition_cols(out).write.mode("overwrite").partitionBy(*sc.PART_COLS).parquet(self.signals_path)
            # the last position of each (strategy, coin) on each rewritten day
            days = spark.read.parquet(self.signals_path).filter(F.col("date") >= utc_date(F.lit(start).cast("timestamp")))
            days.groupBy("strategy_id", "coin", "date").agg(
                F.max("ts").alias("last_ts"), F.max_by("signal", "ts").alias("last_signal")
            ).write.mode("overwrite").partitionBy("date").parquet(self.signal_days_path)

    def seeds(self, start):
        """Each (strategy, coin) position just before ``start``: the last
        signal earlier on the start's day, else the last one of the day
        summaries before it.  Reads one day of signals and the small
        summary table, not the whole history."""
        spark = self.spark
        if not sc_exists(spark, self.signals_path):
            return None
        day = utc_date(F.lit(start).cast("timestamp"))
        same_day = (
            spark.read.parquet(self.signals_path)
            .filter((F.col("date") == day) & (F.col("ts") < F.lit(start)))
            .groupBy("strategy_id", "coin")
            .agg(F.max_by("signal", "ts").alias("s1"), F.max("ts").alias("t1"))
        )
        if sc_exists(spark, self.signal_days_path):
            earlier = (
                spark.read.parquet(self.signal_days_path)
                .filter(F.col("date") < day)
                .groupBy("strategy_id", "coin")
                .agg(F.max_by("last_signal", "last_ts").alias("s0"))
            )
            both = earlier.join(same_day, on=["strategy_id", "coin"], how="full_outer")
            return both.select("strategy_id", "coin", F.coalesce(F.col("s1"), F.col("s0")).alias("seed"))
        return same_day.select("strategy_id", "coin", F.col("s1").alias("seed"))

    # -- running the stream
    def run(self, base_dir: str, files_per_trigger: int | None = None) -> None:
        src = sc.stream_table(self.spark, base_dir, "trades", schemas.TRADES, files_per_trigger)
        sc.run_available(src, self.checkpoint, self.process, None)

    def bars(self) -> DataFrame:
        if not sc_exists(self.spark, self.bars_path):
            return self.spark.createDataFrame([], bar_ops_schema())
        return self.spark.read.parquet(self.bars_path).select(*BAR_COLUMNS)

    def signals(self) -> DataFrame:
        if not sc_exists(self.spark, self.signals_path):
            return self.spark.createDataFrame(
                [], "strategy_id bigint, coin string, ts timestamp, enter boolean, exit boolean, signal int"
            )
        return self.spark.read.parquet(self.signals_path).select(*SIGNAL_COLUMNS)


def sc_exists(spark: SparkSession, path: str) -> bool:
    from barwise.sources.components import path_exists

    return path_exists(spark, path)


def bar_ops_schema():
    return (
        "coin string, ts timestamp, open double, high double, low double, close double, volume double, "
        "quote_volume double, number_of_trades bigint, taker_buy_base_volume double"
    )


def trade_bars_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the trades table into the one-minute bar table and return the
    bar table once every available print is processed."""
    job = TradeBarStream(spark, workspace_path(spark, base_dir, "trade_bars_stream"))
    job.run(base_dir)
    return job.bars()


def live_signal_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream trades into minute bars and keep every valid rule set's
    position per coin and minute up to date; return the signal table."""
    from barwise.sources import strategies as st
    from barwise.sources import tables

    def rules():
        return st.valid_rules(spark, tables.read_strategies(spark, base_dir))

    job = TradeBarStream(spark, workspace_path(spark, base_dir, "live_signal_stream"), rules_loader=rules)
    job.run(base_dir)
    return job.signals()


def _trade_bars_stream_sql() -> str:
    """DuckDB SQL for the final bar table: the batch definition over the
    whole trades table."""
    from barwise.plans.bars import TRADE_BARS_SQL

    return (
        f"WITH {TRADE_BARS_SQL}\nSELECT coin, ts, open, high, low, close, volume, quote_volume, "
        "number_of_trades, taker_buy_base_volume FROM tb"
    )


TRADE_BARS_STREAM_SQL = _trade_bars_stream_sql()
