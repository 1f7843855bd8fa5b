"""Klines as a stream of load batches, upserted into the clean bar table.

Per micro-batch the raw rows are appended to the versions log (one slice per
batch id); every UTC date the batch touches is then rebuilt from all logged
versions of that date with the same rule as the batch ingest: latest
``loaded_at`` wins, NaN/inf become NULL, invalid latest versions go to
quarantine and leave the bar absent.  A late revision therefore replaces the
stored bar whenever it arrives, an older version arriving afterwards never
does, and repeats change nothing.  The result after all batches equals the
batch ingest over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.config import workspace_path
from barwise.functions.guards import MS_PER_DAY
from barwise.sources import klines as kl
from barwise.sources import schemas
from barwise.sources.components import path_exists
from barwise.streaming import common as sc

CLEAN_COLUMNS = ["coin", "ts", *kl.PRICE_COLS, *kl.MEASURE_COLS, "number_of_trades", "loaded_at"]


class KlineUpsertStream:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.versions_log = f"{root}/versions_log"
        self.clean_path = f"{root}/clean_bars"
        self.quarantine_path = f"{root}/quarantine"
        self.checkpoint = f"{root}/_checkpoint"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        raw = batch.withColumn(
            "date", F.date_from_unix_date(F.floor(F.col("open_time") / F.lit(MS_PER_DAY)).cast("int"))
        ).persist()
        raw.write.mode("overwrite").partitionBy("date").parquet(f"{self.versions_log}/batch_id={batch_id}")
        touched = raw.select("date").distinct().persist()
        raw.unpersist()
        if touched.isEmpty():
            touched.unpersist()
            return
        versions = (
            spark.read.option("basePath", self.versions_log)
            .parquet(self.versions_log)
            .filter(sc.partition_filter(touched, ["date"]))
            .select(*[f.name for f in schemas.KLINES.fields])
        )
        classified = kl.classify_versions(versions)
        with sc.dynamic_overwrite(spark):
            clean = classified.filter(F.col("reason").isNull()).select(*CLEAN_COLUMNS, "date")
            rejected = classified.filter(F.col("reason").isNotNull())
            for rows, path in ((clean, self.clean_path), (rejected, self.quarantine_path)):
                kl.with_cleared_dates(rows, classified).write.mode("overwrite").partitionBy("date").parquet(path)
        touched.unpersist()

    def run(self, base_dir: str, files_per_trigger: int | None = None) -> None:
        src = sc.stream_table(self.spark, base_dir, "klines", schemas.KLINES, files_per_trigger)
        sc.run_available(src, self.checkpoint, self.process, None)

    def clean_bars(self) -> DataFrame:
        if not path_exists(self.spark, self.clean_path):
            schema = self.spark.createDataFrame([], schemas.KLINES)
            return kl.clean_bars_from(schema)
        return self.spark.read.parquet(self.clean_path).where("ts is not null").select(*CLEAN_COLUMNS)


def kline_upsert_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the klines stream into the clean bar table and return it once
    every available load batch is processed."""
    job = KlineUpsertStream(spark, workspace_path(spark, base_dir, "kline_upsert_stream"))
    job.run(base_dir)
    return job.clean_bars()
