"""Shared pieces of the streaming jobs.

Every job follows the same exactly-once pattern on plain Parquet folders:

1. ``foreachBatch`` receives micro-batch N.
2. The batch's rows are written under ``<log>/batch_id=N`` with mode
   overwrite, so a replayed batch rewrites its own slice and nothing else.
3. The output partitions the batch touches (UTC date and hour of the bar)
   are recomputed from the whole log, restricted to those partitions by a
   join on the partition columns (dynamic partition pruning), and written
   with dynamic partition overwrite.

Replaying a batch after a failure therefore yields the same tables, and a
restart from the checkpoint resumes with the next unprocessed files.  No
unbounded streaming state is kept: de-duplication and "latest version wins"
are resolved when the affected partitions are recomputed.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barwise.functions.guards import utc_date

PART_COLS = ["date", "hour"]


def with_partition_cols(df: DataFrame, ts: str = "ts") -> DataFrame:
    return df.withColumns({"date": utc_date(ts), "hour": F.hour(F.col(ts)).cast("int")})


@contextmanager
def dynamic_overwrite(spark: SparkSession):
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)


def write_batch_slice(df: DataFrame, log_path: str, batch_id: int, partition_by=("date", "hour")) -> None:
    """Write (or rewrite, on replay) the slice of one micro-batch."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{log_path}/batch_id={batch_id}")


def read_log(spark: SparkSession, log_path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.option("basePath", log_path).parquet(log_path)


def affected(df: DataFrame, cols=PART_COLS) -> DataFrame:
    return df.select(*cols).distinct()


def partition_filter(touched: DataFrame, cols=PART_COLS):
    """A static filter on the partition columns covering the partitions a
    batch touched, so reads of the logs and tables prune to them.  The
    touched set is one row per (date, hour) of the batch -- metadata, not
    data -- and is collected once."""
    rows = touched.select(*cols).collect()
    cond = F.lit(False)
    for r in rows:
        part = F.lit(True)
        for c in cols:
            part = part & (F.col(c) == F.lit(r[c]))
        cond = cond | part
    return cond


def stream_table(spark: SparkSession, base_dir: str, name: str, schema: StructType, files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` (a file or a folder of files) as a
    stream with an explicit schema."""
    import os

    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if os.path.isdir(path) or "://" in path:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def run_available(query_builder, checkpoint: str, fn, name: str) -> None:
    """Process everything available now, then stop (restartable)."""
    writer = query_builder.writeStream
    if name:
        writer = writer.queryName(name)
    q = (
        writer.option("checkpointLocation", checkpoint)
        .foreachBatch(fn)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
