"""Gapless row numbers over a global order, without sorting in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm.tables import stored

_WITHIN = (1 << 33) - 1


def numbered(df: DataFrame, order: list[Column], name: str) -> tuple[DataFrame, int]:
    """``df`` with its rows numbered from 0 in the given order, and their count.

    Rows are range-partitioned, sorted and stored once.  Only one row count a
    partition comes to the driver.  ``name`` replaces a column of that name.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = stored(df.repartitionByRange(parts, *order).sortWithinPartitions(*order))
    part = F.spark_partition_id()
    counts = {r["part"]: r["n"] for r in sorted_rows.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect()}
    starts, total = [], 0
    for k in range(max(counts, default=-1) + 1):
        starts.append(total)
        total += counts.get(k, 0)
    start = F.element_at(F.lit(starts or [0]).cast("array<long>"), part + 1)
    return sorted_rows.withColumn(name, start + F.monotonically_increasing_id().bitwiseAND(F.lit(_WITHIN))), total


def quantiles(df: DataFrame, name: str, shares: list[float]) -> list:
    """For each share the smallest value of a column that at least this share of
    all known values doesn't exceed; exact, for any type that sorts.

    Values are counted first, so a frequent one is one row here.
    """
    counts = df.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("value")).agg(F.count("*").alias("n"))
    ordered, _ = numbered(counts, [F.col("value")], "place")
    placed = ordered.withColumn("part", F.spark_partition_id())
    sums = {r["part"]: r["n"] for r in placed.groupBy("part").agg(F.sum("n").alias("n")).collect()}
    before = [sum(n for p, n in sums.items() if p < k) for k in range(max(sums, default=0) + 1)]
    within = F.sum("n").over(Window.partitionBy("part").orderBy("place"))
    reached = placed.withColumn("reached", within + F.element_at(F.lit(before).cast("array<long>"), F.col("part") + 1))
    total = sum(sums.values())
    row = reached.agg(*[F.min(F.when(F.col("reached") >= s * total, F.col("value"))).alias(str(i)) for i, s in enumerate(shares)]).first()
    return [v for v in row if v is not None]
