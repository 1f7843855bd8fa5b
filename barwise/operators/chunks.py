"""Exact chunked evaluation of finite-lookback window computations.

A window partitioned by symbol puts a symbol's whole history in one task.
When one symbol holds a large share of the rows (a long or hot history),
that task becomes the straggler.  For computations that only look back a
fixed number of rows, the series can be cut into (symbol, time-bucket)
chunks and evaluated in parallel with identical results:

1. rows get a global position within their symbol from per-chunk counts
   (a small aggregate and a window over one row per chunk, never a sort of
   the whole symbol);
2. each chunk also receives the ``lookback`` rows just before it (its halo);
   a row is copied to every later chunk whose first position lies within
   ``lookback`` rows after it, found from the small chunk table;
3. the computation runs per (symbol, chunk), and only each chunk's own rows
   are kept.

Warm-up masks must use the global position passed to the builder, not a
per-chunk row number.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.operators.series import SeriesSpec

Builder = Callable[[DataFrame, SeriesSpec, Column], DataFrame]


def chunked(df: DataFrame, spec: SeriesSpec, lookback: int, bucket_ms: int, build: Builder) -> DataFrame:
    """Run ``build(rows, chunk_spec, position)`` per chunk and return the
    chunks' own rows.  ``build`` must compute each output row from at most
    ``lookback`` earlier rows of the same series."""
    keys = list(spec.keys)
    ts = spec.ts
    d = df.withColumn("_bucket", F.floor(F.unix_millis(F.col(ts)) / F.lit(bucket_ms)).cast("long"))
    sizes = d.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    by_bucket = Window.partitionBy(*keys).orderBy("_bucket")
    starts = sizes.withColumn(
        "_start", F.coalesce(F.sum("_n").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    # for each chunk, the later chunks whose first row lies within
    # `lookback` rows after the chunk's last row; one row per chunk, so this
    # window runs over the small chunk table only
    later = F.collect_list(F.struct(F.col("_bucket").alias("b"), F.col("_start").alias("s"))).over(
        by_bucket.rowsBetween(1, Window.unboundedFollowing)
    )
    chunk_table = starts.withColumn("_later", later).withColumn(
        "_later", F.filter("_later", lambda c: c["s"] <= F.col("_start") + F.col("_n") - 1 + F.lit(lookback))
    )
    local = Window.partitionBy(*keys, "_bucket").orderBy(ts)
    rows = d.join(chunk_table.select(*keys, "_bucket", "_start", "_later"), on=[*keys, "_bucket"])
    rows = rows.withColumn("_pos", F.col("_start") + F.row_number().over(local) - 1)
    own = rows.withColumn("_chunk", F.col("_bucket")).withColumn("_own", F.lit(True))
    targets = F.filter("_later", lambda c: (c["s"] > F.col("_pos")) & (c["s"] <= F.col("_pos") + F.lit(lookback)))
    halo = (
        rows.withColumn("_t", F.explode(targets))
        .withColumn("_chunk", F.col("_t.b"))
        .withColumn("_own", F.lit(False))
        .drop("_t")
    )
    both = own.unionByName(halo).drop("_bucket", "_start", "_later")
    out = build(both, spec.with_keys("_chunk"), F.col("_pos"))
    return out.filter(F.col("_own")).drop("_own", "_chunk", "_pos")
