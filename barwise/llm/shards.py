"""Shards that follow a Hilbert curve through several metadata columns.

Neighbours on the curve are close in every dimension, so each shard covers a
small box of the metadata space and readers can skip shards by the ranges of
any of these columns.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from barwise.llm import tables
from barwise.llm.ordering import numbered, quantiles


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """The position on the Hilbert curve of points with ``bits``-bit coordinates,
    one row a point.  Coordinates times bits must stay below 63."""
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:  # undo the rotations and reflections of each level
        low = q - 1
        for i in range(n):
            flip = (x[i] & q) > 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(flip, low, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):  # Gray decoding
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        turn ^= np.where((x[n - 1] & q) > 0, q - 1, 0)
        q >>= 1
    x ^= turn
    index = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            index = (index << 1) | ((x[i] >> b) & 1)
    return index


def hilbert_shards(df: DataFrame, dimensions: list[str], shards: int, ties: list[str], bits: int = 4) -> DataFrame:
    """``df`` with ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0
    within a shard); shards differ by one row at most.

    Each dimension is cut at its quantiles into 2**bits bins, with NULL in the
    first.  Rows are sorted by their bins' place on the Hilbert curve, then by
    the ``ties`` columns, and cut into equal runs.  Columns named ``shard`` and
    ``slot`` are replaced.
    """
    df = df.drop("shard", "slot")
    steps = [k / 2**bits for k in range(1, 2**bits)]
    text = {d for d in dimensions if isinstance(df.schema[d].dataType, StringType)}
    numbers = [F.percentile_approx(F.col(d).cast("double"), steps, 1000).alias(d) for d in dimensions if d not in text]
    found = df.agg(*numbers).first().asDict() if numbers else {}
    cuts = found | {d: quantiles(df, d, steps) for d in text}

    def binned(name: str) -> Column:
        value = F.col(name) if name in text else F.col(name).cast("double")
        times = Counter(cuts[name] or [])  # a frequent value takes up several bins
        above = [F.when(value > F.lit(c), n).otherwise(0) for c, n in sorted(times.items())]
        return reduce(lambda a, b: a + b, above, F.lit(0))

    @F.pandas_udf("long")
    def on_curve(cells: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.array(cells.tolist(), dtype=np.int64).reshape(len(cells), len(dimensions)), bits))

    key = "__curve"
    while key in df.columns:
        key += "_"
    placed = df.withColumn(key, on_curve(F.array(*map(binned, dimensions))))
    rows, total = numbered(placed, [F.col(key), *map(F.col, ties)], "slot")
    shard = F.expr(f"(slot * {shards}) div {max(total, 1)}")
    begin = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")  # the first row of the shard
    return rows.drop(key).withColumn("shard", shard).withColumn("slot", F.col("slot") - begin).withColumn("shard", F.col("shard").cast("int"))


def document_shards(spark: SparkSession, base_dir: str, shards: int = 24) -> DataFrame:
    """Where each document goes when the corpus is written as ``shards`` files
    that hold equally many documents and can be pruned by source, language and
    size.

    Columns: doc_id, size (UTF-8 bytes of the text plus 8), text_crc32, law
    ("rows": counts differ by one at most), shard, slot, and grown_shard, which
    is always NULL because this order doesn't hash keys.  Equal texts with equal
    metadata stand next to each other.
    """
    data = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = tables.read(spark, base_dir, "documents").select("doc_id", "source", "lang", (F.octet_length(data) + 8).cast("long").alias("size"), F.crc32(data).alias("text_crc32"))
    placed = hilbert_shards(docs, ["source", "lang", "size"], shards, ["text_crc32", "doc_id"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
