"""Reading the corpus tables, folds for held-out rows, and label samples."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.config import checkpoint_root, table_path


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def stored(df: DataFrame) -> DataFrame:
    """The rows written once to the session's shared checkpoint folder, so
    that later steps neither recompute them nor depend on one executor."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def fold(key: Column, n: int) -> Column:
    """CRC-32 of the key as text, modulo ``n``: a split that any system can
    repeat.  NULL keys are in no fold."""
    return F.crc32(key.cast("string")) % n


def in_fold(key: Column, n: int, k: int) -> Column:
    return F.coalesce(fold(key, n) == k, F.lit(False))


def spread_sample(df: DataFrame, key: Column, rows: int) -> DataFrame:
    """At most ``rows`` rows, spread over the table by the hash of a key: all of a
    table that is no larger, else about 95 in 100 of that many."""
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(key), F.lit(1 << 40)) < int(0.95 * rows / total * (1 << 40))).limit(rows)


def label_sample(labels: DataFrame, column: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` labelled keys as (doc_id, label), chosen by hash.

    NULL keys and labels are left out; a key labelled more than once counts
    once, with its largest label.  The bound makes the table safe to
    broadcast: 50,000 rows take about 1 MB.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(column).isNotNull())
    once = known.groupBy("doc_id").agg(F.max(F.col(column).cast("int")).alias("label"))
    return spread_sample(once, F.col("doc_id"), max_rows)


def labelled_texts(docs: DataFrame, labels: DataFrame, column: str, max_rows: int) -> DataFrame:
    """(text, label) of the sampled labels; the documents aren't shuffled."""
    sample = F.broadcast(label_sample(labels, column, max_rows))
    return docs.select("doc_id", "text").join(sample, "doc_id").select("text", "label")


def join_by_size(rows: DataFrame, groups: DataFrame, key: list[str], size: str, value: str, most: int = 1000) -> DataFrame:
    """``rows`` with the ``value`` of their group (never NULL), NULL where there is
    no group.

    ``groups`` has one row for each ``key`` and the number of ``rows`` in its group,
    ``size``.  At most ``most`` groups can hold more than one in ``most`` of all
    rows.  These are broadcast, so their rows stay where they are; only rows of
    smaller groups are shuffled by their key.  Rows with a NULL in the key are in
    no group.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.col(size) * most > total
    none = F.lit(0).cast("long")
    hot = groups.where(large).select(*key, F.col(value).alias("__hot"))
    cold = groups.where(~large).select(*key, none.alias("__spread"), F.col(value).alias("__cold"))
    at = rows.join(F.broadcast(hot), key, "left")
    grouped = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    short = [c for c, kind in rows.dtypes if kind in ("int", "bigint")] or rows.columns
    spread = F.when(F.col("__hot").isNotNull() | ~grouped, F.xxhash64(*short).bitwiseOR(F.lit(1).cast("long"))).otherwise(none)
    both = at.withColumn("__spread", spread).join(cold, [*key, "__spread"], "left")
    return both.select(*rows.columns, F.coalesce("__hot", "__cold").alias(value))
