"""Session-level settings: where jobs write their tables and checkpoints.

Jobs that persist tables (clean bars, quarantine, portfolios, components,
models, stream state) write below one shared root.  The root is read from the
session: ``barwise.workspace.dir`` if set, otherwise a ``barwise`` folder under
``spark.checkpoint.dir``.  On a cluster that folder must be on shared storage;
the library never falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORKSPACE_CONF = "barwise.workspace.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"
CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    if not value:
        value = spark.sparkContext.getConf().get(key, None)
    return value or None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session, made active for
    ``DataFrame.checkpoint``."""
    root = _conf(spark, CHECKPOINT_CONF) or spark.sparkContext.getCheckpointDir()
    if root is None:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path) before running jobs "
            "that persist tables"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Tables written in this block free their shuffle files when they are complete.
    Otherwise the files of all steps of a long job add up until it ends."""
    before = spark.conf.get(CLEANUP_CONF, "false")
    spark.conf.set(CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP_CONF, before)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows``, written once to a folder of their own in the shared checkpoint folder."""
    path = f"{checkpoint_root(rows.sparkSession).rstrip('/')}/{name}-{uuid4().hex}"
    with shuffles_dropped(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def workspace_root(spark: SparkSession) -> str:
    root = _conf(spark, WORKSPACE_CONF)
    if root is None:
        root = _join(checkpoint_root(spark), "barwise")
    return root


def _join(root: str, *parts: str) -> str:
    out = root.rstrip("/")
    for p in parts:
        out = out + "/" + p.strip("/")
    return out


def input_tag(base_dir: str) -> str:
    """A short stable tag for an input folder, so that outputs of jobs run
    over different inputs never share a table."""
    norm = os.path.normpath(base_dir)
    return os.path.basename(norm).replace(".", "_") + "-" + hashlib.sha1(
        norm.encode()
    ).hexdigest()[:10]


def workspace_path(spark: SparkSession, base_dir: str, *parts: str) -> str:
    """Folder for a table a job writes when run over the tables in
    ``base_dir``."""
    return _join(workspace_root(spark), input_tag(base_dir), *parts)


def table_path(base_dir: str, name: str) -> str:
    return _join(base_dir, f"{name}.parquet")


def table_state(spark: SparkSession, base_dir: str, name: str) -> str:
    """A tag that changes with the files of an input table: their names, sizes and
    times.  The files aren't read."""
    files = spark.read.format("binaryFile").load(table_path(base_dir, name)).select("path", "length", "modificationTime")
    count, mixed = files.agg(F.count("*"), F.bit_xor(F.xxhash64(*files.columns))).first()
    return f"{count}-{(mixed or 0) % (1 << 64):016x}"
