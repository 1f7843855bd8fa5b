"""Readers for the input tables, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwise.config import table_path
from barwise.sources import schemas


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(schemas.BY_NAME[name]).parquet(table_path(base_dir, name))


def read_klines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "klines")


def read_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "trades")


def read_strategies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "strategies")


def read_ext_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ext_series")


def read_coin_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "coin_pairs")


def read_ma_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ma_periods")


def read_csv_series(spark: SparkSession, path: str, schema, timestamp_format: str | None = None) -> DataFrame:
    """A delivered CSV file (or folder of files) with a header row, read with
    an explicit schema; join it to bars by time with
    ``operators.grid.add_data``."""
    reader = spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE")
    if timestamp_format:
        reader = reader.option("timestampFormat", timestamp_format)
    return reader.csv(path)
