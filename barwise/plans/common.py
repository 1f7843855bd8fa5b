"""Inputs shared by the jobs, and the DuckDB SQL that derives them.

Each job is a function ``(spark, base_dir)`` that reads the raw tables under
``base_dir``.  Jobs that work on clean bars derive them in the same plan
(``clean_bars``) so a job never depends on another job having run; the
ingest job persists the same table for downstream users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwise.sources import klines as kl
from barwise.sources import tables

# DuckDB SQL for the clean bars over a view named ``klines``: latest version
# per (coin, open_time), NaN/inf nulled, invalid prices rejected.
CLEAN_BARS_SQL = """
clean AS (
  SELECT coin, epoch_ms(open_time) AS ts, open, high, low, close, volume, quote_volume,
         taker_buy_base_volume, taker_buy_quote_volume, number_of_trades, loaded_at
  FROM (
    SELECT coin, open_time,
      CASE WHEN CAST(open AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf') THEN open END AS open,
      CASE WHEN CAST(high AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf') THEN high END AS high,
      CASE WHEN CAST(low AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf') THEN low END AS low,
      CASE WHEN CAST(close AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf') THEN close END AS close,
      CASE WHEN CAST(volume AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf') THEN volume END AS volume,
      CASE WHEN CAST(quote_volume AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf') THEN quote_volume END AS quote_volume,
      CASE WHEN CAST(taker_buy_base_volume AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf') THEN taker_buy_base_volume END AS taker_buy_base_volume,
      CASE WHEN CAST(taker_buy_quote_volume AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf') THEN taker_buy_quote_volume END AS taker_buy_quote_volume,
      number_of_trades,
      loaded_at AT TIME ZONE 'UTC' AS loaded_at,
      row_number() OVER (PARTITION BY coin, open_time
                         ORDER BY loaded_at DESC, open DESC, high DESC, low DESC, close DESC,
                                  volume DESC, number_of_trades DESC, quote_volume DESC,
                                  taker_buy_base_volume DESC, taker_buy_quote_volume DESC, close_time DESC) AS version_rank
    FROM klines
  ) v
  WHERE version_rank = 1 AND coin IS NOT NULL AND open_time IS NOT NULL
    AND open > 0 AND high > 0 AND low > 0 AND close > 0 AND high >= low
)"""


def raw_klines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw kline table, read with its declared schema."""
    return tables.read_klines(spark, base_dir)


PRICES_ONLY: tuple[str, ...] = ()
WITH_VOLUME = ("volume",)
WITH_TRADES = ("volume", "number_of_trades")
WITH_QUOTE = ("volume", "number_of_trades", "quote_volume")


def clean_bars(spark: SparkSession, base_dir: str, measures=None) -> DataFrame:
    """Clean bars; ``measures`` names the measure columns a job needs
    besides the prices, so the scan reads only those (None reads all)."""
    return kl.clean_bars_from(raw_klines(spark, base_dir), measures)
