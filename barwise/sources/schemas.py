"""Explicit schemas of the input tables.

Readers never infer schemas: a file whose columns do not fit fails at read
time instead of silently changing types downstream.
"""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

KLINES = StructType(
    [
        StructField("coin", StringType()),
        StructField("open_time", LongType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
        StructField("volume", DoubleType()),
        StructField("close_time", LongType()),
        StructField("quote_volume", DoubleType()),
        StructField("number_of_trades", LongType()),
        StructField("taker_buy_base_volume", DoubleType()),
        StructField("taker_buy_quote_volume", DoubleType()),
        StructField("na", StringType()),
        StructField("loaded_at", TimestampType()),
    ]
)

TRADES = StructType(
    [
        StructField("trade_id", LongType()),
        StructField("coin", StringType()),
        StructField("price", DoubleType()),
        StructField("qty", DoubleType()),
        StructField("quote_qty", DoubleType()),
        StructField("trade_time", LongType()),
        StructField("is_buyer_maker", BooleanType()),
        StructField("received_at", TimestampType()),
    ]
)

STRATEGIES = StructType(
    [
        StructField("strategy_id", LongType()),
        StructField("name", StringType()),
        StructField("enter_query", StringType()),
        StructField("exit_query", StringType()),
        StructField("price_col", StringType()),
        StructField("updated_at", TimestampType()),
    ]
)

EXT_SERIES = StructType(
    [
        StructField("series", StringType()),
        StructField("obs_time", TimestampType()),
        StructField("value", DoubleType()),
    ]
)

COIN_PAIRS = StructType(
    [
        StructField("pair_id", LongType()),
        StructField("left_coin", StringType()),
        StructField("right_coin", StringType()),
        StructField("purpose", StringType()),
    ]
)

MA_PERIODS = StructType(
    [
        StructField("coin", StringType()),
        StructField("open_time", LongType()),
        StructField("period", DoubleType()),
    ]
)

BY_NAME = {
    "klines": KLINES,
    "trades": TRADES,
    "strategies": STRATEGIES,
    "ext_series": EXT_SERIES,
    "coin_pairs": COIN_PAIRS,
    "ma_periods": MA_PERIODS,
}

# Columns of the clean bar table, in order.
CLEAN_BAR_COLUMNS = [
    "coin",
    "ts",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "quote_volume",
    "taker_buy_base_volume",
    "taker_buy_quote_volume",
    "number_of_trades",
    "loaded_at",
]

# Bar columns a trading rule may name.
RULE_COLUMNS = ["open", "high", "low", "close", "volume", "number_of_trades"]
