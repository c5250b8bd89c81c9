"""Replay archived data through the streaming jobs, restarting between batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_date

from tickframe.functions.clock import period_number
from tickframe.plans.inputs import new_output_path
from tickframe.sources.tables import Tables
from tickframe.streaming.bars import EnrichedBarStream, MinuteBarStream
from tickframe.streaming.forecasts import ForecastStream
from tickframe.streaming.replay import Feed, build_file_feed, replay, build_table_feed
from tickframe.streaming.trades import (
    PriceBoardStream,
    SlidingVwapStream,
    TradeFileStream,
    TradingSpellStream,
    UniqueTradeStream,
)


def _build_trade_feed(spark: SparkSession, data_dir: str) -> Feed:
    return build_table_feed(
        Tables(spark, data_dir).trades(), period_number("received_at")
    )


def stream_trade_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date-tag, validate and append daily trade files on arrival; summarize the output table."""
    feed = build_file_feed(spark, Tables(spark, data_dir).lines("trade_lines"))
    return replay(TradeFileStream(spark, new_output_path(spark)), feed)


def stream_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the index constituents' minute bars from a trade stream."""
    job = MinuteBarStream(
        spark, new_output_path(spark), Tables(spark, data_dir).symbols("core")
    )
    return replay(job, _build_trade_feed(spark, data_dir))


def stream_enriched_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the trade and index tick streams to produce enriched second bars."""
    tick_feed = build_table_feed(Tables(spark, data_dir).index_ticks(), col("seq"))
    return replay(
        EnrichedBarStream(spark, new_output_path(spark)),
        _build_trade_feed(spark, data_dir),
        tick_feed,
    )


def stream_unique_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a trade stream, emitting each trade exactly once despite redeliveries."""
    return replay(
        UniqueTradeStream(spark, new_output_path(spark)),
        _build_trade_feed(spark, data_dir),
    )


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each symbol's latest price and running daily aggregates."""
    return replay(
        PriceBoardStream(spark, new_output_path(spark)),
        _build_trade_feed(spark, data_dir),
    )


def stream_sliding_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute VWAP over five-minute windows sliding every minute, excluding late trades."""
    return replay(
        SlidingVwapStream(spark, new_output_path(spark)),
        _build_trade_feed(spark, data_dir),
    )


def stream_trading_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's trades to identify trading halts."""
    return replay(
        TradingSpellStream(spark, new_output_path(spark)),
        _build_trade_feed(spark, data_dir),
    )


def stream_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the walk-forward forecast on a bar stream, updating it for late and revised bars."""
    feed = build_table_feed(
        Tables(spark, data_dir).bar_history(), unix_date("load_date")
    )
    return replay(ForecastStream(spark, new_output_path(spark)), feed)
