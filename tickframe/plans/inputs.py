"""Helpers that load cleaned inputs and create output paths for the built-in pipelines."""

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators.cleaning import (
    filter_valid_bars,
    filter_valid_ticks,
    filter_valid_trades,
)
from tickframe.operators.series import price_series
from tickframe.runtime import create_scratch_dir
from tickframe.sources.tables import Tables


def load_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid trades from the archive."""
    return filter_valid_trades(Tables(spark, data_dir).trades())


def load_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid index ticks."""
    return filter_valid_ticks(Tables(spark, data_dir).index_ticks())


def load_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid minute bars without deduplicating them."""
    return filter_valid_bars(Tables(spark, data_dir).bar_history())


def load_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the minute price series for each symbol."""
    return price_series(load_bars(spark, data_dir))


def new_output_path(spark: SparkSession) -> str:
    """Return an output path that does not exist yet, under the shared scratch directory."""
    return f"{create_scratch_dir(spark)}/output"
