"""Pipelines that store, export and analyse the minute bar history as price series."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_date

from tickframe.forecasting.windows import count_windows
from tickframe.jobs.bar_stores import LoadedBars
from tickframe.jobs.exports import export_sorted_bars
from tickframe.jobs.screening import write_report
from tickframe.operators import correlation, diagnostics, series
from tickframe.operators.universe import restrict_to_universe
from tickframe.plans.inputs import load_bars, new_output_path, load_series
from tickframe.sources.tables import Tables
from tickframe.streaming.replay import DEFAULT_NUM_BATCHES, assign_batch_number


def _build_bar_store(
    spark: SparkSession, data_dir: str, batches: Iterable[int]
) -> LoadedBars:
    bars = Tables(spark, data_dir).bar_history()
    batch_col = assign_batch_number(bars, unix_date("load_date"))
    bar_store = LoadedBars(spark, new_output_path(spark))
    for batch_no in batches:
        bar_store.upsert(bars.filter(batch_col == batch_no), f"load-{batch_no}")
    return bar_store


def upsert_bar_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily loads into the bar store in batches, then replay the first batch."""
    return _build_bar_store(spark, data_dir, (*range(DEFAULT_NUM_BATCHES), 0)).result()


def compact_bar_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bars in batches, compact the store twice, and summarise the rows left on disk."""
    bar_store = _build_bar_store(spark, data_dir, range(DEFAULT_NUM_BATCHES))
    for run_name in ("first_compaction", "second_compaction"):
        write_report(bar_store.store.compact(), bar_store.store.root, run_name)
    return bar_store.on_disk()


def sorted_bar_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export deduplicated bars, globally sorted by date, symbol and minute."""
    return export_sorted_bars(
        Tables(spark, data_dir).bar_history(), new_output_path(spark)
    )


def gap_filled_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample prices to a regular one-minute grid, forward-filling missing bars."""
    return diagnostics.fill_session_minutes(load_series(spark, data_dir))


def lagged_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a row index and the lag-1 and lag-2 prices to each symbol's bars."""
    return series.lag_embed(load_series(spark, data_dir))


def series_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each symbol's bars, windows and forecast positions."""
    return count_windows(series.series_lengths(load_bars(spark, data_dir)))


def series_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select positions 50 to 574 (the first 21 horizons) of each index constituent's series."""
    constituent_series = restrict_to_universe(
        load_series(spark, data_dir), Tables(spark, data_dir).symbols("core")
    )
    return series.slice_series(series.index_series(constituent_series), 50, 575)


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 50-bar rolling mean, low, high and exponential moving average of prices."""
    return diagnostics.rolling_stats(load_series(spark, data_dir))


def flat_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of ten or more consecutive identical prices, which make model fits degenerate."""
    return diagnostics.flat_runs(load_series(spark, data_dir))


def return_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the autocorrelation of returns up to lag 10, to see whether two lags are enough."""
    return diagnostics.autocorrelation(load_series(spark, data_dir))


def unit_root_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Dickey-Fuller unit root test on each symbol's prices."""
    return diagnostics.dickey_fuller(load_series(spark, data_dir))


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's top five peers by correlation of minute returns."""
    return correlation.closest_peers(load_series(spark, data_dir))


def correlation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into connected components, linking pairs with strongly correlated returns."""
    return correlation.linked_groups(load_series(spark, data_dir))
