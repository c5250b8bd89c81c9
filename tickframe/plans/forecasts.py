"""Pipelines for the rolling two-lag forecast: training windows, models, variants and backtests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickframe.forecasting import evaluation, strategy
from tickframe.forecasting.two_lag import (
    fit_frames,
    forecast_ahead,
    residual_rows,
    walk_forward,
)
from tickframe.forecasting.windows import describe_windows, window_frames
from tickframe.jobs.forecast_stores import GrowingForecasts, MonthlyForecasts
from tickframe.jobs.models import store_window_models
from tickframe.operators.bars import minute_close
from tickframe.operators.market_index import index_as_series, index_per_second
from tickframe.operators.series import latest_day
from tickframe.plans.inputs import (
    load_bars,
    new_output_path,
    load_series,
    load_ticks,
    load_trades,
)
from tickframe.sources.tables import Tables

_FORECAST = ("idx", "window_id", "ts", "actual", "forecast")


def forecast_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe each training window and its forecast horizon, with timestamps and seed prices."""
    return describe_windows(load_series(spark, data_dir))


def window_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store one model per symbol and training window."""
    return store_window_models(load_series(spark, data_dir), new_output_path(spark))


def window_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-sample fitted value and residual for each row of each training window."""
    return residual_rows(fit_frames(window_frames(load_series(spark, data_dir))))


def causal_ols_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest OLS forecasts, seeded only with pre-horizon prices to avoid look-ahead bias."""
    forecasts = walk_forward(
        load_series(spark, data_dir), estimator="ols", seed="causal"
    )
    return forecasts.select("symbol", *_FORECAST)


def minute_close_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each symbol's minute closing prices, computed directly from trades."""
    return walk_forward(minute_close(load_trades(spark, data_dir))).select(
        "symbol", *_FORECAST
    )


def index_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the market index as a single long series of per-second levels."""
    levels = index_per_second(load_ticks(spark, data_dir))
    return walk_forward(index_as_series(levels)).select(*_FORECAST)


def next_bars_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next 25 bars of each series from its last 50 bars."""
    return forecast_ahead(load_series(spark, data_dir))


def monthly_forecast_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each month independently, rerun the latest month, and return the combined output."""
    bars = Tables(spark, data_dir).bar_history()
    store = MonthlyForecasts(spark, new_output_path(spark))
    store.run(bars)
    store.run(bars, store.months()[-1:])
    return store.result()


def extend_stored_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill forecasts for earlier days, then add the latest day incrementally and replay it."""
    bars = Tables(spark, data_dir).bar_history()
    is_latest = col("ts") >= lit(latest_day(load_bars(spark, data_dir)))
    store = GrowingForecasts(spark, new_output_path(spark))
    store.extend(bars.filter(~is_latest), run_no=1)
    store.extend(bars.filter(is_latest), run_no=2)
    store.extend(bars.filter(is_latest), run_no=2)
    return store.result()


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE and RMSE for each symbol's unadjusted and adjusted forecasts."""
    return evaluation.accuracy_by_symbol(
        walk_forward(load_series(spark, data_dir), adjust=True)
    )


def forecast_error_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forecast error at each horizon step with a naive last-price baseline."""
    return evaluation.error_by_step(walk_forward(load_series(spark, data_dir)))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the forecast error at each horizon step."""
    return evaluation.error_quantiles(walk_forward(load_series(spark, data_dir)))


def forecast_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a prediction interval to each forecast, using earlier errors at the same horizon step."""
    with_bands = evaluation.error_bands(walk_forward(load_series(spark, data_dir)))
    return with_bands.select("symbol", "idx", "forecast", "band_low", "band_high")


def band_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the empirical coverage of the prediction intervals to assess their calibration."""
    with_bands = evaluation.error_bands(walk_forward(load_series(spark, data_dir)))
    return evaluation.band_coverage(with_bands)


def forecast_trading_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a forecast-driven long/short strategy against buy-and-hold for each symbol."""
    return strategy.trading_backtest(load_series(spark, data_dir))


def value_at_risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each bar's 99% value at risk from recent losses, and count the breaches per day."""
    return strategy.value_at_risk_backtest(load_series(spark, data_dir))


def lookahead_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each symbol's look-ahead bias from seeding with the horizon's first actual price."""
    return evaluation.compare_seeds(load_series(spark, data_dir))


def estimator_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the formula estimator with ordinary least squares, without look-ahead."""
    return evaluation.compare_estimators(load_series(spark, data_dir))


def window_size_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare training windows of 25, 50, 100 and 200 bars, and flag the best size per symbol."""
    return evaluation.compare_window_sizes(load_series(spark, data_dir))
