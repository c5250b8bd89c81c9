"""Per-symbol and market-wide models other than the two-lag forecast."""

from pyspark.sql import DataFrame, SparkSession

from tickframe.forecasting import pooled
from tickframe.forecasting.analogues import nearest_blocks
from tickframe.forecasting.arma import fit_arma
from tickframe.forecasting.garch import fit_garch
from tickframe.forecasting.rolling_arma import walk_forward_arma
from tickframe.forecasting.selection import apply_models
from tickframe.jobs.models import store_best_models, train_and_test
from tickframe.operators.clustering import activity_profiles, cluster_profiles
from tickframe.operators.factors import principal_factors
from tickframe.operators.universe import restrict_to_universe
from tickframe.plans.inputs import new_output_path, load_series, load_trades
from tickframe.sources.tables import Tables


def arma_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an ARMA(2, 1) model to each symbol's returns."""
    return fit_arma(load_series(spark, data_dir))


def rolling_arma_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the walk-forward forecast with a true moving-average term, refitted per window."""
    return walk_forward_arma(load_series(spark, data_dir))


def garch_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH model to each symbol's returns and forecast the next bar's volatility."""
    return fit_garch(load_series(spark, data_dir))


def auto_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest up to 36 ARIMA orders per symbol, save the best, and forecast 25 bars with it."""
    series = load_series(spark, data_dir)
    return apply_models(
        store_best_models(series, new_output_path(spark)), series
    ).select(
        "symbol",
        "step_no",
        "last_ts",
        "ar_order",
        "differences",
        "ma_order",
        "status",
        "n_candidates",
        "n_holdout",
        "holdout_rmse",
        "naive_rmse",
        "forecast",
    )


def similar_price_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five windows, across all symbols, most similar to each symbol's latest 25 bars."""
    return nearest_blocks(load_series(spark, data_dir))


def pooled_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a pooled five-lag return model on all symbols and forecast the held-out last day."""
    predictions = train_and_test(
        pooled.NEXT_RETURN, load_series(spark, data_dir), new_output_path(spark)
    )
    return predictions.select("symbol", "ts", "actual", "forecast", "n_train")


def direction_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a pooled classifier for whether a bar's price rises and score the held-out last day."""
    predictions = train_and_test(
        pooled.NEXT_DIRECTION, load_series(spark, data_dir), new_output_path(spark)
    )
    return predictions.select("symbol", "ts", "went_up", "prob_up")


def minute_volume_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a pooled model of the volume in a symbol's next traded minute and score the last day."""
    predictions = train_and_test(
        pooled.NEXT_VOLUME, load_trades(spark, data_dir), new_output_path(spark)
    )
    return predictions.select("symbol", "ts", "volume", "predicted_volume")


def symbol_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into four groups by their intraday activity profile."""
    return cluster_profiles(activity_profiles(load_trades(spark, data_dir)))


def market_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top three principal components of the index constituents' minute returns."""
    constituents = Tables(spark, data_dir).symbols("core")
    return principal_factors(
        restrict_to_universe(load_series(spark, data_dir), constituents)
    )
