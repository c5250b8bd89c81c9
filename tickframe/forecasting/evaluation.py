"""Backtests of the AR(2) model: error metrics, prediction intervals and parameter comparisons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tickframe.forecasting.two_lag import (
    attach_actuals,
    fit_ar2,
    fit_frames,
    project_ar2,
)
from tickframe.forecasting.windows import (
    LAGS,
    WindowConfig,
    horizon_windows,
    window_frames,
    window_seeds,
)
from tickframe.functions.fragments import array_slice
from tickframe.operators.sketches import percentiles

# Errors and prices within this tolerance are treated as equal.
_TIE_TOLERANCE = 1e-9


def _squared_error(forecast_col: str) -> Column:
    return expr(f"({forecast_col} - actual) * ({forecast_col} - actual)")


def _relative_error(forecast_col: str) -> Column:
    return expr(f"try_divide(abs({forecast_col} - actual), actual)")


def _mae(forecast_col: str) -> Column:
    return expr(f"avg(abs({forecast_col} - actual))")


def _rmse(forecast_col: str) -> Column:
    return sqrt(avg(_squared_error(forecast_col)))


def _forecast_count() -> Column:
    return count("*").alias("n_forecasts")


def accuracy_by_symbol(forecasts: DataFrame) -> DataFrame:
    """Compute per-symbol MAE and RMSE of raw and adjusted forecasts, on windows that have both."""
    return (
        forecasts.filter(isnotnull("adjusted"))
        .groupBy("symbol")
        .agg(
            _forecast_count(),
            _mae("forecast").alias("mae"),
            _rmse("forecast").alias("rmse"),
            _mae("adjusted").alias("adjusted_mae"),
            _rmse("adjusted").alias("adjusted_rmse"),
        )
    )


def error_by_step(forecasts: DataFrame) -> DataFrame:
    """Compute relative errors per horizon step, with the last seed price as a naive baseline."""
    return forecasts.groupBy("step_no").agg(
        _forecast_count(),
        avg(_relative_error("forecast")).alias("mape"),
        F.max(_relative_error("forecast")).alias("worst_ape"),
        avg(_relative_error("q1")).alias("naive_mape"),
    )


def error_quantiles(
    forecasts: DataFrame, percents: Sequence[int] = (50, 95)
) -> DataFrame:
    """Compute approximate percentiles of the relative error per horizon step."""
    percentile_cols = percentiles(_relative_error("forecast"), percents)
    return forecasts.groupBy("step_no").agg(_forecast_count(), *percentile_cols)


def error_bands(
    forecasts: DataFrame, width: float = 1.96, min_errors: int = 5
) -> DataFrame:
    """Add a prediction interval of +/- ``width`` times the RMSE of prior forecasts at that step.

    Running totals are computed within each forecast's existing segment; prior segments contribute
    one pre-aggregated total per step.
    """
    sq_error = _squared_error("forecast")
    step_keys = ["symbol", "step_no"]
    preceding_rows = (Window.unboundedPreceding, -1)
    prior_segments = (
        Window.partitionBy(*step_keys).orderBy("segment").rowsBetween(*preceding_rows)
    )
    prior_forecasts = (
        Window.partitionBy(*step_keys, "segment")
        .orderBy("idx")
        .rowsBetween(*preceding_rows)
    )
    totals = struct(
        F.sum(F.sum(sq_error)).over(prior_segments).alias("squares"),
        F.sum(count(sq_error)).over(prior_segments).alias("n"),
    )
    prior_totals = forecasts.groupBy(*step_keys, "segment").agg(totals.alias("carried"))
    sse = zeroifnull("carried.squares") + zeroifnull(
        F.sum(sq_error).over(prior_forecasts)
    )
    n_errors = zeroifnull("carried.n") + count(sq_error).over(prior_forecasts)
    margin = when(n_errors >= min_errors, width * sqrt(try_divide(sse, n_errors)))
    return (
        forecasts.join(prior_totals, [*step_keys, "segment"], "left")
        .withColumn("margin", margin)
        .selectExpr(
            "*", "forecast - margin AS band_low", "forecast + margin AS band_high"
        )
        .drop("carried", "margin")
    )


def band_coverage(forecasts_with_bands: DataFrame) -> DataFrame:
    """Compute interval coverage per horizon step, with counts of actuals below and above it."""
    return (
        forecasts_with_bands.filter(isnotnull("band_low"))
        .groupBy("step_no")
        .agg(
            count("*").alias("n_bands"),
            expr(f"count_if(band_low - actual > {_TIE_TOLERANCE} * actual) AS n_below"),
            expr(
                f"count_if(actual - band_high > {_TIE_TOLERANCE} * actual) AS n_above"
            ),
        )
        .selectExpr("*", "1 - (n_below + n_above) / n_bands AS coverage")
    )


def compare_seeds(
    series: DataFrame, window_config: WindowConfig = WindowConfig()
) -> DataFrame:
    """Compare each symbol's MAE with and without the one-bar look-ahead."""
    frames = fit_frames(horizon_windows(window_frames(series, window_config)))
    seed_modes = ("lookahead", "causal")
    for seed_mode in seed_modes:
        frames = project_ar2(window_seeds(frames, seed_mode), seed_mode)
    mae_cols = [_mae(seed_mode).alias(f"{seed_mode}_mae") for seed_mode in seed_modes]
    return (
        attach_actuals(frames, seed_modes)
        .groupBy("symbol")
        .agg(_forecast_count(), *mae_cols)
    )


def compare_estimators(
    series: DataFrame, window_config: WindowConfig = WindowConfig()
) -> DataFrame:
    """Compare per-symbol causal MAE of the formula and OLS estimators, where both are defined."""
    frames = window_seeds(
        horizon_windows(window_frames(series, window_config)), "causal"
    )
    frames = project_ar2(fit_frames(frames, "formula"), "formula")
    frames = project_ar2(fit_ar2(frames.drop("phi1", "phi2"), "ols"), "ols")
    return (
        attach_actuals(frames, ["formula", "ols"])
        .filter(isnotnull("ols"))
        .groupBy("symbol")
        .agg(
            _forecast_count(),
            _mae("formula").alias("formula_mae"),
            _mae("ols").alias("ols_mae"),
        )
    )


def compare_window_sizes(
    series: DataFrame, sizes: Sequence[int] = (25, 50, 100, 200), slide: int = 25
) -> DataFrame:
    """Compute the causal MAE per symbol and training window size, over the same horizons.

    Frames are built once, for the largest size. ``is_best`` marks the smallest size that ties for
    the lowest error.
    """
    trimmed_history = array_slice(
        "history", f"size(history) - window_size - {LAGS}", "size(history)"
    )
    frames = (
        horizon_windows(window_frames(series, WindowConfig(max(sizes), slide)))
        .withColumn("window_size", explode(lit(sorted(set(sizes)))))
        .withColumn("history", expr(trimmed_history))
    )
    symbol_window = Window.partitionBy("symbol")
    has_min_mae = col("mae") <= F.min("mae").over(symbol_window) + _TIE_TOLERANCE
    return (
        attach_actuals(project_ar2(window_seeds(fit_frames(frames), "causal")))
        .groupBy("symbol", "window_size")
        .agg(_forecast_count(), _mae("forecast").alias("mae"))
        .withColumn("contender", when(has_min_mae, col("window_size")))
        .withColumn(
            "is_best", col("window_size") == F.min("contender").over(symbol_window)
        )
        .drop("contender")
    )
