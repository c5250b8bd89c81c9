"""Walk-forward forecasts that refit the :mod:`tickframe.forecasting.arma` model in each window."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tickframe.forecasting.arma import MAX_THETA, theta_grid
from tickframe.forecasting.kernels import (
    cross_products,
    recursive_filter,
    solve_least_squares,
    squared_error,
    with_lags,
)
from tickframe.forecasting.two_lag import attach_actuals
from tickframe.forecasting.windows import (
    LAGS,
    WindowConfig,
    horizon_windows,
    window_frames,
)

# Windows are fitted in batches of this size so that the working arrays fit in the CPU cache.
_WINDOW_BATCH_SIZE = 128


def _select_best_theta(
    price_diffs: np.ndarray, thetas: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the best theta, its phi and the last residual per window (``price_diffs`` column)."""
    columns = with_lags(recursive_filter(price_diffs[:, :, None], [thetas]), LAGS)
    gram = cross_products(columns)
    phi = solve_least_squares(gram)
    best_idx = (np.arange(len(thetas)), squared_error(gram, phi).argmin(axis=1))
    current, *lagged = (column[-1][best_idx] for column in columns)
    return (
        thetas[best_idx],
        phi[best_idx],
        current - (phi[best_idx] * np.column_stack(lagged)).sum(axis=1),
    )


def _fit_windows(price_diffs: np.ndarray) -> tuple[np.ndarray, ...]:
    """Search theta on a coarse grid, then on a fine grid around each window's best point."""
    coarse_grid = theta_grid(41)
    theta, _, _ = _select_best_theta(
        price_diffs, np.tile(coarse_grid, (price_diffs.shape[1], 1))
    )
    spacing = np.interp(theta, coarse_grid, np.gradient(coarse_grid))
    fine_grid = theta[:, None] + np.outer(spacing, np.linspace(-1, 1, 13))
    return _select_best_theta(price_diffs, np.clip(fine_grid, -MAX_THETA, MAX_THETA))


def _forecast_windows(
    histories: Sequence[np.ndarray], window_config: WindowConfig
) -> pd.DataFrame:
    # Pad with the first price: a series' first window is one difference short, so it gets a zero.
    prices = np.column_stack(
        [np.append(h[0], h)[-window_config.size - 1 :] for h in histories]
    )
    price_diffs = np.diff(prices, axis=0)
    theta, phi, last_residual = _fit_windows(price_diffs)
    diff_path = [price_diffs[-2], price_diffs[-1]]
    for step in range(window_config.slide):
        ma_term = theta * last_residual if step == 0 else 0.0
        diff_path.append(
            phi[:, 0] * diff_path[-1] + phi[:, 1] * diff_path[-2] + ma_term
        )
    forecast = prices[-1] + np.cumsum(diff_path[LAGS:], axis=0)
    return pd.DataFrame(
        {
            "phi1": phi[:, 0],
            "phi2": phi[:, 1],
            "theta": theta,
            "forecast": list(forecast.T),
        }
    )


def walk_forward_arma(
    series: DataFrame, window_config: WindowConfig = WindowConfig()
) -> DataFrame:
    """Fit ARMA(2, 1) to each window's price differences and forecast on from the last price."""

    @pandas_udf("phi1 double, phi2 double, theta double, forecast array<double>")
    def fit_and_forecast(batch: pd.Series) -> pd.DataFrame:
        histories = batch.to_list()
        batch_results = (
            _forecast_windows(
                histories[start : start + _WINDOW_BATCH_SIZE], window_config
            )
            for start in range(0, len(histories), _WINDOW_BATCH_SIZE)
        )
        return pd.concat(batch_results, ignore_index=True)

    frames = horizon_windows(window_frames(series, window_config)).withColumn(
        "model", fit_and_forecast("history")
    )
    frames = frames.select("*", "model.*").withColumn(
        "forecast", F.slice("forecast", 1, "steps")
    )
    return attach_actuals(frames).select(
        "symbol", "idx", "actual", "phi1", "phi2", "theta", "forecast"
    )
