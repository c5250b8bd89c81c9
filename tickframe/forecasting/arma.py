"""ARMA(2, 1) models fitted by conditional least squares.

With ``e[t] = d[t] - phi1*d[t-1] - phi2*d[t-2] - theta*e[t-1]`` and zero initial conditions, let
``u[t] = d[t] - theta*u[t-1]``. Then ``e[t] = u[t] - phi1*u[t-1] - phi2*u[t-2]``: for a fixed
``theta`` the optimal ``phi`` follows from ordinary least squares, so the fit reduces to a
one-dimensional grid search over ``theta``.
"""

from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pandas_udf, struct

from tickframe.forecasting.kernels import (
    cross_products,
    solve_least_squares,
    squared_error,
    with_lags,
)
from tickframe.forecasting.whole_series import (
    FIT_SEGMENT_LENGTH,
    RecursiveFilter,
    build_fit_segments,
    segment_log_returns,
    return_statistics,
    score_segments,
)
from tickframe.forecasting.windows import LAGS
from tickframe.functions.columns import vector_sum

MAX_THETA = 0.95

_SCORE_SCHEMA = "theta double, n long, sums array<double>"


def theta_grid(n_points: int) -> np.ndarray:
    """Return a ``theta`` grid that is denser near the bounds, where loss curvature is highest."""
    angles = np.linspace(-1, 1, n_points) * np.arcsin(MAX_THETA)
    return np.clip(np.sin(angles), -MAX_THETA, MAX_THETA)


_THETA_GRID = theta_grid(201)
_MA_FILTER = RecursiveFilter(
    lambda segment: (
        segment_log_returns(segment)[:, None] - segment.mean_return,
        [_THETA_GRID],
    ),
    1,
    LAGS,
)


def _score_thetas(_segment: Any, filtered: np.ndarray) -> dict[str, Any]:
    """Compute cross products of ``u`` and its lags per theta, excluding the segment's overlap."""
    lagged_columns = [column[LAGS:] for column in with_lags(filtered, LAGS)]
    sums = cross_products(lagged_columns).reshape(len(_THETA_GRID), -1)
    return {"theta": _THETA_GRID, "n": len(lagged_columns[0]), "sums": list(sums)}


def _solve_ar_coefficients(sums: pd.Series) -> pd.DataFrame:
    gram_matrices = np.stack(sums.to_list()).reshape(-1, LAGS + 1, LAGS + 1)
    phi = solve_least_squares(gram_matrices)
    return pd.DataFrame(
        {
            "phi1": phi[:, 0],
            "phi2": phi[:, 1],
            "error": squared_error(gram_matrices, phi),
        }
    )


def fit_arma(
    series: DataFrame, min_returns: int = 200, segment_length: int = FIT_SEGMENT_LENGTH
) -> DataFrame:
    """Fit ARMA(2, 1) to each symbol's centred log returns; return the coefficients and MSE."""
    segments = build_fit_segments(series, segment_length)
    symbol_stats = return_statistics(segments, min_returns).where("varies")
    solve_udf = pandas_udf(
        _solve_ar_coefficients, "phi1 double, phi2 double, error double"
    )
    mse = (col("fit.error") / col("n_returns")).alias("mse")
    return (
        score_segments(segments, symbol_stats, _MA_FILTER, _score_thetas, _SCORE_SCHEMA)
        .groupBy("symbol", "theta")
        .agg(
            F.sum("n").alias("n_returns"),
            vector_sum("sums", (LAGS + 1) ** 2).alias("sums"),
        )
        .withColumn("fit", solve_udf("sums"))
        .groupBy("symbol", "n_returns")
        .agg(F.min(struct(mse, "theta", "fit.phi1", "fit.phi2")).alias("best"))
        .select(
            "symbol", "n_returns", "best.phi1", "best.phi2", "best.theta", "best.mse"
        )
    )
