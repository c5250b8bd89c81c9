"""ARIMA(p, d, q) model selection and forecasting on each symbol's log price.

Each series is split chronologically into train, test and holdout sets. All candidates are fitted
on the train set and ranked by a one-step-ahead backtest on the test set. The holdout set is not
used for selection and evaluates the selected model. A one-step error of the differenced series
equals that of the log price, so every ``d`` is scored on the same scale. A single pass computes
the cross products of each split for each moving-average (MA) filter; these are sufficient
statistics for fitting, testing and refitting.
"""

from itertools import pairwise, product
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    element_at,
    exp,
    explode,
    floor,
    get,
    lit,
    min_by,
    pandas_udf,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from tickframe.forecasting.arma import MAX_THETA, theta_grid
from tickframe.forecasting.kernels import (
    cross_products,
    solve_least_squares,
    squared_error,
    with_lags,
)
from tickframe.forecasting.whole_series import (
    RecursiveFilter,
    build_fit_segments,
    score_segments,
)
from tickframe.functions.columns import vector_sum

MAX_AR_ORDER = 3
MAX_DIFFERENCES = 2
MAX_MA_ORDER = 2

# Non-naive candidates require this many training bars, plus the same number per coefficient.
BARS_PER_COEFFICIENT = 10
SEGMENT_LENGTH = 8192

_SPLITS = ("train", "test", "holdout")

# Cross products cover the series, its lags and a constant; only the upper triangle is stored.
_N_COLUMNS = MAX_AR_ORDER + 2
_UPPER_TRIANGLE_INDICES = np.triu_indices(_N_COLUMNS)

_FILTER_KEY = ["differences", "ma_order", "theta1", "theta2"]
_SUMS_SCHEMA = (
    "first_price double, differences int, ma_order int, theta1 double, theta2 double, "
    "n_train long, n_test long, n_holdout long, "
    "train array<double>, test array<double>, holdout array<double>"
)
_FIT_SCHEMA = (
    "train_error array<double>, test_error array<double>, known_error array<double>, "
    "holdout_error array<double>, error array<double>, weights array<double>"
)


def _ma_filter_grid() -> np.ndarray:
    """Return (order, theta1, theta2) rows for MA filters with all roots within ``MAX_THETA``."""
    first_order = [(1, theta, 0.0) for theta in theta_grid(40)]
    second_order = [
        (2, MAX_THETA * first * (1 + second), MAX_THETA**2 * second)
        for first, second in product(
            np.linspace(-0.9, 0.9, 13), (-0.5, -0.25, -0.1, 0.1, 0.25, 0.5)
        )
    ]
    return np.array([(0, 0.0, 0.0), *first_order, *second_order])


def _apply_differencing(level: np.ndarray, differences: int) -> np.ndarray:
    return np.diff(level, differences, axis=0, prepend=level[[0] * differences])


def _levels_with_intercept(segment: Any) -> np.ndarray:
    level = np.log(segment.prices[segment.own_start :] / segment.first_price)
    return np.column_stack([level, np.ones_like(level)])


# Filtering commutes with lags and differences, so only the log price and a constant are filtered.
_MAX_LOOKBACK = MAX_AR_ORDER + MAX_DIFFERENCES + MAX_MA_ORDER
_CANDIDATE_FILTERS = RecursiveFilter(
    lambda segment: (
        _levels_with_intercept(segment)[:, :, None],
        _ma_filter_grid().T[1:],
    ),
    MAX_MA_ORDER,
    _MAX_LOOKBACK,
)


def _score_filters(segment: Any, filtered: np.ndarray) -> dict[str, Any]:
    """Compute a segment's cross products per split, differencing order and MA filter."""
    ma_orders, *thetas = _ma_filter_grid().T
    start_idx = segment.first_idx + segment.own_start
    split_offsets = np.array([segment.test_idx, segment.holdout_idx]) - start_idx
    bounds = [
        _MAX_LOOKBACK,
        *np.clip(split_offsets + _MAX_LOOKBACK, _MAX_LOOKBACK, len(filtered)),
        len(filtered),
    ]
    diff_orders = range(MAX_DIFFERENCES + 1)
    sums = {split: [] for split in _SPLITS}
    for d in diff_orders:
        lagged = with_lags(_apply_differencing(filtered[:, 0], d), MAX_AR_ORDER)
        # Only undifferenced models revert to a mean and need an intercept; the rest have no drift.
        columns = [*lagged, filtered[:, 1] * (d == 0)]
        for split, (start, stop) in zip(_SPLITS, pairwise(bounds)):
            products = cross_products([column[start:stop] for column in columns])
            sums[split].extend(products[:, *_UPPER_TRIANGLE_INDICES])
    return {
        "first_price": segment.first_price,
        "differences": np.repeat(diff_orders, len(ma_orders)),
        "ma_order": np.tile(ma_orders.astype(int), len(diff_orders)),
        "theta1": np.tile(thetas[0], len(diff_orders)),
        "theta2": np.tile(thetas[1], len(diff_orders)),
        **{f"n_{split}": size for split, size in zip(_SPLITS, np.diff(bounds))},
        **sums,
    }


def _to_symmetric_matrices(triangles: pd.Series) -> np.ndarray:
    matrices = np.empty((len(triangles), 1, _N_COLUMNS, _N_COLUMNS))
    matrices[:, 0, *_UPPER_TRIANGLE_INDICES] = matrices[
        :, 0, *_UPPER_TRIANGLE_INDICES[::-1]
    ] = np.stack(triangles.to_list())
    return matrices


def _fit_ar_orders(
    train: pd.Series, test: pd.Series, holdout: pd.Series
) -> pd.DataFrame:
    """Compute test and holdout errors and a full-series refit per MA filter and AR order."""
    # One mask per AR order zeroes out the higher lags, so their coefficients solve to 0.
    column_mask = np.tri(MAX_AR_ORDER + 1, _N_COLUMNS)
    column_mask[:, -1] = 1
    mask = column_mask[:, :, None] * column_mask[:, None, :]
    train_gram, test_gram, holdout_gram = (
        _to_symmetric_matrices(split) * mask for split in (train, test, holdout)
    )
    pre_holdout_gram = train_gram + test_gram
    full_gram = train_gram + test_gram + holdout_gram
    train_fit = solve_least_squares(train_gram)
    pre_holdout_fit = solve_least_squares(pre_holdout_gram)
    full_fit = solve_least_squares(full_gram)
    fits = {
        "train_error": squared_error(train_gram, train_fit),
        "test_error": np.maximum(squared_error(test_gram, train_fit), 0),
        "known_error": squared_error(pre_holdout_gram, pre_holdout_fit),
        "holdout_error": np.maximum(squared_error(holdout_gram, pre_holdout_fit), 0),
        "error": squared_error(full_gram, full_fit),
        "weights": full_fit.reshape(len(train), -1),
    }
    return pd.DataFrame({name: list(values) for name, values in fits.items()})


def _summarize_series(segments: DataFrame) -> DataFrame:
    return segments.groupBy("symbol").agg(
        F.max(col("first_idx") + F.size("prices")).alias("n_bars"),
        min_by(get("prices", 0), "segment").alias("first_price"),
        F.max("segment").alias("last_segment"),
    )


def backtest_candidates(
    series: DataFrame, test_fraction: float = 0.2, segment_length: int = SEGMENT_LENGTH
) -> DataFrame:
    """Return one row per symbol and ARIMA order, with coefficients refitted on the full series.

    ``backtest_rmse`` and ``holdout_rmse`` are each computed on ``test_fraction`` of the bars,
    using a model fitted on all preceding bars. They are null if their split is empty.
    """
    segments = build_fit_segments(series, segment_length)
    test_size = floor(col("n_bars") * test_fraction)
    symbols = _summarize_series(segments).withColumns(
        {
            "test_idx": col("n_bars") - 2 * test_size,
            "holdout_idx": col("n_bars") - test_size,
        }
    )
    ar_order = col("ar_order")
    weights = F.slice("fit.weights", ar_order * (_N_COLUMNS - 1) + 1, _N_COLUMNS - 1)
    thetas = F.slice(array("theta1", "theta2"), 1, col("ma_order"))
    best_refit = F.min(
        struct(
            get("fit.error", ar_order), thetas.alias("theta"), weights.alias("weights")
        )
    )

    def rmse(split: str, fitted_on: str) -> Column:
        """Return the RMSE on ``split`` of the MA filter that best fits the preceding bars."""
        error = get(f"fit.{split}_error", ar_order).alias("error")
        best = F.min(struct(get(f"fit.{fitted_on}_error", ar_order), error))
        return sqrt(try_divide(best["error"], f"n_{split}"))

    size_cols = [f"n_{split}" for split in _SPLITS]
    return (
        score_segments(
            segments, symbols, _CANDIDATE_FILTERS, _score_filters, _SUMS_SCHEMA
        )
        .groupBy("symbol", "first_price", *_FILTER_KEY)
        .agg(
            *[F.sum(name).alias(name) for name in size_cols],
            *[
                vector_sum(split, len(_UPPER_TRIANGLE_INDICES[0])).alias(split)
                for split in _SPLITS
            ],
        )
        .withColumn("fit", pandas_udf(_fit_ar_orders, _FIT_SCHEMA)(*_SPLITS))
        .withColumn("ar_order", explode(sequence(lit(0), lit(MAX_AR_ORDER))))
        .groupBy(
            "symbol", "first_price", *size_cols, "ar_order", "differences", "ma_order"
        )
        .agg(
            rmse("test", fitted_on="train").alias("backtest_rmse"),
            rmse("holdout", fitted_on="known").alias("holdout_rmse"),
            F.slice(best_refit["weights"], 1, ar_order).alias("phi"),
            best_refit["theta"].alias("theta"),
            element_at(best_refit["weights"], -1).alias("constant"),
        )
    )


def choose_models(candidates: DataFrame) -> DataFrame:
    """Select the best candidate per symbol and add the random-walk baseline's holdout RMSE.

    The baseline error is ``naive_rmse``. With many candidates, one can score best by chance, so
    the backtest error is scaled by an AIC penalty for each coefficient. ``n_candidates`` counts
    the candidates for which the series has enough training bars. If only the naive model is
    eligible, ``status`` is ``too_short`` rather than ``selected``.
    """
    n_coefficients = (
        col("ar_order") + col("ma_order") + (col("differences") == 0).cast("int")
    )
    penalized_rmse = col("backtest_rmse") * exp(try_divide(n_coefficients, "n_test"))
    is_naive = (n_coefficients == 0) & (col("differences") == 1)
    has_enough_bars = col("n_train") >= BARS_PER_COEFFICIENT * (n_coefficients + 1)
    model = struct(*[name for name in candidates.columns if name != "symbol"])
    sort_key = struct(penalized_rmse, n_coefficients, "differences", "ar_order")
    selected = (
        candidates.where(is_naive | has_enough_bars)
        .groupBy("symbol")
        .agg(
            min_by(model, sort_key).alias("model"),
            F.max(when(is_naive, col("holdout_rmse"))).alias("naive_rmse"),
            count("*").alias("n_candidates"),
        )
    )
    status = when(col("n_candidates") > 1, "selected").otherwise("too_short")
    return selected.select(
        "symbol", "model.*", "naive_rmse", "n_candidates", status.alias("status")
    )


def _model_filter_inputs(model: Any) -> tuple[np.ndarray, np.ndarray]:
    """Build inputs that MA-filter the log price and constant, and pass the log price through."""
    thetas = np.pad(model.theta, (0, MAX_MA_ORDER - len(model.theta)))
    return _levels_with_intercept(model)[:, [0, 1, 0]], np.outer(thetas, [1, 1, 0])


def _forecast_steps(model: Any, filtered: np.ndarray, steps: int) -> np.ndarray:
    """Recover the latest residuals from the filtered prices and forecast with no future errors."""
    filtered_level, filtered_constant, level = filtered[-_MAX_LOOKBACK:].T
    ar_residuals = np.convolve(
        _apply_differencing(filtered_level, model.differences),
        np.append(1.0, -model.phi),
    )
    errors = ar_residuals[:_MAX_LOOKBACK] - model.constant * filtered_constant
    values = _apply_differencing(level, model.differences)
    for _ in range(steps):
        ar_term = model.phi @ values[::-1][: len(model.phi)]
        ma_term = model.theta @ errors[::-1][: len(model.theta)]
        values = np.append(values, model.constant + ar_term + ma_term)
        errors = np.append(errors, 0.0)
    forecast = values[-steps:]
    for differences in reversed(range(model.differences)):
        forecast = _apply_differencing(level, differences)[-1] + np.cumsum(forecast)
    return model.first_price * np.exp(forecast)


def apply_models(
    models: DataFrame,
    series: DataFrame,
    steps: int = 25,
    segment_length: int = SEGMENT_LENGTH,
) -> DataFrame:
    """Apply each symbol's model to its full series and forecast the next ``steps`` bars."""

    def forecast_segment(model: Any, filtered: np.ndarray) -> dict[str, Any]:
        forecast = (
            _forecast_steps(model, filtered, steps)
            if model.segment == model.last_segment
            else []
        )
        return {
            "step_no": np.arange(len(forecast), dtype=np.int32) + 1,
            "forecast": forecast,
        }

    segments = build_fit_segments(series, segment_length)
    symbols = models.join(_summarize_series(segments).drop("first_price"), "symbol")
    ma_filter = RecursiveFilter(_model_filter_inputs, MAX_MA_ORDER, _MAX_LOOKBACK)
    forecasts = score_segments(
        segments, symbols, ma_filter, forecast_segment, "step_no int, forecast double"
    )
    last_timestamps = segments.groupBy("symbol").agg(F.max("last_ts").alias("last_ts"))
    return models.join(last_timestamps, "symbol").join(forecasts, "symbol")
