"""Per-symbol GARCH(1, 1) with variance targeting: long-run variance equals observed variance.

For returns ``z`` normalised by their root mean square, the variance starts at 1 and follows
``h[t] = 1 - alpha - beta + alpha*z[t-1]**2 + beta*h[t-1]``. The ARCH coefficient ``alpha``
(``shock_weight``) and the GARCH coefficient ``beta`` (``memory_weight``) are fitted by a two-pass
grid search: a coarse pass over the whole grid, then a fine pass around the best points.
"""

from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, max_by

from tickframe.forecasting.whole_series import (
    FIT_SEGMENT_LENGTH,
    RecursiveFilter,
    build_fit_segments,
    segment_log_returns,
    return_statistics,
    score_segments,
)
from tickframe.operators.ordering import top_per_key
from tickframe.runtime import checkpoint

MAX_PERSISTENCE = 0.99

# Number of grid points along the beta and alpha axes. The coarse pass uses every eighth point.
_GRID_SHAPE = (161, 193)
_COARSE_STEP = 8
_N_POINTS_TO_REFINE = 3

_SCORE_SCHEMA = (
    "segment long, point int, shock_weight double, memory_weight double, "
    "loss double, next_volatility double"
)


def _grid_weights(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Map grid points to (alpha, beta), denser near the bounds where loss curvature is highest."""
    beta_idx, alpha_idx = np.unravel_index(points, _GRID_SHAPE)
    beta = 1 - (1 - MAX_PERSISTENCE) ** (beta_idx / (_GRID_SHAPE[0] - 1))
    max_alpha = np.maximum(MAX_PERSISTENCE - beta - 1e-12, 0)
    alpha_fraction = (
        1 + np.tanh(6 * alpha_idx / (_GRID_SHAPE[1] - 1) - 3) / np.tanh(3)
    ) / 2
    return max_alpha * np.clip(alpha_fraction, 0, 1), np.minimum(beta, MAX_PERSISTENCE)


def _get_candidate_points(centres: np.ndarray) -> np.ndarray:
    """Return the grid points around ``centres``, or the coarse grid if ``centres`` is empty."""
    mask = np.zeros(_GRID_SHAPE, dtype=bool)
    if len(centres) == 0:
        mask[::_COARSE_STEP, ::_COARSE_STEP] = True
    for centre in zip(*np.unravel_index(centres, _GRID_SHAPE)):
        mask[
            tuple(slice(max(i - _COARSE_STEP + 1, 0), i + _COARSE_STEP) for i in centre)
        ] = True
    return np.flatnonzero(mask)


def _normalized_squared_returns(segment: Any) -> np.ndarray:
    return (segment_log_returns(segment) / segment.rms_return) ** 2


def _excess_variance_inputs(segment: Any) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the filter inputs for the excess variance, where ``h = 1 + alpha * excess``.

    The excess depends only on beta, so one recursion per beta is reused for every alpha.
    """
    _, beta = _grid_weights(_get_candidate_points(segment.centres))
    return _normalized_squared_returns(segment)[:, None] - 1, [-np.unique(beta)]


_EXCESS_VARIANCE_FILTER = RecursiveFilter(_excess_variance_inputs, order=1, depth=1)


def _score_weights(segment: Any, filtered: np.ndarray) -> dict[str, Any]:
    points = _get_candidate_points(segment.centres)
    alpha, beta = _grid_weights(points)
    squared_returns = _normalized_squared_returns(segment)
    excess = filtered.T
    _, beta_idx = np.unique(beta, return_inverse=True)
    loss = np.empty(len(points))
    for i, excess_for_beta in enumerate(excess[:, :-1]):
        variance = 1 + np.outer(alpha[beta_idx == i], excess_for_beta)
        loss[beta_idx == i] = (
            np.log(2 * np.pi * variance) + squared_returns / variance
        ).sum(axis=1)
    return {
        "segment": segment.segment,
        "point": points,
        "shock_weight": alpha,
        "memory_weight": beta,
        "loss": loss / (2 * segment.n_returns),
        "next_volatility": segment.rms_return
        * np.sqrt(1 + alpha * excess[beta_idx, -1]),
    }


def _select_best_points(
    segments: DataFrame, symbol_stats: DataFrame, count: int
) -> DataFrame:
    point_scores = (
        score_segments(
            segments,
            symbol_stats,
            _EXCESS_VARIANCE_FILTER,
            _score_weights,
            _SCORE_SCHEMA,
        )
        .groupBy("symbol", "point", "shock_weight", "memory_weight")
        .agg(
            F.sum("loss").alias("loss"),
            max_by("next_volatility", "segment").alias("next_volatility"),
        )
    )
    return top_per_key(point_scores, ["symbol"], ["loss", "point"], count)


def fit_garch(
    series: DataFrame, min_returns: int = 200, segment_length: int = FIT_SEGMENT_LENGTH
) -> DataFrame:
    """Return each symbol's maximum-likelihood weights, mean loss and next-bar volatility."""
    segments = build_fit_segments(series, segment_length)
    symbol_stats = checkpoint(
        return_statistics(segments, min_returns).filter(col("rms_return") > 0)
    )
    coarse_pass_input = symbol_stats.withColumn("centres", array().cast("array<int>"))
    centres = (
        _select_best_points(segments, coarse_pass_input, _N_POINTS_TO_REFINE)
        .groupBy("symbol")
        .agg(collect_list("point").alias("centres"))
    )
    # Checkpoint so that all segments of a symbol score the same points, even if a task is retried.
    best_points = _select_best_points(
        segments, checkpoint(symbol_stats.join(centres, "symbol")), 1
    )
    return best_points.join(symbol_stats, "symbol").select(
        "symbol",
        "n_returns",
        "shock_weight",
        "memory_weight",
        "loss",
        "next_volatility",
    )
