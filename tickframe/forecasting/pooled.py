"""Feature engineering, prediction and evaluation for models pooled across all symbols.

To avoid leakage, an example's features (the ``f_*`` columns) use only its own timestamp and
strictly earlier bars of the same symbol.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    sqrt,
    try_divide,
    when,
)

from tickframe.forecasting.linear import LinearModel, fit_least_squares, fit_logistic
from tickframe.functions.clock import (
    MINUTE,
    SESSION_CLOSE,
    SESSION_OPEN,
    floor_time,
    period_number,
    second_of_day,
)
from tickframe.functions.columns import log_return
from tickframe.operators.series import lag_embed, explode_segments, split_into_segments

RETURN_LAGS = range(1, 6)
MOVE_LOOKBACKS = (10, 100)
VOLUME_LOOKBACKS = (5, 30, 400)

# Probabilities are clipped this far from 0 and 1 to keep the log loss finite.
_PROBABILITY_EPSILON = 1e-6


class PooledTask(NamedTuple):
    """The functions that build examples, fit, predict and score for one pooled model."""

    examples: Callable[[DataFrame], DataFrame]
    fit: Callable[[DataFrame], LinearModel]
    predict: Callable[[DataFrame, LinearModel], DataFrame]
    score: Callable[[DataFrame, LinearModel], DataFrame]


def _feature_columns(examples: DataFrame) -> list[str]:
    return [name for name in examples.columns if name.startswith("f_")]


def _segment_window() -> WindowSpec:
    return Window.partitionBy("symbol", "segment").orderBy("pos")


def _preceding_sum(value: Column) -> Column:
    return F.sum(value).over(
        _segment_window().rowsBetween(Window.unboundedPreceding, -1)
    )


def _trailing_mean(cumsum_col: str, lookback: int) -> Column:
    """Average up to ``lookback`` preceding rows in O(1) per row, using a cumulative sum."""
    lagged_cumsum = coalesce(
        F.lag(cumsum_col, lookback).over(_segment_window()), lit(0.0)
    )
    return try_divide(col(cumsum_col) - lagged_cumsum, least("pos", lit(lookback)))


def _clip(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))


def _log_time_gap() -> Column:
    """Return the log of minutes since the previous bar; long gaps (overnight) count as an hour."""
    minute = period_number("ts", MINUTE)
    return log(_clip(minute - F.lag(minute).over(_segment_window()), 1, 60))


def return_examples(series: DataFrame) -> DataFrame:
    """Build examples with each bar's log return as ``target`` and its five lags as features."""
    features = {
        f"f_return{lag}": log_return(f"x{lag}", f"x{lag + 1}") for lag in RETURN_LAGS
    }
    lagged = lag_embed(series, len(RETURN_LAGS) + 1).withColumns(
        {"target": log_return("y", "x1"), **features}
    )
    return lagged.select(
        "symbol",
        "ts",
        col("y").alias("actual"),
        col("x1").alias("previous"),
        "target",
        *features,
    )


def predict_prices(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Add the ``forecast`` price (null if the fit has no unique solution) and ``n_train``."""
    forecast = when(lit(model.unique), col("previous") * exp(model.score()))
    return examples.withColumns(
        {"forecast": forecast, "n_train": lit(model.n_train).cast("long")}
    )


def direction_examples(series: DataFrame) -> DataFrame:
    """Build examples labelled ``went_up``, with lagged returns and price-change frequencies."""
    change = col("change")
    price_changed = (change != 0).cast("double")
    volatility = sqrt(_trailing_mean("squares", max(MOVE_LOOKBACKS)))
    features = {
        "f_pause": _log_time_gap(),
        "f_moved": F.lag(price_changed).over(_segment_window()),
    }
    for lag in RETURN_LAGS:
        lagged_return = F.lag(change, lag).over(_segment_window())
        scaled_return = when(volatility > 0, lagged_return / volatility).otherwise(0.0)
        features[f"f_return{lag}"] = _clip(scaled_return, -3, 3)
    for lookback in MOVE_LOOKBACKS:
        features[f"f_moves{lookback}"] = log(_trailing_mean("moves", lookback) + 0.02)
    return (
        explode_segments(split_into_segments(series, before=max(MOVE_LOOKBACKS) + 1))
        .withColumn("previous", F.lag("price").over(_segment_window()))
        .withColumn("change", log_return("price", "previous"))
        .withColumns(
            {
                "moves": _preceding_sum(price_changed),
                "squares": _preceding_sum(change * change),
            }
        )
        .withColumns(features)
        .filter(col("owned") & (col("idx") > len(RETURN_LAGS)))
        .select(
            "symbol", "ts", (col("price") > col("previous")).alias("went_up"), *features
        )
    )


def predict_directions(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``prob_up``, the probability that the price rises."""
    return examples.withColumn(
        "prob_up",
        _clip(
            1 / (1 + exp(-model.score())),
            _PROBABILITY_EPSILON,
            1 - _PROBABILITY_EPSILON,
        ),
    )


def score_directions(predictions: DataFrame, model: LinearModel) -> DataFrame:
    """Compute mean log loss for the model and a baseline that predicts the training base rate."""

    def log_loss(probability: Column) -> Column:
        return -avg(log(when(col("went_up"), probability).otherwise(1 - probability)))

    base_rate = 0.5 if model.target_mean is None else model.target_mean
    return predictions.agg(
        count("*").alias("n_examples"),
        log_loss(col("prob_up")).alias("log_loss"),
        log_loss(
            _clip(lit(base_rate), _PROBABILITY_EPSILON, 1 - _PROBABILITY_EPSILON)
        ).alias("baseline_log_loss"),
    )


def volume_examples(trades: DataFrame) -> DataFrame:
    """Build examples per traded minute; ``target`` is log ``volume`` minus its trailing mean."""
    minute_volumes = trades.groupBy(floor_time("ts", MINUTE).alias("ts"), "symbol").agg(
        F.sum("volume").alias("volume")
    )
    segment_rows = explode_segments(
        split_into_segments(
            minute_volumes.withColumnRenamed("volume", "price"),
            before=max(VOLUME_LOOKBACKS),
        )
    )
    mean_log_volume = _trailing_mean("sizes", max(VOLUME_LOOKBACKS))
    previous_volume = F.lag("volume").over(_segment_window())
    minutes_from_open = F.abs(second_of_day("ts") - SESSION_OPEN) / MINUTE
    minutes_from_close = F.abs(SESSION_CLOSE - second_of_day("ts")) / MINUTE
    columns = {
        "previous": previous_volume,
        "usual": mean_log_volume,
        "target": log("volume") - mean_log_volume,
        "f_usual": mean_log_volume,
        "f_previous": log(previous_volume) - mean_log_volume,
        **{
            f"f_recent{lookback}": _trailing_mean("sizes", lookback) - mean_log_volume
            for lookback in VOLUME_LOOKBACKS[:-1]
        },
        "f_pause": _log_time_gap(),
        "f_opening": (minutes_from_open == 0).cast("double"),
        "f_morning": exp(-minutes_from_open / 30),
        "f_closing": exp(-minutes_from_close / 30),
    }
    return (
        segment_rows.withColumnRenamed("price", "volume")
        .withColumn("sizes", _preceding_sum(log("volume")))
        .withColumns(columns)
        .filter(col("owned") & (col("idx") > 0))
        .select("symbol", "ts", "volume", *columns)
    )


def predict_volumes(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``predicted_volume``, clipped to within about 150x of the trailing geometric mean.

    Clipping limits extrapolation at times of day that are not represented in the training data.
    """
    log_volume = col("usual") + _clip(model.score(), -5, 5)
    return examples.withColumn("predicted_volume", exp(log_volume))


def _score_log_errors(
    predictions: DataFrame, predicted_col: str, actual_col: str
) -> DataFrame:
    """Compute the RMS log error for the model and a baseline that repeats the previous value."""
    cols_by_metric = {
        "rms_log_error": predicted_col,
        "baseline_rms_log_error": "previous",
    }
    metrics = [
        sqrt(avg(log_return(col_name, actual_col) ** 2)).alias(metric)
        for metric, col_name in cols_by_metric.items()
    ]
    return predictions.agg(count("*").alias("n_examples"), *metrics)


def _fit_regression(examples: DataFrame) -> LinearModel:
    return fit_least_squares(examples, "target", _feature_columns(examples))


NEXT_RETURN = PooledTask(
    return_examples,
    _fit_regression,
    predict_prices,
    lambda predictions, _: _score_log_errors(predictions, "forecast", "actual"),
)

NEXT_DIRECTION = PooledTask(
    direction_examples,
    lambda examples: fit_logistic(examples, "went_up", _feature_columns(examples)),
    predict_directions,
    score_directions,
)

NEXT_VOLUME = PooledTask(
    volume_examples,
    _fit_regression,
    predict_volumes,
    lambda predictions, _: _score_log_errors(predictions, "predicted_volume", "volume"),
)
