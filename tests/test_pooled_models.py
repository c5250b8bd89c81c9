"""Tests for models pooled across symbols: fit correctness, holdout accuracy and data leakage."""

import numpy as np
import pytest

from tests.builders import (
    bar_time,
    make_df,
    random_walk,
    make_series,
    to_sorted_pandas,
    table,
    trade,
)
from tickframe.forecasting import pooled
from tickframe.forecasting.linear import LinearModel, fit_least_squares
from tickframe.jobs.models import train_and_test
from tickframe.jobs.screening import read_report
from tickframe.plans.inputs import load_series, load_trades


def test_return_model_matches_least_squares_on_training_days(spark, tmp_path):
    prices = {
        "AAA": random_walk(1, 300),
        "BBB": random_walk(2, 200),
        "TINY": random_walk(3, 6),
    }
    predictions = train_and_test(
        pooled.NEXT_RETURN, make_series(spark, prices), f"{tmp_path}/out"
    )
    return_windows = {
        symbol: np.lib.stride_tricks.sliding_window_view(
            np.diff(np.log(prices[symbol])), 6
        )
        for symbol in ("AAA", "BBB")
    }
    train = np.vstack([return_windows["AAA"][:234], return_windows["BBB"]])
    test = return_windows["AAA"][234:]
    coefs = np.linalg.lstsq(np.insert(train[:, :5], 0, 1, axis=1), train[:, 5])[0]
    result = to_sorted_pandas(predictions, "ts")
    np.testing.assert_allclose(
        result.forecast,
        prices["AAA"][239:-1] * np.exp(coefs[0] + test[:, :5] @ coefs[1:]),
        rtol=1e-10,
    )
    assert set(result.n_train) == {len(train)}
    assert LinearModel.load(
        spark, f"{tmp_path}/out/model.json"
    ).intercept == pytest.approx(coefs[0])


@pytest.mark.parametrize("second", [[2.0, 4.0, 6.0, 10.0], [0.3] * 4, [0.0] * 4])
def test_collinear_feature_makes_fit_non_unique(spark, second):
    examples = make_df(
        spark, first=[1.0, 2.0, 3.0, 5.0], second=second, target=[1.0, 0.0, 2.0, 7.0]
    )
    assert fit_least_squares(examples, "target", ["first"]).unique
    assert not fit_least_squares(examples, "target", ["first", "second"]).unique


def test_constant_training_prices_yield_null_forecast_and_valid_probability(
    spark, tmp_path
):
    series = make_series(spark, {"AAA": [5] * 120 + [6, 5]})
    price_predictions = train_and_test(pooled.NEXT_RETURN, series, f"{tmp_path}/prices")
    assert [row.forecast for row in price_predictions.collect()] == [None, None]
    direction_predictions = to_sorted_pandas(
        train_and_test(pooled.NEXT_DIRECTION, series, f"{tmp_path}/up"), "ts"
    )
    assert list(direction_predictions.went_up) == [True, False]
    assert direction_predictions.prob_up.between(0, 0.1, inclusive="neither").all()


def test_features_do_not_leak_current_or_future_bars(spark):
    values = {
        "AAA": random_walk(4, 4200),
        "BBB": random_walk(4, 4200) * np.repeat([1, 3], [4150, 50]),
    }
    rows = [
        trade(i, bar_time(i), volume=v, symbol=s)
        for s in values
        for i, v in enumerate(values[s])
    ]
    for examples in (
        pooled.direction_examples(make_series(spark, values)),
        pooled.volume_examples(table(spark, "trades", rows)),
    ):
        result = to_sorted_pandas(examples, "symbol", "ts")
        baseline_features, perturbed_features = np.split(
            result[result.ts <= bar_time(4150)].filter(regex="^f_").to_numpy(), 2
        )
        assert np.isfinite(baseline_features).all()
        np.testing.assert_array_equal(baseline_features, perturbed_features)


def test_direction_classifier_beats_base_rate_on_holdout_day(
    spark, sample_root, tmp_path
):
    series = load_series(spark, str(sample_root / "sf0.01"))
    result = to_sorted_pandas(
        train_and_test(pooled.NEXT_DIRECTION, series, f"{tmp_path}/out"), "ts"
    )
    scores = read_report(spark, f"{tmp_path}/out", "scores").first()
    assert result.ts.dt.date.nunique() == 1 and scores.n_examples == len(result) > 2000
    likelihoods = np.where(result.went_up, result.prob_up, 1 - result.prob_up)
    assert scores.log_loss == pytest.approx(-np.log(likelihoods).mean())
    assert scores.log_loss < scores.baseline_log_loss


def test_volume_model_beats_previous_minute_baseline_on_holdout_day(
    spark, sample_root, tmp_path
):
    trades = load_trades(spark, str(sample_root / "sf0.01"))
    result = to_sorted_pandas(
        train_and_test(pooled.NEXT_VOLUME, trades, f"{tmp_path}/out"), "ts"
    )
    scores = read_report(spark, f"{tmp_path}/out", "scores").first()
    log_errors = np.log(result.predicted_volume / result.volume)
    assert scores.rms_log_error == pytest.approx(np.sqrt((log_errors**2).mean()))
    assert scores.rms_log_error < 0.8 * scores.baseline_rms_log_error


def test_predicted_volumes_are_positive_and_finite_for_unseen_hours(
    spark, awkward_dir, tmp_path
):
    trades = load_trades(spark, str(awkward_dir))
    result = to_sorted_pandas(
        train_and_test(pooled.NEXT_VOLUME, trades, f"{tmp_path}/out"), "ts"
    )
    assert len(result) > 0
    assert result.predicted_volume.between(0, np.inf, inclusive="neither").all()
