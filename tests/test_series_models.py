"""Test ARMA, GARCH and ARIMA selection against brute-force searches over whole series."""

from itertools import accumulate

import numpy as np
import pytest

from tests.builders import (
    make_df,
    prices_from_returns,
    random_walk,
    make_series,
    to_sorted_pandas,
)
from tickframe.forecasting.arma import fit_arma
from tickframe.forecasting.garch import fit_garch
from tickframe.forecasting.rolling_arma import walk_forward_arma
from tickframe.forecasting.selection import (
    apply_models,
    backtest_candidates,
    choose_models,
)
from tickframe.operators.diagnostics import rolling_stats


def simulate_arma(seed, length, phi=(), theta=()):
    shocks = np.random.default_rng(seed).normal(0, 0.002, length + 3)
    values = np.zeros(length + 3)
    for t in range(3, length + 3):
        values[t] = shocks[t] + sum(p * values[t - i] for i, p in enumerate(phi, 1))
        values[t] += sum(q * shocks[t - i] for i, q in enumerate(theta, 1))
    return values[3:]


def simulate_garch(seed, length, alpha, beta):
    returns = np.random.default_rng(seed).normal(size=length)
    variance = 1.0
    for t in range(length):
        returns[t] *= np.sqrt(variance)
        variance = 1 - alpha - beta + alpha * returns[t] ** 2 + beta * variance
    return returns * 0.002


def arma_errors(values, phi1, phi2, theta):
    padded = np.append([0, 0], values)
    errors = [0 * theta]
    for t in range(len(values)):
        errors.append(
            values[t] - phi1 * padded[t + 1] - phi2 * padded[t] - theta * errors[-1]
        )
    return np.array(errors[1:])


def min_sum_squared_errors(values):
    """Return the minimum ARMA(2, 1) sum of squared errors over a fine grid of theta values.

    The errors are linear in phi, so each theta reduces to a least-squares problem.
    """
    thetas = np.linspace(-0.95, 0.95, 761)
    base, lag1, lag2 = (
        arma_errors(values, *phi, thetas).T for phi in ((0, 0), (1, 0), (0, 1))
    )
    regressors = np.stack([base - lag1, base - lag2], axis=2)
    fitted = regressors @ (np.linalg.pinv(regressors) @ base[:, :, None])
    return ((base - fitted[:, :, 0]) ** 2).sum(axis=1).min()


def garch_loss(returns, alpha, beta):
    scale = np.sqrt(np.mean(returns**2))
    variance = 1.0 + 0 * alpha
    loss = 0.0
    for z in returns / scale:
        loss = loss + (np.log(2 * np.pi * variance) + z * z / variance) / 2
        variance = 1 - alpha - beta + alpha * z * z + beta * variance
    return loss / len(returns), scale * np.sqrt(variance)


def inject_jump(returns, position):
    return np.where(np.arange(len(returns)) == position, 0.1, returns)


def test_arma_fit_is_optimal_across_segments(spark):
    returns = {
        "ARMA": simulate_arma(1, 3000, (0.4, -0.2), (0.5,)),
        "EDGE": simulate_arma(2, 2500, theta=(-0.99,)),
        "NOISE": simulate_arma(3, 200),
        "JUMP": inject_jump(np.zeros(300), 299),
    }
    excluded = {"SHORT": random_walk(4, 200), "FLAT": [5] * 300}
    prices = {symbol: prices_from_returns(values) for symbol, values in returns.items()}
    fits = fit_arma(
        make_series(spark, prices | excluded), segment_length=1000
    ).collect()
    assert {fit.symbol: fit.n_returns for fit in fits} == {
        s: len(r) for s, r in returns.items()
    }
    for fit in fits:
        demeaned = returns[fit.symbol] - returns[fit.symbol].mean()
        assert abs(fit.theta) <= 0.95
        assert fit.mse == pytest.approx(
            np.mean(arma_errors(demeaned, fit.phi1, fit.phi2, fit.theta) ** 2), rel=1e-8
        )
        assert fit.mse <= 1.0002 * min_sum_squared_errors(demeaned) / len(demeaned)


def test_rolling_arma_fits_are_optimal_and_forecasts_match_recurrence(spark):
    prices = np.concatenate(
        [random_walk(5, 260).round(1), [90.0] * 89, [91, 90.5], [93] * 40]
    )
    result = to_sorted_pandas(
        walk_forward_arma(make_series(spark, {"AAA": prices})), "idx"
    )
    np.testing.assert_array_equal(result.actual, prices[50:])
    for start in range(50, len(prices), 25):
        window = result[result.idx.between(start, start + 24)]
        phi1, phi2, theta = window[["phi1", "phi2", "theta"]].iloc[0]
        diffs = list(np.diff(prices[max(0, start - 51) : start]))
        errors = arma_errors(diffs, phi1, phi2, theta)
        assert abs(theta) <= 0.95
        assert (errors**2).sum() <= 1.002 * min_sum_squared_errors(diffs)
        for step in range(len(window)):
            diffs.append(
                phi1 * diffs[-1] + phi2 * diffs[-2] + theta * errors[-1] * (step == 0)
            )
        np.testing.assert_allclose(
            window.forecast, prices[start - 1] + np.cumsum(diffs[-len(window) :])
        )


def test_garch_fit_is_optimal_across_segments(spark):
    returns = {
        "GARCH": simulate_garch(1, 7000, 0.05, 0.94),
        "ARCH": simulate_garch(2, 400, 0.7, 0.0),
        "CALM": simulate_garch(3, 200, 0.0, 0.0),
        "JUMP": inject_jump(simulate_garch(4, 500, 0.1, 0.8), 77),
        "HALT": np.append(simulate_garch(5, 200, 0.1, 0.8), np.zeros(150)),
    }
    prices = {symbol: prices_from_returns(values) for symbol, values in returns.items()}
    fits = fit_garch(
        make_series(spark, prices | {"FLAT": [5] * 300}), segment_length=2500
    ).collect()
    assert {fit.symbol: fit.n_returns for fit in fits} == {
        s: len(r) for s, r in returns.items()
    }
    alphas, betas = (
        np.array([(i, j) for i in range(199) for j in range(199 - i)]).T / 200
    )
    for fit in fits:
        weights = (fit.shock_weight, fit.memory_weight)
        assert min(weights) >= 0 and sum(weights) <= 0.99
        assert (fit.loss, fit.next_volatility) == pytest.approx(
            garch_loss(returns[fit.symbol], *weights)
        )
        assert (
            fit.loss <= garch_loss(returns[fit.symbol], alphas, betas)[0].min() + 0.0005
        )


@pytest.fixture(scope="module")
def arima(spark):
    prices = {
        "WALK": random_walk(1, 2400),
        "MOMENTUM": prices_from_returns(simulate_arma(2, 2399, phi=(0.7,))),
        "BOUNCE": prices_from_returns(simulate_arma(3, 2399, theta=(-0.6,))),
        "ANCHORED": 100 * np.exp(simulate_arma(4, 2400, phi=(0.3,))),
        "FLAT": np.full(120, 5.0),
        "SHORT": random_walk(5, 40),
        "LONE": np.array([7.0]),
    }
    series = make_series(spark, prices)
    candidates = spark.createDataFrame(
        backtest_candidates(series, segment_length=1000).toArrow()
    )
    return prices, series, candidates


def test_backtest_matches_direct_fit_on_training_split(arima):
    prices, _, candidates = arima
    (candidate,) = candidates.where(
        "(symbol, ar_order, differences, ma_order) = ('MOMENTUM', 1, 1, 0)"
    ).collect()
    diffs = np.append(0, np.diff(np.log(prices["MOMENTUM"])))
    assert candidates.count() == 36 * len(prices)
    assert (candidate.n_train, candidate.n_test, candidate.n_holdout) == (
        1440,
        480,
        480,
    )
    for rmse, split in (
        (candidate.backtest_rmse, 1440),
        (candidate.holdout_rmse, 1920),
    ):
        phi = (
            diffs[1:split]
            @ diffs[: split - 1]
            / (diffs[: split - 1] @ diffs[: split - 1])
        )
        errors = (diffs[split:] - phi * diffs[split - 1 : -1])[:480]
        assert rmse == pytest.approx(np.sqrt(np.mean(errors**2)))
    assert candidate.phi == pytest.approx(
        [diffs[1:] @ diffs[:-1] / (diffs[:-1] @ diffs[:-1])]
    )


def test_selected_models_recover_and_forecast_simulated_processes(arima):
    prices, series, candidates = arima
    forecasts = to_sorted_pandas(
        apply_models(choose_models(candidates), series), "step_no"
    )
    first, last = (
        forecasts[forecasts.step_no == step].set_index("symbol") for step in (1, 25)
    )
    assert set(first.index) == set(prices)
    rmse_ratio = first.holdout_rmse / first.naive_rmse
    assert (
        rmse_ratio[["MOMENTUM", "BOUNCE", "ANCHORED"]].max()
        < 0.9
        < rmse_ratio["WALK"]
        <= 1
    )
    assert first.differences["ANCHORED"] == 0
    assert (first.status["SHORT"], first.n_candidates["SHORT"]) == ("selected", 7)
    assert (first.status["LONE"], last.forecast["LONE"]) == ("too_short", 7)
    assert last.forecast["ANCHORED"] == pytest.approx(100, abs=0.02)
    assert last.forecast["FLAT"] == pytest.approx(5)
    prev, latest = prices["MOMENTUM"][-2:]
    assert first.forecast["MOMENTUM"] == pytest.approx(
        latest * (latest / prev) ** 0.7, rel=3e-4
    )


def test_apply_models_carries_state_across_segments(spark):
    prices = random_walk(6, 2002)
    phi = (0.3, -0.2, 0.1)
    theta = (-0.5, -0.499)
    model = make_df(
        spark,
        symbol=["A"],
        first_price=[100.0],
        differences=[1],
        phi=[phi],
        theta=[theta],
        constant=[0.0],
    )
    diffs, errors = [0, 0, 0], [0, 0]
    for diff in np.diff(np.log(prices)):
        errors.append(diff - np.dot(phi, diffs[:-4:-1]) - np.dot(theta, errors[:-3:-1]))
        diffs.append(diff)
    expected = prices[-1] * np.exp(
        np.dot(phi, diffs[:-4:-1]) + np.dot(theta, errors[:-3:-1])
    )
    forecasts = apply_models(
        model, make_series(spark, {"A": prices}), steps=1, segment_length=500
    )
    assert forecasts.first().forecast == pytest.approx(expected, rel=1e-10)


def test_exponential_smoothing_carries_state_across_segments(spark):
    prices = np.where(np.arange(7100) == 2385, 1e22, 100.0)
    stats = to_sorted_pandas(rolling_stats(make_series(spark, {"A": prices})), "idx")
    expected = list(
        accumulate(prices, lambda level, price: level + (price - level) * 2 / 51)
    )
    np.testing.assert_allclose(stats.smoothed, expected, rtol=1e-11)
    assert stats.smoothed[3500] == pytest.approx(116.647, abs=1e-3)
