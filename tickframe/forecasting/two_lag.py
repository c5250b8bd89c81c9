"""Rolling AR(2) price model: ``price[t] = phi1 * price[t-1] + phi2 * price[t-2]``.

Each step takes frames (see :mod:`tickframe.forecasting.windows`) and adds columns to them.
:func:`walk_forward` chains the steps.
"""

from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from tickframe.forecasting.windows import (
    SeedMode,
    WindowConfig,
    horizon_windows,
    latest_frames,
    training_windows,
    window_frames,
    window_seeds,
)
from tickframe.functions.fragments import dot_product, evaluate_once, total
from tickframe.operators.series import SERIES_KEY

Estimator = Literal["formula", "ols"]

# Least squares is undefined when the squared sine of the angle between the lags is this small.
COLLINEARITY_TOLERANCE = 1e-9
# A residual standard deviation below this fraction of the mean price is floating-point noise.
VARIANCE_TOLERANCE = 1e-9
# Slopes below this magnitude are treated as zero.
SLOPE_TOLERANCE = 1e-6


def lag_moments(frames: DataFrame) -> DataFrame:
    """Add the cross-product sums, such as ``sya``, of the price y and its lags a and b."""
    sums = evaluate_once(
        sya=dot_product("y", "x1"),
        syb=dot_product("y", "x2"),
        sab=dot_product("x1", "x2"),
        saa=dot_product("x1", "x1"),
        sbb=dot_product("x2", "x2"),
    )
    return frames.selectExpr("*", sums)


def _fit_formula(frames: DataFrame) -> DataFrame:
    phi2 = "try_divide(syb * saa - sya * sab, sab * sab + sbb)"
    phi1 = f"try_divide(sya + {phi2} * sab, saa)"
    return frames.selectExpr("*", evaluate_once(phi1=phi1, phi2=phi2))


def _fit_least_squares(frames: DataFrame) -> DataFrame:
    # The two lags are nearly collinear, so their normal equations suffer catastrophic cancellation.
    # Regressing the difference u = y - a on the level a and the lagged difference v = a - b is
    # equivalent and well conditioned.
    differences = (
        "zip_with(y, x1, (p, q) -> p - q) AS u",
        "zip_with(x1, x2, (p, q) -> p - q) AS v",
    )
    sums = {
        "sua": dot_product("u", "x1"),
        "suv": dot_product("u", "v"),
        "sav": dot_product("x1", "v"),
        "svv": dot_product("v", "v"),
    }
    determinant = "saa * svv - sav * sav"
    divisor = (
        f"IF({determinant} > {COLLINEARITY_TOLERANCE} * saa * sbb, {determinant}, NULL)"
    )
    phi2 = f"try_divide(sua * sav - suv * saa, {divisor})"
    phi1 = f"1 - {phi2} + try_divide(sua + {phi2} * sav, saa)"
    return (
        frames.selectExpr("*", *differences)
        .selectExpr("* EXCEPT (u, v)", evaluate_once(**sums))
        .selectExpr(
            f"* EXCEPT ({', '.join(sums)})", evaluate_once(phi1=phi1, phi2=phi2)
        )
    )


def fit_ar2(frames: DataFrame, estimator: Estimator = "formula") -> DataFrame:
    """Add the coefficients ``phi1`` and ``phi2``, null where they are undefined.

    ``ols`` is ordinary least squares without an intercept. ``formula`` is not a least-squares
    estimator, and forecasts a steady drift on slowly moving prices::

        phi2 = (syb * saa - sya * sab) / (sab**2 + sbb)
        phi1 = (sya + phi2 * sab) / saa
    """
    if estimator == "formula":
        return _fit_formula(frames)
    if estimator == "ols":
        return _fit_least_squares(frames)
    raise ValueError(f"estimator must be 'formula' or 'ols', not {estimator!r}")


def fit_frames(frames: DataFrame, estimator: Estimator = "formula") -> DataFrame:
    """Add the training arrays, lag moments and AR(2) coefficients to raw frames."""
    return fit_ar2(lag_moments(training_windows(frames)), estimator)


def ar2_residuals(frames: DataFrame) -> DataFrame:
    """Add the in-sample ``fitted`` and ``residual`` arrays."""
    fitted = frames.selectExpr(
        "*", "zip_with(x1, x2, (a, b) -> phi1 * a + phi2 * b) AS fitted"
    )
    return fitted.selectExpr(
        "*", "zip_with(y, fitted, (actual, fit) -> actual - fit) AS residual"
    )


def residual_moments(frames: DataFrame) -> DataFrame:
    """Add the mean price, the mean residual and the centered sums ``sye`` and ``see``."""
    means = evaluate_once(
        mean_y=f"{total('y')} / n_train", mean_e=f"{total('residual')} / n_train"
    )
    sums = evaluate_once(
        sye=total(
            "zip_with(y, residual, (actual, e) -> (actual - mean_y) * (e - mean_e))"
        ),
        see=total("transform(residual, e -> (e - mean_e) * (e - mean_e))"),
    )
    return frames.selectExpr("*", means).selectExpr("*", sums)


def fit_residual_regression(frames: DataFrame) -> DataFrame:
    """Add the intercept ``alpha`` and slope ``beta`` from regressing the price on its residual.

    Both are null for windows with no residual variance, e.g. when prices are constant.
    """
    slope = f"IF(sqrt(see / n_train) > {VARIANCE_TOLERANCE} * abs(mean_y), try_divide(sye, see), NULL)"
    return frames.selectExpr(
        "*",
        f"mean_y - {slope} * mean_e AS alpha",
        f"IF(abs({slope}) < {SLOPE_TOLERANCE}, 0, {slope}) AS beta",
    )


def fit_correction(fitted: DataFrame) -> DataFrame:
    """Fit the residual regression used to adjust the forecasts of fitted frames."""
    return fit_residual_regression(residual_moments(ar2_residuals(fitted)))


def project_ar2(frames: DataFrame, output_col: str = "forecast") -> DataFrame:
    """Add ``output_col``, an array of ``steps`` recursive forecasts starting from the seeds."""
    step = (
        "(latest, unused) -> array_prepend(latest, phi1 * latest[0] + phi2 * latest[1])"
    )
    seeds = "CAST(array(q1, q0) AS array<double>)"
    latest_first = f"aggregate(array_repeat(0, steps), {seeds}, {step})"
    return frames.selectExpr(
        "*", f"reverse(slice({latest_first}, 1, steps)) AS {output_col}"
    )


def attach_actuals(
    frames: DataFrame, forecast_cols: Sequence[str] = ("forecast",)
) -> DataFrame:
    """Explode horizons into rows of ``idx``, ``step_no``, ``ts``, ``actual`` and the forecasts."""
    array_cols = [
        field.name for field in frames.schema if isinstance(field.dataType, ArrayType)
    ]
    explode_expr = f"posexplode(arrays_zip(horizon_times, horizon, {', '.join(forecast_cols)})) AS (pos, step)"
    return frames.selectExpr(
        f"* EXCEPT ({', '.join(array_cols)})", explode_expr
    ).selectExpr(
        "* EXCEPT (pos, step)",
        "start_idx + pos AS idx",
        "pos + 1 AS step_no",
        "step.horizon_times AS ts",
        "step.horizon AS actual",
        *[f"step.{name}" for name in forecast_cols],
    )


def adjust_forecast(forecasts: DataFrame) -> DataFrame:
    """Add each forecast's implied residual and the residual-corrected ``adjusted`` forecast.

    The adjustment is ``beta`` times the implied residual, so ``beta`` cancels out.
    """
    return forecasts.selectExpr(
        "*",
        "2 * forecast - alpha AS adjusted",
        "try_divide(forecast - alpha, beta) AS implied_error",
    )


def walk_forward(
    series: DataFrame,
    windows: WindowConfig = WindowConfig(),
    estimator: Estimator = "formula",
    seed: SeedMode = "lookahead",
    adjust: bool = False,
    keys: Sequence[str] = SERIES_KEY,
    starts: DataFrame | None = None,
) -> DataFrame:
    """Run a walk-forward forecast over each series, returning one row per forecast position.

    Each row has ``idx``, ``window_id``, ``step_no``, ``ts``, ``actual`` and ``forecast``, plus its
    window's sums, coefficients and seeds. ``adjust`` adds ``adjusted`` and ``implied_error``.
    """
    fitted = fit_frames(
        horizon_windows(window_frames(series, windows, keys, starts)), estimator
    )
    if adjust:
        fitted = fit_correction(fitted)
    forecasts = attach_actuals(project_ar2(window_seeds(fitted, seed)))
    return adjust_forecast(forecasts) if adjust else forecasts


def forecast_ahead(
    series: DataFrame,
    windows: WindowConfig = WindowConfig(),
    estimator: Estimator = "formula",
) -> DataFrame:
    """Forecast ``slide`` bars past the end of each series, training on its last ``size`` bars."""
    fitted = fit_correction(fit_frames(latest_frames(series, windows), estimator))
    forecasts = project_ar2(window_seeds(fitted, "causal"), "path").selectExpr(
        "symbol",
        "last_ts",
        "alpha",
        "beta",
        "posexplode_outer(path) AS (pos, forecast)",
    )
    return adjust_forecast(forecasts).selectExpr(
        "symbol", "pos + 1 AS step_no", "last_ts", "forecast", "adjusted"
    )


def residual_rows(fitted: DataFrame) -> DataFrame:
    """Return the in-sample fit and residual for each window and training position."""
    explode_expr = "posexplode(arrays_zip(y, fitted, residual)) AS (pos, fit)"
    return (
        ar2_residuals(fitted)
        .selectExpr("*", explode_expr)
        .selectExpr(
            "symbol",
            "window_id",
            "start_idx - n_train + pos AS idx",
            "fit.y AS actual",
            "fit.fitted",
            "fit.residual",
        )
    )


def concat_forecasts(*batches: DataFrame) -> DataFrame:
    """Union batches of forecasts by column name."""
    return reduce(DataFrame.unionByName, batches)


def sort_forecasts(forecasts: DataFrame) -> DataFrame:
    """Sort forecasts by symbol and position."""
    return forecasts.orderBy("symbol", "idx")
