"""Backtests for the rolling-forecast trading strategy and for value at risk (VaR)."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    pandas_udf,
    size,
    zeroifnull,
)

from tickframe.forecasting.two_lag import fit_frames, project_ar2
from tickframe.forecasting.windows import WindowConfig, window_frames, window_seeds
from tickframe.functions.clock import to_day
from tickframe.functions.columns import alias_columns
from tickframe.functions.fragments import evaluate_once
from tickframe.operators.series import split_into_segments

# Forecast moves and VaR breaches within these tolerances are treated as zero.
MOVE_TOLERANCE = 1e-9
BREACH_TOLERANCE = 1e-12


def _compute_window_pnl(series: DataFrame, windows: WindowConfig) -> DataFrame:
    """Compute each window's position and P&L statistics over the bars after its seed."""
    frames = window_frames(series, windows, overhang=1).where("size(horizon) > 1")
    seeded = window_seeds(fit_frames(frames), "lookahead").withColumn(
        "steps", lit(windows.slide)
    )
    cumulative_returns = "transform(horizon, price -> holding * ln(price / q1))"
    drawdown_step = (
        "(s, gain) -> array(greatest(s[0], gain), greatest(s[1], s[0] - gain))"
    )
    return (
        project_ar2(seeded)
        .selectExpr("*", evaluate_once(move="element_at(forecast, -1) / q1 - 1"))
        .selectExpr("*", f"IF(abs(move) <= {MOVE_TOLERANCE}, 0, sign(move)) AS holding")
        .selectExpr("*", f"{cumulative_returns} AS gains")
        .selectExpr(
            "symbol",
            "segment",
            "window_id",
            "bigint(size(horizon) - 1) AS n_positions",
            "0L AS n_switches",
            "holding AS first_holding",
            "holding AS last_holding",
            "element_at(gains, -1) AS strategy_return",
            "ln(element_at(horizon, -1) / q1) AS hold_return",
            "array_max(gains) AS peak",
            "array_min(gains) AS trough",
            f"aggregate(gains, CAST(array(0, 0) AS array<double>), {drawdown_step})[1] AS max_drawdown",
        )
    )


def _merge_trading_periods(
    periods: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Aggregate consecutive trading periods into one row per key, with the same metric columns."""
    window_spec = Window.partitionBy(*keys).orderBy(order_col)
    preceding_rows = window_spec.rowsBetween(Window.unboundedPreceding, -1)
    prior_return = zeroifnull(F.sum("strategy_return").over(preceding_rows))
    is_switch = lag("last_holding").over(window_spec) != col("first_holding")
    aggregations = {
        **{
            name: F.sum(name)
            for name in ("n_positions", "strategy_return", "hold_return")
        },
        "n_switches": F.sum("n_switches") + count_if("switches"),
        "first_holding": min_by("first_holding", order_col),
        "last_holding": max_by("last_holding", order_col),
        "peak": F.max("peak"),
        "trough": F.min("trough"),
        "max_drawdown": F.max(greatest("max_drawdown", "fall")),
    }
    return (
        periods.withColumns(
            {name: prior_return + col(name) for name in ("peak", "trough")}
        )
        .withColumns(
            {
                "fall": F.max("peak").over(preceding_rows) - col("trough"),
                "switches": is_switch,
            }
        )
        .groupBy(*keys)
        .agg(*alias_columns(aggregations))
    )


def trading_backtest(
    series: DataFrame, windows: WindowConfig = WindowConfig()
) -> DataFrame:
    """Compute the log returns of the forecast strategy and of buy-and-hold for each symbol.

    Each window goes long or short based on its final forecast price. Returns accrue from the bar
    after the seed, which avoids look-ahead bias. ``n_switches`` and ``max_drawdown`` assume a flat
    initial position and zero initial P&L.
    """
    by_segment = _merge_trading_periods(
        _compute_window_pnl(series, windows), ["symbol", "segment"], "window_id"
    )
    return _merge_trading_periods(by_segment, ["symbol"], "segment").selectExpr(
        "symbol",
        "n_positions",
        "n_switches + int(first_holding != 0) AS n_switches",
        "strategy_return",
        "hold_return",
        "max_drawdown",
    )


def value_at_risk_backtest(
    series: DataFrame, lookback: int = 250, n_worst: int = 3
) -> DataFrame:
    """Compute the mean VaR, mean expected shortfall and breach count per symbol and day.

    A bar's VaR is the smallest of the ``n_worst`` largest losses over the preceding ``lookback``
    bars, and its expected shortfall is their mean. The defaults give a 99% confidence level.
    """
    if not 0 < n_worst <= lookback:
        raise ValueError("n_worst must lie between 1 and lookback")

    def compute_risk_metrics(prices: np.ndarray) -> tuple[np.ndarray, ...]:
        losses = 1 - prices[1:] / prices[:-1]
        tail_losses = np.partition(
            sliding_window_view(losses[:-1], lookback), -n_worst
        )[:, -n_worst:]
        return losses[lookback:], tail_losses.min(axis=1), tail_losses.mean(axis=1)

    @pandas_udf("loss array<double>, at_risk array<double>, shortfall array<double>")
    def risk_metrics_udf(batch: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(compute_risk_metrics, batch), columns=["loss", "at_risk", "shortfall"]
        )

    return (
        split_into_segments(series, before=lookback + 1)
        .where(size("prices") > lookback + 1)
        .withColumn("risks", risk_metrics_udf("prices"))
        .selectExpr(
            "symbol", f"slice(times, {lookback + 2}, size(times)) AS ts", "risks.*"
        )
        .selectExpr("symbol", "inline(arrays_zip(ts, loss, at_risk, shortfall))")
        .groupBy("symbol", to_day("ts").alias("trade_date"))
        .agg(
            count("*").alias("n_tested"),
            count_if(col("loss") - col("at_risk") > BREACH_TOLERANCE).alias(
                "n_breaches"
            ),
            avg("at_risk").alias("mean_value_at_risk"),
            avg("shortfall").alias("mean_shortfall"),
        )
    )
