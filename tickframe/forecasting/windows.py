"""Rolling windows over price series, sized by bar count rather than by time.

A *frame* is a single row containing an entire window. Its ``history`` holds the training prices
and the two preceding prices; its ``horizon`` holds the prices to forecast, starting at position
``start_idx``. Fitting and forecasting are then column expressions: they need no further shuffle
and sum in position order, so results do not depend on input partitioning.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, least, lit

from tickframe.functions.fragments import array_slice
from tickframe.operators.series import SERIES_KEY, last_bars, split_into_segments

SeedMode = Literal["lookahead", "causal"]

_SEED_EXPRESSIONS = {
    "lookahead": {"q0": "element_at(history, -1)", "q1": "get(horizon, 0)"},
    "causal": {"q0": "element_at(history, -2)", "q1": "element_at(history, -1)"},
}

# Number of lags in the model. The first LAGS prices of a series are never training targets.
LAGS = 2


@dataclass(frozen=True)
class WindowConfig:
    """Train on ``size`` bars, forecast the next ``slide`` bars, then advance by ``slide``.

    ``max_windows`` limits each series to its first windows; by default the full series is covered.
    """

    size: int = 50
    slide: int = 25
    max_windows: int | None = None

    def __post_init__(self) -> None:
        if self.size <= LAGS or self.slide < 1:
            raise ValueError(f"size must exceed {LAGS} and slide must be positive")

    @property
    def context(self) -> int:
        """The maximum number of preceding bars that a forecast depends on."""
        return LAGS + self.size + self.slide - 1


def window_frames(
    series: DataFrame,
    windows: WindowConfig = WindowConfig(),
    keys: Sequence[str] = SERIES_KEY,
    starts: DataFrame | None = None,
    overhang: int = 0,
) -> DataFrame:
    """Build one frame per window with complete training data; the horizon may be short or empty.

    Window ``w`` trains on positions ``[max(2, w * slide), w * slide + size)``. For ``starts`` see
    :func:`tickframe.operators.series.split_into_segments`. ``overhang`` is the number of bars by
    which each horizon overlaps the next.
    """
    size = windows.size
    slide = windows.slide
    horizon_length = windows.slide + overhang
    split = f"w * {slide} + {size} - first_idx"
    history_bounds = (f"{split} - {size + LAGS}", split)
    horizon_bounds = (split, f"{split} + {horizon_length}")
    frame = f"""struct(
        w AS window_id,
        w * {slide} + {size} AS start_idx,
        {array_slice("prices", *history_bounds)} AS history,
        {array_slice("times", *history_bounds)} AS history_times,
        {array_slice("prices", *horizon_bounds)} AS horizon,
        {array_slice("times", *horizon_bounds)} AS horizon_times)"""
    # A segment emits a window if it owns the last training bar and contains the full history.
    first_id = f"""greatest(
        ceil((first_idx + own_start + 1 - {size}) / {slide}),
        IF(first_idx = 0, 0, ceil((first_idx + {LAGS}) / {slide})))"""
    last_id = f"floor((first_idx + own_stop - {size}) / {slide})"
    if windows.max_windows is not None:
        last_id = f"least({last_id}, {windows.max_windows - 1})"
    window_ids = f"IF({first_id} <= {last_id}, sequence({first_id}, {last_id}), NULL)"
    segments = split_into_segments(
        series, before=size + LAGS - 1, after=horizon_length, keys=keys, starts=starts
    )
    return segments.selectExpr(
        *keys, "segment", f"inline(transform({window_ids}, w -> {frame}))"
    )


def latest_frames(
    series: DataFrame, windows: WindowConfig = WindowConfig()
) -> DataFrame:
    """Build an out-of-sample frame from the latest bars of each symbol with enough history."""
    return (
        last_bars(series, windows.size + LAGS)
        .filter(F.size("bars") >= windows.size)
        .withColumns({"history": col("bars.price"), "steps": lit(windows.slide)})
        .drop("bars")
    )


def training_windows(frames: DataFrame) -> DataFrame:
    """Add the array ``y`` of ``n_train`` training prices and its lag arrays ``x1`` and ``x2``."""
    n_train = f"size(history) - {LAGS}"
    return frames.selectExpr(
        "*",
        f"bigint({n_train}) AS n_train",
        f"slice(history, 3, {n_train}) AS y",
        f"slice(history, 2, {n_train}) AS x1",
        f"slice(history, 1, {n_train}) AS x2",
    )


def horizon_windows(frames: DataFrame) -> DataFrame:
    """Filter to frames with a non-empty horizon and add its length as ``steps``."""
    return frames.selectExpr("*", "size(horizon) AS steps").filter("steps > 0")


def window_seeds(frames: DataFrame, seed: SeedMode = "lookahead") -> DataFrame:
    """Add the seed prices ``q0`` and ``q1`` that initialize a forecast.

    ``lookahead`` includes the horizon's first price, which leaks the actual value of the first
    step. ``causal`` uses the last two training prices and should be used for backtests.
    """
    if seed not in _SEED_EXPRESSIONS:
        raise ValueError(f"seed must be 'lookahead' or 'causal', not {seed!r}")
    return frames.withColumns(
        {name: F.expr(expr) for name, expr in _SEED_EXPRESSIONS[seed].items()}
    )


def describe_windows(
    series: DataFrame, windows: WindowConfig = WindowConfig()
) -> DataFrame:
    """Return the size, time range and seeds of each window with a non-empty horizon."""
    frames = window_seeds(
        training_windows(horizon_windows(window_frames(series, windows)))
    )
    train_days = f"CAST(slice(history_times, {LAGS + 1}, n_train) AS array<date>)"
    return frames.selectExpr(
        "symbol",
        "window_id",
        "n_train",
        "bigint(steps) AS n_steps",
        f"history_times[{LAGS}] AS train_start",
        "element_at(horizon_times, 1) AS horizon_start",
        "element_at(horizon_times, -1) AS horizon_end",
        f"bigint(size(array_distinct({train_days}))) AS n_days",
        "q0",
        "q1",
    )


def count_windows(
    lengths: DataFrame, windows: WindowConfig = WindowConfig()
) -> DataFrame:
    """Add the expected ``n_forecasts`` and ``n_windows`` for a series of ``n_bars`` bars."""
    n_forecasts = greatest(col("n_bars") - windows.size, lit(0))
    if windows.max_windows is not None:
        n_forecasts = least(n_forecasts, lit(windows.max_windows * windows.slide))
    return lengths.withColumns(
        {"n_forecasts": n_forecasts, "n_windows": ceil(n_forecasts / windows.slide)}
    )
