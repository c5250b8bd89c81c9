"""Walk-forward forecast jobs that read minute bar, tagged trade or raw trade files."""

import uuid
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any, Literal

from pyspark.sql import DataFrame, SparkSession

from tickframe.forecasting.two_lag import Estimator, walk_forward
from tickframe.forecasting.windows import SeedMode, WindowConfig
from tickframe.jobs.preparation import tag_daily_files, universe_minute_bars
from tickframe.jobs.screening import good_lines
from tickframe.operators.bars import latest_per_key, minute_close
from tickframe.operators.series import price_series
from tickframe.operators.universe import select_symbols
from tickframe.runtime import checkpoint
from tickframe.sources import filesystem
from tickframe.sources.manifest import DEFAULT_MARKER
from tickframe.sources.months import resolve_month_paths, filter_by_months
from tickframe.sources.readers import read_minute_bars, read_tagged_trades
from tickframe.sources.writers import Format, write_forecasts

Stage = Literal["tagged", "bars", "forecasts"]

_WRITTEN = (
    "symbol",
    "idx",
    "window_id",
    "ts",
    "actual",
    "forecast",
    "adjusted",
    "implied_error",
)


def _filter_months_and_symbols(
    rows: DataFrame, months: Sequence[str] | None, symbols: Sequence[str] | None
) -> DataFrame:
    rows = rows if months is None else filter_by_months(rows, months)
    return rows if symbols is None else select_symbols(rows, symbols)


def _forecast_and_write(
    prices: DataFrame, output_root: str, fmt: Format, **options: Any
) -> None:
    # The series is much smaller than the source text, and both the forecast and the writer read it.
    series = checkpoint(prices)
    forecasts = walk_forward(series, adjust=True, **options)
    write_forecasts(forecasts.select(*_WRITTEN), output_root, fmt, symbols=series)


def symbol_prices(
    spark: SparkSession,
    input_root: str,
    months: Sequence[str] | None = None,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Read the minute prices of ``symbols`` from bar files, scanning only the given ``months``.

    Months are folder names (e.g. Feb) or yyyy-MM. Deduplication keeps the bar with the highest id.
    """
    bars = read_minute_bars(
        spark, input_root, resolve_month_paths(spark, input_root, months), "drop"
    )
    prices = latest_per_key(_filter_months_and_symbols(bars, months, symbols))
    return prices.select("symbol", "ts", "trade_id", "price")


def walk_forward_forecast(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    size: int = 50,
    slide: int = 25,
    months: Sequence[str] | None = None,
    symbols: Sequence[str] | None = None,
    max_windows: int | None = None,
    estimator: Estimator = "formula",
    seed: SeedMode = "lookahead",
    strict: bool = False,
    fmt: Format = "text",
) -> None:
    """Fit sliding windows of ``size`` bars from minute bar files and forecast the next ``slide``.

    Forecasts and actual prices are written to one folder per symbol. Use ``months`` (yyyy-MM or a
    folder name), ``symbols`` and ``max_windows`` to limit the run; by default all data is processed.
    Folders for other months are not scanned.
    """
    filesystem.require_absent(spark, output_root)
    parsed = read_minute_bars(
        spark, input_root, resolve_month_paths(spark, input_root, months), "keep"
    )
    windows = WindowConfig(size, slide, max_windows)
    with good_lines(parsed, output_root, strict) as bars:
        prices = price_series(_filter_months_and_symbols(bars, months, symbols))
        _forecast_and_write(
            prices, output_root, fmt, windows=windows, estimator=estimator, seed=seed
        )


def tagged_files_to_forecast(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    size: int = 50,
    slide: int = 25,
    months: Sequence[str] | None = None,
    symbols: Sequence[str] | None = None,
    strict: bool = False,
    fmt: Format = "text",
) -> None:
    """Forecast each symbol's minute close from tagged trade files, without writing bars.

    See ``walk_forward_forecast`` for the options and output layout.
    """
    filesystem.require_absent(spark, output_root)
    parsed = read_tagged_trades(
        spark, input_root, resolve_month_paths(spark, input_root, months), "keep"
    )
    with good_lines(parsed, output_root, strict) as trades:
        close_prices = minute_close(
            _filter_months_and_symbols(trades, months, symbols)
        ).drop("trade_id")
        _forecast_and_write(
            close_prices, output_root, fmt, windows=WindowConfig(size, slide)
        )


def _run_stage_once(
    spark: SparkSession, folder: str, run: Callable[[str], None]
) -> str:
    """Run a stage unless it has already completed, and return its output folder.

    Each attempt writes to a new folder, so partial output from a failed attempt is never read.
    """
    success_file = f"{folder}/_finished"
    if not filesystem.exists(spark, success_file):
        attempt_id = f"attempt-{uuid.uuid4().hex}"
        run(f"{folder}/{attempt_id}")
        filesystem.publish_text(spark, success_file, attempt_id)
    return f"{folder}/{filesystem.read_text(spark, success_file)}"


def raw_files_to_forecast(
    spark: SparkSession,
    manifest: str,
    input_root: str,
    symbol_list: str,
    work_root: str,
    marker: str = DEFAULT_MARKER,
    stop_after: Stage = "forecasts",
) -> str:
    """Tag the manifest's files, build minute bars for the listed symbols and forecast them.

    Rerun with the same ``work_root`` to resume; completed stages are skipped.
    Returns the output folder of the last stage. Forecasts are written as Parquet.
    """
    stages: dict[Stage, Callable[[str, str], None]] = {
        "tagged": lambda source, target: tag_daily_files(
            spark, manifest, source, target, marker
        ),
        "bars": lambda source, target: universe_minute_bars(
            spark, source, symbol_list, target
        ),
        "forecasts": lambda source, target: walk_forward_forecast(
            spark, source, target, fmt="parquet"
        ),
    }
    data_path = input_root
    for stage, run in stages.items():
        data_path = _run_stage_once(
            spark, filesystem.safe_join(work_root, stage), partial(run, data_path)
        )
        if stage == stop_after:
            break
    return data_path
