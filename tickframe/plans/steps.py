"""Individual job steps, for inspecting intermediate results and options the jobs do not enable."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickframe.forecasting import two_lag, windows
from tickframe.operators import bars, dumps, market_index, series, universe
from tickframe.plans.inputs import (
    load_bars,
    new_output_path,
    load_series,
    load_ticks,
    load_trades,
)
from tickframe.sources import layouts, readers, writers
from tickframe.sources.tables import Tables, unpack_files

_RECORD = ("source_path", "symbol", "record")
_WINDOW = ("symbol", "window_id")


def _unpack_archive(spark: SparkSession, data_dir: str, archive: str) -> str:
    return unpack_files(spark, files=Tables(spark, data_dir).lines(archive))["files"]


def _round_trip_parquet(
    rows: DataFrame, write_fn: Callable[[DataFrame, str], None]
) -> DataFrame:
    path = new_output_path(rows.sparkSession)
    write_fn(rows, path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def _load_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.read_grouped_dump(
        spark, _unpack_archive(spark, data_dir, "dump_lines"), on_error="drop"
    )


def _load_window_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.window_frames(load_series(spark, data_dir))


def read_tagged_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the tagged trade files into typed trades, dropping malformed lines."""
    trades = readers.read_tagged_trades(
        spark, _unpack_archive(spark, data_dir, "tagged_lines"), on_error="drop"
    )
    return trades.select(*bars.BAR_COLUMNS, "series")


def read_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse minute bar files into typed bars, keeping duplicates and dropping malformed lines."""
    parsed_bars = readers.read_minute_bars(
        spark, _unpack_archive(spark, data_dir, "bar_lines"), on_error="drop"
    )
    return parsed_bars.select(*bars.BAR_COLUMNS)


def read_grouped_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the grouped dumps as one row per line, without exploding the records."""
    return _load_dumps(spark, data_dir).select("source_path", "symbol", "records")


def ungroup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode all dumps, including unlisted ones, into one row per record."""
    return dumps.explode_records(_load_dumps(spark, data_dir)).select(*_RECORD)


def tag_trade_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each raw trade line with the date in its file path, or null if there is none."""
    return layouts.tag_trade_date(Tables(spark, data_dir).lines("trade_lines"))


def write_tagged_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all raw trade lines and their trade date to Parquet, partitioned by input file."""
    lines = readers.read_lines(
        spark, _unpack_archive(spark, data_dir, "trade_lines"), with_order=True
    )
    reloaded = _round_trip_parquet(
        layouts.tag_trade_date(lines), writers.write_tagged_trades
    )
    return reloaded.select("file_path", "trade_date", "line_text")


def write_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all dump records to Parquet, partitioned by dump and company."""
    records = dumps.explode_records(_load_dumps(spark, data_dir))
    return _round_trip_parquet(records, writers.write_by_company).select(*_RECORD)


def clean_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply symbol list normalization to trade symbols to show which spellings it would merge."""
    return universe.count_spellings(load_trades(spark, data_dir))


def distinct_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct symbols in the bar history with their valid row counts."""
    return universe.distinct_symbols(load_bars(spark, data_dir))


def restrict_to_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter archived trades to the symbols in the company list."""
    companies = Tables(spark, data_dir).symbols("company")
    return universe.restrict_to_universe(
        load_trades(spark, data_dir), companies
    ).select(*bars.BAR_COLUMNS)


def minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate archived trades into minute bars using the arithmetic mean price."""
    return bars.minute_bars(load_trades(spark, data_dir), method="mean")


def write_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive's pairwise minute bars to Parquet, partitioned by month."""
    return _round_trip_parquet(
        bars.minute_bars(load_trades(spark, data_dir)), writers.write_minute_bars
    )


def attach_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the archive's second bars to the mean index level for the same second."""
    index_levels = market_index.index_per_second(
        load_ticks(spark, data_dir), method="mean"
    )
    return market_index.attach_index(
        bars.second_bars(load_trades(spark, data_dir)), index_levels
    )


def write_enriched_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive's second bars and their index level to Parquet, partitioned by day."""
    return _round_trip_parquet(
        attach_index(spark, data_dir), writers.write_enriched_bars
    )


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the bar history by symbol and minute, keeping the highest trade ID."""
    return bars.latest_per_key(load_bars(spark, data_dir))


def index_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a zero-based index to each symbol's prices in timestamp order."""
    return series.index_series(load_series(spark, data_dir))


def training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lagged training prices for each window."""
    exploded = windows.training_windows(
        _load_window_frames(spark, data_dir)
    ).selectExpr("*", "posexplode(arrays_zip(y, x1, x2))")
    return exploded.selectExpr(*_WINDOW, "start_idx - n_train + pos AS idx", "col.*")


def get_horizon_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual prices in each window's forecast horizon."""
    exploded = windows.horizon_windows(_load_window_frames(spark, data_dir)).selectExpr(
        "*", "posexplode(horizon)"
    )
    return exploded.selectExpr(*_WINDOW, "start_idx + pos AS idx", "col AS actual")


def compute_window_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each horizon's start index, length and two causal (no lookahead) seed prices."""
    seeded = windows.window_seeds(
        windows.horizon_windows(_load_window_frames(spark, data_dir)), "causal"
    )
    return seeded.select(*_WINDOW, "start_idx", "steps", "q0", "q1")


def fit_ar2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each window's AR(2) coefficients by ordinary least squares."""
    return two_lag.fit_frames(_load_window_frames(spark, data_dir), "ols").select(
        *_WINDOW, "phi1", "phi2"
    )


def compute_residual_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the means and centred sums used in each window's residual regression."""
    residuals = two_lag.ar2_residuals(
        two_lag.fit_frames(_load_window_frames(spark, data_dir))
    )
    return two_lag.residual_moments(residuals).select(
        *_WINDOW, "n_train", "mean_y", "mean_e", "sye", "see"
    )


def adjust_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the bar history, including each forecast's adjusted value and implied error."""
    forecasts = two_lag.walk_forward(load_series(spark, data_dir), adjust=True)
    return forecasts.select(
        *_WINDOW, "idx", "actual", "forecast", "adjusted", "implied_error"
    )


def write_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bar history's causal forecasts to Parquet, partitioned by symbol."""
    forecasts = two_lag.walk_forward(load_series(spark, data_dir), seed="causal")
    return _round_trip_parquet(
        forecasts.select("symbol", "idx", "ts", "actual", "forecast"),
        writers.write_forecasts,
    )


def concat_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the forecasts from lookahead and causal seeds, sorted by symbol and position."""
    prices = load_series(spark, data_dir)
    forecasts_per_seed = (
        two_lag.walk_forward(prices, seed=seed).selectExpr(
            "symbol", "idx", f"'{seed}' AS seed", "forecast"
        )
        for seed in ("lookahead", "causal")
    )
    return two_lag.sort_forecasts(two_lag.concat_forecasts(*forecasts_per_seed))
