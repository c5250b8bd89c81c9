"""Rolling forecasts over a stream of minute bars."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tickframe import schemas
from tickframe.forecasting.two_lag import walk_forward
from tickframe.forecasting.windows import WindowConfig
from tickframe.functions.clock import to_day, format_month, week_start
from tickframe.operators.bars import BAR_KEY, ID_ORDER, latest_per_key
from tickframe.operators.cleaning import filter_valid_bars
from tickframe.runtime import cached, checkpoint
from tickframe.sources.store import Snapshot, TableSpec
from tickframe.streaming.base import StoredStream

_SYMBOL_DAY_KEY = ["symbol", "trade_date"]


def _get_latest_bars(bars: DataFrame) -> DataFrame:
    return latest_per_key(bars, [*BAR_KEY, "trade_date", "week"])


def _get_daily_bar_counts(days: DataFrame) -> DataFrame:
    return days.groupBy(*_SYMBOL_DAY_KEY, "month").agg(F.max("n_bars").alias("n_bars"))


def _get_latest_forecasts(forecasts: DataFrame) -> DataFrame:
    # Bars are never deleted, so a stale forecast is always superseded by one with the same key.
    return latest_per_key(
        forecasts, [*BAR_KEY, "week"], ["revision", "idx", "actual", "forecast"]
    )


def _read_bars_for_symbol_days(snapshot: Snapshot, symbol_days: DataFrame) -> DataFrame:
    """Read the current bars for ``symbol_days``. Parquet statistics prune other days in each week."""
    days = (
        symbol_days.select("trade_date", week_start("trade_date")).distinct().collect()
    )
    bars = snapshot.read("bars", (str(week) for _, week in days))
    filtered_bars = bars.filter(col("trade_date").isin([day for day, _ in days]))
    return filtered_bars.join(symbol_days, _SYMBOL_DAY_KEY, "left_semi")


class ForecastStream(StoredStream):
    """Update forecasts incrementally as late and revised bars shift row indices in a series.

    A bar only affects forecasts at or after its own index. Each batch therefore recomputes a symbol
    from its earliest updated bar, whose index is derived from a small table of daily bar counts.
    """

    tables = {
        "bars": TableSpec(
            "symbol string, ts timestamp_ntz, trade_id bigint, price double, "
            "trade_date date, week date",
            "week",
            _get_latest_bars,
        ),
        "days": TableSpec(
            "symbol string, trade_date date, n_bars bigint, month string",
            "month",
            _get_daily_bar_counts,
        ),
        "forecasts": TableSpec(
            f"{schemas.FORECASTS}, revision int, week date",
            "week",
            _get_latest_forecasts,
        ),
    }

    def __init__(
        self, spark: SparkSession, root: str, windows: WindowConfig = WindowConfig()
    ) -> None:
        super().__init__(spark, root)
        self.windows = windows

    def prepare(self, bars: DataFrame) -> DataFrame:
        date_cols = {"trade_date": to_day("ts"), "week": week_start("ts")}
        return (
            filter_valid_bars(bars).select(*BAR_KEY, *ID_ORDER).withColumns(date_cols)
        )

    def _days_to_redo(self, days: DataFrame, updated_symbols: DataFrame) -> DataFrame:
        """Return each symbol's days from its earliest update onward, plus the required lookback."""
        symbol_window = Window.partitionBy("symbol")
        prior_bar_count = expr("IF(trade_date < date(first_touched), n_bars, 0)")
        index_cols = {
            "stop_idx": F.sum("n_bars").over(symbol_window.orderBy("trade_date")),
            "needed_idx": F.sum(prior_bar_count).over(symbol_window)
            - self.windows.context,
        }
        return (
            days.join(updated_symbols, "symbol")
            .withColumns(index_cols)
            .filter(col("stop_idx") > col("needed_idx"))
            .select(
                *_SYMBOL_DAY_KEY, (col("stop_idx") - col("n_bars")).alias("day_idx")
            )
        )

    def apply(self, batch: DataFrame, snapshot: Snapshot) -> None:
        with cached(_get_latest_bars(batch)) as new_bars:
            snapshot.append("bars", new_bars)
            updated_day_bars = _read_bars_for_symbol_days(
                snapshot, new_bars.select(*_SYMBOL_DAY_KEY).distinct()
            )
            daily_counts = updated_day_bars.groupBy(*_SYMBOL_DAY_KEY).agg(
                count("*").alias("n_bars")
            )
            snapshot.append(
                "days", daily_counts.withColumn("month", format_month("trade_date"))
            )

            updated_symbols = new_bars.groupBy("symbol").agg(
                F.min("ts").alias("first_touched")
            )
            recompute_days = checkpoint(
                self._days_to_redo(snapshot.read("days"), updated_symbols)
            )
            start_indices = recompute_days.groupBy("symbol").agg(
                F.min("day_idx").alias("start_idx")
            )
            forecasts = (
                walk_forward(
                    _read_bars_for_symbol_days(snapshot, recompute_days),
                    self.windows,
                    starts=start_indices,
                )
                .join(updated_symbols, "symbol")
                .filter("ts >= first_touched")
                .withColumns(
                    {"week": week_start("ts"), "revision": lit(snapshot.number)}
                )
            )
            snapshot.append("forecasts", forecasts)

    def result(self) -> DataFrame:
        return self.store.read("forecasts").drop("revision", "week")
