"""Forecast stores that support daily incremental appends or monthly partition overwrites."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, lit, size, trunc, zeroifnull

from tickframe import schemas
from tickframe.forecasting.two_lag import walk_forward
from tickframe.forecasting.windows import WindowConfig
from tickframe.functions.clock import to_day, in_months, format_month
from tickframe.operators.cleaning import filter_valid_bars
from tickframe.operators.series import last_bars, price_series
from tickframe.runtime import checkpoint
from tickframe.sources.store import Store, TableSpec


class GrowingForecasts:
    """Forecasts extended incrementally from new bars, equivalent to a full recompute.

    Each run also saves the last few bars of every symbol and their position as state. This lets
    the next run complete partial forecast horizons without reading the history.
    """

    def __init__(
        self, spark: SparkSession, root: str, windows: WindowConfig = WindowConfig()
    ) -> None:
        self.windows = windows
        self.store = Store(
            spark,
            root,
            forecasts=TableSpec(
                f"{schemas.FORECASTS}, run_no int, bar_month string", "bar_month"
            ),
            carry=TableSpec(
                "symbol string, n_bars bigint, last_ts timestamp_ntz, "
                "bars array<struct<ts: timestamp_ntz, price: double>>"
            ),
            skipped=TableSpec(f"{schemas.BAR_HISTORY}, run_no int", "run_no"),
        )

    def extend(self, bars: DataFrame, run_no: int) -> None:
        """Append forecasts for bars newer than their symbol's watermark (``last_ts``).

        Late, revised and duplicate bars are written to the ``skipped`` table.
        """
        label = f"run-{run_no}"
        if self.store.has_applied(label):
            return
        with self.store.change(label) as tables:
            state = tables.read("carry")
            start_indices = state.select(
                "symbol", (col("n_bars") - size("bars")).alias("start_idx")
            )
            watermarks = state.select(col("symbol").alias("known_symbol"), "last_ts")
            is_stale = expr("symbol = known_symbol AND ts <= last_ts")
            new_prices = price_series(
                filter_valid_bars(bars).join(watermarks, is_stale, "left_anti")
            )
            series = checkpoint(
                new_prices.unionByName(state.select("symbol", inline("bars")))
            )
            forecasts = (
                walk_forward(series, self.windows, starts=start_indices)
                .join(watermarks, is_stale, "left_anti")
                .withColumns({"run_no": lit(run_no), "bar_month": format_month("ts")})
            )
            tables.append("forecasts", forecasts)
            skipped_bars = filter_valid_bars(bars).join(
                watermarks, is_stale, "left_semi"
            )
            tables.append("skipped", skipped_bars.withColumn("run_no", lit(run_no)))
            tables.replace("carry", self._carry(series, start_indices))

    def _carry(self, series: DataFrame, start_indices: DataFrame) -> DataFrame:
        bar_counts = (
            series.groupBy("symbol").count().join(start_indices, "symbol", "left")
        )
        bar_counts = bar_counts.withColumn(
            "n_bars", col("count") + zeroifnull("start_idx")
        )
        return last_bars(series, self.windows.context).join(bar_counts, "symbol")

    def result(self) -> DataFrame:
        """Return the stored forecasts, each with the ``run_no`` that produced it."""
        return self.store.read("forecasts").drop("bar_month")


class MonthlyForecasts:
    """Forecasts partitioned by month, with each month treated as an independent series."""

    def __init__(
        self, spark: SparkSession, root: str, windows: WindowConfig = WindowConfig()
    ) -> None:
        self.windows = windows
        schema = "symbol string, bar_month string, idx bigint, actual double, forecast double"
        self.store = Store(spark, root, forecasts=TableSpec(schema, "bar_month"))

    def run(self, bars: DataFrame, months: Sequence[str] | None = None) -> None:
        """Forecast ``months`` (yyyy-MM; default all in ``bars``) and overwrite only those partitions."""
        if months is not None:
            bars = bars.filter(in_months("ts", months))
        series = price_series(filter_valid_bars(bars)).withColumn(
            "month", trunc(to_day("ts"), "month")
        )
        forecasts = walk_forward(series, self.windows, keys=["symbol", "month"])
        monthly_forecasts = forecasts.withColumn("bar_month", format_month("month"))
        with self.store.change("months") as tables:
            tables.replace("forecasts", monthly_forecasts, months or ())

    def months(self) -> list[str]:
        """Return the stored month partitions in sorted order."""
        return self.store.snapshot().partitions("forecasts")

    def result(self) -> DataFrame:
        """Return all forecasts, with ``row_no`` numbering each symbol's rows by month, then ``idx``."""
        forecasts = self.store.read("forecasts")
        month_window = Window.partitionBy("symbol").orderBy("bar_month")
        offset = F.sum(count("*")).over(month_window) - count("*") - F.min("idx")
        month_offsets = forecasts.groupBy("symbol", "bar_month").agg(
            offset.alias("shift")
        )
        row_no = col("idx") + col("shift")
        return forecasts.join(month_offsets, ["symbol", "bar_month"]).select(
            "symbol", "bar_month", "idx", row_no.alias("row_no"), "actual", "forecast"
        )
