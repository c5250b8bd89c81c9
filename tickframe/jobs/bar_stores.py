"""Minute bar stores that support incremental updates. Each batch writes only the affected bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_date, when

from tickframe import schemas
from tickframe.functions.clock import to_day
from tickframe.functions.columns import is_positive
from tickframe.operators.bars import (
    BAR_COLUMNS,
    BAR_KEY,
    ID_ORDER,
    PRICE_FOLD,
    latest_per_key,
    minute_runs,
)
from tickframe.operators.cleaning import (
    arrived_after_trade_date,
    filter_invalid_bars,
    filter_valid_bars,
    filter_valid_trades,
)
from tickframe.runtime import cached
from tickframe.sources.store import (
    TIME_SLOT_SCHEMA,
    Snapshot,
    Store,
    TableSpec,
    add_time_slot_columns,
)

_DATED_BAR_KEY = (*BAR_KEY, "trade_date")


def _select_most_complete_bars(versions: DataFrame) -> DataFrame:
    return latest_per_key(
        versions, _DATED_BAR_KEY, ["n_trades", *ID_ORDER, "volume", "n_late"]
    )


# A late trade can sort anywhere within a bar, so each bar's ids and prices are stored as runs.
TRADE_BAR_TABLES = {
    "runs": TableSpec(
        f"{schemas.BARS}, n_trades bigint, n_late bigint, {TIME_SLOT_SCHEMA}",
        "trade_date",
        lambda runs: PRICE_FOLD.merge_runs(runs, "volume", "n_late"),
        sums=["volume"],
    ),
    "bars": TableSpec(
        f"{schemas.BARS}, n_trades bigint, n_late bigint, trade_date date",
        "trade_date",
        _select_most_complete_bars,
    ),
}


def merge_trades(tables: Snapshot, trades: DataFrame) -> None:
    """Append the valid ``trades`` to the ``runs`` table and upsert the affected ``bars``."""
    runs = minute_runs(
        filter_valid_trades(trades), n_late=count_if(arrived_after_trade_date())
    )
    with cached(add_time_slot_columns(runs)) as new_runs:
        # Read before appending so that the result excludes the new runs.
        existing_runs = tables.read_near("runs", new_runs, on=BAR_KEY)
        tables.append("runs", new_runs)
        bars = PRICE_FOLD.average(
            new_runs.unionByName(existing_runs), {"volume": F.sum, "n_late": F.sum}
        )
        tables.append("bars", bars.withColumn("trade_date", to_day("ts")))


class TradeBars:
    """Minute bars built incrementally from trades, equivalent to a full recompute."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.store = Store(spark, root, **TRADE_BAR_TABLES)

    def merge(self, trades: DataFrame, batch_id: str) -> None:
        """Merge trades into their bars. No-op if ``batch_id`` has already been applied."""
        if not self.store.has_applied(batch_id):
            with self.store.change(batch_id) as tables:
                merge_trades(tables, trades)

    def result(self) -> DataFrame:
        """Return the bars, with ``outcome`` showing the effect of trades that arrived after their day."""
        outcome = (
            when(col("n_late") == 0, "kept")
            .when(col("n_late") == col("n_trades"), "inserted")
            .otherwise("updated")
        )
        return self.store.read("bars").select(
            *BAR_COLUMNS, "n_trades", outcome.alias("outcome")
        )


def _deduplicate_bars(rivals: DataFrame) -> DataFrame:
    ranked = rivals.withColumn("seniority", -unix_date("load_date"))
    return latest_per_key(
        ranked, _DATED_BAR_KEY, [*ID_ORDER, "seniority", "volume", "load_date"]
    )


class LoadedBars:
    """The current bar per symbol and minute, deduplicated across overlapping or revised loads.

    Conflicts are resolved by highest id, then highest price, earliest load date and highest valid
    volume, so the result is independent of load order.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.store = Store(
            spark,
            root,
            bars=TableSpec(
                f"{schemas.BAR_HISTORY}, trade_date date",
                "trade_date",
                _deduplicate_bars,
            ),
            unusable=TableSpec(schemas.BAR_HISTORY),
        )

    def upsert(self, bars: DataFrame, load_id: str) -> None:
        """Upsert a batch of bars. No-op if ``load_id`` has already been applied."""
        if self.store.has_applied(load_id):
            return
        valid_bars = filter_valid_bars(bars).withColumns(
            {
                "volume": when(is_positive("volume"), col("volume")),
                "trade_date": to_day("ts"),
            }
        )
        with self.store.change(load_id) as tables:
            tables.append("bars", _deduplicate_bars(valid_bars))
            tables.append("unusable", filter_invalid_bars(bars))

    def result(self) -> DataFrame:
        """Return the current bars with their load dates."""
        return self.store.read("bars").select(*BAR_COLUMNS, "load_date")

    def on_disk(self) -> DataFrame:
        """Summarize all bar data files by symbol and day, including superseded rows."""
        stored_bars = self.store.spark.read.schema(schemas.BAR_HISTORY).parquet(
            f"{self.store.root}/bars", recursiveFileLookup=True
        )
        return stored_bars.groupBy("symbol", to_day("ts").alias("trade_date")).agg(
            count("*").alias("n_bars"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.max("trade_id").alias("max_trade_id"),
            F.sum("price").alias("price_sum"),
        )
