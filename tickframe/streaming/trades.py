"""Streaming jobs that ingest trades or track trading activity per symbol."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence

from tickframe import schemas
from tickframe.functions.clock import (
    MINUTE,
    to_day,
    duration,
    period_number,
    period_start,
)
from tickframe.functions.columns import alias_columns
from tickframe.operators.bars import BAR_COLUMNS, TRADE_ORDER, latest_per_key
from tickframe.operators.cleaning import filter_valid_trades
from tickframe.operators.trading import (
    aggregate_partial_spells,
    merge_spells_across_days,
    spells_within_days,
)
from tickframe.sources.layouts import parse_trade_lines
from tickframe.sources.readers import malformed, select_valid_rows
from tickframe.sources.store import (
    TIME_SLOT_SCHEMA,
    Snapshot,
    TableSpec,
    add_time_slot_columns,
)
from tickframe.streaming.base import StoredStream


class TradeFileStream(StoredStream):
    """Ingest daily trade files on arrival: add the trade date, validate and append the rows."""

    tables = {
        "trades": TableSpec(schemas.LOADED_TRADES, "trade_date"),
        "rejects": TableSpec(schemas.REJECTED_LINES),
    }

    def prepare(self, lines: DataFrame) -> DataFrame:
        return parse_trade_lines(lines).drop("id_text")

    def apply(self, batch: DataFrame, snapshot: Snapshot) -> None:
        snapshot.append("trades", select_valid_rows(batch))
        snapshot.append("rejects", malformed(batch))

    def result(self) -> DataFrame:
        """Aggregate the stored trades by trade date and symbol."""
        return (
            self.store.read("trades")
            .groupBy("trade_date", "symbol")
            .agg(
                count("*").alias("n_trades"),
                F.sum("volume").alias("volume"),
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
            )
        )


class UniqueTradeStream(StoredStream):
    """Deduplicate and store trades, regardless of how late a duplicate arrives.

    The deduplication key is symbol, timestamp, trade ID, price and volume.
    """

    tables = {"trades": TableSpec(f"{schemas.BARS}, {TIME_SLOT_SCHEMA}", "trade_date")}

    def prepare(self, trades: DataFrame) -> DataFrame:
        return add_time_slot_columns(filter_valid_trades(trades).select(*BAR_COLUMNS))

    def apply(self, batch: DataFrame, snapshot: Snapshot) -> None:
        stored_trades = snapshot.read_near("trades", batch)
        snapshot.append(
            "trades", batch.distinct().join(stored_trades, batch.columns, "left_anti")
        )

    def result(self) -> DataFrame:
        return self.store.read("trades").select(*BAR_COLUMNS)


def _get_latest_daily_stats(stats: DataFrame) -> DataFrame:
    daily_stats = latest_per_key(
        stats.withColumn("day", to_day("ts")),
        ["symbol", "day"],
        TRADE_ORDER,
        day_high=F.max("day_high"),
        day_low=F.min("day_low"),
        day_volume=F.sum("day_volume"),
    )
    return latest_per_key(
        daily_stats, ["symbol"], [*TRADE_ORDER, "day_high", "day_low", "day_volume"]
    )


class PriceBoardStream(StoredStream):
    """Maintain each symbol's latest trade, with the high, low and volume for that trade's day."""

    tables = {
        "board": TableSpec(
            "symbol string, ts timestamp_ntz, trade_id bigint, price double, "
            "day_high double, day_low double, day_volume double"
        )
    }

    def prepare(self, trades: DataFrame) -> DataFrame:
        stat_cols = {
            "day_high": col("price"),
            "day_low": col("price"),
            "day_volume": col("volume"),
        }
        return filter_valid_trades(trades).select(
            "symbol", *TRADE_ORDER, *alias_columns(stat_cols)
        )

    def apply(self, batch: DataFrame, snapshot: Snapshot) -> None:
        snapshot.replace(
            "board", _get_latest_daily_stats(snapshot.read("board").unionByName(batch))
        )

    def result(self) -> DataFrame:
        return self.store.read("board").withColumnRenamed("ts", "last_ts")


class TradingSpellStream(StoredStream):
    """Sessionize trades per symbol, starting a new session after a gap of over five minutes."""

    tables = {
        "spells": TableSpec(
            "symbol string, trade_date date, start_ts timestamp_ntz, end_ts timestamp_ntz, "
            "n_trades bigint, volume double",
            "trade_date",
            spells_within_days,
            sums=["volume"],
        )
    }

    def prepare(self, trades: DataFrame) -> DataFrame:
        return filter_valid_trades(trades).select("symbol", "ts", "volume")

    def apply(self, batch: DataFrame, snapshot: Snapshot) -> None:
        snapshot.append("spells", spells_within_days(aggregate_partial_spells(batch)))

    def result(self) -> DataFrame:
        return merge_spells_across_days(self.store.read("spells"))


def _sum_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    sums = {name: F.sum(name) for name in ("n_trades", "volume", "turnover")}
    return rows.groupBy(*keys).agg(*alias_columns(sums))


def _sum_by_minute(rows: DataFrame) -> DataFrame:
    return _sum_by_keys(rows, "minute_no", "symbol", "trade_date")


class SlidingVwapStream(StoredStream):
    """Compute each symbol's VWAP over a five-minute window that slides every minute.

    Trades that arrive over ten minutes late are routed to the ``late`` table instead. Only
    per-minute sums are stored, so files may arrive in any order; windows are aggregated on read.
    """

    window_minutes = 5
    patience_minutes = 10
    tables = {
        "minutes": TableSpec(
            "symbol string, minute_no bigint, n_trades bigint, volume double, turnover double, "
            "trade_date date",
            "trade_date",
            _sum_by_minute,
            sums=["volume", "turnover"],
        ),
        "late": TableSpec(f"{schemas.TRADES}, received_date date", "received_date"),
    }

    def prepare(self, trades: DataFrame) -> DataFrame:
        return filter_valid_trades(trades)

    def apply(self, batch: DataFrame, snapshot: Snapshot) -> None:
        is_late = col("received_at") > col("ts") + duration(
            self.patience_minutes * MINUTE
        )
        derived_cols = {
            "minute_no": period_number("ts", MINUTE),
            "trade_date": to_day("ts"),
            "n_trades": lit(1),
            "turnover": col("price") * col("volume"),
        }
        snapshot.append(
            "minutes", _sum_by_minute(batch.filter(~is_late).withColumns(derived_cols))
        )
        late_trades = batch.filter(is_late).withColumn(
            "received_date", to_day("received_at")
        )
        snapshot.append("late", late_trades)

    def result(self) -> DataFrame:
        window_starts = sequence(
            col("minute_no") - (self.window_minutes - 1), "minute_no"
        )
        windows = self.store.read("minutes").withColumn(
            "window_no", explode(window_starts)
        )
        return _sum_by_keys(windows, "window_no", "symbol").select(
            "symbol",
            period_start("window_no", MINUTE).alias("window_start"),
            "n_trades",
            "volume",
            (col("turnover") / col("volume")).alias("vwap"),
        )
