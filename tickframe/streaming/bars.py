"""Streaming jobs that maintain bars. Late records update their bar, with no limit on lateness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from tickframe import schemas
from tickframe.functions.clock import SECOND, floor_time
from tickframe.jobs.bar_stores import TRADE_BAR_TABLES, merge_trades
from tickframe.operators.bars import (
    BAR_COLUMNS,
    BAR_KEY,
    ID_ORDER,
    latest_per_key,
    second_bars,
)
from tickframe.operators.cleaning import filter_valid_ticks, filter_valid_trades
from tickframe.operators.market_index import LEVEL_FOLD, tick_runs
from tickframe.operators.universe import restrict_to_universe
from tickframe.runtime import cached
from tickframe.sources.store import (
    TIME_SLOT_SCHEMA,
    Snapshot,
    TableSpec,
    collect_time_slots,
    add_time_slot_columns,
)
from tickframe.streaming.base import StoredStream


class MinuteBarStream(StoredStream):
    """Maintain minute bars for the given symbols."""

    tables = TRADE_BAR_TABLES

    def __init__(self, spark: SparkSession, root: str, symbols: DataFrame) -> None:
        super().__init__(spark, root)
        self.symbols = symbols

    def prepare(self, trades: DataFrame) -> DataFrame:
        return restrict_to_universe(trades, self.symbols)

    def apply(self, batch: DataFrame, snapshot: Snapshot) -> None:
        merge_trades(snapshot, batch)

    def result(self) -> DataFrame:
        return self.store.read("bars").select(*BAR_COLUMNS, "n_trades")


def _get_latest_revisions(bars: DataFrame) -> DataFrame:
    order_cols = ["revision", *ID_ORDER, "volume", "index_value"]
    return latest_per_key(bars, [*BAR_KEY, "slot", "trade_date"], order_cols)


class EnrichedBarStream(StoredStream):
    """Aggregate trades into one-second bars and enrich them with the index level.

    Trades and ticks may arrive in either order: a bar is stored with a null index level until a
    matching tick arrives. Each batch recomputes the bars for seconds where it has a trade or tick.
    """

    tables = {
        "ticks": TableSpec(
            f"{schemas.INDEX_TICKS}, n_ticks bigint, {TIME_SLOT_SCHEMA}",
            "trade_date",
            LEVEL_FOLD.merge_runs,
        ),
        "bars": TableSpec(
            f"{schemas.BARS}, index_value double, revision int, {TIME_SLOT_SCHEMA}",
            "trade_date",
            _get_latest_revisions,
        ),
    }

    def prepare(self, trades: DataFrame, ticks: DataFrame) -> DataFrame:
        trades = filter_valid_trades(trades).select(*BAR_COLUMNS)
        return trades.unionByName(filter_valid_ticks(ticks), allowMissingColumns=True)

    def apply(self, batch: DataFrame, snapshot: Snapshot) -> None:
        is_trade = isnotnull("trade_id")
        second_ts = floor_time("ts", SECOND).alias("ts")
        # Filters are not pushed down to a micro-batch's files; cache to avoid rescanning both streams.
        with cached(batch), cached(batch.select(second_ts).distinct()) as seconds:
            snapshot.append(
                "ticks", add_time_slot_columns(tick_runs(batch.filter(~is_trade)))
            )
            time_slots = collect_time_slots(add_time_slot_columns(seconds))
            ticks, stored_bars = (
                snapshot.read_near(name, seconds, places=time_slots).join(
                    seconds, "ts", "left_semi"
                )
                for name in ("ticks", "bars")
            )
            # A stored bar can be re-aggregated with new trades as if it were a single large trade.
            trades = stored_bars.select(*BAR_COLUMNS).union(
                batch.filter(is_trade).select(*BAR_COLUMNS)
            )
            enriched = second_bars(trades).join(LEVEL_FOLD.average(ticks), "ts", "left")
            snapshot.append(
                "bars",
                add_time_slot_columns(enriched).withColumn(
                    "revision", lit(snapshot.number)
                ),
            )

    def result(self) -> DataFrame:
        matched_bars = self.store.read("bars").filter(isnotnull("index_value"))
        return matched_bars.select(*BAR_COLUMNS, "index_value")
