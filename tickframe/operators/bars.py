"""Aggregate trades into bars. Market segments are merged, and trades are not deduplicated.

Grouping keys start with the timestamp: Spark's sort compares the first key fastest, and the
timestamp has much higher cardinality than the symbol.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
)

from tickframe.functions.clock import DAY, MINUTE, SECOND, to_day, floor_time
from tickframe.functions.columns import clamped_weighted_mean, alias_columns, clamp
from tickframe.operators.ordering import number_rows, with_exclusive_cumsum
from tickframe.operators.pairwise import PairwiseFold

AverageMethod = Literal["pairwise", "mean"]
IdOrder = Literal["numeric", "lexical"]

BAR_KEY = ("ts", "symbol")
BAR_COLUMNS = ("symbol", "ts", "trade_id", "price", "volume")

# Trades are ordered by id within a bar, and by timestamp first across bars. Price breaks ties.
ID_ORDER = ("trade_id", "price")
TRADE_ORDER = ("ts", *ID_ORDER)

PRICE_FOLD = PairwiseFold(BAR_KEY, id="trade_id", value="price", count="n_trades")


def activity_aggs() -> dict[str, Column]:
    """Return aggregate expressions for the ``volume`` and ``n_trades`` of a group of trades."""
    return {"volume": F.sum("volume"), "n_trades": count("*")}


def vwap() -> Column:
    """Return an aggregate expression for the volume-weighted average price."""
    return clamped_weighted_mean("price", "volume")


def _truncate_ts(trades: DataFrame, period: int) -> DataFrame:
    return trades.withColumn("ts", floor_time("ts", period))


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str] = BAR_KEY,
    order: Sequence[str] = ID_ORDER,
    **totals: Column,
) -> DataFrame:
    """Return the ``order`` columns of each key's last-sorting row, and ``totals`` over its rows.

    Uses an aggregation rather than a ranking window, so duplicates are combined before the shuffle.
    """
    latest = F.max(struct(*order)).alias("latest")
    return (
        rows.groupBy(*keys)
        .agg(latest, *alias_columns(totals))
        .select(*keys, "latest.*", *totals)
    )


def second_bars(trades: DataFrame, id_order: IdOrder = "numeric") -> DataFrame:
    """Return the highest trade id, its price, the volume and the trade count per symbol and second.

    ``lexical`` compares ids as strings, using ``id_text`` if present, so 9 sorts after 10.
    """
    if id_order not in ("numeric", "lexical"):
        raise ValueError(f"id_order must be 'numeric' or 'lexical', not {id_order!r}")
    if "id_text" not in trades.columns:
        trades = trades.withColumn("id_text", col("trade_id").cast("string"))
    order = ID_ORDER if id_order == "numeric" else ("id_text", *ID_ORDER)
    bars = latest_per_key(
        _truncate_ts(trades, SECOND), BAR_KEY, order, **activity_aggs()
    )
    return bars.select(*BAR_COLUMNS, "n_trades")


def minute_close(trades: DataFrame) -> DataFrame:
    """Return the highest trade id and its price per symbol and minute."""
    return latest_per_key(_truncate_ts(trades, MINUTE)).select(
        "symbol", "ts", "trade_id", "price"
    )


def minute_runs(trades: DataFrame, **sums: Column) -> DataFrame:
    """Aggregate ``n_trades``, ``volume`` and ``sums`` per symbol, minute, trade id and price."""
    return PRICE_FOLD.runs(_truncate_ts(trades, MINUTE), volume=F.sum("volume"), **sums)


def minute_bars(trades: DataFrame, method: AverageMethod = "pairwise") -> DataFrame:
    """Return the highest trade id, average price, volume and trade count per symbol and minute.

    ``pairwise`` averages in id order, so 100, 102 and 108 give 104.5; ``mean`` gives 103.33.
    """
    if method == "pairwise":
        bars = PRICE_FOLD.average(minute_runs(trades), {"volume": F.sum})
    elif method == "mean":
        aggs = {
            "trade_id": F.max("trade_id"),
            "price": clamped_weighted_mean("price"),
            **activity_aggs(),
        }
        bars = _truncate_ts(trades, MINUTE).groupBy(*BAR_KEY).agg(*alias_columns(aggs))
    else:
        raise ValueError(f"method must be 'pairwise' or 'mean', not {method!r}")
    return bars.select(*BAR_COLUMNS, "n_trades")


def compare_minute_prices(trades: DataFrame) -> DataFrame:
    """Return the pairwise, arithmetic and volume-weighted average price of each minute bar."""
    price = col("price")
    runs = minute_runs(
        trades, total=F.sum(price), turnover=F.sum(price * col("volume"))
    )
    aggs = {
        "volume": F.sum,
        "total": F.sum,
        "turnover": F.sum,
        "low": F.min,
        "high": F.max,
    }
    return PRICE_FOLD.average(
        runs.withColumns({"low": price, "high": price}), aggs
    ).select(
        "symbol",
        "ts",
        "n_trades",
        price.alias("pairwise_price"),
        clamp("total / n_trades", "low", "high").alias("mean_price"),
        clamp("try_divide(turnover, volume)", "low", "high").alias("vwap"),
    )


def _ohlcv_aggs() -> dict[str, Column]:
    trade = struct(*TRADE_ORDER)
    return {
        "open_price": F.min(trade)["price"],
        "high_price": F.max("price"),
        "low_price": F.min("price"),
        "close_price": F.max(trade)["price"],
        **activity_aggs(),
    }


def interval_bars(
    trades: DataFrame, intervals: Sequence[int] = (1, 5, 15, 60)
) -> DataFrame:
    """Build OHLCV bars for each of the ``intervals``, given in minutes.

    Trades are read and shuffled once into minute bars, which are rolled up per day and interval.
    """
    if any(interval < 1 or DAY % (interval * MINUTE) for interval in intervals):
        raise ValueError("bar lengths must divide a day into whole intervals")
    bar_start = floor_time("minute", f"bar_minutes * {MINUTE}")
    return (
        trades.groupBy(floor_time("ts", MINUTE).alias("minute"), "symbol")
        .agg(*alias_columns(_ohlcv_aggs()))
        .withColumn("day", to_day("minute"))
        .repartition("symbol", "day")
        .withColumn("bar_minutes", explode(lit(sorted(set(intervals)))))
        .groupBy("day", "bar_minutes", "symbol", bar_start.alias("ts"))
        .agg(
            min_by("open_price", "minute").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            max_by("close_price", "minute").alias("close_price"),
            F.sum("volume").alias("volume"),
            F.sum("n_trades").alias("n_trades"),
        )
        .drop("day")
    )


def daily_bars(trades: DataFrame) -> DataFrame:
    """Build one bar per symbol and trading day, with its return since the previous close."""
    symbol_window = Window.partitionBy("symbol").orderBy("trade_date")
    return (
        trades.groupBy("symbol", to_day("ts").alias("trade_date"))
        .agg(*alias_columns(_ohlcv_aggs()), vwap().alias("vwap"))
        .withColumn("prev_close", lag("close_price").over(symbol_window))
        .withColumn("day_return", try_divide("close_price", "prev_close") - 1)
    )


def volume_bars(trades: DataFrame, bar_volume: float = 10_000) -> DataFrame:
    """Build bars of about ``bar_volume`` shares per symbol and day, without splitting a trade."""
    keys = ["symbol", "trade_date"]
    dated_trades = trades.select(
        "symbol", to_day("ts").alias("trade_date"), *TRADE_ORDER, "volume"
    )
    cumulative = with_exclusive_cumsum(
        dated_trades, keys, [*TRADE_ORDER, "volume"], "volume", "traded_before"
    )
    last_trade = F.max(struct(*TRADE_ORDER))
    return cumulative.groupBy(
        *keys, floor(col("traded_before") / bar_volume).alias("bar_no")
    ).agg(
        F.min("ts").alias("start_ts"),
        last_trade["ts"].alias("end_ts"),
        last_trade["price"].alias("close_price"),
        *alias_columns(activity_aggs()),
    )


def sort_bars(bars: DataFrame, expected_rows: int | None = None) -> DataFrame:
    """Sort bars globally by date, symbol and timestamp, and add a zero-based ``row_no``.

    Pass ``expected_rows``, an upper estimate of the number of bars, to avoid counting them.
    """
    dated_bars = bars.withColumn("trade_date", to_day("ts"))
    return number_rows(
        dated_bars, ["trade_date", "symbol", "ts"], "row_no", expected_rows
    )
