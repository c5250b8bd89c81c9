"""Trading activity: volume profiles, market segments, price spikes and sessionization (spells)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, sort_array, struct, when

from tickframe.functions.clock import (
    DAY,
    MINUTE,
    format_time,
    to_day,
    duration,
    period_number,
    period_start,
)
from tickframe.functions.columns import alias_columns
from tickframe.functions.fragments import evaluate_once, array_slice
from tickframe.operators.bars import TRADE_ORDER, activity_aggs, vwap
from tickframe.operators.ordering import number_rows

SPELL_GAP_SECONDS = 5 * MINUTE


def volume_profile(trades: DataFrame) -> DataFrame:
    """Sum volume over all days per symbol and minute of day, with share and cumulative share."""
    window = Window.partitionBy("symbol")
    total_volume = F.sum("volume").over(window)
    return (
        trades.groupBy(period_number("ts", MINUTE).alias("minute"), "symbol")
        .agg(F.sum("volume").alias("volume"))
        .groupBy("symbol", (col("minute") % (DAY // MINUTE)).alias("slot"))
        .agg(F.sum("volume").alias("volume"), count("*").alias("n_days"))
        .withColumn("time", period_start("slot", MINUTE))
        .select(
            "symbol",
            format_time("time").alias("minute_of_day"),
            "volume",
            "n_days",
            (col("volume") / total_volume).alias("volume_share"),
            (F.sum("volume").over(window.orderBy("slot")) / total_volume).alias(
                "cumulative_share"
            ),
        )
    )


def market_segment_shares(trades: DataFrame) -> DataFrame:
    """Compute trade totals and volume share per symbol, day and market segment (``series``)."""
    segment = when(col("series") != "", col("series")).otherwise("unknown")
    day_volume = F.sum("volume").over(Window.partitionBy("symbol", "trade_date"))
    return (
        trades.groupBy(
            "symbol", to_day("ts").alias("trade_date"), segment.alias("series")
        )
        .agg(
            count("*").alias("n_trades"),
            F.sum("volume").alias("volume"),
            vwap().alias("vwap"),
        )
        .withColumn("volume_share", col("volume") / day_volume)
    )


def price_spikes(
    trades: DataFrame, lookback: int = 21, tolerance: float = 0.03
) -> DataFrame:
    """Return trades whose relative deviation from the rolling median price exceeds ``tolerance``.

    The median covers the symbol's previous ``lookback`` trades on the same day. To avoid skew,
    trades are numbered and split into overlapping chunks, so that even a burst in one symbol and
    one second is distributed across tasks.
    """
    if lookback < 3 or lookback % 2 == 0:
        raise ValueError(
            "lookback must be an odd number from 3, so that there is a middle price"
        )
    columns = ["symbol", *TRADE_ORDER]
    deduplicated = trades.select(*columns).distinct()
    numbered = number_rows(
        deduplicated, columns, "row_no", expected_rows=trades.count()
    )
    chunk_size = 16 * lookback
    chunk_ids = (
        f"sequence(row_no div {chunk_size}, (row_no + {lookback}) div {chunk_size})"
    )
    sorted_trades = sort_array(collect_list(struct(*TRADE_ORDER)))
    lookback_prices = array_slice("prices", f"pos - {lookback}", "pos")

    def deviates_from(reference_price: str) -> str:
        return f"abs(price - {reference_price}) > {tolerance}D * {reference_price}"

    # A price near both the min and the max is near the median, so prefiltering skips most sorts.
    return (
        numbered.selectExpr("*", f"explode({chunk_ids}) AS stretch")
        .groupBy("stretch", "symbol", to_day("ts"))
        .agg(sorted_trades.alias("trades"), sorted_trades["price"].alias("prices"))
        .selectExpr("symbol", "prices", "posexplode_outer(trades) AS (pos, trade)")
        .filter(f"pos >= {lookback}")
        .selectExpr("symbol", "trade.*", f"{lookback_prices} AS earlier")
        .filter(
            f"{deviates_from('array_min(earlier)')} OR {deviates_from('array_max(earlier)')}"
        )
        .selectExpr(
            *columns,
            evaluate_once(median_price=f"sort_array(earlier)[{lookback // 2}]"),
        )
        .filter(deviates_from("median_price"))
        .selectExpr("*", "price / median_price - 1 AS deviation")
    )


def aggregate_partial_spells(
    trades: DataFrame, pause: int = SPELL_GAP_SECONDS
) -> DataFrame:
    """Pre-aggregate trades per symbol into ``pause``-second buckets, too short to span spells."""
    buckets = trades.groupBy(
        "symbol",
        to_day("ts").alias("trade_date"),
        period_number("ts", pause).alias("slot"),
    )
    return buckets.agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        *alias_columns(activity_aggs()),
    ).drop("slot")


def _merge_partial_spells(
    pieces: DataFrame, keys: Sequence[str], pause: int
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("start_ts", "end_ts")
    cutoff = F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + duration(pause)
    new_spell_start = when(col("start_ts") <= cutoff, None).otherwise(col("start_ts"))
    return (
        pieces.withColumn("opens_at", new_spell_start)
        .withColumn("start_ts", F.max("opens_at").over(window))
        .groupBy(*keys, "start_ts")
        .agg(
            F.max("end_ts").alias("end_ts"),
            F.sum("n_trades").alias("n_trades"),
            F.sum("volume").alias("volume"),
        )
    )


def spells_within_days(pieces: DataFrame, pause: int = SPELL_GAP_SECONDS) -> DataFrame:
    """Merge a day's partial or full spells that overlap or are at most ``pause`` seconds apart."""
    return _merge_partial_spells(pieces, ["symbol", "trade_date"], pause)


def merge_spells_across_days(
    daily_spells: DataFrame, pause: int = SPELL_GAP_SECONDS
) -> DataFrame:
    """Merge spells that continue across midnight.

    Only spells within ``pause`` seconds of midnight (at most two per symbol and day) share a window
    partition with those of other days.
    """
    margin = f"INTERVAL {pause} SECONDS"
    is_within_day = to_day(f"start_ts - {margin}") == to_day(f"end_ts + {margin}")
    marked = daily_spells.withColumn(
        "inside_day", when(is_within_day, col("trade_date"))
    )
    return _merge_partial_spells(marked, ["symbol", "inside_day"], pause).drop(
        "inside_day"
    )
