"""Distributions and distinct counts over the whole archive, using bounded, mergeable sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    when,
)

from tickframe.functions.clock import to_day, format_month, period_number
from tickframe.operators.ordering import top_per_key

# The relative rank error of a quantile is at most about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# 2**14 HyperLogLog buckets take 8 KB at most and have a standard error of 0.8%.
SKETCH_BITS = 14


def percentiles(column: Column | str, percents: Sequence[int]) -> list[Column]:
    """Build ``p<percent>`` aggregates sharing one quantile sketch. Results are observed values."""
    fractions = [percent / 100 for percent in percents]
    quantiles = percentile_approx(column, fractions, QUANTILE_ACCURACY)
    return [quantiles[i].alias(f"p{percent}") for i, percent in enumerate(percents)]


def trade_size_quantiles(
    trades: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute the trade count and approximate trade size percentiles per symbol."""
    return trades.groupBy("symbol").agg(
        count("*").alias("n_trades"), *percentiles("volume", percents)
    )


def daily_second_sketches(trades: DataFrame) -> DataFrame:
    """Compute the trade count and an HLL sketch of seconds with a trade, per symbol and day."""
    sketches = trades.groupBy("symbol", to_day("ts").alias("trade_date")).agg(
        count("*").alias("n_trades"),
        hll_sketch_agg(period_number("ts"), SKETCH_BITS).alias("seconds"),
    )
    return sketches.withColumn("trade_month", format_month("trade_date"))


def monthly_active_seconds(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate monthly seconds with a trade, per symbol and market-wide."""
    is_market = grouping("symbol") == 1
    return (
        sketches.groupingSets(
            [["trade_month", "symbol"], ["trade_month"]], "trade_month", "symbol"
        )
        .agg(
            when(is_market, "market").otherwise("symbol").alias("scope"),
            F.sum("n_trades").alias("n_trades"),
            hll_sketch_estimate(hll_union_agg("seconds")).alias("active_seconds"),
        )
        .fillna({"symbol": ""})
        .select("scope", "symbol", "trade_month", "n_trades", "active_seconds")
    )


def frequent_prices(trades: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the prices that account for at least ``min_share`` of each symbol's trades.

    Prices are multiples of the tick size, so exact counts reduce the data before the shuffle as
    well as a sketch would. At most ``1 / min_share`` prices can qualify, which bounds the join.
    """
    counts = trades.groupBy("symbol", "price").agg(count("*").alias("est_trades"))
    totals = counts.groupBy("symbol").agg(F.sum("est_trades").alias("n_trades"))
    return (
        top_per_key(
            counts, ["symbol"], [desc("est_trades"), "price"], math.ceil(1 / min_share)
        )
        .join(totals, "symbol")
        .filter(col("est_trades") / col("n_trades") >= min_share)
        .select("symbol", "price", "n_trades", "est_trades")
    )
