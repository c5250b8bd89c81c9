"""Intraday returns and realized volatility."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    lag,
    log,
    sequence,
    sqrt,
    when,
)

from tickframe.functions.clock import DAY, MINUTE, to_day, period_number
from tickframe.functions.columns import int_div

MINUTES_PER_DAY = DAY // MINUTE


def minute_returns(series: DataFrame) -> DataFrame:
    """Compute ``log_return`` for every bar that has a bar exactly one minute before it.

    ``minute`` and ``day`` are sequential period numbers. The window is partitioned by day, so the
    bar just before midnight is also copied into the next day's partition.
    """
    partition_days = sequence(
        int_div("minute", MINUTES_PER_DAY), int_div("minute + 1", MINUTES_PER_DAY)
    )
    window = Window.partitionBy("symbol", "day").orderBy("minute")
    is_consecutive = lag("minute").over(window) == col("minute") - 1
    log_return = when(is_consecutive, log(col("price") / lag("price").over(window)))
    return (
        series.withColumn("minute", period_number("ts", MINUTE))
        .withColumn("day", explode(partition_days))
        .select("symbol", "day", "minute", log_return.alias("log_return"))
        .filter(isnotnull("log_return"))
    )


def daily_volatility(closes: DataFrame) -> DataFrame:
    """Compute realized volatility and maximum drawdown per symbol and day from minute closes."""
    window = Window.partitionBy("symbol", "trade_date").orderBy("ts")
    bar_metrics = {
        "change": log(col("price") / lag("price").over(window)),
        "drawdown": 1 - col("price") / F.max("price").over(window),
    }
    return (
        closes.withColumn("trade_date", to_day("ts"))
        .withColumns(bar_metrics)
        .groupBy("symbol", "trade_date")
        .agg(
            count("change").alias("n_returns"),
            sqrt(F.sum(col("change") * col("change"))).alias("volatility"),
            F.max("drawdown").alias("max_drawdown"),
        )
        .filter(col("n_returns") > 0)
    )
