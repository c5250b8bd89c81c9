"""Validation, deduplication and data quality reporting for the typed feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, isnull, lit

from tickframe.functions.clock import MINUTE, to_day, duration, floor_time
from tickframe.functions.columns import is_positive, alias_columns
from tickframe.operators.bars import latest_per_key


def _has_required_keys() -> Column:
    return expr("trade_id IS NOT NULL AND symbol IS NOT NULL AND ts IS NOT NULL")


def _has_valid_price() -> Column:
    return _has_required_keys() & is_positive("price")


def _is_valid_trade() -> Column:
    return _has_valid_price() & is_positive("volume")


def _is_false_or_null(condition: Column) -> Column:
    return ~coalesce(condition, lit(False))


def arrived_after_trade_date() -> Column:
    """Return whether a trade was received after its trade date."""
    return to_day("received_at") > to_day("ts")


def filter_valid_trades(trades: DataFrame) -> DataFrame:
    """Return trades with an id, a symbol, a timestamp, and a finite, positive price and volume."""
    return trades.filter(_is_valid_trade())


def filter_invalid_trades(trades: DataFrame) -> DataFrame:
    """Return the rows rejected by :func:`filter_valid_trades`."""
    return trades.filter(_is_false_or_null(_is_valid_trade()))


def filter_valid_bars(bars: DataFrame) -> DataFrame:
    """Return bars with an id, a symbol, a timestamp and a finite, positive price.

    Timestamps are truncated to the minute.
    """
    return bars.filter(_has_valid_price()).withColumn("ts", floor_time("ts", MINUTE))


def filter_invalid_bars(bars: DataFrame) -> DataFrame:
    """Return the rows rejected by :func:`filter_valid_bars`."""
    return bars.filter(_is_false_or_null(_has_valid_price()))


def filter_valid_ticks(ticks: DataFrame) -> DataFrame:
    """Return index ticks with a timestamp and a finite, positive index value."""
    return ticks.filter(col("ts").isNotNull() & is_positive("index_value"))


def deduplicate_trades(trades: DataFrame) -> DataFrame:
    """Return the most recently received row per symbol, trade date and trade id.

    ``n_deliveries`` counts the input rows per key, and ``conflicting`` flags whether they differ.
    """
    value_cols = ("ts", "price", "volume")
    latest_trades = latest_per_key(
        trades.withColumn("trade_date", to_day("ts")),
        ["trade_id", "symbol", "trade_date"],
        ["received_at", *value_cols],
        n_deliveries=count("*"),
        conflicting=expr(
            " OR ".join(f"min({name}) != max({name})" for name in value_cols)
        ),
    )
    return latest_trades.select(
        "symbol", "trade_date", "trade_id", *value_cols, "n_deliveries", "conflicting"
    )


def quality_report(trades: DataFrame, late_after_seconds: int = 60) -> DataFrame:
    """Count nulls, invalid numbers, malformed symbols, late rows and duplicates per received date.

    A day's duplicate count is its rows with complete keys minus the trades first received that day.
    This takes two aggregations and avoids ranking a trade's duplicates, which may be very numerous.
    """
    received_date = to_day("received_at").alias("received_date")
    has_keys = _has_required_keys()
    flags = {
        "n_rows": lit(True),
        "n_missing": ~has_keys | isnull("price") | isnull("volume"),
        "n_bad_number": ~is_positive("price") | ~is_positive("volume"),
        "n_odd_symbol": ~col("symbol").rlike(r"\A[A-Z0-9&-]*\z"),
        "n_late": col("received_at") > col("ts") + duration(late_after_seconds),
        "n_identifiable": has_keys,
    }
    counts = trades.groupBy(received_date).agg(
        *alias_columns({n: count_if(f) for n, f in flags.items()})
    )
    first_seen_counts = (
        trades.filter(has_keys)
        .groupBy("trade_id", "symbol", to_day("ts"))
        .agg(F.min("received_at").alias("received_at"))
        .groupBy(received_date)
        .agg(count("*").alias("n_originals"))
    )
    return (
        counts.join(first_seen_counts, "received_date", "left")
        .withColumn(
            "n_repeats", col("n_identifiable") - coalesce("n_originals", lit(0))
        )
        .drop("n_identifiable", "n_originals")
    )
