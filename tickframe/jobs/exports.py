"""Export typed market data in the layouts required by downstream consumers."""

from pyspark.sql import DataFrame

from tickframe.jobs.screening import write_report
from tickframe.operators.bars import latest_per_key, sort_bars
from tickframe.operators.cleaning import (
    deduplicate_trades,
    filter_invalid_trades,
    filter_valid_bars,
    filter_valid_trades,
)
from tickframe.operators.sketches import daily_second_sketches
from tickframe.operators.universe import most_traded_per_month
from tickframe.runtime import checkpoint
from tickframe.sources.filesystem import require_absent
from tickframe.sources.writers import (
    write_company_trades,
    write_symbol_lists,
    write_table,
)


def export_company_trades(trades: DataFrame, output_root: str) -> DataFrame:
    """Write deduplicated trades, partitioned by symbol and sorted by time, and return the table.

    Invalid rows are written to the ``unusable`` report.
    """
    require_absent(trades.sparkSession, output_root)
    exported_trades = write_company_trades(
        deduplicate_trades(filter_valid_trades(trades)), output_root
    )
    write_report(filter_invalid_trades(trades), output_root, "unusable")
    return exported_trades


def export_sorted_bars(bars: DataFrame, output_root: str) -> DataFrame:
    """Write deduplicated bars, globally sorted by date, symbol and minute in file name order."""
    spark = bars.sparkSession
    require_absent(spark, output_root)
    sorted_bars = sort_bars(
        latest_per_key(filter_valid_bars(bars)), expected_rows=bars.count()
    )
    sorted_bars = sorted_bars.select(
        "row_no", "trade_date", "symbol", "ts", "trade_id", "price"
    )
    sorted_bars.write.parquet(output_root)
    return spark.read.schema(sorted_bars.schema).parquet(output_root)


def export_liquid_lists(
    trades: DataFrame, output_root: str, size: int = 50
) -> DataFrame:
    """Write one file per month listing its most traded symbols, and return the ranking."""
    require_absent(trades.sparkSession, output_root)
    ranking = checkpoint(most_traded_per_month(filter_valid_trades(trades), size))
    write_symbol_lists(ranking, output_root, "trade_month")
    return ranking


def export_second_sketches(trades: DataFrame, output_root: str) -> DataFrame:
    """Write a sketch of the seconds with trades per symbol and day, and return the written table."""
    return write_table(
        daily_second_sketches(filter_valid_trades(trades)), output_root, "trade_month"
    )
