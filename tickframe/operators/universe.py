"""Clean symbol lists, filter by them, and derive them from trading activity."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_contains,
    bool_or,
    col,
    collect_list,
    count,
    desc,
    lit,
    regexp_replace,
    trunc,
    try_divide,
)

from tickframe.functions.clock import to_day, format_month
from tickframe.operators.ordering import top_per_key


def clean_symbols(symbols: DataFrame) -> DataFrame:
    """Trim spaces and control characters, then drop blanks and entries with a space or digit."""
    trimmed = regexp_replace("symbol", r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")
    return symbols.withColumn("symbol", trimmed).filter(
        col("symbol").rlike(r"\A[^ 0-9]+\z")
    )


def distinct_symbols(symbols: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Deduplicate symbols per key, counting their occurrences in ``n_entries``."""
    return symbols.groupBy(*keys, "symbol").agg(count("*").alias("n_entries"))


def count_spellings(symbols: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count the entries and distinct raw spellings of each cleaned symbol."""
    return (
        clean_symbols(distinct_symbols(symbols, keys))
        .groupBy(*keys, "symbol")
        .agg(F.sum("n_entries").alias("n_entries"), count("*").alias("n_spellings"))
    )


def select_symbols(df: DataFrame, symbols: Iterable[str]) -> DataFrame:
    """Filter to rows whose symbol exactly matches one of ``symbols``."""
    return df.filter(col("symbol").isin(list(symbols)))


def restrict_to_universe(df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Semi-join to ``symbols`` on the exact symbol, so duplicate entries do not duplicate rows.

    No join hint is set: Spark broadcasts the list if it is small enough, and shuffles otherwise.
    """
    return df.join(symbols.select("symbol"), "symbol", "left_semi")


def list_coverage(trades: DataFrame, **lists: DataFrame) -> DataFrame:
    """Return every traded or listed symbol with an ``in_<name>`` flag per list and trade totals."""
    entries = reduce(
        DataFrame.unionByName,
        (
            symbols.select("symbol", lit(name).alias("list"))
            for name, symbols in lists.items()
        ),
    )
    membership = (
        entries.filter(col("symbol") != "")
        .groupBy("symbol")
        .agg(*[bool_or(col("list") == name).alias(f"in_{name}") for name in lists])
    )
    trade_totals = trades.groupBy("symbol").agg(
        count("*").alias("n_trades"),
        F.sum("volume").alias("volume"),
        F.max("ts").alias("last_ts"),
    )
    return membership.join(trade_totals, "symbol", "full").fillna(False).fillna(0)


def most_traded_per_month(trades: DataFrame, top_n: int = 50) -> DataFrame:
    """Return each month's ``top_n`` symbols by turnover, flagging new entrants.

    ``is_new`` is null when the previous calendar month has no trades to compare with.
    """
    monthly = (
        trades.groupBy("symbol", to_day("ts").alias("day"))
        .agg(F.sum(col("price") * col("volume")).alias("turnover"))
        .groupBy(trunc("day", "month").alias("month"), "symbol")
        .agg(F.sum("turnover").alias("turnover"), count("*").alias("n_days"))
    )
    top_symbols = top_per_key(monthly, ["month"], [desc("turnover"), "symbol"], top_n)
    market_totals = monthly.groupBy(col("month").alias("market_month")).agg(
        F.sum("turnover").alias("market_turnover")
    )
    previous_top_symbols = top_symbols.groupBy(
        add_months("month", 1).alias("next_month")
    ).agg(collect_list("symbol").alias("previous_leaders"))
    # Null-safe joins add no filters to either side, so all three branches share one scan.
    return (
        top_symbols.join(market_totals, col("month").eqNullSafe(col("market_month")))
        .join(previous_top_symbols, col("month").eqNullSafe(col("next_month")), "left")
        .select(
            format_month("month").alias("trade_month"),
            "rank_no",
            "symbol",
            "turnover",
            try_divide("turnover", "market_turnover").alias("turnover_share"),
            "n_days",
            (~array_contains("previous_leaders", col("symbol"))).alias("is_new"),
        )
    )
