"""Market index operators: per-second levels, joins to bars, feed outages, beta and breadth."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    explode,
    expr,
    first,
    lag,
    lead,
    sequence,
    signum,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tickframe.functions.clock import (
    DAY,
    MINUTE,
    SECOND,
    to_day,
    floor_time,
    period_number,
    period_start,
)
from tickframe.functions.columns import (
    log_return,
    clamped_weighted_mean,
    alias_columns,
    int_div,
    clamp,
)
from tickframe.functions.fragments import evaluate_once
from tickframe.operators.bars import (
    TRADE_ORDER,
    AverageMethod,
    activity_aggs,
    minute_close,
)
from tickframe.operators.pairwise import PairwiseFold
from tickframe.runtime import broadcast_if_small, checkpoint

LEVEL_FOLD = PairwiseFold(["ts"], id="seq", value="index_value", count="n_ticks")


def tick_runs(ticks: DataFrame, **sums: Column) -> DataFrame:
    """Collapse duplicate ticks within each second, aggregating ``n_ticks`` and ``sums``."""
    return LEVEL_FOLD.runs(ticks.withColumn("ts", floor_time("ts", SECOND)), **sums)


def compare_index_levels(ticks: DataFrame) -> DataFrame:
    """Return the tick count, pairwise average in ``seq`` order and mean for each second."""
    level = col("index_value")
    runs = tick_runs(ticks, total=F.sum(level)).withColumns(
        {"low": level, "high": level}
    )
    return LEVEL_FOLD.average(
        runs, {"total": F.sum, "low": F.min, "high": F.max}
    ).select(
        "ts",
        "n_ticks",
        level.alias("pairwise_value"),
        clamp("total / n_ticks", "low", "high").alias("mean_value"),
    )


def index_per_second(ticks: DataFrame, method: AverageMethod = "pairwise") -> DataFrame:
    """Aggregate ticks to one ``index_value`` for each second that has a tick."""
    if method == "pairwise":
        return LEVEL_FOLD.average(tick_runs(ticks)).select("ts", "index_value")
    if method == "mean":
        by_second = ticks.groupBy(floor_time("ts", SECOND).alias("ts"))
        return by_second.agg(clamped_weighted_mean("index_value").alias("index_value"))
    raise ValueError(f"method must be 'pairwise' or 'mean', not {method!r}")


def index_as_series(levels: DataFrame) -> DataFrame:
    """Convert index levels to a price series with the single symbol ``INDEX``."""
    return levels.selectExpr(
        evaluate_once(symbol="'INDEX'"), "ts", "index_value AS price"
    )


def index_minute_close(ticks: DataFrame) -> DataFrame:
    """Return each minute's last ``index_value``, ordered by timestamp and then arrival."""
    latest = F.max(struct("ts", "seq", "index_value"))
    by_minute = ticks.groupBy(floor_time("ts", MINUTE).alias("minute"))
    return by_minute.agg(latest["index_value"].alias("index_value")).withColumnRenamed(
        "minute", "ts"
    )


def attach_index(bars: DataFrame, levels: DataFrame) -> DataFrame:
    """Inner join index levels to bars on exact ``ts``, dropping unmatched bars."""
    return bars.join(levels, "ts").select(*bars.columns, "index_value")


def _explode_spans_to_bins(spans: DataFrame, bin_seconds: int) -> DataFrame:
    """Explode each ``first_second`` to ``last_second`` span into one row per overlapping bin."""
    bins = sequence(
        int_div("first_second", bin_seconds), int_div("last_second", bin_seconds)
    )
    return spans.withColumn("cell", explode(bins))


def _range_join(
    df: DataFrame, spans: DataFrame, bin_seconds: int, how: str
) -> DataFrame:
    """Run a range join as an equi-join on time bin, comparing rows only to spans in their bin."""
    in_bin = int_div("row_second", bin_seconds) == col("cell")
    in_span = expr("first_second <= row_second AND row_second <= last_second")
    return df.withColumn("row_second", period_number("ts")).join(
        spans, in_bin & in_span, how
    )


def attach_latest_index(
    bars: DataFrame, levels: DataFrame, bin_seconds: int = 10
) -> DataFrame:
    """As-of join: add the day's latest level at or before each bar, and its ``index_ts``.

    All bars are kept, and levels do not carry over to the next day. ``levels`` must have at most
    one row per second.
    """
    day_window = Window.partitionBy(to_day("ts")).orderBy("ts")
    midnight = (period_number("ts", DAY) + 1) * DAY
    spans = levels.select(
        col("ts").alias("index_ts"),
        "index_value",
        period_number("ts").alias("first_second"),
        (coalesce(lead(period_number("ts")).over(day_window), midnight) - 1).alias(
            "last_second"
        ),
    )
    joined = _range_join(
        bars, _explode_spans_to_bins(spans, bin_seconds), bin_seconds, "left"
    )
    return joined.select(*bars.columns, "index_ts", "index_value")


def feed_outages(
    ticks: DataFrame, trades: DataFrame, threshold_seconds: int = 60
) -> DataFrame:
    """Find intraday tick gaps longer than ``threshold_seconds`` and summarise trades in each."""
    day_window = Window.partitionBy(int_div("second", DAY)).orderBy("second")
    gaps = checkpoint(
        ticks.select(period_number("ts").alias("second"))
        .distinct()
        .withColumn("gap_seconds", lead("second").over(day_window) - col("second"))
        .filter(col("gap_seconds") > threshold_seconds)
    )
    gap_bounds = {
        "first_second": col("second") + 1,
        "last_second": col("second") + col("gap_seconds") - 1,
    }
    binned_gaps = broadcast_if_small(
        _explode_spans_to_bins(gaps.withColumns(gap_bounds), MINUTE)
    )
    gap_activity = (
        _range_join(trades, binned_gaps, MINUTE, "inner")
        .groupBy("second")
        .agg(
            *alias_columns(activity_aggs()), count_distinct("symbol").alias("n_symbols")
        )
    )
    return (
        gaps.join(gap_activity, "second", "left")
        .fillna(0)
        .select(
            period_start("second").alias("gap_start"),
            period_start("second + gap_seconds").alias("gap_end"),
            "gap_seconds",
            "n_trades",
            "n_symbols",
            "volume",
        )
    )


def returns_beside_index(trades: DataFrame, ticks: DataFrame) -> DataFrame:
    """Compute intraday symbol (``own``) and index (``market``) returns between shared minutes."""
    over_clause = "OVER (PARTITION BY symbol, day ORDER BY ts)"
    closes = attach_index(minute_close(trades), index_minute_close(ticks))
    return closes.withColumn("day", to_day("ts")).select(
        "symbol",
        "day",
        "ts",
        log_return("price", f"lag(price) {over_clause}").alias("own"),
        log_return("index_value", f"lag(index_value) {over_clause}").alias("market"),
    )


def beta_to_index(
    trades: DataFrame, ticks: DataFrame, min_pairs: int = 10
) -> DataFrame:
    """Regress each symbol's intraday minute returns on index returns over the same minutes."""
    returns = returns_beside_index(trades, ticks)
    covariance = covar_pop("own", "market")
    symbol_stddev, market_stddev = (
        when(F.min(name) < F.max(name), stddev_pop(name)) for name in ("own", "market")
    )
    return (
        returns.groupBy("symbol")
        .agg(
            count("own").alias("n_pairs"),
            try_divide(covariance, market_stddev * market_stddev).alias("beta"),
            try_divide(covariance, symbol_stddev * market_stddev).alias("correlation"),
        )
        .filter(col("n_pairs") >= min_pairs)
    )


def market_breadth(trades: DataFrame, ticks: DataFrame) -> DataFrame:
    """Count the symbols above, below and at their daily open for each traded minute.

    To avoid forward-filling symbols through minutes without trades, each change of direction
    contributes a delta, and the counts are running totals of those deltas over the day.
    """
    trade = struct(*TRADE_ORDER)
    symbol_window = Window.partitionBy("symbol", to_day("minute")).orderBy("minute")
    market_window = Window.partitionBy(to_day("ts")).orderBy("ts")
    directions = {"n_up": 1, "n_down": -1, "n_flat": 0}
    deltas = {
        name: count_if(col("side") == sign) - count_if(col("side_before") == sign)
        for name, sign in directions.items()
    }
    breadth = (
        trades.groupBy(floor_time("ts", MINUTE).alias("minute"), "symbol")
        .agg(F.min(trade)["price"].alias("open"), F.max(trade)["price"].alias("close"))
        .withColumn("side", signum(col("close") - first("open").over(symbol_window)))
        .withColumn("side_before", lag("side").over(symbol_window))
        .groupBy(col("minute").alias("ts"))
        .agg(*alias_columns(deltas))
        .withColumns({name: F.sum(name).over(market_window) for name in directions})
    )
    return attach_latest_index(breadth, index_minute_close(ticks), 10 * MINUTE).drop(
        "index_ts"
    )
