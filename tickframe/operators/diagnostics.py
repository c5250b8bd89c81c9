"""Time series diagnostics for deciding whether and how prices can be modelled."""

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    pandas_udf,
    sequence,
    size,
    struct,
    when,
)

from tickframe.functions.clock import (
    MINUTE,
    SESSION_CLOSE,
    SESSION_OPEN,
    at_time,
    to_day,
    second_of_day,
)
from tickframe.functions.fragments import dot_product, array_slice
from tickframe.operators.recursion import with_start_states
from tickframe.operators.series import lag_embed, split_into_segments

# The asymptotic 5% critical value of the Dickey-Fuller test with a constant.
DICKEY_FULLER_CRITICAL = -2.86


def rolling_stats(series: DataFrame, span: int = 50) -> DataFrame:
    """Compute the rolling mean, low, high and exponential moving average (EMA) over ``span`` bars.

    Rolling aggregates use window functions within each segment. Spark has no recursive window
    function, so the EMA runs in a pandas UDF, seeded with the previous segment's final value.
    """
    if span < 2:
        raise ValueError("span must be at least 2")
    alpha = 2 / (span + 1)

    @pandas_udf("array<double>")
    def compute_ema(batch: pd.Series) -> pd.Series:
        averages = (
            pd.Series(prices).ewm(alpha=alpha, adjust=False).mean() for prices in batch
        )
        return pd.Series(average.to_numpy()[1:] for average in averages)

    segment_prices = expr(array_slice("prices", "own_start", "own_stop"))
    segments = split_into_segments(series, before=span - 1).withColumn(
        "own", segment_prices
    )
    initial = when(col("segment") == 0, get("own", 0)).otherwise(0.0)
    partial_ema = aggregate(
        "own", initial, lambda acc, price: acc + (price - acc) * alpha
    )
    responses = array(partial_ema, F.pow(1 - alpha, size("own"))).alias("responses")
    smoothed = compute_ema(concat(coalesce("state", F.slice("own", 1, 1)), "own"))
    window = (
        Window.partitionBy("symbol", "segment").orderBy("pos").rowsBetween(1 - span, 0)
    )
    aggs = {"moving_mean": avg, "moving_low": F.min, "moving_high": F.max}
    return (
        with_start_states(segments, segments.select("symbol", "segment", responses))
        .withColumn(
            "smoothed", concat(expr("array_repeat(0D, int(own_start))"), smoothed)
        )
        .selectExpr(
            "*", "posexplode(arrays_zip(times, prices, smoothed)) AS (pos, bar)"
        )
        .withColumns(
            {name: agg_fn("bar.prices").over(window) for name, agg_fn in aggs.items()}
        )
        .where("pos >= own_start")
        .selectExpr(
            "symbol", "first_idx + pos AS idx", "bar.times AS ts", *aggs, "bar.smoothed"
        )
    )


def flat_runs(series: DataFrame, min_bars: int = 10) -> DataFrame:
    """Find runs of at least ``min_bars`` consecutive, exactly equal prices.

    Runs are detected within segments. Only those on a segment boundary, at most two per segment,
    are shuffled together by symbol to be merged.
    """
    boundaries = "filter(sequence(0, size(prices)), i -> NOT get(prices, i) <=> get(prices, i - 1))"
    runs = """zip_with(
        slice(cuts, 1, size(cuts) - 1),
        slice(cuts, 2, size(cuts) - 1),
        (start, stop) -> struct(
            IF(start > 0 AND stop < size(prices), segment, NULL) AS inside_segment,
            first_idx + start AS start_idx,
            stop - start AS n_bars,
            times[start] AS start_ts,
            times[stop - 1] AS end_ts,
            prices[start] AS price))"""
    window = Window.partitionBy("symbol", "inside_segment").orderBy("start_idx")
    is_adjacent = lag(col("start_idx") + col("n_bars")).over(window) == col("start_idx")
    continues_run = is_adjacent & (lag("price").over(window) == col("price"))
    return (
        split_into_segments(series)
        .withColumn("cuts", expr(boundaries))
        .selectExpr("symbol", f"inline({runs})")
        .where(isnull("inside_segment") | (col("n_bars") >= min_bars))
        .withColumn("opens_at", when(continues_run, None).otherwise(col("start_idx")))
        .withColumn("start_idx", F.max("opens_at").over(window))
        .groupBy("symbol", "inside_segment", "start_idx")
        .agg(
            F.sum("n_bars").alias("n_bars"),
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.min("price").alias("price"),
        )
        .where(col("n_bars") >= min_bars)
        .drop("inside_segment")
    )


def fill_session_minutes(series: DataFrame) -> DataFrame:
    """Forward-fill prices to every session minute of the days on which a symbol has a bar.

    Each bar is repeated until the next one that day. Minutes before a day's first bar use the
    last bar of an earlier day, looked up in an aggregate with one row per symbol and day.
    """
    bars = series.select(
        "symbol", to_day("ts").alias("day"), struct("ts", "price").alias("bar")
    )
    day_window = Window.partitionBy("symbol", "day").orderBy("start")
    next_start = lead("start", default=SESSION_CLOSE).over(day_window)
    bar_spans = bars.withColumn("start", second_of_day("bar.ts")).withColumn(
        "stop", next_start
    )
    carryover_spans = bars.groupBy("symbol", "day").agg(
        lag(F.max("bar"))
        .over(Window.partitionBy("symbol").orderBy("day"))
        .alias("bar"),
        lit(0).cast("long").alias("start"),
        second_of_day("min(bar.ts)").alias("stop"),
    )
    first = greatest("start", lit(SESSION_OPEN))
    last = least("stop", lit(SESSION_CLOSE)) - MINUTE
    minute_starts = when(first <= last, sequence(first, last, lit(MINUTE)))
    ts = at_time("day", "second")
    return (
        bar_spans.unionByName(carryover_spans)
        .withColumn("second", explode(minute_starts))
        .select(
            "symbol",
            ts.alias("ts"),
            "bar.price",
            col("bar.ts").alias("source_ts"),
            ts.eqNullSafe(col("bar.ts")).alias("observed"),
        )
    )


def _yule_walker(acf: str, order: str) -> str:
    """Build SQL for the AR coefficients of a given order, using the Durbin-Levinson recursion."""
    acf_prefix = f"slice({acf}, 1, size(phi))"
    pacf = f"try_divide(rho - {dot_product('reverse(phi)', acf_prefix)}, 1 - {dot_product('phi', acf_prefix)})"
    next_phi = (
        f"array_append(zip_with(phi, reverse(phi), (a, b) -> a - {pacf} * b), {pacf})"
    )
    empty = "CAST(array() AS array<double>)"
    return f"aggregate(slice({acf}, 1, {order}), {empty}, (phi, rho) -> {next_phi})"


def autocorrelation(
    series: DataFrame, max_lag: int = 10, min_returns: int = 50
) -> DataFrame:
    """Compute the autocorrelation and partial autocorrelation of log returns per symbol and lag."""
    lags = range(max_lag + 1)
    returns = [f"ln({f'x{h}' if h else 'y'} / x{h + 1}) AS r{h}" for h in lags]
    # Sums of mean-centred products, expanded so they can be computed in a single pass.
    products = [
        f"coalesce(sum(r0 * r{h}) - avg(r0) * sum(r0 + r{h}) + count(r{h}) * pow(avg(r0), 2), 0)"
        for h in lags
    ]
    return (
        lag_embed(series, max_lag + 1, start=1)
        .selectExpr("symbol", *returns)
        .groupBy("symbol")
        .agg(
            expr("count(*) AS n_returns"),
            expr("min(r0) < max(r0) AS varies"),
            expr(f"array({', '.join(products)}) AS products"),
        )
        .where(f"n_returns >= {min_returns} AND varies")
        .selectExpr(
            "*",
            f"transform(slice(products, 2, {max_lag}), p -> try_divide(p, products[0])) AS by_lag",
            f"explode(sequence(1, {max_lag})) AS lag_no",
        )
        .selectExpr(
            "symbol",
            "lag_no",
            "n_returns",
            "element_at(by_lag, lag_no) AS acf",
            f"element_at({_yule_walker('by_lag', 'lag_no')}, -1) AS pacf",
        )
    )


def dickey_fuller(series: DataFrame, min_pairs: int = 50) -> DataFrame:
    """Test each symbol for a unit root by regressing price changes on the lagged price.

    The slope and test result are null for constant prices. The test result is also null when the
    fit is exact up to rounding error.
    """
    residual_ss = "syy - slope * sxy"
    standard_error = f"sqrt(try_divide({residual_ss}, (n_pairs - 2) * sxx))"
    return (
        lag_embed(series, 1)
        .selectExpr("symbol", "x1 AS level", "y - x1 AS change")
        .groupBy("symbol")
        .agg(
            expr("count(*) AS n_pairs"),
            expr("IF(min(level) < max(level), regr_sxx(change, level), NULL) AS sxx"),
            expr("regr_sxy(change, level) AS sxy"),
            expr("regr_syy(change, level) AS syy"),
            expr("1e-12 * sum(change * change) AS noise"),
        )
        .where(f"n_pairs >= {min_pairs}")
        .selectExpr(
            "symbol",
            "n_pairs",
            "try_divide(sxy, sxx) AS slope",
            f"IF({residual_ss} > noise, try_divide(slope, {standard_error}), NULL) AS t_stat",
        )
        .withColumn("stationary", col("t_stat") < DICKEY_FULLER_CRITICAL)
    )
