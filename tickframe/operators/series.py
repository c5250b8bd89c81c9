"""Price series: a symbol's bars in time order, with a zero-based position ``idx``.

Positions are contiguous across missing minutes and day boundaries. The data may be heavily skewed
towards one series, so no series is ever sorted as a whole. :func:`split_into_segments` splits it
into overlapping fixed-length segments, and all order-dependent operations run on those.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    expr,
    sort_array,
    struct,
)

from tickframe.functions.clock import to_day
from tickframe.functions.fragments import array_slice
from tickframe.operators.bars import latest_per_key
from tickframe.operators.ordering import top_per_key
from tickframe.runtime import get_shuffle_partitions

SERIES_KEY = ("symbol",)

# With its overlap, a segment stays under the 4096 rows that a window function buffers in an array.
SEGMENT_LENGTH = 3500


def price_series(bars: DataFrame) -> DataFrame:
    """Deduplicate bars to one ``price`` per ``symbol`` and ``ts``, keeping the highest id."""
    return latest_per_key(bars).select("symbol", "ts", "price")


def latest_day(df: DataFrame) -> date | None:
    """Return the date of the latest ``ts``, or ``None`` if ``df`` is empty."""
    return df.agg(to_day("max(ts)")).first()[0]


def _pack_days_with_offsets(
    series: DataFrame, keys: Sequence[str], starts: DataFrame | None
) -> DataFrame:
    """Collect a sorted ``points`` array per key and day, with its start position ``day_idx``."""
    # The join below implies these filters on one side; applying them to both avoids a second scan.
    not_null_filter = " AND ".join(f"{column} IS NOT NULL" for column in (*keys, "ts"))
    days = (
        series.filter(not_null_filter)
        .groupBy(*keys, expr("date(ts) AS day"))
        .agg(expr("collect_list(struct(ts, price)) AS points"))
    )
    day_idx = F.sum("n").over(Window.partitionBy(*keys).orderBy("day")) - col("n")
    offsets = days.selectExpr(*keys, "day", "size(points) AS n").withColumn(
        "day_idx", day_idx
    )
    if starts is not None:
        offsets = offsets.join(starts, list(keys), "left").selectExpr(
            *keys, "day", "day_idx + coalesce(start_idx, 0) AS day_idx"
        )
    return days.join(offsets, [*keys, "day"], "left").withColumn(
        "points", sort_array("points")
    )


def split_into_segments(
    series: DataFrame,
    before: int = 0,
    after: int = 0,
    keys: Sequence[str] = SERIES_KEY,
    length: int = SEGMENT_LENGTH,
    starts: DataFrame | None = None,
) -> DataFrame:
    """Split each series into segments of ``length`` bars, plus ``before`` and ``after`` overlap.

    Each row holds the arrays ``times`` and ``prices``, which begin at position ``first_idx``. The
    array offsets ``[own_start, own_stop)`` belong to this ``segment``; the rest is overlap.

    ``series`` has at most one price per key and second, so daily groups are bounded in size. The
    only step that spans a whole key is a running sum of daily counts. To continue an existing
    series, pass ``starts`` with the position ``start_idx`` of each key's first input bar.
    """
    first_seg = f"greatest(day_idx - {after}, 0) div {length}"
    last_seg = f"(day_idx + size(points) - 1 + {before}) div {length}"
    lower = f"s * {length} - {before}"
    upper = f"(s + 1) * {length} + {after}"
    day_slice = f"""struct(
        s AS segment,
        greatest({lower}, day_idx) AS piece_idx,
        {array_slice("points", f"{lower} - day_idx", f"{upper} - day_idx")} AS piece)"""
    concat_sql = "flatten(sort_array(collect_list(struct(piece_idx, piece.{} AS items))).items) AS {}"
    return (
        _pack_days_with_offsets(series, keys, starts)
        .selectExpr(
            *keys,
            f"inline(transform(sequence({first_seg}, {last_seg}), s -> {day_slice}))",
        )
        .repartition(get_shuffle_partitions(series), *keys, "segment")
        .groupBy(*keys, "segment")
        .agg(
            expr("min(piece_idx) AS first_idx"),
            expr(concat_sql.format("ts", "times")),
            expr(concat_sql.format("price", "prices")),
        )
        .selectExpr(
            "*",
            f"greatest(segment * {length} - first_idx, 0) AS own_start",
            f"least((segment + 1) * {length} - first_idx, size(prices)) AS own_stop",
        )
        .filter("own_start < own_stop")
    )


def explode_segments(
    segments: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Explode segments into one row per array offset ``pos``; ``owned`` is false in the overlap."""
    exploded = segments.selectExpr(
        "*", "posexplode(arrays_zip(times, prices)) AS (pos, point)"
    )
    return exploded.selectExpr(
        *keys,
        "segment",
        "pos",
        "first_idx + pos AS idx",
        "point.times AS ts",
        "point.prices AS price",
        "own_start <= pos AND pos < own_stop AS owned",
    )


def index_series(series: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Assign each bar its position ``idx`` within its series."""
    indexed = explode_segments(split_into_segments(series, keys=keys), keys)
    return indexed.select(*keys, "idx", "ts", "price")


def lag_embed(
    series: DataFrame,
    lags: int = 2,
    start: int | None = None,
    keys: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Return each price as ``y``, with its position and the lagged prices ``x1``, ``x2``, etc.

    Output begins at the first position where all ``lags`` are available. If ``start`` is given, it
    begins there instead, with nulls for missing lags.
    """
    columns = ["y", *[f"x{lag}" for lag in range(1, lags + 1)]]
    lag_exprs = [
        f"{array_slice('padded', f'low + {lags - lag}', f'own_stop + {lags - lag}')} AS {name}"
        for lag, name in enumerate(columns)
    ]
    return (
        split_into_segments(series, before=lags, keys=keys)
        .selectExpr(
            "*",
            f"greatest(own_start, {lags if start is None else start} - first_idx) AS low",
            f"concat(array_repeat(double(NULL), {lags}), prices) AS padded",
        )
        .selectExpr("*", f"{array_slice('times', 'low', 'own_stop')} AS ts", *lag_exprs)
        .selectExpr(
            "*", f"posexplode(arrays_zip(ts, {', '.join(columns)})) AS (pos, lagged)"
        )
        .selectExpr(*keys, "first_idx + low + pos AS idx", "lagged.*")
    )


def slice_series(indexed: DataFrame, start: int, stop: int | None = None) -> DataFrame:
    """Filter to rows with ``idx`` in ``[start, stop)``, without renumbering them."""
    sliced = indexed.filter(col("idx") >= start)
    return sliced if stop is None else sliced.filter(col("idx") < stop)


def last_bars(series: DataFrame, length: int) -> DataFrame:
    """Return each symbol's last ``length`` ``bars`` as a sorted struct array, with ``last_ts``."""
    sorted_bars = sort_array(collect_list(struct("ts", "price")))
    return (
        top_per_key(series, SERIES_KEY, [desc("ts")], length)
        .groupBy("symbol")
        .agg(sorted_bars.alias("bars"), F.max("ts").alias("last_ts"))
    )


def series_lengths(bars: DataFrame) -> DataFrame:
    """Summarize each symbol's series length, time range and number of superseded duplicates."""
    return (
        bars.groupBy("ts", "symbol")
        .agg((count("*") - 1).alias("repeats"))
        .groupBy("symbol")
        .agg(
            count("*").alias("n_bars"),
            F.sum("repeats").alias("n_superseded"),
            count_distinct(to_day("ts")).alias("n_days"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
