"""Exact correlations between symbols' minute returns, computed as a blocked matrix product.

A self-join on the minute would produce one row per symbol pair per minute. Instead, symbols are
hash-partitioned into *tiles*. Each task streams a pair of tiles through one accumulator, day by
day, and emits only a few rows per symbol. Task memory depends only on the tile size, not on the
number of tiles or the length of the history.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
)

from tickframe.operators.components import connected_components
from tickframe.operators.ordering import top_per_key
from tickframe.operators.returns import MINUTES_PER_DAY, minute_returns
from tickframe.runtime import checkpoint, setting, get_shuffle_partitions

TILE_SYMBOLS = 512
# Lower bound when shrinking tiles to use all cores, since each extra tile replicates the data.
MIN_TILE_SYMBOLS = 8

# A variance below this fraction of the mean square is treated as zero (rounding error).
_ZERO_VARIANCE_TOLERANCE = 1e-12

# Each row holds a full day, so a default 10,000-row Arrow batch would exceed the accumulator size.
_BATCH_BYTES = "1m"

_DAY_KEY = ["left_tile", "right_tile", "day"]


class _CorrelationSums(NamedTuple):
    """Sums over shared minutes for two sorted symbol lists: the matrices n, x, y, xx, yy, xy."""

    left: np.ndarray
    right: np.ndarray
    matrices: np.ndarray


class _CorrelationTile(NamedTuple):
    """Correlations of ``symbols`` (rows) with ``others`` (columns); NaN where undefined."""

    symbols: np.ndarray
    others: np.ndarray
    n_minutes: np.ndarray
    correlation: np.ndarray


def _return_matrices(
    day: pd.DataFrame, symbols: np.ndarray, minutes: np.ndarray
) -> np.ndarray:
    """Unpack one day into a presence mask and a return matrix, each ``symbols`` by ``minutes``."""
    indices = (
        np.repeat(
            np.searchsorted(symbols, day["symbol"].to_numpy()), day["minutes"].map(len)
        ),
        np.searchsorted(minutes, np.concatenate(day["minutes"].to_list())),
    )
    present, values = matrices = np.zeros((2, len(symbols), len(minutes)))
    present[indices] = 1
    values[indices] = np.concatenate(day["returns"].to_list())
    return matrices


def _iter_shared_days(
    batches: Iterator[pd.DataFrame],
) -> Iterator[tuple[tuple, list[pd.DataFrame]]]:
    """Yield a tile pair and each tile's rows per shared day. Requires ``_DAY_KEY`` sort order."""
    fragments = (group for batch in batches for group in batch.groupby(_DAY_KEY))
    for key, day_fragments in groupby(fragments, key=itemgetter(0)):
        day = pd.concat(map(itemgetter(1), day_fragments))
        sides = [day[day["tile"] == tile] for tile in key[:2]]
        if not any(side.empty for side in sides):
            yield key[:2], sides


def _expand_sums(
    sums: _CorrelationSums, left: np.ndarray, right: np.ndarray
) -> _CorrelationSums:
    """Expand the accumulator with zero-filled rows and columns for any new symbols."""
    left = np.union1d(sums.left, left)
    right = np.union1d(sums.right, right)
    if (len(left), len(right)) == sums.matrices.shape[1:]:
        return sums
    matrices = np.zeros((6, len(left), len(right)))
    rows = np.searchsorted(left, sums.left)
    columns = np.searchsorted(right, sums.right)
    matrices[:, rows[:, None], columns] = sums.matrices
    return _CorrelationSums(left, right, matrices)


def _add_day(sums: _CorrelationSums, sides: list[pd.DataFrame]) -> _CorrelationSums:
    """Accumulate one day of a tile pair into ``sums``, in place unless there are new symbols."""
    sums = _expand_sums(sums, *(side["symbol"].to_numpy() for side in sides))
    minutes = np.unique(
        np.concatenate([packed for side in sides for packed in side["minutes"]])
    )
    has_x, x = _return_matrices(sides[0], sums.left, minutes)
    has_y, y = _return_matrices(sides[1], sums.right, minutes)
    operands = [
        (has_x, has_y),
        (x, has_y),
        (has_x, y),
        (x * x, has_y),
        (has_x, y * y),
        (x, y),
    ]
    for total, (left, right) in zip(sums.matrices, operands):
        total += left @ right.T
    return sums


def _empty_sums() -> _CorrelationSums:
    return _CorrelationSums(
        np.empty(0, object), np.empty(0, object), np.zeros((6, 0, 0))
    )


def _pearson(matrices: np.ndarray, min_minutes: int) -> np.ndarray:
    n, x, y, xx, yy, xy = matrices
    scaled_var_x = n * xx - x * x
    scaled_var_y = n * yy - y * y
    is_defined = (
        (n >= min_minutes)
        & (scaled_var_x > _ZERO_VARIANCE_TOLERANCE * n * xx)
        & (scaled_var_y > _ZERO_VARIANCE_TOLERANCE * n * yy)
    )
    denominator = np.sqrt(np.where(is_defined, scaled_var_x * scaled_var_y, np.nan))
    return np.clip((n * xy - x * y) / denominator, -1, 1)


def _pack_daily_returns(series: DataFrame) -> DataFrame:
    minute_of_day = (col("minute") - col("day") * MINUTES_PER_DAY).cast("short")
    points = collect_list(struct(minute_of_day.alias("minute"), "log_return"))
    by_day = minute_returns(series).groupBy("symbol", "day")
    return by_day.agg(
        points["minute"].alias("minutes"), points["log_return"].alias("returns")
    )


def _count_tiles(symbols: DataFrame, tile_symbols: int) -> int:
    n_symbols = symbols.count()
    target_tiles = math.isqrt(2 * symbols.sparkSession.sparkContext.defaultParallelism)
    return max(
        1,
        -(-n_symbols // tile_symbols),
        min(target_tiles, n_symbols // MIN_TILE_SYMBOLS),
    )


def _summarise_tiles(
    series: DataFrame,
    min_minutes: int,
    tile_symbols: int,
    summarise: Callable[[_CorrelationTile], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Apply ``summarise`` to each tile pair's correlations, skipping symbols with too few returns.

    The result is checkpointed so that it is computed while the reduced Arrow batch size applies.
    """

    def summarise_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tile_pair, group in groupby(_iter_shared_days(batches), key=itemgetter(0)):
            left, right, matrices = reduce(
                _add_day, map(itemgetter(1), group), _empty_sums()
            )
            n_minutes = matrices[0].astype(np.int64)
            correlation = _pearson(matrices, min_minutes)
            if tile_pair[0] == tile_pair[1]:
                correlation = (correlation + correlation.T) / 2
                np.fill_diagonal(correlation, np.nan)
            else:
                yield summarise(
                    _CorrelationTile(right, left, n_minutes.T, correlation.T)
                )
            yield summarise(_CorrelationTile(left, right, n_minutes, correlation))

    packed = checkpoint(_pack_daily_returns(series))
    return_counts = packed.groupBy("symbol").agg(
        F.sum(size("returns")).alias("n_returns")
    )
    eligible_symbols = return_counts.where(col("n_returns") >= min_minutes)
    n_tiles = _count_tiles(eligible_symbols, tile_symbols)
    paired = (
        packed.join(eligible_symbols, "symbol", "left_semi")
        .withColumn("tile", pmod(F.hash("symbol"), n_tiles))
        .withColumn("partner", explode(sequence(lit(0), lit(n_tiles - 1))))
        .withColumns(
            {
                "left_tile": least("tile", "partner"),
                "right_tile": greatest("tile", "partner"),
            }
        )
        .repartition(get_shuffle_partitions(series), "left_tile", "right_tile")
        .sortWithinPartitions(*_DAY_KEY)
    )
    with setting(
        series.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES
    ):
        return checkpoint(paired.mapInPandas(summarise_pairs, schema))


def closest_peers(
    series: DataFrame,
    count: int = 5,
    min_minutes: int = 100,
    tile_symbols: int = TILE_SYMBOLS,
) -> DataFrame:
    """Return each symbol's top ``count`` peers by correlation of minute returns.

    Correlations are compared to nine decimal places, with ties broken by peer name.
    """

    def select_top_peers(tile: _CorrelationTile) -> pd.DataFrame:
        score = np.round(tile.correlation, 9)
        top_columns = np.argsort(-score, axis=1, kind="stable")[:, :count]
        indices = (
            np.repeat(np.arange(len(top_columns)), top_columns.shape[1]),
            top_columns.ravel(),
        )
        peers = {
            "symbol": tile.symbols[indices[0]],
            "peer": tile.others[indices[1]],
            "n_minutes": tile.n_minutes[indices],
            "correlation": tile.correlation[indices],
            "score": score[indices],
        }
        return pd.DataFrame(peers).dropna()

    schema = (
        "symbol string, peer string, n_minutes bigint, correlation double, score double"
    )
    candidates = _summarise_tiles(
        series, min_minutes, tile_symbols, select_top_peers, schema
    )
    ranked = top_per_key(candidates, ["symbol"], [desc("score"), "peer"], count)
    return ranked.select("symbol", "rank_no", "peer", "n_minutes", "correlation")


def _min_reachable_column(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest column index reachable from each row of a bipartite adjacency matrix."""
    sentinel = adjacency.shape[1]
    labels = np.arange(sentinel)
    while True:
        row_labels = np.where(adjacency, labels, sentinel).min(axis=1)
        updated = np.minimum(
            labels, np.where(adjacency, row_labels[:, None], sentinel).min(axis=0)
        )
        if np.array_equal(updated, labels):
            return row_labels
        labels = updated[updated]


def linked_groups(
    series: DataFrame,
    threshold: float = 0.5,
    min_minutes: int = 100,
    tile_symbols: int = TILE_SYMBOLS,
) -> DataFrame:
    """Group symbols into connected components, linking pairs with correlation >= ``threshold``.

    Each tile pair emits at most one edge per symbol regardless of density, which is enough to
    preserve connectivity.
    """

    def build_tile_edges(tile: _CorrelationTile) -> pd.DataFrame:
        adjacency = tile.correlation >= threshold
        n_links = adjacency.sum(axis=1)
        linked_rows = np.flatnonzero(n_links)
        root_columns = _min_reachable_column(
            adjacency | (tile.symbols[:, None] == tile.others)
        )
        return pd.DataFrame(
            {
                "symbol": tile.symbols[linked_rows],
                "other": tile.others[root_columns[linked_rows]],
                "n_links": n_links[linked_rows],
            }
        )

    schema = "symbol string, other string, n_links bigint"
    symbols = checkpoint(series.select("symbol").distinct())
    edges = _summarise_tiles(
        series, min_minutes, tile_symbols, build_tile_edges, schema
    )
    labels = connected_components(edges.select("symbol", "other")).toDF(
        "symbol", "label"
    )
    sizes = labels.groupBy("label").agg(F.count("*").alias("group_size"))
    degrees = edges.groupBy("symbol").agg(F.sum("n_links").alias("n_links"))
    return (
        symbols.join(
            labels.join(sizes, "label").join(degrees, "symbol"), "symbol", "left"
        )
        .fillna({"group_size": 1, "n_links": 0})
        .select(
            "symbol",
            coalesce("label", "symbol").alias("group_symbol"),
            "group_size",
            "n_links",
        )
    )
