"""Nearest-neighbour search for historical price blocks similar to each symbol's latest block.

Price blocks are standardised and assigned to the Voronoi *cell* of their nearest pivot, where the
pivots are a small sample of the blocks. A query first probes its few nearest cells, then every
other cell that could still contain a significantly closer block. Cells are pruned with two lower
bounds: the bisecting hyperplanes between pivots, and the bounding box of each cell's piecewise
aggregate approximation (PAA). The number of cells and candidates searched is adaptive, and the
approximation ratio is guaranteed.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    get,
    lit,
    pandas_udf,
    pmod,
    sequence,
    xxhash64,
)

from tickframe.operators.bars import latest_per_key
from tickframe.operators.ordering import top_per_key
from tickframe.operators.series import SEGMENT_LENGTH, split_into_segments
from tickframe.runtime import Workspace, materialize

# Pivots are serialised with every task, so their count is capped; large cells are sharded instead.
MAX_PIVOTS = 2048
# Approximate upper limit on both the queries and the blocks compared in one task.
MAX_BLOCKS_PER_TASK = 4096

_INITIAL_PROBE_CELLS = 4
_BOUNDING_PIVOTS = 16
_PAA_SEGMENTS = 8

_MATCH_SCHEMA = "symbol string, query_block long, match_symbol string, match_block long, distance double"


def split_price_blocks(series: DataFrame, length: int = 25) -> DataFrame:
    """Split each series into full blocks of ``length`` ``prices``, dropping constant blocks."""
    offsets = f"sequence(0, size(prices) - 1, {length})"
    block_fields = f"(first_idx + i) div {length} AS block, slice(prices, i + 1, {length}) AS prices"
    return (
        split_into_segments(series, length=math.ceil(SEGMENT_LENGTH / length) * length)
        .selectExpr(
            "symbol", f"inline(transform({offsets}, i -> struct({block_fields})))"
        )
        .where(f"size(prices) = {length} AND array_min(prices) < array_max(prices)")
    )


def _standardize_blocks(prices: pd.Series) -> np.ndarray:
    """Z-normalise blocks. All have equal norm, so the nearest has the largest dot product."""
    blocks = np.stack(prices.to_list())
    centred = blocks - blocks.mean(axis=1, keepdims=True)
    return centred / centred.std(axis=1, keepdims=True)


def _find_nearest(queries: pd.DataFrame, blocks: pd.DataFrame, k: int) -> pd.DataFrame:
    if queries.empty or blocks.empty:
        return pd.DataFrame()
    query_vectors = _standardize_blocks(queries["prices"])
    block_vectors = _standardize_blocks(blocks["match_prices"])
    # Take one extra candidate, since a query may match its own block.
    n_candidates = min(k + 1, len(block_vectors))
    match_idx = np.argpartition(query_vectors @ block_vectors.T, -n_candidates, axis=1)[
        :, -n_candidates:
    ].ravel()
    query_idx = np.repeat(np.arange(len(query_vectors)), n_candidates)
    distance = np.linalg.norm(
        query_vectors[query_idx] - block_vectors[match_idx], axis=1
    )
    is_closer = distance < queries["to_beat"].to_numpy()[query_idx]
    query_idx, match_idx = query_idx[is_closer], match_idx[is_closer]
    return pd.DataFrame(
        {
            **{
                name: queries[name].to_numpy()[query_idx]
                for name in ("symbol", "query_block")
            },
            **{
                name: blocks[name].to_numpy()[match_idx]
                for name in ("match_symbol", "match_block")
            },
            "distance": distance[is_closer],
        }
    )


def _search_cells(
    probes: DataFrame, indexed_blocks: DataFrame, k: int, task_blocks: int
) -> DataFrame:
    """Match queries against the blocks in the cells they probe, in tasks of bounded size.

    To handle skew, each cell's blocks are hashed into ``shard`` buckets and its queries into
    ``lane`` buckets, and every shard is cogrouped with every lane. Only matches closer than the
    query's ``to_beat`` distance threshold are returned.
    """

    def count_buckets(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy("cell").agg(ceil(F.count("*") / task_blocks).alias(count_col))

    def hash_bucket(count_col: str, *key_cols: str) -> Column:
        return pmod(xxhash64(*key_cols), col(count_col))

    def explode_buckets(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    # Safe to broadcast: one row per cell, so at most MAX_PIVOTS rows.
    bucket_counts = broadcast(
        count_buckets(indexed_blocks, "shards").join(
            count_buckets(probes, "lanes"), "cell"
        )
    )
    queries = probes.join(bucket_counts, "cell").select(
        "*",
        hash_bucket("lanes", "symbol").alias("lane"),
        explode_buckets("shards").alias("shard"),
    )
    blocks = indexed_blocks.join(bucket_counts, "cell").select(
        *[
            col(name).alias(f"match_{name}")
            for name in ("cell", "symbol", "block", "prices")
        ],
        hash_bucket("shards", "symbol", "block").alias("match_shard"),
        explode_buckets("lanes").alias("match_lane"),
    )
    return (
        queries.groupBy("cell", "shard", "lane")
        .cogroup(blocks.groupBy("match_cell", "match_shard", "match_lane"))
        .applyInPandas(lambda left, right: _find_nearest(left, right, k), _MATCH_SCHEMA)
        .where("symbol != match_symbol OR query_block != match_block")
    )


def _top_matches(matches: DataFrame, k: int) -> DataFrame:
    return top_per_key(
        matches, ["symbol"], ["distance", "match_symbol", "match_block"], k
    )


def _sample_pivots(blocks: DataFrame, length: int) -> np.ndarray:
    n_pivots = min(MAX_PIVOTS, 2 * math.isqrt(blocks.count()) + 1)
    sample = (
        blocks.orderBy(xxhash64("symbol", "block"))
        .limit(n_pivots)
        .toArrow()
        .to_pandas()
    )
    return (
        np.zeros((1, length))
        if sample.empty
        else np.unique(_standardize_blocks(sample["prices"]), axis=0)
    )


def _piecewise_means(vectors: np.ndarray) -> np.ndarray:
    """Return each vector's PAA, scaled so that PAA distances lower-bound the true distances."""
    chunks = np.array_split(vectors, _PAA_SEGMENTS, axis=-1)
    return np.stack(
        [chunk.sum(axis=-1) / math.sqrt(chunk.shape[-1] or 1) for chunk in chunks], -1
    )


@dataclass(frozen=True)
class _CellIndex:
    """Each cell's pivot and the PAA bounding box (``low``, ``high``) of its blocks."""

    pivots: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def nearest(
        self, query: np.ndarray, count: int = _INITIAL_PROBE_CELLS
    ) -> np.ndarray:
        """Return the ``count`` cells whose pivots are nearest to ``query``."""
        return np.argsort(-(self.pivots * query).sum(axis=1), kind="stable")[:count]

    def others_within(self, query: np.ndarray, radius: float) -> np.ndarray:
        """Return the cells outside the initial probe that may contain a block within ``radius``."""
        nearest_cells = self.nearest(query, _BOUNDING_PIVOTS)
        query_paa = _piecewise_means(query)
        box_offsets = query_paa - np.clip(query_paa, self.low, self.high)
        is_candidate = np.linalg.norm(box_offsets, axis=1) <= radius + 1e-9
        is_candidate[nearest_cells[:_INITIAL_PROBE_CELLS]] = False
        cells = np.flatnonzero(is_candidate)
        for pivot in self.pivots[nearest_cells]:
            normals = pivot - self.pivots[cells]
            cells = cells[
                normals @ query <= radius * np.linalg.norm(normals, axis=1) + 1e-9
            ]
        return cells


def _assign_cells(series: DataFrame, length: int) -> tuple[DataFrame, _CellIndex]:
    """Assign each block to a ``cell``; return the blocks and the cell index."""

    @pandas_udf("cell int, means array<double>")
    def index_blocks(prices: pd.Series) -> pd.DataFrame:
        vectors = _standardize_blocks(prices)
        cells = (vectors @ pivots.T).argmax(axis=1)
        return pd.DataFrame({"cell": cells, "means": list(_piecewise_means(vectors))})

    with Workspace() as workspace:
        blocks = workspace.table(split_price_blocks(series, length))
        pivots = _sample_pivots(blocks, length)
        indexed_blocks = materialize(
            blocks.withColumn("p", index_blocks("prices")).select(
                *blocks.columns, "p.*"
            )
        )
    bounds = [
        array(*(agg_fn(get("means", i)) for i in range(_PAA_SEGMENTS)))
        for agg_fn in (F.min, F.max)
    ]
    low, high = np.full((2, len(pivots), _PAA_SEGMENTS), np.inf)
    for cell, paa_min, paa_max in indexed_blocks.groupBy("cell").agg(*bounds).collect():
        low[cell], high[cell] = paa_min, paa_max
    return indexed_blocks.drop("means"), _CellIndex(pivots, low, high)


def nearest_blocks(
    series: DataFrame,
    length: int = 25,
    count: int = 5,
    slack: float = 1.2,
    task_blocks: int = MAX_BLOCKS_PER_TASK,
) -> DataFrame:
    """Find the ``count`` nearest neighbours of each symbol's latest block, across all symbols.

    The query block itself is excluded. Each returned distance is at most ``slack`` times the
    exact distance at the same rank; ``slack=1`` makes the search exact.
    """
    indexed_blocks, cell_index = _assign_cells(series, length)

    @pandas_udf("array<int>")
    def find_initial_cells(prices: pd.Series) -> pd.Series:
        return pd.Series(map(cell_index.nearest, _standardize_blocks(prices)))

    @pandas_udf("array<int>")
    def find_cells_within(prices: pd.Series, radii: pd.Series) -> pd.Series:
        return pd.Series(
            map(cell_index.others_within, _standardize_blocks(prices), radii)
        )

    queries = latest_per_key(indexed_blocks, ["symbol"], ["block", "prices"])
    queries = materialize(queries.withColumnRenamed("block", "query_block"))
    initial_probes = queries.select(
        "*",
        explode(find_initial_cells("prices")).alias("cell"),
        lit(math.inf).alias("to_beat"),
    )
    initial_matches = materialize(
        _top_matches(
            _search_cells(initial_probes, indexed_blocks, count, task_blocks), count
        )
    )
    kth_distances = initial_matches.where(col("rank_no") == count).select(
        "symbol", "distance"
    )
    # Queries with too few matches use the maximum possible distance between standardised blocks.
    radius = coalesce(col("distance") / slack, lit(2 * math.sqrt(length)))
    extra_probes = queries.join(kth_distances, "symbol", "left").select(
        *queries.columns,
        explode(find_cells_within("prices", radius)).alias("cell"),
        coalesce("distance", lit(math.inf)).alias("to_beat"),
    )
    extra_matches = _search_cells(extra_probes, indexed_blocks, count, task_blocks)
    return _top_matches(
        initial_matches.drop("rank_no").unionByName(extra_matches), count
    ).select(
        "symbol", "rank_no", "query_block", "match_symbol", "match_block", "distance"
    )
