"""Exact Hamming k-NN search by incremental multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Codes are split into ``m`` segments, each indexed in its own hash table. Two codes that differ by
more than ``r`` bits in every segment differ by at least ``m * (r + 1)`` bits overall, so probing
all keys within radius ``r`` finds every code closer than that bound. The radius grows by one per
pass, and a query completes when its k-th verified distance is below the bound.

The tables are partitioned into *cells* by key prefix. A query probes only the cells whose prefix is
within the radius, and applies the remaining radius to the key suffix within each cell.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    conv,
    count,
    explode,
    expr,
    length,
    lit,
    pmod,
    rpad,
    sequence,
    shiftright,
    substring,
    xxhash64,
)

from tickframe.llm import arrays
from tickframe.operators.ordering import top_per_key
from tickframe.runtime import Workspace, materialize

_CELL_KEY = ["n_bytes", "segment", "prefix"]
_MATCH_SCHEMA = "query_code binary, vec_id bigint, distance int"


def sign_code(vector: Column) -> Column:
    """Quantize a vector to packed bits: 1 if a component is positive, else 0 (also null or NaN)."""

    @arrow_udf("binary")
    def pack_signs(vectors: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
        offsets = arrays.lengths_to_offsets((lengths + 7) // 8)
        bits = np.zeros(8 * offsets[-1], bool)
        components = vectors.flatten().to_numpy(zero_copy_only=False)
        bits[arrays.concat_ranges(8 * offsets[:-1], lengths)] = components > 0
        buffers = [
            None,
            pa.py_buffer(offsets.astype(np.int32)),
            pa.py_buffer(np.packbits(bits)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(vectors), buffers)

    return pack_signs(vector.cast("array<double>"))


@dataclass(frozen=True)
class _Layout:
    """Index layout: bytes per segment and the number of key bits used for lookups within a cell."""

    segment_bytes: int
    suffix_bits: int

    @staticmethod
    def for_size(n_codes: int, cell_rows: int) -> "_Layout":
        """Choose keys of about log2(n_codes) bits and enough cells for ``cell_rows`` codes each."""
        segment_bytes = min(max((n_codes.bit_length() + 3) // 8, 2), 4)
        prefix_bits = max(
            (n_codes // cell_rows).bit_length(), 8 * segment_bytes - 22, 3
        )
        return _Layout(segment_bytes, max(8 * segment_bytes - prefix_bits, 8))

    def keyed(self, df: DataFrame, code_col: str) -> DataFrame:
        """Explode codes into one row per ``segment``, with its key's ``prefix`` and ``suffix``."""
        size = self.segment_bytes
        hex_digits = F.hex(substring(code_col, col("segment") * size + 1, lit(size)))
        key = conv(rpad(hex_digits, 2 * size, "0"), 16, 10).cast("bigint")
        segments = sequence(lit(0), self.n_segments(code_col) - 1)
        return df.withColumn("segment", explode(segments)).withColumns(
            {
                "n_bytes": length(code_col),
                "prefix": shiftright(key, self.suffix_bits),
                "suffix": key % (1 << self.suffix_bits),
            }
        )

    def n_segments(self, code_col: str) -> Column:
        """Return the number of segments per code. A partial final segment is zero-padded."""
        return ceil(length(code_col) / self.segment_bytes).cast("int")

    def prefix_flips(self, radius: int) -> Column:
        """Return the XOR masks that flip up to ``radius`` bits of a prefix."""
        masks = np.arange(1 << (8 * self.segment_bytes - self.suffix_bits))
        flip_masks = masks[np.bitwise_count(masks) <= radius]
        return expr(f"array({', '.join(map(str, flip_masks))})")


def _as_matrix(codes: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(codes.to_numpy()), np.uint8).reshape(len(codes), -1)


def _probe_cell(cell: pa.Table, probes: pa.Table, suffix_bits: int, k: int) -> pa.Table:
    """Look up keys at exactly each probe's ``radius`` and return its top ``k`` within ``bound``."""
    probe_indices = []
    match_ids = []
    match_distances = []
    if len(cell) and len(probes):
        cell = cell.sort_by("suffix")
        codes = _as_matrix(cell["code"])
        ids = cell["vec_id"].to_numpy()
        bucket_sizes = np.bincount(
            cell["suffix"].to_numpy(), minlength=1 << suffix_bits
        )
        bucket_starts = arrays.lengths_to_offsets(bucket_sizes)
        popcounts = np.bitwise_count(np.arange(1 << suffix_bits))
        suffixes, radii, bounds = map(
            np.asarray, probes.select(["suffix", "radius", "bound"])
        )
        flip_masks = {
            radius: np.flatnonzero(popcounts == radius) for radius in np.unique(radii)
        }
        for probe_idx, query_code in enumerate(_as_matrix(probes["query_code"])):
            keys = flip_masks[radii[probe_idx]] ^ suffixes[probe_idx]
            rows = arrays.concat_ranges(bucket_starts[keys], bucket_sizes[keys])
            distances = np.bitwise_count(codes[rows] ^ query_code).sum(
                axis=1, dtype=np.int32
            )
            candidates = np.flatnonzero(distances <= bounds[probe_idx])
            top_k = candidates[
                np.lexsort((ids[rows[candidates]], distances[candidates]))[:k]
            ]
            probe_indices += [probe_idx] * len(top_k)
            match_ids += ids[rows[top_k]].tolist()
            match_distances += distances[top_k].tolist()
    return pa.table(
        {
            "query_code": probes["query_code"].take(
                pa.array(probe_indices, pa.int64())
            ),
            "vec_id": pa.array(match_ids, pa.int64()),
            "distance": pa.array(match_distances, pa.int32()),
        }
    )


def _build_index(
    codes: DataFrame, layout: _Layout, cell_rows: int, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the index entries and per-cell salt counts. Oversized cells are split by salting."""
    entries = layout.keyed(codes, "code")
    n_salts = ceil(count("*") / cell_rows).alias("n_salts")
    cells = workspace.table(entries.groupBy(_CELL_KEY).agg(n_salts))
    salt = pmod(xxhash64("vec_id", "code"), "n_salts")
    return (
        workspace.table(
            entries.join(cells, _CELL_KEY).withColumn("salt", salt).drop("n_salts")
        ),
        cells,
    )


def _search_at_radius(
    index: DataFrame,
    cells: DataFrame,
    queries: DataFrame,
    layout: _Layout,
    radius: int,
    k: int,
) -> DataFrame:
    """Return the top ``k`` codes per query and cell whose key is exactly ``radius`` bits away."""
    suffix_bits = layout.suffix_bits
    probes = (
        layout.keyed(queries, "query_code")
        .withColumn("flip", explode(layout.prefix_flips(radius)))
        .withColumn("prefix", col("prefix").bitwiseXOR(col("flip")))
        .withColumn("radius", radius - bit_count("flip"))
        .join(cells, _CELL_KEY)
        .withColumn("salt", explode(sequence(lit(0), col("n_salts") - 1)))
    )
    return (
        index.groupBy(*_CELL_KEY, "salt")
        .cogroup(probes.groupBy(*_CELL_KEY, "salt"))
        .applyInArrow(
            lambda cell, cell_probes: _probe_cell(cell, cell_probes, suffix_bits, k),
            _MATCH_SCHEMA,
        )
    )


def nearest_codes(
    codes: DataFrame, queries: DataFrame, k: int = 10, cell_rows: int = 1 << 18
) -> DataFrame:
    """Find the ``k`` nearest ``codes`` (``vec_id``, ``code``) per query (``query_id``, ``code``).

    Returns ``query_id``, a 1-based ``rank_no``, ``vec_id`` and the Hamming ``distance``, with ties
    broken by lowest id. Self-matches are included. Codes are binary and may have any length, but
    only equal-length codes are compared; if a query has fewer than ``k``, all are returned. Null or
    empty codes are dropped from both inputs, as are rows of ``codes`` with a null ``vec_id``. Rows
    are deduplicated and other columns are ignored. ``cell_rows`` bounds memory use per task.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    has_code = length("code") > 0
    codes = (
        codes.select(col("vec_id").cast("bigint"), "code")
        .filter(has_code)
        .dropna()
        .distinct()
    )
    queries = queries.filter(has_code).select(
        "query_id", col("code").alias("query_code")
    )
    queries = materialize(queries.distinct())
    n_bits = 8 * length("query_code")
    with Workspace() as workspace:
        # Among identical codes, only the k lowest ids can appear in the results.
        eligible = workspace.table(
            top_per_key(codes, ["code"], ["vec_id"], k).drop("rank_no")
        )
        layout = _Layout.for_size(eligible.count(), cell_rows)
        index, cells = _build_index(eligible, layout, cell_rows, workspace)

        active_queries = queries.select("query_code", n_bits.alias("bound")).distinct()
        top_k = queries.sparkSession.createDataFrame([], _MATCH_SCHEMA).limit(0)
        for radius in range(8 * layout.segment_bytes + 1):
            matches = _search_at_radius(index, cells, active_queries, layout, radius, k)
            candidates = top_k.drop("rank_no").union(matches).distinct()
            top_k = workspace.table(
                top_per_key(candidates, ["query_code"], ["distance", "vec_id"], k)
            )
            active_queries = workspace.table(
                active_queries.join(
                    top_k.filter(col("rank_no") == k), "query_code", "left"
                )
                .select("query_code", coalesce("distance", "bound").alias("bound"))
                .filter(col("bound") >= layout.n_segments("query_code") * (radius + 1))
            )
            if active_queries.isEmpty():
                break
        results = materialize(top_k)
    return queries.join(results, "query_code").select(
        "query_id", "rank_no", "vec_id", "distance"
    )
