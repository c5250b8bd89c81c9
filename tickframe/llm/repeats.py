"""Exact substring deduplication of a corpus using sharded suffix arrays.

A *window* is the ``length`` bytes starting at some position of a text. Its *anchor* (minimizer) is
the minimum hash among its substrings of a quarter that length, so equal windows have equal anchors.
Consecutive windows with the same anchor form a *piece*.

1. Count the anchors. A piece whose anchor occurs only once cannot repeat, and is never shuffled.
2. Partition the remaining pieces into shards by anchor. Each shard builds a suffix array over its
   pieces; adjacent suffixes with a common prefix of ``length`` bytes are duplicate windows.
3. Salt skewed anchors across many shards. Each of these also emits a 128-bit digest of every
   distinct window, to detect duplicates that salting has sent to different shards.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    lit,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from tickframe.llm import arrays
from tickframe.llm.frames import ROW_KEY_TYPE, row_key, unique_column_name, text_bytes
from tickframe.llm.induced_sorting import uint64_windows, permuted_lcp, suffix_array
from tickframe.runtime import Workspace, materialize, get_shuffle_partitions

SHARD_BYTES = 1 << 20
PIECES_PER_SALT = 1024

_SPAN_SCHEMA = f"key {ROW_KEY_TYPE}, start int, stop int"
_REMOVAL_SCHEMA = (
    "kept binary, mended binary, removed_spans array<struct<start: int, stop: int>>"
)
_WINDOWS_PER_SCAN = 1 << 16
_WINDOWS_PER_PIECE = 256


def _sliding_reduce(
    values: np.ndarray, width: int, combine, current_width: int = 1
) -> np.ndarray:
    """Reduce each sliding window of ``width`` positions; each input covers ``current_width``."""
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def _compute_anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor and ``recurs`` flag of every window that fits in ``data``.

    An anchor recurs if one occurrence has just left the window and another is still inside. A piece
    can contain duplicate windows only where that happens.
    """
    width = max(length // 4, 9)
    hashes = _sliding_reduce(
        uint64_windows(data)[: len(data) - 7], width, arrays.combine_hashes, 8
    )
    anchors = _sliding_reduce(hashes, length - width + 1, np.minimum)
    return anchors, np.append(False, anchors[1:] == hashes[: len(anchors) - 1])


def _concat_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets."""
    data = np.frombuffer(b"".join(texts.to_numpy(zero_copy_only=False)), np.uint8)
    return data, arrays.lengths_to_offsets(pc.binary_length(texts).to_numpy())


def _locate_pieces(batch: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
    data, offsets = _concat_texts(batch["bytes"])
    for base in range(0, len(data) - length + 1, _WINDOWS_PER_SCAN):
        anchors, recurs = _compute_anchors(
            data[base : base + _WINDOWS_PER_SCAN + length - 1], length
        )
        is_run_start = arrays.run_start_mask(anchors)
        # Also split pieces where windows start or stop crossing into the next text.
        boundaries = np.append(offsets, offsets - length + 1) - base
        is_run_start[boundaries[(boundaries >= 0) & (boundaries < len(anchors))]] = True
        run_starts = np.flatnonzero(is_run_start)
        n_pieces = -(-np.diff(run_starts, append=len(anchors)) // _WINDOWS_PER_PIECE)
        index_in_run = arrays.concat_ranges(np.zeros_like(run_starts), n_pieces)
        starts = (
            base + np.repeat(run_starts, n_pieces) + _WINDOWS_PER_PIECE * index_in_run
        )
        stops = np.append(starts[1:], base + len(anchors)) + length - 1
        rows = np.searchsorted(offsets, starts, "right") - 1
        pieces = {
            "key": batch["key"].take(rows),
            "start": (starts - offsets[rows]).astype(np.int32),
            "stop": (stops - offsets[rows]).astype(np.int32),
            "anchor": anchors[starts - base].view(np.int64),
            "recurs": np.logical_or.reduceat(recurs, starts - base),
        }
        yield pa.record_batch(pieces).filter(stops <= offsets[rows + 1])


def _locate_all_pieces(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in arrays.chunk_texts(batch["bytes"], 4 << 20):
            if piece_batches := list(_locate_pieces(batch[chunk], length)):
                yield pa.concat_batches(piece_batches)


def _window_equivalence_ids(data: np.ndarray, length: int) -> np.ndarray:
    """Return an id per position; two ids match exactly when the next ``length`` bytes do."""
    order = suffix_array(data)
    class_ids = np.empty(len(data), np.int32)
    class_ids[order] = np.cumsum((permuted_lcp(data, order) < length)[order])
    return class_ids


def _find_shard_repeats(shard: pa.Table, length: int) -> pa.Table:
    """Return a shard's repeated spans, plus one row per distinct window of salted anchors.

    Pieces are deduplicated before building the suffix array and weighted by their counts.
    """
    encoded = shard["piece"].combine_chunks().dictionary_encode()
    row_to_piece = encoded.indices.to_numpy()
    _, piece_to_row, piece_counts = np.unique(
        row_to_piece, return_index=True, return_counts=True
    )
    data, offsets = _concat_texts(encoded.dictionary)
    n_windows = np.diff(offsets) - length + 1
    windows = arrays.concat_ranges(offsets[:-1], n_windows)
    piece_ids = arrays.lengths_to_run_ids(n_windows)
    class_ids = _window_equivalence_ids(data, length)[windows]
    is_repeated = np.bincount(class_ids, piece_counts[piece_ids])[class_ids] > 1

    def build_spans(
        rows: np.ndarray, first: np.ndarray, last: np.ndarray, **extra_cols
    ) -> pa.Table:
        shift = shard["start"].to_numpy()[rows] - offsets[row_to_piece[rows]]
        bounds = {"start": first + shift, "stop": last + length + shift}
        bounds = {name: bound.astype(np.int32) for name, bound in bounds.items()}
        return pa.table({"key": shard["key"].take(rows), **bounds, **extra_cols})

    is_repeat_start = np.zeros(len(data), bool)
    is_repeat_start[windows[is_repeated]] = True
    run_starts, run_stops = arrays.find_true_runs(is_repeat_start)
    first_run = np.searchsorted(run_starts, offsets)
    n_runs = np.diff(first_run)[row_to_piece]
    run_ids = arrays.concat_ranges(first_run[row_to_piece], n_runs)
    spans = build_spans(
        arrays.lengths_to_run_ids(n_runs),
        run_starts[run_ids],
        run_stops[run_ids] - 1,
        repeats=np.ones(len(run_ids), bool),
        digest=pa.nulls(len(run_ids), pa.binary()),
    )

    salted_idx = np.flatnonzero(shard["salted"].to_numpy()[piece_to_row][piece_ids])
    distinct_idx = salted_idx[np.unique(class_ids[salted_idx], return_index=True)[1]]
    view = memoryview(data)
    digests = [
        xxhash.xxh3_128_digest(view[i : i + length])
        for i in windows[distinct_idx].tolist()
    ]
    window_digests = build_spans(
        piece_to_row[piece_ids[distinct_idx]],
        windows[distinct_idx],
        windows[distinct_idx],
        repeats=is_repeated[distinct_idx],
        digest=pa.array(digests, pa.binary()),
    )
    return pa.concat_tables([spans, window_digests])


def _assign_pieces_to_shards(
    pieces: DataFrame, workspace: Workspace, shard_bytes: int, pieces_per_salt: int
) -> DataFrame:
    """Assign a shard to each piece that may repeat, and collect them per document in ``places``."""
    repeated_anchors = workspace.table(
        pieces.groupBy("anchor")
        .agg(
            count("*").alias("n_pieces"),
            bool_or("recurs").alias("recurs"),
            F.sum(col("stop") - col("start")).alias("size"),
        )
        .filter("n_pieces > 1 OR recurs")
    )
    total_size = repeated_anchors.agg(F.sum("size")).first()[0] or 0
    n_shards = max(total_size // shard_bytes, get_shuffle_partitions(pieces))
    n_salts = ceil(col("n_pieces") / pieces_per_salt)
    salt = pmod(xxhash64("key", "start"), n_salts)
    shard = pmod(xxhash64("anchor", salt), lit(n_shards))
    assignment = struct(
        "start", "stop", (n_salts > 1).alias("salted"), shard.alias("shard")
    )
    return (
        pieces.join(repeated_anchors, "anchor")
        .groupBy("key")
        .agg(collect_set(assignment).alias("places"))
    )


def _find_repeated_spans(
    docs: DataFrame, length: int, shard_bytes: int, pieces_per_salt: int
) -> DataFrame:
    """For each ``key`` with repeated windows, return ``spans`` that cover them and may overlap."""
    texts = docs.select(row_key().alias("key"), text_bytes().alias("bytes"))
    texts = texts.filter(F.length("bytes") >= length)
    with Workspace() as workspace:
        locate = partial(_locate_all_pieces, length=length)
        pieces = workspace.table(
            texts.mapInArrow(locate, f"{_SPAN_SCHEMA}, anchor bigint, recurs boolean")
        )
        candidates = workspace.table(
            _assign_pieces_to_shards(pieces, workspace, shard_bytes, pieces_per_salt)
        )
        workspace.release(pieces)

        piece = substring("bytes", col("start") + 1, col("stop") - col("start"))
        shard_results = workspace.table(
            texts.join(candidates, "key")
            .select("key", "bytes", inline("places"))
            .select("shard", "key", "start", "salted", piece.alias("piece"))
            .groupBy("shard")
            .applyInArrow(
                lambda shard: _find_shard_repeats(shard, length),
                f"{_SPAN_SCHEMA}, repeats boolean, digest binary",
            )
        )
        window_digests = shard_results.filter("digest IS NOT NULL")
        cross_shard_duplicates = (
            window_digests.groupBy("digest").count().filter("count > 1")
        )
        return materialize(
            shard_results.filter("NOT repeats")
            .join(cross_shard_duplicates, "digest", "left_semi")
            .unionByName(shard_results.filter("digest IS NULL"))
            .groupBy("key")
            .agg(collect_set(struct("start", "stop")).alias("spans"))
        )


def _merge_spans(starts: np.ndarray, stops: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans."""
    starts, stops = np.sort(starts), np.sort(stops)
    gaps = starts[1:] > stops[:-1]
    is_first = np.append(True, gaps)
    is_last = np.append(gaps, True)
    return list(zip(starts[is_first].tolist(), stops[is_last].tolist(), strict=True))


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove each text's spans, returning the remainder as raw bytes and as valid UTF-8.

    Both are null for texts without spans.
    """
    offsets = arrays.lengths_to_offsets(
        pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    starts, stops = (field.to_numpy() for field in spans.flatten().flatten())
    results = [(None, None, [])] * len(texts)
    for row in np.flatnonzero(np.diff(offsets)).tolist():
        row_slice = slice(offsets[row], offsets[row + 1])
        text, removed_spans = texts[row].as_py(), _merge_spans(
            starts[row_slice], stops[row_slice]
        )
        bounds = [0, *(bound for span in removed_spans for bound in span), len(text)]
        parts = [
            text[start:stop]
            for start, stop in zip(bounds[::2], bounds[1::2], strict=True)
        ]
        cleaned_text = "".join(part.decode(errors="ignore") for part in parts)
        results[row] = (b"".join(parts), cleaned_text.encode(), removed_spans)
    fields = {"kept": pa.binary(), "mended": pa.binary(), "removed_spans": spans.type}
    return pa.array(results, pa.struct(fields))


def _with_span_removal(
    docs: DataFrame,
    result_col: str,
    length: int,
    shard_bytes: int,
    pieces_per_salt: int,
) -> DataFrame:
    """Add ``_cut`` output as ``result_col``. Only texts with repeats go to Python."""
    if length < 9:
        raise ValueError("repeats must be at least 9 bytes long")
    key_col = unique_column_name(docs, "key")
    spans_col = unique_column_name(docs, "spans")
    repeated_spans = _find_repeated_spans(
        docs, length, shard_bytes, pieces_per_salt
    ).toDF(key_col, spans_col)
    text_with_repeats = when(col(spans_col).isNotNull(), text_bytes())
    # Marked nondeterministic only so Catalyst won't inline the UDF into a filter and run it twice.
    remove_spans_udf = arrow_udf(_cut, _REMOVAL_SCHEMA).asNondeterministic()
    return (
        docs.withColumn(key_col, row_key())
        .join(repeated_spans, key_col, "left")
        .withColumn(result_col, remove_spans_udf(text_with_repeats, spans_col))
        .drop(key_col, spans_col)
    )


def remove_repeats(
    docs: DataFrame,
    length: int = 200,
    shard_bytes: int = SHARD_BYTES,
    pieces_per_salt: int = PIECES_PER_SALT,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once.

    Texts are compared as UTF-8. Substrings never cross documents but may repeat within one,
    overlaps included. Duplicates are detected on the input and all occurrences are removed,
    including the first, so duplicate rows of ``length`` bytes or more are emptied. Shorter, empty
    and null texts are unchanged.

    Adds ``n_bytes``, ``n_removed``, the merged ``removed_spans`` as byte offsets, and the ``kept``
    bytes. ``shard_bytes`` and ``pieces_per_salt`` only bound a task's memory.
    """
    result_col = unique_column_name(docs, "cut")
    remaining_bytes = coalesce(col(result_col)["kept"], text_bytes())
    output_cols = {
        "n_bytes": F.length(text_bytes()).cast("bigint"),
        "n_removed": (F.length(text_bytes()) - F.length(remaining_bytes)).cast(
            "bigint"
        ),
        "removed_spans": col(result_col)["removed_spans"],
        "kept": remaining_bytes,
    }
    return (
        _with_span_removal(docs, result_col, length, shard_bytes, pieces_per_salt)
        .withColumns(output_cols)
        .drop(result_col)
    )


def strip_repeats_from_text(docs: DataFrame, length: int = 200) -> DataFrame:
    """Replace ``text`` with the content that ``remove_repeats`` keeps, without adding columns.

    Partially removed characters are dropped entirely, so texts stay valid Unicode. Documents that
    become empty are filtered out; those that were already null or empty are unchanged.
    """
    result_col = unique_column_name(docs, "cut")
    cleaned_text = col(result_col)["mended"].cast("string")
    return (
        _with_span_removal(docs, result_col, length, SHARD_BYTES, PIECES_PER_SALT)
        .filter(~cleaned_text.eqNullSafe(""))
        .withColumn("text", coalesce(cleaned_text, col("text")))
        .drop(result_col)
    )
