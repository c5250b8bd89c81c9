"""Suffix array and permuted longest common prefix (LCP) array construction for a single shard.

Implements vectorized versions of SA-IS induced sorting (Nong, Zhang and Chan, 2009) and the
irreducible LCP algorithm (Kärkkäinen, Manzini and Puglisi, 2009).
"""

import numpy as np

from tickframe.llm.arrays import run_start_mask, lengths_to_offsets, concat_ranges

_PENDING = -1
_MAX_BATCH_SIZE = 1 << 15


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return suffix start offsets in lexicographic order. ``data`` must be under 2**30 bytes."""
    if not len(data):
        return np.zeros(0, np.int32)
    return _sort_suffixes(np.append(data.astype(np.int32) + 1, np.int32(0)))[1:]


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort the suffixes of a string terminated by a unique 0 sentinel."""
    is_s_type = _classify_suffixes(symbols)
    is_lms = is_s_type & run_start_mask(is_s_type)
    is_lms[0] = False
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)
    buckets = _Buckets(symbols, is_s_type)

    initial_sa = buckets.induce(lms_positions[_stable_argsort(symbols[lms_positions])])
    sorted_lms = initial_sa[is_lms[initial_sa]]
    lms_indices = (np.cumsum(is_lms, dtype=np.int32) - 1)[sorted_lms]
    lengths = np.diff(lms_positions, append=lms_positions[-1]) + 1
    ranks = np.empty(len(lms_positions), np.int32)
    ranks[lms_indices] = _rank_substrings(symbols, sorted_lms, lengths[lms_indices])

    all_unique = ranks.max() + 1 == len(ranks)
    return buckets.induce(
        sorted_lms if all_unique else lms_positions[_sort_suffixes(ranks)]
    )


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next suffix). A run of equal symbols has one type."""
    run_starts = np.flatnonzero(run_start_mask(symbols))
    run_symbols = symbols[run_starts]
    return np.repeat(
        np.append(run_symbols[:-1] < run_symbols[1:], True),
        np.diff(run_starts, append=len(symbols)),
    )


def _rank_substrings(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Assign 0-based dense ranks to sorted substrings."""
    is_new = run_start_mask(lengths)
    candidates = np.flatnonzero(~is_new)
    if len(candidates):
        sizes = lengths[candidates]
        positions = concat_ranges(starts[candidates], sizes)
        prev_positions = positions + np.repeat(
            starts[candidates - 1] - starts[candidates], sizes
        )
        mismatches = symbols[positions] != symbols[prev_positions]
        is_new[candidates] = np.logical_or.reduceat(
            mismatches, lengths_to_offsets(sizes)[:-1]
        )
    return np.cumsum(is_new) - 1


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    """Compute a stable argsort of 32-bit values using NumPy's much faster plain sort."""
    packed = values.astype(np.int64) << 32 | np.arange(len(values))
    packed.sort()
    return packed & 0xFFFFFFFF


def _append_to_buckets(
    sa: np.ndarray, heads: np.ndarray, buckets: np.ndarray, suffixes: np.ndarray
) -> None:
    """Append ``suffixes`` to their buckets and advance ``heads``. ``buckets`` must be sorted."""
    bounds = np.ones(len(buckets) + 1, bool)
    np.not_equal(buckets[1:], buckets[:-1], out=bounds[1:-1])
    (bounds,) = bounds.nonzero()
    run_starts = bounds[:-1]
    counts = bounds[1:] - bounds[:-1]
    unique_buckets = buckets[run_starts]
    slots = heads[unique_buckets]
    sa[(slots - run_starts).repeat(counts) + np.arange(len(buckets))] = suffixes
    heads[unique_buckets] = slots + counts


class _Buckets:
    """Suffix buckets: an L-type bucket followed by an S-type bucket for each leading symbol."""

    def __init__(self, symbols: np.ndarray, is_s_type: np.ndarray) -> None:
        self._of = 2 * symbols + is_s_type
        sizes = np.bincount(self._of)
        self._bounds = lengths_to_offsets(sizes)
        self._holds_smaller = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)

        is_run_start = run_start_mask(symbols)
        positions = np.arange(len(symbols), dtype=np.int32)
        self._place_in_run = positions - np.maximum.accumulate(positions * is_run_start)
        # For each sweep, store the bucket of each suffix's predecessor, or -1 if it is not induced.
        prev_buckets = np.append(np.int32(0), self._of[:-1] + 1)
        prev_is_s_type = np.roll(is_s_type, 1)
        self._larger_before = prev_buckets * (is_run_start & ~prev_is_s_type) - 1
        self._smaller_before = prev_buckets * (is_run_start & prev_is_s_type) - 1

    def induce(self, lms_suffixes: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from that of the leftmost S-type (LMS) suffixes."""
        size = len(self._of)
        starts = self._bounds[:-1]
        stops = self._bounds[1:]
        # Suffix 0 has no predecessor to induce, so 0 is a safe placeholder for slots to skip.
        sa = np.where(self._holds_smaller, np.int32(0), np.int32(_PENDING))
        _append_to_buckets(sa, starts.copy(), self._of[lms_suffixes], lms_suffixes)
        self._sweep(sa, self._larger_before, starts)

        sa[self._holds_smaller] = _PENDING
        sa[0] = size - 1
        self._sweep(sa[::-1], self._smaller_before, size - stops)
        return sa

    def _sweep(
        self, sa: np.ndarray, prev_buckets: np.ndarray, bucket_starts: np.ndarray
    ) -> None:
        """Scan ``sa``, appending each suffix's predecessor to the bucket ``prev_buckets[suffix]``.

        The scan only writes ahead of its position, so all entries before the next pending slot are
        final and can be processed as one batch. A run of equal symbols would need one batch per
        symbol, so suffixes inside a run have no target bucket. Instead, all runs in a bucket are
        filled in together when the scan reaches them.
        """
        heads = bucket_starts.copy()
        pos = 0
        batch_size = 64
        while pos < len(sa):
            if sa[pos] == _PENDING:
                run_suffixes = self._rest_of_runs(
                    sa[bucket_starts[self._of[sa[pos - 1]]] : pos]
                )
                sa[pos : pos + len(run_suffixes)] = run_suffixes
            batch = sa[pos : pos + batch_size]
            min_idx = batch.argmin()
            if batch[min_idx] == _PENDING:
                batch = batch[:min_idx]
            pos += len(batch)
            batch_size = min(4 * len(batch) + 256, _MAX_BATCH_SIZE)

            targets = prev_buckets.take(batch)
            (inducing,) = (targets >= 0).nonzero()
            packed = targets[inducing].astype(np.int64) << 16 | inducing
            packed.sort()
            _append_to_buckets(sa, heads, packed >> 16, batch[packed & 0xFFFF] - 1)

    def _rest_of_runs(self, run_ends: np.ndarray) -> np.ndarray:
        """Return the remaining suffixes of the given runs, ordered by distance from the run end."""
        lengths = self._place_in_run.take(run_ends)
        (nonempty,) = lengths.nonzero()
        run_ends = run_ends[nonempty]
        lengths = lengths[nonempty]
        distances = concat_ranges(np.ones_like(lengths), lengths)
        return (run_ends.repeat(lengths) - distances)[_stable_argsort(distances)]


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at each byte offset, including ``len(data)``."""
    padded = np.append(data, np.zeros(8, np.uint8))
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,)).copy()


def permuted_lcp(data: np.ndarray, sa: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in ``sa``, indexed by text position.

    If both suffixes are preceded by the same byte, the value is the previous position's minus one.
    Only the remaining (irreducible) values are computed by direct comparison.
    """
    size = len(data)
    predecessors = np.empty(size, np.int64)
    predecessors[sa] = np.append(size, sa)[:-1]
    reducible = np.zeros(size, bool)
    reducible[1:] = (np.diff(predecessors) == 1) & (
        data[:-1] == data[predecessors[1:] - 1]
    )

    words = uint64_windows(data)
    match_ends = np.zeros(size, np.int64)
    starts = np.flatnonzero(~reducible)
    pos, pred_pos = starts, predecessors[starts]
    while len(starts):
        difference = words[pos] ^ words[pred_pos]
        equal_bytes = np.bitwise_count(~difference & (difference - np.uint64(1))) >> 3
        advance = np.minimum(equal_bytes, size - np.maximum(pos, pred_pos))
        match_ends[starts] = pos + advance
        active = np.flatnonzero(advance == 8)
        starts = starts[active]
        pos = pos[active] + 8
        pred_pos = pred_pos[active] + 8
    return np.maximum.accumulate(match_ends) - np.arange(size)
