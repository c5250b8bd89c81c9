"""Banded alignment of two sequences of hashes."""

import numpy as np

_ROWS_PER_STRIP = 512


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    min_length = min(len(first), len(second))
    return int(np.append(first[:min_length] != second[:min_length], True).argmax())


def _build_match_masks(rows: np.ndarray, columns: np.ndarray) -> list[int]:
    """Return one bitmask per row, with a bit set for each column that has the same symbol."""
    symbols, row_symbol_ids = np.unique(rows, return_inverse=True)
    candidate_ids = np.minimum(np.searchsorted(symbols, columns), len(symbols) - 1)
    matched = np.flatnonzero(symbols[candidate_ids] == columns)
    mask_size = len(columns) // 8 + 1
    bits = np.zeros(len(symbols) * mask_size, np.uint8)
    np.add.at(
        bits,
        candidate_ids[matched] * mask_size + matched // 8,
        (1 << matched % 8).astype(np.uint8),
    )
    packed = bits.tobytes()
    offsets = (row_symbol_ids * mask_size).tolist()
    return [
        int.from_bytes(packed[offset : offset + mask_size], "little")
        for offset in offsets
    ]


def _banded_lcs_length(
    rows: np.ndarray, columns: np.ndarray, lower_band: int, upper_band: int
) -> int:
    """Return the length of the longest common subsequence within a band around the main diagonal.

    Uses the bit-parallel algorithm of Hyyrö (2004): each row of the dynamic programming table is
    a bit vector whose zero bits mark the columns where the score increases. Only the columns
    reachable from the current strip of rows are stored.
    """
    score = low = high = state = 0
    for strip_start in range(0, len(rows), _ROWS_PER_STRIP):
        strip = rows[strip_start : strip_start + _ROWS_PER_STRIP]
        shift = max(strip_start - lower_band, 0) - low
        score += shift - (state & ((1 << shift) - 1)).bit_count()
        low += shift
        overlap_mask = (1 << (high - low)) - 1
        high = min(strip_start + len(strip) + upper_band, len(columns))
        window_mask = (1 << (high - low)) - 1
        state = (state >> shift) | (window_mask ^ overlap_mask)
        for match_mask in _build_match_masks(strip, columns[low:high]):
            if matches := state & match_mask:
                state = ((state + matches) | (state - matches)) & window_mask
    return score + (high - low) - state.bit_count()


def alignment_identity(
    first: np.ndarray, second: np.ndarray, threshold: float
) -> float:
    """Return the fraction of matching columns in the optimal insertion/deletion alignment.

    This equals the Jaccard similarity when the shared symbols appear in the same order, and is
    lower when they are reordered. The band is just wide enough for the result to be exact
    whenever it reaches ``threshold``; otherwise the result is only guaranteed to be below it.
    """
    total_length = len(first) + len(second)
    min_matches = int(threshold * total_length / (1 + threshold))
    lower_band = len(first) - min_matches
    upper_band = len(second) - min_matches
    if min(lower_band, upper_band) < 0:
        return 0.0
    n_prefix = _common_prefix_length(first, second)
    first = first[n_prefix:][::-1]
    second = second[n_prefix:][::-1]
    n_suffix = _common_prefix_length(first, second)
    n_matches = (
        n_prefix
        + n_suffix
        + _banded_lcs_length(
            first[n_suffix:], second[n_suffix:], lower_band, upper_band
        )
    )
    return n_matches / (total_length - n_matches) if total_length else 1.0
