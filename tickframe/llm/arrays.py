"""NumPy and Arrow helpers for working on many texts at once inside a task."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Two large odd multipliers with evenly mixed bits.
_HASH_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def combine_hashes(first: np.ndarray, second: np.ndarray | np.uint64) -> np.ndarray:
    """One 64-bit hash of two 64-bit values, which depends on their order."""
    mixed = first * _HASH_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(32)
    mixed += second
    mixed *= _HASH_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(29)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several runs starts when they are laid end to end, and where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """For runs laid end to end, the number of the run that each position belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``[start, start + length)``, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs in some column from the row before it."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and stops of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into ranges whose sizes total at most ``limit`` plus one row's.

    Workers outlive their tasks, so what Arrow has cached for the work is given back afterwards.
    """
    cuts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes + 1)[:-1] // limit)
    ).tolist()
    yield from (slice(start, stop) for start, stop in pairwise([*cuts, len(sizes)]))
    pa.default_memory_pool().release_unused()


def chunk_texts(texts: pa.Array, n_bytes: int = 1 << 20) -> Iterator[slice]:
    """Cut texts into ranges of about ``n_bytes``, to bound working memory."""
    return chunk_by_size(pc.binary_length(texts).to_numpy(), n_bytes)


class TokenizedTexts(NamedTuple):
    """The words of several texts, in order, as ``ids`` into their ``distinct`` spellings."""

    distinct: pa.Array
    ids: np.ndarray
    per_text: np.ndarray

    def distinct_hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word, the same in every task."""
        spellings = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts at spaces and the control characters from tab to carriage return."""
    pieces = pc.ascii_split_whitespace(texts)
    flat = pieces.flatten()
    is_word = pc.binary_length(flat).to_numpy() > 0
    encoded = flat.filter(is_word).dictionary_encode()
    owners = lengths_to_run_ids(pc.list_value_length(pieces).to_numpy())[is_word]
    per_text = np.bincount(owners, minlength=len(texts))
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), per_text)
