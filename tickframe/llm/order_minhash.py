"""Order MinHash sketches of word shingles (Marçais, DeBlasio, Pandey and Kingsford, 2019)."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tickframe.llm import arrays

_POSITION_MASK = np.uint64(0xFFFFFFFF)
_SELECTED_SENTINEL = np.iinfo(np.uint64).max


def label_occurrences(shingles: np.ndarray, shingle_counts: np.ndarray) -> np.ndarray:
    """Hash each shingle together with its zero-based occurrence index within its text."""
    order = np.argsort(shingles, kind="stable")
    is_first = arrays.run_start_mask(
        shingles[order], arrays.lengths_to_run_ids(shingle_counts)[order]
    )
    positions = np.arange(len(order))
    occurrences = np.empty(len(order), np.uint64)
    occurrences[order] = positions - np.maximum.accumulate(positions * is_first)
    return arrays.combine_hashes(shingles, occurrences)


def _split_by_text(
    shingles: np.ndarray, shingle_counts: np.ndarray
) -> list[np.ndarray]:
    return [
        shingles[start:stop]
        for start, stop in pairwise(arrays.lengths_to_offsets(shingle_counts).tolist())
    ]


@dataclass(frozen=True)
class OrderMinHash:
    """Computes word shingles and Order MinHash sketches for texts.

    A sketch is the ``sample_size`` occurrence-labelled shingles that rank lowest under one hash
    function, listed in text order. Two texts with alignment identity ``s`` share a given sketch
    with probability about ``s ** sample_size``. With the defaults, a pair at 0.8 has a 0.003%
    chance of sharing no sketch, and a pair at 0.3 has a 15% chance of sharing at least one.
    """

    shingle_words: int = 5
    sample_size: int = 4
    n_sketches: int = 20
    seed: int = 0

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all lowercased word shingles in order, and the count per text.

        A text with fewer than ``shingle_words`` words, even an empty one, is padded to one shingle.
        """
        words = arrays.split_words(pc.utf8_lower(texts))
        padded_lengths = np.maximum(words.per_text, self.shingle_words)
        offsets = arrays.lengths_to_offsets(padded_lengths)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[arrays.concat_ranges(offsets[:-1], words.per_text)] = (
            words.distinct_hashes()[words.ids]
        )
        hashes = padded
        for shift in range(1, self.shingle_words):
            hashes = arrays.combine_hashes(hashes[:-1], padded[shift:])
        shingle_counts = padded_lengths - self.shingle_words + 1
        return (
            hashes[arrays.concat_ranges(offsets[:-1], shingle_counts)],
            shingle_counts,
        )

    def sequences(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the shingle hashes of each text."""
        for chunk in arrays.chunk_texts(texts):
            yield from _split_by_text(*self.shingles(texts[chunk]))

    def sketches(self, shingles: np.ndarray, shingle_counts: np.ndarray) -> np.ndarray:
        """Return a matrix of 64-bit sketch hashes with shape ``(n_texts, n_sketches)``."""
        labelled = label_occurrences(shingles, shingle_counts)
        starts = arrays.lengths_to_offsets(shingle_counts)[:-1]
        positions = np.arange(len(labelled), dtype=np.uint64)
        rng = np.random.default_rng(self.seed)
        multipliers = rng.integers(
            1 << 64, size=self.n_sketches, dtype=np.uint64
        ) | np.uint64(1)
        columns = []
        for multiplier in multipliers:
            ranks = (labelled * multiplier) & ~_POSITION_MASK | positions
            selected = []
            for _ in range(self.sample_size):
                min_ranks = np.minimum.reduceat(ranks, starts)
                # Fall back to a text's first shingle once all of its shingles have been selected.
                selected.append(
                    np.where(
                        min_ranks == _SELECTED_SENTINEL,
                        starts,
                        (min_ranks & _POSITION_MASK).astype(int),
                    )
                )
                ranks[selected[-1]] = _SELECTED_SENTINEL
            sketch = np.full(len(starts), multiplier)
            for shingle_indices in np.sort(selected, axis=0):
                sketch = arrays.combine_hashes(sketch, labelled[shingle_indices])
            columns.append(sketch)
        return np.column_stack(columns).view(np.int64)

    def signature_column(self, text: Column) -> Column:
        """Return a struct of the text's ``sketches`` and a 128-bit ``digest`` of its shingles."""

        @arrow_udf("digest binary, sketches array<bigint>")
        def compute_signatures(texts: pa.Array) -> pa.Array:
            digests, sketches = [], []
            for chunk in arrays.chunk_texts(texts):
                shingled = self.shingles(texts[chunk])
                digests.extend(map(xxhash.xxh3_128_digest, _split_by_text(*shingled)))
                sketches.extend(self.sketches(*shingled))
            columns = pa.array(digests, pa.binary()), pa.array(
                sketches, pa.list_(pa.int64())
            )
            return pa.StructArray.from_arrays(columns, ["digest", "sketches"])

        return compute_signatures(text)

    def shingle_column(self, text: Column) -> Column:
        """Return an array column of the text's shingle hashes, in order."""

        @arrow_udf("array<bigint>")
        def hash_shingles(texts: pa.Array) -> pa.Array:
            signed_hashes = [
                sequence.view(np.int64) for sequence in self.sequences(texts)
            ]
            return pa.array(signed_hashes, pa.list_(pa.int64()))

        return hash_shingles(text)
