"""Byte-level BPE as a tree reduction: encodings of halves are joined into that of the whole.

BPE keeps merging the two neighbouring parts whose concatenation has the lowest rank, the leftmost
first. Until a merge crosses a boundary, its two sides do not affect each other. It follows that a
list of tokens is the encoding of its bytes exactly if each two neighbours in it are the encoding
of theirs. So two encodings can be joined by encoding a window around their seam again: once the
window's outer tokens come out unchanged, all neighbours are known to fit and nothing further out
can change. This join is associative, with the empty encoding as its identity.

A task works on one level of all its words' trees at once. Halves and windows recur far more often
than words do, and each distinct one is encoded only once.
"""

import base64
import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from tickframe.llm import arrays
from tickframe.llm.frames import unique_column_name, sanitized_text
from tickframe.llm.ragged import Ragged

# The usual split of byte-level vocabularies: contractions, letters, digits, other signs, spaces.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

CHUNK_BYTES = 2 << 20

_LEAF_BYTES = 4
_LEAF_TOKENS = 128
# Longer windows are rare, and are merged one at a time in O(n log n).
_SHORT_WINDOW_BYTES = 48
_NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Vocabulary:
    """The rank, which is also the id, of each token, and the pattern that splits texts."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")

    def spellings(self) -> pa.Array:
        """The bytes of each token, by id; null for an id that is not in use."""
        by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(map(by_id.get, range(max(by_id) + 1)), pa.binary())


def read_vocabulary(
    name: str, folder: str | None = None, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Read lines of a base-64 token and its rank. ``folder`` defaults to ``$TOKENIZER_DIR``.

    The file is needed only where the job is submitted; the ranks travel with the tasks.
    """
    lines = Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    entries = (line.split() for line in lines if line)
    return Vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
    )


def iter_text_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Cut batches of texts down to what an encoder should hold at once."""
    return (
        texts[rows]
        for texts in batches
        for rows in arrays.chunk_texts(texts, CHUNK_BYTES)
    )


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(permutation)
    inverse[permutation] = np.arange(len(permutation))
    return inverse


def _concat_lists(lists: pa.Array, counts: np.ndarray) -> pa.Array:
    """Join each so many consecutive lists."""
    return pa.ListArray.from_arrays(
        lists.offsets.take(arrays.lengths_to_offsets(counts)), lists.values
    )


class TreeEncoder:
    """Encodes batches of texts inside one task."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._ranks = vocabulary.ranks
        self._split = regex.compile(vocabulary.pattern).findall
        self._tokens = vocabulary.spellings()
        self._spellings = Ragged.from_arrow(self._tokens)
        self._byte_tokens = np.array(
            [self._ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs, self._pair_ranks = self._mergeable_pairs()

    def _ids_of(self, strings: pa.Array) -> np.ndarray:
        """The token that each string is, or -1."""
        return (
            pc.index_in(strings.cast(pa.binary()), self._tokens)
            .fill_null(-1)
            .to_numpy()
        )

    def _mergeable_pairs(self) -> tuple[pd.Index, np.ndarray]:
        """Every way to cut a token into two others, and the ranks; one more stands for no merge."""
        n_cuts = np.maximum(self._spellings.lengths - 1, 0)
        ranks = arrays.lengths_to_run_ids(n_cuts)
        whole = self._spellings[ranks]
        cuts = arrays.concat_ranges(self._spellings.starts + 1, n_cuts)
        first = self._ids_of(
            Ragged(whole.values, whole.starts, cuts).to_binary()
        ).astype(np.int64)
        second = self._ids_of(Ragged(whole.values, cuts, whole.stops).to_binary())
        exists = (first >= 0) & (second >= 0)
        return pd.Index((first << 32 | second)[exists]), np.append(
            ranks[exists], _NO_MERGE
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """The token ids of each text. Tokens never cross the matches of the split pattern."""
        split = [
            pa.array(self._split(t.as_py(), concurrent=False), pa.string())
            for t in texts
        ]
        words = pa.concat_arrays(split).dictionary_encode()
        # A word that is itself a token is taken as that token.
        own_ids = self._ids_of(words.dictionary)
        is_token = own_ids >= 0
        spelt = Ragged.from_arrow(words.dictionary)
        others = Ragged(
            spelt.values, spelt.starts, np.where(is_token, spelt.starts, spelt.stops)
        )
        encoded = Ragged.zipped(
            Ragged.packed(own_ids[is_token], is_token), self.reduce(others)
        )
        return _concat_lists(
            encoded.to_lists().take(words.indices), [len(own) for own in split]
        )

    def reduce(self, strings: Ragged) -> Ragged:
        """Encode each string of bytes by encoding its halves and joining the results."""
        distinct, places = strings.distinct()
        is_leaf = distinct.lengths <= _LEAF_BYTES
        encoded = self.merge(distinct[is_leaf])
        inner = distinct[~is_leaf]
        if len(inner):
            middles = (inner.starts + inner.stops) // 2
            starts = np.append(inner.starts, middles)
            stops = np.append(middles, inner.stops)
            halves = self.reduce(Ragged(inner.values, starts, stops))
            encoded = Ragged.stacked(
                encoded, self.join(halves[: len(inner)], halves[len(inner) :])
            )
        return encoded[_invert_permutation(np.argsort(~is_leaf, kind="stable"))[places]]

    def join(self, left: Ragged, right: Ragged) -> Ragged:
        """Row by row, the encoding of two encodings' bytes. An unstable side doubles its window."""
        both = Ragged.zipped(left, right)
        seams = both.starts + left.lengths
        reach = (left.lengths > 0) & (right.lengths > 0)
        windows = Ragged(both.values, seams - reach, seams + reach)
        rows = np.flatnonzero(reach)
        settled = [np.flatnonzero(~reach)]
        middles = [windows[settled[0]]]
        while len(rows):
            old = windows[rows]
            distinct, places = old.distinct()
            new = self.merge(
                self._spellings[distinct.flat()].grouped(distinct.lengths)
            )[places]
            left_moved = new.values[new.starts] != old.values[old.starts]
            right_moved = new.values[new.stops - 1] != old.values[old.stops - 1]
            whole, seam = both[rows], seams[rows]
            starts = np.maximum(
                old.starts - left_moved * (seam - old.starts), whole.starts
            )
            stops = np.minimum(
                old.stops + right_moved * (old.stops - seam), whole.stops
            )
            holds = (starts == old.starts) & (stops == old.stops)
            windows.starts[rows], windows.stops[rows] = starts, stops
            settled.append(rows[holds])
            middles.append(new[holds])
            rows = rows[~holds]
        return Ragged.zipped(
            Ragged(both.values, both.starts, windows.starts),
            Ragged.stacked(*middles)[_invert_permutation(np.concatenate(settled))],
            Ragged(both.values, windows.stops, both.stops),
        )

    def merge(self, strings: Ragged) -> Ragged:
        """Encode leaves or windows from their single bytes."""
        is_long = strings.lengths > _SHORT_WINDOW_BYTES
        long = [
            self._merge_long(data) for data in strings[is_long].to_binary().to_pylist()
        ]
        ids = np.fromiter(chain.from_iterable(long), np.int32)
        parts = self._merge_short(strings[~is_long]), Ragged.packed(
            ids, [len(own) for own in long]
        )
        return Ragged.stacked(*parts)[
            _invert_permutation(np.argsort(is_long, kind="stable"))
        ]

    def _ranks_after(
        self, ids: np.ndarray, owners: np.ndarray, at: np.ndarray
    ) -> np.ndarray:
        """The rank of the part at each of these places together with the next one of its string."""
        after = np.minimum(at + 1, len(ids) - 1)
        found = self._pairs.get_indexer(ids[at].astype(np.int64) << 32 | ids[after])
        return self._pair_ranks[
            np.where((after > at) & (owners[after] == owners[at]), found, -1)
        ]

    def _merge_short(self, strings: Ragged) -> Ragged:
        """Let every string make its next merge, until none has any."""
        ids, owners = self._byte_tokens[strings.flat()], arrays.lengths_to_run_ids(
            strings.lengths
        )
        ranks = self._ranks_after(ids, owners, np.arange(len(ids)))
        while len(possible := np.flatnonzero(ranks < _NO_MERGE)):
            firsts = np.flatnonzero(arrays.run_start_mask(owners[possible]))
            best = (
                np.minimum.reduceat(ranks[possible] << 32 | possible, firsts)
                & 0xFFFFFFFF
            )
            ids[best] = ranks[best]
            ids, owners, ranks = (
                np.delete(column, best + 1) for column in (ids, owners, ranks)
            )
            merged = best - np.arange(len(best))
            changed = np.append(np.maximum(merged - 1, 0), merged)
            ranks[changed] = self._ranks_after(ids, owners, changed)
        return Ragged.packed(ids, np.bincount(owners, minlength=len(strings)))

    def _merge_long(self, data: bytes) -> list[int]:
        """Take one string's merges from a heap."""
        size, rank_of = len(data), self._ranks.get
        # A part is known by its start. Its stop becomes 0 when it is merged into its predecessor.
        stops = list(range(1, size + 1))
        predecessors = list(range(-1, size))
        pairs = (
            (rank_of(data[at : at + 2]), at, at + 1, at + 2) for at in range(size - 1)
        )
        heap = sorted(pair for pair in pairs if pair[0] is not None)
        while heap:
            _, start, middle, stop = heapq.heappop(heap)
            if stops[start] != middle or stops[middle] != stop:
                continue
            stops[start], stops[middle], predecessors[stop] = stop, 0, start
            before = predecessors[start]
            if start and (rank := rank_of(data[before:stop])) is not None:
                heapq.heappush(heap, (rank, before, start, stop))
            if stop < size and (rank := rank_of(data[start : stops[stop]])) is not None:
                heapq.heappush(heap, (rank, start, stop, stops[stop]))
        return [
            self._ranks[data[start:stop]] for start, stop in enumerate(stops) if stop
        ]


def decode_lists(lists: pa.Array, spellings: pa.Array) -> pa.Array:
    """The bytes of each list of ids: leaves of tokens are spelt, then concatenated in pairs.

    A list that is null, or holds a null or unknown id, gives null.
    """
    counts = pc.list_value_length(lists).fill_null(0).to_numpy()
    decoded = []
    for rows in arrays.chunk_by_size(counts, 1 << 20):
        ids = lists[rows].flatten()
        is_known = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(spellings)))
        nodes = spellings.take(pc.if_else(is_known, ids, None))
        n_nodes = counts[rows]
        for fan_in in chain([_LEAF_TOKENS], repeat(2)):
            nodes, n_nodes = _build_parent_level(nodes, n_nodes, fan_in)
            if len(nodes) == len(n_nodes):
                break
        decoded.append(pc.if_else(lists[rows].is_valid(), nodes, None))
    return pa.concat_arrays(decoded)


def _build_parent_level(
    nodes: pa.Array, n_nodes: np.ndarray, fan_in: int
) -> tuple[pa.Array, np.ndarray]:
    """The next level of trees that have ``n_nodes`` each, and their numbers of nodes there."""
    n_parents = np.maximum(-(-n_nodes // fan_in), 1)
    firsts = np.repeat(arrays.lengths_to_offsets(n_nodes)[:-1], n_parents)
    firsts += fan_in * arrays.concat_ranges(np.zeros_like(n_parents), n_parents)
    children = pa.ListArray.from_arrays(np.append(firsts, len(nodes)), nodes)
    return pc.binary_join(children, b""), n_parents


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the ``token_ids`` of each whole text; null and empty texts have none.

    The strings of special tokens are ordinary text. Nothing is shuffled.
    """

    @arrow_udf("array<int>")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(TreeEncoder(vocabulary).encode, iter_text_chunks(batches))

    return docs.withColumn("token_ids", encode_texts(sanitized_text()))


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the bytes that ``token_ids`` stand for as ``decoded``; null if they stand for none."""
    spellings = vocabulary.spellings()

    @arrow_udf("binary")
    def decode_ids(lists: pa.Array) -> pa.Array:
        return decode_lists(lists, spellings)

    return rows.withColumn("decoded", decode_ids("token_ids"))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encode`` and then ``decode``, in one Python worker per task instead of two."""

    @arrow_udf("token_ids array<int>, decoded binary")
    def there_and_back(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        spellings = vocabulary.spellings()
        for ids in map(TreeEncoder(vocabulary).encode, iter_text_chunks(batches)):
            columns = ids, decode_lists(ids, spellings)
            yield pa.StructArray.from_arrays(columns, ["token_ids", "decoded"])

    both = unique_column_name(docs, "both")
    columns = {name: col(both)[name] for name in ("token_ids", "decoded")}
    return (
        docs.withColumn(both, there_and_back(sanitized_text()))
        .withColumns(columns)
        .drop(both)
    )
