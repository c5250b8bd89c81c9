"""Ragged arrays with vectorized slicing, concatenation and deduplication."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tickframe.llm.arrays import lengths_to_offsets, concat_ranges


@dataclass(frozen=True)
class Ragged:
    """Row ``i`` is ``values[starts[i] : stops[i]]``. Rows may overlap or be stored out of order."""

    values: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    @staticmethod
    def packed(values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Build a ragged array from rows stored contiguously in ``values``."""
        offsets = lengths_to_offsets(lengths)
        return Ragged(values, offsets[:-1], offsets[1:])

    @staticmethod
    def from_arrow(strings: pa.Array, dtype: type | np.dtype = np.uint8) -> "Ragged":
        """Build a ragged array by interpreting each string's bytes as ``dtype`` values."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        bounds = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
        bounds = bounds // np.dtype(dtype).itemsize
        return Ragged(np.frombuffer(data, dtype, bounds[-1]), bounds[:-1], bounds[1:])

    @staticmethod
    def stacked(*parts: "Ragged") -> "Ragged":
        """Stack ragged arrays vertically, preserving row order."""
        offsets = lengths_to_offsets([len(part.values) for part in parts])
        return Ragged(
            np.concatenate([part.values for part in parts]),
            np.concatenate(
                [part.starts + offset for part, offset in zip(parts, offsets)]
            ),
            np.concatenate(
                [part.stops + offset for part, offset in zip(parts, offsets)]
            ),
        )

    @staticmethod
    def zipped(*parts: "Ragged") -> "Ragged":
        """Concatenate corresponding rows of ragged arrays that have the same row count."""
        interleaved_indices = (
            np.arange(len(parts) * len(parts[0])).reshape(len(parts), -1).T.ravel()
        )
        values = Ragged.stacked(*parts)[interleaved_indices].flat()
        return Ragged.packed(values, sum(part.lengths for part in parts))

    def __len__(self) -> int:
        return len(self.starts)

    def __getitem__(self, rows: np.ndarray | slice) -> "Ragged":
        return Ragged(self.values, self.starts[rows], self.stops[rows])

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return self.stops - self.starts

    def flat(self) -> np.ndarray:
        """Flatten all rows into a single array."""
        return self.values[concat_ranges(self.starts, self.lengths)]

    def grouped(self, group_sizes: np.ndarray) -> "Ragged":
        """Concatenate each group of ``group_sizes[i]`` consecutive rows into a single row."""
        bounds = lengths_to_offsets(self.lengths)[lengths_to_offsets(group_sizes)]
        return Ragged(self.flat(), bounds[:-1], bounds[1:])

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding each row's bytes."""
        offsets = lengths_to_offsets(self.lengths) * self.values.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.flat())]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array with one list per row."""
        return pa.ListArray.from_arrays(lengths_to_offsets(self.lengths), self.flat())

    def distinct(self) -> tuple["Ragged", np.ndarray]:
        """Return the distinct rows and each original row's index into them."""
        encoded = self.to_binary().dictionary_encode()
        return (
            Ragged.from_arrow(encoded.dictionary, self.values.dtype),
            encoded.indices.to_numpy(),
        )
