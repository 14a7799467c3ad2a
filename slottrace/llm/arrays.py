"""NumPy building blocks for the work inside a task."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class RaggedArray:
    """Rows of different lengths in one array; row ``i`` starts at ``offsets[i]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Cut ``values`` into consecutive rows."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_arrow(cls, lists: pa.ChunkedArray) -> RaggedArray:
        """The rows of a list column without nulls."""
        lists = lists.combine_chunks()
        return cls.of_lengths(
            lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        )

    def to_arrow(self) -> pa.ListArray:
        """Rows of 64-bit integers as an ``array<bigint>`` column."""
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.values.view(np.int64)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def through(self, table: np.ndarray) -> RaggedArray:
        """The same rows, with each value looked up in ``table``."""
        return RaggedArray(table[self.values], self.offsets)

    def take(self, rows: np.ndarray) -> RaggedArray:
        """The given rows, in the given order."""
        starts = self.offsets[rows]
        return self.stretches(starts, self.offsets[rows + 1] - starts)

    def stretches(self, starts: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """One row for each stretch of the values."""
        return RaggedArray.of_lengths(
            self.values[concat_ranges(starts, lengths)], lengths
        )

    def where(self, keep: np.ndarray) -> RaggedArray:
        """The same rows with only the values that ``keep`` marks."""
        kept = np.flatnonzero(keep)
        return RaggedArray(self.values[kept], np.searchsorted(kept, self.offsets))

    def reduce(self, operation: np.ufunc) -> np.ndarray:
        """Each row folded by ``operation``, such as ``np.add``; 0 for an empty row."""
        filled = self.lengths > 0
        folded = operation.reduceat(self.values, self.offsets[:-1][filled])
        result = np.zeros((len(self), *self.values.shape[1:]), folded.dtype)
        result[filled] = folded
        return result

    def tally(self) -> tuple[RaggedArray, np.ndarray]:
        """Each row's distinct values in ascending order, and how often each occurs in its row."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        first = np.ones(len(values) + 1, bool)
        first[1:-1] = values[1:] != values[:-1]
        first[self.offsets] = True
        return RaggedArray(values, self.offsets).where(first[:-1]), np.diff(
            np.flatnonzero(first)
        )

    def distinct(self) -> RaggedArray:
        """Each row as a sorted set."""
        return self.tally()[0]

    def windows(self, size: int, stride: int) -> tuple[np.ndarray, RaggedArray]:
        """Overlapping windows that cover every row to its end, and before them the row of each.

        A row's last window is moved back to be full. An empty row has one empty window.
        """
        beyond = np.maximum(self.lengths - size, 0)
        counts = -(-beyond // stride) + 1
        rows = np.repeat(np.arange(len(self)), counts)
        starts = (
            np.minimum(concat_ranges(0, counts) * stride, beyond[rows])
            + self.offsets[rows]
        )
        return rows, self.stretches(starts, np.minimum(self.lengths, size)[rows])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - before, lengths)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit integers; the constants are those of SplitMix64."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_ngrams(hashes: RaggedArray, size: int) -> RaggedArray:
    """A 64-bit hash of every ``size`` consecutive values of each row, in order.

    A shorter row gives one hash of all its values, and an empty row none.
    """
    lengths = hashes.lengths
    starts = hashes.offsets[:-1] + np.arange(len(hashes)) * size
    total = len(hashes.values) + len(hashes) * size
    padded = np.zeros(total + size, np.uint64)
    padded[concat_ranges(starts, lengths)] = hashes.values
    rolled = padded[:total].copy()
    for step in range(1, size):
        rolled *= np.uint64(0xD6E8FEB86659FD93)
        rolled += padded[step : total + step]
    counts = np.maximum(lengths - size + 1, np.minimum(lengths, 1))
    return RaggedArray.of_lengths(
        splitmix64(rolled[concat_ranges(starts, counts)]), counts
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """The logistic function, in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
