"""Numpy and Arrow helpers for the work that the operators do inside a task."""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble integers into unsigned 64-bit hashes, one to one."""
    hashes = values.astype(np.uint64, copy=False) + GOLDEN_RATIO_64
    hashes ^= hashes >> 30
    hashes *= _MIX_MULTIPLIERS[0]
    hashes ^= hashes >> 27
    hashes *= _MIX_MULTIPLIERS[1]
    hashes ^= hashes >> 31
    return hashes


def hash_sequences(columns: Sequence[np.ndarray]) -> np.ndarray:
    """One hash for each sequence that takes its first item from the first of `columns`, and so on."""
    hashes = columns[0].astype(np.uint64)
    for column in columns[1:]:
        hashes *= GOLDEN_RATIO_64
        hashes += column.astype(np.uint64, copy=False)
    return mix(hashes)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these sizes start, followed by where the last one ends."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The runs of consecutive integers with these starts and sizes, end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of rows that are equal in all `columns`."""
    cut = np.zeros(len(columns[0]) + 1, bool)
    cut[[0, -1]] = True
    for column in columns:
        cut[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(cut)


def search(ordered: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each of `wanted` in a sorted array, or -1."""
    if not len(ordered):
        return np.full(len(wanted), -1)
    places = np.minimum(np.searchsorted(ordered, wanted), len(ordered) - 1)
    return np.where(ordered[places] == wanted, places, -1)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of each run of `values`, as a binary column."""
    bounds = (offsets * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


class Ragged(NamedTuple):
    """A list of `values` for each row, stored end to end."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.Array) -> "Ragged":
        return cls(
            lists.flatten().to_numpy(),
            sizes_to_offsets(lists.value_lengths().to_numpy()),
        )

    def to_arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def bounds(self) -> Iterator[tuple[int, int]]:
        return pairwise(self.offsets.tolist())

    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def rows(self, start: int, end: int) -> "Ragged":
        offsets = self.offsets[start : end + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def take(self, rows: np.ndarray) -> "Ragged":
        sizes = self.sizes[rows]
        return Ragged(
            self.values[ranges(self.offsets[rows], sizes)], sizes_to_offsets(sizes)
        )

    def where(self, keep: np.ndarray) -> "Ragged":
        """The same rows with only the values that `keep` marks."""
        kept = np.flatnonzero(keep)
        return Ragged(self.values[kept], np.searchsorted(kept, self.offsets))

    def sums(self, amounts: np.ndarray) -> np.ndarray:
        """Each row's total of `amounts`, which has an entry for each value."""
        totals = np.zeros(len(self.offsets) - 1, np.result_type(amounts, np.int64))
        filled = np.flatnonzero(self.sizes)
        totals[filled] = np.add.reduceat(
            amounts, self.offsets[filled], dtype=totals.dtype
        )
        return totals

    def distinct(self) -> "Ragged":
        """Each row as a sorted set."""
        values = self.values.copy()
        for start, end in self.bounds():
            values[start:end].sort()
        first = np.ones(len(values) + 1, bool)
        first[1:-1] = values[1:] != values[:-1]
        first[self.offsets] = True
        return Ragged(values, self.offsets).where(first[:-1])

    def shingles(self, width: int) -> "Ragged":
        """The hash of every `width` consecutive values. A row of fewer, but not none, is one shingle."""
        total = len(self.values)
        sizes = self.sizes
        starts = self.offsets[:-1]
        padded = np.concatenate(
            [self.values, np.zeros(width, np.uint64)], dtype=np.uint64
        )
        hashes = hash_sequences(
            [padded[shift : shift + total] for shift in range(width)]
        )
        short = np.flatnonzero((sizes > 0) & (sizes < width))
        hashes[starts[short]] = hash_sequences(
            [
                np.where(
                    shift < sizes[short], padded[starts[short] + shift], GOLDEN_RATIO_64
                )
                for shift in range(width)
            ]
        )
        counts = np.maximum(sizes - width + 1, np.minimum(sizes, 1))
        return Ragged(
            np.delete(hashes, ranges(starts + counts, sizes - counts)),
            sizes_to_offsets(counts),
        )
