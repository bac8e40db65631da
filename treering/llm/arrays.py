"""Small NumPy routines that several operators use inside their tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class PackedStrings:
    """The bytes of some strings side by side. String i is ``content[offsets[i] : offsets[i + 1]]``."""

    content: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> PackedStrings:
        """A view of Arrow strings, none of them null."""
        strings = strings.cast(pa.large_binary())
        _, offsets, content = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        return cls(
            np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def cut(self, between: np.ndarray) -> pa.LargeListArray:
        """Each string as a list of parts. ``between`` says for every two neighbouring bytes whether to cut there."""
        marks = np.concatenate([[True], between, [True]])[: len(self.content) + 1]
        marks[self.offsets] = True
        bounds = np.flatnonzero(marks)
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(self.content)]
        parts = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
        return pa.LargeListArray.from_arrays(
            np.searchsorted(bounds, self.offsets), parts
        )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several integer ranges, one range after the other."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which a run of rows that are equal in all the columns begins."""
    begins = np.zeros(len(columns[0]), dtype=bool)
    begins[:1] = True
    for column in columns:
        begins[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(begins)


def union_components(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Link each left item to its right item, in place. An item's label is the smallest item that it is linked to."""
    while (apart := labels[left] != labels[right]).any():
        left = labels[left[apart]]
        right = labels[right[apart]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(above := labels[labels], labels):
            labels[:] = above
