"""A hierarchical index of 64-bit fingerprints for Hamming distance search (based on Tang et al., EDBT 2015).

Fingerprints that are adjacent in Gray code order share many bits. Each node covers a contiguous range of fingerprints
and stores their common bits, excluding those already stored by an ancestor. A search accumulates the Hamming distance
as it descends, checking each bit once, and prunes a subtree as soon as the distance exceeds the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from treering.llm.arrays import concat_ranges

FANOUT = 4
# Maximum number of (query, node) pairs that a search expands in one batch.
MAX_FRONTIER_SIZE = 2**17


@dataclass
class IndexLevel:
    """The nodes at one tree level, each with a bit ``mask`` and ``pattern``, last leaf index and child range."""

    mask: np.ndarray
    pattern: np.ndarray
    last_leaf: np.ndarray
    first_child: np.ndarray | None = None
    children: np.ndarray | None = None


class GrayIndex:
    """An index with one tree per group of fingerprints. ``levels`` is ordered from the leaves to the roots."""

    def __init__(self, fingerprints: np.ndarray, groups: np.ndarray) -> None:
        """Index unsigned fingerprints that are sorted by group and Gray rank. Groups are numbered from zero."""
        self.levels = [
            IndexLevel(
                ~np.zeros_like(fingerprints), fingerprints, np.arange(len(fingerprints))
            )
        ]
        while len(groups) > groups[-1] + 1:
            child_level = self.levels[-1]
            index_in_group = np.arange(len(groups)) - np.searchsorted(groups, groups)
            first_child = np.flatnonzero(index_in_group % FANOUT == 0)
            child_counts = np.diff(first_child, append=len(groups))
            common_ones = np.bitwise_and.reduceat(
                child_level.mask & child_level.pattern, first_child
            )
            common_zeros = np.bitwise_and.reduceat(
                child_level.mask & ~child_level.pattern, first_child
            )
            child_level.mask &= ~np.repeat(common_ones | common_zeros, child_counts)
            last_leaf = child_level.last_leaf[first_child + child_counts - 1]
            self.levels.append(
                IndexLevel(
                    common_ones | common_zeros,
                    common_ones,
                    last_leaf,
                    first_child,
                    child_counts,
                )
            )
            groups = groups[first_child]

    def search(
        self,
        queries: np.ndarray,
        groups: np.ndarray,
        start_after: np.ndarray,
        radius: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query indices, fingerprint indices) for pairs within Hamming distance ``radius``.

        Each query searches only the leaves in its group's tree whose index is greater than its ``start_after`` value.
        """
        stack = [
            (
                len(self.levels) - 1,
                np.arange(len(queries)),
                groups,
                np.zeros(len(queries), dtype=np.uint8),
            )
        ]
        while stack:
            height, query_ids, node_ids, distances = stack.pop()
            level = self.levels[height]
            distances = distances + np.bitwise_count(
                (queries[query_ids] ^ level.pattern[node_ids]) & level.mask[node_ids]
            )
            is_candidate = (distances <= radius) & (
                level.last_leaf[node_ids] > start_after[query_ids]
            )
            query_ids = query_ids[is_candidate]
            node_ids = node_ids[is_candidate]
            distances = distances[is_candidate]
            if height == 0:
                yield query_ids, node_ids
                continue
            for start in range(0, len(query_ids), MAX_FRONTIER_SIZE):
                batch = slice(start, start + MAX_FRONTIER_SIZE)
                child_counts = level.children[node_ids[batch]]
                child_ids = concat_ranges(
                    level.first_child[node_ids[batch]], child_counts
                )
                stack.append(
                    (
                        height - 1,
                        np.repeat(query_ids[batch], child_counts),
                        child_ids,
                        np.repeat(distances[batch], child_counts),
                    )
                )
