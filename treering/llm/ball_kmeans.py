"""The Ball k-means assignment step (Xia et al., 2020), vectorized across all product quantization codebooks.

The subvectors assigned to a centroid form a *ball* whose radius is the distance to the farthest one. A subvector can
be reassigned to another centroid only if the midpoint between the two centroids lies in the ball, which makes that
centroid a *neighbour*. These midpoints, nearest first, divide the ball into a *stable region*, which needs no
comparisons, and *rings* (annuli): a subvector in ring k is compared only with the k nearest neighbours.

All distances are squared and computed with exact integer arithmetic. A subvector exactly on a boundary belongs to the
outer ring, because ties go to the lower centroid index.
"""

from __future__ import annotations

from math import isqrt
from typing import NamedTuple

import numpy as np

INT64_MAX = 2**63 - 1


class ClusterAssignment(NamedTuple):
    """The ``codes`` and squared ``distances`` of each row's subvectors, and the number of neighbour ``comparisons``."""

    codes: np.ndarray
    distances: np.ndarray
    comparisons: int


def widen_if_overflow(subvectors: np.ndarray) -> np.ndarray:
    """Cast to Python integers if a squared distance between rows could overflow int64; otherwise return the input."""
    max_safe_value = isqrt(INT64_MAX // max(subvectors[0].size, 1)) // 2
    return (
        subvectors
        if np.abs(subvectors).max(initial=0) <= max_safe_value
        else subvectors.astype(object)
    )


class CodebookGeometry:
    """Precomputed neighbours and ring boundaries for codebooks of shape (subspaces, centroids, subvector dimension)."""

    def __init__(self, codebooks: np.ndarray) -> None:
        num_subspaces, num_centroids, subvector_dim = codebooks.shape
        codebooks = widen_if_overflow(codebooks.swapaxes(0, 1)).swapaxes(0, 1)
        self._firsts = np.arange(num_subspaces) * num_centroids
        self._centres = codebooks.reshape(num_subspaces * num_centroids, subvector_dim)
        distances = np.stack(
            [
                _squared_norms(codebooks - codebooks[:, [i]])
                for i in range(num_centroids)
            ],
            axis=1,
        )
        distances[:, range(num_centroids), range(num_centroids)] = -1
        nearest = np.argsort(distances, axis=2, kind="stable")[:, :, 1:]
        ring_shape = (num_subspaces * num_centroids, num_centroids - 1)
        # Indexed by ring and ball: the candidate centroid the ring adds, and the squared distance at which it starts.
        self._rivals = (nearest + self._firsts[:, None, None]).reshape(ring_shape).T
        self._borders = (
            ((np.take_along_axis(distances, nearest, axis=2) + 3) // 4)
            .reshape(ring_shape)
            .T
        )

    def reassign(self, subvectors: np.ndarray, codes: np.ndarray) -> ClusterAssignment:
        """Reassign each subvector from its centroid in ``codes`` to the nearest centroid.

        Ball radii are computed from the given subvectors only.
        """
        points = subvectors.reshape(codes.size, subvectors.shape[2])
        current_ids = (codes + self._firsts).ravel()
        current_distances = _squared_norms(
            points - self._centres.take(current_ids, axis=0)
        )
        radii = np.full(len(self._centres), -1, current_distances.dtype)
        np.maximum.at(radii, current_ids, current_distances)
        neighbour_counts = (self._borders <= radii).sum(axis=0)

        best_ids = current_ids.copy()
        best_distances = current_distances.copy()
        comparisons = 0
        active = np.flatnonzero(neighbour_counts[current_ids])
        for ring in range(neighbour_counts.max()):
            active = active[
                current_distances[active] >= self._borders[ring][current_ids[active]]
            ]
            candidate_ids = self._rivals[ring][current_ids[active]]
            distances = _squared_norms(
                points.take(active, axis=0) - self._centres.take(candidate_ids, axis=0)
            )
            improved = np.flatnonzero(
                distances < best_distances[active] + (candidate_ids < best_ids[active])
            )
            best_ids[active[improved]], best_distances[active[improved]] = (
                candidate_ids[improved],
                distances[improved],
            )
            comparisons += len(active)
        return ClusterAssignment(
            best_ids.reshape(codes.shape) - self._firsts,
            best_distances.reshape(codes.shape),
            comparisons,
        )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)
