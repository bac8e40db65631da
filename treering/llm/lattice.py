"""Subword segmentation lattices and the forward-backward algorithm in log space."""

from __future__ import annotations

from functools import lru_cache
from itertools import chain
from math import exp, inf, log1p

import numpy as np

from treering.llm.arrays import PackedStrings
from treering.llm.automaton import AhoCorasickAutomaton
from treering.llm.piece_model import SPACE, PieceModel


class PieceVocabulary:
    """The UTF-8 pieces that can occur in a space-prefixed word, with their ``prior`` probabilities.

    Byte fallback guarantees that every word has a segmentation. For a unigram model, the priors come from the
    vocabulary's scores. A BPE vocabulary only ranks its pieces, so ranks are converted to probabilities by Zipf's law.
    """

    def __init__(self, model: PieceModel) -> None:
        ranked_pieces = sorted(model.scores, key=model.scores.get, reverse=True)
        scores = np.array([model.scores[piece] for piece in ranked_pieces])
        weights = (
            np.exp(scores)
            if model.is_unigram
            else 1 / np.arange(1, len(ranked_pieces) + 1)
        )
        piece_weights = {
            piece.replace(SPACE, " ").encode(): weight
            for piece, weight in zip(ranked_pieces, weights)
        }
        weights_with_fallback = {
            bytes([byte]): weights.min() for byte in range(256)
        } | piece_weights
        self.pieces = [
            piece for piece in weights_with_fallback if b" " not in piece[1:]
        ]
        self.prior = np.array([weights_with_fallback[piece] for piece in self.pieces])
        self.prior /= self.prior.sum()
        self.automaton = AhoCorasickAutomaton(self.pieces)


@lru_cache(maxsize=1)
def inventory_of(model: bytes) -> PieceVocabulary:
    """Build the vocabulary of a serialized SentencePiece model, cached per process."""
    return PieceVocabulary(PieceModel.parse(model))


class Lattice:
    """The segmentation lattice of a batch of space-prefixed words. Nodes are byte offsets and edges are pieces."""

    def __init__(self, words: PackedStrings, vocabulary: PieceVocabulary) -> None:
        vectorized_edges, scalar_edges = vocabulary.automaton.scan(words)
        self._in_step = list(vectorized_edges)
        self._singly = np.fromiter(chain.from_iterable(scalar_edges), np.int32).reshape(
            -1, 3
        )
        self._ends = words.offsets[1:]
        self._sizes = np.diff(words.offsets)
        self._nodes = len(words.content) + 1

    def log_marginals(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-probability, marginalized over all its segmentations."""
        return self._forward(log_probabilities)[self._ends]

    def expected_uses(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count under the segmentation posterior, weighting words by ``word_counts``."""
        log_alpha = self._forward(log_probabilities)
        log_beta = self._backward(log_probabilities)
        log_beta[1:] += np.repeat(
            np.log(word_counts) - log_alpha[self._ends], self._sizes
        )
        sources, targets, pieces = np.hstack([*self._in_step, self._singly.T])
        edge_counts = np.exp(
            log_alpha[sources] + log_probabilities[pieces] + log_beta[targets]
        )
        return np.bincount(pieces, edge_counts, len(log_probabilities))

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Compute each node's forward log-probability, summing over all paths from the start of its word."""
        log_alpha = np.full(self._nodes, -np.inf)
        log_alpha[0] = 0
        for source, target, piece in self._in_step:
            log_alpha[target] = np.logaddexp(
                log_alpha[target], log_alpha[source] + log_probabilities[piece]
            )
        sources, targets, pieces = self._singly.T
        _accumulate_log_sums(log_alpha, sources, targets, log_probabilities[pieces])
        return log_alpha

    def _backward(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Compute the backward log-probability of each node but the first, over all paths to the end of its word."""
        log_beta = np.full(self._nodes, -np.inf)
        log_beta[self._ends] = 0
        for source, target, piece in reversed(self._in_step):
            log_beta[source] = np.logaddexp(
                log_beta[source], log_beta[target] + log_probabilities[piece]
            )
        sources, targets, pieces = self._singly[::-1].T
        _accumulate_log_sums(log_beta, targets, sources, log_probabilities[pieces])
        return log_beta


def _accumulate_log_sums(
    log_sums: np.ndarray, sources: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> None:
    """Update ``log_sums`` in place, edge by edge. Python floats are much cheaper here than array operations."""
    sums = memoryview(log_sums)
    for source, target, weight in zip(*map(memoryview, (sources, targets, weights))):
        high, low = sums[source] + weight, sums[target]
        if low > high:
            high, low = low, high
        sums[target] = high + log1p(exp(low - high)) if low > -inf else high
