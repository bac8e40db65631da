"""An Aho-Corasick automaton that finds all occurrences of vocabulary pieces in a batch of words.

Each match is an *edge* from a source offset to a target offset in the packed words. A match at the start of a word
uses 0 as its source, because the word's own start offset already identifies the end of the previous word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np

from treering.llm.arrays import PackedStrings

NO_PIECE = -1
# Scan this many of the longest words in a scalar loop, since a vectorized step only pays off across many words.
SCALAR_WORD_THRESHOLD = 16

Edge = tuple[int, int, int]
Edges = tuple[np.ndarray, np.ndarray, np.ndarray]


class AhoCorasickAutomaton:
    """Multi-pattern matcher with one state per piece prefix.

    Each state takes about 1 KB. Its *output link* points to the longest proper suffix that is a piece.
    """

    def __init__(self, pieces: Sequence[bytes]) -> None:
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)}, key=len
        )
        prefix_to_state = {prefix: state for state, prefix in enumerate(prefixes)}
        self.lengths = np.array([len(piece) for piece in pieces])
        self._piece = np.full(len(prefixes), NO_PIECE)
        self._piece[[prefix_to_state[piece] for piece in pieces]] = range(len(pieces))
        self._moves = np.zeros((len(prefixes), 256), dtype=np.int32)
        self._output, self._output_link = np.zeros((2, len(prefixes)), dtype=np.int64)
        for _, level in groupby(prefixes[1:], len):
            states, parents, last_bytes = np.array(
                [(prefix_to_state[p], prefix_to_state[p[:-1]], p[-1]) for p in level]
            ).T
            # Each state inherits the transitions of its failure state until its own are added.
            failure_states = self._moves[parents, last_bytes]
            self._moves[parents, last_bytes] = states
            self._moves[states] = self._moves[failure_states]
            self._output_link[states] = self._output[failure_states]
            self._output[states] = np.where(
                self._piece[states] == NO_PIECE, self._output[failure_states], states
            )

    def scan(self, words: PackedStrings) -> tuple[Iterator[Edges], Iterator[Edge]]:
        """Return all matches as ``(source, target, piece_id)`` edges, split between two iterators.

        The first yields array batches with at most one edge per word. The second yields individual edges for the
        longest words. Within a word, edges are ordered by target offset, then longest match first.
        """
        longest_first = np.argsort(-np.diff(words.offsets), kind="stable")
        starts = words.offsets[longest_first]
        ends = words.offsets[longest_first + 1]
        return (
            self._in_step(
                words.content,
                starts[SCALAR_WORD_THRESHOLD:],
                ends[SCALAR_WORD_THRESHOLD:],
            ),
            self._one_by_one(
                words.content,
                starts[:SCALAR_WORD_THRESHOLD],
                ends[:SCALAR_WORD_THRESHOLD],
            ),
        )

    def _in_step(
        self, content: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[Edges]:
        states = np.zeros(len(starts), dtype=np.int32)
        bytes_read = 0
        while num_active := np.count_nonzero(starts + bytes_read < ends):
            starts = starts[:num_active]
            ends = ends[:num_active]
            states = self._moves[states[:num_active], content[starts + bytes_read]]
            bytes_read += 1
            targets = starts + bytes_read
            outputs = self._output[states]
            while len(matched := np.flatnonzero(outputs)):
                targets = targets[matched]
                outputs = outputs[matched]
                piece_ids = self._piece[outputs]
                lengths = self.lengths[piece_ids]
                yield (targets - lengths) * (lengths < bytes_read), targets, piece_ids
                outputs = self._output_link[outputs]

    def _one_by_one(
        self, content: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[Edge]:
        tables = self._moves, self._output, self._output_link, self._piece, self.lengths
        transitions, first_output, output_link, piece_ids, lengths = map(
            memoryview, tables
        )
        for start, end in zip(starts.tolist(), ends.tolist()):
            state = 0
            for target, byte in enumerate(content[start:end].tobytes(), start + 1):
                state = transitions[state, byte]
                output = first_output[state]
                while output:
                    source = target - lengths[piece_ids[output]]
                    yield source * (source > start), target, piece_ids[output]
                    output = output_link[output]
