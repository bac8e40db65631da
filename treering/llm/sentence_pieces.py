"""SentencePiece encoding and decoding. Encoding is a single-pass Viterbi search driven by an Aho-Corasick automaton.

Texts are split into words at boundaries that no piece can span, and the automaton scans each distinct word once per
batch. At each position, its output links yield every piece ending there, and each match relaxes that position's best
score.

This is sufficient for unigram models. BPE scores are merge ranks and cannot be meaningfully summed, so for BPE models
two pieces may be adjacent only if running BPE on their concatenation yields the same two pieces. Exactly one path
satisfies this constraint: the BPE segmentation. For both model types, the ids match the SentencePiece library's.
"""

from __future__ import annotations

from functools import lru_cache, partial
from itertools import pairwise
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from treering.functions.per_row import with_arrow_udf_column
from treering.llm.arrays import PackedStrings
from treering.llm.automaton import NO_PIECE, AhoCorasickAutomaton
from treering.llm.corpus import sanitize_utf8, text_or_empty
from treering.llm.piece_model import SPACE, PieceModel
from treering.schemas import INTS, STRING, build_schema

# Number of slots (a prime) in each worker's cache of piece-pair adjacency checks.
PAIR_CACHE_SIZE = 2_097_143

_ROUND_TRIP_SCHEMA = build_schema(("ids", INTS), ("changed", STRING))


def encode(docs: DataFrame, model: bytes, output_col: str = "ids") -> DataFrame:
    """Add or replace ``output_col`` with the piece ids of each text, without truncation.

    Null or empty texts produce no ids. Ties between paths go to the one ending in the longer piece. All rows and other
    columns are preserved, including duplicates and nulls. Empty input produces empty output.
    """
    return with_arrow_udf_column(
        docs, output_col, partial(_encode, model), INTS, sanitize_utf8()
    )


def decode(
    df: DataFrame, model: bytes, ids_col: str = "ids", output_col: str = "decoded"
) -> DataFrame:
    """Add or replace ``output_col`` with the text decoded from ``ids_col``.

    Control pieces and null lists decode to an empty string. Null and out-of-vocabulary ids are treated as unknown. As
    in the SentencePiece library, a space marker (U+2581) in the original text decodes to a space.
    """
    return with_arrow_udf_column(
        df, output_col, partial(_decode, model), STRING, F.coalesce(ids_col, F.array())
    )


def encode_and_verify(docs: DataFrame, model: bytes) -> DataFrame:
    """Add or replace ``ids``, ``n_pieces``, ``decoded``, and ``round_trip`` (whether decoding restored the text).

    Encoding and decoding run in the same worker, which returns the decoded text only if it differs from the input.
    """
    encoded = with_arrow_udf_column(
        docs,
        "ids",
        partial(_encode_and_decode, model),
        _ROUND_TRIP_SCHEMA,
        sanitize_utf8(),
    )
    ids = F.col("ids")["ids"]
    decoded = F.coalesce(F.col("ids")["changed"], sanitize_utf8())
    return encoded.withColumns(
        {
            "ids": ids,
            "n_pieces": F.size(ids),
            "decoded": decoded,
            "round_trip": decoded == text_or_empty(),
        }
    )


class MergeRule:
    """Adjacency constraint for the pieces of a BPE model. Pieces are identified by their index in ``scores``."""

    def __init__(self, scores: dict[str, float]) -> None:
        self._scores, self._pieces = scores, [*scores, ""]
        self._verdicts = np.full(PAIR_CACHE_SIZE, -1)
        self.allows = lru_cache(2**16)(self._stay_apart)

    def allows_each(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the allowed pairs. Each result is cached as ``2 * pair_id + allowed``."""
        pair_ids = (left - NO_PIECE) * len(self._pieces) + right
        slots = pair_ids % PAIR_CACHE_SIZE
        entries = self._verdicts[slots]
        misses = np.flatnonzero(entries >> 1 != pair_ids)
        allowed = np.fromiter(
            map(self.allows, left[misses].tolist(), right[misses].tolist()), dtype=bool
        )
        entries[misses] = self._verdicts[slots[misses]] = 2 * pair_ids[misses] + allowed
        return (entries & 1).astype(bool)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check whether BPE segments two concatenated pieces into the same two pieces. ``left`` may be ``NO_PIECE``."""
        pieces = [self._pieces[left], self._pieces[right]]
        get_score = self._scores.get
        symbols = list("".join(pieces))
        while (
            best_score := max(
                scores := [get_score(a + b, -inf) for a, b in pairwise(symbols)],
                default=-inf,
            )
        ) > -inf:
            merge_idx = scores.index(best_score)
            symbols[merge_idx : merge_idx + 2] = [
                symbols[merge_idx] + symbols[merge_idx + 1]
            ]
        return symbols == list(filter(None, pieces))


class PieceEncoder:
    """Encodes texts as piece ids for one model. Only normalization is delegated to the SentencePiece library."""

    def __init__(self, model: bytes) -> None:
        parsed = PieceModel.parse(model)
        pieces = [piece.replace(SPACE, " ").encode() for piece in parsed.scores]
        self._normalize = SentencePieceProcessor(model_proto=model).normalize
        self._automaton = AhoCorasickAutomaton(pieces)
        self._rule = None if parsed.is_unigram else MergeRule(parsed.scores)
        self._scores = np.array(list(parsed.scores.values()))
        self._ids = np.array([parsed.ids[piece] for piece in parsed.scores])
        self._unknown_id = parsed.unknown_id
        self._byte_ids = np.array(
            [parsed.byte_ids.get(byte, parsed.unknown_id) for byte in range(256)]
        )
        self._never_joined = np.ones((256, 256), dtype=bool)
        for byte_pair in {pair for piece in pieces for pair in pairwise(piece)}:
            self._never_joined[byte_pair] = False

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the piece ids of each text."""
        normalized = [
            self._normalize(text).replace(SPACE, " ").encode()
            for text in texts.to_pylist()
        ]
        packed = PackedStrings.of(pa.array(normalized, pa.large_binary()))
        words = packed.cut(self._never_joined[packed.content[:-1], packed.content[1:]])
        dict_encoded = words.values.dictionary_encode()
        word_ids = self._word_ids(PackedStrings.of(dict_encoded.dictionary)).take(
            dict_encoded.indices
        )
        ids = word_ids.values.to_numpy()
        offsets = word_ids.offsets.take(words.offsets).to_numpy()
        # Collapse consecutive unknown characters within a text into a single unknown piece.
        is_unknown = ids == self._unknown_id
        repeats = np.setdiff1d(
            np.flatnonzero(is_unknown[1:] & is_unknown[:-1]) + 1, offsets
        )
        return pa.LargeListArray.from_arrays(
            offsets - np.searchsorted(repeats, offsets), np.delete(ids, repeats)
        )

    def _word_ids(self, words: PackedStrings) -> pa.LargeListArray:
        """Return the ids on each word's best path. Unmatched input uses byte fallback if the model supports it."""
        last_piece = self._last_pieces(words)
        backpointers = np.maximum(
            np.arange(len(last_piece))
            - np.where(last_piece == NO_PIECE, 1, self._automaton.lengths[last_piece]),
            0,
        )
        on_path = np.zeros(len(last_piece), dtype=bool)
        on_path[words.offsets] = True
        # Backtrack by pointer doubling: each iteration covers twice the distance of the previous one.
        while (backpointers[words.offsets[1:]] > words.offsets[:-1]).any():
            on_path[backpointers[on_path]] = True
            backpointers = backpointers[backpointers]
        ends = np.flatnonzero(on_path)[1:]
        ids = np.where(
            last_piece[ends] == NO_PIECE,
            self._byte_ids[words.content[ends - 1]],
            self._ids[last_piece[ends]],
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(ends, words.offsets, "right"), ids.astype(np.int32)
        )

    def _last_pieces(self, words: PackedStrings) -> np.ndarray:
        """Return the last piece of the Viterbi path to each position. Paths restart where no piece ends."""
        best_score = np.zeros(len(words.content) + 1)
        last_piece = np.full(len(words.content) + 1, NO_PIECE)
        (vectorized_matches, scalar_matches), rule = (
            self._automaton.scan(words),
            self._rule,
        )
        for starts, ends, pieces in vectorized_matches:
            path_scores = best_score[starts] + self._scores[pieces]
            improved = np.flatnonzero(
                (last_piece[ends] == NO_PIECE) | (path_scores > best_score[ends])
            )
            if rule:
                improved = improved[
                    rule.allows_each(last_piece[starts[improved]], pieces[improved])
                ]
            best_score[ends[improved]], last_piece[ends[improved]] = (
                path_scores[improved],
                pieces[improved],
            )

        best_score, last_piece, scores = map(
            memoryview, (best_score, last_piece, self._scores)
        )
        for start, end, piece in scalar_matches:
            path_score = best_score[start] + scores[piece]
            if (last_piece[end] == NO_PIECE or path_score > best_score[end]) and (
                not rule or rule.allows(last_piece[start], piece)
            ):
                best_score[end], last_piece[end] = path_score, piece
        return np.asarray(last_piece)


class PieceDecoder:
    """Decodes piece ids into texts for one model."""

    def __init__(self, model: bytes) -> None:
        parsed = PieceModel.parse(model)
        id_to_bytes = dict.fromkeys(range(parsed.size), b"") | {
            parsed.unknown_id: parsed.unknown_text.encode()
        }
        id_to_bytes |= {
            piece_id: piece.replace(SPACE, " ").encode()
            for piece, piece_id in parsed.ids.items()
        }
        id_to_bytes |= {
            piece_id: bytes([byte]) for byte, piece_id in parsed.byte_ids.items()
        }
        self._spellings = pa.array(id_to_bytes.values(), pa.large_binary())
        self._unknown_id = parsed.unknown_id
        self._padded = {
            piece_id
            for piece, piece_id in parsed.ids.items()
            if parsed.leading_space and piece[0] == SPACE
        }

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids, stripping the leading space added by encoding. Invalid UTF-8 becomes U+FFFD."""
        ids = lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._spellings)), ids, self._unknown_id)
        packed = PackedStrings.of(self._spellings.take(ids))
        bounds = packed.offsets[np.cumsum([0, *pc.list_value_length(lists).to_numpy()])]
        first_piece_indices = np.searchsorted(packed.offsets, bounds, "right") - 1
        texts = []
        for (start, end), first_idx in zip(
            pairwise(bounds.tolist()), first_piece_indices
        ):
            has_dummy_prefix = start < end and ids[first_idx] in self._padded
            texts.append(
                packed.content[start + has_dummy_prefix : end]
                .tobytes()
                .decode(errors="replace")
            )
        return pa.array(texts, pa.string())


_encoder = lru_cache(maxsize=1)(PieceEncoder)
_decoder = lru_cache(maxsize=1)(PieceDecoder)


def _encode(model: bytes, texts: pa.Array) -> pa.Array:
    return _encoder(model).encode(texts)


def _decode(model: bytes, lists: pa.ListArray) -> pa.Array:
    return _decoder(model).decode(lists)


def _encode_and_decode(model: bytes, texts: pa.Array) -> pa.StructArray:
    ids = _encode(model, texts)
    decoded = _decode(model, ids)
    return pa.StructArray.from_arrays(
        [ids, pc.if_else(pc.equal(decoded, texts), None, decoded)],
        _ROUND_TRIP_SCHEMA.names,
    )
