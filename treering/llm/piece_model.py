"""Read the vocabulary of a SentencePiece model file."""

from __future__ import annotations

from dataclasses import dataclass

from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

# The marker that SentencePiece uses for a space.
SPACE = "\u2581"

_PIECE_TYPE = ModelProto.SentencePiece


@dataclass(frozen=True)
class PieceModel:
    """The ``ids`` and ``scores`` of the normal pieces, and the fallbacks for out-of-vocabulary characters.

    Unigram scores are log-probabilities. BPE scores only define the merge order.
    """

    is_unigram: bool
    size: int
    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: dict[int, int]
    unknown_id: int
    unknown_text: str
    leading_space: bool

    @classmethod
    def parse(cls, model: bytes) -> PieceModel:
        """Parse the vocabulary from the bytes of a unigram or BPE ``.model`` file."""
        proto = ModelProto.FromString(model)
        if proto.trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
            raise ValueError("Only unigram and BPE models are supported.")
        if any(
            piece.type in (_PIECE_TYPE.USER_DEFINED, _PIECE_TYPE.UNUSED)
            for piece in proto.pieces
        ):
            raise ValueError(
                "Models with user-defined or unused pieces are not supported."
            )

        def get_piece_ids(piece_type: int) -> dict[str, int]:
            return {
                piece.piece: piece_id
                for piece_id, piece in enumerate(proto.pieces)
                if piece.type == piece_type
            }

        ids = get_piece_ids(_PIECE_TYPE.NORMAL)
        return cls(
            is_unigram=proto.trainer_spec.model_type == TrainerSpec.UNIGRAM,
            size=len(proto.pieces),
            ids=ids,
            scores={
                piece: proto.pieces[piece_id].score for piece, piece_id in ids.items()
            },
            byte_ids={
                int(piece.strip("<>"), 16): piece_id
                for piece, piece_id in get_piece_ids(_PIECE_TYPE.BYTE).items()
            },
            unknown_id=min(get_piece_ids(_PIECE_TYPE.UNKNOWN).values()),
            unknown_text=proto.trainer_spec.unk_surface,
            leading_space=proto.normalizer_spec.add_dummy_prefix,
        )
