"""Test SentencePiece encoding and decoding against the reference sentencepiece library."""

from __future__ import annotations

import random
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.llm.support import (
    EDGE_CASE_ROWS,
    TOKENIZER_EDGE_CASE_ROWS,
    TOKENIZER_TEXT_STRATEGY,
    documents,
    read_rows,
    write_corpus,
)
from tests.support import assert_rows
from treering.llm.arrays import PackedStrings
from treering.llm.automaton import SCALAR_WORD_THRESHOLD, AhoCorasickAutomaton
from treering.llm.corpus import read_tokenizer
from treering.llm.queries import PIECE_MODEL_FILE, piece_encodings
from treering.llm.sentence_pieces import PieceDecoder, PieceEncoder, decode, encode

# Adding these words to a batch forces all shorter words through the vectorized scan.
LONG_WORDS = " ".join("a" * (50 + extra) for extra in range(SCALAR_WORD_THRESHOLD))


@pytest.fixture(scope="module")
def model() -> bytes:
    return read_tokenizer(PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def codecs(model) -> tuple:
    return (
        PieceEncoder(model),
        PieceDecoder(model),
        SentencePieceProcessor(model_proto=model),
    )


def build_synthetic_model(model_type: int, seed: int) -> bytes:
    """Build a model with random pieces and scores, including cross-word pieces but no byte pieces."""
    rng = random.Random(seed)
    proto = ModelProto(trainer_spec=TrainerSpec(model_type=model_type))
    proto.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    multi_char_pieces = [
        "".join(chars)
        for length in (2, 3, 4)
        for chars in product("▁ab", repeat=length)
    ]
    for piece in [*"▁ab", *rng.sample(multi_char_pieces, 60)]:
        proto.pieces.add(piece=piece, score=-rng.randrange(1, 2**12) / 256)
    return proto.SerializeToString()


@settings(deadline=None, database=None)
@given(
    st.sets(st.text("abc", min_size=1, max_size=4), min_size=1),
    st.lists(st.text("abc"), min_size=2 * SCALAR_WORD_THRESHOLD),
)
def test_automaton_finds_all_piece_occurrences(vocabulary, words):
    pieces = sorted(vocabulary)
    packed = PackedStrings.of(pa.array(words))
    vectorized_edges, scalar_edges = AhoCorasickAutomaton(
        [piece.encode() for piece in pieces]
    ).scan(packed)
    assert sorted(
        [*scalar_edges, *(edge for edges in vectorized_edges for edge in zip(*edges))]
    ) == sorted(
        (start and offset + start, offset + start + len(piece), piece_id)
        for offset, word in zip(packed.offsets, words)
        for start, (piece_id, piece) in product(range(len(word)), enumerate(pieces))
        if word.startswith(piece, start)
    )


@settings(deadline=None, database=None, max_examples=500)
@given(texts=TOKENIZER_TEXT_STRATEGY, extra_texts=st.sampled_from([[], [LONG_WORDS]]))
def test_encode_and_decode_match_reference_library(codecs, texts, extra_texts):
    (encoder, decoder, reference), texts = codecs, texts + extra_texts
    ids = encoder.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(reference.encode, texts))
    decoded = decoder.decode(ids).to_pylist()
    assert (
        decoded
        == list(map(reference.decode, ids.to_pylist()))
        == [text.replace("▁", " ") for text in texts]
    )


@pytest.mark.parametrize("kind", [TrainerSpec.UNIGRAM, TrainerSpec.BPE])
def test_synthetic_model_encoding_matches_reference_library(kind):
    for seed in range(20):
        synthetic_model, rng = build_synthetic_model(kind, seed), random.Random(seed)
        texts = [
            "".join(rng.choices("ab ?é", [9, 9, 3, 1, 1], k=40)) for _ in range(30)
        ]
        expected = list(
            map(SentencePieceProcessor(model_proto=synthetic_model).encode, texts)
        )
        assert (
            PieceEncoder(synthetic_model).encode(pa.array(texts)).to_pylist()
            == expected
        )


def test_encodes_very_long_words_in_full(codecs):
    texts = ["ab" * 150_001, "=" * 30_001]
    assert codecs[0].encode(pa.array(texts)).to_pylist() == list(
        map(codecs[2].encode, texts)
    )


@pytest.mark.parametrize("corpus", ["sample", "odd", "empty"])
def test_piece_encodings_query_matches_reference_library(
    spark, small_lake, tmp_path, codecs, corpus
):
    records = {
        "sample": read_rows(small_lake),
        "odd": EDGE_CASE_ROWS + TOKENIZER_EDGE_CASE_ROWS,
        "empty": [],
    }[corpus]
    encoded = [
        (row[0], row[1] or "", codecs[2].encode(row[1] or "")) for row in records
    ]
    assert_rows(
        piece_encodings(spark, write_corpus(tmp_path, records)),
        [
            (doc_id, ids, len(ids), text.replace("▁", " "), "▁" not in text)
            for doc_id, text, ids in encoded
        ],
    )


def test_encode_overwrites_ids_column_and_preserves_other_columns(spark, model, codecs):
    docs_df = documents(spark, TOKENIZER_EDGE_CASE_ROWS)
    encoded_df = encode(docs_df, model)
    assert_rows(encoded_df.drop("ids"), docs_df.drop("ids"))
    assert_rows(
        encoded_df.select("ids"),
        [(codecs[2].encode(text),) for _, text in TOKENIZER_EDGE_CASE_ROWS],
    )


def test_decode_handles_null_special_and_invalid_ids(spark, model, codecs):
    hello_ids = codecs[2].encode("hello")
    cases = [
        (None, ""),
        ([], ""),
        ([1, *hello_ids, 2], "hello"),
        ([0, None, -1, 32000], " ⁇ " * 4),
        ([258], "�"),
    ]
    decoded_df = decode(
        spark.createDataFrame(cases, "ids array<int>, expected string"), model
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        expected for _, expected in cases
    ]
