"""Test token counts against the reference Hugging Face tokenizers library."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_ROWS,
    TOKENIZER_EDGE_CASE_ROWS,
    TOKENIZER_TEXT_STRATEGY,
    documents,
    read_rows,
    write_corpus,
)
from tests.support import assert_rows
from treering.llm.corpus import read_tokenizer
from treering.llm.pre_tokens import PreTokenizer
from treering.llm.queries import BYTE_TOKENIZER_FILE, token_counts
from treering.llm.token_counts import count_tokens


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_buffer(read_tokenizer(BYTE_TOKENIZER_FILE))


@pytest.fixture(scope="module")
def split():
    pre_tokenizer = PreTokenizer.of(read_tokenizer(BYTE_TOKENIZER_FILE))
    return (
        lambda texts: pre_tokenizer(pa.array(texts, pa.string()))
        .cast(pa.list_(pa.string()))
        .to_pylist()
    )


@pytest.mark.parametrize("corpus", ["sample", "odd", "blank", "empty"])
def test_token_counts_query_matches_reference_library(
    spark, small_lake, tmp_path, library, corpus
):
    corpora = {
        "sample": read_rows(small_lake),
        "odd": EDGE_CASE_ROWS + TOKENIZER_EDGE_CASE_ROWS,
        "blank": EDGE_CASE_ROWS[:2],
        "empty": [],
    }
    texts = [(row[0], row[1] or "") for row in corpora[corpus]]
    expected_counts = [
        (doc_id, len(text.encode()), len(library.encode(text)))
        for doc_id, text in texts
    ]
    counts_df = token_counts(spark, write_corpus(tmp_path, corpora[corpus]))
    assert counts_df.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    assert_rows(counts_df, [(*row, row[2] > 1024) for row in expected_counts])


def test_splits_typical_text_into_individual_pre_tokens(split):
    expected = [
        "Él",
        " can",
        "'t",
        " ",
        " pay",
        " 12",
        "€!",
        "\n",
        "\n",
        "No",
        " ",
        "<|endoftext|>",
    ]
    assert split(["".join(expected), ""]) == [expected, []]


@settings(deadline=None, database=None, max_examples=500)
@given(texts=TOKENIZER_TEXT_STRATEGY)
def test_pre_tokens_encode_independently(split, library, texts):
    for text, parts in zip(texts, split(texts), strict=True):
        assert [
            token_id for part in parts for token_id in library.encode(part).ids
        ] == library.encode(text).ids


def test_splits_unicode_text_only_at_reference_boundaries(split, library):
    def pre_tokenize(text: str) -> list[str]:
        return [token for token, _ in library.pre_tokenizer.pre_tokenize_str(text)]

    chars = map(
        chr, [*range(0xD800), *range(0xE000, 0x10000), *range(0x10000, 0x32000, 50)]
    )
    texts = [f"a{char}1{char}!{char}'s  {char}" for char in chars]
    for text, parts in zip(texts, split(texts), strict=True):
        assert [
            token for part in parts for token in pre_tokenize(part)
        ] == pre_tokenize(text), ascii(text)


@pytest.mark.parametrize("common_terms", [0, 50])
def test_counts_do_not_depend_on_which_pre_tokens_are_broadcast(
    spark, library, common_terms
):
    counts_df = count_tokens(
        documents(spark, EDGE_CASE_ROWS),
        read_tokenizer(BYTE_TOKENIZER_FILE),
        common_terms,
    )
    assert_rows(
        counts_df.drop("n_bytes"),
        [(row[0], len(library.encode(row[1] or ""))) for row in EDGE_CASE_ROWS],
    )


def test_rejects_tokenizer_with_normalizer():
    with pytest.raises(ValueError, match="byte-level"):
        PreTokenizer.of(read_tokenizer("word_bpe_49k.json"))
