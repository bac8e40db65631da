"""Tests for subword lattice likelihood and its word-level baseline."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import log, log10, prod
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_rows,
    words,
    write_corpus,
)
from tests.support import assert_rows
from treering.llm.arrays import PackedStrings
from treering.llm.automaton import SCALAR_WORD_THRESHOLD
from treering.llm.corpus import read_tokenizer
from treering.llm.language_model import train_language_model
from treering.llm.lattice import Lattice, inventory_of
from treering.llm.queries import PIECE_MODEL_FILE, lattice_scores


@pytest.fixture(scope="module")
def vocabulary() -> bytes:
    return read_tokenizer(PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def numbers(vocabulary) -> dict[bytes, int]:
    return {
        piece: piece_id
        for piece_id, piece in enumerate(inventory_of(vocabulary).pieces)
    }


def enumerate_segmentations(
    remaining: bytes, piece_ids: dict[bytes, int]
) -> Iterator[list[int]]:
    if not remaining:
        yield []
    for length in range(1, len(remaining) + 1):
        if remaining[:length] in piece_ids:
            yield from (
                [piece_ids[remaining[:length]], *tail]
                for tail in enumerate_segmentations(remaining[length:], piece_ids)
            )


def test_lattice_sums_over_all_segmentations(vocabulary, numbers):
    sample = [
        word.encode()
        for word in [
            "a",
            "therein",
            "naïve",
            "😀\x00",
            "x▁y",
            *words(generate_text(1, 40)),
        ]
    ]
    inventory = inventory_of(vocabulary)
    marginals = []
    expected_counts = np.zeros(len(numbers))
    for count, word in enumerate(sample, 1):
        paths = [
            (path, prod(inventory.prior[path]))
            for path in enumerate_segmentations(b" " + word, numbers)
        ]
        marginals.append(sum(probability for _, probability in paths))
        for path, probability in paths:
            np.add.at(expected_counts, path, count * probability / marginals[-1])
    lattice = Lattice(
        PackedStrings.of(pa.array([b" " + word for word in sample])), inventory
    )
    assert lattice.log_marginals(np.log(inventory.prior)) == pytest.approx(
        np.log(marginals)
    )
    assert np.allclose(
        lattice.expected_uses(np.log(inventory.prior), np.arange(1, len(sample) + 1)),
        expected_counts,
    )


def test_single_and_batched_scores_match_for_text_without_spaces(vocabulary):
    inventory = inventory_of(vocabulary)
    word = b" " + "".join(words(generate_text(2, 400))).encode()
    log_probs = np.log(inventory.prior)
    batch_size = 3 * SCALAR_WORD_THRESHOLD
    single, batched = (
        Lattice(PackedStrings.of(pa.array([word] * count)), inventory)
        for count in (1, batch_size)
    )
    assert np.allclose(
        batched.log_marginals(log_probs), single.log_marginals(log_probs), rtol=1e-12
    )
    expected_counts = single.expected_uses(log_probs, np.array([batch_size]))
    assert np.allclose(
        batched.expected_uses(log_probs, np.ones(batch_size)), expected_counts
    )
    assert expected_counts @ inventory.automaton.lengths == pytest.approx(
        batch_size * len(word)
    )


@pytest.mark.parametrize("corpus", ["sample", "odd", "untrained", "empty"])
def test_token_counts_and_baseline_scores_match_reference(
    spark, small_lake, tmp_path, corpus
):
    def is_held_out(doc_id: int | None) -> bool:
        return doc_id is not None and crc32(str(doc_id).encode()) % 10 == 0

    holdout_records = [
        (doc_id, "Only held out") for doc_id in range(30) if is_held_out(doc_id)
    ]
    records = {
        "sample": read_rows(small_lake),
        "odd": EDGE_CASE_ROWS,
        "untrained": holdout_records,
        "empty": [],
    }[corpus]
    tokenized_docs = [(row[0], [*words(row[1]), " end"]) for row in records]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    scores = lattice_scores(spark, write_corpus(tmp_path, records)).toArrow()
    expected = []
    for doc_id, tokens in tokenized_docs:
        baseline_score = sum(
            log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        expected.append(
            (
                doc_id,
                is_held_out(doc_id),
                len(tokens),
                sum(map(counts.__contains__, tokens)),
                total,
                baseline_score,
            )
        )
    assert_rows(
        scores.select(
            ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score"]
        ),
        expected,
    )
    assert all(-np.inf < score < 0 for score in scores["score"].to_pylist())


def test_scores_match_marginals_and_improve_with_training(spark, vocabulary, numbers):
    training_docs = documents(
        spark, [(doc_id, generate_text(doc_id, 200)) for doc_id in range(20)]
    )
    model = train_language_model(training_docs, vocabulary)
    probabilities = np.exp(model.log_probabilities)
    assert probabilities.sum() + np.exp(model.log_end) == pytest.approx(1)

    def reference_score(text: str | None) -> float:
        segmentations = [
            enumerate_segmentations(f" {word}".encode(), numbers)
            for word in words(text)
        ]
        marginals = [
            sum(prod(probabilities[path]) for path in paths) for paths in segmentations
        ]
        return sum(map(log10, marginals)) + model.log_end / log(10)

    records = [(1, generate_text(50, 20)), (2, "Ba ba\tQQ ba"), (3, None)]
    scored = model.score(documents(spark, records), common_terms=20).select(
        "doc_id", "score"
    )
    assert_rows(scored, [(doc_id, reference_score(text)) for doc_id, text in records])
    initial_model = train_language_model(training_docs, vocabulary, iterations=0)
    assert initial_model.score(documents(spark, records[:1])).first()[
        "score"
    ] < 1.3 * reference_score(records[0][1])
