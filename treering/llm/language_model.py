"""Language-model scoring by subword lattice likelihood.

The model emits pieces of an existing SentencePiece vocabulary independently until it emits end-of-sequence (EOS). A
text's probability is the sum over all its segmentations, computed with the forward algorithm. No piece spans two
words, so that sum factorizes over words and each distinct word needs only one forward pass.

The vocabulary is fixed. Piece probabilities are initialized from its scores and fitted to the training texts by
expectation-maximization (EM) over the lattices of all training words. A smoothed word unigram model built from the
same counts serves as a baseline. Only ASCII letters are lowercased when comparing words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treering.functions.per_row import slices
from treering.llm.arrays import PackedStrings
from treering.llm.lattice import Lattice, inventory_of
from treering.llm.terms import MAX_COMMON_TERMS, count_terms, sum_over_terms

# The baseline's additive smoothing constant, and the total pseudocount given to the vocabulary's prior.
BASE_SMOOTHING = 0.1
PRIOR_PSEUDOCOUNT = 1000.0
# Approximate total size of the words in one lattice.
LATTICE_BYTES = 2**18


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: natural log-probabilities of the pieces and of EOS, plus the underlying training counts."""

    vocabulary: bytes
    log_probabilities: np.ndarray
    log_end: float
    word_counts: DataFrame
    documents: int
    train_tokens: int
    distinct_tokens: int

    def score(self, docs: DataFrame, common_terms: int = MAX_COMMON_TERMS) -> DataFrame:
        """Return each ``doc_id`` with its log10 probability under the model (``score``) and baseline (``base_score``).

        ``n_tokens`` counts the words plus EOS, and ``n_known`` those seen in training. Null or empty text is scored as
        EOS alone, and scores are finite for texts and words of any length. Rows are scored independently, even with
        null or duplicate ids. Other columns are ignored, and empty input returns no rows.
        """
        totals_df = sum_over_terms(
            docs.select("doc_id", "text"),
            _split_words,
            self.word_counts,
            self._rate,
            common_terms,
        )
        return totals_df.select(
            "doc_id",
            (F.col("words") + 1).cast("long").alias("n_tokens"),
            (F.col("known") + min(self.documents, 1)).cast("long").alias("n_known"),
            (F.col("base") + self._base_score(F.lit(self.documents))).alias(
                "base_score"
            ),
            ((F.col("marginal") + self.log_end) / log(10)).alias("score"),
        )

    def _base_score(self, count: Column) -> Column:
        total = self.train_tokens + BASE_SMOOTHING * (self.distinct_tokens + 1)
        return F.log10(count + BASE_SMOOTHING) - log10(total)

    def _rate(self, words: DataFrame) -> DataFrame:
        """Compute each distinct word's contribution to the per-document totals."""
        counts_df = words.join(self.word_counts, "term", "left").fillna(0, ["count"])
        add_marginals = partial(
            _add_marginals,
            vocabulary=self.vocabulary,
            log_probabilities=self.log_probabilities,
        )
        return counts_df.mapInArrow(
            add_marginals, "term string, count long, marginal double"
        ).select(
            "term",
            F.lit(1).alias("words"),
            F.expr("int(count > 0) AS known"),
            self._base_score(F.col("count")).alias("base"),
            "marginal",
        )


def train_language_model(
    docs: DataFrame, vocabulary: bytes, iterations: int = 2
) -> LanguageModel:
    """Fit the model on all words of all rows. With no iterations or no rows, pieces keep their prior proportions."""
    word_counts = count_terms(docs, _split_words)
    num_docs = docs.count()
    num_distinct, num_words = word_counts.selectExpr(
        "count(*)", "zeroifnull(sum(count))"
    ).first()
    prior = inventory_of(vocabulary).prior
    piece_counts = prior * (num_words + PRIOR_PSEUDOCOUNT)
    eos_count = num_docs + 1
    for _ in range(iterations):
        piece_counts = prior * PRIOR_PSEUDOCOUNT + _compute_expected_counts(
            word_counts,
            vocabulary,
            np.log(piece_counts / (piece_counts.sum() + eos_count)),
        )
    total = piece_counts.sum() + eos_count
    token_counts = num_words + num_docs, num_distinct + min(num_docs, 1)
    return LanguageModel(
        vocabulary,
        np.log(piece_counts / total),
        log(eos_count / total),
        word_counts,
        num_docs,
        *token_counts,
    )


def _split_words(texts: pa.Array) -> pa.ListArray:
    return pc.ascii_split_whitespace(pc.ascii_lower(texts))


def _compute_expected_counts(
    word_counts: DataFrame, vocabulary: bytes, log_probabilities: np.ndarray
) -> np.ndarray:
    """Run the E-step. Counts are pre-aggregated per partition, and one row per piece is collected to the driver."""

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(log_probabilities))
        for chunk, lattice in _build_lattices(batches, vocabulary):
            piece_counts += lattice.expected_uses(
                log_probabilities, chunk["count"].to_numpy()
            )
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts != 0],
            }
        )

    totals = (
        word_counts.mapInArrow(aggregate_partition, "piece long, uses double")
        .groupBy("piece")
        .sum("uses")
        .toArrow()
    )
    return np.bincount(
        *(column.to_numpy() for column in totals.columns), len(log_probabilities)
    )


def _add_marginals(
    batches: Iterable[pa.RecordBatch], vocabulary: bytes, log_probabilities: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for chunk, lattice in _build_lattices(batches, vocabulary):
        yield chunk.append_column(
            "marginal", pa.array(lattice.log_marginals(log_probabilities))
        )


def _build_lattices(
    batches: Iterable[pa.RecordBatch], vocabulary: bytes
) -> Iterator[tuple[pa.RecordBatch, Lattice]]:
    for batch in batches:
        for chunk in slices(batch, LATTICE_BYTES):
            prefixed_words = PackedStrings.of(
                pc.binary_replace_slice(chunk["term"], 0, 0, " ")
            )
            yield chunk, Lattice(prefixed_words, inventory_of(vocabulary))
