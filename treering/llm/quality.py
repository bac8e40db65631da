"""A quality classifier: ordinal regression with a cumulative logit link (McCullagh, 1980).

A single weight vector maps a text's hashed features to a latent quality score, and ordered thresholds divide that scale
into grades: ``P(grade > k) = sigmoid(quality - threshold[k])``. Documents are filtered on this tail probability.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import chain, repeat
from string import ascii_lowercase, ascii_uppercase, digits
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from treering.functions.per_row import with_row_udf_column
from treering.llm.corpus import sanitize_utf8
from treering.llm.training import (
    SampleBounds,
    sample_labelled_documents,
    minimize,
    sigmoid,
)
from treering.schemas import DOUBLE, INTS, build_schema

NUM_FEATURES = 2**18
# The strength of the Gaussian prior on the thresholds, which keeps them finite when a grade has no training examples.
THRESHOLD_PRIOR = 0.01

# A word shape preserves punctuation and replaces every other byte with its character class.
_WORD_SHAPE_TABLE = bytes.maketrans(
    (ascii_uppercase + ascii_lowercase + digits).encode() + bytes(range(128, 256)),
    b"A" * 26 + b"a" * 26 + b"0" * 10 + b"a" * 128,
)
_FEATURES_SCHEMA = build_schema(("slots", INTS), ("values", ArrayType(FloatType())))


def hashed_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the sparse indices and values of three feature groups: words, word shapes and repetition statistics.

    Each value is the square root of a relative frequency, so each group has unit L2 norm regardless of text length.
    """
    content = text.encode()
    words = Counter(content.lower().split())
    shapes = Counter(content.translate(_WORD_SHAPE_TABLE).split())
    num_words = max(words.total(), 1)
    mean_count = num_words // max(len(words), 1)
    top_word_bin = 4 * (max(words.values(), default=1) - 1) // num_words
    repetition = Counter(
        [b"uses %d" % min(mean_count.bit_length(), 5), b"top %d" % top_word_bin]
    )
    feature_groups = [words, shapes, repetition]
    hashes = chain.from_iterable(
        map(crc32, group, repeat(seed)) for seed, group in enumerate(feature_groups)
    )
    frequencies = [
        np.fromiter(group.values(), np.float32) / max(group.total(), 1)
        for group in feature_groups
    ]
    return (np.fromiter(hashes, np.uint32) % NUM_FEATURES).astype(np.int32), np.sqrt(
        np.concatenate(frequencies)
    )


@dataclass(frozen=True)
class QualityModel:
    """The weights shared by all grades, and the ascending thresholds between grades 0, 1, 2, ..."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, text: str) -> np.ndarray:
        """Return the text's tail probability ``P(grade >= k)`` for each grade k."""
        indices, values = hashed_features(text)
        return np.append(
            1.0, sigmoid((self.weights[indices] * values).sum() - self.thresholds)
        )

    def rate(
        self, docs: DataFrame, least_grade: int = 1, min_probability: float = 0.5
    ) -> DataFrame:
        """Score each ``doc_id`` with its ``expected_grade``, the ``tail_probability`` of ``least_grade``, and ``keep``.

        Rows are scored independently using only their full text, so duplicate rows get identical scores and empty input
        returns no rows. A null or empty text has no word features. ``min_probability`` is inclusive.
        """
        tail_probability = F.col("tails")[least_grade]
        return self._with_tails(docs.select("doc_id", "text")).select(
            "doc_id",
            F.expr(
                "aggregate(tails, -1D, (total, tail) -> total + tail) AS expected_grade"
            ),
            tail_probability.alias("tail_probability"),
            (tail_probability >= min_probability).alias("keep"),
        )

    def select(
        self, docs: DataFrame, least_grade: int = 1, min_probability: float = 0.5
    ) -> DataFrame:
        """Filter to the rows that :meth:`rate` flags as ``keep``, preserving all columns."""
        scored = self._with_tails(docs.select("text", F.struct("*").alias("row")))
        return scored.filter(F.col("tails")[least_grade] >= min_probability).select(
            "row.*"
        )

    def _with_tails(self, docs: DataFrame) -> DataFrame:
        return with_row_udf_column(
            docs, "tails", self.tails, ArrayType(DOUBLE), sanitize_utf8()
        )


def train_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    grades: int,
    penalty: float = 0.3,
    bounds: SampleBounds = SampleBounds(),
) -> QualityModel:
    """Fit a model to a bounded sample of the documents whose ``grade`` in ``ratings`` is from 0 to ``grades - 1``.

    Other ratings are ignored. With no valid ratings, every text has probability 0.5 of exceeding the lowest threshold.
    """
    labels = ratings.filter(F.col("grade").between(0, grades - 1)).selectExpr(
        "doc_id", "int(grade) AS label"
    )
    featurized = with_row_udf_column(
        sample_labelled_documents(docs, labels, bounds),
        "x",
        hashed_features,
        _FEATURES_SCHEMA,
        sanitize_utf8(),
    )
    sample = featurized.select("label", "x.*").toArrow()
    indices, values = (sample[name].combine_chunks() for name in _FEATURES_SCHEMA.names)
    examples = (
        indices.flatten(),
        values.flatten(),
        indices.value_lengths(),
        sample["label"],
    )
    return fit_ordinal_regression(
        *(column.to_numpy() for column in examples), grades, penalty
    )


def fit_ordinal_regression(
    indices: np.ndarray,
    values: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    grades: int,
    penalty: float,
) -> QualityModel:
    """Fit a model by maximizing the log-likelihood of the labels minus a ridge penalty.

    Example i uses the next ``lengths[i]`` indices and values, and must have at least one. The thresholds stay ordered
    because they are parameterized by the first threshold and the logarithms of the gaps.
    """
    starts = np.cumsum(lengths) - lengths
    interior_counts = np.bincount(labels, minlength=grades)[1:-1]

    def unpack(parameters: np.ndarray) -> QualityModel:
        weights, first_threshold, log_gaps = np.split(
            parameters, [NUM_FEATURES, NUM_FEATURES + 1]
        )
        return QualityModel(
            weights, np.cumsum(np.append(first_threshold, np.exp(log_gaps)))
        )

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        model = unpack(parameters)
        gaps = np.exp(parameters[NUM_FEATURES + 1 :])
        quality = np.add.reduceat(model.weights[indices] * values, starts)
        cutpoints = np.concatenate([[-np.inf], model.thresholds, [np.inf]])
        lower_logit = cutpoints[labels] - quality
        upper_logit = quality - cutpoints[labels + 1]
        # The difference of two sigmoids factors into one term per cutpoint and one for the gap between them.
        loss = (
            np.logaddexp(0, lower_logit).sum()
            + np.logaddexp(0, upper_logit).sum()
            - interior_counts @ np.log(-np.expm1(-gaps))
        )
        p_below = sigmoid(lower_logit)
        p_above = sigmoid(upper_logit)
        weight_grad = np.bincount(
            indices, np.repeat(p_above - p_below, lengths) * values, NUM_FEATURES
        )
        threshold_grad = (
            np.bincount(labels, p_below, grades)[1:]
            - np.bincount(labels, p_above, grades)[:-1]
        )
        suffix_sums = np.cumsum(threshold_grad[::-1])[::-1]
        log_gap_grad = (
            suffix_sums[1:] + interior_counts * np.exp(-gaps) / np.expm1(-gaps)
        ) * gaps
        gradient = np.concatenate([weight_grad, suffix_sums[:1], log_gap_grad])
        return loss + prior @ parameters**2 / 2, gradient + prior * parameters

    prior = np.repeat([penalty, THRESHOLD_PRIOR], [NUM_FEATURES, grades - 1])
    return unpack(minimize(objective, np.zeros(len(prior))))
