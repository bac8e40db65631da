"""Toxicity classification with multiple-instance learning: a document is toxic if any sentence is (noisy-OR).

Labels are only available at the document level. Training assumes that a toxic document has at least one toxic sentence
and a clean one has none, and produces a sparse lexicon of word weights. Scoring can then flag individual sentences.

A sentence's evidence is the sum of the weights of its distinct words. Its score is a logistic function of the evidence,
rescaled so that zero evidence scores zero. As a result, length alone never makes a document toxic, and clean sentences
never dilute a toxic one. A *leak* term accounts for toxic labels that no sentence explains.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from treering.functions.per_row import with_row_udf_column
from treering.llm.arrays import PackedStrings, union_components
from treering.llm.corpus import sanitize_utf8
from treering.llm.minhash import MinHash, signature
from treering.llm.training import (
    SampleBounds,
    sample_labelled_documents,
    minimize,
    sigmoid,
)
from treering.schemas import BINARY, DOUBLE, INT, STRINGS, build_schema, records
from treering.session import repartition_by_keys
from treering.workspace import materialize

# The evidence at which a sentence has a 50% probability of being toxic.
EVIDENCE_MIDPOINT = 6.0
# Longer words also emit a prefix of this length as a stem token, so that inflections of an insult share evidence.
STEM_CHARS = 5
SAMPLE_BOUNDS = SampleBounds(documents=25_000, text_bytes=64 * 2**20)
# The prior odds that a word is an insult, and the fraction of documents containing an insult that are toxic.
INSULT_PRIOR_ODDS = 0.001
INSULT_PRECISION = 0.97
DUPLICATE_SIMILARITY_THRESHOLD = 0.8

# A sentence ends at a line break, or at a full stop, question mark or exclamation mark followed by whitespace.
_SENTENCE_PATTERN = re.compile(r"\S(?:[^.!?\n]++|[.!?](?=\S))*+[.!?]?")
_WORD_PATTERN = re.compile(r"\w+")
_MINHASH_FAMILY = MinHash()
_BAG_SCHEMA = build_schema(("signature", BINARY), ("sentences", ArrayType(STRINGS)))
_PREDICTION_SCHEMA = build_schema(
    ("score", DOUBLE), ("sentences", records(("start end", INT), ("score", DOUBLE)))
)


def sentences(text: str) -> Iterator[tuple[int, int, list[str]]]:
    """Yield each sentence's start and end offsets in code points, and its lowercase words followed by their stems."""
    for match in _SENTENCE_PATTERN.finditer(text):
        words = _WORD_PATTERN.findall(match[0].lower())
        yield match.start(), match.end(), words + [
            f"{word[:STEM_CHARS]}-" for word in words if len(word) > STEM_CHARS
        ]


def _hazard(evidence: np.ndarray) -> np.ndarray:
    """Return the negative log probability that a sentence is not toxic. Hazards are additive under noisy-OR."""
    return np.logaddexp(0, evidence - EVIDENCE_MIDPOINT) - np.logaddexp(
        0, -EVIDENCE_MIDPOINT
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR model with positive word weights (``lexicon``) and a baseline hazard per document (``leak``)."""

    lexicon: dict[str, float]
    leak: float

    def judge(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """Return the text's toxicity score, and the start, end and score of each flagged sentence.

        A sentence is flagged if it scores at least 0.5. In a toxic text, the top-scoring sentence is always flagged.
        """
        vocabulary = self.lexicon.keys()
        matches = [
            (start, end, terms)
            for start, end, words in sentences(text)
            if (terms := vocabulary & words)
        ]
        hazards = _hazard(
            np.array(
                [sum(map(self.lexicon.get, sorted(terms))) for _, _, terms in matches]
            )
        )
        score = -np.expm1(-self.leak - hazards.sum())
        scores = -np.expm1(-hazards)
        threshold = min(scores.max(initial=0), 0.5) if score >= 0.5 else 0.5
        return score, [
            (start, end, value)
            for (start, end, _), value in zip(matches, scores)
            if value >= threshold
        ]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with its ``score`` and flagged ``sentences``.

        Rows are scored independently from their full text only, so duplicate rows get equal scores and empty input
        gives empty output. Null or empty text is scored from the leak alone. Sentences tied for the top score are all
        listed.
        """
        scored_df = with_row_udf_column(
            docs.select("doc_id", "text"),
            "verdict",
            self.judge,
            _PREDICTION_SCHEMA,
            sanitize_utf8(),
        )
        return scored_df.select("doc_id", "verdict.*")


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    penalty: float = 1.5,
    bounds: SampleBounds = SAMPLE_BOUNDS,
) -> ToxicityModel:
    """Fit a model to a bounded sample of the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    All sampled rows are used for training, and any of their words can enter the lexicon. Without toxic examples the
    lexicon is empty and nothing is flagged.
    """
    valid_labels = labels.filter("toxic IN (0, 1)").selectExpr(
        "doc_id", "int(toxic) AS label"
    )
    bags = build_weighted_bags(sample_labelled_documents(docs, valid_labels, bounds))
    documents = bags.select("bag", "label", "share").toArrow().sort_by("bag")
    sample_weights = documents["share"].to_numpy()

    toxic_rate = float(
        (sample_weights @ documents["label"].to_numpy() + 1)
        / (sample_weights.sum() + 2)
    )
    # Candidates are a subset of the words that occur at least twice in the bounded sample, so the broadcast is bounded.
    candidates = materialize(_find_candidate_words(bags, toxic_rate))
    occurrences = materialize(
        bags.selectExpr("bag", "label", "posexplode(sentences) AS (sentence, words)")
        .selectExpr("*", "posexplode(words) AS (place, word)")
        .join(F.broadcast(candidates), "word")
        .withColumns(
            {
                "left": F.expr("get(words, place - 1)"),
                "right": F.expr("get(words, place + 1)"),
            }
        )
        .select("rank", "bag", "sentence", "label", "left", "right")
    )
    candidate_table = (
        _with_insult_probability(candidates, occurrences, toxic_rate)
        .toArrow()
        .sort_by("rank")
    )
    occurrence_table = occurrences.select("rank", "bag", "sentence").toArrow()
    return fit_noisy_or(candidate_table, occurrence_table, documents, penalty)


def build_weighted_bags(sample: DataFrame) -> DataFrame:
    """Convert each sampled row to a ``bag`` id with its ``sentences``, ``label`` and sample weight (``share``).

    Near-duplicates with the same label have a total weight of 1. Otherwise every rare word in a heavily duplicated
    toxic text would appear predictive. Texts that only share a passage keep their full weight.
    """
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    texts = repartition_by_keys(sample, "doc_id").withColumn(
        "bag", F.xxhash64("doc_id", row_number)
    )
    bags = materialize(
        with_row_udf_column(
            texts, "read", _text_to_bag, _BAG_SCHEMA, sanitize_utf8()
        ).select("bag", "label", "read.*")
    )
    signature_table = bags.drop("sentences").toArrow().sort_by("bag")
    hashes = PackedStrings.of(
        signature_table["signature"].combine_chunks()
    ).content.view(np.uint32)
    group_ids = (
        2
        * _group_near_duplicates(
            hashes.reshape(-1, _MINHASH_FAMILY.bands * _MINHASH_FAMILY.band_values)
        )
        + signature_table["label"].to_numpy()
    )
    sample_weights = pa.table(
        {"bag": signature_table["bag"], "share": 1 / np.bincount(group_ids)[group_ids]}
    )
    return bags.drop("signature").join(
        F.broadcast(sample.sparkSession.createDataFrame(sample_weights)), "bag"
    )


def _group_near_duplicates(signatures: np.ndarray) -> np.ndarray:
    """Return a group id per signature, merging each with the first in its LSH buckets if they are similar enough."""
    groups = np.arange(len(signatures))
    for band in np.hsplit(signatures, _MINHASH_FAMILY.bands):
        _, first_indices, bucket_ids = np.unique(
            band, axis=0, return_index=True, return_inverse=True
        )
        matches = np.flatnonzero(
            (signatures == signatures[first_indices[bucket_ids]]).mean(axis=1)
            >= DUPLICATE_SIMILARITY_THRESHOLD
        )
        union_components(groups, matches, first_indices[bucket_ids[matches]])
    return groups


def _text_to_bag(text: str) -> tuple[bytes, list[list[str]]]:
    """Return the text's MinHash signature and the distinct words of each sentence."""
    return signature(_MINHASH_FAMILY, text.encode()), [
        list(dict.fromkeys(words)) for _, _, words in sentences(text)
    ]


def _find_candidate_words(bags: DataFrame, toxic_rate: float) -> DataFrame:
    """Return words that are overrepresented in toxic documents (z-score of at least 2), ranked by z-score."""
    counts = (
        bags.selectExpr(
            "label", "share", "explode(array_distinct(flatten(sentences))) AS word"
        )
        .groupBy("word")
        .agg(
            F.expr("round(sum(share * label), 6) AS toxic"),
            F.expr("round(sum(share * (1 - label)), 6) AS clean"),
        )
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    expected = (toxic + clean) * toxic_rate
    z_score = (toxic - expected) / F.sqrt(expected * (1 - toxic_rate))
    candidates = counts.filter((toxic >= 2) & (z_score >= 2))
    return candidates.withColumn(
        "rank", F.row_number().over(Window.orderBy(z_score.desc(), "word")) - 1
    )


def _with_insult_probability(
    candidates: DataFrame, occurrences: DataFrame, toxic_rate: float
) -> DataFrame:
    """Add ``belief``, the probability that a word is an insult, capping its toxic count at its distinct context count.

    Stems get probability zero because harmless words outside the sample may share them. Their weights are learned
    from the labels alone.
    """
    context_count = F.least(F.count_distinct("left"), F.count_distinct("right")).alias(
        "contexts"
    )
    contexts = occurrences.filter("label = 1").groupBy("rank").agg(context_count)
    toxic_log_ratio = F.least("toxic", "contexts") * log(INSULT_PRECISION / toxic_rate)
    clean_log_ratio = F.col("clean") * log((1 - toxic_rate) / (1 - INSULT_PRECISION))
    insult_prob = F.when(F.col("word").endswith("-"), 0.0).otherwise(
        1 / (1 + F.exp(clean_log_ratio - toxic_log_ratio) / INSULT_PRIOR_ODDS)
    )
    return candidates.join(contexts, "rank").withColumn("belief", insult_prob)


def fit_noisy_or(
    candidates: pa.Table, occurrences: pa.Table, documents: pa.Table, penalty: float
) -> ToxicityModel:
    """Maximize the likelihood of the labels given the candidate word occurrences. ``documents`` must be sorted by bag.

    Weights are the squares of the free parameters, which keeps them non-negative and turns a ridge penalty into a
    lasso. The lasso alone would drop an insult that only co-occurs with others, so a word's insult probability both
    reduces its penalty and weights a pseudo-observation of that word as a toxic sentence.
    """
    bags, labels, sample_weights = (
        documents[name].to_numpy() for name in ("bag", "label", "share")
    )
    occurrences = occurrences.sort_by(
        [(name, "ascending") for name in occurrences.column_names]
    )
    word_indices = occurrences["rank"].to_numpy()
    insult_prob = candidates["belief"].to_numpy()
    sentence_keys = (
        np.searchsorted(bags, occurrences["bag"].to_numpy()) << 32
        | occurrences["sentence"].to_numpy()
    )
    sentence_keys, sentence_indices = np.unique(sentence_keys, return_inverse=True)
    bag_indices = sentence_keys >> 32
    l1_penalties = penalty * (1 - INSULT_PRECISION * insult_prob)

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        sqrt_weights = parameters[:-1]
        weights = parameters[:-1] ** 2
        leak = np.exp(parameters[-1])
        evidence = np.bincount(
            sentence_indices, weights[word_indices], len(sentence_keys)
        )
        hazard = leak + np.bincount(bag_indices, _hazard(evidence), len(bags))
        toxic_prob = -np.expm1(-hazard)
        hazard_grad = sample_weights * np.where(labels, 1 - 1 / toxic_prob, 1)
        evidence_grad = hazard_grad[bag_indices] * sigmoid(evidence - EVIDENCE_MIDPOINT)
        weight_grad = np.bincount(
            word_indices, evidence_grad[sentence_indices], len(sqrt_weights)
        )
        loss = sample_weights @ np.where(labels, -np.log(toxic_prob), hazard)

        loss += l1_penalties @ weights + insult_prob @ np.logaddexp(
            0, EVIDENCE_MIDPOINT - weights
        )
        weight_grad = (
            weight_grad
            + l1_penalties
            - insult_prob * sigmoid(EVIDENCE_MIDPOINT - weights)
        )
        # The prior on the leak is equivalent to pseudo-counts of 10 clean documents and 0.1 mislabelled documents.
        loss += 10 * leak - 0.1 * np.log(leak)
        return loss, np.append(
            2 * sqrt_weights * weight_grad, (hazard_grad.sum() + 10) * leak - 0.1
        )

    fitted_params = minimize(
        objective,
        np.append(np.ones(len(insult_prob)), np.log(0.01)),
        iterations=400,
        tolerance=1e-9,
    )
    word_weights = zip(
        candidates["word"].to_pylist(), (fitted_params[:-1] ** 2).tolist()
    )
    return ToxicityModel(
        {word: weight for word, weight in word_weights if weight > 0.01},
        float(np.exp(fitted_params[-1])),
    )
