"""Tests for the quality and toxicity classifiers and their training data sampling."""

from __future__ import annotations

from itertools import accumulate
from math import exp, log

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, write_corpus
from tests.support import assert_rows, rows
from treering.llm.corpus import held_out, read_labels
from treering.llm.quality import (
    THRESHOLD_PRIOR,
    fit_ordinal_regression,
    train_quality_model,
)
from treering.llm.queries import quality_grades, toxicity_scores
from treering.llm.toxicity import (
    EVIDENCE_MIDPOINT,
    INSULT_PRECISION,
    fit_noisy_or,
    train_toxicity_model,
    build_weighted_bags,
)
from treering.llm.training import SampleBounds, sample_labelled_documents

# Synthetic insults for testing.
TOXIC_TEXTS = ["You utter SNORKLE!", "What a blorf, really."]
EDGE_CASE_IDS = [(row[0],) for row in EDGE_CASE_ROWS]


def evaluate_holdout(
    spark, lake: str, predictions, predicted_expr: str, label_expr: str
) -> tuple[float, float, float]:
    """Return accuracy, recall and precision on the holdout set."""
    holdout_df = predictions.filter("held_out").join(read_labels(spark, lake), "doc_id")
    correct_expr = f"int(({predicted_expr}) = ({label_expr}))"
    return holdout_df.selectExpr(
        *(
            f"avg({correct_expr}) FILTER (WHERE {condition})"
            for condition in ("true", label_expr, predicted_expr)
        )
    ).first()


def numerical_gradient(loss, params: list[float]) -> list[float]:
    """Approximate the gradient of ``loss`` at ``params`` using central differences."""
    steps = 1e-5 * np.eye(len(params))
    return [(loss(params + step) - loss(params - step)) / 2e-5 for step in steps]


def logistic(value: float) -> float:
    return 1 / (1 + exp(-value))


def test_sampling_respects_bounds_and_skips_nulls(spark):
    docs = documents(
        spark,
        [*EDGE_CASE_ROWS, *((doc_id, "ten bytes.") for doc_id in range(100, 200))],
    )
    labels = spark.createDataFrame(
        [(None, 1), (1, None), (4, 0), (4, 1), (8, 1)], "doc_id long, label int"
    )
    assert_rows(
        sample_labelled_documents(docs, labels, SampleBounds(9, 5000)).select(
            "doc_id", "label"
        ),
        [(4, 1), (4, 1)],
    )
    many_labels = spark.range(100, 200).selectExpr("id AS doc_id", "1 AS label")
    assert [
        sample_labelled_documents(docs, many_labels, SampleBounds(*bounds)).count()
        for bounds in [(7, 999), (50, 125)]
    ] == [7, 12]


def test_ordinal_regression_recovers_weights_and_thresholds():
    rng = np.random.default_rng(1)
    weights = np.array([2.0, -1.0, 0.5])
    thresholds = np.array([-1.5, 0.0, 0.5, 2.5])
    features = rng.normal(size=(20_000, 3))
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    feature_indices = np.tile(np.arange(3), len(features))
    lengths = np.full(len(features), 3)
    model = fit_ordinal_regression(
        feature_indices, features.ravel(), lengths, grades, 5, 0.1
    )
    assert model.weights[:3] == pytest.approx(weights, abs=0.06)
    assert model.thresholds == pytest.approx(thresholds, abs=0.06)


def test_expected_grades_match_ordinal_ratings(spark):
    def make_noisy_text(doc_id: int) -> str:
        """Generate synthetic text in which lower grades have more words with a noise suffix."""
        tokens = generate_text(doc_id, 60).split()
        return " ".join(
            word + "###" * (index % 3 >= doc_id % 4)
            for index, word in enumerate(tokens)
        )

    docs = documents(
        spark, [(doc_id, make_noisy_text(doc_id)) for doc_id in range(400)]
    )
    ratings = spark.range(300).selectExpr(
        "id AS doc_id", "if(id = 0, 9, id % 4) AS grade"
    )
    model = train_quality_model(docs, ratings, grades=4, penalty=0.01)
    assert (np.diff(model.thresholds) > 0).all()
    for doc_id, expected_grade, tail_probability, keep in rows(
        model.rate(docs.filter("doc_id >= 300"), least_grade=2)
    ):
        assert round(expected_grade) == doc_id % 4 and keep == (
            tail_probability >= 0.5
        ) == (doc_id % 4 >= 2)

    edge_case_docs = documents(spark, EDGE_CASE_ROWS)
    rated = model.rate(edge_case_docs)
    selected = model.select(edge_case_docs)
    assert_rows(
        rated.filter("expected_grade BETWEEN 0 AND 3").select("doc_id"), EDGE_CASE_IDS
    )
    assert selected.columns == edge_case_docs.columns and set(rows(selected)) <= set(
        rows(edge_case_docs)
    )
    assert_rows(selected.select("doc_id"), rated.filter("keep").select("doc_id"))


def test_ordinal_fit_minimizes_reference_loss():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(300, 3))
    grades = np.searchsorted(
        [-1.0, 0.3, 1.5], features @ [1.5, -1.0, 0.2] + rng.logistic(size=300)
    )

    def loss(params) -> float:
        weights = params[:3]
        first_threshold = params[3]
        log_gaps = params[4:]
        total = 0.5 * sum(weights**2) / 2 + THRESHOLD_PRIOR * sum(params[3:] ** 2) / 2
        for example, grade in zip(features, grades):
            cdf = [
                0,
                *(
                    logistic(threshold - example @ weights)
                    for threshold in accumulate([first_threshold, *np.exp(log_gaps)])
                ),
                1,
            ]
            total -= log(cdf[grade + 1] - cdf[grade])
        return total

    model = fit_ordinal_regression(
        np.tile(np.arange(3), 300), features.ravel(), np.full(300, 3), grades, 4, 0.5
    )
    fitted_params = [
        *model.weights[:3],
        model.thresholds[0],
        *np.log(np.diff(model.thresholds)),
    ]
    assert (
        np.abs(numerical_gradient(loss, fitted_params)).max() < 0.1
        and np.abs(numerical_gradient(loss, [0.0] * 6)).max() > 20
    )


def test_noisy_or_fit_minimizes_reference_loss():
    rng = np.random.default_rng(3)
    priors = [0.9, 0.2, 0.0]
    bags = [
        [np.flatnonzero(rng.random(3) < 0.08).tolist() for _ in range(4)]
        for _ in range(300)
    ]
    labels = [int(rng.random() < (0.8 if any(bag) else 0.05)) for bag in bags]
    sample_weights = rng.choice([1.0, 0.5], len(bags))

    def loss(params) -> float:
        *weights, leak = params
        total = 10 * leak - 0.1 * log(leak)
        for weight, prior in zip(weights, priors):
            total += 1.5 * (1 - INSULT_PRECISION * prior) * weight - prior * log(
                logistic(weight - EVIDENCE_MIDPOINT)
            )
        for bag, label, sample_weight in zip(bags, labels, sample_weights):
            clean_probability = exp(-leak)
            for sentence in bag:
                clean_probability *= logistic(
                    EVIDENCE_MIDPOINT - sum(weights[word] for word in sentence)
                ) / logistic(EVIDENCE_MIDPOINT)
            total -= sample_weight * log(
                1 - clean_probability if label else clean_probability
            )
        return total

    occurrences = [
        (word, bag_id, sentence_id)
        for bag_id, sentences in enumerate(bags)
        for sentence_id, sentence in enumerate(sentences)
        for word in sentence
    ]
    model = fit_noisy_or(
        pa.table({"word": [*"abc"], "belief": priors}),
        pa.table([*map(list, zip(*occurrences))], ["rank", "bag", "sentence"]),
        pa.table({"bag": range(len(bags)), "label": labels, "share": sample_weights}),
        penalty=1.5,
    )
    assert (
        np.abs(
            numerical_gradient(loss, [*map(model.lexicon.get, "abc"), model.leak])
        ).max()
        < 0.1
    )
    assert np.abs(numerical_gradient(loss, [4.0, 4.0, 4.0, 0.01])).min() > 10


def test_quality_model_meets_holdout_metric_thresholds(spark, lake):
    accuracy, recall, precision = evaluate_holdout(
        spark, lake, quality_grades(spark, lake), "NOT keep", "quality = 0"
    )
    assert accuracy >= 0.93 and recall >= 0.8 and precision >= 0.9


def test_toxicity_model_meets_holdout_metric_thresholds(spark, lake):
    accuracy, recall, precision = evaluate_holdout(
        spark, lake, toxicity_scores(spark, lake), "score >= 0.5", "toxic = 1"
    )
    assert accuracy >= 0.93 and recall >= 0.8 and precision >= 0.9


def test_downweights_duplicates_but_not_documents_sharing_a_footer(spark):
    texts = [
        f"{generate_text(seed, 60)} {generate_text(-1, 100)}" for seed in range(2, 202)
    ]
    sample = documents(
        spark,
        [*enumerate(texts), (0, texts[0]), (300, texts[0]), (301, texts[0] + " More.")],
    )
    weight_counts = (
        build_weighted_bags(sample.selectExpr("doc_id", "text", "0 AS label"))
        .groupBy("share")
        .count()
    )
    assert_rows(weight_counts, [(0.25, 4), (1.0, 199)])


def test_learns_toxic_sentences_from_document_labels(spark):
    def make_text(doc_id: int) -> str:
        remark = (
            TOXIC_TEXTS[doc_id % 2]
            if doc_id % 5 == 0
            else "What a day. You utter dear, really."
        )
        return (
            f"{generate_text(doc_id, 30)} {remark} {generate_text(1000 + doc_id, 20)}"
        )

    docs = documents(spark, [(doc_id, make_text(doc_id)) for doc_id in range(300)])
    labels = spark.range(300).selectExpr(
        "id AS doc_id", "int(id % 5 = 0 OR id = 7) AS toxic"
    )
    model = train_toxicity_model(docs, labels)
    assert set(model.lexicon) == {"snorkle", "blorf"}

    clean_text = f"😀 {generate_text(1, 50_000)}"
    toxic_text = f"{clean_text}\n{TOXIC_TEXTS[0]} Fine. {TOXIC_TEXTS[1]} {clean_text}"
    clean, toxic = (
        model.score(documents(spark, [(1, clean_text), (2, toxic_text)]))
        .orderBy("doc_id")
        .collect()
    )
    assert clean.score < 0.05 and clean.sentences == []
    assert (
        toxic.score > 0.9
        and [toxic_text[span.start : span.end] for span in toxic.sentences]
        == TOXIC_TEXTS
    )
    assert 1 - toxic.score == pytest.approx(
        (1 - clean.score) * np.prod([1 - span.score for span in toxic.sentences])
    )
    assert_rows(
        model.score(documents(spark, EDGE_CASE_ROWS))
        .filter("score BETWEEN 0 AND 0.05")
        .select("doc_id"),
        EDGE_CASE_IDS,
    )


def test_flags_unseen_inflections_but_not_benign_prefix_matches(spark):
    def make_remark(doc_id: int) -> str:
        """Return a fixed synthetic insult, one with a unique suffix, or a benign remark."""
        return {0: TOXIC_TEXTS[0], 1: f"You grumbo{doc_id}!"}.get(
            doc_id % 10, "You dear!"
        )

    docs = documents(
        spark,
        [
            (doc_id, f"{generate_text(doc_id, 30)} {make_remark(doc_id)} Utter.")
            for doc_id in range(300)
        ],
    )
    model = train_toxicity_model(
        docs, spark.range(300).selectExpr("id AS doc_id", "int(id % 10 < 2) AS toxic")
    )
    assert [
        model.judge(text)[0] >= 0.5
        for text in ["Grumbolina.", "Snorkle.", "Snorkelling."]
    ] == [True, True, False]


@pytest.mark.parametrize("records", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_holdout_labels_do_not_leak_into_training(spark, tmp_path, records):
    holdout_ids = [
        doc_id
        for (doc_id,) in rows(spark.range(100, 200).toDF("doc_id").filter(held_out(5)))
        if records
    ]
    records = records + [(doc_id, TOXIC_TEXTS[0]) for doc_id in holdout_ids]
    lake_dir = write_corpus(
        tmp_path, records, [(doc_id, 0, 1) for doc_id in holdout_ids]
    )
    assert_rows(
        quality_grades(spark, lake_dir).select("doc_id", "keep"),
        [(row[0], True) for row in records],
    )
    assert_rows(
        toxicity_scores(spark, lake_dir).select("doc_id", "predicted"),
        [(row[0], 0) for row in records],
    )
