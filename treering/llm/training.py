"""Shared training utilities for the classifiers: bounded sampling of labelled documents and an L-BFGS optimizer."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from treering.llm.corpus import text_or_empty
from treering.workspace import materialize

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


@dataclass(frozen=True)
class SampleBounds:
    """Upper limits on a training sample's document count and total text size in bytes. Texts are never truncated."""

    documents: int = 10_000
    text_bytes: int = 24 * 2**20


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, bounds: SampleBounds
) -> DataFrame:
    """Sample documents by a hash of their id, up to ``bounds``, and return their ``doc_id``, ``text`` and ``label``.

    Null ids and labels are dropped. An id with several labels gets the highest, and all its rows count. Ids are sampled
    from the labels alone, so the documents are scanned once and not shuffled.
    """
    deduped_labels = (
        labels.dropna(subset=["doc_id", "label"])
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sort_keys = [F.xxhash64("doc_id"), "doc_id"]
    sampled_labels = deduped_labels.orderBy(*sort_keys).limit(bounds.documents)
    texts = materialize(
        docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    )

    sizes = texts.groupBy("doc_id").agg(
        F.count("*").alias("rows"),
        F.sum(F.octet_length(text_or_empty())).alias("bytes"),
    )
    eligible_df = sizes.filter(
        (F.col("rows") <= bounds.documents) & (F.col("bytes") <= bounds.text_bytes)
    )
    window = Window.orderBy(*sort_keys)
    within_bounds = (F.sum("rows").over(window) <= bounds.documents) & (
        F.sum("bytes").over(window) <= bounds.text_bytes
    )
    return texts.join(
        F.broadcast(eligible_df.withColumn("fits", within_bounds).filter("fits")),
        "doc_id",
        "left_semi",
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def minimize(
    objective: Objective,
    initial_params: np.ndarray,
    iterations: int = 100,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimize using L-BFGS with a backtracking line search. ``objective`` must return its value and gradient."""
    params, (loss, gradient) = initial_params, objective(initial_params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    for _ in range(iterations):
        step = _quasi_newton_step(gradient, history)
        for _ in range(30):
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
            step /= 2
        else:
            break
        if step @ (grad_delta := new_gradient - gradient) > 1e-12:
            history.append((step, grad_delta))
        params = params + step
        improvement = loss - new_loss
        loss = new_loss
        gradient = new_gradient
        if improvement <= tolerance * max(abs(loss), 1):
            break
    return params


def _quasi_newton_step(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the search direction with the L-BFGS two-loop recursion over previous steps and gradient differences."""
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append((step @ direction) / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= (step @ grad_delta) / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - (grad_delta @ direction) / (step @ grad_delta)) * step
    return direction
