"""Shared classifier utilities: bounded sampling of labelled documents and an L-BFGS optimiser."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    xxhash64,
)

# A smooth objective function that returns its value and gradient.
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Return ``(doc_id, label, text)`` for at most ``max_documents`` documents, sampled by id hash.

    ``labels`` has the columns ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored. Rows
    are deduplicated by id, keeping the highest label and the first text in sort order.
    """
    sampled_labels = (
        _deduplicate_labels(labels)
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    sample = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return sample.groupBy("doc_id", "label").agg(
        expr("coalesce(min(text), '') AS text")
    )


def sample_distinct_texts(
    docs: DataFrame, labels: DataFrame, max_texts: int
) -> DataFrame:
    """Return ``(text_id, label, text)`` for at most ``max_texts`` distinct texts, sampled by hash.

    Labels are handled as in :func:`sample_labelled_documents`. Texts are deduplicated before
    sampling, so duplicates count once towards the limit. Each text gets the majority label of its
    labelled duplicates, with ties resolved to 1.
    """
    text = coalesce("text", lit(""))
    texts = docs.select("doc_id", xxhash64(text).alias("text_id"), text.alias("text"))
    sampled_labels = (
        _deduplicate_labels(labels)
        .join(texts.select("doc_id", "text_id").distinct(), "doc_id")
        .groupBy("text_id")
        .agg((avg("label") >= 0.5).cast("int").alias("label"))
        .orderBy("text_id")
        .limit(max_texts)
    )
    sample = texts.join(broadcast(sampled_labels), "text_id")
    return sample.groupBy("text_id", "label").agg(F.min("text").alias("text"))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def minimise(objective: Objective, num_params: int, steps: int = 200) -> np.ndarray:
    """Return the ``num_params`` parameters that minimise a smooth convex function, using L-BFGS."""
    params = np.zeros(num_params)
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    for _ in range(steps):
        step = -_compute_lbfgs_direction(gradient, history)
        new_loss, new_gradient = objective(params + step)
        while new_loss > loss + 1e-4 * (gradient @ step):
            step = step / 2
            new_loss, new_gradient = objective(params + step)
        if loss - new_loss <= 1e-8 * abs(loss):
            return params + step
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.filter(col("label").isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))


def _compute_lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - grad_diff @ direction / (step @ grad_diff))
    return direction
