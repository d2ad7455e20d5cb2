"""Shared training utilities for the document classifiers: labelled text sampling and logistic regression."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from repoweave.llm.columns import text_column

MatVec = Callable[[np.ndarray], np.ndarray]


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``(doc_id, text, label)`` for at most ``max_examples`` labelled documents, sampled by id hash.

    ``labels`` is ``(doc_id, label)``. Labels other than 0 or 1 are ignored, as are documents with conflicting
    labels. The sampled labels are broadcast, so only the matching texts are shuffled to deduplicate by id.
    """
    valid_labels = labels.select(
        "doc_id", col("label").try_cast("double").alias("label")
    ).filter("label IN (0, 1)")
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    sampled_labels = consistent_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = docs.select(col("doc_id").cast("long"), text_column().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    return texts.groupBy("doc_id").agg(
        F.max("text").alias("text"), F.max("label").alias("label")
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def fit_logistic(
    matvec: MatVec,
    rmatvec: MatVec,
    labels: np.ndarray,
    lasso: float = 0.0,
    ridge: float = 0.0,
    steps: int = 500,
) -> tuple[np.ndarray, float]:
    """Return the weights and intercept that minimise total log loss plus L1 and L2 penalties on the weights.

    ``matvec`` and ``rmatvec`` multiply a vector by the feature matrix and its transpose. The solver is
    accelerated proximal gradient descent with backtracking line search. A pseudocount of 0.5 per class
    keeps the intercept finite when there is only one class, and makes it 0 when there are no examples.
    """
    means = rmatvec(np.ones(len(labels))) / max(1, len(labels))

    def compute_loss_and_residuals(point: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = point[:-1], point[-1]
        margins = matvec(weights) - means @ weights + bias
        penalty = np.logaddexp(0, bias) - bias / 2 + ridge / 2 * weights @ weights
        return (
            np.logaddexp(0, margins).sum() - labels @ margins + penalty,
            sigmoid(margins) - labels,
        )

    params = lookahead = np.zeros(len(means) + 1)
    step_size, momentum_steps = 1.0, 0
    for _ in range(steps):
        loss, residuals = compute_loss_and_residuals(lookahead)
        weight_gradient = (
            rmatvec(residuals) - means * residuals.sum() + ridge * lookahead[:-1]
        )
        gradient = np.append(
            weight_gradient, residuals.sum() + sigmoid(lookahead[-1]) - 0.5
        )
        while True:
            candidate = lookahead - step_size * gradient
            candidate[:-1] -= np.clip(
                candidate[:-1], -step_size * lasso, step_size * lasso
            )
            delta = candidate - lookahead
            if (
                compute_loss_and_residuals(candidate)[0]
                <= loss + gradient @ delta + delta @ delta / (2 * step_size) + 1e-6
            ):
                break
            step_size /= 2
        # Adaptive restart: reset the momentum whenever it opposes the descent direction.
        momentum_steps = momentum_steps + 1 if delta @ (candidate - params) > 0 else 0
        params, lookahead = candidate, candidate + momentum_steps / (
            momentum_steps + 3
        ) * (candidate - params)
        if np.abs(delta).max() < 1e-3 * step_size:
            break
        step_size *= 1.1
    return params[:-1], float(params[-1] - means @ params[:-1])
