"""Shared training utilities for the classifiers: size-limited sampling and an L-BFGS optimiser."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, octet_length, xxhash64

from reelmill.llm.tasks import text_or_empty
from reelmill.workspace import materialize

_LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class SampleLimits:
    """Size limits for a training sample: maximum rows per label and maximum total bytes."""

    rows_per_label: int
    total_bytes: int


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, limits: SampleLimits
) -> DataFrame:
    """Sample full texts with their binary ``label`` and a ``draw`` hash to sort them by.

    Null ids and labels that are null or not 0 or 1 are ignored. Texts are deduplicated, and
    conflicting labels are resolved by majority vote, with ties going to 1.
    """
    majority_label = F.round(avg("label")).cast("int").alias("label")
    doc_labels = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    doc_labels = (
        doc_labels.dropna()
        .filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(majority_label)
    )
    sort_keys = (xxhash64("doc_id"), "doc_id")
    negatives, positives = (
        doc_labels.filter(col("label") == label)
        .orderBy(*sort_keys)
        .limit(limits.rows_per_label)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    labelled = (
        texts.join(broadcast(negatives.union(positives)), "doc_id")
        .groupBy("text")
        .agg(majority_label)
    )
    sample = materialize(
        labelled.withColumns({"draw": xxhash64("text"), "bytes": octet_length("text")})
    ).filter(col("bytes") <= limits.total_bytes)

    sizes = (
        sample.select("draw", "bytes")
        .orderBy("draw")
        .limit(2 * limits.rows_per_label)
        .toArrow()
    )
    selected_hashes = sizes["draw"].to_numpy()[
        np.cumsum(sizes["bytes"].to_numpy()) <= limits.total_bytes
    ]
    is_selected = (
        col("draw") <= int(selected_hashes[-1]) if len(selected_hashes) else lit(False)
    )
    return sample.filter(is_selected).drop("bytes")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def log_loss(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the total logistic loss and its gradient with respect to the logits."""
    loss = np.sum(np.logaddexp(0, logits) - labels * logits, dtype=np.float64)
    return float(loss), sigmoid(logits) - labels


def minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Minimise ``objective``, which returns its value and gradient, using L-BFGS."""
    x, (value, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(steps):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff / (grad_diff @ grad_diff))
        else:
            direction = direction / max(np.linalg.norm(gradient), 1)
        for step, grad_diff in history:
            direction = (
                direction
                + (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
            )

        while -(slope := gradient @ direction) > 1e-7 * max(value, 1):
            new_value, new_gradient = objective(x + direction)
            if new_value <= value + 1e-4 * slope:
                break
            direction = direction / 2
        else:
            return x
        if direction @ (new_gradient - gradient) > 0:
            history.append((direction, new_gradient - gradient))
        x = x + direction
        value = new_value
        gradient = new_gradient
    return x
