"""Shared training utilities: holdout split, bounded sampling and logistic regression."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from chronodim.llm.expressions import null_to_empty

FOLDS = 5


def is_held_out(key: str = "doc_id") -> Column:
    """Return true for the 20% of keys held out of training for model evaluation."""
    return crc32(col(key).cast("string")) % FOLDS == 0


def training_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    key: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Sample up to ``max_examples`` labelled, non-holdout documents as ``key, label, text``.

    Sampling uses a hash of the key, so it is deterministic. Keys are deduplicated and labelled 1
    if any of their labels is 1. Null keys and labels other than 0 and 1 are skipped, and null text
    becomes an empty string. The limit makes the sampled labels safe to broadcast, so only the
    matching texts are shuffled.
    """
    sampled_labels = (
        labels.where(~is_held_out(key) & col(label_col).cast("int").isin(0, 1))
        .groupBy(col(key).alias("key"))
        .agg(F.max(col(label_col).cast("int")).alias("label"))
        .orderBy(xxhash64("key"), "key")
        .limit(max_examples)
    )
    return (
        docs.select(col(key).alias("key"), null_to_empty(text_col).alias("text"))
        .join(broadcast(sampled_labels), "key")
        .groupBy("key", "label")
        .agg(F.max("text").alias("text"))
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def logit(probabilities: np.ndarray | float) -> np.ndarray:
    return np.log(probabilities) - np.log1p(-probabilities)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    pull: float,
) -> np.ndarray:
    """Fit a logistic regression with ``counts`` as sample weights and targets in [0, 1].

    An L2 penalty of strength ``pull`` shrinks the coefficients towards ``prior``, so empty input
    returns ``prior``. Uses Newton's method with a backtracking line search (step halving).
    """

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = counts @ (np.logaddexp(0, logits) - targets * logits)
        return log_loss + pull * np.sum((weights - prior) ** 2) / 2

    weights = prior.astype(float)
    for _ in range(100):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + pull * (
            weights - prior
        )
        hessian = (features.T * (counts * predicted * (1 - predicted))) @ features
        step = np.linalg.solve(hessian + pull * np.eye(len(prior)), gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-7:
            break
    return weights
