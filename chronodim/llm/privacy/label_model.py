"""Weak supervision: fit a label model and a span classifier from votes, without labelled data.

Candidates with the same votes and features are interchangeable, so both steps use one row per
distinct pattern, weighted by its count. Each PII kind has at most a few hundred patterns,
regardless of corpus size.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from chronodim.llm.learning import fit_logistic, logit, sigmoid

# Prior labeler reliability, its weight as a pseudo-count of votes, and bounds on the estimate.
PRIOR_RELIABILITY, PRIOR_VOTES = 0.9, 20
RELIABILITY_LIMITS = (0.55, 0.99)
# Sample weight of an augmented training example in which one of several votes is masked.
HIDDEN_VOTE_WEIGHT = 0.2


@dataclass(frozen=True)
class SpanModel:
    """Fitted model parameters for one PII kind.

    Attributes:
        reliabilities: For each labeler, the probability that its vote is correct.
        weights: Span classifier coefficients: the intercept, then one per labeler and per
            additional feature.
    """

    reliabilities: tuple[float, ...]
    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls, votes: np.ndarray, features: np.ndarray, counts: np.ndarray, prior: float
    ) -> Self:
        """Estimate the labelers' reliabilities, then train the classifier on their soft labels.

        Candidates with multiple votes are augmented with copies that each mask one vote, so the
        classifier learns to use the other features when more labelers abstain.
        """
        reliabilities = estimate_reliabilities(votes, counts, prior)
        labels = soft_labels(votes, reliabilities, prior)
        design_matrix = np.column_stack([np.ones(len(votes)), votes, features])
        multi_vote = np.count_nonzero(votes, axis=1) > 1
        views, view_counts = [design_matrix], [counts]
        for labeler in range(votes.shape[1]):
            views.append(
                design_matrix * (np.arange(design_matrix.shape[1]) != 1 + labeler)
            )
            view_counts.append(
                counts * HIDDEN_VOTE_WEIGHT * multi_vote * (votes[:, labeler] != 0)
            )
        prior_weights = np.r_[
            logit(prior), logit(reliabilities), np.zeros(features.shape[1])
        ]
        weights = fit_logistic(
            np.vstack(views),
            np.tile(labels, len(views)),
            np.concatenate(view_counts),
            prior_weights,
            pull=1.0,
        )
        return cls(tuple(reliabilities.tolist()), tuple(weights.tolist()))


def soft_labels(
    votes: np.ndarray, reliabilities: np.ndarray, prior: float
) -> np.ndarray:
    """Return the probability that each candidate is PII, assuming independent labeler errors."""
    return sigmoid(logit(prior) + votes @ logit(reliabilities))


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, prior: float
) -> np.ndarray:
    """Estimate labeler reliabilities by expectation-maximisation (Dawid and Skene, 1979).

    Votes are 1, -1 or 0. Reliability can only be inferred from agreement between labelers, so
    candidates with a single vote are excluded.
    """
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    total = counts @ (votes != 0) + PRIOR_VOTES
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(500):
        posterior = soft_labels(votes, reliabilities, prior)[:, None]
        correct = counts @ ((votes > 0) * posterior + (votes < 0) * (1 - posterior))
        updated = np.clip(
            (correct + PRIOR_VOTES * PRIOR_RELIABILITY) / total, *RELIABILITY_LIMITS
        )
        if np.allclose(updated, reliabilities, rtol=0, atol=1e-9):
            break
        reliabilities = updated
    return reliabilities
