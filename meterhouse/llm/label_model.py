"""Weak supervision from labeler votes (Dawid and Skene, 1979; Ratner et al., 2016).

Both models are fitted to a table of distinct patterns and their counts. This is a sufficient statistic for the
corpus, and its size depends only on the number of labelers and features.
"""

from dataclasses import dataclass

import numpy as np

# Assume labelers are better than chance but never perfect. This also breaks the symmetry between the two classes.
_ACCURACY_RANGE = (0.55, 0.99)
_MAX_STEPS = 500
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelModel:
    """Each labeler's accuracy when it votes. Votes are 1 (positive), -1 (negative) or 0 (abstain)."""

    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of votes, assuming a uniform prior."""
        return _sigmoid(votes @ np.log(self.accuracies / (1 - self.accuracies)))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, prior: float = 0.8, prior_votes: float = 10
) -> LabelModel:
    """Estimate labeler accuracies from their agreement, using expectation-maximisation.

    Only patterns with at least two votes are informative. Each accuracy is smoothed towards `prior` with a
    pseudo-count of `prior_votes`, so a labeler that never overlaps with another stays at the prior.
    """
    counts = counts * ((votes != 0).sum(axis=1) > 1)
    model = LabelModel(np.full(votes.shape[1], prior))
    for _ in range(_MAX_STEPS):
        p_positive = model.posterior(votes)[:, None]
        expected_correct = counts @ (
            (votes > 0) * p_positive + (votes < 0) * (1 - p_positive)
        )
        accuracies = np.clip(
            (expected_correct + prior * prior_votes)
            / (counts @ (votes != 0) + prior_votes),
            *_ACCURACY_RANGE
        )
        max_delta = np.abs(accuracies - model.accuracies).max()
        model = LabelModel(accuracies)
        if max_delta < _TOLERANCE:
            break
    return model


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, penalty: float = 1e-4
) -> np.ndarray:
    """Fit L2-regularised logistic regression to soft targets in [0, 1] by Newton's method and return the weights."""
    sample_weights = counts / max(counts.sum(), 1)
    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_STEPS):
        predicted = _sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (predicted - targets)) + penalty * weights
        )
        hessian = (
            features.T * (sample_weights * predicted * (1 - predicted))
        ) @ features + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
