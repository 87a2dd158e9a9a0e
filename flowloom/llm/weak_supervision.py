"""Weak supervision from noisy votes without labels. Inputs are aggregated counts, one row per distinct vote pattern."""

import numpy as np

PRIOR_RELIABILITY = 0.85
_PRIOR_VOTES = 20
_RELIABILITY_RANGE = (0.55, 0.99)
_TOLERANCE = 1e-6


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, is_known_positive: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each voter's accuracy and each pattern's positive-class probability by expectation-maximisation.

    ``votes`` holds 1, -1 or 0 (abstain) per pattern and voter. ``is_known_positive`` marks known positive patterns,
    and ``prior`` is the positive-class prior. Voters are assumed to be independent and better than chance.
    A lone vote has no other vote to be compared with, so it only affects the estimate on a known positive.
    """
    vote_mask = np.abs(votes)
    vote_weights = (
        vote_mask
        * (counts * (is_known_positive | (vote_mask.sum(axis=1) > 1)))[:, None]
    )
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    while True:
        posterior = np.where(
            is_known_positive, 1.0, sigmoid(logit(prior) + votes @ logit(reliabilities))
        )
        expected_correct = (
            vote_weights
            * np.where(votes > 0, posterior[:, None], 1 - posterior[:, None])
        ).sum(axis=0)
        estimate = (expected_correct + _PRIOR_VOTES * PRIOR_RELIABILITY) / (
            vote_weights.sum(axis=0) + _PRIOR_VOTES
        )
        estimate = estimate.clip(*_RELIABILITY_RANGE)
        if np.abs(estimate - reliabilities).max() < _TOLERANCE:
            return estimate, posterior
        reliabilities = estimate


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    prior_mean: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression to soft ``targets``, with a unit L2 penalty centred on ``prior_mean``.

    Each step minimises a quadratic upper bound of the loss, so the loss decreases monotonically.
    """
    inv_hessian_bound = np.linalg.inv(
        features.T * weights @ features / 4 + np.eye(len(prior_mean))
    )
    coefficients = prior_mean
    while True:
        update = inv_hessian_bound @ (
            features.T @ (weights * (sigmoid(features @ coefficients) - targets))
            + coefficients
            - prior_mean
        )
        coefficients = coefficients - update
        if np.abs(update).max() < _TOLERANCE:
            return coefficients


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to a probability."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def logit(probability: np.ndarray | float) -> np.ndarray:
    """Convert a probability to log-odds."""
    return np.log(probability / (1 - probability))
