"""Weak supervision label model that combines noisy votes, estimating labeller accuracy without ground truth."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp

YES, ABSTAIN, NO = 1, 0, -1

# Bounds the number of distinct vote patterns at 3 ** MAX_LABELLERS, regardless of the row count.
MAX_LABELLERS = 12
# Smoothing prior: each labeller starts with _PRIOR_VOTES pseudo-counts at _PRIOR_ACCURACY.
_PRIOR_ACCURACY = 0.8
_PRIOR_VOTES = 10
_MAX_STEPS = 100_000


@dataclass(frozen=True)
class LabelModel:
    """Each labeller's accuracy when it does not abstain. Assumes independent errors and a uniform class prior."""

    accuracies: dict[str, float]

    @property
    def weights(self) -> np.ndarray:
        """The log-odds weight of each labeller's vote."""
        return _log_odds(np.array(list(self.accuracies.values())))

    def posterior(self, votes: Column) -> Column:
        """Return the positive-class probability given an array of one vote per labeller, or 0.5 if all abstain."""
        return 1 / (
            1
            + exp(
                -sum(
                    votes[i] * weight for i, weight in enumerate(self.weights.tolist())
                )
            )
        )


def fit_label_model(
    df: DataFrame, votes: Column, labellers: Sequence[str]
) -> LabelModel:
    """Count the vote patterns across all rows and estimate labeller accuracies from the counts."""
    if len(labellers) > MAX_LABELLERS:
        raise ValueError(f"At most {MAX_LABELLERS} labellers can be combined")
    pattern_counts = sorted(df.groupBy(votes).count().collect())
    patterns = np.array([pattern for pattern, _ in pattern_counts]).reshape(
        -1, len(labellers)
    )
    accuracies = estimate_accuracies(
        patterns, np.array([count for _, count in pattern_counts])
    )
    return LabelModel(dict(zip(labellers, accuracies.tolist())))


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate one accuracy per labeller by expectation-maximisation (Dawid and Skene, 1979).

    Only patterns with at least two votes are informative. Accuracies are clipped to at least 0.5, which
    rules out the label-flipped solution, and kept below 1 so that no labeller is treated as perfect.
    """
    has_overlap = np.count_nonzero(patterns, axis=1) > 1
    patterns = patterns[has_overlap]
    counts = counts[has_overlap]
    n_votes = counts @ (patterns != ABSTAIN)
    accuracies = np.full(patterns.shape[1], _PRIOR_ACCURACY)
    for _ in range(_MAX_STEPS):
        posterior = 1 / (1 + np.exp(-patterns @ _log_odds(accuracies)))
        expected_correct = (counts * posterior) @ (patterns == YES) + (
            counts * (1 - posterior)
        ) @ (patterns == NO)
        updated = (
            (expected_correct + _PRIOR_VOTES * _PRIOR_ACCURACY)
            / (n_votes + _PRIOR_VOTES)
        ).clip(0.5, 0.999)
        if np.abs(updated - accuracies).max() < 1e-6:
            return updated
        accuracies = updated
    raise RuntimeError(f"The accuracies did not settle within {_MAX_STEPS} steps")


def _log_odds(accuracies: np.ndarray) -> np.ndarray:
    return np.log(accuracies / (1 - accuracies))
