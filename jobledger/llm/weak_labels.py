"""Weak supervision: a label model for noisy labellers, and a linear scorer fit to its output."""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np

from jobledger.llm.words import segment_sums

ABSTAIN, PASS, FLAG = 0, 1, 2

FEATURE_BITS = 20

# L1 penalty on the scorer's summed loss. A word seen in only one faulty text cannot outweigh it.
REGULARISATION_STRENGTH = 1.0

# Priors, with a pseudo-count of this fraction of the rows (at least 1): faults are rare, and each
# labeller has 50% recall and a low false positive rate. They break the symmetry between classes.
_PRIOR_WEIGHT = 0.001
_PRIOR_FAULTS = 0.1
_PRIOR_RECALL = 0.5
_PRIOR_FALSE_ALARMS = 0.01


@dataclass(frozen=True)
class LabelModel:
    """Label model in which votes are independent given the true label (Dawid and Skene, 1979).

    `recall` and `false_alarms` are each labeller's true and false positive rates, where a positive
    is a faulty text. Abstentions are ignored.
    """

    fault_rate: float
    recall: np.ndarray
    false_alarms: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray, steps: int = 200) -> Self:
        """Fit by expectation-maximisation on distinct vote patterns and their counts."""
        flagged = patterns == FLAG
        voted = patterns != ABSTAIN
        pseudo_count = max(1.0, _PRIOR_WEIGHT * counts.sum())

        def estimate_flag_rates(weights: np.ndarray, prior: float) -> np.ndarray:
            return (weights @ flagged + pseudo_count * prior) / (
                weights @ voted + pseudo_count
            )

        fault_probs = np.minimum(flagged.sum(axis=1) / 2, 1)
        for _ in range(steps):
            model = cls(
                (counts @ fault_probs + pseudo_count * _PRIOR_FAULTS)
                / (counts.sum() + pseudo_count),
                estimate_flag_rates(counts * fault_probs, _PRIOR_RECALL),
                estimate_flag_rates(counts * (1 - fault_probs), _PRIOR_FALSE_ALARMS),
            )
            fault_probs = model.posterior(patterns)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the text is faulty for each row of votes."""
        flag_log_ratio = np.log(self.recall / self.false_alarms)
        pass_log_ratio = np.log((1 - self.recall) / (1 - self.false_alarms))
        prior_logit = np.log(self.fault_rate / (1 - self.fault_rate))
        return _sigmoid(
            prior_logit
            + (votes == FLAG) @ flag_log_ratio
            + (votes == PASS) @ pass_log_ratio
        )


@dataclass(frozen=True)
class SparseFeatures:
    """Hashed features in CSR format: column indices `places`, `values` and row offsets `bounds`."""

    places: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def count(cls, row_ids: np.ndarray, hashes: np.ndarray, n_rows: int) -> Self:
        """Count the occurrences of each hashed feature per row."""
        buckets = (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
        keys, counts = np.unique(row_ids << FEATURE_BITS | buckets, return_counts=True)
        row_offsets = np.searchsorted(keys, np.arange(n_rows + 1) << FEATURE_BITS)
        indices = (keys & ((1 << FEATURE_BITS) - 1)).astype(np.int32)
        return cls(indices, counts.astype(np.float32), row_offsets)

    def per_entry(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value once per stored entry in that row."""
        return np.repeat(row_values, np.diff(self.bounds))

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with `weights`."""
        return segment_sums(weights[self.places] * self.values, self.bounds, float)


@dataclass(frozen=True)
class LinearScorer:
    """Logistic regression over hashed features, with non-negative weights.

    Non-negative weights stop clean content in a long text from masking a fault. An L1 penalty keeps
    the weights of harmless features at exactly zero, so they cannot add up to a false positive.
    """

    bias: float
    weights: np.ndarray

    @classmethod
    def fit(
        cls, features: SparseFeatures, soft_labels: np.ndarray, steps: int = 400
    ) -> Self:
        """Fit the model to soft labels using projected Adam."""
        feature_ids, indices = np.unique(features.places, return_inverse=True)
        matrix = replace(features, places=indices)

        # The last parameter is the bias. An extra featureless negative example keeps it finite.
        parameters, moment1, moment2 = np.zeros((3, len(feature_ids) + 1))
        for step in range(1, steps + 1):
            errors = _sigmoid(parameters[-1] + matrix.dot(parameters)) - soft_labels
            gradient = np.append(
                np.bincount(
                    indices, matrix.values * matrix.per_entry(errors), len(feature_ids)
                )
                + REGULARISATION_STRENGTH,
                errors.sum() + _sigmoid(parameters[-1]),
            )
            moment1 = 0.9 * moment1 + 0.1 * gradient
            moment2 = 0.9 * moment2 + 0.1 * gradient**2
            parameters -= 0.2 * (1 - step / steps) * moment1 / (np.sqrt(moment2) + 1e-9)
            parameters[:-1] = np.maximum(parameters[:-1], 0)
        weights = np.zeros(1 << FEATURE_BITS, np.float32)
        weights[feature_ids] = parameters[:-1]
        return cls(float(parameters[-1]), weights)

    def probability(self, features: SparseFeatures) -> np.ndarray:
        """Return the predicted probability that each row is faulty."""
        return _sigmoid(self.bias + features.dot(self.weights))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -40, 40)))
