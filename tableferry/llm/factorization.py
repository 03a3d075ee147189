"""A second-order factorization machine (Rendle, 2010) over bags of features, where a feature may repeat."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tableferry.llm.arrays import expand_group_indices

_TRAINING_STEPS = 600
_BATCH_ROWS = 512
_WEIGHT_RATE, _FACTOR_RATE = 0.3, 0.02
# Regularization strengths are divided by the sample size, so they matter less with more labels.
_WEIGHT_L1, _FACTOR_L2 = 0.3, 10.0
# Fraction of feature occurrences dropped per step, to prevent co-adaptation of features that often co-occur.
_DROPOUT = 0.15


@dataclass(frozen=True)
class FactorizationMachine:
    """Models log-odds as the sum of a bias, per-feature weights and pairwise dot products of feature factors."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def predict(
        self, row_indices: np.ndarray, features: np.ndarray, n_rows: int
    ) -> np.ndarray:
        """Predict each row's probability, given one (row index, feature) pair per occurrence."""
        return self._forward(row_indices, features, n_rows)[0]

    def _forward(
        self, row_indices: np.ndarray, features: np.ndarray, n_rows: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return probabilities and per-row factor sums, whose squares give pairwise interactions in linear time."""
        factor_sums = _sum_by_group(row_indices, self.factors[:, features], n_rows)
        feature_terms = self.weights - (self.factors**2).sum(axis=0) / 2
        log_odds = (
            self.bias
            + np.bincount(row_indices, feature_terms[features], n_rows)
            + (factor_sums**2).sum(axis=0) / 2
        )
        return (1 + np.tanh(log_odds / 2)) / 2, factor_sums

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        n_features: int,
        rank: int,
        seed: int,
    ) -> FactorizationMachine:
        """Minimize the regularized log loss with Adam. Row ``i`` has ``features[offsets[i] : offsets[i + 1]]``.

        Class weights are balanced, so the meaning of a threshold doesn't depend on class imbalance.
        """
        rng = np.random.default_rng(seed)
        prior = np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)])
        model = cls(
            prior, np.zeros(n_features), rng.normal(0, 0.01, (rank, n_features))
        )
        if not n_features:
            return model
        bias_optimizer = _Adam(model.bias)
        weight_optimizer = _Adam(model.weights)
        factor_optimizer = _Adam(model.factors)
        row_lengths = np.diff(offsets)
        sample_weights = 0.5 / np.where(labels, labels.mean(), 1 - labels.mean())
        for step in range(_TRAINING_STEPS):
            batch = rng.choice(
                len(labels), min(_BATCH_ROWS, len(labels)), replace=False
            )
            row_indices, positions = expand_group_indices(row_lengths[batch])
            keep_mask = rng.random(len(row_indices)) >= _DROPOUT
            row_indices = row_indices[keep_mask]
            positions = positions[keep_mask]
            active_features = features[offsets[batch][row_indices] + positions]
            probabilities, factor_sums = model._forward(
                row_indices, active_features, len(batch)
            )
            errors = (
                (probabilities - labels[batch]) * sample_weights[batch] / len(batch)
            )
            weight_grad = np.bincount(active_features, errors[row_indices], n_features)
            factor_grad = (
                _sum_by_group(
                    active_features, (factor_sums * errors)[:, row_indices], n_features
                )
                - model.factors * weight_grad
            )
            decay = 1 - step / _TRAINING_STEPS
            bias_optimizer.step(errors.sum(), _WEIGHT_RATE * decay)
            weight_optimizer.step(
                weight_grad + _WEIGHT_L1 / len(labels) * np.sign(model.weights),
                _WEIGHT_RATE * decay,
            )
            factor_optimizer.step(
                factor_grad + _FACTOR_L2 / len(labels) * model.factors,
                _FACTOR_RATE * decay,
            )
        return model


def _sum_by_group(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    return np.array([np.bincount(groups, row, n_groups) for row in values]).reshape(
        len(values), n_groups
    )


class _Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates a parameter array in place."""

    def __init__(self, values: np.ndarray) -> None:
        self._values = values
        self._mean = np.zeros_like(values)
        self._square = np.zeros_like(values)
        self._steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.001 * (gradient**2 - self._square)
        first_moment = self._mean / (1 - 0.9**self._steps)
        second_moment = self._square / (1 - 0.999**self._steps)
        self._values -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
