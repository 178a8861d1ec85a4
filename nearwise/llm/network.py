"""A two-layer neural network for binary classification, calibrated by temperature scaling (Guo et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from nearwise.llm.training import sigmoid

_STEPS = 2000
_BATCH_ROWS = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3
_CALIBRATION_EVERY = 5
_TEMPERATURES = np.geomspace(0.1, 20, 200)
# Clip standardized features so that a single outlier cannot dominate the prediction.
_MAX_Z_SCORE = 6.0


@dataclass(frozen=True)
class Network:
    center: np.ndarray
    scale: np.ndarray
    emphasis: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        feature_weights: np.ndarray,
        hidden_units: int,
        seed: int,
    ) -> Network:
        """Train on 80% of the rows and calibrate the temperature on the rest. With no rows, all scores are 0.5.

        Features are standardized and then multiplied by ``feature_weights``.
        """
        rng = np.random.default_rng(seed)
        n_features = features.shape[1]
        hidden_weights = rng.normal(
            0, (2 / n_features) ** 0.5, (n_features, hidden_units)
        )
        layers = [
            hidden_weights,
            np.zeros(hidden_units),
            np.zeros(hidden_units),
            np.zeros(1),
        ]
        if not len(labels):
            return cls(
                np.zeros(n_features), np.ones(n_features), feature_weights, layers
            )
        network = cls(
            features.mean(axis=0, dtype=float),
            features.std(axis=0, dtype=float) + 1e-3,
            feature_weights,
            layers,
        )
        is_holdout = np.arange(1, len(labels) + 1) % _CALIBRATION_EVERY == 0
        network._descend(
            network._standardized(features[~is_holdout]), labels[~is_holdout], rng
        )
        return replace(
            network,
            temperature=fit_temperature(
                network.logits(features[is_holdout]), labels[is_holdout]
            ),
        )

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self._forward(self._standardized(features))[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(features) / self.temperature)

    def _standardized(self, features: np.ndarray) -> np.ndarray:
        return self.emphasis * np.clip(
            (features - self.center) / self.scale, -_MAX_Z_SCORE, _MAX_Z_SCORE
        )

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self.layers
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        return hidden, hidden @ output_weights + output_bias

    def _descend(
        self, inputs: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Minimize cross-entropy using Adam with linear learning rate decay."""
        hidden_weights, _, output_weights, _ = self.layers
        moments = [
            (np.zeros_like(layer), np.zeros_like(layer)) for layer in self.layers
        ]
        for step in range(1, _STEPS + 1):
            batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
            hidden, logits = self._forward(inputs[batch_indices])
            errors = (sigmoid(logits) - labels[batch_indices]) / _BATCH_ROWS
            hidden_errors = np.outer(errors, output_weights) * (hidden > 0)
            gradients = (
                inputs[batch_indices].T @ hidden_errors
                + _WEIGHT_DECAY * hidden_weights,
                hidden_errors.sum(axis=0),
                errors @ hidden + _WEIGHT_DECAY * output_weights,
                errors.sum(),
            )
            step_size = (
                _LEARNING_RATE
                * (1 - step / _STEPS)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for layer, gradient, (first_moment, second_moment) in zip(
                self.layers, gradients, moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                layer -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes cross-entropy, or 1 if either class is missing.

    Labels are smoothed as in Platt (1999) to avoid overconfidence on a small, perfectly classified sample.
    """
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    if not (n_positive and n_negative):
        return 1.0
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    losses = [
        (np.logaddexp(0, logits / t) - targets * logits / t).sum()
        for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])
