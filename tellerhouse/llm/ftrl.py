"""Sparse multinomial logistic regression trained with follow-the-regularised-leader, plus temperature scaling.

The update rule is FTRL-Proximal (McMahan et al., 2013); calibration follows Guo et al. (2017).
"""

from dataclasses import dataclass

import numpy as np

from tellerhouse.llm.ngrams import SparseVector

_TEMPERATURES = np.geomspace(0.1, 10, 201)


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL hyperparameters: the learning rate, its smoothing term for rare features, and the L1 and L2 penalties."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


class FtrlLearner:
    """An online FTRL-Proximal learner.

    A weight is exactly 0 until the magnitude of its accumulator (``z`` in the paper) exceeds the L1 penalty.
    """

    def __init__(self, features: int, classes: int, settings: FtrlSettings):
        self._settings = settings
        self._evidence = np.zeros((features, classes), np.float32)
        self._squared_gradients = np.zeros((features, classes), np.float32)

    def _leader(self, z: np.ndarray, gradient_norms: np.ndarray) -> np.ndarray:
        alpha = self._settings.alpha
        beta = self._settings.beta
        l1 = self._settings.l1
        l2 = self._settings.l2
        return (z.clip(-l1, l1) - z) / ((beta + gradient_norms) / alpha + l2)

    def learn(self, example: SparseVector, label: int) -> None:
        """Apply one FTRL update using the example's cross-entropy gradient."""
        z = self._evidence.take(example.features, axis=0)
        squared_gradients = self._squared_gradients.take(example.features, axis=0)
        gradient_norms = np.sqrt(squared_gradients)
        weights = self._leader(z, gradient_norms)
        errors = softmax(example.values @ weights)
        errors[label] -= 1
        gradients = np.outer(example.values, errors)
        squared_gradients += gradients**2
        sigma = (np.sqrt(squared_gradients) - gradient_norms) / self._settings.alpha
        self._evidence[example.features] = z + gradients - sigma * weights
        self._squared_gradients[example.features] = squared_gradients

    def weights(self) -> np.ndarray:
        """Return the current weight matrix, with shape ``(features, classes)``."""
        return self._leader(self._evidence, np.sqrt(self._squared_gradients))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises cross-entropy on held-out examples, or 1 if there are none.

    Labels are smoothed with one pseudo-count per class to avoid overconfidence on a small, perfectly classified sample.
    """
    if not len(labels):
        return 1.0
    num_examples, num_classes = logits.shape
    targets = (np.eye(num_classes)[labels] * num_examples + 1) / (
        num_examples + num_classes
    )

    def cross_entropy(temperature: float) -> float:
        scaled = logits / temperature
        return float(
            (
                np.logaddexp.reduce(scaled, axis=1) - (targets * scaled).sum(axis=1)
            ).mean()
        )

    return float(min(_TEMPERATURES, key=cross_entropy))
