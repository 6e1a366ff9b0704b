"""A sparse linear scorer over hashed features, trained by FTRL-proximal."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np


def distinct_pairs(features: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct features, ordered by text. ``features`` are below 2**32."""
    both = np.unique(owner.astype(np.uint64) << np.uint64(32) | features.astype(np.uint64))
    return (both & np.uint64(0xFFFFFFFF)).astype(np.int64), (both >> np.uint64(32)).astype(np.int64)


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


@dataclass(frozen=True)
class LinearModel:
    """Non-zero weights by feature number; ``2**bits`` features in all."""

    bits: int
    bias: float
    features: np.ndarray
    weights: np.ndarray

    def dense(self) -> np.ndarray:
        table = np.zeros(1 << self.bits, np.float32)
        table[self.features] = self.weights
        return table

    def score(self, table: np.ndarray, features: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
        """Probability for each of ``n`` texts; ``table`` is ``dense()``, kept by the caller."""
        used = table[features] != 0
        features, owner = distinct_pairs(features[used], owner[used])
        return sigmoid(self.bias + np.bincount(owner, table[features], minlength=n))


def train_ftrl(examples: Iterable[tuple[np.ndarray, float]], bits: int, alpha: float = 1.0, beta: float = 1.0,
               l1: float = 5.0, l2: float = 0.0, epochs: int = 5) -> LinearModel:
    """Logistic regression on (features, target) pairs; targets may lie between 0 and 1.

    Each coordinate has its own learning rate, which falls with the squared gradients it has
    seen, and stays exactly zero until its summed gradient exceeds ``l1``. The bias is not
    penalised. Without examples every score is one half.
    """
    z, n = np.zeros(1 << bits), np.zeros(1 << bits)
    bias, seen = 0.0, 0.0
    examples = list(examples)
    for _ in range(epochs):
        for features, target in examples:
            zi, ni = z[features], n[features]
            root = np.sqrt(ni)
            w = np.where(np.abs(zi) > l1, (np.sign(zi) * l1 - zi) / ((beta + root) / alpha + l2), 0.0)
            g = sigmoid(bias + w.sum()) - target
            z[features] = zi + g - (np.sqrt(ni + g * g) - root) / alpha * w
            n[features] = ni + g * g
            seen += g * g
            bias -= alpha / (beta + seen**0.5) * g
    used = np.flatnonzero(np.abs(z) > l1)
    weights = (np.sign(z[used]) * l1 - z[used]) / ((beta + np.sqrt(n[used])) / alpha + l2)
    return LinearModel(bits, bias, used, weights.astype(np.float32))
