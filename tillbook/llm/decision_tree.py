"""A binary decision tree classifier (CART with Gini impurity) for small datasets."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Split(NamedTuple):
    """An internal node. Rows whose `feature` is at most `threshold` go to `low`. A child is a split or a leaf label."""

    feature: int
    threshold: float
    low: "Split | bool"
    high: "Split | bool"


def build_tree(
    samples: np.ndarray, labels: np.ndarray, depth: int, least_gain: float
) -> Split | bool:
    """Build a tree from a feature matrix and boolean labels. Ties and empty input predict True.

    A split must reduce impurity by at least `least_gain`. Isolating a single outlier gains just under 1.
    """
    majority_label = bool(2 * labels.sum() >= len(labels))
    if not depth or labels.all() or not labels.any():
        return majority_label
    splits = (
        split
        for feature in range(samples.shape[1])
        for split in _candidate_splits(samples, labels, feature)
    )
    impurity, feature, threshold = min(splits, default=(np.inf, 0, 0.0))
    if len(labels) * labels.var() - impurity < least_gain:
        return majority_label
    low_mask = samples[:, feature] <= threshold
    low, high = (
        build_tree(samples[mask], labels[mask], depth - 1, least_gain)
        for mask in (low_mask, ~low_mask)
    )
    return low if low == high else Split(feature, threshold, low, high)


def predict(tree: Split | bool, sample: Sequence[float]) -> bool:
    """Predict the label for one feature vector."""
    while not isinstance(tree, bool):
        tree = tree.low if sample[tree.feature] <= tree.threshold else tree.high
    return tree


def _candidate_splits(
    samples: np.ndarray, labels: np.ndarray, feature: int
) -> list[tuple[float, int, float]]:
    """Return (impurity, feature, threshold) for each split between adjacent distinct feature values."""
    order = np.argsort(samples[:, feature], kind="stable")
    values = samples[order, feature]
    positives_low = np.cumsum(labels[order])[:-1]
    n_low = np.arange(1, len(labels))
    positives_high = labels.sum() - positives_low
    n_high = len(labels) - n_low
    impurity = (
        positives_low * (n_low - positives_low) / n_low
        + positives_high * (n_high - positives_high) / n_high
    )
    split_indices = np.flatnonzero(values[1:] > values[:-1])
    return [
        (float(impurity[i]), feature, float(values[i] + values[i + 1]) / 2)
        for i in split_indices
    ]
