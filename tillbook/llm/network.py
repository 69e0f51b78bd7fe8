"""A two-layer neural network for binary classification, calibrated with temperature scaling (Guo et al., 2017)."""

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 32
TRAINING_STEPS = 3000
BATCH_SIZE = 128
LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.002

# Every nth example is held out from training and used to fit the temperature.
CALIBRATION_STRIDE = 5
TEMPERATURES = np.geomspace(0.1, 10, 201)


@dataclass(frozen=True)
class Network:
    """A binary classifier with standardised inputs, a tanh hidden layer and a temperature-scaled output logit."""

    centre: np.ndarray
    spread: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def probability(self, inputs: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for one input vector or for each row of a matrix."""
        return _sigmoid(self.logit(inputs) / self.temperature)

    def logit(self, inputs: np.ndarray) -> np.ndarray:
        return _forward(self.weights, (inputs - self.centre) / self.spread)[1]


def fit_network(inputs: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
    """Train the network and fit its temperature on a holdout set. With no examples, it always predicts 0.5."""
    rng = np.random.default_rng(seed)
    n_features = inputs.shape[1]
    first_layer = rng.normal(0, n_features**-0.5, (n_features, HIDDEN_UNITS))
    weights = [
        first_layer,
        np.zeros(HIDDEN_UNITS),
        np.zeros(HIDDEN_UNITS),
        np.zeros(()),
    ]
    if not len(labels):
        return Network(np.zeros(n_features), np.ones(n_features), weights)
    holdout_mask = np.arange(1, len(labels) + 1) % CALIBRATION_STRIDE == 0
    network = Network(inputs.mean(axis=0), inputs.std(axis=0) + 1e-3, weights)
    _train(
        weights,
        (inputs[~holdout_mask] - network.centre) / network.spread,
        labels[~holdout_mask],
        rng,
    )
    return replace(
        network,
        temperature=fit_temperature(
            network.logit(inputs[holdout_mask]), labels[holdout_mask]
        ),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature with the lowest log loss, or 1 if there are no examples.

    Uses Platt's label smoothing to avoid overconfidence when a small sample is classified perfectly.
    """
    if not len(labels):
        return 1.0
    n_positive = labels.sum()
    targets = np.where(
        labels > 0,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    losses = [
        np.sum(np.logaddexp(0, logits / temperature) - targets * logits / temperature)
        for temperature in TEMPERATURES
    ]
    return float(TEMPERATURES[np.argmin(losses)])


def _train(
    weights: list[np.ndarray],
    inputs: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Update `weights` in place to minimize log loss, using Adam with a learning rate that decays linearly to zero."""
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, TRAINING_STEPS + 1):
        batch_indices = rng.integers(len(labels), size=BATCH_SIZE)
        hidden, logits = _forward(weights, inputs[batch_indices])
        logit_grad = (_sigmoid(logits) - labels[batch_indices]) / BATCH_SIZE
        hidden_grad = np.outer(logit_grad, weights[2]) * (1 - hidden**2)
        gradients = [
            inputs[batch_indices].T @ hidden_grad + WEIGHT_DECAY * weights[0],
            hidden_grad.sum(axis=0),
            hidden.T @ logit_grad + WEIGHT_DECAY * weights[2],
            logit_grad.sum(),
        ]
        step_size = (
            LEARNING_RATE
            * (1 - step / TRAINING_STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weight, gradient, first_moment, second_moment in zip(
            weights, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def _forward(
    weights: list[np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(inputs @ weights[0] + weights[1])
    return hidden, hidden @ weights[2] + weights[3]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
