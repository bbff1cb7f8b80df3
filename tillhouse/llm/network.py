"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

# Hold out every nth example for calibration.
CALIBRATION_STRIDE = 5
TEMPERATURES = np.geomspace(0.1, 10, 201)

STEPS = 2000
BATCH_SIZE = 256
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-4


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


class Adam:
    """Adam optimiser for one weight array, with a learning rate that decays linearly to zero over ``steps``."""

    def __init__(self, shape: tuple[int, ...], rate: float, steps: int):
        self._rate = rate
        self._steps = steps
        self._taken = 0
        self._mean = np.zeros(shape)
        self._square = np.zeros(shape)

    def step(self, gradient: np.ndarray) -> np.ndarray:
        """Update the moment estimates and return the delta to add to the weights."""
        self._taken += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient**2 - self._square)
        first_moment = self._mean / (1 - 0.9**self._taken)
        second_moment = self._square / (1 - 0.99**self._taken)
        return (
            -self._rate
            * (1 - self._taken / self._steps)
            * first_moment
            / (np.sqrt(second_moment) + 1e-8)
        )


@dataclass(frozen=True)
class MLPClassifier:
    """Binary classifier with a ReLU hidden layer and a sigmoid output whose logit is divided by ``temperature``."""

    centre: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def hidden(self, features: np.ndarray) -> np.ndarray:
        """Return the hidden layer activations."""
        return np.maximum(
            (features - self.centre) @ self.hidden_weights + self.hidden_bias, 0
        )

    def logit(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logit."""
        return self.hidden(features) @ self.output_weights + self.output_bias

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for a feature vector or each row of a feature matrix."""
        return sigmoid(self.logit(features) / self.temperature)


def fit_network(
    features: np.ndarray, labels: np.ndarray, hidden_units: int = 32, seed: int = 0
) -> MLPClassifier:
    """Train the network and calibrate it on a holdout set. With no examples, it always predicts 0.5."""
    is_holdout = np.arange(len(labels)) % CALIBRATION_STRIDE == CALIBRATION_STRIDE - 1
    network = _train(
        features[~is_holdout],
        labels[~is_holdout],
        hidden_units,
        np.random.default_rng(seed),
    )
    if not is_holdout.any():
        return network
    return replace(
        network,
        temperature=fit_temperature(
            network.logit(features[is_holdout]), labels[is_holdout]
        ),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimises log loss. Platt's smoothed targets prevent collapse on separable data."""
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    losses = [
        np.mean(np.logaddexp(0, logits / temperature) - targets * logits / temperature)
        for temperature in TEMPERATURES
    ]
    return float(TEMPERATURES[np.argmin(losses)])


def _train(
    features: np.ndarray,
    labels: np.ndarray,
    hidden_units: int,
    rng: np.random.Generator,
) -> MLPClassifier:
    """Minimise log loss over random mini-batches."""
    feature_means = features.sum(axis=0) / max(len(features), 1)
    weights = [
        rng.normal(0, 0.1, (len(feature_means), hidden_units)),
        *np.zeros((2, hidden_units)),
        np.zeros(()),
    ]
    network = MLPClassifier(feature_means, *weights)
    optimisers = [Adam(weight.shape, LEARNING_RATE, STEPS) for weight in weights]
    for _ in range(STEPS if len(labels) else 0):
        batch = rng.integers(len(labels), size=BATCH_SIZE)
        hidden = network.hidden(features[batch])
        output_grad = (
            sigmoid(hidden @ network.output_weights + network.output_bias)
            - labels[batch]
        ) / BATCH_SIZE
        hidden_grad = np.outer(output_grad, network.output_weights) * (hidden > 0)
        gradients = (
            (features[batch] - feature_means).T @ hidden_grad
            + WEIGHT_DECAY * network.hidden_weights,
            hidden_grad.sum(axis=0),
            hidden.T @ output_grad + WEIGHT_DECAY * network.output_weights,
            output_grad.sum(),
        )
        for weight, gradient, optimiser in zip(
            weights, gradients, optimisers, strict=True
        ):
            weight += optimiser.step(gradient)
    return network
