"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

A document is a *bag* of passages, and only bags have labels. A single layer encodes each passage,
gated attention weights it within its bag, and a logistic output scores the weighted mean of the
encodings. Bags are passed as one passage matrix and an array of bag sizes, each at least one.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from buyerscope.llm.batches import group_indices, places, group_offsets

Weights = dict[str, np.ndarray]

_MIN_SCALE = 0.1
# Decay rates for Adam's first and second moment estimates (beta1 and beta2).
_MOMENTUM, _MEMORY = 0.9, 0.999


@dataclass(frozen=True)
class TrainingConfig:
    """Network dimensions and training hyperparameters."""

    encoding_size: int = 24
    gate_size: int = 12
    steps: int = 400
    bags_per_step: int = 64
    learning_rate: float = 0.01
    weight_penalty: float = 0.003
    # Input noise keeps the network from overfitting to incorrect labels.
    input_noise: float = 1.0
    seed: int = 0


class _Activations(NamedTuple):
    encodings: np.ndarray
    signals: np.ndarray
    gates: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class AttentionNetwork:
    """Trained weights, with the mean and scale used to standardize passage features."""

    weights: Weights
    centre: np.ndarray
    scale: np.ndarray

    def predict(
        self, passages: np.ndarray, bag_sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's probability of label 1 and each passage's attention weight."""
        activations = _forward(
            self.weights, (passages - self.centre) / self.scale, bag_sizes
        )
        return activations.scores, activations.attention


def fit_network(
    passages: np.ndarray,
    bag_sizes: np.ndarray,
    labels: np.ndarray,
    config: TrainingConfig = TrainingConfig(),
) -> AttentionNetwork:
    """Minimize the L2-regularized log loss with Adam. With no training bags, all scores are 0.5."""
    rng = np.random.default_rng(config.seed)
    weights = init_weights(passages.shape[1], config, rng)
    if not len(bag_sizes):
        return AttentionNetwork(
            weights, np.zeros(passages.shape[1]), np.ones(passages.shape[1])
        )
    mean = passages.mean(axis=0)
    scale = np.maximum(passages.std(axis=0), _MIN_SCALE)
    moments = {name: np.zeros((2, *values.shape)) for name, values in weights.items()}
    bag_offsets = group_offsets(bag_sizes)
    for step in range(1, config.steps + 1):
        batch = rng.integers(len(bag_sizes), size=config.bags_per_step)
        rows = np.repeat(bag_offsets[batch], bag_sizes[batch]) + places(
            bag_sizes[batch]
        )
        noise = rng.normal(0, config.input_noise, (len(batch), passages.shape[1]))
        inputs = (passages[rows] - mean) / scale + noise[
            group_indices(bag_sizes[batch])
        ]
        step_size = config.learning_rate * (1 - (step - 1) / config.steps)
        step_size *= np.sqrt(1 - _MEMORY**step) / (1 - _MOMENTUM**step)
        for name, grad in compute_gradients(
            weights, inputs, bag_sizes[batch], labels[batch]
        ).items():
            if not name.endswith("bias"):
                grad = grad + config.weight_penalty * weights[name]
            first_moment, second_moment = moments[name]
            first_moment += (1 - _MOMENTUM) * (grad - first_moment)
            second_moment += (1 - _MEMORY) * (grad**2 - second_moment)
            weights[name] -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return AttentionNetwork(weights, mean, scale)


def init_weights(
    num_features: int, config: TrainingConfig, rng: np.random.Generator
) -> Weights:
    encoding_size = config.encoding_size
    gate_size = config.gate_size
    return {
        "encoder": rng.normal(
            0, 0.3 * num_features**-0.5, (num_features, encoding_size)
        ),
        "encoder_bias": np.zeros(encoding_size),
        "signal": rng.normal(0, encoding_size**-0.5, (encoding_size, gate_size)),
        "gate": rng.normal(0, encoding_size**-0.5, (encoding_size, gate_size)),
        "attention": rng.normal(0, gate_size**-0.5, gate_size),
        "output": np.zeros(encoding_size),
        "output_bias": np.zeros(1),
    }


def compute_gradients(
    weights: Weights, passages: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
) -> Weights:
    """Return the gradient of the mean log loss over bags with respect to each weight."""
    encodings, signals, gates, attention, pooled, scores = _forward(
        weights, passages, bag_sizes
    )
    bag_ids = group_indices(bag_sizes)
    grad_logits = (scores - labels) / len(bag_sizes)
    grad_pooled = np.outer(grad_logits, weights["output"])[bag_ids]
    grad_attn_logits = attention * ((encodings - pooled[bag_ids]) * grad_pooled).sum(
        axis=1
    )
    grad_gated = np.outer(grad_attn_logits, weights["attention"])
    grad_signals = grad_gated * gates * (1 - signals**2)
    grad_gates = grad_gated * signals * gates * (1 - gates)
    grad_encodings = attention[:, None] * grad_pooled
    grad_encodings += (
        grad_signals @ weights["signal"].T + grad_gates @ weights["gate"].T
    )
    grad_encodings *= 1 - encodings**2
    return {
        "encoder": passages.T @ grad_encodings,
        "encoder_bias": grad_encodings.sum(axis=0),
        "signal": encodings.T @ grad_signals,
        "gate": encodings.T @ grad_gates,
        "attention": (signals * gates).T @ grad_attn_logits,
        "output": pooled.T @ grad_logits,
        "output_bias": grad_logits.sum(keepdims=True),
    }


def _forward(
    weights: Weights, passages: np.ndarray, bag_sizes: np.ndarray
) -> _Activations:
    bag_offsets = group_offsets(bag_sizes)
    bag_ids = group_indices(bag_sizes)
    encodings = np.tanh(passages @ weights["encoder"] + weights["encoder_bias"])
    signals = np.tanh(encodings @ weights["signal"])
    gates = _sigmoid(encodings @ weights["gate"])
    attn_logits = (signals * gates) @ weights["attention"]
    attention = np.exp(
        attn_logits - np.maximum.reduceat(attn_logits, bag_offsets)[bag_ids]
    )
    attention /= np.add.reduceat(attention, bag_offsets)[bag_ids]
    pooled = np.add.reduceat(attention[:, None] * encodings, bag_offsets)
    scores = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
    return _Activations(encodings, signals, gates, attention, pooled, scores)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
