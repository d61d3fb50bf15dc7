"""Multiple instance learning (MIL) classifier with gated attention pooling.

Based on Ilse, Tomczak and Welling, "Attention-based deep multiple instance learning", 2018. Each instance is encoded,
a gated attention layer weights it within its bag, and a linear layer scores the weighted mean of the encodings. Only
bags are labeled. Bags are passed as a concatenated instance matrix plus `bag_sizes`, which must all be nonzero.
"""

from typing import NamedTuple

import numpy as np

from kerbline.llm.arrays import group_indices_from_sizes, ranges

Weights = dict[str, np.ndarray]

_ENCODING_UNITS, _ATTENTION_UNITS = 24, 12
_STEPS, _BAGS_PER_STEP = 800, 128
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 1e-4
# Prevents standardization from amplifying features with near-zero variance.
_STD_FLOOR = 0.1


class Activations(NamedTuple):
    """Forward pass outputs. The first four fields are per instance; the rest are per bag."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


def init_weights(num_features: int, rng: np.random.Generator) -> Weights:
    """Return random weights and zero biases for instances with `num_features` features."""
    shapes = {
        "encoder": (num_features, _ENCODING_UNITS),
        "content": (_ENCODING_UNITS, _ATTENTION_UNITS),
        "gate": (_ENCODING_UNITS, _ATTENTION_UNITS),
        "attention": (_ATTENTION_UNITS,),
        "output": (_ENCODING_UNITS,),
    }
    weights = {
        name: rng.normal(0, 0.3 / np.sqrt(shape[0]), shape)
        for name, shape in shapes.items()
    }
    return weights | {
        "encoder_bias": np.zeros(_ENCODING_UNITS),
        "output_bias": np.zeros(1),
    }


def forward(
    weights: Weights, instances: np.ndarray, bag_sizes: np.ndarray
) -> Activations:
    """Run the forward pass: encode the instances, apply attention pooling and score each bag."""
    bag_starts = np.cumsum(bag_sizes) - bag_sizes
    bag_idx = group_indices_from_sizes(bag_sizes)
    encoded = np.tanh(instances @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(encoded @ weights["content"])
    gate = _sigmoid(encoded @ weights["gate"])
    attn_logits = (content * gate) @ weights["attention"]
    attention = np.exp(
        attn_logits - np.maximum.reduceat(attn_logits, bag_starts)[bag_idx]
    )
    attention /= np.add.reduceat(attention, bag_starts)[bag_idx]
    pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
    score = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
    return Activations(encoded, content, gate, attention, pooled, score)


def compute_gradients(
    weights: Weights, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
) -> Weights:
    """Return the gradients of the mean bag-level cross-entropy loss with respect to the weights."""
    bag_idx = group_indices_from_sizes(bag_sizes)
    encoded, content, gate, attention, pooled, score = forward(
        weights, instances, bag_sizes
    )
    d_logit = (score - labels) / len(labels)
    d_pooled = np.outer(d_logit, weights["output"])[bag_idx]
    d_attn_logits = attention * ((encoded - pooled[bag_idx]) * d_pooled).sum(axis=1)
    d_gated = np.outer(d_attn_logits, weights["attention"])
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_encoded = (
        attention[:, None] * d_pooled
        + d_content @ weights["content"].T
        + d_gate @ weights["gate"].T
    )
    d_preactivation = d_encoded * (1 - encoded**2)
    return {
        "encoder": instances.T @ d_preactivation,
        "encoder_bias": d_preactivation.sum(axis=0),
        "content": encoded.T @ d_content,
        "gate": encoded.T @ d_gate,
        "attention": d_attn_logits @ (content * gate),
        "output": d_logit @ pooled,
        "output_bias": d_logit.sum(keepdims=True),
    }


def fit(
    instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray, seed: int
) -> Weights:
    """Train with Adam on standardized features and return weights that apply directly to raw features."""
    rng = np.random.default_rng(seed)
    feature_mean = instances.mean(axis=0, dtype=float)
    feature_scale = instances.std(axis=0) + _STD_FLOOR
    bag_starts = np.cumsum(bag_sizes) - bag_sizes
    weights = init_weights(instances.shape[1], rng)
    first_moment = dict.fromkeys(weights, 0.0)
    second_moment = dict.fromkeys(weights, 0.0)
    for step in range(1, _STEPS + 1):
        batch_idx = rng.choice(
            len(bag_sizes), min(len(bag_sizes), _BAGS_PER_STEP), replace=False
        )
        batch = (
            instances[ranges(bag_starts[batch_idx], bag_sizes[batch_idx])]
            - feature_mean
        ) / feature_scale
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for name, gradient in compute_gradients(
            weights, batch, bag_sizes[batch_idx], labels[batch_idx]
        ).items():
            gradient = gradient + _WEIGHT_DECAY * weights[name]
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * gradient
            second_moment[name] = 0.999 * second_moment[name] + 0.001 * gradient**2
            weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    weights["encoder"] /= feature_scale[:, None]
    weights["encoder_bias"] -= feature_mean @ weights["encoder"]
    return weights


def constant_weights(num_features: int, label: int) -> Weights:
    """Return weights that score every bag as `label` (0 or 1), with uniform attention within each bag."""
    zeros = {
        name: np.zeros_like(values)
        for name, values in init_weights(num_features, np.random.default_rng()).items()
    }
    return zeros | {"output_bias": np.array([np.inf if label else -np.inf])}


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
