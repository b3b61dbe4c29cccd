"""A gated-attention multiple instance classifier, trained on bag-level labels.

Based on Ilse et al., "Attention-based Deep Multiple Instance Learning", 2018. Each instance has an
embedding h and an attention weight softmax(w . (tanh(V h) * sigmoid(U h))) within its bag. A
logistic unit scores the weighted sum of the embeddings. Each bag is a contiguous range of rows
defined by offsets.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tablemend.llm.arrays import lengths_to_offsets, offsets_to_row_indices
from tablemend.llm.linear import sigmoid

_HIDDEN_SIZE = 32
_ATTENTION_SIZE = 16

_STEPS = 600
_BAGS_PER_STEP = 64
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 2e-3
_MOMENTUM, _VARIANCE_MOMENTUM = 0.9, 0.99

# Prevents features with near-zero training variance from being amplified at inference time.
_MIN_SCALE = 0.1


class Weights(NamedTuple):
    """Model parameters, or the gradients of the loss with respect to them."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    head: np.ndarray
    head_bias: np.ndarray


class Activations(NamedTuple):
    """Forward pass activations. ``attention`` is per instance and ``scores`` is per bag."""

    codes: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class GatedAttentionModel:
    """Model weights and their feature standardization parameters."""

    centre: np.ndarray
    scale: np.ndarray
    weights: Weights

    @classmethod
    def fit(
        cls,
        instances: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        seed: int = 0,
    ) -> GatedAttentionModel:
        """Minimize bag-level log loss with Adam. With no training bags, every score is 0.5."""
        rng = np.random.default_rng(seed)
        num_features = instances.shape[1]
        weights = initialize_weights(num_features, rng)
        if len(labels) == 0:
            return cls(np.zeros(num_features), np.ones(num_features), weights)
        centre = instances.mean(axis=0)
        scale = instances.std(axis=0) + _MIN_SCALE

        moments = [(np.zeros_like(weight), np.zeros_like(weight)) for weight in weights]
        for step in range(1, _STEPS + 1):
            bags = rng.choice(
                len(labels), min(_BAGS_PER_STEP, len(labels)), replace=False
            )
            batch = np.concatenate(
                [instances[offsets[bag] : offsets[bag + 1]] for bag in bags]
            )
            batch_offsets = lengths_to_offsets(offsets[bags + 1] - offsets[bags])
            grads = compute_gradients(
                weights, (batch - centre) / scale, batch_offsets, labels[bags]
            )
            bias_correction = np.sqrt(1 - _VARIANCE_MOMENTUM**step) / (
                1 - _MOMENTUM**step
            )
            step_size = _LEARNING_RATE * (1 - step / _STEPS) * bias_correction
            for weight, grad, (mean, variance) in zip(weights, grads, moments):
                grad = grad + _WEIGHT_DECAY * weight
                mean += (1 - _MOMENTUM) * (grad - mean)
                variance += (1 - _VARIANCE_MOMENTUM) * (grad**2 - variance)
                weight -= step_size * mean / (np.sqrt(variance) + 1e-8)
        return cls(centre, scale, weights)

    def apply(self, instances: np.ndarray, offsets: np.ndarray) -> Activations:
        """Standardize the features and run the forward pass. Bags must be non-empty."""
        return forward(self.weights, (instances - self.centre) / self.scale, offsets)


def initialize_weights(num_features: int, rng: np.random.Generator) -> Weights:
    """Initialize the hidden layers randomly, and the biases and output head to zero."""

    def init_layer(*shape: int) -> np.ndarray:
        return rng.normal(size=shape) / np.sqrt(shape[0])

    return Weights(
        encoder=init_layer(num_features, _HIDDEN_SIZE),
        encoder_bias=np.zeros(_HIDDEN_SIZE),
        content=init_layer(_HIDDEN_SIZE, _ATTENTION_SIZE),
        gate=init_layer(_HIDDEN_SIZE, _ATTENTION_SIZE),
        attention=init_layer(_ATTENTION_SIZE),
        head=np.zeros(_HIDDEN_SIZE),
        head_bias=np.zeros(1),
    )


def forward(
    weights: Weights, instances: np.ndarray, offsets: np.ndarray
) -> Activations:
    """Encode the instances, apply attention pooling and score each bag."""
    bag_ids = offsets_to_row_indices(offsets)
    starts = offsets[:-1]
    embeddings = np.tanh(instances @ weights.encoder + weights.encoder_bias)
    content = np.tanh(embeddings @ weights.content)
    gate = sigmoid(embeddings @ weights.gate)
    logits = (content * gate) @ weights.attention
    attention = np.exp(logits - np.maximum.reduceat(logits, starts)[bag_ids])
    attention /= np.add.reduceat(attention, starts)[bag_ids]
    pooled = np.add.reduceat(attention[:, None] * embeddings, starts)
    scores = sigmoid(pooled @ weights.head + weights.head_bias)
    return Activations(embeddings, content, gate, attention, pooled, scores)


def compute_gradients(
    weights: Weights, instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean bag-level log loss by backpropagation."""
    embeddings, content, gate, attention, pooled, scores = forward(
        weights, instances, offsets
    )
    bag_ids = offsets_to_row_indices(offsets)
    errors = (scores - labels) / len(labels)
    weighted_errors = attention * errors[bag_ids]
    grad_logits = weighted_errors * ((embeddings - pooled[bag_ids]) @ weights.head)
    grad_gated = np.outer(grad_logits, weights.attention)
    grad_content = grad_gated * gate * (1 - content**2)
    grad_gate = grad_gated * content * gate * (1 - gate)
    grad_embeddings = np.outer(weighted_errors, weights.head)
    grad_embeddings += grad_content @ weights.content.T + grad_gate @ weights.gate.T
    grad_preactivation = grad_embeddings * (1 - embeddings**2)
    return Weights(
        encoder=instances.T @ grad_preactivation,
        encoder_bias=grad_preactivation.sum(axis=0),
        content=embeddings.T @ grad_content,
        gate=embeddings.T @ grad_gate,
        attention=(content * gate).T @ grad_logits,
        head=pooled.T @ errors,
        head_bias=errors.sum(keepdims=True),
    )
