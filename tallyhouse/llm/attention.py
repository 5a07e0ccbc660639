"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Each instance in a bag is encoded independently. Gated attention pools the encodings into a weighted
mean, which feeds a logistic output. Only bags are labelled; the model learns which instances
matter. Bags are passed as one instance matrix plus row offsets, and must not be empty.
"""

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.batches import lengths_to_offsets, concat_ranges

_HIDDEN_DIM = 32
_ATTENTION_DIM = 16
_BAGS_PER_STEP = 64
_LEARNING_RATE = 0.005
_WEIGHT_DECAY = 1e-3
_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.99
# Prevents standardization from amplifying noise in near-constant features.
_MIN_STD = 0.1


@dataclass(frozen=True)
class Activations:
    """Per-instance and per-bag outputs of a forward pass."""

    inputs: np.ndarray
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    probability: np.ndarray


@dataclass(frozen=True)
class GatedAttention:
    """Model ``parameters``, with the mean (``centre``) and std (``spread``) that scale inputs."""

    centre: np.ndarray
    spread: np.ndarray
    parameters: dict[str, np.ndarray]

    @classmethod
    def fit(
        cls, instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray, steps: int
    ) -> "GatedAttention":
        """Minimise cross-entropy with Adam, decaying the learning rate to zero over ``steps``.

        With no training bags, the model predicts a probability of 0.5 for every bag.
        """
        rng = np.random.default_rng(0)
        model = cls(
            *_mean_and_std(instances), _initial_parameters(instances.shape[1], rng)
        )
        moment1 = {
            name: np.zeros_like(value) for name, value in model.parameters.items()
        }
        moment2 = {
            name: np.zeros_like(value) for name, value in model.parameters.items()
        }
        bag_sizes = np.diff(offsets)
        for step in range(1, steps + 1) if len(labels) else ():
            bag_ids = rng.choice(
                len(labels), min(len(labels), _BAGS_PER_STEP), replace=False
            )
            batch = instances[concat_ranges(offsets[bag_ids], bag_sizes[bag_ids])]
            lr = _LEARNING_RATE * (1 - (step - 1) / steps)
            lr *= (1 - _SQUARE_MOMENTUM**step) ** 0.5 / (1 - _MOMENTUM**step)
            grads = model.gradients(
                batch, lengths_to_offsets(bag_sizes[bag_ids]), labels[bag_ids]
            )
            for name, grad in grads.items():
                if not name.endswith("bias"):
                    grad += _WEIGHT_DECAY * model.parameters[name]
                moment1[name] += (1 - _MOMENTUM) * (grad - moment1[name])
                moment2[name] += (1 - _SQUARE_MOMENTUM) * (grad**2 - moment2[name])
                model.parameters[name] -= (
                    lr * moment1[name] / (np.sqrt(moment2[name]) + 1e-5)
                )
        return model

    def forward(self, instances: np.ndarray, offsets: np.ndarray) -> Activations:
        """Encode the instances, apply attention pooling and classify each bag."""
        p = self.parameters
        starts = offsets[:-1]
        bag_sizes = np.diff(offsets)
        inputs = (instances - self.centre) / self.spread
        encoded = np.tanh(inputs @ p["encoder"] + p["encoder_bias"])
        content = np.tanh(encoded @ p["content"])
        gate = _sigmoid(encoded @ p["gate"])
        relevance = (content * gate) @ p["relevance"]
        attention = np.exp(
            relevance - np.repeat(np.maximum.reduceat(relevance, starts), bag_sizes)
        )
        attention /= np.repeat(np.add.reduceat(attention, starts), bag_sizes)
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        probability = _sigmoid(pooled @ p["output"] + p["output_bias"])
        return Activations(
            inputs, encoded, content, gate, attention, pooled, probability
        )

    def gradients(
        self, instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradient of the bags' mean cross-entropy with respect to each parameter."""
        p = self.parameters
        a = self.forward(instances, offsets)
        bag_ids = np.repeat(np.arange(len(labels)), np.diff(offsets))
        d_logit = (a.probability - labels.astype(a.probability.dtype)) / len(labels)
        d_pooled = np.outer(d_logit, p["output"])[bag_ids]
        d_relevance = a.attention * ((a.encoded - a.pooled[bag_ids]) * d_pooled).sum(
            axis=1
        )
        d_gated = np.outer(d_relevance, p["relevance"])
        d_content = d_gated * a.gate * (1 - a.content**2)
        d_gate = d_gated * a.content * a.gate * (1 - a.gate)
        d_encoded = a.attention[:, None] * d_pooled
        d_encoded += d_content @ p["content"].T + d_gate @ p["gate"].T
        d_encoded *= 1 - a.encoded**2
        return {
            "encoder": a.inputs.T @ d_encoded,
            "encoder_bias": d_encoded.sum(axis=0),
            "content": a.encoded.T @ d_content,
            "gate": a.encoded.T @ d_gate,
            "relevance": (a.content * a.gate).T @ d_relevance,
            "output": a.pooled.T @ d_logit,
            "output_bias": d_logit.sum(keepdims=True),
        }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _mean_and_std(instances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    count = max(1, len(instances))
    mean = (instances.sum(axis=0, dtype=np.float64) / count).astype(np.float32)
    sum_squares = sum(
        ((chunk - mean) ** 2).sum(axis=0) for chunk in np.array_split(instances, 32)
    )
    return mean, np.sqrt(sum_squares / count + _MIN_STD**2)


def _initial_parameters(
    num_features: int, rng: np.random.Generator
) -> dict[str, np.ndarray]:
    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)

    return {
        "encoder": init_weights(num_features, _HIDDEN_DIM),
        "encoder_bias": np.zeros(_HIDDEN_DIM, np.float32),
        "content": init_weights(_HIDDEN_DIM, _ATTENTION_DIM),
        "gate": init_weights(_HIDDEN_DIM, _ATTENTION_DIM),
        "relevance": init_weights(_ATTENTION_DIM),
        "output": np.zeros(_HIDDEN_DIM, np.float32),
        "output_bias": np.zeros(1, np.float32),
    }
