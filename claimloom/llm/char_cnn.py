"""A small character-level CNN that classifies a candidate span in its context.

Characters are embedded and passed through a 1D convolution. The activations are max- and mean-pooled over
the regions before, inside and after the candidate, then fed to one hidden layer that produces a logit.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

type Weights = dict[str, np.ndarray]

BEFORE, INSIDE, AFTER = 24, 40, 8
KERNEL, EMBEDDING, FILTERS, HIDDEN = 5, 12, 32, 32
EPOCHS, BATCH, LEARNING_RATE = 6, 64, 0.01

# The vocabulary is ASCII; all other characters are encoded as "?". Short texts are padded with NUL.
_ALPHABET_SIZE = 128
_REGIONS = (
    slice(0, BEFORE),
    slice(BEFORE, BEFORE + INSIDE),
    slice(BEFORE + INSIDE, None),
)
_WINDOW_BATCH_SIZE = 256


def windows(findings: Sequence[tuple[str, str, str]]) -> tuple[np.ndarray, np.ndarray]:
    """Return fixed-width character windows that fully cover each candidate, and each window's finding index."""
    rows, finding_indices = [], []
    for finding_index, (before, candidate, after) in enumerate(findings):
        left = before[-BEFORE:].rjust(BEFORE, "\0")
        right = after[:AFTER].ljust(AFTER, "\0")
        last_start = max(len(candidate) - INSIDE, 0)
        for start in (*range(0, last_start, INSIDE - KERNEL + 1), last_start):
            rows.append(
                left + candidate[start : start + INSIDE].ljust(INSIDE, "\0") + right
            )
            finding_indices.append(finding_index)
    char_ids = np.frombuffer("".join(rows).encode("ascii", "replace"), np.uint8)
    return char_ids.reshape(-1, BEFORE + INSIDE + AFTER), np.array(
        finding_indices, np.int64
    )


def predict_logits(
    weights: Weights, findings: Sequence[tuple[str, str, str]]
) -> np.ndarray:
    """Return the maximum logit over the windows of each (before, candidate, after) finding."""
    char_ids, finding_indices = windows(findings)
    max_logits = np.full(len(findings), -np.inf)
    for start in range(0, len(finding_indices), _WINDOW_BATCH_SIZE):
        batch_slice = slice(start, start + _WINDOW_BATCH_SIZE)
        np.maximum.at(
            max_logits,
            finding_indices[batch_slice],
            forward(weights, char_ids[batch_slice])[0],
        )
    return max_logits


def sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def init_weights(rng: np.random.Generator) -> Weights:
    shapes = {
        "convolution": (EMBEDDING * KERNEL, FILTERS),
        "hidden": (6 * FILTERS, HIDDEN),
        "output": (HIDDEN, 1),
    }
    weights = {
        name: rng.normal(scale=shape[0] ** -0.5, size=shape)
        for name, shape in shapes.items()
    }
    weights |= {f"{name}_bias": np.zeros(shape[1]) for name, shape in shapes.items()}
    # Initialize the embeddings with character-class features, which would otherwise take many examples to learn.
    weights["embedding"] = rng.normal(scale=0.3, size=(_ALPHABET_SIZE, EMBEDDING))
    for dim, is_in_class in enumerate(
        (str.islower, str.isupper, str.isdigit, str.isspace)
    ):
        weights["embedding"][:, dim] = [
            2.0 * is_in_class(chr(code)) for code in range(_ALPHABET_SIZE)
        ]
    return {name: values.astype(np.float32) for name, values in weights.items()}


def forward(
    weights: Weights, char_ids: np.ndarray
) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """Run the forward pass and return each window's logit, plus the activations that ``gradients`` needs."""
    embedded = np.pad(
        weights["embedding"][char_ids], ((0, 0), (KERNEL // 2, KERNEL // 2), (0, 0))
    )
    patches = sliding_window_view(
        embedded.reshape(len(char_ids), -1), KERNEL * EMBEDDING, axis=1
    )[:, ::EMBEDDING]
    patches = patches.reshape(-1, KERNEL * EMBEDDING)
    conv_out = np.maximum(
        patches @ weights["convolution"] + weights["convolution_bias"], 0
    )
    conv_out = conv_out.reshape(*char_ids.shape, FILTERS)
    pooled = np.hstack(
        [
            pool(conv_out[:, region], axis=1)
            for region in _REGIONS
            for pool in (np.max, np.mean)
        ]
    )
    hidden = np.maximum(pooled @ weights["hidden"] + weights["hidden_bias"], 0)
    return (hidden @ weights["output"] + weights["output_bias"])[:, 0], (
        patches,
        conv_out,
        pooled,
        hidden,
    )


def gradients(weights: Weights, char_ids: np.ndarray, labels: np.ndarray) -> Weights:
    """Compute the gradients of a batch's mean logistic loss by backpropagation."""
    logits, (patches, conv_out, pooled, hidden) = forward(weights, char_ids)
    grad_logits = ((sigmoid(logits) - labels) / len(labels))[:, None]
    grad_hidden = grad_logits @ weights["output"].T * (hidden > 0)
    grad_pooled = (grad_hidden @ weights["hidden"].T).reshape(
        len(labels), len(_REGIONS), 2, 1, FILTERS
    )
    grad_conv = np.empty_like(conv_out)
    for i, region in enumerate(_REGIONS):
        region_out = conv_out[:, region]
        is_max = np.arange(region_out.shape[1])[:, None] == region_out.argmax(
            axis=1, keepdims=True
        )
        grad_conv[:, region] = (
            grad_pooled[:, i, 0] * is_max + grad_pooled[:, i, 1] / region_out.shape[1]
        )
    grad_conv = (grad_conv * (conv_out > 0)).reshape(-1, FILTERS)

    grad_patches = (grad_conv @ weights["convolution"].T).reshape(
        *char_ids.shape, KERNEL, EMBEDDING
    )
    width = char_ids.shape[1]
    grad_embedded = np.zeros(
        (len(labels), width + KERNEL - 1, EMBEDDING), grad_patches.dtype
    )
    for offset in range(KERNEL):
        grad_embedded[:, offset : offset + width] += grad_patches[:, :, offset]
    grad_embedded = grad_embedded[:, KERNEL // 2 : KERNEL // 2 + width].reshape(
        -1, EMBEDDING
    )

    grads = {
        "embedding": np.stack(
            [
                np.bincount(char_ids.ravel(), grad, _ALPHABET_SIZE)
                for grad in grad_embedded.T
            ],
            1,
        )
    }
    layers = {
        "convolution": (patches, grad_conv),
        "hidden": (pooled, grad_hidden),
        "output": (hidden, grad_logits),
    }
    for name, (inputs, grad_outputs) in layers.items():
        grads[name], grads[f"{name}_bias"] = inputs.T @ grad_outputs, grad_outputs.sum(
            axis=0
        )
    return grads


def train(
    findings: Sequence[tuple[str, str, str]], labels: np.ndarray, seed: int = 0
) -> Weights:
    """Train the network with Adam and linear learning rate decay, sampling one window per finding in each epoch."""
    rng = np.random.default_rng(seed)
    weights = init_weights(rng)
    exp_avg, exp_avg_sq = (
        {name: np.zeros_like(values) for name, values in weights.items()}
        for _ in range(2)
    )
    char_ids, finding_indices = windows(findings)
    n_windows = np.bincount(finding_indices)
    labels = labels.astype(np.float32)
    window_offsets = np.cumsum(n_windows) - n_windows
    shuffled_indices = np.concatenate(
        [rng.permutation(len(findings)) for _ in range(EPOCHS)]
    )
    batches = np.array_split(shuffled_indices, -(-len(shuffled_indices) // BATCH))
    for step, batch in enumerate(batches, start=1):
        step_size = (
            LEARNING_RATE
            * (1 - (step - 1) / len(batches))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        window_indices = window_offsets[batch] + rng.integers(n_windows[batch])
        for name, grad in gradients(
            weights, char_ids[window_indices], labels[batch]
        ).items():
            exp_avg[name] += 0.1 * (grad - exp_avg[name])
            exp_avg_sq[name] += 0.01 * (grad**2 - exp_avg_sq[name])
            weights[name] -= (
                step_size * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-8)
            )
    return weights
