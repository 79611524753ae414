"""A small character-level CNN that classifies a candidate string using its left and right context."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# (left context, candidate, right context)
Snippet = tuple[str, str, str]

_REGIONS = 3
# The vocabulary is ASCII, one ID shared by all non-ASCII characters, and a start marker for each region.
_NON_ASCII_ID = 128
_VOCAB_SIZE = _NON_ASCII_ID + 1 + _REGIONS
_EMBEDDING = 12
_WIDTH = 5
_FILTERS = 32
_HIDDEN = 24
_TRAIN_BATCH_SIZE = 48
_INFERENCE_BATCH_SIZE = 256


class _ForwardPass(NamedTuple):
    """Intermediate values and outputs of a forward pass. Snippets are concatenated, so none is padded or truncated."""

    symbols: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    windows: np.ndarray
    activations: np.ndarray
    peaks: np.ndarray
    pooled: np.ndarray
    hidden: np.ndarray
    logits: np.ndarray


class CharCnn:
    """A binary classifier: embedding, convolution, per-region max and mean pooling, one hidden layer, and a logit."""

    def __init__(self, seed: int = 0):
        self._random = np.random.default_rng(seed)

        def init_he_normal(fan_in: int, *output_dims: int) -> np.ndarray:
            return self._random.normal(
                0, (2 / fan_in) ** 0.5, (fan_in, *output_dims)
            ).astype(np.float32)

        self.weights = {
            "embedding": self._random.normal(0, 0.3, (_VOCAB_SIZE, _EMBEDDING)).astype(
                np.float32
            ),
            "filters": init_he_normal(_WIDTH * _EMBEDDING, _FILTERS),
            "filter_bias": np.zeros(_FILTERS, np.float32),
            "hidden": init_he_normal(2 * _REGIONS * _FILTERS, _HIDDEN),
            "hidden_bias": np.zeros(_HIDDEN, np.float32),
            "output": init_he_normal(_HIDDEN),
        }

    def logits(self, snippets: Sequence[Snippet]) -> np.ndarray:
        batches = (
            snippets[i : i + _INFERENCE_BATCH_SIZE]
            for i in range(0, len(snippets), _INFERENCE_BATCH_SIZE)
        )
        return np.concatenate(
            [np.empty(0), *(self._forward(batch).logits for batch in batches)]
        )

    def fit(
        self,
        snippets: Sequence[Snippet],
        labels: np.ndarray,
        steps: int,
        learning_rate: float = 0.01,
    ) -> None:
        """Minimize the cross-entropy loss using Adam with linear learning rate decay."""
        first_moments, second_moments = (
            {name: np.zeros_like(value) for name, value in self.weights.items()}
            for _ in range(2)
        )
        for step in range(1, steps + 1):
            batch_indices = self._random.integers(len(snippets), size=_TRAIN_BATCH_SIZE)
            for name, gradient in self.gradients(
                [snippets[i] for i in batch_indices], labels[batch_indices]
            ).items():
                first_moments[name] += 0.1 * (gradient - first_moments[name])
                second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
                direction = (
                    first_moments[name]
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-7)
                )
                self.weights[name] -= (
                    learning_rate * (1 - step / (steps + 1)) * direction
                )

    def gradients(
        self, snippets: Sequence[Snippet], labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each weight array."""
        weights = self.weights
        forward = self._forward(snippets)
        grad_logits = ((sigmoid(forward.logits) - labels) / len(labels)).astype(
            forward.logits.dtype
        )
        grad_hidden = np.outer(grad_logits, weights["output"]) * (forward.hidden > 0)
        grad_max, grad_mean = np.hsplit(
            (grad_hidden @ weights["hidden"].T).reshape(-1, 2 * _FILTERS), 2
        )

        def repeat_per_char(per_region: np.ndarray) -> np.ndarray:
            return np.repeat(
                per_region.astype(forward.logits.dtype), forward.lengths, axis=0
            )

        is_max = (forward.activations == repeat_per_char(forward.peaks)).astype(
            forward.logits.dtype
        )
        grad_activations = is_max * repeat_per_char(
            grad_max / np.add.reduceat(is_max, forward.starts)
        )
        grad_activations = (
            grad_activations + repeat_per_char(grad_mean / forward.lengths[:, None])
        ) * (forward.activations > 0)
        grad_windows = (grad_activations @ weights["filters"].T).reshape(-1, _EMBEDDING)
        return {
            "embedding": np.stack(
                [
                    np.bincount(forward.symbols.ravel(), grad, _VOCAB_SIZE)
                    for grad in grad_windows.T
                ],
                axis=1,
            ),
            "filters": forward.windows.T @ grad_activations,
            "filter_bias": grad_activations.sum(axis=0),
            "hidden": forward.pooled.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": forward.hidden.T @ grad_logits,
        }

    def _forward(self, snippets: Sequence[Snippet]) -> _ForwardPass:
        weights = self.weights
        regions = [f" {region}" for snippet in snippets for region in snippet]
        lengths = np.fromiter(map(len, regions), np.int64)
        starts = np.cumsum(lengths) - lengths
        char_ids = np.minimum(
            np.frombuffer("".join(regions).encode("utf-32-le"), "<u4"), _NON_ASCII_ID
        ).astype(np.intp)
        char_ids[starts] = _NON_ASCII_ID + 1 + np.arange(len(starts)) % _REGIONS

        # Edge padding: repeat each snippet's first or last character so that windows never cross into another snippet.
        snippet_lengths = lengths.reshape(-1, _REGIONS).sum(axis=1)
        first, last = (
            np.repeat(bound, snippet_lengths)[:, None]
            for bound in (starts[::_REGIONS], starts[::_REGIONS] + snippet_lengths - 1)
        )
        window_indices = (
            np.arange(len(char_ids))[:, None] + np.arange(_WIDTH) - _WIDTH // 2
        )
        symbols = char_ids[np.clip(window_indices, first, last)]
        windows = weights["embedding"].take(symbols, axis=0).reshape(len(char_ids), -1)

        activations = np.maximum(
            windows @ weights["filters"] + weights["filter_bias"], 0
        )
        max_pooled = np.maximum.reduceat(activations, starts)
        mean_pooled = np.add.reduceat(activations, starts) / lengths[:, None].astype(
            activations.dtype
        )
        pooled = np.hstack([max_pooled, mean_pooled]).reshape(len(snippets), -1)
        hidden = np.maximum(pooled @ weights["hidden"] + weights["hidden_bias"], 0)
        return _ForwardPass(
            symbols,
            starts,
            lengths,
            windows,
            activations,
            max_pooled,
            pooled,
            hidden,
            hidden @ weights["output"],
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
