"""A small character-level CNN in NumPy that classifies a value given its surrounding text.

Characters are embedded, convolved, and max-pooled separately over three segments: the text before
the value, the value itself and the text after it. A hidden layer maps the pooled features to log
odds. Inputs are concatenated rather than padded to a fixed length, so values are never truncated.
The context is lowercased; the value keeps its case.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from reelrank.llm.arrays import (
    slice_by_size,
    counts_to_offsets,
    counts_to_parent_indices,
    ranges,
)
from reelrank.llm.logistic import sigmoid

Example = tuple[str, str, str]  # before, value, after

_N_SEGMENTS = 3
_EDGE, _BEYOND_ASCII = 0, 127
_EMBEDDING = 12
_KERNEL = 5
_FILTERS = 48
_HIDDEN = 32
_MAX_POSITIONS_PER_BATCH = 1 << 15
_BATCH_SIZE = 32


@dataclass(frozen=True)
class _Encoded:
    """Examples encoded as symbol ids. Each segment has one window per character and one at its end."""

    symbols: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray

    @classmethod
    def of(cls, examples: Sequence[Example]) -> "_Encoded":
        segments = [
            segment
            for before, value, after in examples
            for segment in (before.lower(), value, after.lower())
        ]
        padding = chr(_EDGE) * (_KERNEL // 2)
        joined = "".join(
            f"{padding}{segment}{padding}{chr(_EDGE)}" for segment in segments
        )
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        lengths = np.array([len(segment) for segment in segments], np.int64)
        # Values use a separate id range, since their characters mean something different in prose.
        in_value = np.repeat(
            np.arange(len(segments)) % _N_SEGMENTS == 1, lengths + _KERNEL
        )
        symbols = (np.minimum(code_points, _BEYOND_ASCII) + 128 * in_value).astype(
            np.uint8
        )
        starts = counts_to_offsets(lengths + _KERNEL)[:-1]
        return cls(
            symbols,
            starts.reshape(-1, _N_SEGMENTS),
            (lengths + 1).reshape(-1, _N_SEGMENTS),
        )

    def windows(self, positions: np.ndarray) -> np.ndarray:
        return self.symbols[positions[:, None] + np.arange(_KERNEL)]


@dataclass(frozen=True)
class CharCnn:
    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "CharCnn":
        def init_layer(n_inputs: int, *shape: int) -> np.ndarray:
            return rng.normal(0, n_inputs**-0.5, (n_inputs, *shape))

        weights = {
            "embedding": rng.normal(0, 0.3, (256, _EMBEDDING)),
            "filters": init_layer(_KERNEL * _EMBEDDING, _FILTERS),
            "hidden": init_layer(_N_SEGMENTS * _FILTERS, _HIDDEN),
            "hidden_bias": np.zeros(_HIDDEN),
            "output": init_layer(_HIDDEN),
            "output_bias": np.zeros(1),
        }
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    @classmethod
    def train(
        cls, examples: Sequence[Example], targets: np.ndarray, epochs: int, seed: int
    ) -> "CharCnn":
        """Minimize the log loss with Adam, decaying the learning rate linearly to zero."""
        rng = np.random.default_rng(seed)
        model = cls.untrained(rng)
        exp_avg = {
            name: np.zeros_like(values) for name, values in model.weights.items()
        }
        exp_avg_sq = {
            name: np.zeros_like(values) for name, values in model.weights.items()
        }
        order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
        for step, start in enumerate(range(0, len(order), _BATCH_SIZE), start=1):
            batch_idx = order[start : start + _BATCH_SIZE]
            lr = (
                0.008
                * (1 - start / len(order))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            gradients = model.gradients(
                [examples[i] for i in batch_idx], targets[batch_idx]
            )
            for name, gradient in gradients.items():
                exp_avg[name] += 0.1 * (gradient - exp_avg[name])
                exp_avg_sq[name] += 0.01 * (gradient**2 - exp_avg_sq[name])
                model.weights[name] -= (
                    lr * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-8)
                )
        return model

    def log_odds(self, examples: Sequence[Example]) -> np.ndarray:
        """Predict the log odds for each example, in batches to bound memory use."""
        sizes = np.array(
            [sum(map(len, example)) + _N_SEGMENTS for example in examples], np.int64
        )
        outputs = [np.empty(0)]
        for batch in slice_by_size(sizes, _MAX_POSITIONS_PER_BATCH):
            outputs.append(self._head(self._pool(_Encoded.of(examples[batch])))[1])
        return np.concatenate(outputs)

    def gradients(
        self, examples: Sequence[Example], targets: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean log loss with respect to each weight array."""
        weights = self.weights
        encoded = _Encoded.of(examples)
        counts = encoded.n_windows.ravel()
        windows = encoded.windows(ranges(encoded.starts.ravel(), counts))
        inputs, activations = self._convolve(windows)
        pooled = np.maximum.reduceat(activations, counts_to_offsets(counts)[:-1])
        hidden, log_odds = self._head(pooled)

        grad_output = ((sigmoid(log_odds) - targets) / len(targets)).astype(
            hidden.dtype
        )
        grad_hidden = np.outer(grad_output, weights["output"]) * (1 - hidden**2)
        grad_pooled = (grad_hidden @ weights["hidden"].T).reshape(pooled.shape)
        max_mask = (activations == np.repeat(pooled, counts, axis=0)).astype(
            hidden.dtype
        )
        grad_pooled /= np.add.reduceat(max_mask, counts_to_offsets(counts)[:-1])
        grad_activations = max_mask * np.repeat(grad_pooled, counts, axis=0)
        grad_inputs = (grad_activations @ weights["filters"].T).reshape(-1, _EMBEDDING)
        symbols = windows.ravel().astype(np.intp)
        return {
            "embedding": np.stack(
                [np.bincount(symbols, grad, 256) for grad in grad_inputs.T], 1
            ),
            "filters": inputs.T @ grad_activations,
            "hidden": pooled.reshape(len(targets), -1).T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": hidden.T @ grad_output,
            "output_bias": grad_output.sum(keepdims=True),
        }

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inputs = (
            self.weights["embedding"].take(windows, axis=0).reshape(len(windows), -1)
        )
        return inputs, inputs @ self.weights["filters"]

    def _pool(self, encoded: _Encoded) -> np.ndarray:
        counts = encoded.n_windows.ravel()
        positions = ranges(encoded.starts.ravel(), counts)
        segment_ids = counts_to_parent_indices(counts)
        pooled = np.full((len(counts), _FILTERS), -np.inf)
        for start in range(0, len(positions), _MAX_POSITIONS_PER_BATCH):
            chunk = slice(start, start + _MAX_POSITIONS_PER_BATCH)
            _, activations = self._convolve(encoded.windows(positions[chunk]))
            segments, offsets = np.unique(segment_ids[chunk], return_index=True)
            pooled[segments] = np.maximum(
                pooled[segments], np.maximum.reduceat(activations, offsets)
            )
        return pooled

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = pooled.reshape(-1, _N_SEGMENTS * _FILTERS)
        weights = self.weights
        hidden = np.tanh(features @ weights["hidden"] + weights["hidden_bias"])
        return hidden, hidden @ weights["output"] + weights["output_bias"]
