"""A small byte-level CNN in NumPy: embedding, convolutions of several widths, max pooling and softmax."""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Byte value used to pad a window past the end of its text.
PADDING = 0

# Windows per inference batch, small enough to keep the activations in the CPU cache.
_BATCH_WINDOWS = 32


class ByteNetwork:
    """Classifies byte windows, given as the rows of a matrix."""

    def __init__(
        self,
        classes: int,
        widths: Sequence[int] = (2, 3, 5),
        filters: int = 16,
        depth: int = 8,
    ):
        """Initialize an untrained network with ``filters`` filters per kernel width and embedding size ``depth``."""
        self._random = np.random.default_rng(0)
        self.reach = max(widths)
        # All filters share one matrix multiplication; narrower kernels are zero-padded to the maximum width.
        self._mask = np.arange(self.reach * depth)[:, None] < depth * np.repeat(
            widths, filters
        )
        normal = self._random.standard_normal
        n_features = self._mask.shape[1]
        weights = {
            "embedding": normal((256, depth)),
            "kernels": normal(self._mask.shape)
            * self._mask
            / np.sqrt(self._mask.sum(axis=0)),
            "biases": np.zeros(n_features),
            "output": normal((n_features, classes)) * 0.01,
            "priors": np.zeros(classes),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities per window."""
        pooled = np.empty(
            (len(windows), self._mask.shape[1]), self.weights["kernels"].dtype
        )
        for start in range(0, len(windows), _BATCH_WINDOWS):
            batch = slice(start, start + _BATCH_WINDOWS)
            self._convolve(self._patches(windows[batch])).max(axis=0, out=pooled[batch])
        return self._classify(pooled)[1]

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the mean cross-entropy loss. Max pooling routes them only to each filter's argmax."""
        patches = self._patches(windows)
        activations = self._convolve(patches)
        rows = np.arange(len(windows))
        features, d_logits = self._classify(activations.max(axis=0))
        d_logits[rows, labels] -= 1
        d_logits /= len(windows)
        d_pooled = d_logits @ self.weights["output"].T * (features > 0)

        embedding = self.weights["embedding"]
        argmax_bytes = patches[activations.argmax(axis=0), rows[:, None]]
        argmax_inputs = embedding[argmax_bytes].reshape(*d_pooled.shape, -1)
        d_inputs = (d_pooled[:, :, None] * self.weights["kernels"].T).reshape(
            -1, embedding.shape[1]
        )
        return {
            "embedding": np.stack(
                [
                    np.bincount(argmax_bytes.ravel(), column, 256)
                    for column in d_inputs.T
                ],
                axis=1,
            ),
            "kernels": np.einsum("wfi,wf->if", argmax_inputs, d_pooled) * self._mask,
            "biases": d_pooled.sum(axis=0),
            "output": features.T @ d_logits,
            "priors": d_logits.sum(axis=0),
        }

    def fit(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        steps: int,
        batch_size: int = 32,
        lr: float = 0.02,
    ) -> None:
        """Train with Adam and linear learning rate decay on class-balanced batches.

        Every other batch is truncated to a random length so that the network also learns to classify short texts.
        """
        class_order = np.argsort(labels, kind="stable")
        counts = np.bincount(labels)
        first_moment = {
            name: np.zeros_like(values) for name, values in self.weights.items()
        }
        second_moment = {
            name: np.zeros_like(values) for name, values in self.weights.items()
        }
        for step in range(1, steps + 1):
            classes = self._random.choice(np.flatnonzero(counts), batch_size)
            batch = windows[
                class_order[
                    np.cumsum(counts)[classes]
                    - 1
                    - self._random.integers(counts[classes])
                ]
            ]
            if step % 2:
                length = self._random.integers(self.reach, windows.shape[1] // 2)
                batch = np.pad(
                    batch[:, :length],
                    [(0, 0), (0, self.reach)],
                    constant_values=PADDING,
                )
            step_size = (
                lr
                * (1 - (step - 1) / steps)
                * np.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            for name, gradient in self.gradients(batch, classes).items():
                first_moment[name] += 0.1 * (gradient - first_moment[name])
                second_moment[name] += 0.01 * (gradient**2 - second_moment[name])
                self.weights[name] -= (
                    step_size
                    * first_moment[name]
                    / (np.sqrt(second_moment[name]) + 1e-8)
                )

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Return byte patches of the maximum kernel width, by position then window so that pooling reads whole rows."""
        return sliding_window_view(windows.T, self.reach, axis=0)

    def _convolve(self, patches: np.ndarray) -> np.ndarray:
        kernels = self.weights["kernels"]
        inputs = (
            self.weights["embedding"].take(patches, axis=0).reshape(-1, len(kernels))
        )
        return (inputs @ kernels).reshape(*patches.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.weights["biases"], 0)
        logits = features @ self.weights["output"] + self.weights["priors"]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)
