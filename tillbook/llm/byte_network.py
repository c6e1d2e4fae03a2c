"""A small convolutional network over byte windows, implemented in NumPy.

The model embeds bytes, applies convolution filters of several widths, max-pools each filter over
the window, and computes class probabilities with a softmax. See Kim, "Convolutional
Neural Networks for Sentence Classification" (EMNLP 2014).
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillbook.llm.training import train_until_converged

# Padding for short windows. This byte never occurs in valid UTF-8.
PAD_BYTE = 0xFF

_BATCH_SIZE = 48
_LEARNING_RATE = 0.02
_STEPS_PER_ROUND = 100


class ByteNetwork:
    """A byte-level CNN classifier.

    Filters are zero-padded to the same width so that one matrix multiplication applies them all.
    """

    def __init__(
        self,
        classes: int,
        *,
        widths: tuple[int, ...] = (2, 3, 4),
        filters_per_width: int = 16,
        embedding_size: int = 8,
        seed: int = 0,
    ):
        self._layout = {
            "classes": classes,
            "widths": widths,
            "filters_per_width": filters_per_width,
            "embedding_size": embedding_size,
        }
        self._random = np.random.default_rng(seed)
        self._span = max(widths)
        filter_widths = np.repeat(widths, filters_per_width)
        self._used = (
            np.arange(self._span).repeat(embedding_size)[:, None] < filter_widths
        )
        self.embedding = self._normal((256, embedding_size), 0.3)
        self.filters = self._normal(self._used.shape, 0.3) * self._used
        self.filter_bias = np.zeros(len(filter_widths), np.float32)
        self.output = self._normal((len(filter_widths), classes), 0.05)
        self.output_bias = np.zeros(classes, np.float32)

    @property
    def parameters(self) -> list[np.ndarray]:
        return [
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def to_json(self) -> dict:
        return {
            "layout": self._layout,
            "parameters": [parameter.tolist() for parameter in self.parameters],
        }

    @classmethod
    def from_json(cls, state: dict) -> ByteNetwork:
        network = cls(**state["layout"])
        for parameter, values in zip(
            network.parameters, state["parameters"], strict=True
        ):
            parameter[...] = values
        return network

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each byte window."""
        _, _, feature_maps = self._convolve(windows)
        return self._classify(feature_maps.max(axis=0))[1]

    def fit(self, windows: np.ndarray, labels: np.ndarray, tolerance: float) -> int:
        """Minimise the cross-entropy loss on mini-batches drawn with class-balanced sampling.

        Returns the number of steps taken until the loss stopped improving by ``tolerance``.
        """
        cum_weights = np.cumsum(1 / np.bincount(labels)[labels])

        def evaluate_batch() -> tuple[float, list[np.ndarray]]:
            batch_indices = np.searchsorted(
                cum_weights, self._random.random(_BATCH_SIZE) * cum_weights[-1]
            )
            return self.loss_and_gradients(
                windows[batch_indices], labels[batch_indices]
            )

        return train_until_converged(
            self.parameters,
            evaluate_batch,
            rate=_LEARNING_RATE,
            tolerance=tolerance,
            round_steps=_STEPS_PER_ROUND,
        )

    def loss_and_gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Return the mean cross-entropy loss and the parameter gradients.

        Max pooling backpropagates only through each filter's argmax position.
        """
        ngrams, patches, feature_maps = self._convolve(windows)
        row_indices = np.arange(len(windows))
        max_indices = (feature_maps.argmax(axis=0), row_indices[:, None])
        hidden, errors = self._classify(feature_maps.max(axis=0))
        loss = -np.log(
            np.maximum(errors[row_indices, labels], np.finfo(errors.dtype).tiny)
        ).mean()
        errors[row_indices, labels] -= 1
        errors /= len(windows)

        grad_pooled = (errors @ self.output.T) * (hidden > 0)
        grad_filters = (
            np.einsum("wfp,wf->pf", patches[max_indices], grad_pooled) * self._used
        )
        grad_per_byte = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, self.embedding.shape[1]
        )
        argmax_bytes = ngrams[max_indices].ravel()
        grad_embedding = np.stack(
            [np.bincount(argmax_bytes, grad, 256) for grad in grad_per_byte.T], axis=1
        )
        return loss, [
            grad_embedding,
            grad_filters,
            grad_pooled.sum(axis=0),
            hidden.T @ errors,
            errors.sum(axis=0),
        ]

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return byte n-grams, their embeddings and feature maps, indexed by (position, window)."""
        padded = np.pad(
            windows.T, ((0, self._span - 1), (0, 0)), constant_values=PAD_BYTE
        )
        ngrams = sliding_window_view(padded, self._span, axis=0)
        patches = self.embedding.take(ngrams, axis=0).reshape(windows.size, -1)
        shape = (*windows.T.shape, -1)
        return ngrams, patches.reshape(shape), (patches @ self.filters).reshape(shape)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def _normal(self, shape: tuple[int, ...], std: float) -> np.ndarray:
        return self._random.normal(0, std, shape).astype(np.float32)
