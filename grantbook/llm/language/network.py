"""A convolutional classifier for byte windows, based on Kim, "Convolutional Neural Networks for Sentence
Classification" (2014): byte embeddings, filters of several widths, max pooling and a softmax.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from copy import deepcopy
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from grantbook.llm.arrays import concat_ranges

# Pads a window past the end of its text. This byte never occurs in valid UTF-8.
PADDING = 0xFF

# Hold out one in _VALIDATION_SHARE texts per class, and sample _VALIDATION_WINDOWS windows from the held-out set.
_VALIDATION_SHARE, _VALIDATION_WINDOWS = 8, 1024
# Minimum decrease in validation loss, in nats, that counts as an improvement.
_MIN_IMPROVEMENT = 0.002
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)


@dataclass(frozen=True)
class NetworkConfig:
    """Network architecture and training hyperparameters. Use more filters when there are many languages.

    Classes are sampled in proportion to ``support ** tempering``. Validation runs every ``steps_per_check`` steps.
    Each check without improvement halves the learning rate, and training stops after ``patience`` such checks.
    """

    window_bytes: int = 128
    embedding_size: int = 8
    filter_widths: tuple[int, ...] = (2, 3, 5)
    filters_per_width: int = 16
    tempering: float = 0.5
    steps_per_check: int = 50
    patience: int = 5
    max_steps: int = 4000
    windows_per_step: int = 64
    learning_rate: float = 0.02
    seed: int = 0


class ByteNetwork:
    """A byte-level CNN with ``n_classes`` outputs. Weights are random until :meth:`fit` is called.

    All filters are stored in one matrix, with narrower filters zero-padded to the maximum width, so
    convolving a batch takes a single matrix multiplication.
    """

    def __init__(self, n_classes: int, design: NetworkConfig):
        self.design = design
        self._span = max(design.filter_widths)
        widths = np.repeat(design.filter_widths, design.filters_per_width)
        self._sees = (
            np.repeat(np.arange(self._span), design.embedding_size)[:, None] < widths
        )
        normal = np.random.default_rng(design.seed).standard_normal
        weights = {
            "embedding": normal((256, design.embedding_size)) / 2,
            "filters": normal(self._sees.shape)
            * self._sees
            / np.sqrt(widths * design.embedding_size),
            "filter_bias": np.zeros(len(widths)),
            "output": normal((len(widths), n_classes)) / len(widths),
            "output_bias": np.zeros(n_classes),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def windows(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return a lowercased byte window per start offset, padded past its end to cover the last filter position."""
        positions = starts[:, None] + np.arange(
            self.design.window_bytes + self._span - 1
        )
        return np.where(
            positions < ends[:, None],
            _LOWER_CASE[data.take(positions, mode="clip")],
            PADDING,
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        return self._classify(self._convolve(windows)[1].max(axis=0))[1]

    def fit(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        support: np.ndarray,
    ) -> float:
        """Minimise cross-entropy with Adam on windows sampled at random from the texts in ``data``.

        ``support`` holds the class counts in the full corpus. Temperature sampling oversamples rare languages. The
        output bias is then corrected to the true priors, so a rare misspelled label cannot outscore the correct one.
        Returns the accuracy on validation windows, or 0 if no class has enough texts to hold one out.
        """
        config = self.design
        rng = np.random.default_rng(self.design.seed)
        n_texts = np.bincount(labels)
        is_held_out = np.empty(len(labels), dtype=bool)
        index_in_class = concat_ranges(np.zeros_like(n_texts), n_texts)
        is_held_out[np.argsort(labels, kind="stable")] = (
            index_in_class % _VALIDATION_SHARE == _VALIDATION_SHARE // 2
        )
        sampling_weights = support**config.tempering

        def sample_batch(
            mask: np.ndarray, class_weights: np.ndarray, n_windows: int
        ) -> tuple[np.ndarray, np.ndarray]:
            """Sample labelled windows, truncating about half so that the model also learns short texts."""
            text_weights = mask * (class_weights / n_texts)[labels]
            text_idx = rng.choice(
                len(labels), n_windows, p=text_weights / text_weights.sum()
            )
            n_bytes = np.minimum(
                rng.integers(4, 2 * config.window_bytes, n_windows),
                np.diff(offsets)[text_idx],
            )
            starts = rng.integers(
                offsets[text_idx], offsets[text_idx + 1] - n_bytes, endpoint=True
            )
            return self.windows(data, starts, starts + n_bytes), labels[text_idx]

        val_batch = sample_batch(
            is_held_out if is_held_out.any() else ~is_held_out,
            sampling_weights,
            _VALIDATION_WINDOWS,
        )
        self._descend(
            lambda: sample_batch(
                ~is_held_out, sampling_weights, config.windows_per_step
            ),
            val_batch,
        )
        self.weights["output_bias"] += np.log(support / sampling_weights)
        if not is_held_out.any():
            return 0.0
        windows, true_labels = sample_batch(is_held_out, support, _VALIDATION_WINDOWS)
        return float(np.mean(self.probabilities(windows).argmax(axis=1) == true_labels))

    def loss(self, windows: np.ndarray, labels: np.ndarray) -> float:
        return -np.log(
            self.probabilities(windows)[np.arange(len(windows)), labels] + 1e-30
        ).mean()

    def _descend(
        self,
        sample_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
        val_batch: tuple[np.ndarray, ...],
    ) -> None:
        """Run Adam with early stopping on ``val_batch``, then restore the weights with the lowest validation loss."""
        config = self.design
        best_loss = math.inf
        best_weights = self.weights
        n_plateaus = 0
        exp_avg, exp_avg_sq = (
            {name: np.zeros_like(values) for name, values in self.weights.items()}
            for _ in range(2)
        )
        for step in range(1, config.max_steps + 1):
            for name, gradient in self.gradients(*sample_batch()).items():
                exp_avg[name] += 0.1 * (gradient - exp_avg[name])
                exp_avg_sq[name] += 0.001 * (gradient**2 - exp_avg_sq[name])
                denom = np.sqrt(exp_avg_sq[name] / (1 - 0.999**step)) + 1e-8
                self.weights[name] -= (
                    config.learning_rate
                    / 2**n_plateaus
                    * exp_avg[name]
                    / (1 - 0.9**step)
                    / denom
                )
            if step % config.steps_per_check == 0:
                loss = self.loss(*val_batch)
                n_plateaus += int(loss > best_loss - _MIN_IMPROVEMENT)
                if loss < best_loss:
                    best_loss = loss
                    best_weights = deepcopy(self.weights)
                if n_plateaus == config.patience:
                    break
        self.weights = best_weights

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the mean cross-entropy gradients. Max pooling backpropagates only through each filter's argmax."""
        patches, activations = self._convolve(windows)
        features, grad_logits = self._classify(activations.max(axis=0))
        max_positions = activations.argmax(axis=0)
        rows = np.arange(len(windows))
        grad_logits[rows, labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = grad_logits @ self.weights["output"].T * (features > 0)

        grad_embedding = np.zeros_like(self.weights["embedding"])
        byte_ids = sliding_window_view(windows, self._span, axis=1)[
            rows[:, None], max_positions
        ]
        np.add.at(
            grad_embedding,
            byte_ids,
            (grad_pooled[..., None] * self.weights["filters"].T).reshape(
                *byte_ids.shape, -1
            ),
        )
        return {
            "embedding": grad_embedding,
            "filters": np.einsum(
                "wfp,wf->pf", patches[max_positions, rows[:, None]], grad_pooled
            )
            * self._sees,
            "filter_bias": grad_pooled.sum(axis=0),
            "output": features.T @ grad_logits,
            "output_bias": grad_logits.sum(axis=0),
        }

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded input patches and the filter activations, both indexed by position and window."""
        dim = self.design.embedding_size
        embedded = (
            self.weights["embedding"].take(windows, axis=0).reshape(len(windows), -1)
        )
        patches = (
            sliding_window_view(embedded, self._span * dim, axis=1)[:, ::dim]
            .swapaxes(0, 1)
            .copy()
        )
        activations = patches.reshape(-1, self._span * dim) @ self.weights["filters"]
        return patches, activations.reshape(*patches.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.weights["filter_bias"], 0)
        logits = features @ self.weights["output"] + self.weights["output_bias"]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)
