"""A convolutional text classifier (Kim, 2014) over hashed word embeddings, in NumPy."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from sluicebox.llm.arrays import sigmoid

HASH_BUCKET_BITS = 20

_PADDING_INDEX = 1 << HASH_BUCKET_BITS
_WINDOWS_PER_BATCH = 1 << 15
_TEXTS_PER_BATCH = 32
_PRIOR_TEXTS = 10
_DENSE_LEARNING_RATE = 0.03
_EMBEDDING_LEARNING_RATE = 1


@dataclass(frozen=True)
class TextCNNConfig:
    dimensions: int = 8
    filter_widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    word_dropout: float = 0.1
    epochs: int = 4
    # Small datasets train for extra epochs to reach roughly this many updates.
    min_updates: int = 300


class TextCNN:
    """Binary text classifier: 1D convolution over embeddings, global max pooling and a logistic output layer.

    Each text has one row of hash bucket indices per word: one for the word and the rest for its stems, which generalize
    to unseen word forms. A row's embeddings are summed. Narrow filters are zero-padded to the maximum filter width.
    """

    def __init__(self, architecture: TextCNNConfig = TextCNNConfig()):
        self._architecture = architecture
        self._random = np.random.default_rng(0)
        self._span = np.arange(max(architecture.filter_widths))
        widths = np.repeat(architecture.filter_widths, architecture.filters_per_width)
        self._reach = (self._span < widths[:, None])[:, :, None]
        shape = (len(widths), len(self._span), architecture.dimensions)
        self.embeddings = np.zeros(
            (_PADDING_INDEX + 1, architecture.dimensions), np.float32
        )
        self.filters = (
            self._random.normal(0, 0.3, shape) * self._reach / widths[:, None, None]
        ).astype(np.float32)
        self.output = np.zeros(len(widths), np.float32)
        self.bias = np.zeros(1, np.float32)

    def probabilities(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        tables = [self.embeddings]
        pooled = np.array(
            [
                self._pool(_embed(self._strongest_windows(text, tables), tables))
                for text in texts
            ]
        )
        return sigmoid((pooled * self.output).sum(axis=1, dtype=np.float64) + self.bias)

    def fit(self, texts: Sequence[np.ndarray], labels: np.ndarray) -> None:
        """Minimize log loss, using AdaGrad for the dense weights and plain SGD for the embeddings.

        SGD barely updates the embedding of a word seen only once, which keeps the model from memorizing texts.
        """
        corrections = self._seed(texts, labels)
        dense_params = (self.filters, self.output, self.bias)
        accumulators = [np.full_like(weights, 1e-6) for weights in dense_params]
        learning_rates = (
            _DENSE_LEARNING_RATE,
            _DENSE_LEARNING_RATE,
            30 * _DENSE_LEARNING_RATE,
        )
        n_batches = -(-len(texts) // _TEXTS_PER_BATCH)
        for _ in range(
            max(self._architecture.epochs, self._architecture.min_updates // n_batches)
        ):
            for batch in np.array_split(
                self._random.permutation(len(texts)), n_batches
            ):
                batch_texts = [self._thin(texts[i]) for i in batch]
                windows, embedding_grads, dense_grads = self.gradients(
                    batch_texts, labels[batch], corrections
                )
                np.subtract.at(
                    self.embeddings,
                    windows,
                    _EMBEDDING_LEARNING_RATE * embedding_grads[..., None, :],
                )
                self.embeddings[_PADDING_INDEX] = 0
                for weights, accumulator, rate, grad in zip(
                    dense_params, accumulators, learning_rates, dense_grads
                ):
                    accumulator += grad**2
                    weights -= rate * grad / np.sqrt(accumulator)

    def gradients(
        self,
        texts: Sequence[np.ndarray],
        labels: np.ndarray,
        corrections: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray, tuple]:
        """Return the max-pooled windows and the mean loss gradients for their embeddings and the dense weights.

        `corrections` holds one table per class, which is added to the embeddings for texts of that class.
        """
        tables = [
            [self.embeddings] + ([] if corrections is None else [corrections[label]])
            for label in labels
        ]
        windows = np.array(list(map(self._strongest_windows, texts, tables)))
        inputs = np.array(list(map(_embed, windows, tables)))
        pooled = self._pool(inputs)
        errors = (
            (sigmoid(pooled @ self.output + self.bias) - labels) / len(texts)
        ).astype(np.float32)
        pooled_grads = np.outer(errors, self.output)[:, :, None, None]
        filter_grads = (pooled_grads * inputs).sum(axis=0) * self._reach
        return (
            windows,
            pooled_grads * self.filters,
            (filter_grads, errors @ pooled, errors.sum(keepdims=True)),
        )

    def _seed(self, texts: Sequence[np.ndarray], labels: np.ndarray) -> np.ndarray:
        """Initialize one embedding dimension per bucket to its smoothed log odds ratio, and one filter per dimension.

        Different features then tend to activate different filters, so they add up despite max pooling. Unseen buckets
        stay at zero. Returns the leave-one-out correction to the ratios for each class. Without it, every rare word
        would leak the label of its own text and the model would overfit to such words.
        """
        counts = np.zeros((2, len(self.embeddings)), np.int32)
        for text, label in zip(texts, labels):
            counts[label, text] += 1
        seen = np.flatnonzero(counts.any(axis=0))
        dimensions = self.embeddings.shape[1]
        class_priors = (np.bincount(labels, minlength=2) + 1) / (len(labels) + 2)

        def log_odds(held_out: tuple[int, int]) -> np.ndarray:
            negative, positive = np.log(
                np.maximum(counts[:, seen].T - held_out, 0) / class_priors
                + _PRIOR_TEXTS
            ).T
            return positive - negative

        ratios = log_odds((0, 0))
        corrections = np.zeros((2, *self.embeddings.shape), np.float32)
        corrections[:, seen, seen % dimensions] = (
            log_odds((1, 0)) - ratios,
            log_odds((0, 1)) - ratios,
        )
        self.embeddings[seen] = self._random.normal(0, 0.02, (len(seen), dimensions))
        self.embeddings[seen, seen % dimensions] = ratios
        identity_filters = self.filters[
            : min(dimensions, self._architecture.filters_per_width), 0
        ]
        identity_filters[:] = identity_filters / 10 + np.eye(*identity_filters.shape)
        return corrections

    def _thin(self, text: np.ndarray) -> np.ndarray:
        """Apply word dropout so the model learns more than just the strongest feature of each text."""
        return text[self._random.random(len(text)) >= self._architecture.word_dropout]

    def _pool(self, inputs: np.ndarray) -> np.ndarray:
        return (inputs * self.filters).sum(axis=(-2, -1))

    def _strongest_windows(
        self, text: np.ndarray, tables: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Return the word window with the highest activation for each filter. An all-padding window acts as a ReLU."""
        width = len(self._span)
        filters = self.filters.reshape(len(self.filters), -1)
        padding = np.full((width, text.shape[1]), _PADDING_INDEX)
        padded = np.concatenate((padding[1:], text, padding))
        best_start = np.zeros(len(filters), int)
        best_activation = np.full(len(filters), -np.inf)
        for batch_start in range(0, len(text) + width, _WINDOWS_PER_BATCH):
            vectors = _embed(
                padded[batch_start : batch_start + _WINDOWS_PER_BATCH + width - 1],
                tables,
            )
            n_windows = len(vectors) - width + 1
            activations = (
                filters
                @ np.hstack(
                    [vectors[offset : offset + n_windows] for offset in range(width)]
                ).T
            )
            starts = activations.argmax(axis=1)
            batch_max = activations[np.arange(len(filters)), starts]
            best_start = np.where(
                batch_max > best_activation, batch_start + starts, best_start
            )
            best_activation = np.maximum(batch_max, best_activation)
        return padded[best_start[:, None] + self._span]


def _embed(words: np.ndarray, tables: Sequence[np.ndarray]) -> np.ndarray:
    return sum(
        table.take(buckets, axis=0)
        for table in tables
        for buckets in np.moveaxis(words, -1, 0)
    )
