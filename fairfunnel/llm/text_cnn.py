"""A convolutional text classifier (Kim, 2014) over hashed word embeddings, in NumPy.

A word's vector is the sum of the hashed embeddings of the word and its byte prefixes, so that
inflected forms share parameters. Filters of several widths are convolved over the whole text, and their
max-pooled activations feed a logistic output layer.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fairfunnel.llm.arrays import lengths_to_offsets, concat_ranges
from fairfunnel.llm.words import NON_ALPHANUMERIC, hash_values, split_words

STEM_BYTES = (4, 6)
N_ROWS, DIMENSIONS = 1 << 19, 8
WIDTHS, FILTERS_PER_WIDTH = (1, 2, 3), 8
CHUNK_WORDS = 1 << 16

# Embedding row 0 is the padding vector and stays zero. Each text is right-padded so no window spans two texts.
_PADDING = max(WIDTHS) - 1
_BATCH_TEXTS, _MIN_STEPS = 32, 300
_LEARNING_RATE = 0.1
_EMBEDDING_LEARNING_RATE = 0.02


@dataclass(frozen=True)
class HashedTexts:
    """The embedding row indices of each word in a batch of texts, including the padding after each text."""

    rows: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "HashedTexts":
        words = split_words(pc.utf8_lower(texts), NON_ALPHANUMERIC)
        features = [
            words.vocabulary,
            *(pc.binary_slice(words.vocabulary, 0, n) for n in STEM_BYTES),
        ]
        hashes = np.stack(
            [hash_values(feature, seed) for seed, feature in enumerate(features)],
            axis=1,
        )
        bounds = lengths_to_offsets(np.diff(words.bounds) + _PADDING)
        rows = np.zeros((bounds[-1], len(features)), np.int32)
        rows[concat_ranges(bounds[:-1], np.diff(words.bounds))] = (
            1 + hashes % (N_ROWS - 1)
        ).astype(np.int32)[words.ids]
        return cls(rows, bounds)

    @classmethod
    def concatenate(cls, batches: list["HashedTexts"]) -> "HashedTexts":
        lengths = np.concatenate([np.diff(batch.bounds) for batch in batches])
        return cls(
            np.concatenate([batch.rows for batch in batches]),
            lengths_to_offsets(lengths),
        )

    def take(self, indices: np.ndarray) -> "HashedTexts":
        lengths = self.bounds[indices + 1] - self.bounds[indices]
        return HashedTexts(
            self.rows[concat_ranges(self.bounds[indices], lengths)],
            lengths_to_offsets(lengths),
        )


def _build_filter_mask() -> np.ndarray:
    """Return a mask, indexed by window offset and filter, that is 1 where the offset is within the filter's width."""
    return (
        np.arange(max(WIDTHS))[:, None] < np.repeat(WIDTHS, FILTERS_PER_WIDTH)
    ).astype(np.float32)[:, :, None]


@dataclass(frozen=True)
class TextCnn:
    """The model parameters. ``filters`` is indexed by window offset, filter and embedding dimension."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, texts: HashedTexts) -> np.ndarray:
        """Return the positive-class probability of each text. Long texts are max-pooled over overlapping chunks."""
        pooled = np.full(
            (len(self.filter_biases), len(texts.bounds) - 1),
            -np.inf,
            self.embeddings.dtype,
        )
        for start in range(0, len(texts.rows), CHUNK_WORDS):
            responses = self._convolve(
                texts.rows[start : start + CHUNK_WORDS + _PADDING]
            )[1][:, :CHUNK_WORDS]
            first, last = (
                np.searchsorted(
                    texts.bounds, [start, start + responses.shape[1] - 1], "right"
                )
                - 1
            )
            maxima = pooled[:, first : last + 1]
            np.maximum(
                maxima,
                np.maximum.reduceat(
                    responses, (texts.bounds[first : last + 1] - start).clip(0), 1
                ),
                maxima,
            )
        return self._classify(pooled)[1]

    def _convolve(self, word_rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the word vectors and each filter's response to the window starting at each word."""
        n_words = len(word_rows)
        vectors = np.zeros((n_words + _PADDING, DIMENSIONS), self.embeddings.dtype)
        for rows in word_rows.T:
            vectors[:n_words] += self.embeddings.take(rows, axis=0)
        return vectors, sum(
            kernel @ vectors[offset : offset + n_words].T
            for offset, kernel in enumerate(self.filters)
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled.T + self.filter_biases, 0)
        logits = hidden.astype(np.float64) @ self.weights + self.bias
        return hidden, 0.5 + 0.5 * np.tanh(logits / 2)

    def gradients(
        self, texts: HashedTexts, labels: np.ndarray
    ) -> tuple[np.ndarray, "TextCnn"]:
        """Return embedding row indices and the mean log loss gradient, whose ``embeddings`` cover only those rows.

        The gradient flows only through the window selected by max pooling.
        """
        vectors, responses = self._convolve(texts.rows)
        spans = zip(texts.bounds[:-1], texts.bounds[1:], strict=True)
        argmax_indices = np.array(
            [start + responses[:, start:stop].argmax(axis=1) for start, stop in spans]
        )
        hidden, scores = self._classify(
            np.take_along_axis(responses, argmax_indices.T, axis=1)
        )
        d_logits = (scores - labels) / len(labels)
        d_pooled = np.outer(d_logits, self.weights) * (hidden > 0)
        positions = argmax_indices + np.arange(max(WIDTHS))[:, None, None]
        rows, inverse = np.unique(
            np.pad(texts.rows, ((0, _PADDING), (0, 0)))[positions], return_inverse=True
        )
        d_embeddings = np.zeros((len(rows), DIMENSIONS))
        np.add.at(
            d_embeddings,
            inverse,
            (d_pooled[:, :, None] * self.filters[:, None])[..., None, :],
        )
        d_embeddings[rows == 0] = 0
        d_filters = (
            np.einsum("tf,ptfd->pfd", d_pooled, vectors[positions])
            * _build_filter_mask()
        )
        return rows, TextCnn(
            d_embeddings,
            d_filters,
            d_pooled.sum(axis=0),
            d_logits @ hidden,
            d_logits.sum(keepdims=True),
        )


def _estimate_label_lift(texts: HashedTexts, labels: np.ndarray) -> np.ndarray:
    """Conservatively estimate, per embedding row, how far the positive rate of its texts exceeds the base rate."""
    n_texts = np.zeros(N_ROWS)
    n_positive = np.zeros(N_ROWS)
    for start, stop, label in zip(
        texts.bounds[:-1], texts.bounds[1:], labels, strict=True
    ):
        rows = texts.rows[start : stop - _PADDING].ravel()
        n_texts[rows] += 1
        n_positive[rows] += label
    base_rate = np.average(labels, weights=np.diff(texts.bounds))
    excess = (
        n_positive
        - base_rate * n_texts
        - 3 * np.sqrt(n_texts * base_rate * (1 - base_rate))
    )
    return np.maximum(excess, 0) / (n_texts + 2) / (1 - base_rate)


def _initialize_model(
    texts: HashedTexts, labels: np.ndarray, rng: np.random.Generator
) -> TextCnn:
    """Initialize the parameters randomly, with the first embedding dimension set to the estimated label lift.

    Max pooling backpropagates to one window per filter. With a purely random initialization, that window would
    rarely contain one of the few predictive words in a long text, and the network would overfit.
    """
    n_filters = len(WIDTHS) * FILTERS_PER_WIDTH
    embeddings = 0.01 * rng.standard_normal((N_ROWS, DIMENSIONS), np.float32)
    embeddings[:, 0], embeddings[0] = _estimate_label_lift(texts, labels), 0
    filters = (
        0.1
        * rng.standard_normal((max(WIDTHS), n_filters, DIMENSIONS), np.float32)
        * _build_filter_mask()
    )
    filters[0, :, 0] += 1
    return TextCnn(
        embeddings,
        filters,
        np.zeros(n_filters, np.float32),
        np.full(n_filters, 0.1),
        np.array([-2.0]),
    )


def train(
    texts: HashedTexts, labels: np.ndarray, epochs: int = 3, seed: int = 0
) -> TextCnn:
    """Train the network with mini-batch AdaGrad. Labels must be 0 or 1, and both classes must be present."""
    rng = np.random.default_rng(seed)
    model = _initialize_model(texts, labels, rng)
    dense_params = ("filters", "filter_biases", "weights", "bias")
    accumulators = {
        name: np.full(getattr(model, name).shape, 1e-3) for name in dense_params
    }
    row_accumulators = np.full((N_ROWS, 1), 1e-3)
    for _ in range(max(epochs * len(labels) // _BATCH_TEXTS, _MIN_STEPS)):
        batch = rng.choice(len(labels), min(_BATCH_TEXTS, len(labels)), replace=False)
        rows, gradient = model.gradients(texts.take(batch), labels[batch])
        for name in dense_params:
            accumulators[name] += getattr(gradient, name) ** 2
            getattr(model, name)[...] -= (
                _LEARNING_RATE * getattr(gradient, name) / np.sqrt(accumulators[name])
            )
        row_accumulators[rows] += (gradient.embeddings**2).sum(axis=1, keepdims=True)
        model.embeddings[rows] -= (
            _EMBEDDING_LEARNING_RATE
            * gradient.embeddings
            / np.sqrt(row_accumulators[rows])
        )
    return model
