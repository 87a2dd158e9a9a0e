"""A convolutional text classifier in NumPy: hashed word embeddings, filters of several widths, max pooling."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from flowloom.llm.hashing import TokenizedTexts
from flowloom.llm.weak_supervision import sigmoid

BUCKETS = 1 << 22
EMBEDDING_DIM = 8
KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
_MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)
_CHUNK_WORDS = 1 << 14
# Number of negative and positive texts per mini-batch, regardless of the class distribution.
_BATCH_TEXTS = (12, 4)
_LEARNING_RATE = 0.4


@dataclass
class TextCnn:
    """Text CNN. Only ``buckets`` seen in training have an embedding; the rest map to the all-zero row 0.

    All filters span ``max(KERNEL_WIDTHS)`` words; narrower filters are zero-padded to that width.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return the positive-class probability for each text encoded by ``hash_words``."""
        pooled = np.array([self._pooled(words)[0] for words in texts])
        return sigmoid((pooled @ self.output + self.output_bias).astype(np.float64))

    def descend(
        self, texts: Sequence[np.ndarray], labels: np.ndarray, rate: float
    ) -> None:
        """Take one gradient descent step on the log loss. Gradients flow only to each filter's argmax window."""
        pooled, embedding_ids = map(
            np.array, zip(*map(self._pooled, texts), strict=True)
        )
        logit_grads = (sigmoid(pooled @ self.output + self.output_bias) - labels) * (
            rate / len(texts)
        )
        conv_grads = logit_grads[:, None] * self.output * (pooled > 0)
        windows = self.embeddings[embedding_ids].sum(axis=3)
        np.subtract.at(
            self.embeddings,
            embedding_ids,
            (conv_grads[:, :, None, None] * self.filters)[:, :, :, None],
        )
        self.embeddings[0] = 0
        self.filters -= np.einsum("tf,tfwd->fwd", conv_grads, windows) * _width_mask()
        self.filter_bias -= conv_grads.sum(axis=0)
        self.output -= logit_grads @ pooled
        self.output_bias -= logit_grads.sum()

    def _pooled(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's maximum ReLU activation over the text and the embedding IDs of that window."""
        embedding_ids = np.zeros((len(words) + _MAX_KERNEL_WIDTH, 2), np.int32)
        embedding_ids[: len(words)] = self.buckets[words]
        running_max = np.full(len(self.filters), -np.inf, np.float32)
        positions = np.zeros(len(self.filters), np.int64)
        for start in range(0, len(words) + 1, _CHUNK_WORDS):
            chunk = embedding_ids[start : start + _CHUNK_WORDS + _MAX_KERNEL_WIDTH - 1]
            vectors = self.embeddings.take(chunk[:, 0], axis=0) + self.embeddings.take(
                chunk[:, 1], axis=0
            )
            windows = np.hstack(
                [
                    vectors[shift : len(vectors) - _MAX_KERNEL_WIDTH + 1 + shift]
                    for shift in range(_MAX_KERNEL_WIDTH)
                ]
            )
            feature_maps = self.filters.reshape(len(self.filters), -1) @ windows.T
            chunk_argmax = feature_maps.argmax(axis=1)
            chunk_max = feature_maps[np.arange(len(chunk_argmax)), chunk_argmax]
            positions = np.where(
                chunk_max > running_max, start + chunk_argmax, positions
            )
            running_max = np.maximum(chunk_max, running_max)
        return (
            np.maximum(running_max + self.filter_bias, 0),
            embedding_ids[positions[:, None] + np.arange(_MAX_KERNEL_WIDTH)],
        )


def hash_words(texts: Sequence[str]) -> list[np.ndarray]:
    """Hash each text into two buckets per word: one for the word and one for its stem, shared across inflections."""
    tokens = TokenizedTexts(texts)
    buckets = (
        np.column_stack([tokens.hashes(), tokens.stem_hashes()]) % BUCKETS
    ).astype(np.int32)
    return [buckets[start:end] for start, end in pairwise(tokens.bounds)]


def train_network(
    texts: Sequence[np.ndarray], labels: np.ndarray, steps: int, seed: int
) -> TextCnn:
    """Train a network with stochastic gradient descent. If either class is missing, it predicts a constant."""
    rng = np.random.default_rng(seed)
    network = _init_network(texts, labels, rng)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, class_indices)):
        network.output[:] = 0
        network.output_bias[:] = math.log(
            (len(class_indices[1]) + 0.5) / (len(class_indices[0]) + 1)
        )
        return network
    for step in range(steps):
        batch = np.concatenate(list(map(rng.choice, class_indices, _BATCH_TEXTS)))
        network.descend(
            [texts[index] for index in batch],
            labels[batch],
            _LEARNING_RATE * (1 - step / steps),
        )
    return network


def _init_network(
    texts: Sequence[np.ndarray], labels: np.ndarray, rng: np.random.Generator
) -> TextCnn:
    """Initialise the network, setting one random dimension of each embedding to its bucket's positive-class evidence.

    Max pooling only updates the windows with the highest activation. With random initialisation these rarely
    contain the few discriminative words of a long text, so the network overfits.
    """
    buckets_per_text = [np.unique(words) for words in texts]
    doc_freq = np.zeros((2, BUCKETS), np.int32)
    for buckets, label in zip(buckets_per_text, labels, strict=True):
        doc_freq[label, buckets] += 1
    vocab = np.flatnonzero(doc_freq[0] + doc_freq[1] > 1)
    counts = doc_freq[:, vocab] + 0.5
    rates = counts / (np.bincount(labels, minlength=2)[:, None] + 1)
    evidence = np.maximum(
        np.log(rates[1] / rates[0]) - 2 * np.sqrt((1 / counts).sum(axis=0)), 0
    )

    embedding_ids = np.zeros(BUCKETS, np.int32)
    embedding_ids[vocab] = np.arange(1, len(vocab) + 1)
    embeddings = np.zeros((len(vocab) + 1, EMBEDDING_DIM), np.float32)
    embeddings[embedding_ids[vocab], rng.integers(EMBEDDING_DIM, size=len(vocab))] = (
        evidence / 2
    )
    n_filters = len(KERNEL_WIDTHS) * FILTERS_PER_WIDTH
    basis = np.eye(EMBEDDING_DIM)[np.arange(n_filters) % EMBEDDING_DIM, None]
    filters = (
        (basis + rng.normal(0, 0.1, (n_filters, _MAX_KERNEL_WIDTH, EMBEDDING_DIM)))
        * _width_mask()
    ).astype(np.float32)
    return TextCnn(
        embedding_ids,
        embeddings,
        filters,
        np.zeros(n_filters),
        np.full(n_filters, 0.1),
        np.full(1, -1.0),
    )


def _width_mask() -> np.ndarray:
    return (
        np.arange(_MAX_KERNEL_WIDTH)
        < np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)[:, None]
    )[:, :, None]
