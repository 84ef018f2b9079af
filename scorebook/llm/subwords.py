"""A text classifier over averaged subword embeddings (Joulin et al., 2017; Bojanowski et al., 2017).

Each word and its character n-grams are hashed into one embedding table. A text is represented by the
mean of its subword embeddings, which a linear softmax layer maps to class probabilities. An unseen
misspelling still shares most of its n-grams, and therefore their embeddings, with the correct word.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scorebook.llm.arrays import (
    binary_parts,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from scorebook.llm.words import Words, iter_text_slices


@dataclass(frozen=True)
class SubwordSettings:
    """Model and training hyperparameters.

    Of the ``2 ** hash_bits`` hashed subwords, the ``trained_subwords`` most discriminative get their own
    embedding; the rest contribute zero vectors to the mean. Each text is also padded with
    ``blank_subwords`` zero vectors so that one unusual word cannot dominate a very short text.
    """

    gram_lengths: tuple[int, ...] = (3, 4, 5, 6)
    hash_bits: int = 21
    trained_subwords: int = 4096
    blank_subwords: int = 300
    dimensions: int = 16
    embedding_scale: float = 300.0
    steps: int = 150
    learning_rate: float = 0.1
    weight_decay: float = 1e-5
    seed: int = 0


class SubwordBags(NamedTuple):
    """Bags of subwords for a batch of texts: the words of each text and the subwords of each distinct word."""

    word_counts: np.ndarray
    words: np.ndarray
    subword_counts: np.ndarray
    subwords: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, settings: SubwordSettings) -> Self:
        """Hash the subwords of each full text, ignoring case and punctuation around words."""
        tokens = Words.of(texts)
        vocabulary, word_ids = tokens.distinct()
        normalized = pc.utf8_trim(
            pc.utf8_lower(vocabulary.cast(pa.string())), string.punctuation + " "
        )
        delimited = pc.binary_join_element_wise("<", normalized, ">", "")
        lengths = pc.utf8_length(delimited).to_numpy()
        code_points = np.frombuffer(
            binary_parts(delimited)[0].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        char_positions = concat_ranges(0, lengths)
        remaining_chars = np.repeat(lengths, lengths) - char_positions

        # One row per character: hashes of the n-grams starting there, plus the whole word at its first character.
        hashes = np.zeros((len(code_points), len(settings.gram_lengths) + 1), np.uint32)
        rolling_hash = np.zeros_like(code_points)
        for length in range(1, max(settings.gram_lengths) + 1):
            rolling_hash = (
                rolling_hash ^ (rolling_hash >> 15) ^ np.roll(code_points, 1 - length)
            ) * np.uint32(0x9E3779B1)
            if length in settings.gram_lengths:
                hashes[:, settings.gram_lengths.index(length)] = rolling_hash
        starts = lengths_to_offsets(lengths)[:-1]
        hashes[starts, -1] = (
            np.add.reduceat(
                mix64(code_points + (char_positions.astype(np.uint64) << 32)), starts
            )
            >> 32
        )
        is_valid = np.column_stack(
            [
                *(remaining_chars >= length for length in settings.gram_lengths),
                char_positions == 0,
            ]
        )
        counts = 1 + sum(
            np.maximum(lengths - length + 1, 0) for length in settings.gram_lengths
        )
        return cls(
            tokens.counts,
            word_ids,
            counts,
            hashes[is_valid] >> (32 - settings.hash_bits),
        )

    def total_per_text(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, which has one entry per distinct word, over the words of each text."""
        return np.bincount(
            lengths_to_segment_ids(self.word_counts),
            word_values[self.words],
            len(self.word_counts),
        )

    def word_uses(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, word id and occurrence count of each distinct (text, word) pair."""
        vocab_size = max(len(self.subword_counts), 1)
        pair_keys, term_counts = np.unique(
            lengths_to_segment_ids(self.word_counts) * vocab_size + self.words,
            return_counts=True,
        )
        return pair_keys // vocab_size, pair_keys % vocab_size, term_counts


@dataclass(frozen=True)
class SubwordClassifier:
    """A trained binary classifier: the hashed ``subwords``, their ``embeddings`` and the softmax layer."""

    settings: SubwordSettings
    subwords: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        settings: SubwordSettings = SubwordSettings(),
    ) -> Self:
        """Jointly train the embeddings and softmax layer on texts labelled 0 or 1.

        If either class has no examples, training is skipped and the model predicts the smoothed
        prior of class 1, which is below 0.5 unless an example has that class.
        """
        if len(np.unique(labels)) < 2:
            log_prior = np.log(np.bincount(labels, minlength=2) + [1.0, 0.5])
            dim = settings.dimensions
            return cls(
                settings,
                np.empty(0, np.int64),
                np.empty((0, dim)),
                np.zeros((dim, 2)),
                log_prior,
            )
        subwords, feature_scores = _select_discriminative_subwords(
            texts, labels, settings
        )
        frequencies = _compute_subword_frequencies(texts, subwords, settings)
        return cls(
            settings,
            subwords,
            *_train_with_adam(frequencies, labels, feature_scores, settings)
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of class 1 for each full text, independent of the other texts in the batch."""
        # Mean pooling and the output layer are both linear, so each embedding only needs to be projected once.
        subword_logits = np.zeros(1 << self.settings.hash_bits, np.float32)
        subword_logits[self.subwords] = self.embeddings @ (
            self.weights[:, 1] - self.weights[:, 0]
        )
        margins = np.full(len(texts), self.bias[1] - self.bias[0])
        for row_slice, bags in _iter_subword_bags(texts, self.settings):
            word_logits = np.add.reduceat(
                subword_logits[bags.subwords],
                lengths_to_offsets(bags.subword_counts)[:-1],
            )
            bag_sizes = (
                bags.total_per_text(bags.subword_counts) + self.settings.blank_subwords
            )
            margins[row_slice] += bags.total_per_text(word_logits) / np.maximum(
                bag_sizes, 1
            )
        return _sigmoid(margins)


class _SubwordFrequencies(NamedTuple):
    """A sparse COO matrix, sorted by text, of each trained subword's weight in a text's mean embedding."""

    text: np.ndarray
    subword: np.ndarray
    share: np.ndarray


def _iter_subword_bags(
    texts: pa.Array, settings: SubwordSettings
) -> Iterator[tuple[slice, SubwordBags]]:
    return (
        (row_slice, SubwordBags.of(texts[row_slice], settings))
        for row_slice in iter_text_slices(texts)
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the two-class softmax probability from the difference between the logits."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _select_discriminative_subwords(
    texts: pa.Array, labels: np.ndarray, settings: SubwordSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Select the subwords to train, each scored by a shrinkage estimate of its log rate ratio between classes."""
    counts = np.zeros((2, 1 << settings.hash_bits), np.float32)
    for row_slice, bags in _iter_subword_bags(texts, settings):
        text_indices, word_ids, _ = bags.word_uses()
        for label in (0, 1):
            doc_frequencies = np.bincount(
                word_ids[labels[row_slice][text_indices] == label],
                minlength=len(bags.subword_counts),
            )
            counts[label] += np.bincount(
                bags.subwords,
                np.repeat(doc_frequencies, bags.subword_counts),
                counts.shape[1],
            )
    observed_subwords = np.flatnonzero(counts.any(axis=0))
    totals = counts.sum(axis=1, keepdims=True) + 1
    smoothed = counts[:, observed_subwords] + 2 * totals / totals.sum()
    log_ratio = np.abs(np.diff(np.log(smoothed / totals), axis=0)[0])
    expected = smoothed.sum(axis=0) * totals / totals.sum()
    g_statistic = 2 * (smoothed * np.log(smoothed / expected)).sum(axis=0)
    feature_scores = (
        log_ratio * g_statistic / (g_statistic + 2 * np.log(len(observed_subwords) + 2))
    )
    top_indices = np.argsort(-feature_scores, kind="stable")[
        : settings.trained_subwords
    ]
    return observed_subwords[top_indices], feature_scores[top_indices]


def _compute_subword_frequencies(
    texts: pa.Array, subwords: np.ndarray, settings: SubwordSettings
) -> _SubwordFrequencies:
    feature_index = np.full(1 << settings.hash_bits, -1, np.int32)
    feature_index[subwords] = np.arange(len(subwords))
    num_features, chunks = max(len(subwords), 1), []
    for row_slice, bags in _iter_subword_bags(texts, settings):
        feature_ids = feature_index[bags.subwords]
        counts = np.add.reduceat(
            feature_ids >= 0, lengths_to_offsets(bags.subword_counts)[:-1]
        )
        text_indices, word_ids, term_counts = bags.word_uses()
        columns = feature_ids[feature_ids >= 0][
            concat_ranges(lengths_to_offsets(counts)[word_ids], counts[word_ids])
        ]
        flat_indices, inverse = np.unique(
            np.repeat(text_indices, counts[word_ids]) * num_features + columns,
            return_inverse=True,
        )
        bag_sizes = bags.total_per_text(bags.subword_counts) + settings.blank_subwords
        frequencies = (
            np.bincount(inverse, np.repeat(term_counts, counts[word_ids]))
            / bag_sizes[flat_indices // num_features]
        )
        chunks.append(
            (
                row_slice.start + flat_indices // num_features,
                flat_indices % num_features,
                frequencies,
            )
        )
    return _SubwordFrequencies(*map(np.concatenate, zip(*chunks)))


def _train_with_adam(
    frequencies: _SubwordFrequencies,
    labels: np.ndarray,
    feature_scores: np.ndarray,
    settings: SubwordSettings,
) -> list[np.ndarray]:
    """Minimise the class-balanced cross-entropy with Adam, and return embeddings, weights and bias.

    Each embedding is scaled by a factor that grows with its subword's feature score, so weight decay
    penalises the least discriminative subwords most.
    """
    rng = np.random.default_rng(settings.seed)
    scale = (
        settings.embedding_scale
        * (feature_scores[:, None] / feature_scores.max(initial=1e-9)) ** 2
    )
    vectors = rng.normal(0, 0.01, (len(feature_scores), settings.dimensions))
    weights = rng.normal(0, 0.1, (settings.dimensions, 2))
    bias = np.zeros(2)
    parameters = (vectors, weights, bias)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    sample_weights = 0.5 / np.bincount(labels)[labels]
    class_signs = np.array([-1.0, 1.0])
    for step in range(1, settings.steps + 1):
        subword_logits = (scale * vectors) @ weights @ class_signs
        margins = (
            np.bincount(
                frequencies.text,
                frequencies.share * subword_logits[frequencies.subword],
                len(labels),
            )
            + bias @ class_signs
        )
        errors = sample_weights * (_sigmoid(margins) - labels)
        subword_gradients = (
            scale
            * np.bincount(
                frequencies.subword,
                frequencies.share * errors[frequencies.text],
                len(scale),
            )[:, None]
            * class_signs
        )
        gradients = (
            subword_gradients @ weights.T + settings.weight_decay * vectors,
            vectors.T @ subword_gradients + settings.weight_decay * weights,
            errors.sum() * class_signs,
        )
        for param, gradient, first_moment, second_moment in zip(
            parameters, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.05 * (gradient**2 - second_moment)
            param -= (
                settings.learning_rate
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
            )
    return [scale * vectors, weights, bias]
