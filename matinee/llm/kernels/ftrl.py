"""Logistic regression on hashed word features, trained with FTRL-Proximal (McMahan et al. 2013)."""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from matinee.llm.kernels import texts as text_kernel
from matinee.llm.kernels.texts import (
    Words,
    tokenize_alphanumeric,
    changes,
    distinct,
    hash_ngrams,
    lookup_sorted,
    might_contain,
    iter_text_slices,
)

# Unigrams, bigrams and skip-bigrams, as (size, stride).
NGRAM_SPECS = ((1, 1), (2, 1), (2, 2))
# Prefixes of these lengths are also hashed as words, so that inflected forms share features.
STEM_LENGTHS = (4, 6)


class FtrlConfig(NamedTuple):
    """FTRL hyperparameters. The per-coordinate learning rate is ``alpha / (beta + norm of past gradients)``.

    ``l1`` and ``l2`` are relative to the loss of one epoch, so the penalties scale with the epoch number.
    """

    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 0.1
    l2: float = 0.001
    epochs: int = 6
    seed: int = 42


def _hash_ngram_features(
    words: Words, hashes: np.ndarray
) -> list[tuple[np.ndarray, int]]:
    """For each feature type, return its hash at every word position and its lookahead in words."""
    grams = [
        (hash_ngrams(hashes, *spec), (spec[0] - 1) * spec[1]) for spec in NGRAM_SPECS
    ]
    grams += [
        (hash_ngrams(stems, 1), 0)
        for stems in text_kernel.hash_stems(words, STEM_LENGTHS)
    ]
    return [(values.astype(np.uint32), lookahead) for values, lookahead in grams]


def _length_normalized_value(n_words: int) -> float:
    return (100 / max(10, n_words)) ** 0.25


def _extract_long_text_features(text: pa.Array) -> tuple[np.ndarray, float]:
    part_features = []
    n_words = 0
    overlap = max((size - 1) * stride for size, stride in NGRAM_SPECS)
    for words, hashes in text_kernel.iter_words_by_part(
        text, tokenize_alphanumeric, overlap
    ):
        part_features.append(
            distinct([values for values, _ in _hash_ngram_features(words, hashes)])
        )
        n_words += len(words.hashes)
    return distinct(part_features), _length_normalized_value(n_words)


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, float]]:
    """Yield each text's distinct 32-bit feature hashes and their shared feature value.

    The value is 1 at 100 words and decays slowly with length, since longer texts contain more features by chance.
    """
    for batch in iter_text_slices(texts):
        if text_kernel.is_oversized_slice(batch):
            yield _extract_long_text_features(batch)
            continue
        words = tokenize_alphanumeric(batch)
        grams = _hash_ngram_features(words, words.hashes)
        for start, end in pairwise(words.offsets.tolist()):
            yield distinct(
                [
                    values[start : max(start, end - lookahead)]
                    for values, lookahead in grams
                ]
            ), _length_normalized_value(end - start)


def _log_count_ratios(
    rows: list[np.ndarray], labels: np.ndarray, n_features: int
) -> np.ndarray:
    """Return each feature's absolute log-count ratio between the two classes (Wang and Manning 2012)."""
    counts = np.zeros((2, n_features), np.int32)
    for row, label in zip(rows, labels):
        counts[label, row] += 1
    class_share = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    return np.abs(
        np.log((counts[1] / class_share[1] + 2) / (counts[0] / class_share[0] + 2))
    )


def proximal_weights(
    z: np.ndarray, norms: np.ndarray, config: FtrlConfig, epoch: int
) -> np.ndarray:
    """Compute the closed-form weights, which are zero where the adjusted gradient sum ``z`` is within the L1 penalty."""
    thresholded = z - np.clip(z, -config.l1 * epoch, config.l1 * epoch)
    return -thresholded / ((config.beta + norms) / config.alpha + config.l2 * epoch)


def fit(
    texts: pa.Array, labels: np.ndarray, config: FtrlConfig
) -> tuple[np.ndarray, np.ndarray, float]:
    """Train the model and return the features with non-zero weights, their weights, and the intercept.

    Only features that occur in at least two texts are used. Each is scaled by its log-count ratio, so that
    the L1 penalty removes the uninformative ones first; the returned weights include that scale.
    """
    rows, values = map(list, zip(*features(texts)))
    vocabulary = np.concatenate(rows)
    vocabulary.sort()
    vocabulary = vocabulary[~changes(vocabulary)]
    vocabulary = vocabulary[changes(vocabulary)]
    for index, row in enumerate(rows):
        rows[index] = lookup_sorted(vocabulary, row)[1].astype(np.int32)
    scales = _log_count_ratios(rows, labels, len(vocabulary)) / 3
    z, norms = np.zeros((2, len(vocabulary)))
    intercept = math.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    intercept_norm = 0.0
    rng = np.random.default_rng(config.seed)
    for epoch in range(1, config.epochs + 1):
        for index in rng.permutation(len(rows)):
            row = rows[index].astype(np.int64)
            inputs = scales[row] * values[index]
            old_z = z[row]
            old_norms = norms[row]
            weights = proximal_weights(old_z, old_norms, config, epoch)
            error = stable_sigmoid(weights @ inputs + intercept) - labels[index]
            norms[row] = new_norms = np.sqrt(old_norms**2 + (error * inputs) ** 2)
            z[row] = (
                old_z
                + error * inputs
                - (new_norms - old_norms) / config.alpha * weights
            )
            intercept_norm = math.hypot(intercept_norm, error)
            intercept -= config.alpha / (config.beta + intercept_norm) * error
    weights = proximal_weights(z, norms, config, config.epochs) * scales
    return vocabulary[weights != 0], weights[weights != 0], float(intercept)


def stable_sigmoid(margin):
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -margin))


def score(
    texts: pa.Array,
    presence_table: np.ndarray,
    vocabulary: np.ndarray,
    weights: np.ndarray,
    intercept: float,
) -> np.ndarray:
    """Return each text's probability of label 1. ``presence_table`` is built from the sorted ``vocabulary``."""
    prefiltered = (
        (row[might_contain(presence_table, row)], value)
        for row, value in features(texts)
    )
    margins = (
        value * weights[lookup_sorted(vocabulary, row)[1]].sum()
        for row, value in prefiltered
    )
    return stable_sigmoid(np.fromiter(margins, float) + intercept)
