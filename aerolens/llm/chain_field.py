"""A binary linear-chain conditional random field (CRF), vectorised over batches of word sequences.

The score of a tag sequence is the sum of the emission scores of its tagged words, plus ``coupling`` for each adjacent
tagged pair. With two tags and untagged boundaries, this weight and the emission bias can express any transition matrix.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from aerolens.llm.arrays import (
    Terms,
    sliding_uint64,
    flat_bytes,
    hash_binary_values,
    mix64,
)

_PREFIX_BYTES = (4, 5, 6, 7, 8)
_SUFFIX_BYTES = (3,)
_FEATURE_BITS = 20
_MAX_EMISSION = 30.0

_LEARNING_RATE = 1.5
_INITIAL_BIAS = -9.0


def compute_cue_hashes(words: pa.Array) -> np.ndarray:
    """Hash each word and its prefixes, falling back to the word hash when the word is shorter than the prefix."""
    data, offsets = flat_bytes(words)
    word_hashes = hash_binary_values(words)
    head = sliding_uint64(data)[offsets[:-1]]
    lengths = np.diff(offsets)
    prefixes = [
        np.where(lengths >= size, mix64(head << 64 - 8 * size), word_hashes)
        for size in _PREFIX_BYTES
    ]
    return np.stack([word_hashes, *prefixes], axis=1)


def compute_marginals(
    emissions: np.ndarray, offsets: np.ndarray, coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward and return P(word is tagged) and P(word and its predecessor are both tagged)."""
    odds = np.exp(np.clip(emissions, -_MAX_EMISSION, _MAX_EMISSION))
    pair_factor = np.exp(coupling)
    has_prev = _has_predecessor(offsets)
    forward = _forward_odds(odds, has_prev[:-1], pair_factor)
    backward = _forward_odds(odds[::-1], has_prev[:0:-1], pair_factor)[::-1]
    tag_odds = forward * backward / odds
    prev_forward = np.roll(forward, 1) * has_prev[:-1]
    pair_odds = prev_forward * pair_factor * backward
    return tag_odds / (1 + tag_odds), pair_odds / (
        1 + prev_forward + backward + pair_odds
    )


@dataclass(frozen=True)
class ChainField:
    """A CRF over hashed word, prefix, suffix and neighbour features. The last two weights are bias and coupling."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls, batches: Sequence[tuple[Terms, np.ndarray]], epochs: int = 8
    ) -> "ChainField":
        """Maximise the conditional likelihood with AdaGrad. Each batch is ``(words, tags)``, with one tag per word."""
        model = cls(np.concatenate([np.zeros(1 << _FEATURE_BITS), [_INITIAL_BIAS, 0]]))
        grad_sq_sums = np.full(len(model.weights), 0.1)
        featurized = [
            (words, _feature_indices(words.distinct), tags) for words, tags in batches
        ]
        for words, features, tags in featurized * epochs:
            indices, gradient = model.gradient(words, features, tags)
            grad_sq_sums[indices] += gradient**2
            model.weights[indices] += (
                _LEARNING_RATE * gradient / np.sqrt(grad_sq_sums[indices])
            )
        return model

    def tag(self, words: Terms) -> np.ndarray:
        """Return the marginal probability that each word is tagged."""
        return self._marginals(words, _feature_indices(words.distinct))[0]

    def gradient(
        self, words: Terms, features: np.ndarray, tags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a batch's sparse gradient: weight indices and their observed minus expected feature counts."""
        tag_probs, pair_probs = self._marginals(words, features)
        error = tags - tag_probs
        has_prev = _has_predecessor(words.offsets)
        prev_grad, next_grad, word_grad = (
            np.bincount(words.codes, errors, len(features))
            for errors in (
                np.roll(error, -1) * has_prev[1:],
                np.roll(error, 1) * has_prev[:-1],
                error,
            )
        )
        feature_grads = np.column_stack(
            [prev_grad, next_grad, *[word_grad] * (features.shape[1] - 2)]
        )
        indices, inverse = np.unique(features, return_inverse=True)
        shared_grad = [
            error.sum(),
            np.count_nonzero(tags & np.roll(tags, 1) & has_prev[:-1])
            - pair_probs.sum(),
        ]
        return np.append(indices, [-2, -1]), np.append(
            np.bincount(inverse.ravel(), feature_grads.ravel()), shared_grad
        )

    def _marginals(
        self, words: Terms, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        weights = self.weights[features]
        has_prev = _has_predecessor(words.offsets)
        bias, coupling = self.weights[-2:]
        emissions = (bias + weights[:, 2:].sum(axis=1))[words.codes]
        emissions += np.roll(weights[words.codes, 0], 1) * has_prev[:-1]
        emissions += np.roll(weights[words.codes, 1], -1) * has_prev[1:]
        return compute_marginals(emissions, words.offsets, coupling)


def _feature_indices(words: pa.Array) -> np.ndarray:
    """Return each distinct word's weight indices: previous-word, next-word, then current-word features."""
    data, offsets = flat_bytes(words)
    cue_hashes = compute_cue_hashes(words)
    windows = sliding_uint64(data)
    lengths = np.diff(offsets)
    word_hashes = cue_hashes[:, 0]
    suffixes = [
        np.where(
            lengths >= size,
            ~mix64(windows[np.maximum(offsets[1:] - size, 0)] << 64 - 8 * size),
            word_hashes,
        )
        for size in _SUFFIX_BYTES
    ]
    hashes = np.column_stack(
        [mix64(word_hashes + 1), mix64(word_hashes + 2), cue_hashes, *suffixes]
    )
    return (hashes >> 64 - _FEATURE_BITS).astype(np.intp)


def _has_predecessor(offsets: np.ndarray) -> np.ndarray:
    """Return a mask of positions preceded by a word of the same sequence, with one extra entry past the end."""
    has_prev = np.ones(offsets[-1] + 1, bool)
    has_prev[offsets] = False
    return has_prev


def _forward_odds(
    odds: np.ndarray, has_prev: np.ndarray, pair_factor: float
) -> np.ndarray:
    """Compute ``x[t] = odds[t] * (1 + pair_factor * x[t-1]) / (1 + x[t-1])``, restarting from 0 in each sequence."""
    return _scan_mobius_maps(
        odds * pair_factor * has_prev, odds, has_prev.astype(float)
    )


def _scan_mobius_maps(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Compute ``x[t] = (a[t] * x[t-1] + b[t]) / (c[t] * x[t-1] + 1)`` with a prefix scan, starting from 0.

    Composing adjacent Möbius maps halves the problem at each level. Total work stays linear, and a long text needs
    O(log n) numpy calls instead of one per word.
    """
    if len(b) < 2:
        return b
    even = slice(0, len(b) - 1, 2)
    odd = slice(1, None, 2)
    scale = 1 / (c[odd] * b[even] + 1)
    values = np.empty_like(b)
    values[0] = b[0]
    values[odd] = _scan_mobius_maps(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd]) * scale,
        (c[odd] * a[even] + c[even]) * scale,
    )
    prev_values = values[1:-1:2]
    values[2::2] = (a[2::2] * prev_values + b[2::2]) / (c[2::2] * prev_values + 1)
    return values
