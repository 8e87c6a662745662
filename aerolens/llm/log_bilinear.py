"""A log-bilinear language model (Mnih and Hinton, 2007), trained by noise-contrastive estimation (Mnih and Teh, 2012).

The predicted vector is the sum of the context embeddings, each multiplied by a position-specific matrix. A token's
score is the dot product of that vector with its output embedding, plus its unigram log-probability, so an untrained
model is equivalent to the unigram model.

The softmax is factored into a class and a token within that class, so exact normalisation takes about
``2 * sqrt(vocabulary size)`` dot products per token.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from aerolens.llm.arrays import offsets_to_segment_ids, run_offsets

_NOISE_SAMPLES = 8
_LEARNING_RATE = 0.3
_TOKENS_PER_MATMUL = 2**10

# Initial and maximum mini-batch size, in tokens per class.
_FIRST_STEP, _LARGEST_STEP = 8, 256


@dataclass(frozen=True)
class Architecture:
    """Model hyperparameters: number of classes, tokens per class, context length and embedding size."""

    classes: int = 128
    class_size: int = 128
    context: int = 3
    dimensions: int = 16

    @property
    def tokens(self) -> int:
        """The vocabulary size, also used as the padding id for context positions before the start of a text."""
        return self.classes * self.class_size


class LogBilinear:
    """A log-bilinear model over tokens with unigram ``counts``. ``state`` has two rows: weights and AdaGrad sums."""

    def __init__(
        self, shape: Architecture, counts: np.ndarray, state: np.ndarray | None = None
    ):
        self.shape = shape
        counts_by_class = counts.reshape(shape.classes, shape.class_size).astype(float)
        class_probs = counts_by_class.sum(axis=1) / counts_by_class.sum()
        token_probs = counts_by_class / counts_by_class.sum(axis=1, keepdims=True)
        self._class_noise = np.cumsum(class_probs)
        self._token_noise = np.cumsum(token_probs, axis=1)
        self._unigram = np.log(np.append(token_probs, class_probs)).astype(np.float32)

        # Each output row holds a token or class embedding, followed by its bias.
        dim = shape.dimensions
        layout = [
            (shape.tokens + 1, dim),
            (shape.context * dim, dim),
            (shape.tokens + shape.classes, dim + 1),
        ]
        self.state = self._initial_state(layout) if state is None else state
        views = np.split(
            self.state,
            np.cumsum([rows * columns for rows, columns in layout[:-1]]),
            axis=1,
        )
        self._inputs, self._positions, self._outputs = (
            view.reshape(2, *dims) for view, dims in zip(views, layout)
        )
        self._step_tokens = _FIRST_STEP * shape.classes

    def train(
        self, tokens: np.ndarray, offsets: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Train for one shuffled epoch. Mini-batches start small so that small datasets still get many updates."""
        contexts = self._contexts(tokens, offsets)
        remaining = rng.permutation(len(tokens))
        while len(remaining):
            batch_indices = remaining[: self._step_tokens]
            remaining = remaining[self._step_tokens :]
            batch_indices = batch_indices[self._class_order(tokens[batch_indices])]
            self._step(contexts.take(batch_indices, axis=0), tokens[batch_indices], rng)
            self._step_tokens = min(
                self._step_tokens + self._step_tokens // 16,
                _LARGEST_STEP * self.shape.classes,
            )

    def log_probabilities(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the normalised natural log-probability of each token given its preceding context."""
        contexts = self._contexts(tokens, offsets)
        order = self._class_order(tokens)
        log_probs = np.empty(len(tokens))
        size = self.shape.class_size
        outputs = self._outputs[0].copy()
        outputs[:, -1] += self._unigram
        for class_id, chunk in self._class_runs(tokens[order]):
            rows = order[chunk]
            _, predicted = self._predict(contexts.take(rows, axis=0))
            class_logp = _log_softmax(
                outputs[self.shape.tokens :] @ predicted.T, class_id
            )
            token_logp = _log_softmax(
                outputs[class_id * size : (class_id + 1) * size] @ predicted.T,
                tokens[rows] % size,
            )
            log_probs[rows] = class_logp + token_logp
        return log_probs

    def _step(
        self, contexts: np.ndarray, tokens: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one NCE update of target classes and tokens against unigram noise. ``tokens`` must be sorted by class."""
        embeddings, predicted = self._predict(contexts)
        outputs = self._outputs[0]
        size = self.shape.class_size
        targets = outputs.take(tokens, axis=0)
        errors = (
            1 - _data_probability(np.einsum("ij,ij->i", predicted, targets))[:, None]
        )
        predicted_grad = errors * targets
        output_grad = _scatter_add_rows(tokens, errors * predicted, len(outputs))
        for class_id, chunk in self._class_runs(tokens):
            # Tokens in a chunk share their class and noise samples, so each gradient is a single matrix product.
            class_draws, token_draws = _sample_stratified(rng)
            class_rows = self.shape.tokens + np.append(
                class_id, self._class_noise[:-1].searchsorted(class_draws)
            )
            rows = np.append(
                class_rows,
                class_id * size
                + self._token_noise[class_id, :-1].searchsorted(token_draws),
            )
            errors = -_data_probability(outputs[rows] @ predicted[chunk].T)
            errors[0] += 1
            predicted_grad[chunk] += errors.T @ outputs[rows]
            np.add.at(output_grad, rows, errors @ predicted[chunk])
        predicted_grad = predicted_grad[:, :-1]
        input_grad = (predicted_grad @ self._positions[0].T).reshape(
            -1, self.shape.dimensions
        )
        _adagrad_step(
            self._inputs,
            _scatter_add_rows(contexts.ravel(), input_grad, self.shape.tokens + 1),
            _LEARNING_RATE,
        )
        _adagrad_step(
            self._positions,
            embeddings.T @ predicted_grad,
            _LEARNING_RATE / self.shape.dimensions,
        )
        _adagrad_step(self._outputs, output_grad, _LEARNING_RATE)

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated context embeddings, and the predicted vectors with a trailing 1 for the bias."""
        embeddings = self._inputs[0].take(contexts, axis=0).reshape(len(contexts), -1)
        predicted = np.ones((len(contexts), self.shape.dimensions + 1), np.float32)
        predicted[:, :-1] = embeddings @ self._positions[0]
        return embeddings, predicted

    def _contexts(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        positions = np.arange(len(tokens)) - offsets[offsets_to_segment_ids(offsets)]
        lags = range(1, self.shape.context + 1)
        return np.column_stack(
            [
                np.where(positions >= lag, np.roll(tokens, lag), self.shape.tokens)
                for lag in lags
            ]
        )

    def _class_order(self, tokens: np.ndarray) -> np.ndarray:
        return np.argsort(
            (tokens // self.shape.class_size).astype(np.uint16), kind="stable"
        )

    def _class_runs(self, sorted_tokens: np.ndarray) -> Iterator[tuple[int, slice]]:
        """Yield ``(class_id, slice)`` for single-class chunks of ``sorted_tokens`` sized to fit the CPU cache."""
        class_ids = sorted_tokens // self.shape.class_size
        offsets = run_offsets(class_ids).tolist()
        for run_start, run_end in zip(offsets, offsets[1:]):
            for start in range(run_start, run_end, _TOKENS_PER_MATMUL):
                yield int(class_ids[run_start]), slice(
                    start, min(start + _TOKENS_PER_MATMUL, run_end)
                )

    def _initial_state(self, layout: list[tuple[int, int]]) -> np.ndarray:
        inputs = np.random.default_rng(0).normal(scale=0.1, size=layout[0])
        positions = np.tile(
            np.eye(self.shape.dimensions) / self.shape.context, (self.shape.context, 1)
        )
        weights = np.concatenate([inputs, positions, np.zeros(layout[2])], axis=None)
        return np.stack([weights, np.ones_like(weights)]).astype(np.float32)


def _sample_stratified(rng: np.random.Generator) -> np.ndarray:
    """Draw two rows of stratified samples, each with one value per equal-width interval of [0, 1).

    Sampling error does not average out when many tokens share noise, and independent draws often miss a frequent token.
    """
    return (
        np.arange(_NOISE_SAMPLES) + rng.random((2, _NOISE_SAMPLES))
    ) / _NOISE_SAMPLES


def _data_probability(scores: np.ndarray) -> np.ndarray:
    """Return the probability that a sample comes from the data rather than the noise. The unigram terms cancel."""
    return 0.5 + 0.5 * np.tanh((scores - np.float32(np.log(_NOISE_SAMPLES))) / 2)


def _log_softmax(logits: np.ndarray, target: int | np.ndarray) -> np.ndarray:
    """Return the log-probability of the ``target`` row for each column of ``logits``."""
    logits -= logits.max(axis=0)
    target_logits = logits[target, np.arange(logits.shape[1])]
    return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))


def _scatter_add_rows(
    indices: np.ndarray, updates: np.ndarray, n_rows: int
) -> np.ndarray:
    """Sum the rows of ``updates`` at their ``indices`` into a new matrix with ``n_rows`` rows."""
    indices = indices.astype(np.intp)
    return np.stack(
        [np.bincount(indices, column, n_rows) for column in updates.T],
        axis=1,
        dtype=np.float32,
    )


def _adagrad_step(
    state: np.ndarray, gradient: np.ndarray, learning_rate: float
) -> None:
    weights, grad_sq_sums = state
    grad_sq_sums += gradient**2
    weights += learning_rate * gradient / np.sqrt(grad_sq_sums)
