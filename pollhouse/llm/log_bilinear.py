"""A log-bilinear language model, trained by noise-contrastive estimation (Mnih and Teh, 2012).

The embeddings of the context symbols are multiplied by position-specific matrices and summed into a
predicted vector. A candidate's logit is its log frequency plus the dot product of that prediction
and its output embedding. The softmax has two levels: a frequency class, then a symbol within that
class. Training applies noise-contrastive estimation (NCE) at both levels, which avoids summing over
the vocabulary; scoring normalises both exactly.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from pollhouse.llm.arrays import RaggedArray

# Tokens per group, noise samples shared by each group, and groups per optimizer step.
_GROUP, _NOISE, _GROUPS_PER_STEP = 64, 16, 32
_LEARNING_RATE = 0.15
_LOGITS_PER_BATCH = 1 << 17
# Clip logits so that exp() does not overflow float32.
_MAX_LOGIT = 60


def _apply_adagrad_step(
    table: np.ndarray, accumulator: np.ndarray, rows: np.ndarray, grads: np.ndarray
) -> None:
    """Apply a sparse AdaGrad update in place to the given rows of a parameter table."""
    order = np.argsort(rows, kind="stable")
    rows = rows.take(order)
    run_starts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
    # Summing column pairs as complex numbers halves the number of calls per short reduction.
    summed_pairs = np.add.reduceat(
        grads.take(order, axis=0).view(np.complex64), run_starts
    )
    rows = rows[run_starts].astype(np.intp)
    grads = summed_pairs.view(np.float32)
    accumulator[rows] = sum_squares = (
        accumulator[rows] + np.einsum("ij,ij->i", grads, grads) / grads.shape[1]
    )
    grads *= (_LEARNING_RATE / np.sqrt(sum_squares))[:, None]
    row_dtype = f"V{table.strides[0]}"
    table.view(row_dtype).put(rows, (table.take(rows, axis=0) - grads).view(row_dtype))


class LogBilinear:
    """A language model over symbols ``0 .. len(frequencies) - 1``, with frequent symbols first.

    Symbol 0 marks the end of a text and also pads the context at its start. The model is
    initialised to the unigram distribution, and all learned state is stored in the flat
    ``parameters`` array.
    """

    def __init__(
        self, frequencies: np.ndarray, context: int, width: int, classes: int, seed: int
    ):
        if width % 2:
            raise ValueError("the width of the vectors must be even")
        self.context, self.width = context, width
        self.unigram = frequencies / frequencies.sum()
        # Binning classes by equal total square-root frequency keeps both softmax levels small.
        sqrt_probs = np.sqrt(self.unigram)
        bins = (
            (np.cumsum(sqrt_probs) - sqrt_probs) / sqrt_probs.sum() * classes
        ).astype(int)
        _, class_starts, self._class_of = np.unique(
            bins, return_index=True, return_inverse=True
        )
        self._class_bounds = np.append(class_starts, len(sqrt_probs))
        self._class_shares = np.add.reduceat(self.unigram, class_starts)
        self._index_type = np.min_scalar_type(len(sqrt_probs) + len(class_starts))

        # A prediction's last column is always 1, so an output embedding's last column is its bias.
        self._table_rows = np.array(
            [len(sqrt_probs), context * width, len(sqrt_probs) + len(class_starts)]
        )
        self.parameters = np.zeros(self._table_rows.sum() * (width + 1), np.float32)
        (inputs, position_weights, _), accumulators = self._tables()
        inputs[:] = np.random.default_rng(seed).normal(0, 0.1, inputs.shape)
        position_weights[:] = np.tile(np.eye(width), (context, 1)) / np.sqrt(context)
        for accumulator, initial in zip(accumulators, (1, 1e4, 1)):
            accumulator[:] = initial

    def _tables(self) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Return views of the input, position and output tables, and their AdaGrad accumulators."""
        sizes = np.append(self._table_rows * self.width, self._table_rows)
        parts = np.split(self.parameters, np.cumsum(sizes)[:-1])
        return [part.reshape(-1, self.width) for part in parts[:3]], parts[3:]

    def _histories(self, texts: RaggedArray, positions: np.ndarray) -> np.ndarray:
        """Return the context symbols preceding each token position, most recent first."""
        histories = np.zeros(
            (len(texts.values) + self.context, self.context), self._index_type
        )
        for lag in range(self.context):
            histories[lag + 1 : len(texts.values) + lag + 1, lag] = texts.values
            histories[texts.bounds[:-1, None] + np.arange(lag + 1), lag] = 0
        return histories.take(positions, axis=0)

    def _choices(self, symbols: np.ndarray) -> np.ndarray:
        """Return the output table row indices of the given symbols and of their classes."""
        class_rows = (len(self.unigram) + self._class_of).astype(self._index_type)
        return np.stack([symbols.astype(self._index_type), class_rows.take(symbols)])

    @staticmethod
    def _predict(
        inputs: np.ndarray, position_weights: np.ndarray, histories: np.ndarray
    ) -> tuple:
        context_vectors = inputs.take(histories, axis=0).reshape(len(histories), -1)
        predicted = context_vectors @ position_weights
        predicted[:, -1] = 1
        return context_vectors, predicted

    def learn(self, texts: RaggedArray, rng: np.random.Generator) -> None:
        """Train for one pass over the shuffled tokens, repeating a few to pad the last group."""
        (inputs, position_weights, outputs), accumulators = self._tables()
        order = rng.permutation(len(texts.values))
        order = np.resize(order, (-(-len(order) // _GROUP), _GROUP))
        noise_counts = rng.multinomial(len(order) * _NOISE, self.unigram)
        noise = rng.permutation(
            np.repeat(np.arange(len(noise_counts)), noise_counts)
        ).reshape(-1, _NOISE)
        targets = self._choices(texts.values[order])
        noise = self._choices(noise)
        histories = self._histories(texts, order)

        for start in range(0, len(order), _GROUPS_PER_STEP):
            batch = slice(start, start + _GROUPS_PER_STEP)
            history = histories[batch].reshape(-1, self.context)
            output_rows = np.append(targets[:, batch], noise[:, batch].swapaxes(0, 1))
            context_vectors, predicted = self._predict(
                inputs, position_weights, history
            )
            pred_grads, output_grads = _compute_contrastive_gradients(
                predicted, outputs.take(output_rows, axis=0)
            )
            input_grads = (pred_grads @ position_weights.T).reshape(-1, self.width)
            _apply_adagrad_step(inputs, accumulators[0], history.ravel(), input_grads)
            _apply_adagrad_step(
                position_weights,
                accumulators[1],
                np.arange(len(position_weights)),
                context_vectors.T @ pred_grads,
            )
            _apply_adagrad_step(outputs, accumulators[2], output_rows, output_grads)

    def log_probabilities(self, texts: RaggedArray) -> np.ndarray:
        """Return the natural log probability of each token given its preceding context."""
        (inputs, position_weights, outputs), _ = self._tables()
        symbol_vectors, class_vectors = np.split(outputs.copy(), [len(self.unigram)])
        symbol_vectors[:, -1] += np.log(
            self.unigram / self._class_shares[self._class_of]
        )
        class_vectors[:, -1] += np.log(self._class_shares)
        order = np.argsort(texts.values.astype(self._index_type), kind="stable")
        targets = texts.values[order]
        histories = self._histories(texts, order)
        class_offsets = np.searchsorted(targets, self._class_bounds)
        result = np.empty(len(order))
        for class_id, (low, high) in enumerate(pairwise(self._class_bounds)):
            batch_size = 1 + _LOGITS_PER_BATCH // (high - low + len(class_vectors))
            for start in range(
                class_offsets[class_id], class_offsets[class_id + 1], batch_size
            ):
                batch = slice(
                    start, min(start + batch_size, class_offsets[class_id + 1])
                )
                predicted = self._predict(inputs, position_weights, histories[batch])[
                    1
                ].T.copy()
                class_log_probs = _log_softmax(class_vectors @ predicted, class_id)
                symbol_log_probs = _log_softmax(
                    symbol_vectors[low:high] @ predicted, targets[batch] - low
                )
                result[order[batch]] = class_log_probs + symbol_log_probs
        return result


def _compute_contrastive_gradients(
    predicted: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the NCE loss gradients with respect to the predictions and the output embeddings.

    ``vectors`` holds the output embeddings of the target symbols, then the target classes, then
    each group's noise samples. It is overwritten in place with its gradients.
    """
    n_tokens, width = predicted.shape
    grouped = predicted.reshape(-1, _GROUP, width)
    targets = vectors[: 2 * n_tokens].reshape(2, n_tokens, width)
    noise = vectors[2 * n_tokens :].reshape(len(grouped), -1, width)

    def compute_data_posterior(logits: np.ndarray) -> np.ndarray:
        odds = np.exp(np.minimum(logits, _MAX_LOGIT, out=logits), out=logits)
        return np.divide(odds, odds + _NOISE, out=odds)

    target_errors = (
        compute_data_posterior(np.einsum("sti,ti->st", targets, predicted)) - 1
    )
    noise_errors = compute_data_posterior(grouped @ noise.swapaxes(1, 2).copy())
    pred_grads = np.einsum("st,sti->ti", target_errors, targets) + (
        noise_errors @ noise
    ).reshape(n_tokens, width)
    pred_grads[:, -1] = 0
    np.einsum("st,ti->sti", target_errors, predicted, out=targets)
    np.matmul(noise_errors.swapaxes(1, 2), grouped, out=noise)
    return pred_grads, vectors


def _log_softmax(logits: np.ndarray, target_rows: np.ndarray | int) -> np.ndarray:
    """Return the log-softmax of each column at its target row. Overwrites ``logits``."""
    logits -= logits.max(axis=0)
    target_logits = logits[target_rows, np.arange(logits.shape[1])]
    return target_logits - np.log(
        np.ones_like(logits[:, 0]) @ np.exp(logits, out=logits)
    )
