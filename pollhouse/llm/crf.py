"""A linear-chain conditional random field (CRF) with two tags, 0 and 1.

With two tags, a path's score needs only one weight per token tagged 1 and one transition weight
for each adjacent pair of such tokens. A forward message is then a single odds ratio, and each step
transforms it by a 2 x 2 matrix. Steps are composed pairwise in a parallel scan, so a text of any
length takes a logarithmic number of array operations.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from pollhouse.llm.arrays import RaggedArray, iter_slices_by_size

_MAX_SCORE = 30
# Whole sequences are batched up to about this many tokens so that a batch fits in the CPU cache.
_TOKENS_PER_BATCH = 1 << 15


class Posterior(NamedTuple):
    """Per-token marginal probabilities of tag 1, plus the statistics needed for training."""

    marginals: np.ndarray
    adjacent_pairs: float
    log_partition: float


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Return all values of ``x = (a[t] * x + b[t]) / (c[t] * x + 1)``, starting from 0."""
    if len(a) <= 1:
        return b
    even = slice(0, len(a) - 1, 2)
    odd = slice(1, None, 2)
    next_even = slice(2, None, 2)
    scale = 1 / (c[odd] * b[even] + 1)
    values = np.empty_like(b)
    values[0] = b[0]
    values[odd] = _solve_recurrence(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd]) * scale,
        (c[odd] * a[even] + c[even]) * scale,
    )
    previous = values[1:-1:2]
    values[next_even] = (a[next_even] * previous + b[next_even]) / (
        c[next_even] * previous + 1
    )
    return values


def forward_backward(scores: RaggedArray, transition_weight: float) -> Posterior:
    """Compute the posterior over the tags of all sequences, given each token's score for tag 1."""
    batch_bounds = (
        scores.bounds[row_slice.start : row_slice.stop + 1]
        for row_slice in iter_slices_by_size(scores.sizes, _TOKENS_PER_BATCH)
    )
    batches = (
        RaggedArray(scores.values[bounds[0] : bounds[-1]], bounds - bounds[0])
        for bounds in batch_bounds
    )
    marginals, pair_counts, log_partitions = zip(
        *(_compute_posterior(batch, transition_weight) for batch in batches)
    )
    return Posterior(np.concatenate(marginals), sum(pair_counts), sum(log_partitions))


def _compute_posterior(scores: RaggedArray, transition_weight: float) -> Posterior:
    odds = np.exp(np.clip(scores.values, -_MAX_SCORE, _MAX_SCORE))
    # Transition factor between each token and the previous one; 1 (neutral) at sequence boundaries.
    transitions = np.full(
        len(odds) + 1, np.exp(np.clip(transition_weight, -_MAX_SCORE, _MAX_SCORE))
    )
    transitions[scores.bounds] = 1
    ones = np.ones_like(odds)
    forward = _solve_recurrence(odds * transitions[:-1], odds, ones)
    backward = _solve_recurrence((odds * transitions[1:])[::-1], odds[::-1], ones)[::-1]
    message_product = forward * backward
    pair_potentials = forward[:-1] * transitions[1:-1] * backward[1:]
    pair_marginals = np.zeros_like(transitions)
    pair_marginals[1:-1] = pair_potentials / (
        1 + forward[:-1] + backward[1:] + pair_potentials
    )
    pair_marginals[scores.bounds] = 0
    return Posterior(
        message_product / (odds + message_product),
        pair_marginals.sum(),
        np.log1p(forward).sum(),
    )


def fit_weights(
    features: np.ndarray,
    tokens: RaggedArray,
    tags: np.ndarray,
    l2_penalty: float,
    max_iter: int,
) -> tuple[np.ndarray, float]:
    """Fit the feature weights and transition weight by regularised maximum likelihood of ``tags``.

    Args:
        features: A row of feature ids for each distinct word.
        tokens: The sequences, as row indices into ``features``.
        l2_penalty: The strength of the L2 regularisation on all weights.
    """
    word_counts = np.bincount(tokens.values, tags, len(features))
    is_positive_pair = tags[:-1] & tags[1:] & (np.diff(tokens.owners) == 0)
    observed = np.bincount(features.ravel(), np.repeat(word_counts, features.shape[1]))
    # Following common practice, only features observed with tag 1 get a weight.
    supported_features = np.flatnonzero(observed)
    word_indices, slots = np.nonzero(observed[features])
    weight_indices = np.searchsorted(supported_features, features[word_indices, slots])
    observed = np.append(observed[supported_features], is_positive_pair.sum())
    # Precondition by the expected curvature so rare and common features converge at similar rates.
    scale = 1 / np.sqrt(observed + l2_penalty)

    def loss_and_grad(scaled_weights: np.ndarray) -> tuple[float, np.ndarray]:
        weights = scaled_weights * scale
        scores = np.bincount(word_indices, weights[weight_indices], len(features))[
            tokens.values
        ]
        posterior = forward_backward(RaggedArray(scores, tokens.bounds), weights[-1])
        word_counts = np.bincount(tokens.values, posterior.marginals, len(features))
        expected = np.append(
            np.bincount(weight_indices, word_counts[word_indices]),
            posterior.adjacent_pairs,
        )
        loss = posterior.log_partition + weights @ (l2_penalty / 2 * weights - observed)
        return loss, (expected - observed + l2_penalty * weights) * scale

    fitted = minimize_lbfgs(loss_and_grad, np.zeros_like(scale), max_iter) * scale
    weights = np.zeros(features.max() + 1)
    weights[supported_features] = fitted[:-1]
    return weights, float(fitted[-1])


def minimize_lbfgs(
    loss_and_grad: Callable[[np.ndarray], tuple[float, np.ndarray]],
    start: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimise a convex function with L-BFGS. ``loss_and_grad`` returns its value and gradient."""
    x, (loss, grad), history = start, loss_and_grad(start), deque(maxlen=6)
    for _ in range(max_iter):
        direction, alphas = -grad, []
        for s, y in reversed(history):
            alphas.append(s @ direction / (s @ y))
            direction -= alphas[-1] * y
        s, y = history[-1] if history else (None, None)
        direction *= s @ y / (y @ y) if history else 1 / (1 + np.linalg.norm(grad))
        for (s, y), alpha in zip(history, reversed(alphas)):
            direction += (alpha - y @ direction / (s @ y)) * s
        while (trial := loss_and_grad(x + direction))[
            0
        ] > loss + 1e-4 * grad @ direction:
            direction /= 2
        if loss - trial[0] <= 1e-5 * abs(loss):
            break
        history.append((direction, trial[1] - grad))
        x, (loss, grad) = x + direction, trial
    return x
