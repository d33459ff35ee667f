"""BagMinHash signatures, after Ertl, "BagMinHash: Minwise Hashing for Weighted Sets" (2018).

Weights are integers. Every element has one Poisson process of rate 1 per weight level, and in a bag
that contains the element ``w`` times, the levels below ``w`` are active. Each point is assigned to
a random signature component, which keeps the minimum arrival time. Two bags therefore match in a
component with a probability of exactly their weighted Jaccard similarity.

Levels are not simulated individually. Each dyadic interval of levels forms a single process, which
is split only when it produces a point early enough to affect the signature: one half inherits the
point, and the other half restarts from that time. Work is vectorized over all elements of a batch.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from pollhouse.llm.arrays import RaggedArray, splitmix64, positions_within_lists

# Points per component in addition to log(size). At this value, about 5% of bags need a second pass.
_EXTRA_POINTS = 3
# When few processes remain, each draws several points per step, up to about this many in total.
_POINTS_PER_STEP = 1 << 13
_STRIDE = np.uint64(0xA0761D6478BD642F)


class _PoissonProcesses(NamedTuple):
    """Poisson processes that each span ``levels`` weight levels; the first ``seen`` are active."""

    bag: np.ndarray
    seed: np.ndarray
    time: np.ndarray
    levels: np.ndarray
    seen: np.ndarray

    def where(self, mask: np.ndarray) -> _PoissonProcesses:
        indices = np.flatnonzero(mask)
        return _PoissonProcesses(*(column[indices] for column in self))


def _concat_processes(parts: list[_PoissonProcesses]) -> _PoissonProcesses:
    return _PoissonProcesses(*map(np.concatenate, zip(*parts)))


def _to_exponential(hashes: np.ndarray) -> np.ndarray:
    """Convert the high bits of each hash to an exponential variate."""
    return -np.log(((hashes >> 12).view(np.int64) + 0.5) * 2.0**-52)


def _init_dyadic_processes(bags: RaggedArray, weights: np.ndarray) -> _PoissonProcesses:
    """Create a process per dyadic level interval (0, 1, 2-3, 4-7, ...) and draw its first point."""
    counts = np.frexp(weights - 1)[1] + 1
    element = np.repeat(np.arange(len(weights)), counts)
    interval = positions_within_lists(counts)
    min_level = (1 << interval) >> 1
    levels = np.maximum(min_level, 1)
    seed = splitmix64(bags.values[element] + interval.view(np.uint64))
    time = _to_exponential(seed) / levels
    return _PoissonProcesses(
        bags.owners[element], seed, time, levels, weights[element] - min_level
    )


def _split_to_single_levels(
    processes: _PoissonProcesses, horizon: np.ndarray
) -> _PoissonProcesses:
    """Bisect processes into single levels, keeping active ones that start before the horizon."""
    leaves = []
    while True:
        before_horizon = processes.time < horizon[processes.bag]
        processes = processes.where(before_horizon & (processes.seen > 0))
        leaves.append(processes.where(processes.levels == 1))
        bag, seed, time, levels, n_active = processes.where(processes.levels > 1)
        if not len(bag):
            return _concat_processes(leaves)
        half = levels // 2
        point_side = splitmix64(seed) & 1
        children = []
        for side in (0, 1):
            child_seed = splitmix64(seed + np.uint64(1 + side))
            delay = np.where(point_side == side, 0, _to_exponential(child_seed) / half)
            children.append(
                _PoissonProcesses(
                    bag, child_seed, time + delay, half, n_active - side * half
                )
            )
        processes = _concat_processes(children)


def _update_earliest_points(
    processes: _PoissonProcesses, horizon: np.ndarray, min_times: np.ndarray
) -> None:
    """Advance single-level processes to the horizon, updating each component's minimum in place."""
    (bag, seed, time), size, counter = processes[:3], min_times.shape[1], 1
    while len(bag):
        steps = min(1 + _POINTS_PER_STEP // len(bag), size)
        hashes = splitmix64(
            seed
            + _STRIDE * np.arange(counter, counter + steps, dtype=np.uint64)[:, None]
        )
        times = np.vstack([time, _to_exponential(hashes)])
        for step in range(steps):
            times[step + 1] += times[step]
        components = ((hashes & 0xFFFFFF) * size >> 24).view(np.int64)
        np.minimum.at(
            min_times.reshape(-1), (bag * size + components).ravel(), times[:-1].ravel()
        )
        running = np.flatnonzero(times[-1] < horizon[bag])
        bag = bag[running]
        seed = seed[running]
        time = times[-1, running]
        counter = counter + steps


def compute_bag_signatures(
    bags: RaggedArray, weights: np.ndarray, size: int
) -> np.ndarray:
    """Return a ``size``-component signature for each non-empty bag of distinct 64-bit elements.

    Only points before a time horizon are drawn. The horizon is doubled for bags with a component
    still beyond it, so the result equals that of drawing all points and is independent of the rest
    of the batch.
    """
    min_times = np.full((len(bags.sizes), size), np.inf)
    processes = _init_dyadic_processes(bags, weights)
    horizon = size * (np.log(size) + _EXTRA_POINTS) / bags.total(weights)
    while horizon.any():
        _update_earliest_points(
            _split_to_single_levels(processes, horizon), horizon, min_times
        )
        horizon = np.where(min_times.max(axis=1) < horizon, 0, 2 * horizon)
    # Round to float32 to hide last-bit differences in log() between CPUs.
    return min_times.astype(np.float32).view(np.uint32)
