"""Numerical routines and stopping criteria for Lloyd's k-means. Points and centroids are matrices of row vectors."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

MAX_ROUNDS = 120

# Compute distances for this many (point, centroid) pairs at a time so that they fit in the CPU cache.
_PAIR_BATCH_SIZE = 1 << 16


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centroid (lowest index on ties) and squared distance, summed in dimension order."""
    labels = np.empty(len(points), np.int32)
    sq_distances = np.empty(len(points))
    batch_size = 1 + _PAIR_BATCH_SIZE // (1 + len(centroids))
    centroids = centroids.astype(np.float64)
    for start in range(0, len(points), batch_size):
        batch = slice(start, start + batch_size)
        coords = np.ascontiguousarray(points[batch].T, dtype=np.float64)
        labels[batch] = _assign_labels(coords, centroids)
        sq_distances[batch] = sum(
            np.square(coords - centroids.T.take(labels[batch], axis=1))
        )
    return labels, sq_distances


def _assign_labels(coords: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Rank centroids with a fast matrix product, falling back to exact distances for ties within rounding error."""
    sq_norms = np.square(centroids).sum(axis=1)
    scores = (-2 * centroids) @ coords
    scores += sq_norms[:, None]
    tolerance = (
        8
        * (len(coords) + 3)
        * np.finfo(np.float64).eps
        * (np.square(coords).sum(axis=0) + sq_norms.max())
    )
    candidates = (scores <= scores.min(axis=0) + tolerance).astype(np.float32)
    labels, n_candidates = (
        np.array([np.arange(len(centroids)), np.ones(len(centroids))], np.float32)
        @ candidates
    )
    if (ambiguous := np.flatnonzero(n_candidates != 1)).size:
        diffs = (
            point_coord[ambiguous] - centroid_coord[:, None]
            for point_coord, centroid_coord in zip(coords, centroids.T)
        )
        labels[ambiguous] = sum(map(np.square, diffs)).argmin(axis=0)
    return labels


class Totals(NamedTuple):
    """Weighted sums per cluster. Partial aggregates from separate sets of points merge by field-wise addition."""

    weight: np.ndarray
    norm: np.ndarray
    distance: np.ndarray
    sq_distance: np.ndarray
    position: np.ndarray

    @classmethod
    def of(
        cls, points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
    ) -> "Totals":
        labels, sq_distances = find_nearest_centroids(points, centroids)
        norms = np.sqrt(np.einsum("ij,ij->i", points, points, dtype=np.float64))

        def sum_by_cluster(values: np.ndarray) -> np.ndarray:
            sums = np.zeros(len(centroids), values.dtype)
            np.add.at(sums, labels, values)
            return sums

        sums = (
            sum_by_cluster(weights * values)
            for values in (1, norms, np.sqrt(sq_distances), sq_distances)
        )
        return cls(
            *sums,
            np.column_stack([sum_by_cluster(weights * coord) for coord in points.T]),
        )

    def plus(self, other: "Totals") -> "Totals":
        return Totals(*map(np.add, self, other))

    def means(self, centroids: np.ndarray) -> np.ndarray:
        """Return the cluster means. Empty clusters keep their centroid, and integer means truncate toward zero."""
        non_empty = self.weight > 0
        position_sum = self.position[non_empty]
        weight = self.weight[non_empty, None]
        means = centroids.copy()
        if np.issubdtype(centroids.dtype, np.integer):
            means[non_empty] = np.sign(position_sum) * (np.abs(position_sum) // weight)
        else:
            means[non_empty] = position_sum / weight
        return means

    @property
    def snr(self) -> float:
        """Signal-to-noise ratio: total point norm over total distance to centroids, or infinity if the latter is 0."""
        noise = self.distance.sum()
        return float(self.norm.sum() / noise) if noise else math.inf


@dataclass(frozen=True)
class StopRule:
    """Stopping criteria. A fit converges when any configured criterion is met and runs for at most ``max_rounds``.

    ``every_shift``: upper bound on each centroid's squared shift. ``total_shift``: exclusive upper bound on their sum.
    ``snr``: minimum signal-to-noise ratio for the updated centroids.
    """

    every_shift: float | None = None
    total_shift: float | None = None
    snr: float | None = None
    max_rounds: int = MAX_ROUNDS

    def is_met(self, sq_shifts: np.ndarray, totals: Totals) -> bool:
        return bool(
            (self.every_shift is not None and sq_shifts.max() <= self.every_shift)
            or (self.total_shift is not None and sq_shifts.sum() < self.total_shift)
            or (self.snr is not None and totals.snr >= self.snr)
        )


class Progress(NamedTuple):
    """The current state of a k-means fit. ``Progress(initial_centroids)`` is the initial state."""

    centres: np.ndarray
    rounds: int = 0
    total_shift: float = 0.0
    converged: bool = False


def run_iterations(
    compute_totals: Callable[[np.ndarray], Totals],
    state: Progress,
    stop_rule: StopRule,
    on_iteration_end: Callable[[Progress], None] | None = None,
) -> tuple[Progress, Totals]:
    """Iterate until ``stop_rule`` ends the fit, and return the final state and the totals for its centroids.

    ``compute_totals`` aggregates all points for the given centroids, whether the points are local or distributed.
    """
    totals = compute_totals(state.centres)
    while (
        len(state.centres)
        and not state.converged
        and state.rounds < stop_rule.max_rounds
    ):
        new_centroids = totals.means(state.centres)
        sq_shifts = squared_shifts(state.centres, new_centroids)
        totals = compute_totals(new_centroids)
        state = Progress(
            new_centroids,
            state.rounds + 1,
            float(sq_shifts.sum()),
            stop_rule.is_met(sq_shifts, totals),
        )
        if on_iteration_end:
            on_iteration_end(state)
    return state, totals


def squared_shifts(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    return np.square(after - before, dtype=np.float64).sum(axis=1)


def merge_centroids(
    centroids: np.ndarray, weights: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce weighted centroids to ``k`` by repeatedly merging the pair that adds the least error (Ward, 1963).

    Remaining centroids among the first ``k`` keep their indices, and the others take the vacated indices.
    """
    centroids, weights, active = (
        centroids.copy(),
        weights.copy(),
        list(range(len(centroids))),
    )
    while len(active) > k:
        left, right = np.array(active)[np.array(np.triu_indices(len(active), 1))]
        pair_weights = weights[left] + weights[right]
        right_fraction = np.divide(
            weights[right],
            pair_weights,
            out=np.zeros(len(pair_weights)),
            where=pair_weights > 0,
        )
        best_pair = (
            weights[left]
            * right_fraction
            * squared_shifts(centroids[left], centroids[right])
        ).argmin()
        target, source = left[best_pair], right[best_pair]
        centroids[target] += right_fraction[best_pair] * (
            centroids[source] - centroids[target]
        )
        weights[target] = pair_weights[best_pair]
        active.remove(source)
    replacements = (index for index in active if index >= k)
    order = [
        index if index in active else next(replacements) for index in range(len(active))
    ]
    return centroids[order], weights[order]


def spread_seeds(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose initial centroids with greedy k-means++ (Arthur and Vassilvitskii, 2007).

    Each is the best of a few candidates sampled in proportion to their weighted squared distance.
    """
    centroids = []
    sq_distances = np.full(len(points), np.inf)
    sampling_weights = weights
    for _ in range(k):
        candidates = points[
            rng.choice(
                len(points),
                2 + int(math.log(k)),
                p=sampling_weights / sampling_weights.sum(),
            )
        ]
        candidate_sq_distances = np.minimum(
            sq_distances,
            [squared_shifts(points, candidate) for candidate in candidates],
        )
        best = (candidate_sq_distances * weights).sum(axis=1).argmin()
        centroids.append(candidates[best])
        sq_distances = candidate_sq_distances[best]
        sampling_weights = weights * sq_distances if sq_distances.any() else weights
    return np.array(centroids)
