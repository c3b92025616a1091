"""Naive reference implementations for results that SQL cannot express. None of them uses the library."""

import math
from bisect import insort_left
from collections import Counter, defaultdict, deque
from collections.abc import Callable, Iterable
from statistics import median

import numpy as np

StopCondition = Callable[[np.ndarray, np.ndarray], bool]


def group_by_key(records: Iterable[tuple]) -> dict:
    """Group records by their first field, collecting the remaining fields as tuples."""
    groups = defaultdict(list)
    for key, *rest in records:
        groups[key].append(tuple(rest))
    return groups


def squared_distances(points, centroids) -> np.ndarray:
    points, centroids = np.asarray(points, float), np.asarray(centroids, float)
    return sum(
        (points[:, None, axis] - centroids[None, :, axis]) ** 2
        for axis in range(points.shape[1])
    )


def assign_clusters(points, centroids) -> np.ndarray:
    return squared_distances(points, centroids).argmin(axis=1)


def total_error(points, centroids) -> float:
    return squared_distances(points, centroids).min(axis=1).sum()


def within_cluster_sse(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == c] - points[labels == c].mean(axis=0)) ** 2).sum()
        for c in set(labels)
    )


def snr(points: np.ndarray, centroids: np.ndarray) -> float:
    noise = np.sqrt(squared_distances(points, centroids).min(axis=1)).sum()
    return np.linalg.norm(points, axis=1).sum() / noise if noise else math.inf


def strided_sample(values, k: int) -> list:
    return [values[i * (len(values) // k)] for i in range(k)]


def kmeans(
    points,
    seeds,
    should_stop: StopCondition,
    max_rounds: int = 120,
    whole: bool = False,
) -> tuple[np.ndarray, int, bool]:
    """Return the final centroids, the iteration count, and whether ``should_stop(squared_shifts, centroids)`` was met."""
    points, centroids = np.asarray(points, float), np.asarray(seeds, float)
    for iteration in range(1, max_rounds + 1):
        labels = assign_clusters(points, centroids)
        clusters = [
            points[labels == cluster_id] for cluster_id in range(len(centroids))
        ]
        updated = np.array(
            [
                members.mean(axis=0) if len(members) else previous
                for members, previous in zip(clusters, centroids)
            ]
        )
        updated = np.trunc(updated) if whole else updated
        shifts, centroids = ((updated - centroids) ** 2).sum(axis=1), updated
        if should_stop(shifts, centroids):
            return centroids, iteration, True
    return centroids, max_rounds, False


def stop_at_tolerance(tolerance: float) -> StopCondition:
    return lambda shifts, centroids: shifts.max() <= tolerance


def question_clusters(
    vectors: list[tuple], seeds: list[tuple], spread: int, languages
) -> list[tuple]:
    """Run integer k-means from the given seeds and return one summary row per cluster."""
    centroids, iterations, _ = kmeans(
        vectors, seeds, lambda shifts, _: shifts.sum() < 20, whole=True
    )
    clusters = group_by_key(
        (label, *vector)
        for label, vector in zip(assign_clusters(vectors, centroids), vectors)
    )
    summary_rows = []
    for cluster_id, (seed, centroid) in enumerate(zip(seeds, centroids)):
        summary = (0, None, None, None)
        if members := clusters[cluster_id]:
            x, n = Counter(sorted(x for x, _ in members)).most_common(1)[0]
            summary = (
                len(members),
                languages[x // spread],
                100 * n / len(members),
                int(median(score for _, score in members)),
            )
        summary_rows.append(
            (cluster_id, *seed, *map(int, centroid), iterations, *summary)
        )
    return summary_rows


def density_seeds(colours: list[tuple], k: int) -> list[tuple]:
    """Select initial centroids by colour density. ``colours`` must be ordered by pixel x, then y."""
    cells = group_by_key(
        (tuple(255 * value // 8192 for value in colour), *colour) for colour in colours
    )
    candidates = [
        c
        for cell in sorted(cells)
        for c in strided_sample(cells[cell], 3 * k * len(cells[cell]) // len(colours))
    ]
    return (
        [candidates[j * len(candidates) // k] for j in range(k)] if candidates else []
    )


def huffman(texts: Iterable[str | None]) -> dict[str, str]:
    counts = Counter("".join(text or "" for text in texts))
    entries = [
        (n, {symbol: ""})
        for n, symbol in sorted((n, symbol) for symbol, n in counts.items())
    ]
    while len(entries) > 1:
        pair = [entries.pop(0), entries.pop(0)]
        codes = {
            symbol: bit + bits
            for bit, (_, subtree) in zip("01", pair)
            for symbol, bits in subtree.items()
        }
        insort_left(
            entries, (pair[0][0] + pair[1][0], codes), key=lambda entry: entry[0]
        )
    return {
        symbol: bits or "0" for _, codes in entries for symbol, bits in codes.items()
    }


def spellable(
    phrases: Iterable[str], words: Iterable[str]
) -> list[tuple[str, str, str]]:
    letters_by_word = {
        word: (set(word.lower()), Counter(word.lower())) for word in words if word
    }
    matches = []
    for phrase in set(phrases):
        available = Counter(phrase.replace(" ", "").lower())
        for word, (letters, counts) in letters_by_word.items():
            if letters <= available.keys() and counts <= available:
                matches.append(
                    (phrase, word, "".join(sorted((available - counts).elements())))
                )
    return matches


def hop_counts(edges: Iterable[tuple], sources: Iterable[int]) -> dict[int, int]:
    adjacency = group_by_key(edges)
    hops = dict.fromkeys(sources, 0)
    queue = deque(hops)
    while queue:
        node = queue.popleft()
        for neighbour, *_ in adjacency[node]:
            if neighbour not in hops:
                hops[neighbour] = hops[node] + 1
                queue.append(neighbour)
    return hops
