"""An inverted multi-index (Babenko and Lempitsky, CVPR 2012) over unit vectors.

Each half of a vector has its own codebook, and a pair of codewords identifies a cell of their product grid. Two vectors
are a candidate pair if the one in the lower-numbered cell probes the other's cell, so each pair is compared at most
once.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyloom.kernels import lloyd
from tallyloom.kernels.arrays import to_matrix

_CODEBOOK_STOP_RULE = lloyd.StopRule(every_shift=1e-6, max_rounds=12)

# Number of (vector, codeword) distances or (vector, probed cell) pairs held in memory per batch.
_PAIR_BATCH_SIZE = 1 << 20


def unit_vectors(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's row indices and L2-normalised float64 matrix."""
    dimensions = np.asarray(pc.list_value_length(vectors))
    for dimension in np.unique(dimensions):
        row_indices = np.flatnonzero(dimensions == dimension)
        yield row_indices, _l2_normalize(
            to_matrix(vectors.take(row_indices), dimension).astype(np.float64)
        )


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks of equal size and the number of cells to probe per vector."""

    first: np.ndarray
    second: np.ndarray
    probes: int = 1

    @classmethod
    def fit(
        cls, sample: np.ndarray, codewords: int, rng: np.random.Generator
    ) -> "MultiIndex":
        def fit_codebook(subvectors: np.ndarray) -> np.ndarray:
            initial_state = lloyd.Progress(rng.permutation(subvectors)[:codewords])
            weights = np.ones(len(subvectors))
            fitted, _ = lloyd.run_iterations(
                lambda centres: lloyd.Totals.of(subvectors, weights, centres),
                initial_state,
                _CODEBOOK_STOP_RULE,
            )
            return _order_by_locality(fitted.centres)

        return cls(
            *map(fit_codebook, _split_subvectors(sample, (sample.shape[1] + 1) // 2))
        )

    @property
    def is_exhaustive(self) -> bool:
        return self.probes == len(self.first) ** 2

    def widened(self) -> "MultiIndex":
        """Return a copy that probes about 50% more cells, up to the full grid."""
        return replace(self, probes=min(len(self.first) ** 2, self.probes * 3 // 2 + 1))

    def tuned(
        self, sample: np.ndarray, cosine: float, recall: float, rng: np.random.Generator
    ) -> "MultiIndex":
        """Return an index with enough probes for ``recall`` on worst-case synthetic neighbours at exactly ``cosine``."""
        directions = rng.permutation(sample) + rng.normal(scale=1e-3, size=sample.shape)
        orthogonal = _l2_normalize(
            directions - (directions * sample).sum(axis=1, keepdims=True) * sample
        )
        neighbours = cosine * sample + np.sqrt(1 - cosine**2) * orthogonal
        index = self
        while (
            is_candidate_pair(
                index.nearest_cells(sample), index.nearest_cells(neighbours)
            ).mean()
            < recall
        ):
            index = index.widened()
        return index

    def nearest_cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's ``probes`` nearest cells, sorted by distance. The first is its assigned cell."""
        n_batches = (
            1 + len(vectors) * max(len(self.first), self.probes) // _PAIR_BATCH_SIZE
        )
        return np.vstack(
            [self._traverse(batch) for batch in np.array_split(vectors, n_batches)]
        )

    def _traverse(self, vectors: np.ndarray) -> np.ndarray:
        """Run the multi-sequence algorithm, vectorised over all input vectors.

        With both codebooks sorted by distance, the visited cells form a prefix of each grid row. The frontier holds
        the first unvisited cell of each row, and the nearest of these is probed next.
        """
        subvectors = _split_subvectors(vectors, self.first.shape[1])
        (rows, row_costs), (columns, column_costs) = map(
            self._ranked, subvectors, (self.first, self.second)
        )
        column_costs = np.pad(column_costs, ((0, 0), (0, 1)), constant_values=np.inf)
        vector_indices = np.arange(len(vectors))
        n_visited = np.zeros(rows.shape, np.intp)
        frontier = row_costs + column_costs[:, :1]
        cells = np.empty((len(vectors), self.probes), np.int64)
        for probe in range(self.probes):
            row = frontier.argmin(axis=1)
            column = n_visited[vector_indices, row]
            cells[:, probe] = (
                rows[vector_indices, row] * len(self.second)
                + columns[vector_indices, column]
            )
            n_visited[vector_indices, row] += 1
            frontier[vector_indices, row] = (
                row_costs[vector_indices, row]
                + column_costs[vector_indices, column + 1]
            )
        return cells

    def _ranked(
        self, subvectors: np.ndarray, codebook: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest codewords' indices in order, and their squared distances minus a per-vector constant."""
        costs = np.square(codebook).sum(axis=1) - 2 * subvectors @ codebook.T
        order = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
        return order, np.take_along_axis(costs, order, axis=1)


def is_candidate_pair(cells: np.ndarray, other_cells: np.ndarray) -> np.ndarray:
    """Return a row-wise mask of whether two vectors with these ``nearest_cells`` would be compared."""
    assigned_cell = cells[:, :1]
    other_assigned_cell = other_cells[:, :1]
    return np.where(
        assigned_cell <= other_assigned_cell,
        cells == other_assigned_cell,
        other_cells == assigned_cell,
    ).any(axis=1)


def _order_by_locality(codewords: np.ndarray) -> np.ndarray:
    """Order codewords by recursive bisection along the principal axis, so cells with close ids tend to be close."""
    if len(codewords) <= 2:
        return codewords
    principal_axis = np.linalg.svd(
        codewords - codewords.mean(axis=0), full_matrices=False
    )[2][0]
    return np.vstack(
        [
            *map(
                _order_by_locality,
                np.array_split(codewords[np.argsort(codewords @ principal_axis)], 2),
            )
        ]
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row, first scaling by its largest absolute component to avoid overflow and underflow."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def _split_subvectors(vectors: np.ndarray, width: int) -> list[np.ndarray]:
    """Split vectors in half after zero-padding or truncating to ``2 * width``. Verification uses the full vectors."""
    return np.hsplit(
        np.pad(vectors, ((0, 0), (0, max(0, 2 * width - vectors.shape[1]))))[
            :, : 2 * width
        ],
        2,
    )
