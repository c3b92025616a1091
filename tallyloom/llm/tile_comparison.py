"""Cosine similarity join of query vectors against the vectors indexed in the cells they probe, one tile at a time.

A tile is a range of multi-index cells. A task holds the tile's indexed vectors in memory and streams the queries
against them. It emits a match count and one edge per vector rather than all matching pairs. A tile with too many rows
on either side is split into blocks, each pairing a slice of its indexed vectors with a slice of its queries.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numeric import int_div
from tallyloom.llm.components import UnionFind
from tallyloom.llm.multi_index import unit_vectors
from tallyloom.llm.relational import indices
from tallyloom.operators.skew import Measured, lookup_join

LINKS_SCHEMA = "node bigint, neighbour bigint, n_links bigint"

# Rows are compared only if they match on all of these columns.
_TILE_KEY = ["length", "tile", "match"]
_BLOCK_KEY = [*_TILE_KEY, "block"]

_PAIRS_PER_BATCH = 1 << 20


def tiled_similarity_join(
    rows: DataFrame, threshold: float, max_indexed: Column, max_queries: Column
) -> DataFrame:
    """Return ``LINKS_SCHEMA`` edges for query and indexed vectors with a cosine similarity of at least ``threshold``.

    Each row assigns a ``vector`` of a given ``length``, with its ``node`` and ``copies``, to a ``tile`` and ``match``.
    ``resides`` indicates whether the vector is indexed there, in its ``home`` cell, and ``visits`` lists the cells it
    probes, or is null if there are none. The block size limits ``max_indexed`` and ``max_queries`` may vary by tile.
    """
    blocks = _replicate_to_blocks(rows, max_indexed, max_queries).repartition(
        *_BLOCK_KEY
    )
    sorted_blocks = blocks.sortWithinPartitions(*_BLOCK_KEY, F.desc("resides"), "home")
    return sorted_blocks.mapInArrow(
        partial(_compare_blocks, threshold=threshold), LINKS_SCHEMA
    )


def _replicate_to_blocks(
    rows: DataFrame, max_indexed: Column, max_queries: Column
) -> DataFrame:
    """Split tiles into a grid of blocks, replicating each indexed vector across a row and each query down a column."""
    is_indexed = F.col("resides")
    is_query = F.col("visits").isNotNull()
    grid_rows = F.col("resident_slices")
    grid_cols = F.col("visitor_slices")
    slice_counts = F.ceil(F.count_if(is_indexed) / max_indexed), F.ceil(
        F.count_if(is_query) / max_queries
    )
    grid_sizes = (
        rows.groupBy(_TILE_KEY)
        .agg(*slice_counts)
        .toDF(*_TILE_KEY, "resident_slices", "visitor_slices")
    )
    oversized_tiles = Measured.of(
        grid_sizes.filter(F.greatest(grid_rows, grid_cols) > 1)
    )
    with_grid_sizes = lookup_join(rows, oversized_tiles, _TILE_KEY, "left").fillna(
        1, ["resident_slices", "visitor_slices"]
    )

    salt = F.xxhash64("node")
    index_blocks = F.transform(
        indices(F.when(is_indexed, grid_cols)),
        lambda grid_col: F.pmod(salt, grid_rows) * grid_cols + grid_col,
    )
    query_blocks = F.transform(
        indices(F.when(is_query, grid_rows)),
        lambda grid_row: grid_row * grid_cols + F.pmod(salt, grid_cols),
    )
    role_columns = {
        "resides": is_indexed
        & (int_div(F.col("block"), grid_cols) == F.pmod(salt, grid_rows)),
        "visits": F.when(
            F.col("block") % grid_cols == F.pmod(salt, grid_cols), F.col("visits")
        ),
    }
    replicated = with_grid_sizes.withColumn(
        "block", F.explode(F.array_union(index_blocks, query_blocks))
    )
    return replicated.withColumns(role_columns).select(*rows.columns, "block")


def _compare_blocks(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for _, block in groupby(
        chain.from_iterable(map(_split_by_block, batches)), itemgetter(0)
    ):
        chunks, buffered = map(itemgetter(1), block), []
        for chunk in chunks:
            buffered.append(chunk)
            if not chunk["resides"][-1].as_py():
                break
        if buffered[0]["resides"][0].as_py():
            block_index = _BlockIndex(
                [chunk.filter(chunk["resides"]) for chunk in buffered], threshold
            )
            yield from map(block_index.receive, chain(buffered, chunks))
            yield block_index.links()


def _split_by_block(batch: pa.RecordBatch) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    keys = np.column_stack([batch[name] for name in _BLOCK_KEY])
    starts = np.flatnonzero(
        np.diff(keys, axis=0, prepend=keys[:1] - 1).any(axis=1)
    ).tolist()
    return (
        (tuple(keys[start]), batch[start:end])
        for start, end in pairwise([*starts, len(batch)])
    )


class _BlockIndex:
    """One block's indexed vectors, sorted by home cell, with the match counts and components accumulated from queries."""

    def __init__(self, chunks: list[pa.RecordBatch], threshold: float):
        rows = pa.Table.from_batches(chunks)
        self._nodes, self._copies, self._homes = (
            np.asarray(rows[name]) for name in ("node", "copies", "home")
        )
        self._vectors = np.vstack(
            [
                vectors
                for chunk in chunks
                for _, vectors in unit_vectors(chunk["vector"])
            ]
        )
        self._threshold = threshold
        self._n_links = np.zeros(len(rows), np.int64)
        self._forest = UnionFind(len(rows))

    def receive(self, queries: pa.RecordBatch) -> pa.RecordBatch:
        """Return one edge per matching query, and merge all indexed vectors that a query matches into one component."""
        nodes, copies, home_cells = (
            np.asarray(queries[name]) for name in ("node", "copies", "home")
        )
        n_links, representatives = np.zeros((2, len(queries)), np.int64)
        for query_rows, index_rows in self._close_pairs(queries):
            # Two vectors with the same home cell match in both directions, so count only one of them.
            is_counted = (home_cells[query_rows] != self._homes[index_rows]) | (
                nodes[query_rows] > self._nodes[index_rows]
            )
            query_rows = query_rows[is_counted]
            index_rows = index_rows[is_counted]
            np.add.at(n_links, query_rows, self._copies[index_rows])
            np.add.at(self._n_links, index_rows, copies[query_rows])
            representatives[query_rows] = index_rows
            self._forest.link(representatives[query_rows], index_rows)
        return _build_links_batch(
            nodes, self._forest.smallest(self._nodes)[representatives], n_links
        )

    def links(self) -> pa.RecordBatch:
        return _build_links_batch(
            self._nodes, self._forest.smallest(self._nodes), self._n_links
        )

    def _close_pairs(
        self, queries: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        [(_, vectors)] = unit_vectors(queries["vector"])
        cells = np.asarray(queries["visits"].flatten())
        parent_rows = np.asarray(pc.list_parent_indices(queries["visits"]))
        order = np.argsort(cells)
        probed_cells, starts = np.unique(cells[order], return_index=True)
        for cell, query_rows in zip(
            probed_cells, np.split(parent_rows[order], starts[1:])
        ):
            start, end = np.searchsorted(self._homes, [cell, cell + 1])
            for query_chunk in np.array_split(
                query_rows, 1 + len(query_rows) * (end - start) // _PAIRS_PER_BATCH
            ):
                rows, columns = np.nonzero(
                    vectors[query_chunk] @ self._vectors[start:end].T >= self._threshold
                )
                yield query_chunk[rows], start + columns


def _build_links_batch(
    nodes: np.ndarray, neighbours: np.ndarray, n_links: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {"node": nodes, "neighbour": neighbours, "n_links": n_links}
    ).filter(n_links > 0)
