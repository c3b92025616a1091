"""Find near-duplicate embeddings using an inverted multi-index for candidates and exact cosine for verification.

Identical vectors are deduplicated first. Both the number and the size of cells grow with the table, and the probe count
increases until the index reaches its target recall. ``cell_links`` then verifies the candidates in every cell.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.frames import create_small_df
from tallyloom.functions.numeric import is_finite
from tallyloom.llm.cell_links import find_verified_edges
from tallyloom.llm.components import connected_components
from tallyloom.llm.multi_index import MultiIndex, is_candidate_pair, unit_vectors
from tallyloom.llm.relational import skew_safe_join, materialize_with_aggregate, uniform
from tallyloom.llm.tile_comparison import LINKS_SCHEMA
from tallyloom.storage.scratch import checkpoint

_log = logging.getLogger(__name__)

_SAMPLE_ROWS_PER_CODEWORD = 128

# Larger cells need more comparisons but fewer probes. Their mean size is capped at a fraction of the hot-cell limit.
_CELL_ROWS_PER_CUBE_ROOT = 4
_MAX_MEAN_CELL_FRACTION = 1 / 4


@dataclass(frozen=True)
class IndexSettings:
    """Index build settings. Every row is indexed and every match is verified regardless of these values.

    ``target_recall`` is the fraction of true matches to find. The index is first tuned on synthetic neighbours exactly
    at the threshold, then validated by brute-force comparison of ``recall_queries`` sampled vectors with all rows.
    ``max_sample_rows`` caps the codebook training sample. ``cell_rows`` is the mean cell size, which by default grows
    with the cube root of the table size. A task holds the members of one tile of cells, about ``tile_values`` vector
    components in total. Cells with more than ``block_rows`` rows are compared separately, in blocks of that size.
    """

    target_recall: float = 0.99
    recall_queries: int = 1_000
    max_sample_rows: int = 100_000
    cell_rows: int | None = None
    block_rows: int = 2_048
    seed: int = 0
    tile_values: int = 1 << 22

    def codewords(self, n_vectors: int) -> int:
        """Return the size of each codebook for ``n_vectors`` distinct vectors."""
        default_rows = min(
            _CELL_ROWS_PER_CUBE_ROOT * math.cbrt(n_vectors),
            _MAX_MEAN_CELL_FRACTION * self.block_rows,
        )
        return math.ceil(math.sqrt(n_vectors / (self.cell_rows or default_rows)))


class EmbeddingGroups(NamedTuple):
    """Result rows and the recall against brute force, which is None if no sampled vector has a distinct neighbour."""

    rows: DataFrame
    recall: float | None


def group_near_duplicate_embeddings(
    embeddings: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    threshold: float = 0.95,
    settings: IndexSettings = IndexSettings(),
) -> EmbeddingGroups:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the component) and ``kept`` for every row.

    Rows match only if their vectors have the same dimension and a cosine similarity of at least ``threshold``.
    Identical vectors always match. A row matches nothing, and is kept, if its id is null or its vector is null, empty,
    zero or has a null or non-finite component. Duplicate rows each get a result and count towards each other's
    ``n_links``. An id identifies one vector, so rows with the same id should be duplicates. Extra columns are ignored,
    and empty input returns no rows.
    """
    if not (-1 <= threshold <= 1 and 0 < settings.target_recall <= 1):
        raise ValueError("threshold must lie in [-1, 1] and target_recall in (0, 1]")
    rows = embeddings.select(F.col(id_column).cast("bigint"), vector_column).toDF(
        "vec_id", "vector"
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.forall("vector", is_finite)
        & F.exists("vector", lambda x: x != 0)
    )
    deduped = (
        rows.filter(is_valid)
        .groupBy("vector")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    distinct_df, n_distinct = materialize_with_aggregate(
        deduped, "distinct-vectors", F.count("*")
    )

    edges = create_small_df(embeddings.sparkSession, [], LINKS_SCHEMA)
    recall = None
    if n_distinct:
        index, recall = _fit_index(distinct_df, n_distinct, threshold, settings)
        edges = checkpoint(
            find_verified_edges(
                distinct_df, index, threshold, settings.block_rows, settings.tile_values
            )
        )

    labels = distinct_df.select(_vector_digest().alias("digest"), "node", "copies")
    for node_attrs in (
        edges.groupBy("node").agg(F.sum("n_links").alias("n_links")),
        connected_components(edges),
    ):
        labels = labels.join(node_attrs.hint("merge"), "node", "left")
    labelled = skew_safe_join(
        rows.select("vec_id", F.when(is_valid, _vector_digest()).alias("digest")),
        labels,
        ["digest"],
        "left",
    )
    n_links = F.zeroifnull(F.col("copies") - 1) + F.zeroifnull("n_links")
    component = F.coalesce("component_id", "node", "vec_id")
    result = labelled.select(
        "vec_id", n_links, component, component.eqNullSafe(F.col("vec_id"))
    )
    return EmbeddingGroups(
        result.toDF("vec_id", "n_links", "component_id", "kept"), recall
    )


def _vector_digest() -> Column:
    """Return a 128-bit hash of the vector, used as a join key to avoid shuffling the vectors again."""
    return F.array(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"))


def _fit_index(
    distinct_df: DataFrame, n_distinct: int, threshold: float, settings: IndexSettings
) -> tuple[MultiIndex, float | None]:
    codewords = settings.codewords(n_distinct)
    sample_size = min(
        max(codewords * _SAMPLE_ROWS_PER_CODEWORD, settings.recall_queries),
        settings.max_sample_rows,
    )
    # Pre-filter to keep the sort small. A margin of ten standard deviations makes an undersized sample very unlikely.
    is_sampled = (
        uniform(F.lit(settings.seed), "vector")
        < (math.sqrt(sample_size) + 10) ** 2 / n_distinct
    )
    sample = (
        distinct_df.filter(is_sampled)
        .orderBy(F.xxhash64("vector"))
        .limit(sample_size)
        .toArrow()
    )
    train_vectors = max(
        (vectors for _, vectors in unit_vectors(sample["vector"])), key=len
    )

    rng = np.random.default_rng(settings.seed)
    index = MultiIndex.fit(train_vectors, codewords, rng)
    index = index.tuned(
        train_vectors[: settings.recall_queries], threshold, settings.target_recall, rng
    )
    while True:
        recall = _measure_recall(
            distinct_df,
            sample[: settings.recall_queries],
            index,
            threshold,
            settings.block_rows,
        )
        _log.info(
            "visiting %d of %d cells gives a recall of %s",
            index.probes,
            len(index.first) ** 2,
            recall,
        )
        if recall is None or recall >= settings.target_recall or index.is_exhaustive:
            return index, recall
        index = index.widened()


def _measure_recall(
    distinct_df: DataFrame,
    queries: pa.Table,
    index: MultiIndex,
    threshold: float,
    block_rows: int,
) -> float | None:
    """Return the index's mean per-query recall over the queries that have at least one true match."""
    queries_by_dim = {
        vectors.shape[1]: (
            np.asarray(queries["node"])[indices],
            vectors,
            index.nearest_cells(vectors),
        )
        for indices, vectors in unit_vectors(queries["vector"])
    }

    def count_matches(nodes: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        query_nodes, query_vectors, query_cells = queries_by_dim[vectors.shape[1]]
        is_match = (query_vectors @ vectors.T >= threshold) & (
            query_nodes[:, None] != nodes
        )
        query_idx = np.flatnonzero(is_match.any(axis=1))
        has_match = is_match.any(axis=0)
        cells = index.nearest_cells(vectors[has_match])
        found = np.array(
            [
                is_candidate_pair(query_cells[[q]], cells[is_match[q, has_match]]).sum()
                for q in query_idx
            ],
            np.int64,
        )
        return pa.record_batch(
            {
                "query": query_nodes[query_idx],
                "links": is_match[query_idx].sum(axis=1),
                "found": found,
            }
        )

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch.slice(start, block_rows)
            for batch in batches
            for start in range(0, len(batch), block_rows)
        )
        for block in blocks:
            for indices, vectors in unit_vectors(block["vector"]):
                if vectors.shape[1] in queries_by_dim:
                    yield count_matches(np.asarray(block["node"])[indices], vectors)

    counts = distinct_df.mapInArrow(
        compare_batches, "query bigint, links bigint, found bigint"
    ).groupBy("query")
    return (
        counts.agg((F.sum("found") / F.sum("links")).alias("recall"))
        .agg(F.avg("recall"))
        .first()[0]
    )
