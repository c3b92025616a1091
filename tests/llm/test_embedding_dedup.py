"""Tests for embedding deduplication against a brute-force reference, and for multi-index candidate generation."""

import math

import numpy as np
import pytest

from tallyloom.llm import queries
from tallyloom.llm.cell_links import find_verified_edges
from tallyloom.llm.embedding_dedup import IndexSettings, group_near_duplicate_embeddings
from tallyloom.llm.multi_index import MultiIndex, is_candidate_pair
from tallyloom.session import configured
from tallyloom.sources.tables import table_path
from tests.llm.corpora import reference_connected_components
from tests.support.compare import assert_rows, rows
from tests.support.work import simulate_executor_loss, recorded_work

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force(vectors: np.ndarray) -> list[tuple]:
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    components = reference_connected_components(
        range(len(vectors)), zip(*np.nonzero(adjacency))
    )
    return [
        (i, adjacency[i].sum() - 1, root, root == i) for i, root in components.items()
    ]


def test_query_matches_reference(spark, sample):
    ids, vectors = zip(
        *sample.rows("SELECT vec_id, embedding FROM embeddings ORDER BY vec_id")
    )
    expected = [
        (ids[i], degree, ids[root], is_kept)
        for i, degree, root, is_kept in brute_force(np.array(vectors))
    ]
    assert_rows(
        queries.embedding_duplicates(spark, sample.folder).drop("measured_recall"),
        expected,
    )


def test_query_finds_exact_and_transitive_duplicates(spark, sample, table, output):
    rng = np.random.default_rng(4)
    chain = [
        l2_normalize(
            np.array(
                [
                    row[0]
                    for row in sample.rows(
                        "SELECT embedding FROM embeddings ORDER BY vec_id"
                    )
                ]
            )
        )
    ]
    for _ in range(3):
        chain.append(make_vectors_at_cosine(chain[-1][:40], 0.97, rng))
    vectors = rng.permutation(np.vstack([*chain, chain[0][30:50]])).astype(np.float32)
    embeddings_df = table(
        "vec_id bigint, embedding array<float>", enumerate(vectors.tolist())
    )
    embeddings_df.write.parquet(table_path(output, "embeddings"))
    expected = brute_force(vectors.astype(np.float64))
    assert sum(not is_kept for *_, is_kept in expected) == 140
    assert_rows(
        queries.embedding_duplicates(spark, output).drop("measured_recall"), expected
    )


def test_high_recall_and_no_false_positives_near_threshold(table):
    rng = np.random.default_rng(0)
    originals = l2_normalize(rng.normal(size=(2_000, 64)))
    above = make_vectors_at_cosine(originals[:1_000], 0.9501, rng)
    below = make_vectors_at_cosine(originals[1_000:], 0.9499, rng)
    vectors = np.vstack([originals, above, below])
    result = group_near_duplicate_embeddings(
        table(EMBEDDINGS_SCHEMA, enumerate(vectors.tolist())),
        settings=IndexSettings(cell_rows=8),
    )
    degrees, expected = (
        np.array([row[1] for row in records])
        for records in (rows(result.rows), brute_force(vectors))
    )
    assert expected.sum() == 2_000 and (degrees <= expected).all()
    assert degrees.sum() / expected.sum() >= 0.97 and result.recall >= 0.99


def test_skewed_cell_is_split_into_blocks_without_missing_or_duplicate_edges(
    either_strategy, table
):
    rng = np.random.default_rng(1)
    background = l2_normalize(rng.normal(size=(100, 9)))
    rings = [
        make_vectors_at_cosine(np.repeat(background[:1], 60, axis=0), cosine, rng)
        for cosine in (0.999, 0.988, 0.96, 0.89)
    ]
    cluster = np.vstack(rings)
    vectors = rng.permutation(
        np.vstack(
            [background, cluster, cluster[:5], np.repeat(background[1:2], 100, axis=0)]
        )
    )
    settings = IndexSettings(target_recall=1, cell_rows=16, block_rows=20)
    result = group_near_duplicate_embeddings(
        table(EMBEDDINGS_SCHEMA, enumerate(vectors.tolist())), settings=settings
    )
    assert_rows(result.rows, brute_force(vectors))


def test_dense_cluster_is_grouped_without_pairwise_comparison(spark, table):
    rng = np.random.default_rng(3)
    background = l2_normalize(rng.normal(size=(4_000, 32)))
    embeddings_df = table(
        EMBEDDINGS_SCHEMA,
        enumerate(
            [
                *make_vectors_at_cosine(background[[0] * 2_000], 0.998, rng),
                *background[1:],
            ]
        ),
    )

    def count_shuffled_rows(block_rows: int) -> int:
        with recorded_work(spark) as metrics:
            actual = rows(
                group_near_duplicate_embeddings(
                    embeddings_df,
                    settings=IndexSettings(cell_rows=4, block_rows=block_rows),
                ).rows
            )
        assert actual == [
            (i, 1_999, 0, i == 0) if i < 2_000 else (i, 0, i, True)
            for i in range(5_999)
        ]
        return metrics.shuffled_rows

    # Pairwise comparison with 40-row blocks would shuffle every vector in the cluster 100 times.
    assert count_shuffled_rows(block_rows=40) < 1.2 * count_shuffled_rows(
        block_rows=10_000
    )


class TestTiles:
    @pytest.fixture
    def vectors(self) -> np.ndarray:
        """Return near-duplicate pairs plus a loose cluster containing a third of all rows."""
        rng = np.random.default_rng(5)
        originals = l2_normalize(rng.normal(size=(300, 16)))
        cluster = make_vectors_at_cosine(originals[[0] * 300], 0.955, rng)
        return rng.permutation(
            np.vstack(
                [originals, make_vectors_at_cosine(originals, 0.96, rng), cluster]
            )
        )

    @pytest.fixture
    def index(self) -> MultiIndex:
        return MultiIndex(
            *np.random.default_rng(6).normal(size=(2, 8, 8)) / 4, probes=12
        )

    @pytest.fixture
    def distinct(self, table, vectors):
        records = [(i, 1 + i % 3, vector) for i, vector in enumerate(vectors.tolist())]
        return table("node bigint, copies bigint, vector array<double>", records)

    @pytest.mark.parametrize(
        ("block_rows", "tile_rows"),
        [(1_000, 1_000), (1_000, 100), (1_000, 3), (30, 100)],
    )
    def test_each_candidate_pair_is_compared_once(
        self, spark, vectors, index, distinct, block_rows, tile_rows
    ):
        cells, (left, right) = index.nearest_cells(vectors), np.nonzero(
            vectors @ vectors.T >= 0.95
        )
        is_candidate = is_candidate_pair(cells[left], cells[right]) & (left != right)
        left = left[is_candidate]
        right = right[is_candidate]
        all_nodes = range(len(vectors))
        with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 37}):
            edges_df = find_verified_edges(
                distinct, index, 0.95, block_rows, 16 * tile_rows
            )
            simulate_executor_loss(spark)
            nodes, neighbours, edge_counts = zip(*rows(edges_df.dropna()))
        expected = np.bincount(left, 1 + right % 3, len(vectors))
        assert expected.sum() > 1_000 and np.array_equal(
            np.bincount(nodes, edge_counts, len(vectors)), expected
        )
        assert reference_connected_components(
            all_nodes, zip(nodes, neighbours)
        ) == reference_connected_components(all_nodes, zip(left, right))

    def test_vector_is_shuffled_once_per_tile_regardless_of_probe_count(
        self, spark, vectors, index, distinct
    ):
        edges_df = find_verified_edges(
            distinct, index, 0.95, len(vectors), vectors.size
        )
        with recorded_work(spark) as metrics:
            edges_df.collect()
        assert metrics.shuffled_rows == len(vectors)


def test_cell_size_grows_with_row_count_but_stays_well_below_block_size():
    settings = IndexSettings()
    small, medium, large, huge = (
        n / settings.codewords(n) ** 2 for n in (10**4, 10**6, 10**8, 10**11)
    )
    assert small < medium < large <= huge <= settings.block_rows / 4


def test_codeword_order_preserves_locality():
    rng = np.random.default_rng(7)
    collinear_vectors = rng.uniform(size=(2_000, 1)) * np.ones(6)
    gaps = np.diff(MultiIndex.fit(collinear_vectors, 32, rng).first[:, 0])
    assert np.abs(gaps).mean() < 0.15


@pytest.mark.parametrize("probes", [1, 5, 49])
def test_nearest_cells_are_sorted_by_distance(probes):
    rng = np.random.default_rng(2)
    index = MultiIndex(*rng.normal(size=(2, 7, 3)), probes)
    vectors = rng.normal(size=(50, 6))
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    nearest = np.square(vectors[:, None] - centroids).sum(axis=2).argsort(axis=1)
    assert np.array_equal(index.nearest_cells(vectors), nearest[:, :probes])


def test_edge_case_rows(table, with_clashes):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    collinear_rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [2.0, 2.0]),
        (22, [2.0, 2.0]),
    ]
    other_rows = [
        (None, [2.0, 2.0]),
        (30, [2.0, 2.0, 0.0]),
        (31, [3.0, 3.0, -0.0]),
        (40, [5.0]),
        (41, [-5.0]),
    ]
    embeddings_df = with_clashes(
        table(
            EMBEDDINGS_SCHEMA,
            [*enumerate(invalid_vectors), *collinear_rows, *other_rows],
        )
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), None, 40, 41)] + [
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]
    assert_rows(
        group_near_duplicate_embeddings(embeddings_df).rows,
        expected + [(vec_id, 3, 20, vec_id == 20) for vec_id, _ in collinear_rows],
    )


@pytest.mark.parametrize("vectors", [[], [None], [[1.0]]])
def test_empty_or_single_row_input(table, vectors):
    result = group_near_duplicate_embeddings(
        table(EMBEDDINGS_SCHEMA, enumerate(vectors))
    )
    assert (rows(result.rows), result.recall) == (
        [(0, 0, 0, True)] * len(vectors),
        None,
    )
