"""Tests that results can be recomputed after executors lose their shuffle files and cached blocks."""

import numpy as np
import pytest

from tallyloom.kernels.lloyd import Progress, StopRule
from tallyloom.operators import kmeans
from tallyloom.plans import (
    posts,
    posts_sql,
    questions,
    questions_sql,
    routes,
    routes_sql,
    sequences,
    sequences_sql,
)
from tallyloom.plans.views import get_strided_centroids, load_finite_points
from tests.support.compare import assert_matches_sql
from tests.support.work import simulate_executor_loss

QUERIES_AND_SQL = {
    posts.sort_by_metric: posts_sql.RANKED_POSTS,
    questions.join_parent_children: questions_sql.THREADS,
    routes.bfs_levels: routes_sql.HOP_COUNTS,
    sequences.running_max_ratio: sequences_sql.LINE_OF_SIGHT,
}


@pytest.mark.parametrize("query", QUERIES_AND_SQL, ids=lambda query: query.__name__)
def test_query_recomputes_after_executor_loss(as_if_huge, spark, awkward, query):
    result_df = query(spark, awkward.folder)
    result_df.collect()
    simulate_executor_loss(spark)
    assert_matches_sql(result_df, awkward.sql(QUERIES_AND_SQL[query]))


def test_kmeans_tolerates_executor_loss_after_every_iteration(spark, awkward):
    points_df = load_finite_points(spark, awkward.folder).repartition(3, "point_id")
    initial_state = Progress(get_strided_centroids(spark, awkward.folder))
    stop_rule = StopRule(max_rounds=3)
    baseline, _ = kmeans.fit(points_df, initial_state, stop_rule)
    recovered, _ = kmeans.fit(
        points_df,
        initial_state,
        stop_rule,
        after_round=lambda progress: simulate_executor_loss(spark),
    )
    assert np.allclose(recovered.centres, baseline.centres)
