"""Fit and persist k-means models, and use them to assign new points to clusters."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tallyloom.errors import InputError
from tallyloom.kernels.lloyd import MAX_ROUNDS, Progress, StopRule, Totals
from tallyloom.operators import kmeans, sampling
from tallyloom.sources.points import AXES, usable_points
from tallyloom.sources.tables import read_table
from tallyloom.storage.models import (
    FitJournal,
    cluster_table,
    content_digest,
    read_model,
    write_model,
)
from tallyloom.storage.tables import write_table

DEFAULT_NUM_CLUSTERS = 32


def cluster_points(
    spark: SparkSession,
    source: str,
    output: str,
    clusters: int = DEFAULT_NUM_CLUSTERS,
    threshold: float = kmeans.DEFAULT_STOP_RULE.every_shift,
    max_rounds: int = MAX_ROUNDS,
    seed: int = sampling.DEFAULT_SEED,
) -> DataFrame:
    """Run randomly initialised k-means on 3-D points until no centroid's squared shift exceeds ``threshold``.

    Writes ``quarantine``, ``rounds``, the reusable ``model`` and ``clusters``. An interrupted run resumes
    from the last completed iteration.
    """
    points = usable_points(read_table(spark, source, "points")).quarantine_in(output)
    sampled_rows = sorted(
        sampling.sample_with_replacement(points, "point_id", clusters, seed).collect(),
        key=lambda r: r.draw_no,
    )
    initial_centroids = np.array([row.features for row in sampled_rows]).reshape(
        -1, len(AXES)
    )

    stop_rule = StopRule(every_shift=threshold, max_rounds=max_rounds)
    journal = FitJournal(
        spark,
        output,
        points.agg(content_digest("point_id", *AXES)).first()[0],
        initial_centroids,
        stop_rule,
    )
    fit_state, totals = kmeans.fit(
        points, journal.resume(), stop_rule, after_round=journal.record
    )
    write_model(spark, fit_state.centres, output)

    seed_ids = np.array([row.point_id for row in sampled_rows], np.int64)
    summary_df = describe_fit(spark, fit_state, totals, seed_point_id=seed_ids)
    columns = ["cluster_id", "seed_point_id", *AXES, "n_points", "rounds", "converged"]
    return write_table(summary_df.select(columns).coalesce(1), output, "clusters")


def label_points(
    spark: SparkSession, source: str, output: str, model: str
) -> DataFrame:
    """Assign each 3-D point to the nearest centroid of a saved model, without updating the model.

    ``model`` is the output folder of ``cluster_points``. Writes ``quarantine``, ``labelled``, and ``cluster_sizes``
    with the number of new points per cluster, including empty clusters.
    """
    centroids = read_model(spark, model, len(AXES))
    if not len(centroids):
        raise InputError(f"the model in {model} has no centres")
    points = usable_points(read_table(spark, source, "points")).quarantine_in(output)
    assignments_df = kmeans.assign(points, centroids).select(
        "point_id", "cluster_id", "sq_distance"
    )
    labelled_df = write_table(assignments_df, output, "labelled")

    counts = dict(labelled_df.groupBy("cluster_id").count().collect())
    sizes = np.array(
        [counts.get(cluster_id, 0) for cluster_id in range(len(centroids))], np.int64
    )
    write_table(
        cluster_table(spark, centroids, AXES, {"n_points": sizes}).coalesce(1),
        output,
        "cluster_sizes",
    )
    return labelled_df


def describe_fit(
    spark: SparkSession,
    fit_state: Progress,
    totals: Totals,
    **extra_columns: np.ndarray,
) -> DataFrame:
    """Return each 3-D cluster's centroid and ``n_points``, along with the fit's ``rounds`` and ``converged``."""
    summary_columns = {
        "n_points": totals.weight.astype(np.int64),
        "rounds": np.int32(fit_state.rounds),
        "converged": np.bool_(fit_state.converged),
    }
    return cluster_table(
        spark, fit_state.centres, AXES, summary_columns | extra_columns
    )


def fit_and_assign_clusters(
    vectors: DataFrame, id_col: str, dimensions: int, clusters: int, output: str
) -> DataFrame:
    """Fit k-means from evenly spaced seeds, save it as ``model``, and use the saved model to add ``cluster_id``."""
    spark = vectors.sparkSession
    fit_state, _ = kmeans.fit(
        vectors, Progress(kmeans.strided_seeds(vectors, id_col, dimensions, clusters))
    )
    write_model(spark, fit_state.centres, output)
    return kmeans.assign(vectors, read_model(spark, output, dimensions))
