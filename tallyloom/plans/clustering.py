"""Sampling and k-means queries over points and embeddings."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.frames import create_small_df
from tallyloom.jobs.point_clustering import (
    DEFAULT_NUM_CLUSTERS,
    cluster_points,
    describe_fit,
    label_points,
    fit_and_assign_clusters,
)
from tallyloom.kernels.lloyd import Progress, squared_shifts
from tallyloom.operators import kmeans, sampling
from tallyloom.operators.vectors import add_distance_to_group_mean
from tallyloom.plans.views import get_strided_centroids, load_finite_points
from tallyloom.sources import points
from tallyloom.sources.points import AXES, EMBEDDING_DIMENSIONS
from tallyloom.sources.tables import load, table_path
from tallyloom.storage.models import cluster_table, write_model
from tallyloom.storage.scratch import new_scratch_path


def point_clustering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 32 clusters to the points from random initial centroids and save the model."""
    return cluster_points(
        spark, table_path(data_dir, "points"), new_scratch_path(spark, "point-clusters")
    )


def point_labelling_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model on ``points``, then use it to assign the new points in ``fast_points`` to clusters."""
    fit_result, _ = kmeans.fit(
        load_finite_points(spark, data_dir),
        Progress(get_strided_centroids(spark, data_dir)),
    )
    model_path = new_scratch_path(spark, "point-model")
    write_model(spark, fit_result.centres, model_path)
    return label_points(
        spark,
        table_path(data_dir, "fast_points"),
        new_scratch_path(spark, "point-labels"),
        model_path,
    )


def generate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic points with the same row count as the ``points`` table."""
    return points.generate_points(
        spark, load(spark, data_dir, "points").count(), DEFAULT_NUM_CLUSTERS
    )


def sample_uniform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 45 points without replacement and 32 points with replacement."""
    finite_points = load_finite_points(spark, data_dir).drop("features")
    without_replacement = sampling.sample_without_replacement(
        finite_points, "point_id", 45
    )
    with_replacement = sampling.sample_with_replacement(
        finite_points, "point_id", DEFAULT_NUM_CLUSTERS
    )
    return without_replacement.select(
        F.lit(False).alias("with_replacement"), "draw_no", *finite_points.columns
    ).union(with_replacement.select(F.lit(True), "draw_no", *finite_points.columns))


def sample_strided(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 32 points at a fixed stride in id order."""
    finite_points = load_finite_points(spark, data_dir).drop("features")
    return sampling.strided(finite_points, "point_id", DEFAULT_NUM_CLUSTERS).select(
        "draw_no", *finite_points.columns
    )


def assign_nearest_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to the nearest of 32 centroids chosen by strided sampling."""
    assignments = kmeans.assign(
        load_finite_points(spark, data_dir), get_strided_centroids(spark, data_dir)
    )
    return assignments.select("point_id", "cluster_id", "sq_distance")


def centroid_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one k-means iteration from 32 strided centroids and report each centroid's squared shift."""
    centroids = get_strided_centroids(spark, data_dir)
    totals = kmeans.compute_cluster_totals(
        load_finite_points(spark, data_dir), centroids
    )
    updated_centroids = totals.means(centroids)
    metrics = {
        "n_points": totals.weight.astype(np.int64),
        "sq_shift": squared_shifts(centroids, updated_centroids),
    }
    return cluster_table(spark, updated_centroids, AXES, metrics)


def cluster_snr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signal-to-noise ratio of quantising the points to 32 strided centroids."""
    totals = kmeans.compute_cluster_totals(
        load_finite_points(spark, data_dir), get_strided_centroids(spark, data_dir)
    )
    rows = (
        [(totals.norm.sum(), totals.distance.sum(), totals.snr)]
        if totals.weight.any()
        else []
    )
    return create_small_df(
        spark, rows, "signal_sum double, noise_sum double, snr double"
    )


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 32 centroids to the points, initialised by strided sampling."""
    initial_state = Progress(get_strided_centroids(spark, data_dir))
    return describe_fit(
        spark, *kmeans.fit(load_finite_points(spark, data_dir), initial_state)
    )


def kmeans_from_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 32 centroids to a sample, then compute exact cluster sizes and squared errors over all points."""
    finite_points = load_finite_points(spark, data_dir)
    centroids = kmeans.fit_on_sample(
        finite_points, "point_id", len(AXES), DEFAULT_NUM_CLUSTERS
    )
    totals = kmeans.compute_cluster_totals(finite_points, centroids)
    metrics = {
        "n_points": totals.weight.astype(np.int64),
        "sq_error": totals.sq_distance,
    }
    return cluster_table(spark, centroids, AXES, metrics)


def vector_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from each labelled embedding to the mean embedding for its label."""
    vectors = points.usable_embeddings(load(spark, data_dir, "embeddings"))
    distances = add_distance_to_group_mean(vectors, "label", EMBEDDING_DIMENSIONS)
    return distances.select("vec_id", "label", "sq_distance", "distance")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a 32-cluster model, then assign each embedding to a cluster."""
    vectors = points.usable_embeddings(load(spark, data_dir, "embeddings"))
    assignments = fit_and_assign_clusters(
        vectors,
        "vec_id",
        EMBEDDING_DIMENSIONS,
        DEFAULT_NUM_CLUSTERS,
        new_scratch_path(spark, "embeddings"),
    )
    return assignments.select("vec_id", "cluster_id")
