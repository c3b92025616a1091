"""Derived datasets shared by several named queries."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tallyloom.jobs.point_clustering import DEFAULT_NUM_CLUSTERS
from tallyloom.operators import kmeans
from tallyloom.sources.articles import parse_articles
from tallyloom.sources.points import AXES, usable_points
from tallyloom.sources.tables import load


def load_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_articles(load(spark, data_dir, "article_lines")).accepted


def load_finite_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_points(load(spark, data_dir, "points")).accepted


def get_strided_centroids(spark: SparkSession, data_dir: str) -> np.ndarray:
    return kmeans.strided_seeds(
        load_finite_points(spark, data_dir), "point_id", len(AXES), DEFAULT_NUM_CLUSTERS
    )
