"""Run a streaming job over all currently available input. Intended for periodic runs from a scheduler."""

import math

from pyspark.sql import DataFrame, SparkSession

from tallyloom.errors import InputError
from tallyloom.sources.tables import SCHEMAS
from tallyloom.storage.files import exists
from tallyloom.streaming.articles import LanguageRanking
from tallyloom.streaming.clusters import ClusterTotals, OnlineKMeans
from tallyloom.streaming.posts import LatestLengthStatus, TrendingPosts
from tallyloom.streaming.signals import (
    ValueChangeFilter,
    LatestDerivedValues,
    QuadraticRoots,
)
from tallyloom.streaming.threads import BestAnswerScores

# Maps each stream name to its job class and the table that defines its input schema.
STREAMS = {
    "language-ranking": (LanguageRanking, "article_lines"),
    "best-answer-scores": (BestAnswerScores, "postings"),
    "trending-posts": (TrendingPosts, "posts"),
    "length-colours": (LatestLengthStatus, "posts"),
    "quadratic-roots": (QuadraticRoots, "signal_updates"),
    "latest-derived": (LatestDerivedValues, "signal_updates"),
    "changes-only": (ValueChangeFilter, "signal_updates"),
    "cluster-totals": (ClusterTotals, "points"),
    "online-kmeans": (OnlineKMeans, "points"),
}


def catch_up(
    spark: SparkSession, source: str, output: str, stream: str, batch_gb: float = 64
) -> DataFrame:
    """Incrementally update a stream's stored result from the new Parquet files in a folder.

    Processes the entire backlog, oldest files first, in micro-batches of about ``batch_gb`` gigabytes.
    """
    if not exists(spark, source):
        raise InputError(f"no input found at {source}")
    job_class, table_name = STREAMS[stream]
    job = job_class(spark, output)
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", math.ceil(batch_gb * 1e9)
    )
    job.catch_up(reader.parquet(source))
    return job.result()
