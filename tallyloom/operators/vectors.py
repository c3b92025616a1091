"""Distances between vector columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numeric import squared_distance, vector_sum
from tallyloom.operators.skew import Measured, lookup_join


def add_distance_to_group_mean(
    vectors: DataFrame, group_col: str, dimensions: int
) -> DataFrame:
    """Add ``sq_distance`` and ``distance`` from each row's ``features`` to its group mean, dropping null groups."""
    valid_vectors = vectors.filter(F.col(group_col).isNotNull())
    totals = valid_vectors.groupBy(group_col).agg(
        vector_sum("features", dimensions).alias("_sums"), F.count("*").alias("_n")
    )
    means = totals.select(
        group_col,
        F.transform("_sums", lambda total: total / F.col("_n")).alias("_mean"),
    )
    return (
        lookup_join(valid_vectors, Measured.of(means), [group_col])
        .withColumn("sq_distance", squared_distance(F.col("features"), F.col("_mean")))
        .withColumn("distance", F.sqrt("sq_distance"))
        .drop("_mean")
    )
