"""Set operations on DataFrames with the same columns. Results are always deduplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.unionByName(right).distinct()


def intersection(left: DataFrame, right: DataFrame) -> DataFrame:
    return (
        _flag_membership(left, right)
        .filter(F.col("_in_left") & F.col("_in_right"))
        .select(left.columns)
    )


def difference(left: DataFrame, right: DataFrame) -> DataFrame:
    return (
        _flag_membership(left, right).filter(~F.col("_in_right")).select(left.columns)
    )


def map_distinct(df: DataFrame, expr: Column) -> DataFrame:
    """Evaluate ``expr`` on each row and return the distinct values."""
    return df.select(expr).distinct()


def for_all(predicate: Column) -> Column:
    """Return an aggregate that is true if every row satisfies ``predicate``, ignoring nulls. True for empty input."""
    return F.coalesce(F.bool_and(predicate), F.lit(True))


def exists(predicate: Column) -> Column:
    """Return an aggregate that is true if any row satisfies ``predicate``. False for empty input."""
    return F.coalesce(F.bool_or(predicate), F.lit(False))


def _flag_membership(left: DataFrame, right: DataFrame) -> DataFrame:
    # Spark's built-in intersect and except join before deduplicating, which sends all duplicates of a row to one task.
    tagged = left.withColumn("_is_left", F.lit(True)).unionByName(
        right.withColumn("_is_left", F.lit(False))
    )
    return tagged.groupBy(*left.columns).agg(
        F.bool_or("_is_left").alias("_in_left"),
        F.bool_or(~F.col("_is_left")).alias("_in_right"),
    )
