"""Ranking operators: top row, global ranking and bottom-k values per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.frames import union_all
from tallyloom.operators.ordering import number_rows


def top_row(df: DataFrame, metric: str, tie_break: str) -> DataFrame:
    """Return the row that ``rank_by_metric`` ranks first, without a full sort. Empty input yields no rows."""
    return df.orderBy(*_ranking_order(metric, tie_break)).limit(1)


def rank_by_metric(df: DataFrame, metric: str, tie_break: str) -> DataFrame:
    """Add a consecutive ``rank_no`` ordered by ``metric`` descending (nulls last), then ``tie_break`` ascending."""
    return number_rows(df, _ranking_order(metric, tie_break), "rank_no")


def bottom_k(dfs: Sequence[DataFrame], key: str, value: str, k: int) -> DataFrame:
    """Return the ``k`` smallest non-null values per key across all inputs, with a ``rank_no``. Duplicates are kept.

    Values are pre-aggregated into counts, so only distinct values are sorted, and at most ``k`` of them per key
    and task reach the final window.
    """
    combined = union_all(df.select(key, value) for df in dfs).filter(
        F.col(value).isNotNull()
    )
    window = Window.partitionBy(key).orderBy(value)
    ranked_counts = (
        combined.groupBy(key, value)
        .count()
        .withColumn("_place", F.row_number().over(window))
    )
    rank_ranges = ranked_counts.filter(F.col("_place") <= k).withColumn(
        "_last", F.sum("count").over(window)
    )
    first_rank = F.col("_last") - F.col("count") + 1
    last_rank = F.least("_last", F.lit(k))
    ranks = F.explode(F.sequence(first_rank.cast("int"), last_rank.cast("int")))
    return rank_ranges.filter(first_rank <= k).select(
        key, ranks.alias("rank_no"), value
    )


def _ranking_order(metric: str, tie_break: str) -> list[Column]:
    return [F.desc_nulls_last(metric), F.asc(tie_break)]
