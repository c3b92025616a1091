"""Deduplication and set operations by key. Null keys never match and are dropped when deduplicating.

Deduplication uses an aggregate, so duplicates of a hot key are reduced to one row per task before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.frames import union_all
from tallyloom.operators.skew import Measured, lookup_join


def first_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Return the first row for each key in ascending ``order``."""
    return _select_row_per_key(
        df, key, F.min_by(_non_key_struct(df, key), F.struct(*order))
    )


def last_per_key(df: DataFrame, key: str, order: Sequence[Column | str]) -> DataFrame:
    """Return the last row for each key in ascending ``order``."""
    return _select_row_per_key(
        df, key, F.max_by(_non_key_struct(df, key), F.struct(*order))
    )


def union_sets_by_key(
    df: DataFrame, key: str, set_id: str, order: Sequence[str]
) -> DataFrame:
    """Union the sets identified by ``set_id``, deduplicating by key.

    The highest set id takes precedence. Within a set, the first row by the integer columns ``order`` is kept.
    """
    return last_per_key(df, key, [set_id, *map(F.bitwise_not, order)])


def union_by_key(dfs: Sequence[DataFrame], key: str, order: Sequence[str]) -> DataFrame:
    """Apply ``union_sets_by_key`` to separate DataFrames, with later ones taking precedence."""
    tagged_df = union_all(
        df.withColumn("_set_no", F.lit(set_no)) for set_no, df in enumerate(dfs)
    )
    return union_sets_by_key(tagged_df, key, "_set_no", order).drop("_set_no")


def semi_join(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose key occurs in ``other``."""
    return lookup_join(
        df, Measured.of(other.select(key).distinct()), [key], "left_semi"
    ).select(df.columns)


def anti_join(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose key does not occur in ``other``, including rows with a null key."""
    return lookup_join(
        df, Measured.of(other.select(key).distinct()), [key], "left_anti"
    ).select(df.columns)


def _non_key_struct(df: DataFrame, key: str) -> Column:
    return F.struct(*(name for name in df.columns if name != key))


def _select_row_per_key(df: DataFrame, key: str, row_agg: Column) -> DataFrame:
    deduplicated_df = (
        df.filter(F.col(key).isNotNull()).groupBy(key).agg(row_agg.alias("_row"))
    )
    return deduplicated_df.select(key, "_row.*").select(df.columns)
