"""Small DataFrame helpers shared by sources and operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame. Using Arrow embeds the rows in the query plan, so reading it starts no Python task."""
    records = pa.array([tuple(row) for row in rows], pa.struct(arrow_schema(schema)))
    return spark.createDataFrame(pa.Table.from_struct_array(records), schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns behind a predicate pushdown barrier, so downstream filters do not recompute them.

    Catalyst pushes a filter below a projection by inlining the projected expression, once per reference.
    It cannot do so with the output of a generator, and ``stack(1, ...)`` generates exactly one row.
    """
    return df.select("*", F.stack(F.lit(1), *columns.values()).alias(*columns))


def pin_partitioning(df: DataFrame) -> DataFrame:
    """Freeze the physical plan of ``df`` so that every later read uses the same partitions. Nothing is persisted.

    Spark otherwise recomputes file splits for each query, based on the number of executors available at the time.
    """
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema()), spark
    )
