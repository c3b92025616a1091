"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyloom.session import configured
from tallyloom.storage.scratch import new_scratch_path

# Matches a word: any run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_FRACTION_BITS = 52

# Spark would otherwise keep a finished query's shuffle files until its next garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def split_words(text: Column | str, word: str = WORD_PATTERN) -> Column:
    """Split text into an array of words. Null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(word), 0)


def ascii_lower(word: Column) -> Column:
    """Lowercase only the letters A-Z. ``translate`` is slow, so it is used only for non-ASCII words."""
    is_ascii = F.octet_length(word) == F.length(word)
    return F.when(is_ascii, F.lower(word)).otherwise(
        F.translate(word, ascii_uppercase, ascii_lowercase)
    )


def content_hash(df: DataFrame) -> Column:
    """Hash all columns of a row, regardless of their types."""
    values = [quoted_col(name).cast("string") for name in df.columns]
    return F.xxhash64(*values, *(value.isNull() for value in values))


def uniform(*keys: Column | str) -> Column:
    """Return a pseudorandom number in (0, 1) that depends only on ``keys``, so task retries are deterministic."""
    return (
        F.shiftrightunsigned(F.xxhash64(*keys), 64 - _FRACTION_BITS) + 0.5
    ) / 2.0**_FRACTION_BITS


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it on every lambda call."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def indices(count: Column) -> Column:
    """Return the array ``0, ..., count - 1``, or an empty array unless ``count`` is positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a lookup table of any size. The join is null-safe.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle. Using a struct
    as the join key guarantees this, since no upstream aggregation has partitioned either side by it. Neither side is
    broadcast.
    """
    keyed_lookup = (
        lookup.withColumn("_lookup_key", F.struct(*keys)).drop(*keys).hint("merge")
    )
    return df.join(keyed_lookup, F.struct(*keys) == F.col("_lookup_key"), how).drop(
        "_lookup_key"
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Truncate lineage via compressed Parquet in shared scratch storage. Unlike a checkpoint, this allows column pruning."""
    path = new_scratch_path(df.sparkSession, label)
    with configured(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_aggregate(
    df: DataFrame, label: str, aggregate: Column
) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and compute ``aggregate`` over its rows in the same pass."""
    observation = Observation()
    return (
        materialize(df.observe(observation, aggregate.alias("value")), label),
        observation.get["value"],
    )
