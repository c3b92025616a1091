"""Hot key detection and skew-aware joins."""

import logging
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tallyloom.frames import create_small_df
from tallyloom.settings import BROADCAST_BYTES, HOT_KEY_ROWS, SHUFFLE_PARTITIONS
from tallyloom.storage.scratch import checkpoint_and_aggregate

_log = logging.getLogger(__name__)

# The sampling fraction is chosen to yield about this many rows for a key at the hot key threshold.
_SAMPLED_ROWS_PER_HOT_KEY = 200

# Target size of each salt bucket as a fraction of a partition, so that hashing distributes the buckets evenly.
_SLICE_SIZE = 0.25

# Hash table overhead per row and per field, excluding variable-length data.
_ROW_BYTES = 32
_FIELD_BYTES = 8


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys that exceed half of an average shuffle partition, or None if there are none.

    The result contains each key's ``_key_hash`` and its number of salt buckets, ``_slices``. There are at most two
    hot keys per partition, so the result has a broadcast hint. Key counts are estimated from a sample, which only
    affects how rows are routed.
    """
    spark = df.sparkSession
    num_partitions = SHUFFLE_PARTITIONS.of(spark)
    min_rows = max(1, HOT_KEY_ROWS.of(spark))
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    key_counts = dict(
        df.select(F.xxhash64(*keys).alias("_key_hash"))
        .sample(fraction, seed=0)
        .rollup("_key_hash")
        .count()
        .filter(F.col("count") >= min_rows * fraction)
        .orderBy(F.desc("count"))
        .limit(2 * num_partitions + 1)
        .collect()
    )
    total = key_counts.pop(None, 0)
    partition_ratios = {
        key_hash: count * num_partitions / total
        for key_hash, count in key_counts.items()
    }
    hot_keys = [
        (key_hash, math.ceil(ratio / _SLICE_SIZE))
        for key_hash, ratio in partition_ratios.items()
        if ratio > 0.5
    ]
    if not hot_keys:
        return None
    _log.info("splitting %d hot values of %s", len(hot_keys), ", ".join(keys))
    return F.broadcast(
        create_small_df(spark, hot_keys, "_key_hash bigint, _slices int")
    )


def split_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows with regular keys and rows with hot keys. The latter is None if no key is hot."""
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return df, None
    join_condition = F.xxhash64(*keys) == F.col("_key_hash")
    return df.join(hot_keys, join_condition, "left_anti"), df.join(
        hot_keys, join_condition, "left_semi"
    )


class Measured(NamedTuple):
    """A DataFrame with its estimated in-memory size as a hash table.

    Spark's own size estimate is unreliable for rows that were exploded or decoded from a small input.
    """

    rows: DataFrame
    size_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> "Measured":
        """Checkpoint ``df`` and estimate its size in the same pass."""
        row_bytes = sum(
            (
                _estimate_value_bytes(df[field.name], field.dataType)
                for field in df.schema
            ),
            F.lit(_ROW_BYTES),
        )
        return cls(*checkpoint_and_aggregate(df, F.zeroifnull(F.sum(row_bytes))))

    @property
    def is_small(self) -> bool:
        return self.size_bytes <= BROADCAST_BYTES.of(self.rows.sparkSession)

    def reduced_to(self, df: DataFrame) -> "Measured":
        """Reuse this size estimate for a derived DataFrame, which must be no larger than this one."""
        return Measured(df, self.size_bytes)

    def for_join(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if it is small enough, or a sort-merge join hint otherwise."""
        return F.broadcast(self.rows) if self.is_small else self.rows.hint("merge")


def lookup_join(
    df: DataFrame, lookup: Measured, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed ``df`` to ``lookup``. Supports inner, left, semi and anti joins.

    Uses a broadcast join for a small lookup table and a salted shuffle join for a large one.
    """
    if lookup.is_small:
        return df.join(lookup.for_join(), list(keys), how)
    return KeySalter(df, keys).join(df, lookup.rows, how)


class KeySalter:
    """Salts hot join keys to spread them across tasks, for ``reference_df`` or any similarly distributed table.

    Each row with a hot key gets one of several salts, and matching lookup rows are replicated once per salt.
    Salts are derived from row content, so partitioning is deterministic across task retries.
    """

    def __init__(self, reference_df: DataFrame, keys: Sequence[str]):
        self._hot = find_hot_keys(reference_df, keys)
        # Equal values of different types hash differently, so cast both sides to the reference key types.
        self._key_hash = F.xxhash64(
            *(F.col(key).try_cast(reference_df.schema[key].dataType) for key in keys)
        )
        self.keys = [*keys] if self._hot is None else [*keys, "_salt"]

    def join(self, df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        return (
            self.scatter(df)
            .join(self.replicate(lookup).hint("merge"), self.keys, how)
            .drop("_salt")
        )

    def scatter(self, df: DataFrame) -> DataFrame:
        return self._salted(df, F.pmod(F.xxhash64(*df.columns), "_slices").cast("int"))

    def replicate(self, lookup: DataFrame) -> DataFrame:
        return self._salted(
            lookup, F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
        )

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        if self._hot is None:
            return df
        with_salt_counts = df.join(
            self._hot, self._key_hash == F.col("_key_hash"), "left"
        ).fillna({"_slices": 1})
        return with_salt_counts.select(*df.columns, salt.alias("_salt"))


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    match kind:
        case StringType() | BinaryType():
            payload_bytes = F.octet_length(value)
        case ArrayType():
            payload_bytes = F.aggregate(
                value,
                F.lit(0),
                lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType),
            )
        case MapType():
            payload_bytes = F.octet_length(F.to_json(value))
        case StructType():
            payload_bytes = sum(
                (
                    _estimate_value_bytes(value[field.name], field.dataType)
                    for field in kind
                ),
                F.lit(0),
            )
        case _:
            payload_bytes = F.lit(0)
    return _FIELD_BYTES + F.zeroifnull(payload_bytes)
