"""Exact-size sampling. Results are deterministic for a given input and seed, regardless of partitioning."""

import random
from collections import Counter
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.errors import InputError
from tallyloom.frames import create_small_df
from tallyloom.functions.numeric import int_div, seeded_hash
from tallyloom.operators.ordering import (
    number_report_rows,
    position,
    scan_in_order,
    sum_over_sequence,
)
from tallyloom.storage.scratch import checkpoint_and_aggregate

DEFAULT_SEED = 42

# Each pass of ``strided`` splits an id range into at most 2^12 buckets, until at most this many rows per draw remain.
_MAX_BITS_PER_PASS = 12
_ROWS_FETCHED_PER_DRAW = 256


def sample_without_replacement(
    df: DataFrame, row_id: str, k: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``k`` distinct rows, or all rows if there are fewer, adding a 0-based ``draw_no``.

    Each task keeps only its local top ``k`` rows by hash.
    """
    random_order = [seeded_hash(seed, row_id), row_id]
    return number_report_rows(
        df.orderBy(*random_order).limit(k), random_order, "draw_no", start=0
    )


def sample_with_replacement(
    df: DataFrame, row_id: str, k: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``k`` rows uniformly with replacement, adding a 0-based ``draw_no``. Empty input yields no rows.

    Drawing ``k`` random indices determines which draws select the same row. The distinct indices are then
    mapped to a uniform sample without replacement, which avoids numbering the whole table.
    """
    n_rows, rng = df.count(), random.Random(seed)
    slot_by_index: dict[int, int] = {}
    draws = [
        (draw_no, slot_by_index.setdefault(rng.randrange(n_rows), len(slot_by_index)))
        for draw_no in range(k)
        if n_rows
    ]
    sampled = sample_without_replacement(
        df, row_id, len(slot_by_index), rng.getrandbits(31)
    ).withColumnRenamed("draw_no", "_slot")
    return sampled.join(
        F.broadcast(create_small_df(df.sparkSession, draws, "draw_no int, _slot int")),
        "_slot",
    ).drop("_slot")


def sample_stratified(
    df: DataFrame,
    stratum_col: str,
    strata: Sequence,
    row_id: str,
    k: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample ``k`` distinct rows per stratum, adding a 1-based ``draw_no``. Fails if a stratum has too few rows."""
    # Spark pushes the row number limit down to each task, before the shuffle.
    window = Window.partitionBy(stratum_col).orderBy(seeded_hash(seed, row_id), row_id)
    numbered = df.filter(F.col(stratum_col).isin(*strata)).withColumn(
        "draw_no", F.row_number().over(window)
    )
    sampled, sampled_strata = checkpoint_and_aggregate(
        numbered.filter(F.col("draw_no") <= k), F.collect_list(stratum_col)
    )
    validate_stratum_sizes(Counter(sampled_strata), strata, k)
    return sampled


def validate_stratum_sizes(sizes: dict, strata: Sequence, k: int) -> None:
    """Raise an ``InputError`` listing any ``strata`` that have fewer than ``k`` rows."""
    undersized = [
        f"{stratum} has {sizes.get(stratum, 0)}"
        for stratum in strata
        if sizes.get(stratum, 0) < k
    ]
    if undersized:
        raise InputError(
            f"{k} rows are needed of each group, but {', '.join(undersized)}"
        )


def strided(df: DataFrame, row_id: str, k: int) -> DataFrame:
    """Select the rows at positions ``draw_no * (n div k)`` among ``n`` rows ordered by a unique integer id.

    Avoids a global sort: repeated bucket counts narrow down the id ranges containing the target positions, and
    only the few rows in those ranges are collected. Empty input yields no rows.
    """
    ids = F.col(row_id).cast("bigint")
    n_rows, min_id, max_id = df.agg(
        F.count("*"), F.zeroifnull(F.min(ids)), F.zeroifnull(F.max(ids))
    ).first()
    candidates = df
    id_span = max_id - min_id
    max_bucket_size = n_rows
    positions = np.arange(k if n_rows else 0) * (n_rows // k)
    while n_rows > k * _ROWS_FETCHED_PER_DRAW and id_span:
        bits = min(
            _MAX_BITS_PER_PASS,
            (4 * max_bucket_size // _ROWS_FETCHED_PER_DRAW).bit_length(),
        )
        bucket = F.shiftright(ids, max(0, id_span.bit_length() - bits))
        bucket_stats = candidates.groupBy(bucket).agg(
            F.count("*"), F.min(ids), F.max(ids)
        )
        _, sizes, min_ids, max_ids = np.array(sorted(bucket_stats.collect())).T
        target_buckets = np.searchsorted(sizes.cumsum(), positions, side="right")
        is_target = np.isin(np.arange(len(sizes)), target_buckets)
        positions -= np.where(is_target, 0, sizes).cumsum()[target_buckets]
        candidates = df.filter(
            _build_range_predicate(row_id, min_ids[is_target], max_ids[is_target])
        )
        n_rows = sizes[is_target].sum()
        id_span = int((max_ids - min_ids)[is_target].max())
        max_bucket_size = int(sizes[is_target].max())
    sampled = candidates.toArrow().sort_by(row_id).take(positions)
    numbered = sampled.append_column(
        "draw_no", [np.arange(len(sampled), dtype=np.int32)]
    )
    return df.sparkSession.createDataFrame(
        numbered, df.withColumn("draw_no", F.lit(0)).schema
    )


def sample_strided_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], k: int
) -> DataFrame:
    """Sample like ``strided``, but per group and in any ``order``. Adds the group size as ``n_rows``."""
    indexed = scan_in_order(
        df, keys, order, {"_at": position(), "n_rows": sum_over_sequence(F.lit(1))}
    )
    row_index = F.col("_at")
    stride = int_div(F.col("n_rows"), k)
    candidates = indexed.filter((row_index == 0) | (F.try_mod(row_index, stride) == 0))
    draws = F.filter(
        F.sequence(F.lit(0), F.lit(k - 1)),
        lambda draw_no: draw_no * stride == row_index,
    )
    return candidates.withColumn("draw_no", F.explode(draws)).drop("_at")


def _build_range_predicate(
    column: str, lower_bounds: np.ndarray, upper_bounds: np.ndarray
) -> str:
    """Build a SQL range predicate that supports Parquet page skipping.

    The ORs form a balanced tree, so Spark can plan the query for any number of ranges.
    """
    if len(lower_bounds) == 1:
        return f"`{column}` >= {lower_bounds[0]} AND `{column}` <= {upper_bounds[0]}"
    halves = zip(np.array_split(lower_bounds, 2), np.array_split(upper_bounds, 2))
    return " OR ".join(f"({_build_range_predicate(column, *half)})" for half in halves)
