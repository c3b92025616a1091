"""Distributed k-means over a ``features`` array column of finite doubles or of 64-bit integers.

Centroids are a matrix with one row per ``cluster_id``; integer centroids give an integer fit. Each iteration is one
pass over the cached points, in which every task emits one row of partial sums per centroid. MLlib's k-means is not
used because it does not support explicit initial centroids, integer means or these stopping criteria.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numeric import seeded_uniform, squared_distance, vector_sum
from tallyloom.kernels.arrays import from_matrix, to_matrix
from tallyloom.kernels.lloyd import (
    Progress,
    StopRule,
    Totals,
    find_nearest_centroids,
    run_iterations,
    spread_seeds,
)
from tallyloom.operators import sampling
from tallyloom.storage.scratch import checkpoint

# By default, a fit has converged once no centroid's squared shift exceeds this tolerance.
DEFAULT_STOP_RULE = StopRule(every_shift=0.01)

# Up to this many partial sums, across all tasks, are added on the driver to avoid an extra shuffle.
_MAX_COLLECTED_SUMS = 100_000

# With fewer blocks per task, task startup overhead exceeds the compute time per iteration.
_BLOCKS_PER_TASK = 8

RoundCallback = Callable[[Progress], None]


def collect_centres(df: DataFrame, order: str, dimensions: int) -> np.ndarray:
    """Collect the ``features`` of a small, model-sized DataFrame into a matrix sorted by ``order``."""
    sorted_rows = sorted(df.select(order, "features").collect())
    return np.array([row.features for row in sorted_rows]).reshape(
        len(sorted_rows), dimensions
    )


def strided_seeds(
    points: DataFrame, row_id: str, dimensions: int, k: int
) -> np.ndarray:
    """Return ``k`` points evenly spaced in ``row_id`` order, or an empty matrix if there are no points."""
    return collect_centres(
        sampling.strided(points.select(row_id, "features"), row_id, k),
        "draw_no",
        dimensions,
    )


def assign(points: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the nearest centroid's ``cluster_id`` and ``sq_distance`` without a shuffle. Ties go to the lowest id."""

    @F.arrow_udf("cluster_id int, sq_distance double")
    def find_nearest_centroid(features: pa.Array) -> pa.Array:
        assignments = find_nearest_centroids(
            to_matrix(features, centres.shape[1]), centres
        )
        return pa.StructArray.from_arrays(
            assignments, names=["cluster_id", "sq_distance"]
        )

    return points.withColumn("_nearest", find_nearest_centroid("features")).select(
        *points.columns, "_nearest.*"
    )


def compute_cluster_totals(points: DataFrame, centres: np.ndarray) -> Totals:
    """Compute each cluster's point count, coordinate sums and distance sums in a single pass."""
    return _aggregate_blocks(_pack_blocks(points, centres), centres)


def fit(
    points: DataFrame,
    start: Progress,
    rule: StopRule = DEFAULT_STOP_RULE,
    weight: str | None = None,
    after_round: RoundCallback | None = None,
) -> tuple[Progress, Totals]:
    """Run k-means from ``start`` and return the final state and the cluster totals for the final centroids.

    Fitting deduplicated vectors with their counts as ``weight`` gives the same centroids as the original data.
    """
    with _cached(_pack_blocks(points, start.centres, weight)) as (blocks, n_tasks):
        totals_fn = partial(
            _aggregate_blocks,
            blocks,
            merge_first=n_tasks * start.centres.size > _MAX_COLLECTED_SUMS,
        )
        return run_iterations(totals_fn, start, rule, after_round)


def fit_on_sample(
    points: DataFrame,
    row_id: str,
    dimensions: int,
    k: int,
    rows_per_centre: int = 128,
    restarts: int = 3,
    seed: int = sampling.DEFAULT_SEED,
) -> np.ndarray:
    """Approximate the centroids in two passes, keeping the best of ``restarts`` fits on a weighted sample."""
    sample = _importance_sample(points, row_id, dimensions, k * rows_per_centre, seed)
    if sample is None:
        return np.empty((0, dimensions))
    rng = np.random.default_rng(seed)
    rule = StopRule(every_shift=0.0, max_rounds=30)
    initial_states = [Progress(spread_seeds(*sample, k, rng)) for _ in range(restarts)]
    results = [
        run_iterations(partial(Totals.of, *sample), state, rule)
        for state in initial_states
    ]
    return min(results, key=lambda result: result[1].sq_distance.sum())[0].centres


def _pack_blocks(
    points: DataFrame, centres: np.ndarray, weight: str | None = None
) -> DataFrame:
    """Serialize the points into one binary ``block`` per Arrow batch to avoid per-row overhead in each iteration."""
    dimensions = centres.shape[1]
    dtype = centres.dtype

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = np.vstack(
                [batch["weight"].to_numpy(), to_matrix(batch["features"], dimensions).T]
            )
            yield pa.record_batch(
                {"block": [block.astype(dtype, copy=False).tobytes()]}
            )

    weighted_df = points.select(
        "features", (F.col(weight) if weight else F.lit(1)).alias("weight")
    )
    return weighted_df.mapInArrow(pack_batches, "block binary")


@contextmanager
def _cached(blocks: DataFrame) -> Iterator[tuple[DataFrame, int]]:
    """Cache the blocks and yield them with their task count, repartitioning if too few cores would be used."""
    with ExitStack() as stack:
        stack.callback(blocks.persist().unpersist)
        partition_ids = blocks.select(F.spark_partition_id().alias("task"))
        n_blocks, n_tasks = partition_ids.agg(
            F.count("*"), F.size(F.collect_set("task"))
        ).first()
        target_tasks = min(
            blocks.sparkSession.sparkContext.defaultParallelism,
            n_blocks // _BLOCKS_PER_TASK,
        )
        if target_tasks >= 2 * n_tasks > 0:
            # Checkpoint before repartitioning, because a retried task might batch its points differently.
            blocks, n_tasks = checkpoint(blocks).repartition(target_tasks), target_tasks
            stack.callback(blocks.persist().unpersist)
        yield blocks, n_tasks


def _aggregate_blocks(
    blocks: DataFrame, centres: np.ndarray, merge_first: bool = True
) -> Totals:
    """Compute cluster totals over all blocks. With ``merge_first``, Spark merges the partial sums before collecting."""
    sums_df = _compute_partial_sums(blocks, centres)
    if merge_first:
        sums_df = sums_df.groupBy("cluster_id").agg(
            *(F.sum(name).alias(name) for name in Totals._fields if name != "position"),
            vector_sum("position", centres.shape[1]).alias("position"),
        )
    totals = Totals.of(centres[:0], np.empty(0, centres.dtype), centres)
    for row in sums_df.collect():
        for name, cluster_sums in totals._asdict().items():
            cluster_sums[row.cluster_id] += row[name]
    return totals


def _compute_partial_sums(blocks: DataFrame, centres: np.ndarray) -> DataFrame:
    """Compute the fields of ``Totals`` per task and ``cluster_id``."""

    def aggregate_block(block: pa.BinaryScalar) -> Totals:
        matrix = np.frombuffer(block.as_py(), centres.dtype).reshape(
            1 + centres.shape[1], -1
        )
        return Totals.of(matrix[1:].T, matrix[0], centres)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block_totals = (
            aggregate_block(block) for batch in batches for block in batch["block"]
        )
        if first := next(block_totals, None):
            totals = reduce(Totals.plus, block_totals, first)
            columns = totals._replace(position=from_matrix(totals.position))._asdict()
            yield pa.record_batch({"cluster_id": np.arange(len(centres)), **columns})

    sql_type = "bigint" if np.issubdtype(centres.dtype, np.integer) else "double"
    return blocks.mapInArrow(
        aggregate_partition,
        f"cluster_id bigint, weight {sql_type}, norm double, distance double, sq_distance double, "
        f"position array<{sql_type}>",
    )


def _importance_sample(
    points: DataFrame, row_id: str, dimensions: int, size: int, seed: int
) -> tuple[np.ndarray, np.ndarray] | None:
    """Sample roughly ``size`` to ``2 * size`` points with their weights, or return None if the input is empty.

    Points far from the mean are oversampled and down-weighted accordingly, so that rare outliers, which can dominate
    the error, are not missed (lightweight coresets: Bachem, Lucic and Krause, 2018). Importance scores
    average 2, which bounds the sample size regardless of the input size.
    """
    feature_cols = [F.col("features")[axis] for axis in range(dimensions)]
    n_points, mean, variances = points.agg(
        F.count("*"),
        F.array(*map(F.avg, feature_cols)),
        F.array(*map(F.var_pop, feature_cols)),
    ).first()
    if not n_points:
        return None
    # The last digits of a distributed sum depend on the partitioning, so round to keep the sample reproducible.
    rounded_mean = [float(f"{value:.6g}") for value in mean]
    mean_sq_distance = float(
        f"{sum(variances) + math.dist(mean, rounded_mean) ** 2:.3g}"
    )
    importance = 1 + squared_distance(F.col("features"), F.lit(rounded_mean)) / (
        mean_sq_distance or 1.0
    )
    scored_df = points.select(
        row_id,
        "features",
        F.least(importance * size / n_points, F.lit(1.0)).alias("chance"),
    )
    sample = (
        scored_df.filter(seeded_uniform(seed, row_id) < F.col("chance"))
        .toArrow()
        .sort_by(row_id)
    )
    return to_matrix(sample["features"], dimensions), 1 / sample["chance"].to_numpy()
