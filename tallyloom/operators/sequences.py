"""Order-dependent operators for event sequences and long texts."""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.frames import with_columns_no_pushdown, union_all
from tallyloom.functions.numeric import is_finite
from tallyloom.functions.text import bracket_profile
from tallyloom.kernels import sight
from tallyloom.operators.ordering import (
    SEGMENT,
    partition_into_segments,
    max_before,
    scan_in_order,
    sum_before,
    add_segment_carries,
    drop_adjacent_duplicates,
)
from tallyloom.operators.skew import split_hot_keys
from tallyloom.session import NARROW_ROW_ARROW_CONF, configured
from tallyloom.storage.scratch import checkpoint, checkpoint_and_count


def line_of_sight(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], height: str
) -> DataFrame:
    """Add ``pos``, the distance from the first row, and ``max_ratio``, the running maximum of height / distance.

    The observer is at the first row, which has a ratio of 0. Duplicates and rows without a finite height are
    dropped. Distinct rows that tie on ``order`` are all kept, ordered by ascending height and then by the remaining
    columns. Long profiles are sorted once, in segments, and then processed in blocks of rows.
    """
    order = [
        name
        for name in dict.fromkeys([*order, height, *df.columns])
        if name not in keys
    ]
    valid_df = df.filter(is_finite(F.col(height)))
    regular_df, hot_df = split_hot_keys(valid_df, keys) if keys else (None, valid_df)
    strategies = (
        (regular_df, _line_of_sight_windowed),
        (hot_df, _line_of_sight_blocked),
    )
    return union_all(
        compute(subset, keys, order, height)
        for subset, compute in strategies
        if subset is not None
    )


def event_balance(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], step: Column
) -> DataFrame:
    """Check that each key's events are properly nested, returning ``final_depth``, ``min_depth`` and ``balanced``.

    ``step`` is 1 for an opening event, -1 for a closing event, and 0 otherwise. Duplicate rows are counted once.
    """
    # Neutral events only keep their key in the output. Nulling their order columns deduplicates them to one per key.
    steps = df.select(
        *keys,
        *(F.when(step != 0, F.col(name)).alias(name) for name in order),
        step.alias("_step"),
    )
    steps, n_steps = checkpoint_and_count(steps.distinct())
    scanned = scan_in_order(
        steps, keys, order, {"_depth": sum_before(F.col("_step"))}, longest=n_steps
    )
    depths = scanned.groupBy(*keys).agg(
        F.zeroifnull(F.sum("_step")).alias("final_depth"),
        F.least(F.min(F.col("_depth") + F.col("_step")), F.lit(0)).alias("min_depth"),
    )
    return _with_balanced_flag(depths)


def bracket_balance(df: DataFrame, text_col: str) -> DataFrame:
    """Add ``final_depth``, ``min_depth`` and ``balanced`` for the parentheses in each row's text."""
    profile = F.col("_profile")
    depth_cols = {
        "final_depth": profile.n_open - profile.n_close,
        "min_depth": profile.min_depth,
    }
    return _with_balanced_flag(
        with_columns_no_pushdown(
            df, _profile=bracket_profile(F.col(text_col))
        ).withColumns(depth_cols)
    ).drop(profile)


def corpus_bracket_balance(
    df: DataFrame, order: Sequence[str], text_col: str
) -> DataFrame:
    """Return one row with the parenthesis balance, ``n_open`` and ``n_close`` of all texts concatenated in ``order``."""
    profiles = with_columns_no_pushdown(
        df, _profile=bracket_profile(F.col(text_col))
    ).select(*order, "_profile.*")
    with_brackets = checkpoint(profiles.filter(F.col("n_open") + F.col("n_close") > 0))
    depth_change = F.col("n_open") - F.col("n_close")
    depths = scan_in_order(
        with_brackets, [], order, {"_depth": sum_before(depth_change)}
    ).agg(
        F.zeroifnull(F.sum("n_open")).alias("n_open"),
        F.zeroifnull(F.sum("n_close")).alias("n_close"),
        F.zeroifnull(F.sum(depth_change)).alias("final_depth"),
        F.least(F.min(F.col("_depth") + F.col("min_depth")), F.lit(0)).alias(
            "min_depth"
        ),
    )
    return _with_balanced_flag(depths)


def filter_value_changes(
    updates: DataFrame,
    keys: Sequence[str],
    arrival: str,
    event_time: str,
    value: str,
    state: DataFrame | None = None,
) -> DataFrame:
    """Keep each key's first update and every update that changes ``value``, in ``arrival`` order.

    An update is dropped as late if an earlier arrival has a greater ``event_time``. Values are compared with
    null-safe equality, and duplicate deliveries are counted once. To resume from a previous call, pass ``state``
    with each key's latest update so far, by event time and then arrival.
    """
    combined = updates.withColumn("_is_new", F.lit(True))
    if state is not None:
        combined = combined.unionByName(state.withColumn("_is_new", F.lit(False)))
    # The highest preceding version is the last on-time update, so one scan detects both late rows and value changes.
    version = F.struct(event_time, arrival)
    previous_update = max_before(
        F.struct(version.alias("stamp"), F.col(value).alias("value"))
    )
    scanned = scan_in_order(
        combined,
        keys,
        ["_is_new", arrival],
        {"_last": previous_update},
        drop_copies=True,
    )
    changes_value = (version > F.col("_last.stamp")) & ~F.col(value).eqNullSafe(
        F.col("_last.value")
    )
    return scanned.filter(
        F.col("_is_new") & (F.col("_last").isNull() | changes_value)
    ).select(updates.columns)


def _ratio(height: Column, pos: Column) -> Column:
    return F.when(pos > 0, height / pos).otherwise(0.0)


def _line_of_sight_windowed(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], height: str
) -> DataFrame:
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    indexed = drop_adjacent_duplicates(df, keys, order).withColumn(
        "pos", F.row_number().over(running_window).cast("bigint") - 1
    )
    return indexed.withColumn(
        "max_ratio", F.max(_ratio(F.col(height), F.col("pos"))).over(running_window)
    )


def _line_of_sight_blocked(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], height: str
) -> DataFrame:
    @F.arrow_udf("double")
    def compute_max_ratio(block_heights: pa.Array, block_starts: pa.Array) -> pa.Array:
        return pa.array(
            [
                sight.height_ratios(heights, start.as_py()).max()
                for heights, start in zip(block_heights, block_starts)
            ],
            pa.float64(),
        )

    segment_keys = [SEGMENT, *keys]
    # Duplicates land in the same segment, so deduplication needs no extra shuffle.
    sorted_df = (
        partition_into_segments(df, keys, order, has_copies=True)
        .distinct()
        .sortWithinPartitions(*keys, *order)
    )
    pack_blocks = partial(sight.pack, keys=segment_keys, height=height)
    with configured(df.sparkSession, NARROW_ROW_ARROW_CONF):
        blocks = checkpoint(
            sorted_df.mapInArrow(
                pack_blocks,
                f"{sorted_df.select(segment_keys).schema.toDDL()}, {sight.BLOCK_FIELDS}",
            )
        )
    with_offsets = add_segment_carries(
        blocks, keys, {"_offset": sum_before(F.col("_size"))}
    )
    block_max_ratio = compute_max_ratio("_heights", F.col("_offset") + F.col("_first"))
    with_prefix_max = add_segment_carries(
        with_offsets, keys, {"_steepest": max_before(block_max_ratio)}
    )
    return with_prefix_max.mapInArrow(
        sight.unpack, f"{sorted_df.schema.toDDL()}, pos bigint, max_ratio double"
    ).drop(SEGMENT)


def _with_balanced_flag(depths: DataFrame) -> DataFrame:
    return depths.withColumn(
        "balanced", (F.col("final_depth") == 0) & (F.col("min_depth") == 0)
    )
