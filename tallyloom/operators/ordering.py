"""Row numbers and running aggregates over sequences that may be too long for one task.

A plain window function processes a whole sequence in one task. Here, long sequences are range-partitioned into
segments. Each segment is sorted once and processed independently, and one summary row per segment carries the
aggregate across segment boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyloom.frames import union_all
from tallyloom.operators.skew import split_hot_keys
from tallyloom.settings import HOT_KEY_ROWS, SHUFFLE_PARTITIONS
from tallyloom.storage.scratch import checkpoint, checkpoint_preserving_partitioning

SEGMENT = "_segment"

# A key at the hot-key threshold is split into this many segments. Boundaries come from a sample of bounded size.
_SEGMENTS_PER_HOT_KEY = 10
_SAMPLES_PER_SEGMENT = 200
_MAX_SAMPLES = 1_000_000

# Spark's default JSON format truncates timestamps to milliseconds.
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# monotonically_increasing_id stores the row offset in this many low bits and the partition id in the upper bits.
_ROW_POSITION_BITS = 33


class Scan(NamedTuple):
    """An aggregate over the rows preceding the current row, or over its ``whole`` sequence.

    ``merge`` combines the partial aggregates of two row ranges, either of which may be null.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    whole: bool = False

    def over(self, value: Column, keys: Sequence[str], order: Sequence[str]) -> Column:
        frame_end = Window.unboundedFollowing if self.whole else -1
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return self.aggregate(value).over(window)


def sum_before(value: Column) -> Scan:
    """Return a scan for the sum of all preceding rows, which is 0 for the first row."""
    return Scan(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def max_before(value: Column) -> Scan:
    """Return a scan for the maximum of all preceding rows, which is null for the first row."""
    return Scan(value, F.max, F.greatest)


def sum_over_sequence(value: Column) -> Scan:
    """Return a scan for the sum over the row's whole sequence."""
    return sum_before(value)._replace(whole=True)


def position() -> Scan:
    """Return a scan for the row's zero-based index in its sequence."""
    return sum_before(F.lit(1))


def scan_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *stages: Mapping[str, Scan],
    drop_copies: bool = False,
    longest: int | None = None,
) -> DataFrame:
    """Add one column per scan, computed per key in ascending ``order``. With no keys, all rows form one sequence.

    Scans may reference columns from earlier stages. Only exact duplicates may tie in ``order``, in which case
    ``drop_copies`` must be set. ``df`` is read more than once, so checkpoint it first if it is expensive to compute.
    ``longest`` is an optional upper bound on sequence length that can allow hot-key detection to be skipped.
    """
    if longest is not None and longest < HOT_KEY_ROWS.of(df.sparkSession):
        regular_df, hot_df = df, None
    else:
        regular_df, hot_df = split_hot_keys(df, keys) if keys else (None, df)
    branches = ((regular_df, _scan_unsegmented), (hot_df, _scan_segmented))
    return union_all(
        scan_fn(rows, keys, order, stages, drop_copies)
        for rows, scan_fn in branches
        if rows is not None
    )


def partition_into_segments(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    has_copies: bool = False,
    large_rows: bool = False,
) -> DataFrame:
    """Range-partition ``df`` into segments of roughly equal size, numbered by ``SEGMENT`` and unsorted internally.

    With ``has_copies``, the input is deduplicated first if any row repeats often enough to fill a segment; otherwise
    duplicates may remain. With ``large_rows``, a segment may hold just a few rows.
    """
    bounds = _compute_segment_bounds(df.select(*keys, *order), large_rows)
    if has_copies and len(set(bounds)) < len(bounds):
        return partition_into_segments(
            checkpoint(df.distinct()), keys, order, large_rows=large_rows
        )
    return _with_segment(df, [*keys, *order], bounds).repartitionById(
        len(bounds) + 1, SEGMENT
    )


def add_segment_carries(
    rows: DataFrame, keys: Sequence[str], scans: Mapping[str, Scan]
) -> DataFrame:
    """Add each scan's carry from other segments. The broadcast table has one row per segment, plus one per hot key."""
    group_keys = [SEGMENT, *keys]
    summaries = rows.groupBy(group_keys).agg(
        *(scan.aggregate(scan.value).alias(name) for name, scan in scans.items())
    )
    carry_cols = (
        s.merge(s.over(F.col(name), keys, [SEGMENT]), F.lit(None)).alias(name)
        for name, s in scans.items()
    )
    carries_df = summaries.select(F.struct(*group_keys).alias("_stretch"), *carry_cols)
    join_condition = [
        F.col(name).eqNullSafe(F.col("_stretch")[name]) for name in group_keys
    ]
    return rows.join(F.broadcast(carries_df), join_condition, "left").drop("_stretch")


def drop_adjacent_duplicates(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Drop consecutive duplicate rows. This reuses the sort that the scans require, so it adds no shuffle."""
    row = F.struct(*rows.columns)
    is_duplicate = row.eqNullSafe(
        F.lag(row).over(Window.partitionBy(*keys).orderBy(*order))
    )
    return (
        rows.withColumn("_is_copy", is_duplicate)
        .filter(~F.col("_is_copy"))
        .drop("_is_copy")
    )


def number_rows(
    df: DataFrame, order: Sequence[Column | str], name: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers in the given order, using one distributed sort and no window function."""
    sorted_df = checkpoint(
        df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_id", _ROW_POSITION_BITS).cast("int")
    row_index = F.col("_id") % (1 << _ROW_POSITION_BITS)
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=start,
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[partition_id]
    return sorted_df.withColumn(name, partition_offset + row_index).drop("_id")


def number_report_rows(
    report: DataFrame, order: Sequence[Column | str], name: str, start: int = 1
) -> DataFrame:
    """Sort and number a report in a single partition. Its size should be bounded by a vocabulary, alphabet or model."""
    return report.withColumn(
        name, F.row_number().over(Window.orderBy(*order)) + (start - 1)
    )


def split_into_ordered_batches(
    df: DataFrame, order: str, n_batches: int
) -> list[DataFrame]:
    """Split ``df`` into batches of roughly equal size by consecutive ranges of a non-null numeric column."""
    quantiles = [i / n_batches for i in range(1, n_batches + 1)]
    bounds = (df.agg(F.percentile_approx(order, quantiles, 100)).first()[0] or [])[:-1]
    lower_filters = [F.lit(True), *(F.col(order) > bound for bound in bounds)]
    upper_filters = [*(F.col(order) <= bound for bound in bounds), F.lit(True)]
    return [
        df.filter(lower & upper) for lower, upper in zip(lower_filters, upper_filters)
    ]


def _scan_unsegmented(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    stages: Sequence[Mapping[str, Scan]],
    drop_copies: bool,
) -> DataFrame:
    if drop_copies:
        rows = drop_adjacent_duplicates(rows, keys, order)
    for stage in stages:
        scan_cols = {
            name: scan.merge(scan.over(scan.value, keys, order), F.lit(None))
            for name, scan in stage.items()
        }
        rows = rows.withColumns(scan_cols)
    return rows


def _scan_segmented(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    stages: Sequence[Mapping[str, Scan]],
    drop_copies: bool,
) -> DataFrame:
    group_keys = [SEGMENT, *keys]
    rows = partition_into_segments(df, keys, order, drop_copies).sortWithinPartitions(
        *group_keys, *order
    )
    rows = checkpoint_preserving_partitioning(
        drop_adjacent_duplicates(rows, group_keys, order) if drop_copies else rows
    )
    for stage in stages:
        with_carries = add_segment_carries(
            rows, keys, {f"_carry_{name}": scan for name, scan in stage.items()}
        )
        # The carry of a whole-sequence scan already includes the row's own segment.
        local_cols = {
            name: F.lit(None) if s.whole else s.over(s.value, group_keys, order)
            for name, s in stage.items()
        }
        merged_cols = {
            name: scan.merge(F.col(f"_carry_{name}"), local_cols[name])
            for name, scan in stage.items()
        }
        rows = with_carries.withColumns(merged_cols).drop(
            *(f"_carry_{name}" for name in stage)
        )
    return rows.drop(SEGMENT)


def _compute_segment_bounds(sort_keys_df: DataFrame, large_rows: bool) -> list[str]:
    """Return the lower bound of each segment except the first, as JSON.

    Segments are roughly equal in size, with at most one per partition. ``repartitionByRange`` would resample its
    bounds for every branch of a query plan. Fixed bounds make segment assignment deterministic, even on task retries.
    """
    spark = sort_keys_df.sparkSession
    n_rows = sort_keys_df.count()
    target_segments = (
        n_rows
        if large_rows
        else n_rows * _SEGMENTS_PER_HOT_KEY // max(1, HOT_KEY_ROWS.of(spark))
    )
    # A single segment would be constant-folded, leaving the join with the carries without a join key.
    n_segments = max(2, min(SHUFFLE_PARTITIONS.of(spark), target_segments))
    sample_size = min(n_segments * _SAMPLES_PER_SEGMENT, _MAX_SAMPLES)
    sample_df = sort_keys_df.sample(sample_size / max(n_rows, sample_size), seed=0)
    sorted_sample_df = sample_df.agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("places")
    )
    bounds = F.transform(
        F.sequence(F.lit(1), F.lit(n_segments)),
        lambda segment: F.to_json(
            F.get("places", (segment / n_segments * F.size("places")).cast("int")),
            _LOSSLESS_JSON_OPTIONS,
        ),
    )
    return sorted_sample_df.select(F.array_compact(bounds)).first()[0]


def _with_segment(
    df: DataFrame, columns: Sequence[str], bounds: list[str]
) -> DataFrame:
    """Add the ``SEGMENT`` column: the number of bounds at or below the row's sort key, found by binary search."""
    bounds_col = F.from_json(
        F.lit(f"[{','.join(bounds)}]"),
        ArrayType(df.select(*columns).schema),
        _LOSSLESS_JSON_OPTIONS,
    )
    df = df.withColumn(SEGMENT, F.lit(0))
    segment = F.col(SEGMENT)
    for bit in reversed(range(max(1, len(bounds).bit_length()))):
        candidate = segment + 2**bit
        meets_lower_bound = F.get(bounds_col, candidate - 1) <= F.struct(*columns)
        df = df.withColumn(
            SEGMENT, F.when(meets_lower_bound, candidate).otherwise(segment)
        )
    return df
