"""Grouped statistics. Where possible, counts or sketches are aggregated map-side before any shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.numeric import int_div
from tallyloom.operators.ordering import scan_in_order, sum_before, sum_over_sequence
from tallyloom.operators.skew import split_hot_keys
from tallyloom.session import configured
from tallyloom.settings import HOT_KEY_ROWS
from tallyloom.storage.scratch import checkpoint_and_aggregate

# Divisor for the hot key threshold. Counting distributes a group across tasks and costs little more than sorting it.
_COUNTED_GROUPS_PER_HOT_KEY = 10


def group_median(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str | None = None,
    drop_copies: bool = False,
) -> DataFrame:
    """Compute the count ``n`` and exact ``median`` of a 32-bit integer column per group, ignoring nulls.

    For an even count, the two middle values are averaged and truncated toward zero. ``weight`` optionally names
    a frequency weight column. With ``drop_copies``, rows are first deduplicated on all columns. In that case
    ``df`` may be read more than once, so checkpoint it first if it is expensive to compute.
    """
    spark = df.sparkSession
    non_null_df = df.filter(F.col(value).isNotNull())
    if not drop_copies:
        return _median_by_counting(non_null_df, keys, value, weight)
    if weight or not keys:
        return _median_by_counting(non_null_df.distinct(), keys, value, weight)
    # Deduplication shuffles every row anyway, so compute the medians of regular groups in that same shuffle.
    with configured(
        spark,
        {HOT_KEY_ROWS.name: HOT_KEY_ROWS.of(spark) // _COUNTED_GROUPS_PER_HOT_KEY},
    ):
        regular_df, hot_df = split_hot_keys(non_null_df, keys)
    medians = _median_by_sorting(regular_df, keys, value)
    return (
        medians
        if hot_df is None
        else medians.unionByName(_median_by_counting(hot_df.distinct(), keys, value))
    )


def dominant_share(
    df: DataFrame, keys: Sequence[str], category: str, weight: str | None = None
) -> DataFrame:
    """Return each group's most frequent ``category`` (smallest on ties), its ``percent`` and the group size ``n``."""
    counts = df.groupBy(*keys, category).agg(_group_size(weight).alias("_n"))
    return counts.groupBy(*keys).agg(
        F.min_by(category, F.struct(-F.col("_n"), category)).alias(category),
        (100.0 * F.max("_n") / F.sum("_n")).alias("percent"),
        F.sum("_n").alias("n"),
    )


def approx_group_median(
    df: DataFrame, keys: Sequence[str], value: str, rank_error: float = 0.001
) -> DataFrame:
    """Compute the exact count ``n`` and an ``approx_median`` per group, with relative rank error ``rank_error``."""
    median = F.percentile_approx(value, 0.5, round(1 / rank_error))
    return df.groupBy(*keys).agg(
        F.count(value).alias("n"), median.alias("approx_median")
    )


def approx_distinct(
    df: DataFrame, keys: Sequence[str], value: str, precision: int = 14
) -> DataFrame:
    """Compute the exact ``n_rows`` and ``approx_distinct``, the estimated distinct non-null count, per group.

    The HyperLogLog sketch stays compact for small groups. At the default precision its standard error is 0.8%.
    """
    # Hash the values first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(
        F.when(F.col(value).isNotNull(), F.xxhash64(value)), precision
    )
    return df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_estimate(sketch).alias("approx_distinct"),
    )


def _median_by_counting(
    df: DataFrame, keys: Sequence[str], value: str, weight: str | None = None
) -> DataFrame:
    """Compute medians from cumulative value counts. Scales to groups of any size."""
    counts = df.groupBy(*keys, value).agg(_group_size(weight).alias("_n"))
    # Each group has one row per distinct value, so the overall value range bounds its row count.
    value_range = F.max(value).cast("bigint") - F.min(value) + 1
    counts, max_group_rows = checkpoint_and_aggregate(
        counts, F.least(value_range, F.count("*"))
    )
    scans = {"_below": sum_before(F.col("_n")), "n": sum_over_sequence(F.col("_n"))}
    cumulative_counts = scan_in_order(
        counts, keys, [value], scans, longest=max_group_rows
    )
    middle_values = cumulative_counts.filter(
        F.col("n").between(2 * F.col("_below"), 2 * (F.col("_below") + F.col("_n")))
    )
    median = int_div(F.min(value).cast("bigint") + F.max(value), 2).cast(
        df.schema[value].dataType
    )
    return middle_values.groupBy(*keys, "n").agg(median.alias("median"))


def _median_by_sorting(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Deduplicate and compute medians for groups that fit in one task. All windows share one shuffle and one sort."""
    order = [value, *(name for name in df.columns if name not in (*keys, value))]
    window = Window.partitionBy(*keys).orderBy(*order)
    # Duplicates share a rank, which equals the row number of the first occurrence.
    deduplicated = df.withColumn(
        "_is_first", F.rank().over(window) == F.row_number().over(window)
    ).filter("_is_first")
    scans = {"_below": sum_before(F.lit(1)), "_total": sum_over_sequence(F.lit(1))}
    # There are no hot keys here, so pass longest=0 to skip the scan's hot key detection.
    indexed = scan_in_order(deduplicated, keys, order, scans, longest=0).withColumn(
        "_next", F.lead(value).over(window)
    )
    n = F.col("_total")
    upper_median = F.when(n % 2 == 0, F.col("_next")).otherwise(F.col(value))
    median = int_div(F.col(value).cast("bigint") + upper_median, 2).cast(
        df.schema[value].dataType
    )
    return indexed.filter(F.col("_below") == int_div(n - 1, 2)).select(
        *keys, n.alias("n"), median.alias("median")
    )


def _group_size(weight: str | None) -> Column:
    return F.sum(weight) if weight else F.count("*")
