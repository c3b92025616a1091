"""Tests that hot keys are detected and distributed across tasks without changing results."""

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.operators import ordering, raster
from tallyloom.operators.skew import Measured, find_hot_keys, lookup_join
from tallyloom.session import configured
from tallyloom.settings import BROADCAST_BYTES, HOT_KEY_ROWS
from tests.support.compare import assert_rows, rows


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a skewed DataFrame in which half of the rows have key 0 and a quarter have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 4 == 1, F.col("id") % 1000)
    return spark.range(0, 4000, 1, 4).select(
        "id", key.alias("key"), (F.xxhash64("id") % 100).alias("value")
    )


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = [
        n
        for _, n, _ in df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max(F.xxhash64("*")))
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_hot_keys_must_be_both_large_and_dominant(spark, skewed):
    assert find_hot_keys(skewed, ["key"]) is None
    large_key_rows = 5 * HOT_KEY_ROWS.of(spark)
    uniform_df = spark.range(50 * large_key_rows).select(
        (F.col("id") % 50).alias("key")
    )
    dominant_key_df = spark.range(3 * large_key_rows).select(
        F.least("id", F.lit(2 * large_key_rows)).alias("key")
    )
    assert find_hot_keys(uniform_df, ["key"]) is None
    assert find_hot_keys(dominant_key_df, ["key"]).count() == 1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(as_if_huge, table, skewed, how):
    lookup = table(
        "key int, name string",
        [(0, "hot"), (0, "hot again"), (5, "cold"), (None, "null"), (2, "unused")],
    )
    joined = lookup_join(skewed, Measured.of(lookup), ["key"], how)
    assert_rows(joined, rows(skewed.join(lookup, "key", how)))


def test_hot_key_is_distributed_across_tasks(as_if_huge, table, skewed):
    lookup = table("key bigint, name string", [(0, "hot")])
    assert largest_task_share(skewed.join(lookup, "key", "left")) > 0.5
    assert (
        largest_task_share(lookup_join(skewed, Measured.of(lookup), ["key"], "left"))
        < 0.3
    )
    assert (
        largest_task_share(
            ordering.scan_in_order(
                skewed, ["key"], ["id"], {"pos": ordering.position()}
            )
        )
        < 0.2
    )
    assert (
        largest_task_share(ordering.number_rows(skewed, ["key", "id"], "row_no")) < 0.2
    )


def test_single_image_blur_is_distributed_across_tasks(as_if_huge, spark):
    pixels = spark.range(6400).selectExpr(
        "1L AS image_id", "int(id % 80) AS x", "int(id div 80) AS y", "7 AS argb"
    )
    assert (
        largest_task_share(raster.box_blur(raster.unpack_channels(pixels), tile=8))
        < 0.25
    )


def test_lookup_is_broadcast_only_below_size_threshold(spark, table, skewed):
    def is_broadcast(text):
        lookup = Measured.of(
            table(
                "id bigint, notes array<struct<text: string>>",
                [(1, [(text,)]), (2, None)],
            )
        )
        return (
            "Broadcast"
            in lookup_join(skewed, lookup, ["id"])
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )

    with configured(spark, {BROADCAST_BYTES.name: "1000"}):
        assert [is_broadcast(text) for text in (None, "x" * 500, "x" * 1000)] == [
            True,
            True,
            False,
        ]


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_scan_matches_window_functions(either_strategy, skewed, keys):
    value = F.col("value")
    weighted = F.col("value") * F.col("pos")
    stages = [
        {
            "pos": ordering.position(),
            "before": ordering.sum_before(value),
            "total": ordering.sum_over_sequence(value),
        },
        {"peak": ordering.max_before(weighted)},
    ]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = (
        skewed.withColumn("pos", F.count("*").over(preceding_window))
        .withColumn("before", F.zeroifnull(F.sum(value).over(preceding_window)))
        .withColumn("total", F.sum(value).over(Window.partitionBy(*keys)))
        .withColumn("peak", F.max(weighted).over(preceding_window))
    )
    assert_rows(ordering.scan_in_order(skewed, keys, ["id"], *stages), rows(expected))
    repeated_first_row = (
        skewed.filter("id = 0")
        .withColumn("copy", F.explode(F.expr("sequence(1, 4000)")))
        .drop("copy")
    )
    for duplicates in (skewed, repeated_first_row):
        scanned = ordering.scan_in_order(
            skewed.union(duplicates), keys, ["id"], *stages, drop_copies=True
        )
        assert_rows(scanned, rows(expected))


def test_row_numbers_are_consecutive_across_partitions(either_strategy, skewed):
    numbered = rows(
        ordering.number_rows(skewed, [F.desc("value"), "id"], "row_no"),
        "row_no",
        "value",
        "id",
    )
    sorted_rows = sorted(rows(skewed, "value", "id"), key=lambda row: (-row[0], row[1]))
    assert numbered == [
        (row_no, *row) for row_no, row in enumerate(sorted_rows, start=1)
    ]


def test_empty_input_returns_empty_results(either_strategy, skewed):
    empty_df = skewed.filter(F.col("value") > 100)
    assert ordering.number_rows(empty_df, ["id"], "row_no").count() == 0
    assert (
        ordering.scan_in_order(
            empty_df, [], ["id"], {"pos": ordering.position()}
        ).count()
        == 0
    )
    assert [
        batch.count()
        for batch in ordering.split_into_ordered_batches(empty_df, "id", 3)
    ] == [0]


def test_batches_are_ordered_complete_and_balanced(skewed):
    batches = [
        rows(batch, "id")
        for batch in ordering.split_into_ordered_batches(skewed, "id", 3)
    ]
    assert sum(batches, []) == rows(skewed, "id")
    assert [len(batch) for batch in batches] == pytest.approx([4000 / 3] * 3, rel=0.1)
