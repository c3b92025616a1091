"""Test connected components and the underlying skew-safe join on chains, hubs and hot keys."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyloom.llm.components import UnionFind, connected_components
from tallyloom.llm.relational import skew_safe_join
from tallyloom.session import configured
from tests.llm.corpora import reference_connected_components
from tests.support.compare import rows
from tests.support.work import get_executed_plan, simulate_executor_loss

EDGES_SCHEMA = "node bigint, neighbour bigint"


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), min_size=1))
def test_union_find_matches_reference(edges):
    union_find = UnionFind(30)
    for batch in np.array_split(edges, 2):
        union_find.link(*batch.T)
    assert union_find.smallest(np.arange(30)).tolist() == list(
        reference_connected_components(range(30), edges).values()
    )


def test_handles_chains_hubs_duplicate_edges_and_self_loops_after_executor_loss(
    spark, table
):
    chain = random.Random(0).sample(range(-40, 40), 80)
    edges = [
        *zip(chain, chain[1:]),
        *((999, spoke) for spoke in range(100, 300)),
        (7000, 7000),
        *[(5001, 5000)] * 2,
    ]
    result = connected_components(table(EDGES_SCHEMA, [*edges, (None, 5000)]))
    simulate_executor_loss(spark)
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert dict(rows(result)) == {
        node: root for node, root in expected.items() if node != root
    }


def test_empty_input_returns_no_rows(table):
    assert rows(connected_components(table(EDGES_SCHEMA, []))) == []


def test_skew_safe_join_splits_hot_key_with_aggregated_lookup(spark):
    skewed_df = spark.range(0, 60_000, 1, 8).select(
        "id", F.when(F.col("id") % 3 > 0, F.col("id")).alias("key")
    )
    lookup_df = skewed_df.groupBy("key").agg(F.count("*").alias("n"))
    low_skew_thresholds = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    with configured(spark, low_skew_thresholds):
        joined_df = skew_safe_join(skewed_df, lookup_df, ["key"], "left")
        assert "skew=true" in get_executed_plan(joined_df)
    assert rows(joined_df.groupBy("n").count()) == [(1, 40_000), (20_000, 20_000)]
