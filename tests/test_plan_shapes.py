"""Check that physical plans prune their scans, minimise shuffles and avoid Python execution where possible."""

import re

import pytest
from pyspark.sql import functions as F

from tallyloom.plans import (
    anagrams,
    articles,
    clustering,
    diaries,
    pictures,
    posts,
    questions,
    sequences,
    spatial,
)
from tallyloom.session import configured
from tallyloom.sources.tables import load, table_path
from tests.support.work import get_executed_plan, recorded_work

# Per query: (number of hash-partitioning exchanges, whether the plan contains a Python operator).
EXPECTED_PLAN_SHAPES = {
    articles.filter_token: (0, False),
    articles.rank_terms: (1, False),
    anagrams.letter_signature: (0, False),
    clustering.assign_nearest_centroid: (0, True),
    diaries.survey_summary: (0, False),
    diaries.grouped_means: (1, False),
    pictures.box_blur: (1, True),
    pictures.pixel_channels: (0, False),
    posts.dedup_by_key: (1, False),
    posts.top_row: (1, False),
    questions.encode_category_vector: (1, False),
    sequences.running_max_ratio: (1, False),
    sequences.text_bracket_balance: (0, False),
    spatial.quadtree_rollup: (2, False),
    spatial.spatial_outliers: (0, False),
}
PYTHON_OPERATOR_PATTERN = "EvalPython|InArrow|InPandas"
JOIN_QUERIES = [
    anagrams.submultiset_join,
    anagrams.two_word_anagrams,
    questions.join_parent_children,
    sequences.global_sequence_balance,
]


@pytest.mark.parametrize(
    "query", EXPECTED_PLAN_SHAPES, ids=lambda query: query.__name__
)
def test_plan_has_one_scan_no_join_and_expected_shuffles(spark, awkward, query):
    plan = get_executed_plan(query(spark, awkward.folder))
    assert plan.count("FileScan") == 1 and "Join" not in plan
    assert (
        plan.count("Exchange hashpartitioning"),
        bool(re.search(PYTHON_OPERATOR_PATTERN, plan)),
    ) == EXPECTED_PLAN_SHAPES[query]


def test_documents_are_repartitioned_only_when_scan_parallelism_is_too_low(
    spark, sample, tmp_path
):
    single_file_df = load(spark, sample.folder, "documents")
    cores = spark.sparkContext.defaultParallelism
    single_file_df.repartition(cores).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    assert get_executed_plan(single_file_df).count("Exchange") == (cores > 1)
    assert "Exchange" not in get_executed_plan(load(spark, str(tmp_path), "documents"))


def test_answers_are_pre_aggregated_and_join_reuses_their_partitioning(
    as_if_huge, spark, awkward
):
    plan = get_executed_plan(questions.best_child_score(spark, awkward.folder))
    assert (
        plan.index("Join") < plan.index("partial_max") and plan.count("Exchange") == 2
    )


@pytest.mark.parametrize("in_one_thread", [0, 30_000])
def test_median_shuffles_each_answer_once_and_handles_key_skew(
    spark, tmp_path, in_one_thread
):
    n_answers, answer_id = 60_000, F.col("id")
    parent_id = F.when(answer_id < in_one_thread, -1).otherwise(F.floor(answer_id / 3))
    columns = {
        "posting_type": F.lit(2),
        "parent_id": parent_id,
        "score": (answer_id % 7).cast("int"),
    }
    spark.range(n_answers).withColumns(columns).write.parquet(
        table_path(str(tmp_path), "postings")
    )
    with configured(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ), recorded_work(spark) as metrics:
        medians = questions.group_median(spark, str(tmp_path)).collect()
    assert sum(row.n_answers for row in medians) == n_answers
    assert (
        metrics.shuffled_rows < 1.2 * n_answers
        and metrics.most_rows_in_a_task < n_answers / 4
    )


def test_intersection_uses_single_aggregation(spark, awkward):
    plan = get_executed_plan(questions.set_intersect(spark, awkward.folder))
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_predicate_pushdown_and_column_pruning(spark, awkward):
    plan = get_executed_plan(questions.group_dominant_share(spark, awkward.folder))
    assert "PushedFilters: [IsNotNull(posting_type), In(tag" in plan
    assert "ReadSchema: struct<id:bigint,posting_type:int,score:int,tag:string>" in plan


def test_search_prunes_partitions_by_term(spark, awkward):
    plan = get_executed_plan(articles.index_boolean_search(spark, awkward.folder))
    assert re.search(
        r"PartitionFilters: \[term#\d+ IN \(C#,Java,JavaScript,PHP,Python\)\]", plan
    )


def test_global_sequence_is_shuffled_and_sorted_once(as_if_huge, spark, sample):
    with recorded_work(spark) as metrics:
        result = sequences.global_running_max_ratio(spark, sample.folder)
        plan_lines = get_executed_plan(result).splitlines()
    assert result.count() <= metrics.shuffled_rows < 1.1 * result.count()
    # The sorted segments are materialised, so only their summaries are sorted afterwards: once per carried value, in one partition.
    sort_indices = [
        idx for idx, line in enumerate(plan_lines) if re.search(r"\bSort \[", line)
    ]
    assert sort_indices and all(
        "Exchange SinglePartition" in "".join(plan_lines[idx : idx + 4])
        for idx in sort_indices
    )
    assert len(sort_indices) <= 3 and not re.search(
        "Cartesian|NestedLoop", "".join(plan_lines)
    )


@pytest.mark.parametrize("query", JOIN_QUERIES)
def test_joins_are_equi_joins(either_strategy, spark, awkward, query):
    assert not re.search(
        f"Cartesian|NestedLoop|{PYTHON_OPERATOR_PATTERN}",
        get_executed_plan(query(spark, awkward.folder)),
    )
