"""Tests for source mixing: targets against iterative redistribution, sampling distributions and output rows."""

import re
from collections import Counter
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.llm import queries
from tallyloom.llm.mixing import (
    MixSettings,
    mix_sources,
    plan_mix,
    cyclic_source_weights,
)
from tallyloom.llm.splitting_tree import (
    assign_blocks_to_shards,
    sample_hypergeometric,
    sample_multivariate_hypergeometric,
)
from tallyloom.session import configured
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    make_document,
    generate_text,
)
from tests.support.compare import assert_rows, rows
from tests.support.work import get_executed_plan

WEIGHTS_SCHEMA = "source string, weight double"


def size(text: str | None) -> int:
    return len((text or "").encode().split())


def count_words_by_source(texts_and_sources) -> Counter:
    word_counts = Counter()
    for text, source in texts_and_sources:
        word_counts[source] += size(text)
    return word_counts


def redistribute_targets(word_counts: Counter) -> dict:
    sorted_sources = sorted(word_counts, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = (1.5 * word_counts.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if words_per_weight * weight > 2 * word_counts[source]
        ]
        if not capped_sources:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2.0 * word_counts[source]
            del weights[source]


@pytest.mark.parametrize("corpus", ["sample_docs", "odd_docs"])
def test_query_meets_targets_to_nearest_word(spark, request, tmp_path, corpus):
    docs_df = request.getfixturevalue(corpus)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    records = rows(docs_df, "doc_id", "text", "source")
    word_counts = count_words_by_source(record[1:] for record in records)
    targets = redistribute_targets(word_counts)
    result_df = queries.source_mix(spark, str(tmp_path))
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(result_df)
    )

    actual = rows(result_df)
    source_by_doc_id = {doc_id: source for doc_id, _, source in records}
    sampled_words = Counter()
    expected = [
        (doc_id, size(text), word_counts[source], targets[source])
        for doc_id, text, source in records
    ]
    assert_rows((row[:4] for row in actual), expected)
    for doc_id, n_words, _, _, n_sampled, _ in actual:
        assert 0 <= n_sampled <= 2 * n_words
        sampled_words[source_by_doc_id[doc_id]] += n_sampled
    assert sampled_words == pytest.approx(targets, abs=0.5)


def test_whole_document_mix_is_near_targets_sorted_by_shard_and_deterministic(
    spark, sample_docs
):
    settings = MixSettings(block_words=500, min_shards=5)
    weights_df = cyclic_source_weights(sample_docs, (5, 2, 1))
    mixed = mix_sources(sample_docs, weights_df, settings).collect()
    with configured(spark, {"spark.sql.shuffle.partitions": 3}):
        assert (
            mix_sources(sample_docs.repartition(7), weights_df, settings).collect()
            == mixed
        )

    input_rows = rows(sample_docs)
    assert {tuple(row[:5]) for row in mixed} <= set(input_rows)
    assert len({(row.doc_id, row.epoch) for row in mixed}) == len(mixed) and {
        row.epoch for row in mixed
    } == {0, 1}
    targets = redistribute_targets(
        count_words_by_source((row[1], row[3]) for row in input_rows)
    )
    max_doc_words = max(size(row[1]) for row in input_rows)
    assert count_words_by_source(
        (row.text, row.source) for row in mixed
    ) == pytest.approx(targets, abs=max_doc_words / 2 + 1)
    assert [row.shard for row in mixed] == sorted(row.shard for row in mixed)
    shard_sizes = count_words_by_source((row.text, row.shard) for row in mixed)
    assert shard_sizes == pytest.approx(
        dict.fromkeys(range(5), shard_sizes.total() / 5), rel=0.25
    )
    assert (
        np.mean(
            [row.source == previous.source for previous, row in zip(mixed, mixed[1:])]
        )
        < 0.2
    )


def test_edge_case_rows(odd_docs):
    mixed_df = mix_sources(
        odd_docs, cyclic_source_weights(odd_docs, [1]), MixSettings(volume=9)
    )
    assert set(mixed_df.columns) == set(odd_docs.columns)
    expected = [
        (*row[:2], epoch, "extra")
        for row in EDGE_CASE_ROWS
        if size(row[1])
        for epoch in (0, 1)
    ]
    assert_rows(mixed_df.select("doc_id", "text", "epoch", "size"), expected)


def test_exact_mix_truncates_last_document_and_excludes_unweighted_sources(table):
    unweighted_docs = [
        make_document(i, generate_text(2, i), source=source)
        for i, source in enumerate(["zero", "null", "unlisted"])
    ]
    docs_df = table(
        DOCUMENTS_SCHEMA,
        [make_document(9, " a\tb  c d", source=None), *unweighted_docs],
    )
    weights_df = table(
        WEIGHTS_SCHEMA,
        [(None, 1), (None, 1), ("zero", 0), ("null", None), ("absent", 5)],
    )
    mixed_df = mix_sources(
        docs_df, weights_df, MixSettings(volume=0.7, whole_documents=False)
    )
    assert rows(mixed_df, "epoch", "text") == [(0, " a\tb  c d"), (1, " a\tb  c")]


def test_empty_input(no_docs):
    weights_df = cyclic_source_weights(no_docs, [1])
    assert (
        rows(plan_mix(no_docs, weights_df))
        == rows(mix_sources(no_docs, weights_df))
        == []
    )


def test_samples_follow_multivariate_hypergeometric_distribution(spark):
    counts = F.array(*(F.lit(count).cast("bigint") for count in (3, 0, 5, 2)))
    n = 20_000
    samples_df = spark.range(n).select(
        sample_multivariate_hypergeometric(counts, F.lit(4).cast("bigint"), F.col("id"))
    )
    frequencies = {
        outcome: count / n
        for outcome, count in Counter(
            tuple(row[0]) for row in samples_df.collect()
        ).items()
    }
    outcomes = [(a, 0, 4 - a - c, c) for a in range(4) for c in range(3) if a + c <= 4]
    expected = {
        (a, z, b, c): comb(3, a) * comb(5, b) * comb(2, c) / comb(10, 4)
        for a, z, b, c in outcomes
    }
    assert frequencies == pytest.approx(expected, abs=0.01)


def test_large_hypergeometric_samples_have_expected_mean_and_stddev(spark):
    population, successes, draws = (
        F.lit(count).cast("bigint") for count in (10**12, 10**6, 10**12 // 2)
    )
    samples = np.ravel(
        spark.range(200)
        .select(sample_hypergeometric(population, successes, draws, F.col("id")))
        .collect()
    )
    assert samples.mean() == pytest.approx(
        500_000, abs=150
    ) and samples.std() == pytest.approx(500, rel=0.2)


@pytest.mark.parametrize("shards", [1, 7, 300])
def test_each_block_is_assigned_once_and_shards_are_balanced(table, shards):
    quotas = {"hot": 2_048, "none": 0, "one": 1, "some": 600}
    assignments = rows(
        assign_blocks_to_shards(
            table("source string, quota bigint", quotas.items()), shards, seed=1
        )
    )
    assert [row[:2] for row in assignments] == [
        (source, block) for source, quota in quotas.items() for block in range(quota)
    ]
    shard_sizes = Counter(shard for *_, shard in assignments)
    assert (
        set(shard_sizes) == set(range(shards))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


def test_block_assignment_stays_parallel_under_adaptive_execution(spark, table):
    quotas_df = table("source string, quota bigint", [("hot", 30_000), ("some", 9_000)])
    assignments = rows(
        assign_blocks_to_shards(quotas_df, 4_096, seed=1).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert (
        max(Counter(task for *_, task in assignments).values()) < len(assignments) / 6
    )
    with configured(spark, {"spark.sql.shuffle.partitions": 1}):
        assert rows(assign_blocks_to_shards(quotas_df, 4_096, seed=1)) == [
            row[:3] for row in assignments
        ]
