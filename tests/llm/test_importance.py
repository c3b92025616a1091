"""Tests for importance weights, scores and ranks against a pure-Python reference. All texts are synthetic."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from tallyloom.llm import queries
from tallyloom.llm.importance import (
    ResamplingSettings,
    is_in_top_n,
    rank_by_importance,
    resample,
)
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text
from tests.support.compare import assert_rows, rows
from tests.support.work import simulate_executor_loss

TEXTS_SCHEMA = "doc_id bigint, text string"


def brute_force(
    records: list[tuple], target: list[str | None], settings: ResamplingSettings
) -> list[tuple]:
    def split_words(text: str | None) -> list[bytes]:
        return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())

    def hash_ngrams(text: str | None) -> list[int]:
        words = split_words(text)
        ngram_sizes = range(1, settings.longest_run + 1)
        ngrams = (
            words[start : start + n]
            for n in ngram_sizes
            for start in range(len(words) - n + 1)
        )
        return [zlib.crc32(b" ".join(ngram)) % settings.buckets for ngram in ngrams]

    def gumbel_noise(doc_id: int) -> int:
        hash_value = int(
            hashlib.sha256(f"{settings.seed}:{doc_id}".encode()).hexdigest()[:8], 16
        )
        return math.floor(-1000 * math.log(-math.log((hash_value + 0.5) / 2**32)))

    doc_features = [hash_ngrams(text) for _, text, *_ in records]
    source_counts, target_counts = (
        Counter(bucket for features in corpus for bucket in features)
        for corpus in (doc_features, map(hash_ngrams, target))
    )
    source_total = source_counts.total() + settings.buckets
    target_total = target_counts.total() + settings.buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    results, eligible = [], []
    for (doc_id, text, *_), features in zip(records, doc_features):
        weight = sum(map(log_ratios.get, features))
        results.append(
            [
                doc_id,
                len(features),
                weight,
                None if doc_id is None else weight + gumbel_noise(doc_id),
                None,
            ]
        )
        if doc_id is not None and len(split_words(text)) >= settings.min_words:
            eligible.append(results[-1])
    eligible.sort(key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(
        eligible[: len(eligible) * settings.percent // 100], start=1
    ):
        row[4] = rank
    return results


def test_query_matches_reference(spark, sample, sample_texts):
    target = [
        text
        for (text,) in rows(
            queries.read_corpus_table(spark, sample.folder, "benchmark"), "text"
        )
    ]
    result_df = queries.benchmark_importance(spark, sample.folder)
    assert result_df.dtypes == [
        (name, "bigint") for name in ("doc_id", "n_features", "weight", "score", "rank")
    ]
    assert_rows(
        result_df, brute_force(list(sample_texts.items()), target, ResamplingSettings())
    )


@pytest.mark.parametrize(
    "target",
    [[], [None, "", generate_text(60, 8)]],
    ids=["no target", "like the repeated row"],
)
def test_edge_case_rows_with_trigrams_match_reference_after_executor_loss(
    spark, table, odd_docs, with_clashes, target
):
    settings = ResamplingSettings(
        percent=15, min_words=0, longest_run=3, buckets=5_000, seed=-1
    )
    ranked_df = rank_by_importance(
        odd_docs, with_clashes(table("text string", zip(target))), settings
    )
    simulate_executor_loss(spark)
    assert_rows(ranked_df, brute_force(EDGE_CASE_ROWS, target, settings))


def test_duplicate_rows_are_selected_up_to_sample_size(table):
    docs_df = table(TEXTS_SCHEMA, [(1, generate_text(30, 1))] * 39)
    assert rows(rank_by_importance(docs_df, docs_df), "rank") == [
        *[(None,)] * 36,
        (1,),
        (2,),
        (3,),
    ]


@pytest.mark.parametrize("n", [0, 1, 37, 80])
def test_top_n_cutoff_search_handles_ties_and_extreme_values(spark, n):
    rng = random.Random(0)
    extremes = [-(2**63), 2**63 - 1]
    records = [
        (rng.choice([*extremes, 0, 5]), doc_id) for doc_id in [*extremes, *range(78)]
    ]
    scored_df = spark.sql(
        f"VALUES {', '.join(f'({score}L, {doc_id}L)' for score, doc_id in records)} AS t(score, doc_id)"
    )
    expected = sorted(records, key=lambda row: (-row[0], row[1]))[:n]
    assert_rows(scored_df.filter(is_in_top_n(scored_df, n)), expected)


def test_resample_follows_target_distribution_and_preserves_schema(table, with_clashes):
    docs_df = with_clashes(
        table(
            TEXTS_SCHEMA,
            [
                (i, generate_text(40, i, "de" if i % 5 == 0 else "en"))
                for i in range(100)
            ],
        )
    )
    sampled_df = resample(
        docs_df, table("text string", [(generate_text(3_000, -1, "de"),)])
    )
    assert (
        sampled_df.dtypes == docs_df.dtypes
        and [doc_id % 5 for (doc_id,) in rows(sampled_df, "doc_id")] == [0] * 10
    )


def test_empty_input_and_invalid_settings(no_docs):
    assert rows(rank_by_importance(no_docs, no_docs)) == []
    with pytest.raises(ValueError, match="percent"):
        ResamplingSettings(percent=101)
