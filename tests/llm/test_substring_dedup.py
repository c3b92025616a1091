"""Test substring deduplication against a reference that indexes every word window. All texts are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tallyloom.llm import queries, substring_dedup
from tallyloom.llm.relational import WORD_PATTERN
from tallyloom.llm.repeat_sieve import find_candidate_repeat_spans
from tallyloom.llm.substring_dedup import remove_repeated_spans, find_repeated_spans
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text
from tests.support.compare import assert_rows, rows
from tests.support.work import simulate_executor_loss, recorded_work

TEXTS_SCHEMA = "doc_id bigint, text string"


def brute_force(records: list[tuple], window: int = 13) -> list[tuple]:
    """Return the document id, the retained words and the number of removed words for each row."""
    tokenized = [
        (doc_id, re.findall(WORD_PATTERN, text or "")) for doc_id, text, *_ in records
    ]
    first_seen, results = {}, []
    for doc_id, words in sorted(
        (row for row in tokenized if row[0] is not None), reverse=True
    ):
        first_seen |= {
            tuple(words[start : start + window]): doc_id
            for start in range(len(words) - window + 1)
        }
    for doc_id, words in tokenized:
        starts = range(len(words) - window + 1 if doc_id is not None else 0)
        duplicate_starts = (
            start
            for start in starts
            if first_seen[tuple(words[start : start + window])] < doc_id
        )
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        results.append(
            (
                doc_id,
                [
                    word
                    for pos, word in enumerate(words)
                    if pos not in removed_positions
                ],
                len(removed_positions),
            )
        )
    return results


def assert_matches_reference(
    deduplicated_df, records: list[tuple], window: int = 13
) -> None:
    actual = rows(deduplicated_df, "doc_id", "text", "n_removed")
    assert_rows(
        [
            (doc_id, re.findall(WORD_PATTERN, text or ""), n)
            for doc_id, text, n in actual
        ],
        brute_force(records, window),
    )


def generate_overlapping_texts(seed: int) -> list[tuple]:
    """Generate texts from a tiny vocabulary, so the graph has many branches, self-loops and cycles. Some distinct texts share an id."""
    rng = random.Random(seed)
    return [
        (rng.randrange(-30, 30), " ".join(rng.choices("aab", k=rng.randrange(25))))
        for _ in range(60)
    ]


def test_query_matches_reference(spark, sample, sample_texts):
    expected = [
        (
            doc_id,
            len(retained_words) + n_removed,
            n_removed,
            hashlib.sha256(" ".join(retained_words).encode()).hexdigest(),
        )
        for doc_id, retained_words, n_removed in brute_force(list(sample_texts.items()))
    ]
    result_df = queries.deduplicated_passages(spark, sample.folder)
    assert rows(result_df) == expected and [dtype for _, dtype in result_df.dtypes] == [
        "bigint"
    ] * 3 + ["string"]
    assert sum(0 < n_removed < n_words for _, n_words, n_removed, _ in expected) > 20


@pytest.mark.parametrize("window", [2, 8])
def test_handles_branches_cycles_and_duplicate_ids(as_if_huge, table, window):
    records = generate_overlapping_texts(window)
    assert_matches_reference(
        remove_repeated_spans(table(TEXTS_SCHEMA, records), window), records, window
    )


def test_node_hash_collisions_do_not_affect_result(table, monkeypatch):
    monkeypatch.setattr(
        substring_dedup, "_node", lambda hashes: F.xxhash64(hashes) % 40
    )
    records = generate_overlapping_texts(1)
    assert_matches_reference(
        remove_repeated_spans(table(TEXTS_SCHEMA, records), 7), records, 7
    )


def test_span_tracks_source_and_splits_where_another_document_diverges(table):
    words = [f"w{i}" for i in range(500)]
    records = [(5, " ".join(["x", *words])), (7, " ".join(["y", "z", *words, "end"]))]
    columns = "doc_id", "start", "end", "source_doc_id", "source_start"
    assert rows(find_repeated_spans(table(TEXTS_SCHEMA, records)), *columns) == [
        (7, 2, 502, 5, 1)
    ]
    split_spans_df = find_repeated_spans(
        table(TEXTS_SCHEMA, [*records, (6, " ".join([*words[:100], "other"]))])
    )
    assert rows(split_spans_df, *columns) == [
        (6, 0, 100, 5, 1),
        (7, 2, 102, 5, 1),
        (7, 90, 502, 5, 89),
    ]


def test_preserves_whitespace_and_supports_dotted_column_names(table):
    docs = table(
        "`the.id` int, `the.body` string",
        [(1, "a b c a b c"), (2, " x\n\ny a\tb  c z\n"), (3, "A b c")],
    )
    deduplicated_df = remove_repeated_spans(docs, 3, "the.id", "the.body")
    assert rows(deduplicated_df) == [
        (1, "a b c a b c", 0),
        (2, " x\n\ny z\n", 3),
        (3, "A b c", 0),
    ]


def test_edge_case_rows_after_executor_loss(spark, odd_docs):
    deduplicated_df = remove_repeated_spans(
        odd_docs.withColumn("n_removed", F.lit("extra"))
    )
    simulate_executor_loss(spark)
    assert deduplicated_df.columns == [*odd_docs.columns, "n_removed"]
    assert_matches_reference(deduplicated_df, EDGE_CASE_ROWS)
    assert rows(
        deduplicated_df.filter("doc_id < 4 AND doc_id > 0"), "doc_id", "text"
    ) == [row[:2] for row in EDGE_CASE_ROWS[:3]]


def test_passage_shared_by_all_documents_is_not_shuffled_per_word(spark):
    text_col = F.concat_ws(" ", "id", F.lit(generate_text(500, 1)), "id").alias("text")
    with recorded_work(spark) as metrics:
        removed_counts = rows(
            remove_repeated_spans(
                spark.range(2_000).select(F.col("id").alias("doc_id"), text_col)
            ),
            "n_removed",
        )
    assert (
        removed_counts == [(0,), *[(500,)] * 1_999] and metrics.shuffled_rows < 30_000
    )


def test_candidate_spans_are_independent_of_bucket_size(sample_docs):
    docs = sample_docs.select("doc_id", "text")
    coarse_df, fine_df = (
        find_candidate_repeat_spans(docs, 13, bucket_size).filter("end - start > 13")
        for bucket_size in (1 << 30, 1 << 12)
    )
    assert rows(coarse_df) == rows(fine_df) != []


def test_empty_input_and_invalid_window(no_docs):
    assert rows(remove_repeated_spans(no_docs)) == []
    with pytest.raises(ValueError, match="two words"):
        remove_repeated_spans(no_docs, 1)
