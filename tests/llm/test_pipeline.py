"""Test the effect of each pipeline stage, and the full pipeline on edge-case and empty input.

The gibberish and the foreign-language sentences are synthetic test data.
"""

import random
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyloom.errors import InputError
from tallyloom.llm import language_id, secret_scan, simhash
from tallyloom.storage.tables import write_table
from tests.llm.corpora import DOCUMENTS_SCHEMA, EDGE_CASE_ROWS, make_document
from tests.support.compare import assert_rows, rows


def test_each_stage_processes_previous_stage_output(
    spark, sample, sample_docs, tmp_path
):
    stage_dfs = [sample_docs]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            write_table(stage(spark, stage_dfs[-1], sample.folder), str(tmp_path), name)
        )
    assert all(df.dtypes == sample_docs.dtypes for df in stage_dfs[:-1])
    raw, identified, deduplicated, redacted, mixed = map(rows, stage_dfs[:-1])

    assert set(identified) <= set(raw) and len(identified) >= 0.98 * len(raw)
    component_ids = {
        component_id
        for (component_id,) in rows(
            simhash.cluster_by_simhash(stage_dfs[1]), "component_id"
        )
    }
    assert deduplicated == [row for row in identified if row[0] in component_ids]
    assert len({row[1] for row in deduplicated}) == len(deduplicated) < len(identified)

    ids_with_secrets = {
        doc_id
        for doc_id, spans in rows(
            secret_scan.find_secrets(stage_dfs[2]), "doc_id", "secrets"
        )
        if spans
    }
    assert (
        {
            after[0]
            for before, after in zip(deduplicated, redacted, strict=True)
            if before != after
        }
        == ids_with_secrets
        != set()
    )
    assert all(len(text) == n_chars for _, text, _, _, n_chars in redacted)
    assert (
        secret_scan.find_secrets(stage_dfs[3]).filter("size(secrets) > 0").count() == 0
    )

    sampled_counts = Counter(row[0] for row in mixed)
    assert set(mixed) < set(redacted) and set(sampled_counts.values()) == {1, 2}
    packed_counts = Counter()
    for doc_id, length, doc_tokens in rows(
        stage_dfs[-1], "doc_id", "length", "doc_tokens"
    ):
        packed_counts[doc_id] += length / doc_tokens
    assert packed_counts == pytest.approx(sampled_counts)


def test_language_filter_drops_gibberish_and_unknown_scripts_and_labels_the_rest(
    spark, table, sample_docs, tmp_path
):
    gibberish = "".join(
        random.Random(0).choices(string.ascii_lowercase + "     ", k=900)
    )
    unknown_texts = [
        gibberish,
        "Это просто пример текста на русском языке. " * 9,
        "这只是一个用中文写的例子。" * 20,
    ]
    (text, language), *_ = rows(sample_docs.filter("n_chars > 2000"), "text", "lang")
    unlabelled_df = table(
        DOCUMENTS_SCHEMA,
        [
            make_document(-i, doc_text, None)
            for i, doc_text in enumerate([text, *unknown_texts], start=1)
        ],
    )
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, sample_docs.union(unlabelled_df), str(tmp_path)
    )
    assert rows(filtered_df.filter("doc_id < 0"), "doc_id", "lang") == [(-1, language)]

    with pytest.raises(InputError, match="no document has a language"):
        corpus_pipeline.keep_known_languages(spark, unlabelled_df, str(tmp_path))
    language_id.write_language_model(
        spark, language_id.fit_language_model(sample_docs), str(tmp_path)
    )
    assert_rows(
        corpus_pipeline.keep_known_languages(spark, unlabelled_df, str(tmp_path)),
        rows(filtered_df.filter("doc_id < 0")),
    )


def test_each_stage_handles_edge_case_rows(spark, odd_docs):
    results = [stage(spark, odd_docs, "unused") for _, stage in corpus_pipeline.STAGES]
    assert all(
        result.columns == corpus_pipeline.DOCUMENT_COLUMNS for result in results[:-1]
    )
    identified_df, deduplicated_df, redacted_df, mixed_df, packed_df = results
    assert_rows(
        identified_df.select("doc_id", "text"),
        [row[:2] for row in EDGE_CASE_ROWS if row[0] not in (1, 2, 3, 4, 5)],
    )
    assert_rows(
        deduplicated_df,
        {row for row in EDGE_CASE_ROWS if row[0] not in (None, 2, 3, 9)},
    )
    expected_texts = [
        (doc_id, text and text.replace("Zq8/Lm2+Xv7_Kd41", "<secret>"))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_rows(
        redacted_df.drop("lang", "source"),
        [(*row, None if row[1] is None else len(row[1])) for row in expected_texts],
    )
    sampled_counts = Counter(rows(mixed_df))
    input_counts = Counter(EDGE_CASE_ROWS)
    assert EDGE_CASE_ROWS[5] in sampled_counts and all(
        row[1].split() and n <= 2 * input_counts[row]
        for row, n in sampled_counts.items()
    )
    packed_counts_df = packed_df.groupBy("doc_id").agg(
        F.sum(F.col("length") / F.col("doc_tokens"))
    )
    assert_rows(packed_counts_df, Counter(row[0] for row in EDGE_CASE_ROWS).items())


def test_full_pipeline_handles_edge_case_rows(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed_ids = {
        doc_id
        for (doc_id,) in rows(corpus_pipeline.run(spark, str(tmp_path)), "doc_id")
    }
    assert packed_ids == {-(2**63), 6, 7, 8, 10, 2**63 - 1}


def test_empty_input(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
