"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import gc
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from tallyloom.jobs.catch_up import catch_up
from tallyloom.operators.ordering import split_into_ordered_batches
from tallyloom.plans.articles_sql import LANGUAGE_RANKING
from tallyloom.plans.posts_sql import TRENDING_POSTS
from tallyloom.plans.questions_sql import BEST_SCORES
from tallyloom.session import configured
from tallyloom.sources.tables import SCHEMAS, load
from tallyloom.streaming import signals
from tallyloom.streaming.base import StreamJob
from tallyloom.streaming.signals import ValueChangeFilter, LatestDerivedValues
from tallyloom.streaming.threads import BestAnswerScores
from tests.support.compare import rows
from tests.support.work import JobMetrics, get_job_group_metrics


def process_batch(job: StreamJob, batch: DataFrame) -> list[tuple]:
    """Append a batch to the job's input, process it and return the job's result rows."""
    batch.write.parquet(f"{job.folder}/inbox", mode="append")
    job.catch_up(
        job.spark.readStream.schema(batch.schema).parquet(f"{job.folder}/inbox")
    )
    return rows(job.result())


def update(seq: int, day: int, input_name: str, reading: float | None) -> tuple:
    return seq, 1, datetime(2024, 3, day), input_name, reading


def test_derived_values_update_per_batch_and_ignore_late_data(spark, table, tmp_path):
    job = LatestDerivedValues(spark, str(tmp_path))
    schema = SCHEMAS["signal_updates"]
    assert process_batch(
        job, table(schema, [update(1, 5, "a", 1), update(2, 5, "b", 4)])
    ) == [(1, 1, 4, None, None)]
    assert process_batch(
        job, table(schema, [update(3, 4, "a", 9), update(4, 6, "c", 3)])
    ) == [(1, 1, 4, 3, 4)]


def test_change_filter_tracks_suppressed_updates_and_ignores_redeliveries(
    spark, table, tmp_path
):
    job = ValueChangeFilter(spark, str(tmp_path))
    schema = SCHEMAS["signal_updates"]
    first_batch = [update(1, 1, "a", 2), update(2, 2, "a", 1), update(3, 9, "a", 1)]
    process_batch(job, table(schema, first_batch))
    emitted = process_batch(
        job,
        table(
            schema,
            [
                *first_batch,
                update(4, 8, "a", 5),
                update(5, 9, "a", 1),
                update(6, 9, "a", None),
            ],
        ),
    )
    assert [row[0] for row in emitted] == [1, 2, 6]


def process_batch_with_metrics(
    job: StreamJob, batch: DataFrame
) -> tuple[JobMetrics, dict]:
    """Append a batch to the job's input, process it and return the job metrics and state operator progress."""
    batch.write.parquet(f"{job.folder}/inbox", mode="append")
    query = job.start(
        job.spark.readStream.schema(batch.schema).parquet(f"{job.folder}/inbox"),
        availableNow=True,
    )
    query.awaitTermination()
    return (
        get_job_group_metrics(job.spark, query.runId),
        query.lastProgress["stateOperators"][0],
    )


def test_small_batch_updates_state_only_for_affected_keys(spark, table, tmp_path):
    job = ValueChangeFilter(spark, str(tmp_path))
    columns = ["timestamp_ntz '2024-03-01' AS ts", "'a' AS input_name"]
    process_batch_with_metrics(
        job,
        spark.range(20_000).selectExpr(
            "id AS seq", "id AS series_id", *columns, "2d AS reading"
        ),
    )
    small_batch = table(
        SCHEMAS["signal_updates"],
        [update(300_001, 2, "a", 2), update(300_002, 3, "a", 5)],
    )
    metrics, state_progress = process_batch_with_metrics(job, small_batch)
    assert (
        metrics.shuffled_rows < 50
        and metrics.written_rows == 1
        and metrics.read_rows < 50
    )
    assert (
        state_progress.operatorName,
        state_progress.numRowsTotal,
        state_progress.numRowsUpdated,
    ) == ("applyInPandasWithState", 20_000, 1)
    assert rows(job.result().where("seq > 300000"), "seq") == [(300_002,)]


def test_hot_key_is_distributed_across_tasks_and_stores_one_state_row(
    as_if_huge, spark, tmp_path
):
    job = ValueChangeFilter(spark, str(tmp_path))
    columns = ["timestamp_ntz '1970-01-01 00:00:00.000007' AS ts", "id AS seq"]
    hot_key_df = spark.range(200_000).selectExpr(
        *columns, "1L AS series_id", "'a' AS input_name", "id div 2 + 0d AS reading"
    )
    metrics, _ = process_batch_with_metrics(job, hot_key_df)
    assert metrics.most_rows_in_a_task < 50_000 and rows(job.result(), "seq") == [
        (seq,) for seq in range(0, 200_000, 2)
    ]
    state_df = spark.read.load(f"{tmp_path}/checkpoint", "statestore")
    assert rows(state_df, "key.*", "value.groupState.*") == [
        (1, "a", 7, 199_999, 99_999)
    ]


def test_worker_does_not_accumulate_dataframes_for_new_keys(
    spark, tmp_path, monkeypatch
):
    original_advance = signals._advance
    counts_path = tmp_path / "frames"
    baseline_count = []

    def advance_and_count_frames(key, candidates, state):
        if key[0] % 100 == 0:
            n_frames = sum(type(obj) is pd.DataFrame for obj in gc.get_objects())
            baseline_count[:] = baseline_count or [n_frames]
            with counts_path.open("a") as file:
                print(n_frames - baseline_count[0], file=file)
        return original_advance(key, candidates, state)

    monkeypatch.setattr(signals, "_advance", advance_and_count_frames)
    job = ValueChangeFilter(spark, str(tmp_path))
    columns = ["timestamp_ntz '2024-03-01' AS ts", "'a' AS input_name"]
    with configured(
        spark,
        {
            "spark.sql.shuffle.partitions": 1,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
        },
    ):
        emitted = process_batch(
            job,
            spark.range(1_000).selectExpr(
                "id AS seq", "id AS series_id", *columns, "2d AS reading"
            ),
        )
    assert [row[0] for row in emitted] == list(range(1_000))
    assert max(map(int, counts_path.read_text().split())) < 200


def test_state_function_receives_one_value_column_and_reuses_output_column_index(
    spark, table, tmp_path, monkeypatch
):
    original_advance = signals._advance
    calls_path = tmp_path / "calls"
    first_column_index = []

    def advance_and_record_calls(key, candidates, state):
        frames = list(candidates)
        for output_pdf in original_advance(key, iter(frames), state):
            first_column_index[:] = first_column_index or [output_pdf.columns]
            with calls_path.open("a") as file:
                print(
                    frames[0].shape[1] - len(key),
                    output_pdf.columns is first_column_index[0],
                    file=file,
                )
            yield output_pdf

    monkeypatch.setattr(signals, "_advance", advance_and_record_calls)
    updates = table(
        SCHEMAS["signal_updates"],
        [update(seq, 1, name, 2) for seq, name in enumerate("abc")],
    )
    with configured(spark, {"spark.sql.shuffle.partitions": 1}):
        assert len(process_batch(ValueChangeFilter(spark, str(tmp_path)), updates)) == 3
    assert calls_path.read_text().splitlines() == ["1 True"] * 3


def test_detects_changes_across_batches_with_edge_case_values(spark, table, tmp_path):
    job = ValueChangeFilter(spark, str(tmp_path))
    schema = SCHEMAS["signal_updates"]
    large_id = 2**62 + 1
    min_ts = datetime(1, 1, 1)
    max_ts = datetime(9999, 12, 31, 23, 59, 59, 999_999)
    first_batch = [
        (1, None, min_ts, "a", 0.0),
        (2, 1, min_ts, None, np.nan),
        (3, 1, max_ts, "", 1.0),
        (large_id, large_id, max_ts, "a", 1),
    ]
    second_batch = [
        (4, None, min_ts, "a", -0.0),
        (5, 1, max_ts, None, None),
        (6, 1, None, "", 2.0),
        (7, 2, None, "a", 3.0),
    ]
    third_batch = [
        (8, None, max_ts, "a", 4),
        (9, 1, min_ts, None, 4),
        (10, 1, max_ts, "", 1),
        (large_id + 1, large_id, max_ts, "a", 2),
    ]
    for batch in (first_batch * 2, [], second_batch * 2, third_batch):
        emitted = process_batch(job, table(schema, batch))
    assert [row[0] for row in emitted] == [1, 2, 3, 7, 8, large_id, large_id + 1]


def test_backlog_is_processed_in_batches_with_rocksdb_state_store(
    spark, table, tmp_path
):
    input_dir = str(tmp_path / "inbox")
    output_dir = tmp_path / "output"
    for post in [(2, "a", "x" * 130, 0), (1, "a", "late", 0), (3, "b", None, 0)]:
        table(SCHEMAS["posts"], [post]).coalesce(1).write.parquet(
            input_dir, mode="append"
        )
    result = catch_up(
        spark, input_dir, str(output_dir), "length-colours", batch_gb=1e-9
    )
    assert rows(result) == [("a", 2, 10, "orange"), ("b", 3, None, None)]
    assert len(list(output_dir.glob("accounts/upserts/version=*"))) == 3 and list(
        output_dir.rglob("*.changelog")
    )


def test_answer_is_buffered_until_its_question_arrives(spark, table, tmp_path):
    job = BestAnswerScores(spark, str(tmp_path))
    schema = SCHEMAS["postings"]
    assert (
        process_batch(job, table(schema, [(2, 2, None, 1, -4, "on an answer")])) == []
    )
    assert process_batch(job, table(schema, [(1, 1, None, None, 50, None)])) == [
        (1, None, 0)
    ]
