"""Helpers for collecting job metrics from Spark's per-stage statistics."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


@dataclass
class JobMetrics:
    jobs: int = 0
    read_rows: int = 0
    shuffled_rows: int = 0
    written_rows: int = 0
    most_rows_in_a_task: int = 0


@contextmanager
def recorded_work(spark: SparkSession) -> Iterator[JobMetrics]:
    """Yield aggregate metrics for the jobs started inside the block. They are populated on exit."""
    sc = spark.sparkContext
    group_id = uuid4().hex
    metrics = JobMetrics()
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    vars(metrics).update(vars(get_job_group_metrics(spark, group_id)))


def get_job_group_metrics(spark: SparkSession, group_id: str) -> JobMetrics:
    """Return aggregate metrics for a job group. A streaming query uses its run ID as the group ID."""
    sc, metrics = spark.sparkContext, JobMetrics()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(group_id)
    ]
    metrics.jobs = len(jobs)
    for stage_id in {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }:
        stage = store.lastStageAttempt(stage_id)
        metrics.read_rows += stage.inputRecords()
        metrics.shuffled_rows += stage.shuffleWriteRecords()
        metrics.written_rows += stage.outputRecords()
        tasks = store.taskList(stage_id, stage.attemptId(), stage.numTasks())
        shuffle_reads = (
            tasks.apply(i).taskMetrics().get().shuffleReadMetrics()
            for i in range(tasks.size())
        )
        metrics.most_rows_in_a_task = max(
            [
                metrics.most_rows_in_a_task,
                *(read.recordsRead() for read in shuffle_reads),
            ]
        )
    return metrics


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop the executor's shuffle outputs and cached blocks."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
