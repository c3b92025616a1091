"""Streaming jobs over typed question and answer postings."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.threads import filter_answered_questions, thread_scores
from tallyloom.storage.files import join_path
from tallyloom.storage.tables import KeyedTable
from tallyloom.streaming.base import StreamJob


class BestAnswerScores(StreamJob):
    """Tracks the best answer score for each answered question, regardless of arrival order.

    Questions and answers are aggregated into one state row per thread. A stream-stream join would have to keep
    every answer in state.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "question_id bigint, tag string, best_score int"
        self._scores = KeyedTable(
            spark, join_path(folder, "scores"), schema, ["question_id"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return thread_scores(stream)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._scores.upsert(filter_answered_questions(batch), batch_id)

    def result(self) -> DataFrame:
        return self._scores.read()
