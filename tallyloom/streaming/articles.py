"""Streaming jobs over page dump lines, with columns ``line_no`` and ``raw_line``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.terms import build_inverted_index, rank_counts
from tallyloom.sources.articles import parse_articles
from tallyloom.sources.quarantine import QUARANTINE_TABLE, REJECTS_SCHEMA
from tallyloom.storage.files import join_path
from tallyloom.storage.tables import VersionedTable
from tallyloom.streaming.base import StreamJob
from tallyloom.vocabulary import LANGUAGES


class LanguageRanking(StreamJob):
    """Ranks terms by the number of articles that mention them, and quarantines lines that fail to parse.

    The stored ranking is the only state: each micro-batch adds its counts to the previous version.
    """

    def __init__(
        self, spark: SparkSession, folder: str, terms: Sequence[str] = LANGUAGES
    ):
        super().__init__(spark, folder)
        self.quarantine = VersionedTable(
            spark, join_path(folder, QUARANTINE_TABLE), REJECTS_SCHEMA
        )
        self._ranking = VersionedTable(
            spark,
            join_path(folder, "ranking"),
            "term string, n_docs bigint, rank_no int",
        )
        self._terms = terms

    def store(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_articles(batch)
        self.quarantine.write(parsed.rejected, batch_id)
        mentions = build_inverted_index(
            parsed.accepted, "article_text", self._terms
        ).select("term", F.lit(1).alias("n_docs"))
        counts = mentions.unionByName(
            self._ranking.latest(before=batch_id).drop("rank_no")
        )
        self._ranking.write(
            rank_counts(counts, self._terms, keep_unmentioned=True), batch_id
        )

    def result(self) -> DataFrame:
        return self._ranking.latest().toDF("language", "n_articles", "rank_no")
