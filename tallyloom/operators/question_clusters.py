"""Clustering answered questions by language and best answer score."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.errors import InputError
from tallyloom.frames import create_small_df
from tallyloom.functions.numeric import int_div
from tallyloom.functions.text import vocabulary_entry, vocabulary_index
from tallyloom.kernels.lloyd import Progress, StopRule
from tallyloom.operators import kmeans, sampling, stats, threads
from tallyloom.operators.ordering import number_report_rows
from tallyloom.storage.scratch import checkpoint
from tallyloom.vocabulary import LANGUAGES

# Defaults for the distance between languages, the cluster count and the convergence threshold (total squared shift).
LANGUAGE_SPREAD = 50_000
NUM_CLUSTERS = 45
STOP_RULE = StopRule(total_shift=20.0)

# Below this spread, clusters mix languages, so seed sampling is not stratified by language.
_MIXING_SPREAD = 500


@dataclass(frozen=True)
class QuestionSpace:
    """Feature space that encodes a question as (language index * ``spread``, best answer score).

    The larger the spread, the less likely a cluster is to contain more than one language.
    """

    spread: int = LANGUAGE_SPREAD
    languages: Sequence[str] = LANGUAGES

    def __post_init__(self):
        if self.spread <= 0:
            raise ValueError(
                "spread must be positive, or a vector would not tell its language"
            )

    def encode(self, postings: DataFrame, first_by: str | None = None) -> DataFrame:
        """Return ``question_id``, ``lang_x`` and ``best_score`` for answered questions tagged with a language."""
        # Encode tags as numbers first: Spark uses hash aggregation for numbers but sort aggregation for strings.
        encoded = postings.withColumn(
            "tag", vocabulary_index(F.col("tag"), self.languages) * self.spread
        )
        scored = threads.filter_answered_questions(
            threads.thread_scores(encoded, first_by)
        )
        return scored.filter(F.col("tag").isNotNull()).withColumnRenamed(
            "tag", "lang_x"
        )

    def draw_per_language(
        self, vectors: DataFrame, k: int, seed: int = sampling.DEFAULT_SEED
    ) -> DataFrame:
        """Sample ``k`` random vectors per language, adding ``language`` and ``draw_no``."""
        return sampling.sample_stratified(
            self._named(vectors), "language", self.languages, "question_id", k, seed
        )

    def random_seeds(
        self, vectors: DataFrame, num_clusters: int, seed: int = sampling.DEFAULT_SEED
    ) -> np.ndarray:
        """Sample the vectors of ``num_clusters`` distinct questions as initial centroids.

        Each language gets the same number, unless the spread is small enough for clusters to mix languages.
        """
        if self.spread >= _MIXING_SPREAD:
            sampled = self.draw_per_language(
                vectors, self._per_language(num_clusters), seed
            )
            return _sort_by_language_and_draw(sampled.collect())
        sampled = sampling.sample_without_replacement(
            vectors, "question_id", num_clusters, seed
        )
        seeds = kmeans.collect_centres(
            sampled.withColumn("features", _features()), "draw_no", 2
        )
        if len(seeds) < num_clusters:
            raise InputError(
                f"{num_clusters} questions are needed as seeds, but there are {len(seeds)}"
            )
        return seeds

    def strided_seeds(self, vectors: DataFrame, num_clusters: int) -> np.ndarray:
        """Select the same number of initial centroids per language, evenly spaced in question id order."""
        k = self._per_language(num_clusters)
        sampled = self._named(
            sampling.sample_strided_per_group(vectors, ["lang_x"], ["question_id"], k)
        ).collect()
        sampling.validate_stratum_sizes(
            {row.language: row.n_rows for row in sampled}, self.languages, k
        )
        return _sort_by_language_and_draw(sampled)

    def summarise(self, counts: DataFrame, centres: np.ndarray) -> DataFrame:
        """Return ``language``, ``percent``, ``n_questions`` and ``median_score`` for each non-empty cluster.

        ``counts`` is the output of ``count_distinct_vectors``.
        """
        assignments = checkpoint(
            kmeans.assign(counts, centres).drop("features", "sq_distance")
        )
        top_languages = stats.dominant_share(
            assignments, ["cluster_id"], "lang_x", weight="n_questions"
        )
        medians = stats.group_median(
            assignments, ["cluster_id"], "best_score", weight="n_questions"
        ).drop("n")
        return self._named(
            top_languages.join(F.broadcast(medians), "cluster_id")
        ).select(
            "cluster_id",
            "language",
            "percent",
            F.col("n").alias("n_questions"),
            F.col("median").alias("median_score"),
        )

    def describe_fit(
        self, counts: DataFrame, seeds: np.ndarray, fit_state: Progress
    ) -> DataFrame:
        """Return each cluster's seed, final centroid and summary, plus the fit's ``rounds``. Includes empty clusters."""
        seed_centre_pairs = zip(seeds.tolist(), fit_state.centres.tolist())
        clusters = create_small_df(
            counts.sparkSession,
            [
                (cluster_id, *seed, *centre, fit_state.rounds)
                for cluster_id, (seed, centre) in enumerate(seed_centre_pairs)
            ],
            "cluster_id int, seed_x int, seed_score int, center_x int, center_score int, rounds int",
        )
        with_summary = clusters.join(
            F.broadcast(self.summarise(counts, fit_state.centres)), "cluster_id", "left"
        )
        n_questions = F.zeroifnull("n_questions").alias("n_questions")
        return with_summary.select(
            *clusters.columns, n_questions, "language", "percent", "median_score"
        )

    def _named(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "language",
            vocabulary_entry(int_div(F.col("lang_x"), self.spread), self.languages),
        )

    def _per_language(self, num_clusters: int) -> int:
        k, remainder = divmod(num_clusters, len(self.languages))
        if remainder or k < 1:
            raise ValueError(
                f"the cluster count must be a positive multiple of {len(self.languages)}"
            )
        return k


def count_distinct_vectors(vectors: DataFrame) -> DataFrame:
    """Return each distinct vector with its ``n_questions`` count and a ``features`` array.

    These counts are sufficient for both fitting and summarising clusters.
    """
    counts = vectors.groupBy("lang_x", "best_score").agg(
        F.count("*").alias("n_questions")
    )
    return counts.withColumn("features", _features())


def add_report_order(summary: DataFrame) -> DataFrame:
    """Drop empty clusters and add a ``sort_no`` ordered by ascending median score."""
    return number_report_rows(
        summary.filter(F.col("n_questions") > 0),
        ["median_score", "cluster_id"],
        "sort_no",
    )


def _features() -> Column:
    return F.array("lang_x", "best_score").cast("array<bigint>")


def _sort_by_language_and_draw(rows: list) -> np.ndarray:
    sorted_rows = sorted(rows, key=lambda row: (row.lang_x, row.draw_no))
    return np.array([(row.lang_x, row.best_score) for row in sorted_rows], np.int64)
