"""Queries on questions, answers and their scores."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.text import vocabulary_entry, vocabulary_index
from tallyloom.jobs.question_clustering import cluster_questions
from tallyloom.kernels.lloyd import Progress
from tallyloom.operators import kmeans, ranking, sets, stats, terms, threads
from tallyloom.operators.question_clusters import (
    NUM_CLUSTERS,
    STOP_RULE,
    QuestionSpace,
    count_distinct_vectors,
    add_report_order,
)
from tallyloom.plans.views import load_articles
from tallyloom.sinks import cluster_report
from tallyloom.sources.postings import parse_postings
from tallyloom.sources.tables import load, table_path
from tallyloom.storage.models import cluster_table
from tallyloom.storage.scratch import checkpoint, new_scratch_path
from tallyloom.vocabulary import LANGUAGES

# Centroids for low, medium and high scores in each band of three adjacent languages.
BAND_CENTROIDS = [
    (50_000 + 150_000 * band, score) for band in range(5) for score in (0, 20, 200)
]


def join_parent_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each answer to its question and add the question's answer count."""
    return threads.join_answers(load(spark, data_dir, "postings"))


def best_child_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest answer score per answered question, clamped to a minimum of 0."""
    return threads.best_scores(load(spark, data_dir, "postings"))


def group_forall_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether all or any of each question's answers have a positive score."""
    flagged = threads.evaluate_answer_predicate(
        load(spark, data_dir, "postings"), F.col("answer_score") > 0
    )
    return flagged.withColumnsRenamed({"all": "all_positive", "any": "any_positive"})


def group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median answer score per parent ID."""
    answers = threads.select_answers(load(spark, data_dir, "postings"))
    medians = stats.group_median(
        answers, ["question_id"], "answer_score", drop_copies=True
    )
    return medians.toDF("parent_id", "n_answers", "median_score")


def approx_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median of the best answer scores per tag."""
    tagged_scores = best_child_score(spark, data_dir).filter(F.col("tag").isNotNull())
    return stats.approx_group_median(
        tagged_scores, ["tag"], "best_score"
    ).withColumnRenamed("n", "n_questions")


def group_dominant_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent language and its percentage for each question score."""
    language_postings = load(spark, data_dir, "postings").filter(
        F.col("tag").isin(*LANGUAGES)
    )
    questions = threads.select_questions(
        language_postings,
        "score",
        vocabulary_index(F.col("tag"), LANGUAGES).alias("language"),
    )
    top_languages = stats.dominant_share(questions, ["score"], "language")
    return top_languages.withColumn(
        "language", vocabulary_entry(F.col("language"), LANGUAGES)
    ).withColumnRenamed("n", "n_questions")


def bottom_k_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten lowest question scores per tag across both posting sources."""
    source_dfs = [
        load(spark, data_dir, "postings"),
        parse_postings(load(spark, data_dir, "posting_lines")).accepted,
    ]
    tagged_questions = [
        df.filter(threads.is_question() & (F.col("tag") != "")) for df in source_dfs
    ]
    return ranking.bottom_k(tagged_questions, "tag", "score", 10)


def language_mentions_vs_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's article count, answered question count and median best answer score."""
    mentions = terms.rank_terms(
        load_articles(spark, data_dir), "article_text", LANGUAGES, keep_unmentioned=True
    )
    best_scores = best_child_score(spark, data_dir).filter(
        F.col("tag").isin(*LANGUAGES)
    )
    medians = stats.group_median(best_scores, ["tag"], "best_score").toDF(
        "language", "n_questions", "median_score"
    )
    joined = (
        mentions.drop("rank_no")
        .toDF("language", "n_articles")
        .join(F.broadcast(medians), "language", "left")
    )
    return joined.fillna({"n_questions": 0})


def set_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of answers that were accepted or upvoted."""
    return sets.union(*_get_accepted_and_upvoted(spark, data_dir))


def set_intersect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of answers that were both accepted and upvoted."""
    return sets.intersection(*_get_accepted_and_upvoted(spark, data_dir))


def set_except(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of accepted answers that are missing or were not upvoted."""
    return sets.difference(*_get_accepted_and_upvoted(spark, data_dir))


def set_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct squared scores of all postings."""
    score = F.col("score").cast("bigint")
    return sets.map_distinct(
        load(spark, data_dir, "postings"), (score * score).alias("image_value")
    )


def encode_category_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode answered questions as integer feature vectors with languages spaced far apart."""
    return QuestionSpace().encode(load(spark, data_dir, "postings"))


def sample_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic stratified sample of exactly three answered questions per language."""
    sampled = QuestionSpace().draw_per_language(
        encode_category_vector(spark, data_dir), 3
    )
    return sampled.select("language", "draw_no", "question_id", "best_score")


def kmeans_fit_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 45 integer k-means centroids to the question vectors, starting from evenly spaced seeds."""
    vectors = checkpoint(encode_category_vector(spark, data_dir))
    initial_state = Progress(QuestionSpace().strided_seeds(vectors, NUM_CLUSTERS))
    fit_result, _ = kmeans.fit(
        checkpoint(count_distinct_vectors(vectors)),
        initial_state,
        STOP_RULE,
        "n_questions",
    )
    fit_metadata = {
        "rounds": np.int32(fit_result.rounds),
        "converged": np.bool_(fit_result.converged),
    }
    return cluster_table(
        spark,
        fit_result.centres.astype(np.int32),
        ["center_x", "center_score"],
        fit_metadata,
    )


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's dominant language, size and median score, using fixed centroids."""
    vector_counts = count_distinct_vectors(encode_category_vector(spark, data_dir))
    return add_report_order(
        QuestionSpace().summarise(vector_counts, np.array(BAND_CENTROIDS))
    )


def write_cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``cluster_summary`` as a fixed-width report and return its data lines."""
    return cluster_report.write_cluster_report(
        cluster_summary(spark, data_dir), new_scratch_path(spark, "cluster-report")
    )


def question_clustering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the questions in ``posting_lines`` into 45 clusters, with three seeds per language."""
    return cluster_questions(
        spark,
        table_path(data_dir, "posting_lines"),
        new_scratch_path(spark, "question-clusters"),
    )


def question_clustering_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 45 clusters with a small language spread, so questions cluster by score rather than language."""
    feature_space = QuestionSpace(spread=10)
    vectors = checkpoint(feature_space.encode(load(spark, data_dir, "postings")))
    seeds = feature_space.random_seeds(vectors, NUM_CLUSTERS)
    vector_counts = checkpoint(count_distinct_vectors(vectors))
    fit_result, _ = kmeans.fit(vector_counts, Progress(seeds), STOP_RULE, "n_questions")
    return feature_space.describe_fit(vector_counts, seeds, fit_result)


def _get_accepted_and_upvoted(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    postings = load(spark, data_dir, "postings")
    accepted = postings.filter(threads.is_question()).select(
        F.col("accepted_answer").alias("answer_id")
    )
    upvoted = postings.filter(threads.is_answer() & (F.col("score") > 0)).select(
        F.col("id").alias("answer_id")
    )
    return accepted.filter(F.col("answer_id").isNotNull()), upvoted
