"""Joins and aggregations over question and answer threads.

Postings have ``id``, ``posting_type``, ``parent_id``, ``score`` and ``tag``. An answer's ``parent_id`` references
its question's ``id``. Duplicate rows are counted once, and orphaned answers are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators import sets
from tallyloom.operators.skew import KeySalter

# Values of the posting_type column.
QUESTION = 1
ANSWER = 2


def is_question() -> Column:
    return F.col("posting_type") == QUESTION


def is_answer() -> Column:
    return F.col("posting_type") == ANSWER


def select_questions(postings: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the questions with the given columns, deduplicated by ``question_id``."""
    questions = postings.filter(is_question()).select(
        F.col("id").alias("question_id"), *columns
    )
    return questions.dropDuplicates(["question_id"])


def select_answers(postings: DataFrame) -> DataFrame:
    """Return ``question_id``, ``answer_id`` and ``answer_score`` for answers with a ``parent_id``, keeping duplicates."""
    return postings.filter(is_answer() & F.col("parent_id").isNotNull()).select(
        F.col("parent_id").alias("question_id"),
        F.col("id").alias("answer_id"),
        F.col("score").alias("answer_score"),
    )


def join_answers(postings: DataFrame) -> DataFrame:
    """Join each answer to its question's ``tag`` and ``question_score`` and the thread's ``n_answers``."""
    distinct_answers = select_answers(postings).distinct()
    answer_counts = distinct_answers.groupBy("question_id").agg(
        F.count("*").alias("n_answers")
    )
    threads = select_questions(
        postings, "tag", F.col("score").alias("question_score")
    ).join(answer_counts, "question_id")
    joined = KeySalter(select_answers(postings), ["question_id"]).join(
        distinct_answers, threads
    )
    return joined.select(
        "question_id", "answer_id", "tag", "question_score", "answer_score", "n_answers"
    )


def best_scores(postings: DataFrame) -> DataFrame:
    """Return ``question_id``, ``tag`` and ``best_score`` (maximum answer score, floored at 0) per answered question.

    Answers are aggregated before the join, so even a very large thread shuffles only one row per task.
    """
    max_scores = (
        select_answers(postings)
        .groupBy("question_id")
        .agg(_best_score(F.max("answer_score")))
    )
    return select_questions(postings, "tag").join(max_scores, "question_id")


def thread_scores(postings: DataFrame, order_col: str | None = None) -> DataFrame:
    """Compute ``best_scores`` in a single aggregation, for streams or input that is too expensive to read twice.

    Returns one row per thread, with ``is_answered_question`` flagging those that have both a question and an
    answer. If rows with the same id can differ, the tag comes from the question with the smallest ``order_col``.
    """
    thread_id = F.when(is_question(), F.col("id")).when(is_answer(), F.col("parent_id"))
    precedence = F.when(is_question(), F.col(order_col) if order_col else 0)
    max_score = F.max(F.when(is_answer(), F.col("score")))
    return (
        postings.filter(thread_id.isNotNull())
        .groupBy(thread_id.alias("question_id"))
        .agg(
            F.min_by("tag", precedence).alias("tag"),
            _best_score(max_score),
            (F.bool_or(is_question()) & max_score.isNotNull()).alias(
                "is_answered_question"
            ),
        )
    )


def filter_answered_questions(scored_threads: DataFrame) -> DataFrame:
    """Filter the output of ``thread_scores`` to threads that have both a question and an answer."""
    return scored_threads.filter("is_answered_question").drop("is_answered_question")


def evaluate_answer_predicate(postings: DataFrame, predicate: Column) -> DataFrame:
    """Return each question's ``n_answers`` and whether ``all`` or ``any`` satisfy a predicate on ``answer_score``."""
    answer_flags = (
        select_answers(postings)
        .distinct()
        .select("question_id", predicate.eqNullSafe(True).alias("_meets"))
    )
    question_ids = postings.filter(is_question()).select(
        F.col("id").alias("question_id")
    )
    threads = question_ids.unionByName(answer_flags, allowMissingColumns=True).groupBy(
        "question_id"
    )
    is_match = F.col("_meets")
    aggregated = threads.agg(
        F.count(is_match).alias("n_answers"),
        sets.for_all(is_match).alias("all"),
        sets.exists(is_match).alias("any"),
        sets.exists(is_match.isNull()).alias("_has_question"),
    )
    return aggregated.filter("_has_question").drop("_has_question")


def _best_score(max_score: Column) -> Column:
    return F.greatest(max_score, F.lit(0)).alias("best_score")
