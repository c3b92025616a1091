"""Cluster the questions in a postings export by language and highest answer score."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.errors import ConsistencyCheckError
from tallyloom.kernels.lloyd import MAX_ROUNDS, StopRule
from tallyloom.operators import kmeans
from tallyloom.operators.question_clusters import (
    NUM_CLUSTERS,
    LANGUAGE_SPREAD,
    STOP_RULE,
    QuestionSpace,
    count_distinct_vectors,
)
from tallyloom.operators.sampling import DEFAULT_SEED
from tallyloom.sinks.cluster_report import write_cluster_report
from tallyloom.sources.postings import read_postings
from tallyloom.storage.models import FitJournal, content_digest
from tallyloom.storage.scratch import checkpoint, checkpoint_and_aggregate
from tallyloom.storage.tables import write_table


def cluster_questions(
    spark: SparkSession,
    source: str,
    output: str,
    spread: int = LANGUAGE_SPREAD,
    clusters: int = NUM_CLUSTERS,
    threshold: float = STOP_RULE.total_shift,
    max_rounds: int = MAX_ROUNDS,
    seed: int = DEFAULT_SEED,
    expected_vectors: int | None = None,
) -> DataFrame:
    """Score questions by their best answer, cluster them with integer k-means, and summarise each cluster.

    The fit converges when the sum of squared centroid shifts falls below ``threshold``. Writes ``quarantine``,
    ``rounds``, ``clusters`` and a text ``report``. An interrupted run resumes from the last recorded iteration.
    """
    required_columns = ["line_no", "posting_type", "id", "parent_id", "score", "tag"]
    postings = (
        read_postings(spark, source, require_parent=True)
        .sifted(required_columns)
        .quarantine_in(output)
    )
    feature_space = QuestionSpace(spread)
    vectors = feature_space.encode(postings, first_by="line_no")
    vectors, digest = checkpoint_and_aggregate(
        vectors, content_digest(*vectors.columns)
    )
    if expected_vectors is not None and digest.n_rows != expected_vectors:
        raise ConsistencyCheckError(
            f"expected {expected_vectors} question vectors but found {digest.n_rows}"
        )

    initial_centroids = feature_space.random_seeds(vectors, clusters, seed)
    stop_rule = StopRule(total_shift=threshold, max_rounds=max_rounds)
    journal = FitJournal(spark, output, digest, initial_centroids, stop_rule)
    vector_counts = checkpoint(count_distinct_vectors(vectors))
    fit_state, _ = kmeans.fit(
        vector_counts, journal.resume(), stop_rule, "n_questions", journal.record
    )

    summary_df = write_table(
        feature_space.describe_fit(vector_counts, initial_centroids, fit_state),
        output,
        "clusters",
    )
    write_cluster_report(summary_df, output)
    return summary_df
