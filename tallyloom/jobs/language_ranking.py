"""Rank programming languages by the number of articles that mention them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.text import matching_terms, contains_token
from tallyloom.jobs.article_index import write_index
from tallyloom.jobs.checks import reconcile_reports
from tallyloom.operators.terms import rank_index
from tallyloom.sources.articles import read_articles
from tallyloom.storage.tables import write_table
from tallyloom.vocabulary import LANGUAGES


def rank_languages(
    spark: SparkSession, source: str, output: str, terms: Sequence[str] = LANGUAGES
) -> DataFrame:
    """Index a page dump and rank terms by article count, including terms with no mentions.

    Writes ``quarantine``, ``index`` and ``ranking``. The ranking is written only if three counting methods
    agree: from the stored index, directly from the articles, and by searching for each term separately.
    """
    text = F.col("article_text")
    tokens = matching_terms(text, terms).alias("tokens")
    searched = F.array_compact(
        F.array(*(F.when(contains_token(text, term), term) for term in terms))
    ).alias("searched")
    article_terms = (
        read_articles(spark, source)
        .sifted(["line_no", "title", tokens, searched])
        .quarantine_in(output)
    )

    def explode_terms(column: str) -> DataFrame:
        return article_terms.select(F.explode(column).alias("term"), "line_no", "title")

    ranking = reconcile_reports(
        indexed=rank_index(
            write_index(explode_terms("tokens"), output), terms, keep_unmentioned=True
        ),
        direct=rank_index(explode_terms("tokens"), terms, keep_unmentioned=True),
        single_term=rank_index(explode_terms("searched"), terms, keep_unmentioned=True),
    )
    return write_table(
        ranking.toDF("language", "n_articles", "rank_no").sort("rank_no"),
        output,
        "ranking",
    )
