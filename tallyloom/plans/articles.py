"""Document frequency, inverted index and search queries over articles."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.jobs.article_index import LatestPagesIndex, search_index, write_index
from tallyloom.jobs.language_ranking import rank_languages
from tallyloom.operators import terms
from tallyloom.operators.ordering import split_into_ordered_batches
from tallyloom.plans.views import load_articles
from tallyloom.sources.articles import parse_articles
from tallyloom.sources.tables import load, table_path
from tallyloom.storage.scratch import checkpoint, new_scratch_path
from tallyloom.vocabulary import LANGUAGES

# Stop words from four natural languages, plus one term that is unlikely to appear in prose.
DOCUMENT_TERMS = ("the", "and", "le", "der", "que", "Scala")

SEARCHES = (
    terms.BooleanQuery([LANGUAGES]),
    terms.BooleanQuery([["Java", "Python"], ["JavaScript", "C#"]], ["PHP"]),
    terms.BooleanQuery([["Scala", "Haskell", "Clojure"]]),
    terms.BooleanQuery([["C++"]], ["Java"]),
)


def language_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all languages by the number of articles that mention them, cross-checked against a stored index."""
    return rank_languages(
        spark,
        table_path(data_dir, "article_lines"),
        new_scratch_path(spark, "language-ranking"),
    )


def filter_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles that contain Java as a whole token."""
    return terms.filter_token(
        load_articles(spark, data_dir), "article_text", "Java"
    ).select("line_no", "title")


def count_docs_with_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the articles that mention Java."""
    return terms.count_mentions(
        load_articles(spark, data_dir), "article_text", ["Java"]
    )


def rank_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank ``DOCUMENT_TERMS`` by document frequency, omitting terms with no matches."""
    return terms.rank_terms(load(spark, data_dir, "documents"), "text", DOCUMENT_TERMS)


def rank_terms_zero_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank ``DOCUMENT_TERMS`` by document frequency, with a count of 0 for terms with no matches."""
    return terms.rank_terms(
        load(spark, data_dir, "documents"),
        "text",
        DOCUMENT_TERMS,
        keep_unmentioned=True,
    )


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write an inverted index from each language to the articles that mention it."""
    return _store_index(spark, data_dir, new_scratch_path(spark, "index"))


def rank_terms_from_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the mentioned languages from the stored index, without rescanning the article text."""
    return terms.rank_index(inverted_index(spark, data_dir), LANGUAGES)


def index_boolean_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the stored index for articles matching (Java OR Python) AND (JavaScript OR C#) AND NOT PHP."""
    return terms.search(
        inverted_index(spark, data_dir),
        [["Java", "Python"], ["JavaScript", "C#"]],
        ["PHP"],
    )


def index_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the index, run the four ``SEARCHES`` against it, and rank the languages within each search's hits."""
    index_path = new_scratch_path(spark, "index")
    _store_index(spark, data_dir, index_path)
    return search_index(
        spark, index_path, new_scratch_path(spark, "searches"), SEARCHES
    )


def inverted_index_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally index the latest version of each title by merging the dump in two ordered batches."""
    index = LatestPagesIndex(spark, new_scratch_path(spark, "latest-pages"))
    for batch in split_into_ordered_batches(
        load(spark, data_dir, "article_lines"), "line_no", 2
    ):
        index.merge(parse_articles(batch).accepted)
    return index.entries()


def term_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each pair of languages is mentioned in the same article."""
    return terms.cooccurrence(load_articles(spark, data_dir), "article_text", LANGUAGES)


def rank_all_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every token by the number of articles that contain it."""
    return terms.rank_tokens(
        load_articles(spark, data_dir), "article_text"
    ).withColumnRenamed("n_docs", "n_articles")


def approx_frequent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tokens in at least 1% of the articles, with counts accurate to within 0.5% of the corpus size."""
    return terms.frequent_tokens(load_articles(spark, data_dir), "article_text").toDF(
        "token", "approx_articles"
    )


def _store_index(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    return write_index(
        checkpoint(
            terms.build_inverted_index(
                load_articles(spark, data_dir), "article_text", LANGUAGES
            )
        ),
        folder,
    )
