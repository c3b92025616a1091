"""Persisted inverted indexes that map terms to the articles that mention them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.text import matching_terms
from tallyloom.operators.keyed import last_per_key
from tallyloom.operators.skew import Measured
from tallyloom.operators.terms import BooleanQuery, rank_terms_in_hits, search_many
from tallyloom.storage.files import join_path
from tallyloom.storage.tables import (
    KeyedTable,
    open_table,
    write_partitioned,
    write_table,
)
from tallyloom.vocabulary import LANGUAGES

_INDEX_TABLE = "index"


def write_index(entries: DataFrame, folder: str) -> DataFrame:
    """Write the ``index`` table partitioned by term, so that searches benefit from partition pruning."""
    return write_partitioned(entries, folder, _INDEX_TABLE, ["term"], "line_no")


def open_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index that ``write_index`` wrote to ``folder``."""
    return open_table(
        spark, folder, _INDEX_TABLE, "term string, line_no bigint, title string"
    )


def search_index(
    spark: SparkSession,
    source: str,
    output: str,
    searches: Sequence[BooleanQuery],
    terms: Sequence[str] = LANGUAGES,
) -> DataFrame:
    """Run searches against the index in the source folder, and rank the terms within each search's hits.

    The original articles are not needed, and the index is not modified. Ties are broken by the order of ``terms``.
    Writes ``hits`` and ``rankings``.
    """
    hits = write_table(search_many(open_index(spark, source), searches), output, "hits")
    return write_table(
        rank_terms_in_hits(hits, terms).withColumnRenamed("n_docs", "n_articles"),
        output,
        "rankings",
    )


class LatestPagesIndex:
    """An inverted index of the latest version of each title, updated incrementally from batches of articles.

    The index is a single table partitioned by term. A merge upserts only the entries of changed titles, and marks
    entries for removed terms as stale. Each title also has a null-term row that lists all its ``terms``, even if
    there are none, so that replaying an older version cannot overwrite a newer one.
    """

    def __init__(
        self, spark: SparkSession, folder: str, terms: Sequence[str] = LANGUAGES
    ):
        schema = "term string, title string, line_no bigint, is_stale boolean, terms array<string>"
        self._table = KeyedTable(
            spark,
            join_path(folder, "pages"),
            schema,
            ["term", "title"],
            partition_by=["term"],
        )
        self._terms = terms

    def merge(self, articles: DataFrame) -> None:
        """Upsert a batch of articles. The highest ``line_no`` per title is kept, so the merge is idempotent."""
        terms = matching_terms(F.col("article_text"), self._terms).alias("terms")
        incoming = Measured.of(
            last_per_key(
                articles.select("title", "line_no", terms), "title", ["line_no"]
            )
        )
        titles = incoming.reduced_to(incoming.rows.select("title")).for_join()
        existing = (
            self._table.read()
            .filter(F.col("term").isNull())
            .join(titles, "title", "left_semi")
        )
        existing = existing.select("title", "line_no", "terms").toDF(
            "title", "old_line_no", "old_terms"
        )
        is_newer = F.col("old_line_no").isNull() | (
            F.col("line_no") > F.col("old_line_no")
        )
        changed = incoming.rows.join(existing, "title", "left").filter(is_newer)

        affected = F.array_append(
            F.array_union("terms", F.coalesce("old_terms", "terms")),
            F.lit(None).cast("string"),
        )
        term = F.col("term")
        state_cols = {
            "is_stale": ~F.array_contains("terms", term),
            "terms": F.when(term.isNull(), F.col("terms")),
        }
        self._table.upsert(
            changed.withColumn("term", F.explode(affected)).withColumns(state_cols)
        )

    def entries(self) -> DataFrame:
        """Return one row per current ``term`` and ``title``, with the ``line_no`` of the version that mentions it."""
        current = self._table.read().filter(
            F.col("term").isNotNull() & ~F.col("is_stale")
        )
        return current.select("term", "title", "line_no")
