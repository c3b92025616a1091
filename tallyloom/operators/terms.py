"""Document frequencies, inverted indexes and searches over a text column."""

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.frames import create_small_df
from tallyloom.functions.text import (
    distinct_tokens,
    vocabulary_index,
    matching_terms,
    contains_token,
)
from tallyloom.operators.ordering import number_report_rows, number_rows
from tallyloom.storage.scratch import checkpoint_and_aggregate


class BooleanQuery(NamedTuple):
    """A query matching documents with at least one term from each list in ``all_of`` and none from ``none_of``."""

    all_of: Sequence[Sequence[str]]
    none_of: Sequence[str] = ()


def filter_token(documents: DataFrame, text_col: str, term: str) -> DataFrame:
    """Return the documents that contain ``term`` as a whole token."""
    return documents.filter(contains_token(F.col(text_col), term))


def count_mentions(
    documents: DataFrame, text_col: str, terms: Sequence[str]
) -> DataFrame:
    """Return ``term`` and its document frequency ``n_docs``, including zero counts.

    Intended for short term lists: each term is matched separately within a single scan.
    """
    counts = [
        F.struct(
            F.lit(t).alias("term"),
            F.count_if(contains_token(F.col(text_col), t)).alias("n_docs"),
        )
        for t in terms
    ]
    return documents.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def build_inverted_index(
    documents: DataFrame, text_col: str, terms: Sequence[str]
) -> DataFrame:
    """Return one row per ``term`` and matching document, with all document columns except ``text_col``.

    Using rows instead of one posting list per term lets a frequent term span any number of tasks and files.
    """
    return documents.select(
        F.explode(matching_terms(F.col(text_col), terms)).alias("term"), "*"
    ).drop(text_col)


def rank_counts(
    counts: DataFrame, terms: Sequence[str], keep_unmentioned: bool = False
) -> DataFrame:
    """Sum partial ``n_docs`` per ``term`` and add ``rank_no`` by descending count, with ties in ``terms`` order."""
    if keep_unmentioned:
        zero_counts = create_small_df(
            counts.sparkSession,
            [(term, 0) for term in terms],
            "term string, n_docs bigint",
        )
        counts = counts.unionByName(zero_counts)
    totals = counts.groupBy("term").agg(F.sum("n_docs").alias("n_docs"))
    return number_report_rows(
        totals, [F.desc("n_docs"), vocabulary_index(F.col("term"), terms)], "rank_no"
    )


def rank_index(
    index: DataFrame, terms: Sequence[str], keep_unmentioned: bool = False
) -> DataFrame:
    """Compute ``term``, ``n_docs`` and ``rank_no`` from an inverted index of ``terms``."""
    return rank_counts(
        index.select("term", F.lit(1).alias("n_docs")), terms, keep_unmentioned
    )


def rank_terms(
    documents: DataFrame,
    text_col: str,
    terms: Sequence[str],
    keep_unmentioned: bool = False,
) -> DataFrame:
    """Compute the ``rank_index`` result directly from the documents in one scan, shuffling only partial counts."""
    return rank_index(
        build_inverted_index(documents.select(text_col), text_col, terms),
        terms,
        keep_unmentioned,
    )


def search(
    index: DataFrame, all_of: Sequence[Sequence[str]], none_of: Sequence[str] = ()
) -> DataFrame:
    """Return the indexed documents with at least one term from each list in ``all_of`` and none from ``none_of``.

    Only the index entries for the query terms are read.
    """
    _validate_searches([BooleanQuery(all_of, none_of)])
    query_terms = sorted({term for terms in [*all_of, none_of] for term in terms})
    document_cols = [column for column in index.columns if column != "term"]
    conditions = [F.bool_or(F.col("term").isin(*terms)) for terms in all_of]
    conditions.append(~F.bool_or(F.col("term").isin(*none_of)))
    candidates = (
        index.filter(F.col("term").isin(query_terms))
        .groupBy(*document_cols)
        .agg(reduce(and_, conditions).alias("_match"))
    )
    return candidates.filter("_match").drop("_match")


def search_many(index: DataFrame, searches: Sequence[BooleanQuery]) -> DataFrame:
    """Return one row per 1-based ``search_no`` and matching document, with all of the document's ``terms``.

    The index is read and shuffled once, regardless of the number of searches.
    """
    _validate_searches(searches)

    def has_any(terms: Sequence[str]) -> Column:
        return F.arrays_overlap("terms", F.lit(list(terms)).cast("array<string>"))

    predicates = (
        reduce(and_, map(has_any, all_of), ~has_any(none_of))
        for all_of, none_of in searches
    )
    search_numbers = F.array(
        *(
            F.when(is_match, search_no)
            for search_no, is_match in enumerate(predicates, start=1)
        )
    )
    documents = index.groupBy(index.drop("term").columns).agg(
        F.sort_array(F.collect_set("term")).alias("terms")
    )
    return documents.select(
        F.explode(F.array_compact(search_numbers.cast("array<int>"))).alias(
            "search_no"
        ),
        "*",
    )


def rank_terms_in_hits(hits: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Rank terms within each search, returning ``n_hits`` (total hits), ``n_docs`` (hits with the term) and ``rank_no``."""
    # Append a null sentinel term to every hit, so that its count equals the total number of hits.
    hit_terms = hits.select(
        "search_no",
        F.explode(F.array_append("terms", F.lit(None).cast("string"))).alias("term"),
    )
    counts = hit_terms.groupBy("search_no", "term").agg(F.count("*").alias("n_docs"))
    search_window = Window.partitionBy("search_no")
    counts = counts.withColumn("n_hits", F.max("n_docs").over(search_window)).filter(
        F.col("term").isNotNull()
    )
    rank_window = search_window.orderBy(
        F.desc("n_docs"),
        vocabulary_index(F.col("term"), terms).asc_nulls_last(),
        "term",
    )
    return counts.select(
        "search_no",
        "term",
        "n_hits",
        "n_docs",
        F.row_number().over(rank_window).alias("rank_no"),
    )


def cooccurrence(
    documents: DataFrame, text_col: str, terms: Sequence[str]
) -> DataFrame:
    """Compute ``n_both``, ``n_either`` and their ratio ``overlap`` (Jaccard similarity) per co-occurring term pair.

    Documents are pre-aggregated by distinct term set, so pairs are generated per term set rather than per
    document. Each term's self-pair provides its document frequency.
    """
    term_sets = documents.groupBy(
        F.sort_array(matching_terms(F.col(text_col), terms)).alias("terms")
    ).count()
    pairs = (
        term_sets.withColumn("term_a", F.explode("terms"))
        .withColumn("term_b", F.explode("terms"))
        .groupBy("term_a", "term_b")
        .agg(F.sum("count").alias("n_both"))
    )
    n_a, n_b = (
        F.max("n_both").over(Window.partitionBy(term_col))
        for term_col in ("term_a", "term_b")
    )
    return (
        pairs.withColumn("n_either", n_a + n_b - F.col("n_both"))
        .filter(
            vocabulary_index(F.col("term_a"), terms)
            < vocabulary_index(F.col("term_b"), terms)
        )
        .withColumn("overlap", F.col("n_both") / F.col("n_either"))
    )


def token_frequencies(documents: DataFrame, text_col: str) -> DataFrame:
    """Return each ``token`` in the corpus with its document frequency ``n_docs``."""
    tokens = documents.select(
        F.explode(distinct_tokens(F.col(text_col))).alias("token")
    )
    return tokens.groupBy("token").agg(F.count("*").alias("n_docs"))


def build_vocabulary(documents: DataFrame, text_col: str) -> DataFrame:
    """Return one row per distinct ``token`` in the corpus."""
    return (
        documents.select(F.explode(F.split(text_col, " ")).alias("token"))
        .filter(F.col("token") != "")
        .distinct()
    )


def rank_tokens(documents: DataFrame, text_col: str) -> DataFrame:
    """Return ``token_frequencies`` with a consecutive ``rank_no``, ordered by descending frequency and then token."""
    return number_rows(
        token_frequencies(documents, text_col), [F.desc("n_docs"), "token"], "rank_no"
    )


def frequent_tokens(
    documents: DataFrame, text_col: str, support: float = 0.01, error: float = 0.005
) -> DataFrame:
    """Return ``token`` and ``approx_docs`` for every token in at least a ``support`` fraction of the documents.

    Uses lossy counting (Manku and Motwani, 2002): each batch emits only the tokens found in more than an
    ``error`` fraction of its documents, so the long tail is never shuffled. Regardless of batching, counts are
    underestimated by at most ``error`` times the number of documents, and no token with a frequency below
    ``support - error`` is returned.
    """
    if not 0 <= error < support:
        raise ValueError("error must be at least 0 and below support")

    def count_frequent_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, counts = pc.value_counts(pc.list_flatten(batch["tokens"])).flatten()
            is_frequent = pc.greater(counts, error * batch.num_rows)
            yield pa.record_batch({"token": tokens, "n_docs": counts}).filter(
                is_frequent
            )
            yield pa.record_batch(
                {"token": pa.nulls(1, tokens.type), "n_docs": [batch.num_rows]}
            )

    # The null sentinel token counts every document, so the maximum count is the corpus size.
    counts, n_documents = checkpoint_and_aggregate(
        documents.select(distinct_tokens(F.col(text_col)).alias("tokens"))
        .mapInArrow(count_frequent_tokens, "token string, n_docs bigint")
        .groupBy("token")
        .agg(F.sum("n_docs").alias("approx_docs")),
        F.zeroifnull(F.max("approx_docs")),
    )
    return counts.filter(
        F.col("token").isNotNull()
        & (F.col("approx_docs") >= (support - error) * n_documents)
    )


def _validate_searches(searches: Sequence[BooleanQuery]) -> None:
    if not all(all_of for all_of, _ in searches):
        raise ValueError("an index cannot list documents by what they lack alone")
