"""Build and query an anagram index that maps letter signatures to words."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.anagrams import group_anagrams, lookup_anagram_groups
from tallyloom.operators.terms import build_vocabulary
from tallyloom.sources.raw_files import read_words
from tallyloom.sources.tables import read_table
from tallyloom.storage.tables import open_table, write_table

_INDEX_TABLE = "anagram_index"


def index_anagrams(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Group a word list by signature, preserving order and duplicates. Writes ``anagram_index``."""
    groups = group_anagrams(read_words(spark, source), order=["line_no"])
    # Sort within files so that Parquet min/max statistics skip most of the data on a single-signature lookup.
    return write_table(groups.sortWithinPartitions("signature"), output, _INDEX_TABLE)


def look_up_anagrams(
    spark: SparkSession, source: str, output: str, index: str
) -> DataFrame:
    """Look up the dictionary anagrams of each distinct token in a posts table, keeping unmatched tokens.

    ``index`` is the output folder of ``index_anagrams``; the word list is not needed. Writes ``lookups``.
    """
    groups = open_table(
        spark, index, _INDEX_TABLE, "signature string, words array<string>"
    )
    probes = build_vocabulary(read_table(spark, source, "posts"), "post_text").toDF(
        "probe"
    )
    return write_table(
        lookup_anagram_groups(probes, "probe", groups), output, "lookups"
    )
