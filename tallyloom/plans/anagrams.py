"""Anagram queries over words and phrases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.letters import phrase_signature
from tallyloom.jobs.anagram_index import index_anagrams, look_up_anagrams
from tallyloom.operators import anagrams
from tallyloom.operators.terms import build_vocabulary
from tallyloom.plans.views import load_articles
from tallyloom.sources.tables import load, table_path
from tallyloom.storage.scratch import new_scratch_path


def anagram_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write an index from letter signatures to dictionary words."""
    return index_anagrams(
        spark,
        table_path(data_dir, "word_list"),
        new_scratch_path(spark, "anagram-index"),
    )


def anagram_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the anagram index, then use it to look up the dictionary anagrams of every token in the posts."""
    index_path = new_scratch_path(spark, "anagram-index")
    index_anagrams(spark, table_path(data_dir, "word_list"), index_path)
    return look_up_anagrams(
        spark,
        table_path(data_dir, "posts"),
        new_scratch_path(spark, "anagram-lookups"),
        index_path,
    )


def letter_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article title's sorted-letter signature, a join key for matching anagrams."""
    return load_articles(spark, data_dir).select(
        "line_no", "title", phrase_signature(F.col("title")).alias("signature")
    )


def anagram_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the distinct tokens in the articles by letter signature."""
    return anagrams.group_anagrams(
        build_vocabulary(load_articles(spark, data_dir), "article_text").toDF("word")
    )


def anagram_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each distinct token in the articles to its dictionary anagrams."""
    probes = build_vocabulary(load_articles(spark, data_dir), "article_text").toDF(
        "probe"
    )
    return anagrams.anagram_join(
        probes, "probe", load(spark, data_dir, "word_list").toDF("word_line_no", "word")
    )


def submultiset_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dictionary words that can be spelled from each title's letters, along with the remaining letters."""
    return anagrams.find_spellable_words(
        load_articles(spark, data_dir), "title", load(spark, data_dir, "word_list")
    )


def two_word_anagrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of dictionary words that form an anagram of a title."""
    return anagrams.find_two_word_anagrams(
        load_articles(spark, data_dir), "title", load(spark, data_dir, "word_list")
    )
