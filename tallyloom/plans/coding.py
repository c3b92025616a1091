"""Character frequency and Huffman coding queries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.jobs.text_coding import (
    archive_articles,
    archive_posts,
    restore_archive,
    write_code_table,
)
from tallyloom.operators import coding
from tallyloom.plans.views import load_articles
from tallyloom.sources.tables import load, table_path
from tallyloom.storage.scratch import new_scratch_path


def symbol_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each character in the articles and rank by ascending frequency."""
    return coding.rank_symbols(load_articles(spark, data_dir), "article_text")


def huffman_code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Huffman code table for the characters in the posts."""
    return coding.HuffmanCode.learn(
        load(spark, data_dir, "posts"), "post_text"
    ).to_table()


def coded_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's encoded size under a Huffman code built from the whole corpus."""
    return coding.compute_encoded_sizes(load(spark, data_dir, "documents"), "text")


def text_coding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the encoded articles to an archive, verify that it decodes, and return them in hexadecimal."""
    archive = archive_articles(
        spark, table_path(data_dir, "article_lines"), new_scratch_path(spark, "archive")
    )
    return archive.select("line_no", "n_chars", "n_bits", _coded_hex())


def stored_code_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each post with a stored code table built from the articles, or report the character missing from it."""
    code_table_path = new_scratch_path(spark, "code")
    write_code_table(
        coding.HuffmanCode.learn(load_articles(spark, data_dir), "article_text"),
        code_table_path,
    )
    results = archive_posts(
        spark,
        table_path(data_dir, "posts"),
        new_scratch_path(spark, "post-archive"),
        code_table_path,
    )
    return results.select("seq", "n_chars", "n_bits", _coded_hex(), "unknown_symbol")


def archive_restore_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the articles, then restore them from the stored archive."""
    archive_path = new_scratch_path(spark, "archive")
    archive_articles(spark, table_path(data_dir, "article_lines"), archive_path)
    return restore_archive(
        spark, archive_path, new_scratch_path(spark, "restored")
    ).select("line_no", "n_bits", "article_text")


def _coded_hex() -> Column:
    return F.translate(F.hex("coded"), "ABCDEF", "abcdef").alias("coded_hex")
