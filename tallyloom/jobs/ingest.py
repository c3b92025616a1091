"""Ingest raw inputs into typed tables, writing rejected records to a ``quarantine`` table in the same folder."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.articles import read_articles
from tallyloom.sources.feeds import read_feeds
from tallyloom.sources.images import decode_images, read_image_files
from tallyloom.sources.postings import read_postings
from tallyloom.sources.raw_files import read_words
from tallyloom.sources.wide_csv import read_wide_csv
from tallyloom.storage.tables import write_table


def ingest_articles(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Parse a page dump into the ``articles`` table."""
    return write_table(
        read_articles(spark, source).quarantine_in(output), output, "articles"
    )


def ingest_postings(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Parse a question and answer export into the ``postings`` table."""
    return write_table(
        read_postings(spark, source).quarantine_in(output), output, "postings"
    )


def ingest_diaries(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Parse a wide CSV into the ``diaries`` table, with one column per header field."""
    header, lines = read_wide_csv(spark, source)
    return write_table(header.unpack(lines.quarantine_in(output)), output, "diaries")


def ingest_feeds(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Parse JSON feed pages into the ``posts`` table."""
    return write_table(read_feeds(spark, source).quarantine_in(output), output, "posts")


def ingest_images(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Decode JPEG, GIF, BMP and PNG files into the ``pixels`` table. The ``files`` table maps ids to file names."""
    files = read_image_files(spark, source)
    write_table(files.select("image_id", "file_name"), output, "files")
    return write_table(decode_images(files).quarantine_in(output), output, "pixels")


def ingest_words(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load a word list into the ``words`` table. Every line is treated as a word, so nothing is rejected."""
    return write_table(read_words(spark, source), output, "words")
