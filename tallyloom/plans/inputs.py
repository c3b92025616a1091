"""Queries that parse and validate the raw input tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.jobs import ingest
from tallyloom.jobs.input_audit import audit_folder
from tallyloom.operators import wide
from tallyloom.sources.tables import table_path
from tallyloom.storage.scratch import new_scratch_path


def read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the title and text of every page in the dump."""
    return ingest.ingest_articles(
        spark,
        table_path(data_dir, "article_lines"),
        new_scratch_path(spark, "articles"),
    )


def read_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the valid lines of the question and answer export as typed rows."""
    return ingest.ingest_postings(
        spark,
        table_path(data_dir, "posting_lines"),
        new_scratch_path(spark, "postings"),
    )


def read_wide_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the valid diaries with one column per header field and return the numeric fields packed into an array."""
    diaries = ingest.ingest_diaries(
        spark, table_path(data_dir, "survey_lines"), new_scratch_path(spark, "diaries")
    )
    return wide.pack(diaries, keep=["line_no"])


def read_posts_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the valid posts from the fetched JSON pages."""
    return ingest.ingest_feeds(
        spark, table_path(data_dir, "feed_pages"), new_scratch_path(spark, "feeds")
    )


def read_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the pixels of every decodable image."""
    return ingest.ingest_images(
        spark, table_path(data_dir, "image_files"), new_scratch_path(spark, "pixels")
    )


def read_word_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every line of the dictionary unchanged."""
    return ingest.ingest_words(
        spark, table_path(data_dir, "word_list"), new_scratch_path(spark, "words")
    )


def input_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rejected raw record with its source and rejection reason."""
    return audit_folder(spark, data_dir, new_scratch_path(spark, "audit")).drop(
        "raw_content"
    )
