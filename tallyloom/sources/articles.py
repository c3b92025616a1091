"""Reader for article dumps with one page per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.frames import with_columns_no_pushdown
from tallyloom.sources.quarantine import Parsed, build_reject_columns
from tallyloom.sources.raw_files import read_lines

# Line format: prefix, title, delimiter, text, suffix. The prefix and suffix have fixed lengths but arbitrary content.
TITLE_TEXT_DELIMITER = "</title><text>"
PREFIX_LENGTH = 14
SUFFIX_LENGTH = 16


def read_articles(spark: SparkSession, path: str) -> Parsed:
    """Read and parse articles from dump files or a table of raw lines."""
    return parse_articles(read_lines(spark, path, "article_lines"))


def parse_articles(
    lines: DataFrame,
    prefix_length: int = PREFIX_LENGTH,
    suffix_length: int = SUFFIX_LENGTH,
) -> Parsed:
    """Parse lines into ``line_no``, ``title`` and ``article_text``, splitting at the first delimiter.

    Values are not trimmed or unescaped.
    """
    line = F.col("raw_line")
    with_offsets = with_columns_no_pushdown(
        lines, marker_at=F.instr(line, TITLE_TEXT_DELIMITER), n_chars=F.length(line)
    )
    delimiter_pos = F.col("marker_at")
    text_pos = delimiter_pos + len(TITLE_TEXT_DELIMITER)
    title_length = delimiter_pos - 1 - prefix_length
    text_length = F.col("n_chars") - suffix_length - text_pos + 1
    reason = (
        F.when(F.zeroifnull(delimiter_pos) == 0, "no marker between title and text")
        .when(title_length < 0, "too short before the marker")
        .when(text_length < 0, "too short after the marker")
    )
    title = F.substring(line, prefix_length + 1, title_length).alias("title")
    text = F.substring(line, text_pos, text_length).alias("article_text")
    return Parsed(
        with_offsets.select(
            "line_no", title, text, *build_reject_columns("line_no", reason, line)
        )
    )
