"""Queries on ordered data: running maxima, latest values and bracket balance checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators import sequences, signals
from tallyloom.plans.views import load_articles
from tallyloom.sources.tables import load

EVENT_ORDER = ("ts", "seq")


def running_max_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running maximum of height / position (line of sight) for each series."""
    max_ratios = sequences.line_of_sight(
        _heights(spark, data_dir), ["series_id"], EVENT_ORDER, "reading"
    )
    return max_ratios.select("seq", "series_id", "pos", "max_ratio")


def global_running_max_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running maximum of height / position (line of sight) over all series as one sequence."""
    max_ratios = sequences.line_of_sight(
        _heights(spark, data_dir).drop("series_id"), [], EVENT_ORDER, "reading"
    )
    return max_ratios.select("seq", "pos", "max_ratio")


def sequence_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the open and close events in each series are balanced."""
    depth_delta = (
        F.when(F.col("input_name") == "open", 1)
        .when(F.col("input_name") == "close", -1)
        .otherwise(0)
    )
    return sequences.event_balance(
        load(spark, data_dir, "signal_updates"), ["series_id"], EVENT_ORDER, depth_delta
    )


def latest_quadratic_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the real roots of the quadratic defined by each series' latest coefficients."""
    coefficients = signals.get_latest_inputs(load(spark, data_dir, "signal_updates"))
    return coefficients.select("series_id", signals.quadratic_roots().alias("roots"))


def text_bracket_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each article's parentheses are balanced."""
    return sequences.bracket_balance(
        load_articles(spark, data_dir), "article_text"
    ).drop("title", "article_text")


def global_sequence_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether parentheses are balanced across the whole article dump, treated as one text."""
    return sequences.corpus_bracket_balance(
        load(spark, data_dir, "article_lines"), ["line_no"], "raw_line"
    )


def _heights(spark: SparkSession, data_dir: str) -> DataFrame:
    heights = load(spark, data_dir, "signal_updates").filter(
        F.col("input_name") == "height"
    )
    return heights.select("series_id", *EVENT_ORDER, "reading")
