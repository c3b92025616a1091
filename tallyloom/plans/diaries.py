"""Queries over time-use survey diaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.jobs.point_clustering import fit_and_assign_clusters
from tallyloom.jobs.survey_means import average_diaries
from tallyloom.operators import diaries
from tallyloom.operators.records import Records
from tallyloom.sources.tables import load, table_path
from tallyloom.sources.wide_csv import parse_wide_csv
from tallyloom.storage.scratch import checkpoint, new_scratch_path

NUM_DAY_TYPES = 6


def survey_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and write mean daily hours by employment status, sex and age, cross-checking three implementations."""
    return average_diaries(
        spark,
        table_path(data_dir, "survey_lines"),
        new_scratch_path(spark, "diary-means"),
    )


def sum_column_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the hours per activity category for each valid diary."""
    header, parsed = parse_wide_csv(load(spark, data_dir, "survey_lines"))
    return parsed.accepted.select("line_no", "case_id", *diaries.hours_columns(header))


def recode_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recode employment status, sex and age as categorical labels for each valid diary."""
    header, parsed = parse_wide_csv(load(spark, data_dir, "survey_lines"))
    return parsed.accepted.select("line_no", "case_id", *diaries.label_columns(header))


def survey_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demographic labels and hours per activity category for each respondent in the labour force."""
    header, parsed = parse_wide_csv(load(spark, data_dir, "survey_lines"))
    return diaries.summarise(header, parsed.accepted)


def grouped_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daily hours per group using the DataFrame API."""
    return diaries.add_report_order(
        diaries.grouped_means(survey_summary(spark, data_dir))
    )


def grouped_means_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daily hours per group using Spark SQL."""
    return diaries.add_report_order(
        diaries.query_summary(survey_summary(spark, data_dir))
    )


def grouped_means_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daily hours per group using typed records."""
    return diaries.add_report_order(
        diaries.typed_grouped_means(
            Records(survey_summary(spark, data_dir), diaries.DiarySummary)
        ).df
    )


def respondent_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the diaries into six day types, using hours per activity category as features."""
    feature_cols = list(diaries.ACTIVITY_CATEGORIES)
    daily_hours = checkpoint(
        survey_summary(spark, data_dir).select("line_no", *feature_cols)
    )
    vectors = daily_hours.withColumn("features", F.array(*feature_cols))
    assignments = fit_and_assign_clusters(
        vectors,
        "line_no",
        len(feature_cols),
        NUM_DAY_TYPES,
        new_scratch_path(spark, "day-types"),
    )
    return assignments.select("line_no", *feature_cols, "cluster_id")
