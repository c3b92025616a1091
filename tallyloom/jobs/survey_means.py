"""Average the daily hours in a time-use diary survey by employment status, sex and age."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.jobs.checks import reconcile_reports
from tallyloom.operators import diaries
from tallyloom.operators.records import Records
from tallyloom.sources.wide_csv import read_wide_csv
from tallyloom.storage.tables import write_table


def average_diaries(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Aggregate each diary into total hours for three activity categories and average them by demographic group.

    Writes ``quarantine``, the per-diary ``summary`` and the sorted ``means``. The means are written only if
    the DataFrame, SQL and typed-record implementations produce the same result.
    """
    header, lines = read_wide_csv(spark, source)
    parsed_summaries = lines.sifted(
        diaries.summary_columns(header), where=diaries.is_in_labour_force(header)
    )
    summary_df = write_table(parsed_summaries.quarantine_in(output), output, "summary")
    means_df = reconcile_reports(
        direct=diaries.grouped_means(summary_df),
        sql=diaries.query_summary(summary_df),
        typed=diaries.typed_grouped_means(Records(summary_df, diaries.DiarySummary)).df,
    )
    return write_table(diaries.add_report_order(means_df), output, "means")
