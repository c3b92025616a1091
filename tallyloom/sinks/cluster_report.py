"""Fixed-width text report summarising question clusters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.frames import create_small_df
from tallyloom.operators.question_clusters import add_report_order
from tallyloom.storage.files import join_path
from tallyloom.storage.scratch import checkpoint

# Report header (title, column names, separator) and row format (median score, language, percent, cluster size).
HEADER_LINES = (
    "Resulting clusters:",
    "  Score  Dominant language (%percent)  Questions",
    "================================================",
)
LINE_FORMAT = "%7d  %-17s (%-5.1f%%)      %7d"


def write_cluster_report(
    summary: DataFrame, folder: str, name: str = "report"
) -> DataFrame:
    """Write non-empty clusters to one text file by ascending median score; return ``sort_no`` and ``report_line``."""
    formatted_line = F.format_string(
        LINE_FORMAT, "median_score", "language", "percent", "n_questions"
    )
    lines = checkpoint(
        add_report_order(summary).select("sort_no", formatted_line.alias("report_line"))
    )
    header = create_small_df(
        summary.sparkSession,
        enumerate(HEADER_LINES, -len(HEADER_LINES)),
        "sort_no int, report_line string",
    )
    report = header.unionByName(lines).coalesce(1).sortWithinPartitions("sort_no")
    report.select("report_line").write.mode("overwrite").text(join_path(folder, name))
    return lines
