"""Reader for CSV with hundreds of unquoted columns. The header defines the schema: one string column, then numbers."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyloom.errors import InputError
from tallyloom.frames import with_columns_no_pushdown
from tallyloom.functions.numeric import PLAIN_DECIMAL
from tallyloom.operators.diaries import HEADER_FIELDS
from tallyloom.operators.wide import Header
from tallyloom.sources.quarantine import Parsed, build_reject_columns
from tallyloom.sources.raw_files import read_lines


def read_wide_csv(
    spark: SparkSession, path: str, header_fields: Sequence[str] = HEADER_FIELDS
) -> tuple[Header, Parsed]:
    """Read and parse wide CSV from files or a table of raw lines."""
    return parse_wide_csv(read_lines(spark, path, "survey_lines"), header_fields)


def parse_wide_csv(
    lines: DataFrame, header_fields: Sequence[str] = HEADER_FIELDS
) -> tuple[Header, Parsed]:
    """Return the header, and the ``line_no``, ``case_id`` and ``field_values`` of each valid line.

    The header is the first line that contains all ``header_fields``. A line is valid if its field count matches
    the header and every field after the first is a plain decimal.
    """
    line = F.col("raw_line")
    header = _find_header(lines, header_fields)
    names = header.raw_line.split(",")

    is_valid = line.rlike(rf"^[^,]*+(?:,{PLAIN_DECIMAL}){{{len(names) - 1}}}+\z")
    rows = with_columns_no_pushdown(
        lines.filter(F.col("line_no") != header.line_no), is_valid=is_valid
    )
    reason = (
        F.when(F.col("is_valid"), None)
        .when(line == header.raw_line, "repeated header")
        .when(
            F.size(F.split(line, ",")) == len(names), "a field is not a plain decimal"
        )
        .otherwise(f"not {len(names)} fields")
    )
    case_id = F.substring_index(line, ",", 1).alias("case_id")
    numeric_values = F.slice(F.split(line, ","), 2, len(names) - 1).cast(
        "array<double>"
    )
    rows = with_columns_no_pushdown(
        rows, field_values=F.when(F.col("is_valid"), numeric_values)
    )
    return Header(names), Parsed(
        rows.select(
            "line_no",
            case_id,
            "field_values",
            *build_reject_columns("line_no", reason, line),
        )
    )


def _find_header(lines: DataFrame, header_fields: Sequence[str]) -> Row:
    padded_line = F.concat(F.lit(","), "raw_line", F.lit(","))
    headers = lines.filter(
        reduce(and_, (padded_line.contains(f",{name},") for name in header_fields))
    )
    # The header is almost always the first line, so check there first to avoid a full scan.
    first_line_no = lines.agg(F.min("line_no")).first()[0]
    for candidates in (headers.filter(F.col("line_no") == first_line_no), headers):
        if header := candidates.orderBy("line_no").first():
            return header
    raise InputError(f"no header line has the fields {', '.join(header_fields)}")
