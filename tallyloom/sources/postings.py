"""Reader for question and answer exports: CSV with no header or quoting.

Lines are split manually because Spark's CSV reader cannot distinguish an empty optional number
from a malformed one on a line that also has too few or too many fields.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.frames import with_columns_no_pushdown
from tallyloom.operators.threads import is_answer
from tallyloom.sources.quarantine import Parsed, build_reject_columns
from tallyloom.sources.raw_files import read_lines

# The leading fields of a line and their types. An optional tag follows, and any further fields are ignored.
_NUMERIC_FIELD_TYPES = {
    "posting_type": "int",
    "id": "bigint",
    "accepted_answer": "bigint",
    "parent_id": "bigint",
    "score": "int",
}

_INTEGER_PATTERN = "(?:[+-]?[0-9]++)"
_VALID_LINE_PATTERN = rf"^{_INTEGER_PATTERN},{_INTEGER_PATTERN},{_INTEGER_PATTERN}?,{_INTEGER_PATTERN}?,{_INTEGER_PATTERN}(?:,|\z)"


def read_postings(
    spark: SparkSession, path: str, require_parent: bool = False
) -> Parsed:
    """Read and parse postings from export files or a table of raw lines."""
    return parse_postings(read_lines(spark, path, "posting_lines"), require_parent)


def parse_postings(lines: DataFrame, require_parent: bool = False) -> Parsed:
    """Parse each valid line into ``line_no`` and typed fields. Empty optional fields become null.

    Values are not trimmed. If ``require_parent`` is set, answers without a parent id are also rejected.
    """
    line = F.col("raw_line")
    with_fields = with_columns_no_pushdown(
        lines, fields=F.when(line.rlike(_VALID_LINE_PATTERN), F.split(line, ","))
    )
    raw_fields = {
        name: F.nullif(F.get("fields", i), F.lit(""))
        for i, name in enumerate([*_NUMERIC_FIELD_TYPES, "tag"])
    }
    typed = with_columns_no_pushdown(
        with_fields,
        **{
            name: raw_fields[name].try_cast(dtype)
            for name, dtype in _NUMERIC_FIELD_TYPES.items()
        },
    )

    malformed_reason = F.when(
        F.size(F.split(line, ",")) < len(_NUMERIC_FIELD_TYPES), "too few fields"
    ).otherwise("not an integer")
    overflow_reasons = (
        F.when(
            F.col(name).isNull() & raw_fields[name].isNotNull(), f"{name} out of range"
        )
        for name in _NUMERIC_FIELD_TYPES
    )
    orphan_reason = F.when(
        F.lit(require_parent) & is_answer() & F.col("parent_id").isNull(),
        "answer without a parent id",
    )
    reason = F.coalesce(
        F.when(F.col("fields").isNull(), malformed_reason),
        *overflow_reasons,
        orphan_reason,
    )
    return Parsed(
        typed.select(
            "line_no",
            *_NUMERIC_FIELD_TYPES,
            raw_fields["tag"].alias("tag"),
            *build_reject_columns("line_no", reason, line),
        )
    )
