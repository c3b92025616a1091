"""Time-use aggregations over one-day diaries that record minutes per activity code."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numeric import recode_ranges
from tallyloom.operators.ordering import number_report_rows
from tallyloom.operators.records import Records
from tallyloom.operators.wide import Header

# Field names for labour status, sex and age. A line containing all three is treated as the header.
HEADER_FIELDS = ("telfs", "tesex", "teage")

# Activity code prefixes by category. A code is assigned to the first category with a matching prefix.
ACTIVITY_CATEGORIES = {
    "primary_needs": ("t01", "t03", "t11", "t1801", "t1803"),
    "work": ("t05", "t1805"),
    "other": (
        "t02",
        "t04",
        "t06",
        "t07",
        "t08",
        "t09",
        "t10",
        "t12",
        "t13",
        "t14",
        "t15",
        "t16",
        "t18",
    ),
}

# Labour status codes above this one are outside the labour force.
MAX_LABOUR_FORCE_STATUS = 4

GROUP_COLUMNS = ("working", "sex", "age")

_MEAN_HOURS_SQL = """round(coalesce(
    if(count(try_cast({0} * 60 AS decimal(38, 9))) = count({0}), try_sum(try_cast({0} * 60 AS decimal(38, 9))), NULL),
    sum({0} * 60)
) / (60 * count(*)), 1) AS {0}"""

GROUPED_MEANS_QUERY = f"""
SELECT working, sex, age, {", ".join(map(_MEAN_HOURS_SQL.format, ACTIVITY_CATEGORIES))}
FROM {{summary}}
GROUP BY working, sex, age
"""


@dataclass(frozen=True)
class DiarySummary:
    """A respondent's demographic labels and hours spent per activity category."""

    working: str
    sex: str
    age: str
    primary_needs: float
    work: float
    other: float


def label_columns(header: Header) -> list[Column]:
    """Return the ``working``, ``sex`` and ``age`` label columns.

    Values outside every range get the default label, so children are labelled ``elder``.
    """
    status, sex, age = map(header.field, HEADER_FIELDS)
    return [
        recode_ranges(status, [(1, 3, "working")], "not working").alias("working"),
        recode_ranges(sex, [(1, 1, "male")], "female").alias("sex"),
        recode_ranges(age, [(15, 22, "young"), (23, 55, "active")], "elder").alias(
            "age"
        ),
    ]


def hours_columns(header: Header) -> list[Column]:
    """Return one column of unrounded hours per activity category."""
    return [
        (minutes / 60).alias(category)
        for category, minutes in header.family_sums(ACTIVITY_CATEGORIES).items()
    ]


def summary_columns(header: Header) -> list[Column | str]:
    return ["line_no", "case_id", *label_columns(header), *hours_columns(header)]


def is_in_labour_force(header: Header) -> Column:
    return header.field("telfs") <= MAX_LABOUR_FORCE_STATUS


def summarise(header: Header, diaries: DataFrame) -> DataFrame:
    """Filter to respondents in the labour force and select their ids, ``label_columns`` and ``hours_columns``."""
    return diaries.filter(is_in_labour_force(header)).select(summary_columns(header))


def mean_hours(daily_hours: Column) -> Column:
    """Return an aggregate expression for the mean, rounded to one decimal place with ties away from zero.

    Minutes are summed as decimals, because floating-point error can push an exact tie either way. A group falls
    back to doubles only if it overflows the decimal type.
    """
    minutes = daily_hours * 60
    decimal_minutes = minutes.try_cast("decimal(38, 9)")
    exact_sum = F.when(
        F.count(decimal_minutes) == F.count(minutes), F.try_sum(decimal_minutes)
    )
    return F.round(
        F.coalesce(exact_sum.cast("double"), F.sum(minutes)) / (60 * F.count("*")), 1
    )


def grouped_means(summary: DataFrame) -> DataFrame:
    """Return the mean hours per activity category, grouped by working status, sex and age."""
    return summary.groupBy(*GROUP_COLUMNS).agg(
        *(
            mean_hours(F.col(category)).alias(category)
            for category in ACTIVITY_CATEGORIES
        )
    )


def query_summary(summary: DataFrame, sql: str = GROUPED_MEANS_QUERY) -> DataFrame:
    """Run a SQL query with ``{summary}`` bound to the per-diary summary. The default matches ``grouped_means``."""
    return summary.sparkSession.sql(sql, summary=summary)


def typed_grouped_means(records: Records[DiarySummary]) -> Records[DiarySummary]:
    """Compute ``grouped_means`` on typed records, returning one record of mean hours per group."""
    return records.reduce_by(
        key=lambda row: (row.working, row.sex, row.age),
        summary=lambda row: replace(
            row,
            primary_needs=mean_hours(row.primary_needs),
            work=mean_hours(row.work),
            other=mean_hours(row.other),
        ),
    )


def add_report_order(means: DataFrame) -> DataFrame:
    """Add a ``sort_no`` row number ordered by the group columns. There are at most twelve groups."""
    return number_report_rows(means, GROUP_COLUMNS, "sort_no")
