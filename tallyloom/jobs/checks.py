"""Consistency checks that jobs run on their results before publishing them."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.errors import ConsistencyCheckError
from tallyloom.frames import create_small_df, union_all


def reconcile_reports(**reports: DataFrame) -> DataFrame:
    """Verify that alternative computations of a small report match, and return the rows in a single partition.

    All reports are evaluated in one Spark query. Raises ``ConsistencyCheckError`` if they differ.
    """
    results = {name: Counter() for name in reports}
    labelled = (
        report.select(F.lit(name).alias("way"), "*") for name, report in reports.items()
    )
    for name, *row in union_all(labelled).collect():
        results[name][tuple(row)] += 1

    (baseline, expected), *others = results.items()
    for name, actual in others:
        if actual != expected:
            raise ConsistencyCheckError(
                f"{baseline} gives {list(expected - actual)} where {name} gives {list(actual - expected)}"
            )
    return create_small_df(
        reports[baseline].sparkSession,
        expected.elements(),
        reports[baseline].schema.toDDL(),
    ).coalesce(1)
