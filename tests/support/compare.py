"""Order-insensitive row comparisons, with a tolerance for floating-point summation order."""

import math
from collections.abc import Iterable

from duckdb import DuckDBPyRelation
from pyspark.sql import DataFrame

_DUCKDB_TO_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
}


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, selecting only ``columns`` if given."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def assert_rows(actual: DataFrame | Iterable, expected: Iterable) -> None:
    actual_rows = rows(actual) if isinstance(actual, DataFrame) else _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    mismatch = next(
        (
            (a, b)
            for a, b in zip(actual_rows, expected_rows)
            if a != b and not _is_close(a, b)
        ),
        None,
    )
    assert mismatch is None, f"got {mismatch[0]} where {mismatch[1]} was expected"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame, expected: DuckDBPyRelation) -> None:
    assert actual.dtypes == [
        (name, _to_spark_type(str(dtype)))
        for name, dtype in zip(expected.columns, expected.types)
    ]
    assert_rows(actual, expected.fetchall())


def _to_spark_type(duckdb_type: str) -> str:
    if duckdb_type.endswith("[]"):
        return f"array<{_to_spark_type(duckdb_type[:-2])}>"
    return _DUCKDB_TO_SPARK_TYPES.get(duckdb_type, duckdb_type.lower())


def _sort_rows(records: Iterable) -> list[tuple]:
    return sorted(
        map(tuple, records),
        key=lambda row: [(value is not None, value) for value in row],
    )


def _is_close(a, b) -> bool:
    if isinstance(a, (tuple, list)) and isinstance(b, (tuple, list)):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
