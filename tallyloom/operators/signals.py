"""Derive the current state of named inputs from an update log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numeric import finite_or_null, is_finite

# Input names for the coefficients of a * x^2 + b * x + c.
COEFFICIENTS = ("a", "b", "c")


def get_latest_inputs(
    updates: DataFrame, input_names: Sequence[str] = COEFFICIENTS
) -> DataFrame:
    """Pivot to one row per ``series_id``, with each input's latest reading by ``ts`` and ``seq`` as a column.

    A latest reading that is not finite becomes null. Uses a single aggregation, so it supports both batch and
    streaming DataFrames.
    """

    def get_latest_reading(name: str) -> Column:
        latest_update = F.max(
            F.when(F.col("input_name") == name, F.struct("ts", "seq", "reading"))
        )
        return finite_or_null(latest_update["reading"]).alias(name)

    return (
        updates.filter(F.col("input_name").isin(*input_names))
        .groupBy("series_id")
        .agg(*map(get_latest_reading, input_names))
    )


def discriminant() -> Column:
    """Return the discriminant of the quadratic with coefficient columns ``a``, ``b`` and ``c``."""
    return F.col("b") * F.col("b") - 4 * F.col("a") * F.col("c")


def quadratic_roots() -> Column:
    """Return the quadratic's real roots in ascending order, or null if ``a`` is 0 or the discriminant is not finite.

    Only terms of the same sign are added, to avoid losing a small root to catastrophic cancellation.
    """
    a, b, c, delta = *map(F.col, COEFFICIENTS), discriminant()
    q = -(b + F.when(b < 0, -1).otherwise(1) * F.sqrt(delta)) / 2
    # Adding zero normalises -0.0 to 0.0.
    large_root = F.try_divide(q, a) + 0.0
    small_root = F.try_divide(c, q) + 0.0
    roots = (
        F.when(delta > 0, F.sort_array(F.array(large_root, small_root)))
        .when(delta == 0, F.array(large_root))
        .otherwise(F.array())
    )
    return F.when((a != 0) & is_finite(delta), roots)
