"""Arithmetic on numbers and on vectors stored as arrays."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, ASCII digits and an optional fractional part. Possessive quantifiers prevent backtracking.
PLAIN_DECIMAL = r"[+-]?+[0-9]++(?:\.[0-9]++)?+"

# Limit the random bits so that adding the fraction to a small number loses no precision to rounding.
_FRACTION_BITS = 40


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinite values. Spark orders NaN above infinity, so two bounds suffice."""
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    return F.when(is_finite(value), value)


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact 64-bit integer division, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def clamp(value: Column, low: int, high: int) -> Column:
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def recode_ranges(
    value: Column, ranges: Sequence[tuple[float, float, str]], otherwise: str
) -> Column:
    """Return the label of the first inclusive ``(low, high, label)`` range that contains ``value``."""
    matches = [F.when(value.between(low, high), label) for low, high, label in ranges]
    return F.coalesce(*matches, F.lit(otherwise))


def seeded_hash(seed: int, *key_columns: Column | str) -> Column:
    """Return a pseudo-random 64-bit integer. Unlike ``rand``, it does not depend on row order or partitioning."""
    return F.xxhash64(F.lit(seed).cast("bigint"), *key_columns)


def seeded_uniform(seed: int, *key_columns: Column | str) -> Column:
    """Return a pseudo-random number, uniform in [0, 1), determined by ``seed`` and ``key_columns``."""
    return F.shiftrightunsigned(
        seeded_hash(seed, *key_columns), 64 - _FRACTION_BITS
    ) / float(2**_FRACTION_BITS)


def is_finite_vector(vector: Column, dimensions: int) -> Column:
    """Check whether an array has exactly ``dimensions`` elements, all finite."""
    return (
        vector.isNotNull()
        & (F.size(vector) == dimensions)
        & F.forall(vector, is_finite)
    )


def vector_sum(column: str, dimensions: int) -> Column:
    """Return an aggregate expression for the element-wise sum of an array column."""
    return F.expr(
        f"array({', '.join(f'sum(`{column}`[{axis}])' for axis in range(dimensions))})"
    )


def squared_distance(left: Column, right: Column) -> Column:
    """Return the squared Euclidean distance between two arrays of equal length."""
    squared_diffs = F.zip_with(left, right, lambda a, b: F.pow(a.cast("double") - b, 2))
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
