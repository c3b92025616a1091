"""Tokenization, keyword matching, length checks and bracket counts for text columns.

Tokens are delimited by U+0020 spaces only, not by other whitespace. Case and punctuation are significant.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# The maximum post length, and the remaining character count below which the author is warned.
MAX_POST_LENGTH = 140
REMAINING_CHARS_WARN_THRESHOLD = 15


def distinct_tokens(text: Column) -> Column:
    """Return the distinct non-empty tokens of a text."""
    return F.array_remove(F.array_distinct(F.split(text, " ")), "")


def contains_token(text: Column, term: str) -> Column:
    """Check whether ``term`` is one of the text's tokens, without splitting the text."""
    _validate_terms([term])
    return F.concat(F.lit(" "), F.coalesce(text, F.lit("")), F.lit(" ")).contains(
        f" {term} "
    )


def matching_terms(text: Column, terms: Sequence[str]) -> Column:
    """Return the distinct ``terms`` among the text's tokens. The cost does not grow with the number of terms."""
    _validate_terms(terms)
    return F.array_distinct(
        F.filter(F.split(text, " "), lambda token: token.isin(*terms))
    )


def contains_any(text: Column, keywords: Sequence[str]) -> Column:
    """Check whether any keyword occurs as a case-sensitive substring. Returns false for null text."""
    return text.isNotNull() & reduce(
        or_, (text.contains(keyword) for keyword in keywords), F.lit(False)
    )


def vocabulary_index(value: Column, vocabulary: Sequence[str]) -> Column:
    """Return the zero-based index of ``value`` in ``vocabulary``, or null if it is absent."""
    return (
        F.nullif(F.array_position(F.lit(list(vocabulary)), value), F.lit(0)) - 1
    ).cast("int")


def vocabulary_entry(index: Column, vocabulary: Sequence[str]) -> Column:
    """Return the ``vocabulary`` entry at ``index``. This is the inverse of ``vocabulary_index``."""
    return F.get(F.lit(list(vocabulary)), index.cast("int"))


def remaining_length(text: Column, budget: int = MAX_POST_LENGTH) -> Column:
    """Return the number of code points left in ``budget``; negative if the text is too long."""
    return budget - F.length(text)


def budget_colour(
    remaining: Column, warn_below: int = REMAINING_CHARS_WARN_THRESHOLD
) -> Column:
    """Map a ``remaining_length`` value to a red, orange or green status."""
    return (
        F.when(remaining < 0, "red")
        .when(remaining < warn_below, "orange")
        .when(remaining.isNotNull(), "green")
    )


def bracket_profile(text: Column) -> Column:
    """Return a struct of parenthesis counts, ``n_open`` and ``n_close``, and the ``min_depth`` reached from depth 0."""
    brackets = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit("[()]"), 0)

    def make_profile(n_open: Column, n_close: Column, min_depth: Column) -> Column:
        return F.struct(
            n_open.alias("n_open"),
            n_close.alias("n_close"),
            min_depth.alias("min_depth"),
        )

    def update_profile(acc: Column, bracket: Column) -> Column:
        after_open = make_profile(acc.n_open + 1, acc.n_close, acc.min_depth)
        after_close = make_profile(
            acc.n_open,
            acc.n_close + 1,
            F.least(acc.min_depth, acc.n_open - acc.n_close - 1),
        )
        return F.when(bracket == "(", after_open).otherwise(after_close)

    zero = F.lit(0).cast("bigint")
    return F.aggregate(brackets, make_profile(zero, zero, zero), update_profile)


def _validate_terms(terms: Sequence[str]) -> None:
    if (
        not terms
        or len(set(terms)) < len(terms)
        or any(not term or " " in term for term in terms)
    ):
        raise ValueError(
            f"expected distinct, non-empty terms without spaces, got {list(terms)}"
        )
