"""Multisets of letters, encoded as strings of sorted code points so that they can be used as join keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Uppercase letters that a JVM lowercases differently in Turkic or Lithuanian locales, and their standard mappings.
_LOCALE_SENSITIVE = ("IJĮÌÍĨ", "ijįìíĩ")
_DOTTED_I = ("İ", "i\N{COMBINING DOT ABOVE}")


def lower_case(word: Column) -> Column:
    """Lowercase a Unicode string. Unlike Spark's ``lower``, the result does not depend on the executors' locale."""
    return F.lower(
        F.replace(F.translate(word, *_LOCALE_SENSITIVE), *map(F.lit, _DOTTED_I))
    )


def signature(word: Column) -> Column:
    """Return a word's anagram signature: its characters lowercased and sorted. Non-letters are included."""
    return F.array_join(F.sort_array(F.split(lower_case(word), "")), "")


def phrase_signature(phrase: Column) -> Column:
    """Return a phrase's anagram signature, ignoring spaces."""
    return signature(F.replace(phrase, F.lit(" ")))


def subtract_letters(letters: Column, to_remove: Column) -> Column:
    """Return the multiset difference of signatures ``letters`` and ``to_remove``; null if the latter is no subset."""

    def remove_letter(remaining: Column, letter: Column) -> Column:
        position = F.instr(remaining, letter)
        return F.when(position > 0, F.overlay(remaining, F.lit(""), position, 1))

    return F.when(to_remove == "", letters).otherwise(
        F.aggregate(F.split(to_remove, ""), letters, remove_letter)
    )
