"""Unit tests for column functions, using small literal inputs."""

import math

import pytest
from pyspark.sql import functions as F

from tallyloom.frames import create_small_df
from tallyloom.functions import colours, letters, numeric, text


@pytest.fixture
def results(spark):
    """Return a helper that applies a column function to values of a given type and collects the results in order."""

    def apply(column_fn, values, dtype="string"):
        df = create_small_df(spark, [(value,) for value in values], f"value {dtype}")
        return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]

    return apply


def test_tokens_are_delimited_only_by_ascii_space(results):
    cases = {
        "Java": True,
        "a  Java b": True,
        "Java,": False,
        "java": False,
        "JavaScript": False,
        None: False,
    }
    cases |= {f"a{space}Java": False for space in "\t\n\u00a0"}
    assert results(lambda value: text.contains_token(value, "Java"), cases) == list(
        cases.values()
    )
    matches = results(lambda value: text.matching_terms(value, ["Java"]), cases)
    assert [bool(terms) for terms in matches] == list(cases.values())


@pytest.mark.parametrize("terms", [[], [""], ["two words"], ["twice", "twice"]])
def test_matching_terms_rejects_invalid_terms(spark, terms):
    with pytest.raises(ValueError, match="terms"):
        text.matching_terms(F.col("text"), terms)


def test_contains_any_matches_literal_substrings(results):
    matches = results(
        lambda value: text.contains_any(value, ["iPhone", "a.c"]),
        ["iPhones", "IPHONE", "abc", None],
    )
    assert matches == [True, False, False, False]


def test_vocabulary_index_is_zero_based(results):
    assert results(
        lambda value: text.vocabulary_index(value, ["x", "y"]), ["x", "y", "z", None]
    ) == [0, 1, None, None]


def test_remaining_length_counts_code_points(results):
    assert results(text.remaining_length, ["", "😀", "e\u0301", "x" * 200, None]) == [
        140,
        139,
        138,
        -60,
        None,
    ]


def test_budget_colour_thresholds(results):
    expected = ["green", "green", "orange", "orange", "red", None]
    assert results(text.budget_colour, [52, 15, 14, 0, -1, None], "int") == expected


def test_bracket_profile(results):
    cases = {
        "": (0, 0, 0),
        "(a(b))": (2, 2, 0),
        ")(": (1, 1, -1),
        "())(": (2, 2, -1),
        "[(": (1, 0, 0),
        None: (0, 0, 0),
    }
    assert results(text.bracket_profile, cases) == list(cases.values())


def test_signatures_use_full_unicode_lower_case_and_code_point_order(results):
    words = ["Robert", "", "a b", "İI", "ΟΔΟΣ", "😀\uffee", "e\u0301É"]
    assert results(letters.signature, words) == [
        "".join(sorted(word.lower())) for word in words
    ]
    assert results(letters.phrase_signature, ["Tea Bar"]) == ["aabert"]


def test_signatures_are_locale_independent(spark, results):
    locale_cls = spark._jvm.java.util.Locale
    original_locale = locale_cls.getDefault()
    words = ["IÉ", "İÉ", "I\u0307É", "ÌÍĨ", "J\u0301Į\u0301"]
    try:
        for language in ("tr", "lt"):
            locale_cls.setDefault(locale_cls.forLanguageTag(language))
            assert results(letters.signature, words) == [
                "".join(sorted(word.lower())) for word in words
            ]
    finally:
        locale_cls.setDefault(original_locale)


def test_subtract_letters_respects_multiplicity(results):
    remaining = results(
        lambda value: letters.subtract_letters(F.lit("adllr"), value),
        ["r", "ll", "lll", "x", "", "adllr"],
    )
    assert remaining == ["adll", "adr", None, None, "adllr", ""]


def test_is_finite_excludes_null_nan_and_infinity(results):
    values = [0.0, -1e308, None, math.nan, math.inf, -math.inf]
    assert results(numeric.is_finite, values, "double") == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_recode_ranges_is_inclusive_and_uses_first_match(results):
    def recode(value):
        return numeric.recode_ranges(value, [(1, 3, "low"), (3, 5, "high")], "other")

    assert results(recode, [0, 1, 3, 5, 6, None], "int") == [
        "other",
        "low",
        "low",
        "high",
        "other",
        "other",
    ]


def test_int_div_truncates_toward_zero_with_64_bit_precision(results):
    assert results(
        lambda value: numeric.int_div(value, 2), [3, -3, 2**63 - 1], "bigint"
    ) == [1, -1, 2**62 - 1]


def test_repacks_signed_argb_pixels_as_rgba(results):
    repacked = results(
        lambda argb: colours.pack_pixel(colours.unpack(argb), "rgba"),
        [0x11223344, -1, -(2**24)],
        "int",
    )
    assert repacked == [0x22334411, 0xFFFFFFFF, 0x000000FF]


def test_intensities_are_truncated_and_clamped(results):
    assert results(
        colours.from_intensity, [-0.5, 0.0039, 0.004, 0.5, 1.0, 1e30], "double"
    ) == [0, 0, 1, 128, 255, 255]
