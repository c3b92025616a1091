"""Test secret detection, redaction and guess-cost estimation. All credentials here are fake."""

import hashlib
import math
import random
import re
import tracemalloc
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm import guess_cost, queries
from tallyloom.llm.periodic_runs import find_periodic_runs
from tallyloom.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.corpora import EDGE_CASE_ROWS
from tests.support.compare import assert_rows, rows
from tests.support.work import get_executed_plan

RANKS = {"password": 1, "horse": 500, "battery": 900}
PARTS = ["horse#", "H0rse#", "#1999#", "asdf", "fds", "As", "aa", "a", "#", "İ"]
FRAGMENTS = [
    *[
        "token",
        "API_KEY",
        "apikey",
        "PassWd",
        "\u017fecret",
        "to\u212aen",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
        "😀",
    ],
    *["Z_-.", "AKIA", "0123ABCD", "deadbeef", "01234567", "token=", "x"],
]


def reference_base_spans(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_query_base_spans_match_regex_reference(spark, table, sample_texts, tmp_path):
    rng = random.Random(0)
    texts = [
        None,
        *sample_texts.values(),
        *("".join(rng.choices(FRAGMENTS, k=30)) for _ in range(1_000)),
    ]
    # Write one file per core so that the reader does not need to repartition.
    docs = table("doc_id bigint, text string", enumerate(texts)).repartition(
        spark.sparkContext.defaultParallelism
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.document_secrets(spark, str(tmp_path))
    assert "Exchange" not in get_executed_plan(result_df)
    for text, (_, *counts, digest, spans_csv) in zip(
        texts, rows(result_df), strict=True
    ):
        expected = [
            ":".join(map(str, span)) for span in reference_base_spans(text or "")
        ]
        assert counts == [
            sum(span.startswith(kind) for span in expected)
            for kind in ("assign", "access", "hex")
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [
            span
            for span in spans_csv.split(",")
            if span and not span.startswith("credential")
        ] == expected


def test_assignment_span_includes_key_but_only_value_is_redacted(
    spark, table, tmp_path
):
    docs = table(
        "doc_id bigint, text string", [(1, f'😀 Token = "{"ab12" * 4}" pwd: r7#Vq!2z')]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    base_spans = "assign:2:27,hex:11:27"
    expected = (
        1,
        1,
        0,
        1,
        hashlib.sha256(base_spans.encode()).hexdigest(),
        f"{base_spans},credential:34:42",
    )
    assert rows(queries.document_secrets(spark, str(tmp_path))) == [expected]
    assert rows(redact_secrets(docs)) == [(1, '😀 Token = "<secret>" pwd: <secret>')]


@pytest.mark.parametrize(
    "value, expected",
    [
        ("", []),
        ("P@ssw0rd1987", [("word", "P@ssw0rd"), ("date", "1987")]),
        ("horsebattery", [("word", "horse"), ("word", "battery")]),
        ("qwertyu31.12.1999", [("keyboard_walk", "qwertyu"), ("date", "31.12.1999")]),
        (
            "k9k9k9k9zaq12wsx",
            [
                ("brute_force", "k9"),
                ("repeat", "k9k9k9"),
                ("keyboard_walk", "zaq12wsx"),
            ],
        ),
        (
            "x8Qhorse%v2",
            [("brute_force", "x8Q"), ("word", "horse"), ("brute_force", "%v2")],
        ),
    ],
)
def test_segments_values_by_pattern(value, expected):
    segments = guess_cost.min_cost_segmentation(value, RANKS)
    assert [
        (segment.kind, value[segment.start : segment.end]) for segment in segments
    ] == expected


def segment_costs(prefix: str, segment: str, bits_per_char: float) -> list[float]:
    """Return the cost in bits of each pattern that ``segment`` matches. Only supports the characters in ``PARTS``."""
    costs = [len(segment) * bits_per_char]
    for period in range(1, len(prefix) + 1):
        if segment == prefix[-period:] * (len(segment) // period):
            costs.append(math.log2((len(segment) + period) / 2))
    if rank := RANKS.get(segment.lower().replace("0", "o")):
        costs.append(
            math.log2(rank) + (segment != segment.lower()) + segment.count("0")
        )
    if re.fullmatch(r"19\d\d", segment):
        costs.append(math.log2(200))
    if len(segment) >= 3 and set(segment.lower()) <= set("asdf"):
        steps = [
            "asdf".index(curr) - "asdf".index(prev)
            for prev, curr in pairwise(segment.lower())
        ]
        shift_toggles = sum(
            prev != curr for prev, curr in pairwise([False, *map(str.isupper, segment)])
        )
        direction_bits = sum(
            0.5 if prev == curr else math.log2(6)
            for prev, curr in pairwise([None, *steps])
        )
        costs += [math.log2(47) + direction_bits + shift_toggles] * (
            set(steps) <= {-1, 1}
        )
    return costs


def reference_min_bits(value: str) -> float:
    """Return the minimum segmentation cost, using dynamic programming over all substrings."""
    min_costs = [0.0]
    bits_per_char = guess_cost.brute_force_bits(value)
    for end in range(1, len(value) + 1):
        candidates = (
            min_costs[start]
            + 1
            + min(segment_costs(value[:start], value[start:end], bits_per_char))
            for start in range(end)
        )
        min_costs.append(min(candidates))
    return min_costs[-1]


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(st.sampled_from(PARTS), max_size=6), st.integers(1, 4), st.integers(0, 5)
)
def test_segmentation_has_minimum_cost(parts, n_repeats, suffix_length):
    value = "".join(parts) * n_repeats + "".join(parts)[:suffix_length]
    assert guess_cost.guess_bits(value, RANKS) == pytest.approx(
        reference_min_bits(value)
    )
    segments = guess_cost.min_cost_segmentation(value, RANKS)
    assert sum(1 + segment.bits for segment in segments) == pytest.approx(
        reference_min_bits(value)
    )


@pytest.mark.parametrize(
    "value",
    ["llama" * 5, "ffx" * 6, "fxf" * 6, "0011" * 5, ("a" * 20 + "#") * 3 + "a" * 9],
)
def test_detects_repeats_containing_doubled_letters(value):
    assert guess_cost.guess_bits(value, RANKS) == pytest.approx(
        reference_min_bits(value)
    )


@pytest.mark.parametrize("period", [24, 25, 5_000])
def test_repeated_unit_cost_is_counted_once_for_any_period(period):
    unit = "".join(random.Random(period).choices("bdfhkmpvxz", k=period))
    unit_bits, repeated_bits = (
        guess_cost.guess_bits(unit * n_repeats, RANKS) for n_repeats in (1, 4)
    )
    assert repeated_bits == pytest.approx(unit_bits + math.log2(4 * period))


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.text("abb😀", max_size=30))
def test_finds_all_periodic_runs(text):
    def has_period(start: int, end: int, period: int) -> bool:
        return (
            0 <= start
            and end <= len(text)
            and text[start : end - period] == text[start + period : end]
        )

    expected = []
    for start, end in combinations(range(len(text) + 1), 2):
        period = next(
            (
                candidate
                for candidate in range(1, (end - start) // 2 + 1)
                if has_period(start, end, candidate)
            ),
            None,
        )
        if (
            period
            and not has_period(start - 1, end, period)
            and not has_period(start, end + 1, period)
        ):
            expected.append((start, end, period))
    assert sorted(find_periodic_runs(text)) == expected


def test_peak_memory_per_character_is_bounded():
    value = (
        "".join(
            random.Random(0).choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/", k=30_000)
        )
        + "as" * 10_000
    )
    tracemalloc.start()
    guess_cost.guess_bits(value, RANKS)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 24 * len(value)


def test_long_values_are_scored_without_truncation():
    noise = "".join(random.Random(0).choices("bdfhkmpvxz", k=20_000))
    assert guess_cost.guess_bits("a" * 100_000, RANKS) == pytest.approx(
        1 + math.log2(26 * 100_000)
    )
    assert guess_cost.guess_bits("a" * 1_000 + noise, RANKS) > 20_000


def test_flags_only_hard_to_guess_values_as_credentials(table):
    cases = {
        "pwd: r7#Vq!2z.": ["r7#Vq!2z"],
        "my password is gT5$wn8K, keep it": ["gT5$wn8K"],
        "passphrase = 'velvet otter marble canyon'": ["velvet otter marble canyon"],
        "run --secret Hq2&xv91 now": ["Hq2&xv91"],
        "db://ann:u8Fz-41p@example.com/": ["u8Fz-41p"],
        "Authorization: Bearer mF9.B5f-4.1JqM": ["mF9.B5f-4.1JqM"],
        "password=changeme pwd=qwerty123 secret: ******** token=<yours>": [],
        "The password is required, and the secret is patience.": [],
        "r7#Vq!2z stands in no context": [],
    }
    for text, spans in rows(find_secrets(table("text string", zip(cases)))):
        assert [text[span.start : span.end] for span in spans] == cases[text]
        assert all(
            span.kind == "credential" and span.guess_bits >= 24 for span in spans
        )


def test_redaction_merges_overlaps_and_removes_all_secrets_to_end_of_text(table):
    filler = "😀 word " * 50_000
    docs = table("body string", [(f'token="{"ab12" * 5}" {filler}AKIA{"X" * 16}',)])
    redacted_df = redact_secrets(docs, "body")
    assert rows(find_secrets(redacted_df, "body")) == [
        (f'token="<secret>" {filler}<secret>', [])
    ]


def test_edge_case_rows(odd_docs):
    actual = rows(find_secrets(odd_docs), "doc_id", "secrets.kind")
    assert_rows(
        actual,
        [(doc_id, ["assign"] * (doc_id == 2**63 - 1)) for doc_id, *_ in EDGE_CASE_ROWS],
    )
    redacted_df = redact_secrets(odd_docs)
    expected = [
        (text and text.replace("Zq8/Lm2+Xv7_Kd41", "<secret>"), "extra")
        for _, text, *_ in EDGE_CASE_ROWS
    ]
    assert redacted_df.columns == odd_docs.columns
    assert_rows(redacted_df.select("text", "secrets"), expected)


def test_empty_input(no_docs):
    assert rows(find_secrets(no_docs)) == rows(redact_secrets(no_docs)) == []
