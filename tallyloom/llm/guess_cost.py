"""Password strength estimation by minimum-cost segmentation into patterns (after Wheeler, USENIX Security 2016).

Costs are in bits (log2 of the number of guesses), so they are additive across consecutive segments.
"""

import json
import re
from array import array
from collections import defaultdict, deque
from collections.abc import Iterator, Mapping, Sequence
from heapq import merge
from itertools import chain
from math import comb, expm1, inf, log, log2
from operator import attrgetter
from typing import NamedTuple

from tallyloom.llm import vocabularies
from tallyloom.llm.periodic_runs import Run, find_periodic_runs

# Well-known weak passwords and placeholders, ranked ahead of all other dictionary words.
_COMMON_PASSWORDS = """
    password admin secret letmein welcome changeme default example test guest root login dragon monkey master
    iloveyou your token key api here none null true false redacted placeholder dummy sample todo
""".split()

# US keyboard rows as (unshifted keys, shifted keys, horizontal offset in half-key widths).
_KEYBOARD = (
    ("`1234567890-=", "~!@#$%^&*()_+", 0),
    ("qwertyuiop[]\\", "QWERTYUIOP{}|", 3),
    ("asdfghjkl;'", 'ASDFGHJKL:"', 4),
    ("zxcvbnm,./", "ZXCVBNM<>?", 5),
)
_KEY_POSITIONS = {
    key: (row, indent + 2 * column)
    for row, (*layers, indent) in enumerate(_KEYBOARD)
    for layer in layers
    for column, key in enumerate(layer)
}
_SHIFTED_KEYS = frozenset("".join(shifted for _, shifted, _ in _KEYBOARD))
_ADJACENT_KEY_OFFSETS = {(0, -2), (0, 2), (-1, -1), (-1, 1), (1, -1), (1, 1)}

# Keyboard walk costs: the first key, a change of direction, a step in the same direction, and toggling shift.
_FIRST_KEY_BITS = log2(len(_SHIFTED_KEYS))
_TURN_BITS = log2(len(_ADJACENT_KEY_OFFSETS))
_STRAIGHT_BITS = 0.5
_SHIFT_BITS = 1.0

# Maps uppercase letters and common leetspeak substitutions to lowercase letters.
_LEET_TRANSLATION = str.maketrans(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ4@31!05$7", "abcdefghijklmnopqrstuvwxyzaaeiiosst"
)

_YEAR = r"(?:19|20)\d\d"
_MONTH = r"(?:0[1-9]|1[0-2])"
_DAY = r"(?:0[1-9]|[12]\d|3[01])"
_DAY_AND_MONTH = rf"(?:{_DAY}[-/._]?{_MONTH}|{_MONTH}[-/._]?{_DAY})"
# Date formats, each paired with the number of dates it can represent.
_DATE_PATTERNS = (
    (re.compile(rf"(?=({_YEAR}))"), 200),
    (re.compile(rf"(?=({_DAY_AND_MONTH}[-/._]?\d\d))"), 2 * 366 * 100),
    (re.compile(rf"(?=({_DAY_AND_MONTH}[-/._]?{_YEAR}))"), 2 * 366 * 200),
    (re.compile(rf"(?=({_YEAR}[-/._]?{_MONTH}[-/._]?{_DAY}))"), 366 * 200),
)

_MIN_PATTERN_LENGTH = 3
_MAX_WORD_LENGTH = 24

# Per-segment cost of guessing the pattern type.
_SEGMENT_PENALTY_BITS = 1.0

BRUTE_FORCE = "brute_force"

_UNREACHABLE = (inf, 0, BRUTE_FORCE)


class Segment(NamedTuple):
    kind: str
    start: int
    end: int
    bits: float


def build_word_ranks(vocabulary: str | None = None) -> dict[str, int]:
    """Map words to their guess rank: common passwords first, then the whole words of a BPE vocabulary by token id."""
    model = json.loads(
        vocabularies.locate(vocabulary, vocabularies.WORD_BPE).read_bytes()
    )["model"]
    suffix = model.get("end_of_word_suffix") or ""
    pieces = sorted(model["vocab"], key=model["vocab"].get)
    words = (piece.removesuffix(suffix) for piece in pieces if piece.endswith(suffix))
    valid_words = (
        word
        for word in words
        if re.fullmatch(f"[a-z]{{{_MIN_PATTERN_LENGTH},{_MAX_WORD_LENGTH}}}", word)
    )
    return {
        word: rank
        for rank, word in enumerate(
            dict.fromkeys(chain(_COMMON_PASSWORDS, valid_words)), start=1
        )
    }


def guess_bits(value: str, ranks: Mapping[str, int]) -> float:
    """Return the minimum segmentation cost of ``value``, storing only a few numbers per character."""
    return deque(_min_prefix_costs(value, ranks), maxlen=1)[0][0]


def min_cost_segmentation(value: str, ranks: Mapping[str, int]) -> list[Segment]:
    """Split ``value`` into words, dates, repeats, keyboard walks and brute-force spans with minimum total cost.

    A repeat is one or more additional copies of the immediately preceding unit, which can have any length. It costs
    one guess per two characters covered by the unit and its copies.
    """
    prefixes = list(_min_prefix_costs(value, ranks))
    segments = []
    end = len(value)
    while end:
        cost, start, kind = prefixes[end]
        segments.append(
            Segment(kind, start, end, cost - prefixes[start][0] - _SEGMENT_PENALTY_BITS)
        )
        end = start
    return segments[::-1]


def brute_force_bits(value: str) -> float:
    """Return the brute-force cost per character, assuming the attacker knows the character classes in ``value``."""
    char_classes = (("[a-z]", 26), ("[A-Z]", 26), ("[0-9]", 10), ("[^a-zA-Z0-9]", 33))
    return log2(
        max(1, sum(size for pattern, size in char_classes if re.search(pattern, value)))
    )


def _min_prefix_costs(
    value: str, ranks: Mapping[str, int]
) -> Iterator[tuple[float, int, str]]:
    """Yield each prefix's minimum cost and the start and kind of its last segment, beginning with the empty prefix.

    The candidate generators advance in lockstep. Each yields its best candidate for the next end position, based on
    the ``costs`` computed so far.
    """
    costs = array("d", [0.0])
    yield 0.0, 0, BRUTE_FORCE
    matches = merge(
        _match_words(value, ranks),
        *(_match_dates(value, *date_format) for date_format in _DATE_PATTERNS),
        key=attrgetter("start"),
    )
    generators = (
        _brute_force_candidates(value, costs),
        _precomputed_candidates(matches, costs),
        _repeat_candidates(value, costs),
        _keyboard_walk_candidates(value, costs),
    )
    for cost, start, kind in map(min, *generators):
        costs.append(cost + _SEGMENT_PENALTY_BITS)
        yield costs[-1], start, kind


def _brute_force_candidates(
    value: str, costs: Sequence[float]
) -> Iterator[tuple[float, int, str]]:
    bits_per_char = brute_force_bits(value)
    cost = inf
    start = 0
    for i in range(len(value)):
        if costs[i] < cost:
            cost, start = costs[i], i
        cost += bits_per_char
        yield cost, start, BRUTE_FORCE


def _precomputed_candidates(
    segments: Iterator[Segment], costs: Sequence[float]
) -> Iterator[tuple[float, int, str]]:
    candidates_by_end = defaultdict(list)
    next_segment = next(segments, None)
    while True:
        while next_segment and next_segment.start < len(costs):
            candidates_by_end[next_segment.end].append(
                (
                    costs[next_segment.start] + next_segment.bits,
                    next_segment.start,
                    next_segment.kind,
                )
            )
            next_segment = next(segments, None)
        yield min(candidates_by_end.pop(len(costs), [_UNREACHABLE]))


def _repeat_candidates(
    value: str, costs: Sequence[float]
) -> Iterator[tuple[float, int, str]]:
    runs = find_periodic_runs(value)
    active_runs, next_run = [], next(runs, None)
    for end in range(1, len(value) + 1):
        while next_run and next_run.start + 2 * next_run.period == end:
            active_runs.append((next_run.end, _run_candidates(next_run, costs)))
            next_run = next(runs, None)
        active_runs = [
            (run_end, candidates)
            for run_end, candidates in active_runs
            if end <= run_end
        ]
        yield min(
            [next(candidates) for _, candidates in active_runs], default=_UNREACHABLE
        )


def _run_candidates(
    run: Run, costs: Sequence[float]
) -> Iterator[tuple[float, int, str]]:
    """Yield the best repeat candidate for each end position in a run, starting at the end of its second unit.

    For a fixed start, the number of guesses is linear in the end position, so a later start is optimal only until its
    crossover with a cheaper one. Starts that can still be optimal are kept in one monotonic stack per offset within
    the unit, linked through ``prev_starts``.
    """
    run_start, period = run.start, run.period
    stack_tops, prev_starts = (
        array("q", [0]) * (run.end - run_start + 1) for _ in range(2)
    )

    def crossover_point(start: int, earlier_start: int) -> float:
        if not earlier_start or costs[start] <= costs[earlier_start]:
            return inf
        return (
            start
            - period
            + (start - earlier_start)
            / expm1(log(2) * min(costs[start] - costs[earlier_start], 64))
        )

    for end in range(run_start + 2 * period, run.end + 1):
        start = end - period
        top = stack_tops[start - run_start]
        while top and crossover_point(start, top) >= crossover_point(
            top, prev_starts[top - run_start]
        ):
            top = prev_starts[top - run_start]
        prev_starts[start - run_start] = top
        while crossover_point(start, prev_starts[start - run_start]) <= end:
            start = prev_starts[start - run_start]
        stack_tops[end - run_start] = start
        yield costs[start] + log2((end - start + period) / 2), start, "repeat"


def _keyboard_walk_candidates(
    value: str, costs: Sequence[float]
) -> Iterator[tuple[float, int, str]]:
    """Yield the cheapest keyboard walk ending at each character. Step costs are additive, so no other is tracked."""
    cost, start, position, step = inf, 0, None, None
    for i, key in enumerate(value):
        prev_position = position
        prev_step = step
        position = _KEY_POSITIONS.get(key)
        step = (
            position
            and prev_position
            and (position[0] - prev_position[0], position[1] - prev_position[1])
        )
        if step in _ADJACENT_KEY_OFFSETS and prev_step in _ADJACENT_KEY_OFFSETS:
            first_shifted, second_shifted, third_shifted = (
                char in _SHIFTED_KEYS for char in value[i - 2 : i + 1]
            )
            new_walk_cost = (
                costs[i - 2]
                + _FIRST_KEY_BITS
                + _TURN_BITS
                + _SHIFT_BITS * (first_shifted + (first_shifted != second_shifted))
            )
            cost, start = min((cost, start), (new_walk_cost, i - 2))
            cost += (
                _STRAIGHT_BITS if step == prev_step else _TURN_BITS
            ) + _SHIFT_BITS * (second_shifted != third_shifted)
        else:
            cost = inf
        yield cost, start, "keyboard_walk"


def _match_words(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    normalized = value.translate(_LEET_TRANSLATION)
    for run in re.finditer("[a-z]+", normalized):
        for start in range(*run.span()):
            for end in range(
                start + _MIN_PATTERN_LENGTH,
                min(run.end(), start + _MAX_WORD_LENGTH) + 1,
            ):
                if rank := ranks.get(normalized[start:end]):
                    n_substitutions = sum(
                        not char.isalpha() for char in value[start:end]
                    )
                    yield Segment(
                        "word",
                        start,
                        end,
                        log2(rank) + _case_bits(value[start:end]) + n_substitutions,
                    )


def _case_bits(word: str) -> float:
    n_uppercase = sum(map(str.isupper, word))
    if not n_uppercase:
        return 0
    return (
        1
        if word.isupper() or word[1:].islower()
        else 1 + log2(comb(len(word), n_uppercase))
    )


def _match_dates(value: str, pattern: re.Pattern, n_dates: int) -> Iterator[Segment]:
    for match in pattern.finditer(value):
        yield Segment(
            "date", *match.span(1), log2(n_dates) + (0 if match[1].isdigit() else 2)
        )
