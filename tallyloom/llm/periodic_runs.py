"""Find all runs in a string: maximal substrings spanning at least two periods (based on Bannai et al., SICOMP 2017).

Under either the normal or the reversed alphabet order, some rotation of a run's repeating unit is the longest Lyndon
word starting at its position. Each position therefore has only two candidate periods to check.
"""

from array import array
from collections.abc import Callable, Iterator
from operator import gt, lt
from typing import NamedTuple

import numpy as np


class Run(NamedTuple):
    start: int
    end: int
    period: int


def find_periodic_runs(text: str) -> Iterator[Run]:
    """Return all maximal runs with their shortest periods, ordered by where their second period ends."""
    flat_runs = array("q")
    for precedes in (lt, gt):
        last_start_by_period = {}
        for pos, period in _longest_lyndon_words(text, precedes):
            if pos < last_start_by_period.get(period, len(text)) and (
                run := _extend_run(text, pos, period)
            ):
                last_start_by_period[period] = run.start
                flat_runs.extend((run.start + 2 * period, *run))
    return (
        Run(*row[1:].tolist())
        for row in np.unique(np.reshape(flat_runs, (-1, 4)), axis=0)
    )


def _longest_lyndon_words(
    text: str, precedes: Callable[[str, str], bool]
) -> Iterator[tuple[int, int]]:
    """Yield each position, from right to left, with the length of the longest Lyndon word that starts there."""
    end_stack = array("q")
    for pos in reversed(range(len(text))):
        end = pos + 1
        while end_stack:
            min_length = min(end - pos, end_stack[-1] - end)
            current = text[pos : pos + min_length]
            following = text[end : end + min_length]
            if not (
                end + min_length < end_stack[-1]
                if current == following
                else precedes(current, following)
            ):
                break
            end = end_stack.pop()
        end_stack.append(end)
        yield pos, end - pos


def _extend_run(text: str, pos: int, period: int) -> Run | None:
    next_pos, size = pos + period, len(text)
    if (
        text[pos - 1 : pos] != text[next_pos - 1]
        and text[pos] != text[next_pos : next_pos + 1]
    ):
        return None
    left_length = _galloping_match_length(
        pos,
        lambda low, high: text[pos - high : pos - low]
        == text[next_pos - high : next_pos - low],
    )
    right_length = _galloping_match_length(
        size - next_pos,
        lambda low, high: text[pos + low : pos + high]
        == text[next_pos + low : next_pos + high],
    )
    return (
        Run(pos - left_length, next_pos + right_length, period)
        if left_length + right_length >= period
        else None
    )


def _galloping_match_length(limit: int, matches: Callable[[int, int], bool]) -> int:
    """Return the match length up to ``limit``, doubling the step after a match and halving it after a mismatch."""
    length, step = 0, 1
    while step:
        if length + step <= limit and matches(length, length + step):
            length, step = length + step, 2 * step
        else:
            step //= 2
    return length
