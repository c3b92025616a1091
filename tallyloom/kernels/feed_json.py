"""Fallback parser for the rare feed page that is valid JSON but that Spark cannot parse.

Spark's parser rejects duplicate keys and limits string length, number length and nesting depth.
"""

import json
import re
from collections.abc import Iterator

from tallyloom.functions.numeric import PLAIN_DECIMAL

# JSON keys that may hold a post's retweet count, in order of precedence.
RETWEET_COUNT_KEYS = ("retweets", "retweet_count")

# Python's parser is recursive, so values nested deeper than this are validated one level at a time.
_MAX_PARSE_DEPTH = 100

_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]', re.DOTALL)
_ELEMENT_SEPARATOR = re.compile(r"[ \t\r\n,]*")


class _RawNumber(str):
    """A JSON number kept as its source text, which avoids limits on number length."""


def parse_elements(payload: str) -> list[tuple[str | None, int | None, str]] | None:
    """Return (text, retweet count, raw JSON) for each element, or None if ``payload`` is not a single JSON array."""
    decoder = json.JSONDecoder(
        parse_int=_RawNumber, parse_float=_RawNumber, parse_constant=_reject_constant
    )
    try:
        shallow_json = _strip_deep_nesting(payload, decoder)
        page = decoder.decode(shallow_json)
    except ValueError:
        return None
    if not isinstance(page, list):
        return None
    records = (element if isinstance(element, dict) else {} for element in page)
    return [
        (_extract_text(record), _extract_count(record), payload[span])
        for record, span in zip(records, _element_spans(shallow_json, decoder))
    ]


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _strip_deep_nesting(payload: str, decoder: json.JSONDecoder) -> str:
    """Validate deeply nested containers, innermost first, and replace them with ``[]`` padded to preserve offsets."""
    fragment_stack = [[]]
    depth = 0
    cursor = 0
    outermost_start = 0
    for token in _STRING_OR_BRACKET.finditer(payload):
        if payload[token.start()] in "[{":
            depth += 1
            if depth == _MAX_PARSE_DEPTH + 1:
                outermost_start = token.start()
            if depth > _MAX_PARSE_DEPTH:
                fragment_stack[-1].append(payload[cursor : token.start()])
                fragment_stack.append([])
                cursor = token.start()
        elif payload[token.start()] in "]}":
            if depth > _MAX_PARSE_DEPTH:
                decoder.decode(
                    "".join([*fragment_stack.pop(), payload[cursor : token.end()]])
                )
                fragment_stack[-1].append(
                    "[]".ljust(
                        token.end() - outermost_start if len(fragment_stack) == 1 else 0
                    )
                )
                cursor = token.end()
            depth -= 1
    return "".join([*fragment_stack[0], payload[cursor:]])


def _element_spans(array_json: str, decoder: json.JSONDecoder) -> Iterator[slice]:
    end = array_json.index("[") + 1
    while True:
        start = _ELEMENT_SEPARATOR.match(array_json, end).end()
        end = decoder.raw_decode(array_json, start)[1]
        yield slice(start, end)


def _extract_text(record: dict) -> str | None:
    text = record.get("text")
    return text.encode(errors="replace").decode() if type(text) is str else None


def _extract_count(record: dict) -> int | None:
    count = next(
        (record[key] for key in RETWEET_COUNT_KEYS if record.get(key) is not None), None
    )
    if isinstance(count, str) and re.fullmatch(PLAIN_DECIMAL, count):
        count = count.partition(".")[0]
    elif not isinstance(count, _RawNumber):
        return None
    return int(float(count)) if -(2**31) - 1 < float(count) < 2**31 else None
