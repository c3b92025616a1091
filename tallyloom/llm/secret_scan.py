"""Detect and redact secrets in text in a single scan, without a shuffle.

Three base rules detect secrets by pattern. In addition, every value in a credential context is scored by
``guess_cost``: hard-to-guess values are reported, while placeholders and ordinary words are ignored.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.frames import arrow_schema
from tallyloom.llm.guess_cost import guess_bits, build_word_ranks

MIN_GUESS_BITS = 24.0
PLACEHOLDER = "<secret>"


class SecretRule(NamedTuple):
    """A regex rule whose last matched group captures the secret. ``shortest`` is the secret's minimum length."""

    kind: str
    pattern: str
    shortest: int


# Key and token assignments, cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    SecretRule("access", r"(AKIA[A-Z0-9]{14,})", 18),
    SecretRule("hex", r"([0-9a-f]{16,})", 16),
)
BASE_KINDS = tuple(rule.kind for rule in BASE_RULES)
CREDENTIAL_KIND = "credential"

_KEY_NAME_PATTERN = r"(?i:password|passwd|passphrase|passcode|pwd|secret|token|credentials?|(?:api|access|secret|private)[_-]?key)"
_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|["']?([^\s"'<>]*[^\s"'<>.,;)]))"""

# Credential contexts: after a key name, in a command-line option, in an authorization header, or in a URL.
_CONTEXT_PATTERNS = (
    rf"""{_KEY_NAME_PATTERN}(?:["']?[ \t]*(?:=>|:=|[:=])[ \t]*| is:? ){_VALUE_PATTERN}""",
    rf"--{_KEY_NAME_PATTERN} +{_VALUE_PATTERN}",
    r"(?:Bearer|Authorization: Basic) +([A-Za-z0-9+/_.=~-]*[A-Za-z0-9+/_=~-])",
    r"://[^\s:/@]+:([^\s/@]+)@",
)

_SPAN_FIELDS = (
    "kind string, start bigint, end bigint, guess_bits double, match_start bigint"
)


class SecretSpan(NamedTuple):
    kind: str
    start: int
    end: int
    guess_bits: float | None
    match_start: int


@dataclass(frozen=True)
class SecretScanner:
    ranks: Mapping[str, int]
    min_bits: float

    def findings(self, texts: pa.Array) -> Iterator[tuple[int, str, list[SecretSpan]]]:
        """Yield (index, text, spans) for each text matching any pattern. Others are never converted to Python strings."""
        combined_pattern = "|".join(
            [*(rule.pattern for rule in BASE_RULES), *_CONTEXT_PATTERNS]
        )
        for index in np.flatnonzero(
            pc.match_substring_regex(texts, combined_pattern).fill_null(False)
        ):
            text = texts[index].as_py()
            yield index, text, self.spans(text)

    def spans(self, text: str) -> list[SecretSpan]:
        candidate_offsets = {
            (start, end)
            for pattern in _CONTEXT_PATTERNS
            for _, start, end in _match_offsets(pattern, text)
        }
        bits_by_offsets = {
            (start, end): guess_bits(text[start:end], self.ranks)
            for start, end in sorted(candidate_offsets)
        }
        base_spans = [
            SecretSpan(
                rule.kind, start, end, bits_by_offsets.get((start, end)), match_start
            )
            for rule in BASE_RULES
            for match_start, start, end in _match_offsets(rule.pattern, text)
            if end - start >= rule.shortest
        ]
        seen = {(span.start, span.end) for span in base_spans}
        credential_spans = [
            SecretSpan(CREDENTIAL_KIND, start, end, bits, start)
            for (start, end), bits in bits_by_offsets.items()
            if bits >= self.min_bits and (start, end) not in seen
        ]
        return sorted(base_spans + credential_spans, key=lambda span: span.start)


def find_secrets(
    docs: DataFrame,
    text_column: str = "text",
    min_bits: float = MIN_GUESS_BITS,
    vocabulary: str | None = None,
) -> DataFrame:
    """Add or replace ``secrets``, an array of ``kind``, ``start``, ``end``, ``guess_bits`` and ``match_start`` structs.

    Offsets are 0-based code point indices with exclusive ends. Spans are sorted by start and then by rule, and spans of
    different kinds may overlap. A ``credential`` is a value in a credential context that no base rule matched and that
    takes at least ``min_bits`` to guess using the words in ``vocabulary``. Outside these contexts, ``guess_bits`` is
    null. For ``assign`` spans, ``match_start`` is the offset of the key name preceding the secret; for other kinds it
    equals ``start``.

    Null and empty texts have no spans, and long texts are scanned in full. Duplicate rows are each scanned, and empty
    input returns no rows.
    """
    scanner = SecretScanner(build_word_ranks(vocabulary), min_bits)
    spans_type = pa.list_(pa.struct(arrow_schema(_SPAN_FIELDS)))

    @F.arrow_udf(f"array<struct<{_SPAN_FIELDS}>>")
    def scan(texts: pa.Array) -> pa.Array:
        spans_by_index = {index: spans for index, _, spans in scanner.findings(texts)}
        return pa.array(
            [spans_by_index.get(index, []) for index in range(len(texts))], spans_type
        )

    return docs.withColumn("secrets", scan(text_column))


def redact_secrets(
    docs: DataFrame,
    text_column: str = "text",
    min_bits: float = MIN_GUESS_BITS,
    vocabulary: str | None = None,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace secrets detected by ``find_secrets`` with ``placeholder``, merging overlapping spans.

    All other text is unchanged, including null and empty values. Long texts are scanned in full. Duplicate rows are
    each redacted, other columns are preserved, and empty input returns no rows.
    """
    scanner = SecretScanner(build_word_ranks(vocabulary), min_bits)

    @F.arrow_udf("string")
    def redact_or_null(texts: pa.Array) -> pa.Array:
        redacted_by_index = {
            index: _redact_spans(text, spans, placeholder)
            for index, text, spans in scanner.findings(texts)
            if spans
        }
        return pa.array(
            [redacted_by_index.get(index) for index in range(len(texts))], pa.string()
        )

    return docs.withColumn(
        text_column, F.coalesce(redact_or_null(text_column), text_column)
    )


def _match_offsets(pattern: str, text: str) -> Iterator[tuple[int, int, int]]:
    """Yield (match start, secret start, secret end) offsets for each match."""
    return (
        (match.start(), *match.span(match.lastindex))
        for match in re.finditer(pattern, text, re.ASCII)
    )


def _redact_spans(text: str, spans: list[SecretSpan], placeholder: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], placeholder]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
