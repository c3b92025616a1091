r"""A reversible chat template built from column expressions. A turn is ``<turn>role<text>content</turn>`` and a newline.

Control tokens inside a role or text are escaped with a backslash after the ``<``, as is anything that already looks
like an escaped token. All other text is unchanged, and message content cannot inject a turn.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.llm.relational import let

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>\n"

_CONTROL_TOKEN_LOOKAHEAD = r"(?=\\*+(?:turn|text|/turn)>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(
        F.coalesce(text, F.lit("")), f"<{_CONTROL_TOKEN_LOOKAHEAD}", r"<\\"
    )


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"<\\{_CONTROL_TOKEN_LOOKAHEAD}", "<")


def turn_header(role: Column) -> Column:
    return F.concat(F.lit(TURN_START), escape(role), F.lit(TEXT_START))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into the original ``role`` and ``text`` of each turn."""

    def parse(turn: Column) -> Column:
        role = F.substr(
            F.substring_index(turn, TEXT_START, 1), F.lit(len(TURN_START) + 1)
        )
        return F.struct(
            unescape(role).alias("role"),
            unescape(F.substring_index(turn, TEXT_START, -1)).alias("text"),
        )

    return F.transform(F.array_remove(F.split(formatted, TURN_END), ""), parse)


def extract_masked_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text covered by each loss span."""

    def slice_spans(encoded: Column) -> Column:
        return F.transform(
            loss_spans,
            lambda span: F.substr(encoded, span.start + 1, span.end - span.start),
        )

    return F.transform(
        let(formatted.cast("binary"), slice_spans),
        lambda segment: unescape(segment.cast("string")),
    )
