"""Language-agnostic document features, transformed to be roughly Gaussian within a class."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyloom.llm.text_batches import Units, segment_sums, iter_batch_slices

# Regular expressions for word classes. The fraction of a text's words in each class is a feature.
_WORD_CLASS_PATTERNS = {
    "short_words": r"^\pL{1,3}$",
    "capitalised_words": r"^\p{Lu}",
    "shouted_words": r"\p{Lu}\p{Lu}",
    "letterless_words": r"^\PL+$",
    "numeric_words": r"\pN",
    "symbol_words": r"[^\pL\pM\pN.,;:?'\"()-]",
    "clause_ends": r"[,;:]$",
    "sentence_ends": r"\pL[.!?]$",
}

FEATURE_NAMES = (
    "words",
    "word_length",
    "words_per_line",
    *_WORD_CLASS_PATTERNS,
    "repeated_words",
    "stuttered_words",
    "repeated_word_pairs",
    "repeated_lines",
)

# Added to the denominator of each fraction, so that one unusual word does not make a short text an outlier.
_SMOOTHING = 10


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURE_NAMES`` per text: log-transformed sizes and arcsine-square-root fractions."""
    return np.vstack(
        [
            np.empty((0, len(FEATURE_NAMES))),
            *(
                _compute_batch_statistics(texts[batch_slice])
                for batch_slice in iter_batch_slices(texts)
            ),
        ]
    )


def _compute_batch_statistics(texts: pa.Array) -> np.ndarray:
    words = Units.words(texts)
    lines = Units.lines(texts)
    codes = words.codes.astype(np.int64)
    text_indices = words.owners
    previous_codes = np.where(
        np.diff(text_indices, prepend=-1) == 0, np.roll(codes, 1), len(words.distinct)
    )
    bigram_codes = np.unique(
        previous_codes * len(words.distinct) + codes, return_inverse=True
    )[1]
    sizes = [
        words.counts,
        words.total(pc.utf8_length(words.distinct)) / np.maximum(words.counts, 1),
        words.counts / np.maximum(lines.counts, 1),
    ]
    feature_counts = [
        *(
            words.total(pc.match_substring_regex(words.distinct, pattern))
            for pattern in _WORD_CLASS_PATTERNS.values()
        ),
        _count_repeats(words, codes),
        segment_sums(codes == previous_codes, words.bounds),
        _count_repeats(words, bigram_codes),
    ]
    fractions = [
        *(feature_counts / (words.counts + _SMOOTHING)),
        _count_repeats(lines, lines.codes) / (lines.counts + _SMOOTHING),
    ]
    return np.column_stack([*np.log1p(sizes), *np.arcsin(np.sqrt(fractions))])


def _count_repeats(tokens: Units, codes: np.ndarray) -> np.ndarray:
    """Count, per text, the tokens whose code has already occurred in that text."""
    return segment_sums(
        np.diff(np.sort(tokens.owners << 32 | codes), prepend=-1) == 0, tokens.bounds
    )
