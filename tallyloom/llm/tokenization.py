"""Serialisable wrappers for public tokenizers, which are shipped with tasks and initialised lazily on first use."""

import base64
import json
import re
from array import array
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain
from operator import attrgetter, methodcaller
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers

from tallyloom.llm import vocabularies
from tallyloom.llm.text_batches import (
    HASH_MULTIPLIER,
    Units,
    lengths_to_offsets,
    concat_ranges,
    release_memory,
    iter_batch_slices,
)

# Pre-tokenisation patterns for byte-level BPE and for BPE with end-of-word suffixes.
_BYTE_BPE_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_WORD_BPE_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""

# Match long whitespace runs exactly as the byte-level pattern does. They overflow the stack of tiktoken's regex engine.
_WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_WHITESPACE_MIN_CHARS = 16_384
_LONG_WHITESPACE_PATTERN = re.compile(
    rf"(?<![{_WHITESPACE_CHARS}])([{_WHITESPACE_CHARS}]{{{_LONG_WHITESPACE_MIN_CHARS},}})(?![^{_WHITESPACE_CHARS}])"
)

# Normaliser and pre-tokenizer config that lowercases, drops whitespace and splits letters from punctuation.
_WORD_SEPARABLE_CONFIG = (
    [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
    [
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_BPE_SPLIT},
            "behavior": "Removed",
            "invert": True,
        },
        {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "trim_offsets": True,
            "use_regex": False,
        },
    ],
)

# That config preprocesses these characters independently, so "Word," encodes as the ids of "word" followed by ",".
_LATIN_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_LATIN_WORD_PATTERN = (
    rf"^(?P<letters>[{_LATIN_LETTERS}]+)(?P<punctuation>[!-&(-/:;?]*)$"
)

# Markers for a token's leading space, newline or tab in whitespace-preserving vocabularies.
_WHITESPACE_MARKERS = "ĠĊĉ▁"
_PUNCTUATION = re.compile(rf"[{_WHITESPACE_MARKERS}!-/:-@\[-`{{-~]*")

# Materialising token ids takes about ten times the text size in memory, as does converting to Python strings.
_TEXT_BATCH_BYTES = 2 << 20
_WORD_BATCH_BYTES = 1 << 16


class TokenRuns(NamedTuple):
    """A ragged array of token ids. The ids of text ``i`` are ``ids[bounds[i]:bounds[i + 1]]``."""

    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, runs: Iterable[Iterable[int]], kind: np.dtype) -> "TokenRuns":
        ids, bounds = array("I"), array("q", [0])
        for run in runs:
            ids.extend(run)
            bounds.append(len(ids))
        return cls(np.asarray(ids, kind), np.asarray(bounds))

    @classmethod
    def concatenated(cls, parts: Sequence["TokenRuns"]) -> "TokenRuns":
        lengths = np.concatenate([np.diff(part.bounds) for part in parts])
        return cls(
            np.concatenate([part.ids for part in parts]), lengths_to_offsets(lengths)
        )

    def joined(self, indices: np.ndarray, bounds: np.ndarray) -> "TokenRuns":
        """Return new runs, where run ``i`` concatenates the runs at ``indices[bounds[i]:bounds[i + 1]]``."""
        lengths = np.diff(self.bounds).take(indices)
        return TokenRuns(
            self.ids.take(concat_ranges(self.bounds.take(indices), lengths)),
            lengths_to_offsets(lengths)[bounds],
        )


def id_type(n_ids: int) -> np.dtype:
    """Return the smaller of little-endian uint16 and uint32 that fits every token id."""
    return np.dtype("<u2" if n_ids <= 1 << 16 else "<u4")


class WordBoundaryFlags(NamedTuple):
    """Flags per token id: whether it ``starts`` a word, ``ends`` one, or is punctuation that ``separates`` words."""

    starts: np.ndarray
    ends: np.ndarray
    separates: np.ndarray

    @property
    def id_type(self) -> np.dtype:
        return id_type(len(self.starts))

    def words(self, texts: TokenRuns) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash per word and each text's offsets into the hashes. Texts must end with a separator."""
        ids = texts.ids.astype(np.intp)
        offsets, lengths = self._cut(ids)
        token_hashes = (concat_ranges(np.ones_like(offsets), lengths) << 32 | ids).view(
            np.uint64
        ) * HASH_MULTIPLIER
        token_hashes ^= token_hashes >> 32
        hashes = (
            np.diff(
                np.cumsum(token_hashes).take(offsets + lengths - 1),
                prepend=np.uint64(0),
            )
            * HASH_MULTIPLIER
        )
        is_word = ~self.separates.take(ids.take(offsets))
        return hashes[is_word], np.searchsorted(offsets[is_word], texts.bounds)

    def commonest(self, texts: TokenRuns) -> np.ndarray:
        """Return the id of each text's most frequent single-token word (typically a stop word), or -1 if it has none.

        Texts must end with a separator.
        """
        offsets, lengths = self._cut(texts.ids.astype(np.intp))
        single_token_offsets = offsets[lengths == 1]
        text_keys = np.arange(len(texts.bounds) - 1) << 32
        n_per_text = np.diff(np.searchsorted(single_token_offsets, texts.bounds))
        pairs, counts = np.unique(
            np.repeat(text_keys, n_per_text) | texts.ids[single_token_offsets],
            return_counts=True,
        )
        ids = pairs.astype(np.int32)
        scores = np.where(self.separates.take(ids), -1, counts << 32 | ids)
        return np.maximum.reduceat(scores, np.searchsorted(pairs, text_keys)).astype(
            np.int32
        )

    def _cut(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and token count of each word or separator."""
        is_start = (self.starts | self.separates)[ids]
        is_start[1:] |= (self.ends | self.separates)[ids[:-1]]
        is_start[0] = True
        offsets = np.flatnonzero(is_start)
        return offsets, np.diff(offsets, append=len(ids))


@dataclass
class ByteTokenizer:
    """A lossless byte-level BPE tokenizer from a tiktoken rank file. The end-of-document id is the highest rank + 1."""

    rank_lines: bytes = field(repr=False)

    @classmethod
    def read(cls, path: str | None = None) -> "ByteTokenizer":
        return cls(
            vocabularies.locate(path, vocabularies.MULTILINGUAL_BYTE_BPE).read_bytes()
        )

    @cached_property
    def end_id(self) -> int:
        return max(map(int, self.rank_lines.split()[1::2])) + 1

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        return self._split_by(_BYTE_BPE_SPLIT)

    def encode(self, text: str) -> np.ndarray:
        """Return the text's token ids followed by ``end_id``. An unbroken run of any length is merged as one piece."""
        spans = (
            _LONG_WHITESPACE_PATTERN.split(text)
            if len(text) >= _LONG_WHITESPACE_MIN_CHARS
            else [text]
        )
        runs = (
            (self._unsplit if i % 2 else self.encoding).encode_ordinary(span)
            for i, span in enumerate(spans)
        )
        return np.fromiter(
            chain(chain.from_iterable(runs), [self.end_id]), id_type(self.end_id + 1)
        )

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._split_by(r"(?s).+")

    def _split_by(self, pattern: str) -> tiktoken.Encoding:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.rank_lines.splitlines())
        }
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )


@dataclass
class JsonTokenizer:
    """A wrapper for any ``tokenizers`` library tokenizer that encodes without adding special tokens.

    If the tokenizer encodes words independently, each distinct word in a batch is encoded once, which is much faster.
    """

    specification: str = field(repr=False)

    @classmethod
    def read(cls, path: str | None = None) -> "JsonTokenizer":
        return cls(
            vocabularies.locate(path, vocabularies.WORD_BPE).read_text(encoding="utf-8")
        )

    def __post_init__(self):
        config = json.loads(self.specification)
        added_tokens = config["added_tokens"]
        self.n_ids = max(
            [
                len(config["model"]["vocab"]),
                *(token["id"] + 1 for token in added_tokens),
            ]
        )
        steps = (config["normalizer"] or {}).get("normalizers"), (
            config["pre_tokenizer"] or {}
        ).get("pretokenizers")
        self._is_word_by_word = steps == _WORD_SEPARABLE_CONFIG and all(
            re.fullmatch(r"<\S+>", t["content"]) for t in added_tokens
        )

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, TokenRuns]]:
        """Encode texts in batches, yielding each batch's slice and token ids. A null text produces no tokens."""
        slices = list(iter_batch_slices(texts, _TEXT_BATCH_BYTES))
        if not (self._is_word_by_word and slices):
            return (
                (batch_slice, self._in_full(texts[batch_slice]))
                for batch_slice in slices
            )
        distinct_words, codes, bounds = zip(
            *(Units.words(texts[batch_slice]) for batch_slice in slices)
        )
        offsets = lengths_to_offsets(list(map(len, distinct_words)))
        distinct_words = pa.concat_arrays(distinct_words).dictionary_encode()
        release_memory()
        runs, word_to_run = self._of_words(distinct_words.dictionary)
        release_memory()
        code_to_run = np.split(
            word_to_run[np.asarray(distinct_words.indices)], offsets[1:-1]
        )
        return zip(slices, map(runs.joined, map(np.take, code_to_run, codes), bounds))

    def word_marks(self, end_id: int) -> WordBoundaryFlags:
        """Return the word boundary flags for this vocabulary. The end-of-document id also counts as a separator."""
        model = json.loads(self.specification)["model"]
        flags = np.zeros((self.n_ids, 3), bool)
        suffix = model.get("end_of_word_suffix") or ""
        vocab = model["vocab"]
        entries = (
            vocab.items()
            if isinstance(vocab, dict)
            else ((token, i) for i, (token, _) in enumerate(vocab))
        )
        for token, token_id in entries:
            stripped = token.removesuffix(suffix)
            flags[token_id] = (
                token[:1] in _WHITESPACE_MARKERS,
                stripped != token,
                bool(_PUNCTUATION.fullmatch(stripped)),
            )
        flags[end_id] = True
        return WordBoundaryFlags(*flags.T.copy())

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self.specification)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _prepared_letters(self) -> dict[int, str]:
        """A translation table from each Latin letter to its normalised, pre-tokenised form."""
        normalise = self._tokenizer.normalizer.normalize_str
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        letters = re.findall(f"[{_LATIN_LETTERS}]", "".join(map(chr, range(256))))
        return {ord(letter): split(normalise(letter))[0][0] for letter in letters}

    def _in_full(self, texts: pa.Array) -> TokenRuns:
        encodings = (
            self._tokenizer.encode(text.as_py() or "", add_special_tokens=False)
            for text in texts
        )
        return TokenRuns.of(
            (encoding.ids for encoding in encodings), id_type(self.n_ids)
        )

    def _of_words(self, words: pa.Array) -> tuple[TokenRuns, np.ndarray]:
        """Encode distinct words, returning the token runs and each word's run index.

        Latin words bypass the tokenizer's normalisation and pre-tokenisation, which dominate the cost.
        """
        matches = pc.extract_regex(words, _LATIN_WORD_PATTERN)
        is_latin = np.asarray(matches.is_valid())
        separated = pc.binary_join_element_wise(
            *matches.filter(is_latin).flatten(), pa.scalar(" ", words.type)
        )
        parts = Units.words(pc.utf8_lower(separated))
        batches = (
            np.asarray(parts.distinct[batch_slice])
            for batch_slice in iter_batch_slices(parts.distinct, _WORD_BATCH_BYTES)
        )
        preprocessed = map(
            methodcaller("translate", self._prepared_letters),
            chain.from_iterable(batches),
        )
        token_ids = (
            map(attrgetter("id"), tokens)
            for tokens in map(self._tokenizer.model.tokenize, preprocessed)
        )
        latin_runs = TokenRuns.of(token_ids, id_type(self.n_ids)).joined(
            parts.codes, parts.bounds
        )
        word_to_run = (
            np.where(is_latin, is_latin.cumsum(), is_latin.sum() + (~is_latin).cumsum())
            - 1
        )
        return (
            TokenRuns.concatenated(
                [latin_runs, self._in_full(words.filter(~is_latin))]
            ),
            word_to_run,
        )
