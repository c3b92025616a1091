"""Helpers for tokenizing and dictionary-encoding text batches in a task, so each distinct word is processed once."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tallyloom.kernels import arrays

# Tokenizing a text takes several times its size in memory, so batches are processed in slices of this size.
_BATCH_BYTES = 4 << 20

# An odd constant with well-mixed bits, for hashing: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_batch_slices(
    texts: pa.Array, target_bytes: int = _BATCH_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, each about ``target_bytes`` in size, then release unused memory."""
    yield from arrays.slice_by_bytes(texts, target_bytes)
    release_memory()


def release_memory() -> None:
    """Return freed memory to the OS. The Arrow and NumPy allocators otherwise retain it even while the worker is idle."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values.dtype, np.int64))
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of ``values`` into one binary value, which Spark transfers much faster than an array."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    data = np.ascontiguousarray(values)
    return pa.Array.from_buffers(
        pa.binary(),
        len(byte_offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def from_binary(
    packed: pa.Array | pa.ChunkedArray, kind: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of ``to_binary`` into values and offsets. Nulls become empty segments."""
    packed = packed.fill_null(b"")
    lengths = np.asarray(pc.binary_length(packed)) // np.dtype(kind).itemsize
    return np.frombuffer(b"".join(np.asarray(packed)), kind), lengths_to_offsets(
        lengths
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    return np.fromiter(
        map(xxh3_64_intdigest, np.asarray(strings.cast(pa.large_binary()))),
        np.uint64,
        len(strings),
    )


class Units(NamedTuple):
    """Dictionary-encoded tokens (words or lines). Text ``i`` has tokens ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def words(cls, texts: pa.Array) -> "Units":
        """Split texts on ASCII whitespace. A null text has no words."""
        return cls._non_empty(pc.ascii_split_whitespace(texts.fill_null("")))

    @classmethod
    def lines(cls, texts: pa.Array) -> "Units":
        """Split texts into non-empty lines."""
        return cls._non_empty(pc.split_pattern(texts.fill_null(""), "\n"))

    @classmethod
    def _non_empty(cls, token_lists: pa.Array) -> "Units":
        tokens = token_lists.flatten()
        offsets = lengths_to_offsets(pc.list_value_length(token_lists))
        is_non_empty = np.asarray(pc.binary_length(tokens)) > 0
        if not is_non_empty.all():
            tokens = tokens.filter(is_non_empty)
            offsets = lengths_to_offsets(is_non_empty)[offsets]
        encoded = tokens.dictionary_encode()
        return cls(encoded.dictionary, np.asarray(encoded.indices), offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each entry of ``codes`` belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def total(self, token_values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum ``token_values``, which has one value per distinct token, over the tokens of each text."""
        return segment_sums(np.asarray(token_values).take(self.codes), self.bounds)
