"""Conversions between Arrow columns and NumPy arrays."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Converting a whole batch of long texts to UTF-32 at once would use hundreds of megabytes and cause CPU cache misses.
_TEXT_BATCH_BYTES = 1 << 15


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), dimensions)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list column; the inverse of ``to_matrix``."""
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_rows(lists: pa.Array) -> list[np.ndarray]:
    """Convert a column of variable-length lists to one NumPy array per row."""
    return [entry.values.to_numpy() for entry in lists]


def from_rows(rows: list[np.ndarray]) -> pa.Array:
    """Convert 64-bit integer arrays to a list column; the inverse of ``to_rows``."""
    return pa.array(rows, pa.list_(pa.int64()))


def slice_by_bytes(values: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of a string or binary column, each about ``chunk_bytes`` plus its first value."""
    chunk_ids = (
        np.cumsum(pc.binary_length(values).fill_null(0), dtype=np.int64) // chunk_bytes
    )
    starts = np.unique(chunk_ids, return_index=True)[1].tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(values)]))


def iter_code_points(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the concatenated code points and end offsets of each chunk of texts. Nulls are treated as empty strings."""
    for chunk in slice_by_bytes(texts, _TEXT_BATCH_BYTES):
        strings = texts[chunk].fill_null("").to_pylist()
        yield np.frombuffer("".join(strings).encode("utf-32-le"), "<u4"), np.cumsum(
            list(map(len, strings))
        )
