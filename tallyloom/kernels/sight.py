"""Line-of-sight computation over one sorted segment, using blocks of rows. A window function is much slower per row.

``pack`` runs before the segment's row offset is known, and ``unpack`` runs afterwards.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Block schema: start position among the key's rows in the segment, row count, heights as doubles, and Arrow IPC rows.
BLOCK_FIELDS = "_first bigint, _size bigint, _heights binary, _rows binary"


def pack(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], height: str
) -> Iterator[pa.RecordBatch]:
    """Pack sorted rows into single-key blocks, each with the ``keys`` columns and ``BLOCK_FIELDS``."""
    previous_row, next_position = [], 0
    for batch in batches:
        is_new_key = _differs_from_previous(
            pa.concat_batches([*previous_row, batch]), keys
        )[len(previous_row) :]
        previous_row = [batch[-1:]]
        for start, stop in pairwise(
            sorted({0, *np.flatnonzero(is_new_key).tolist(), len(batch)})
        ):
            block, first_position = batch[start:stop], (
                0 if is_new_key[start] else next_position
            )
            heights = np.asarray(block[height], np.float64).tobytes()
            next_position = first_position + len(block)
            block_columns = {
                "_first": [first_position],
                "_size": [len(block)],
                "_heights": [heights],
                "_rows": [_serialize_rows(block)],
            }
            yield pa.record_batch({key: block[key][:1] for key in keys} | block_columns)


def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unpack a segment's blocks into rows, preserving order and adding ``pos`` and ``max_ratio``.

    Each block must also have ``_offset`` and ``_steepest``: its key's row count and maximum ratio in earlier segments.
    """
    max_ratio = 0.0
    for batch in batches:
        for block in batch.to_struct_array():
            is_first_block = block["_first"].as_py() == 0
            start = block["_offset"].as_py() + block["_first"].as_py()
            previous_max = (
                (block["_steepest"].as_py() or 0.0) if is_first_block else max_ratio
            )
            running_max = np.maximum.accumulate(
                height_ratios(block["_heights"], start)
            ).clip(previous_max)
            max_ratio = running_max[-1]
            rows = pa.ipc.open_stream(block["_rows"].as_buffer()).read_next_batch()
            indexed_rows = rows.append_column(
                "pos", pa.array(start + np.arange(len(rows)))
            )
            yield indexed_rows.append_column("max_ratio", pa.array(running_max))


def height_ratios(heights: pa.BinaryScalar, start: int) -> np.ndarray:
    """Divide each height in a block by its position, counting from ``start``. The ratio at position 0 is 0."""
    values = np.frombuffer(heights.as_buffer())
    positions = start + np.arange(len(values))
    # Adding zero normalises -0.0 to 0.0.
    return (
        np.divide(values, positions, out=np.zeros(len(values)), where=positions > 0)
        + 0.0
    )


def _differs_from_previous(rows: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Return a mask of rows that differ from the previous row in any of ``columns``, using null-safe equality."""
    codes = [
        np.asarray(rows[name].dictionary_encode("encode").indices) for name in columns
    ]
    return np.diff(codes, prepend=-1).any(axis=0)


def _serialize_rows(rows: pa.RecordBatch) -> bytes:
    with pa.ipc.new_stream(sink := pa.BufferOutputStream(), rows.schema) as stream:
        stream.write_batch(rows)
    return sink.getvalue().to_pybytes()
