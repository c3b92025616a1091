"""Prefilter that discards word windows occurring only once in a corpus, which is nearly all of them.

One row per window would be many times the size of the corpus. Instead, each window is shuffled as eight bytes: a hash
fingerprint and its position within an input slice. Windows are deduplicated within each slice before the shuffle. The
filter has no false negatives, and its false positive rate is about 1 in 3,000.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.frames import arrow_schema
from tallyloom.llm.text_batches import (
    HASH_MULTIPLIER,
    Units,
    from_binary,
    hash_strings,
    concat_ranges,
    iter_batch_slices,
    to_binary,
)
from tallyloom.settings import SHUFFLE_PARTITIONS

# Target input bytes per hash bucket. A bucket's windows, roughly a million, are compared in a single batch.
BYTES_PER_BUCKET = 8 << 20

# A block holds the fingerprints (marks) and positions (places) of one slice's windows in one bucket. Each slice also
# emits a metadata row with its document IDs and offsets, and the positions of windows duplicated within the slice.
_POSITION_FIELDS = (
    "slice bigint, places binary, own_repeats binary, doc_ids binary, bounds binary"
)
_BLOCK_SCHEMA = f"bucket bigint, marks binary, {_POSITION_FIELDS}"

_MARK = _PLACE = np.dtype("<u4")


def find_candidate_repeat_spans(
    docs: DataFrame, window: int, bytes_per_bucket: int = BYTES_PER_BUCKET
) -> DataFrame:
    """Find maximal spans of overlapping, possibly duplicated windows in a DataFrame of ``doc_id`` and ``text``.

    Each span has a ``doc_id``, the ``start`` of its first window and the ``end`` of its last, as word offsets. Both
    input columns must be non-null.
    """
    n_partitions = SHUFFLE_PARTITIONS.of(docs.sparkSession)
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_buckets = n_partitions * math.ceil(n_bytes / bytes_per_bucket / n_partitions)
    # Sort so that a retried task produces the same slices as its first attempt.
    sorted_docs = docs.sortWithinPartitions("doc_id", "text").select(
        "doc_id", "text", F.monotonically_increasing_id()
    )
    build_blocks = partial(
        _build_hash_blocks,
        window=window,
        n_buckets=n_buckets,
        schema=arrow_schema(_BLOCK_SCHEMA),
    )
    blocks = sorted_docs.mapInArrow(build_blocks, _BLOCK_SCHEMA).select(
        (F.col("bucket") % n_partitions).cast("int").alias("task"), "*"
    )
    candidates = (
        blocks.repartitionById(n_partitions, "task")
        .groupBy("task", "bucket")
        .applyInArrow(_filter_duplicate_hashes, _POSITION_FIELDS)
    )
    spans = candidates.groupBy("slice").applyInArrow(
        _merge_into_spans, "doc_id bigint, start int, last int"
    )
    return spans.select("doc_id", "start", (F.col("last") + window).alias("end"))


def _build_hash_blocks(
    batches: Iterator[pa.RecordBatch], window: int, n_buckets: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for doc_ids, texts, row_ids in (
        batch[row_slice].columns
        for batch in batches
        for row_slice in iter_batch_slices(batch["text"])
    ):
        words = Units.words(texts)
        slice_id = row_ids[0].as_py()
        positions = concat_ranges(
            words.bounds[:-1], (words.counts - window + 1).clip(0)
        ).astype(_PLACE)
        if not len(positions):
            continue
        hashes = _window_hashes(
            hash_strings(words.distinct).take(words.codes), window
        ).take(positions)
        order = np.argsort(hashes)
        hashes = hashes.take(order)
        positions = positions.take(order)
        is_first, is_duplicate = _first_and_duplicate_masks(hashes)
        metadata = {
            "own_repeats": positions[is_duplicate],
            "doc_ids": np.asarray(doc_ids),
            "bounds": words.bounds,
        }
        metadata_row = {name: values.tobytes() for name, values in metadata.items()}
        yield pa.RecordBatch.from_pylist(
            [
                metadata_row
                | {"bucket": hash((slice_id,)) % n_buckets, "slice": slice_id}
            ],
            schema,
        )

        hashes = hashes[is_first]
        positions = positions[is_first]
        buckets = ((hashes >> 32) * n_buckets >> 32).view(np.int64)
        offsets = np.flatnonzero(np.diff(buckets, prepend=-1, append=-1))
        blocks = {
            "bucket": buckets[offsets[:-1]],
            "marks": to_binary(hashes.astype(_MARK), offsets),
            "slice": np.full(len(offsets) - 1, slice_id),
            "places": to_binary(positions, offsets),
        }
        yield pa.record_batch(
            blocks | dict.fromkeys(metadata, pa.nulls(len(offsets) - 1)), schema=schema
        )


def _window_hashes(word_hashes: np.ndarray, window: int) -> np.ndarray:
    hashes = np.zeros(len(word_hashes) - window + 1, np.uint64)
    for offset in range(window):
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= HASH_MULTIPLIER
    return hashes


def _first_and_duplicate_masks(
    sorted_values: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for the first occurrence of each value and for all values that occur more than once."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return is_boundary[:-1], ~(is_boundary[:-1] & is_boundary[1:])


def _filter_duplicate_hashes(blocks: pa.Table) -> pa.Table:
    """Keep only positions whose fingerprint occurs more than once in the bucket. Metadata rows pass through."""
    (fingerprints, offsets), (positions, _) = from_binary(
        blocks["marks"], _MARK
    ), from_binary(blocks["places"], _PLACE)
    packed_keys = np.sort(
        fingerprints.astype(np.uint64) << 32
        | np.arange(len(fingerprints), dtype=np.uint64)
    )
    duplicate_indices = np.sort(
        packed_keys[_first_and_duplicate_masks(packed_keys >> 32)[1]].astype(np.uint32)
    )
    offsets = np.searchsorted(duplicate_indices, offsets)
    candidates = blocks.select(["slice", "own_repeats", "doc_ids", "bounds"])
    candidates = candidates.add_column(
        1, "places", to_binary(positions[duplicate_indices], offsets)
    )
    return candidates.filter(
        (np.diff(offsets) > 0) | np.asarray(blocks["doc_ids"].is_valid())
    )


def _merge_into_spans(blocks: pa.Table) -> pa.Table:
    """Merge a slice's consecutive candidate positions into spans, with offsets relative to each document's start."""
    positions = np.unique(
        np.concatenate(
            [from_binary(blocks[name], _PLACE)[0] for name in ("places", "own_repeats")]
        )
    )
    doc_ids, doc_offsets = (
        from_binary(blocks[name], np.int64)[0] for name in ("doc_ids", "bounds")
    )
    is_gap = np.diff(positions.astype(np.int64), prepend=-2, append=-2) != 1
    first_positions, last_positions = positions[is_gap[:-1]], positions[is_gap[1:]]
    doc_indices = np.searchsorted(doc_offsets, first_positions, "right") - 1
    first_positions, last_positions = (
        (pos - doc_offsets[doc_indices]).astype(np.int32)
        for pos in (first_positions, last_positions)
    )
    return pa.table(
        {
            "doc_id": doc_ids[doc_indices],
            "start": first_positions,
            "last": last_positions,
        }
    )
