"""Write pixel tables as folders of 8-bit RGBA PNG files (ISO/IEC 15948).

Byte-aligned deflate streams can be concatenated, so each image is split into fixed-size pixel strips that are
compressed in parallel. Only the compressed strips are shuffled to the task that streams them into the file.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.frames import arrow_schema
from tallyloom.functions import colours
from tallyloom.kernels import png
from tallyloom.kernels.arrays import to_rows
from tallyloom.operators.raster import channel_columns
from tallyloom.operators.skew import Measured, lookup_join
from tallyloom.storage.files import TaskFolder
from tallyloom.storage.scratch import checkpoint

# Maximum width and height allowed by the PNG format.
MAX_SIDE = 2**31 - 1

_STRIP_BITS = 16
_MAX_BLANK_CHUNK_BYTES = 1 << 22
_FILES_PER_BATCH = 1_000

# A compressed part, with the length and Adler-32 checksum of its uncompressed data.
_PART_SCHEMA = "deflated binary, n_bytes bigint, checksum bigint"
_FILES_SCHEMA = "image_id bigint, width int, height int, n_pixels bigint, file_name string, file_size bigint"

# The zlib stream header, the empty final block, and the Adler-32 modulus.
_STREAM_START = b"\x78\x9c"
_STREAM_END = b"\x03\x00"
_ADLER_MODULUS = 65_521


def compute_image_sizes(pixels: DataFrame) -> DataFrame:
    """Return each image's ``width`` and ``height``, measured from the origin, and its ``n_pixels``."""
    dimensions = (
        (F.max(axis).cast("bigint") + 1).alias(name)
        for axis, name in (("x", "width"), ("y", "height"))
    )
    return pixels.groupBy("image_id").agg(*dimensions, F.count("*").alias("n_pixels"))


def write_images(pixels: DataFrame, sizes: Measured, folder: str) -> DataFrame:
    """Write ``<image_id>.png`` for each row of ``sizes`` and return the rows with ``file_name`` and ``file_size``.

    ``sizes`` holds the output of ``compute_image_sizes``. Coordinates must be non-negative. Missing pixels are 0 in all
    channels, and duplicates resolve to the maximum colour value. Writes are atomic and overwrite existing files.
    """
    image_cols = sizes.rows.columns
    pixel_index = F.col("y") * F.col("width") + F.col("x")
    packed = F.shiftleft(pixel_index % (1 << _STRIP_BITS), 32) + colours.pack_pixel(
        channel_columns(), "rgba"
    )
    start = F.shiftleft(F.shiftright(pixel_index, _STRIP_BITS), _STRIP_BITS).alias(
        "start"
    )
    joined = lookup_join(pixels, sizes, ["image_id"])
    strips = joined.groupBy(*image_cols, start).agg(
        F.collect_list(packed).alias("pixels")
    )
    part_type = pa.struct(arrow_schema(_PART_SCHEMA))

    @F.arrow_udf(_PART_SCHEMA)
    def compress(
        strip_pixels: pa.Array, starts: pa.Array, widths: pa.Array, heights: pa.Array
    ) -> pa.Array:
        lines = map(
            _build_scanlines,
            to_rows(strip_pixels),
            starts.to_pylist(),
            widths.to_pylist(),
            heights.to_pylist(),
        )
        return pa.array(map(_deflate, lines), part_type)

    parts = strips.select(
        *image_cols,
        "start",
        compress("pixels", "start", "width", "height").alias("part"),
    )
    sorted_parts = parts.repartition("image_id").sortWithinPartitions(
        "image_id", "start"
    )
    write = partial(
        _write_files,
        folder=TaskFolder.at(pixels.sparkSession, folder),
        schema=arrow_schema(_FILES_SCHEMA),
    )
    return checkpoint(
        sorted_parts.select(*image_cols, "start", "part.*").mapInArrow(
            write, _FILES_SCHEMA
        )
    )


def _build_scanlines(packed: np.ndarray, start: int, width: int, height: int) -> bytes:
    """Return the uncompressed bytes of a strip. Each scanline starts with filter type 0 (no filtering)."""
    rgba = np.zeros(min(1 << _STRIP_BITS, width * height - start), np.uint32)
    np.maximum.at(rgba, packed >> 32, packed.astype(np.uint32))
    return np.insert(
        rgba.astype(">u4").view(np.uint8),
        4 * np.arange(-start % width, len(rgba), width),
        0,
    ).tobytes()


def _deflate(raw: bytes) -> tuple[bytes, int, int]:
    compressor = zlib.compressobj(wbits=-zlib.MAX_WBITS)
    return (
        compressor.compress(raw) + compressor.flush(zlib.Z_SYNC_FLUSH),
        len(raw),
        zlib.adler32(raw),
    )


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: TaskFolder, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def write_image(metadata: tuple, strips: Iterable[tuple]) -> tuple:
        image_id, width, height, _ = metadata
        parts = _fill_missing_strips(
            (strip[len(metadata) :] for strip in strips), width, height
        )
        return (
            *metadata,
            f"{image_id}.png",
            folder.write(f"{image_id}.png", _iter_png_chunks(parts, width, height)),
        )

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    written_files = (
        write_image(*group) for group in groupby(rows, itemgetter(0, 1, 2, 3))
    )
    while batch_rows := list(islice(written_files, _FILES_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, pa.struct(schema)))


def _fill_missing_strips(
    strips: Iterable[tuple], width: int, height: int
) -> Iterator[tuple[bytes, int, int]]:
    """Yield an image's compressed parts, inserting zero-filled parts for strips that have no pixels."""

    def iter_blank_parts(n_bytes: int) -> Iterator[tuple[bytes, int, int]]:
        n_full_chunks, remainder = divmod(n_bytes, _MAX_BLANK_CHUNK_BYTES)
        for size, count in ((_MAX_BLANK_CHUNK_BYTES, n_full_chunks), (remainder, 1)):
            if size and count:
                yield from repeat(_deflate(bytes(size)), count)

    prev_end = 0
    for start, deflated, n_bytes, checksum in strips:
        offset = 4 * start + (start + width - 1) // width
        yield from iter_blank_parts(offset - prev_end)
        yield deflated, n_bytes, checksum
        prev_end = offset + n_bytes
    yield from iter_blank_parts((4 * width + 1) * height - prev_end)


def _iter_png_chunks(
    parts: Iterable[tuple[bytes, int, int]], width: int, height: int
) -> Iterator[bytes]:
    yield png.SIGNATURE + png.build_chunk(
        b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 6, 0, 0, 0)
    )
    yield png.build_chunk(b"IDAT", _STREAM_START)
    adler_high, adler_low = 0, 1
    for deflated, n_bytes, checksum in parts:
        yield png.build_chunk(b"IDAT", deflated)
        adler_high = (
            adler_high + (checksum >> 16) + n_bytes * (adler_low - 1)
        ) % _ADLER_MODULUS
        adler_low = (adler_low + (checksum & 0xFFFF) - 1) % _ADLER_MODULUS
    yield png.build_chunk(
        b"IDAT", _STREAM_END + struct.pack(">HH", adler_high, adler_low)
    ) + png.build_chunk(b"IEND", b"")
