"""A decoder for 8-bit and 16-bit non-indexed PNG files (ISO/IEC 15948).

Spark's image data source cannot decode a binary column, and returns only one byte per greyscale pixel.
"""

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
TRUNCATED_MESSAGE = "the file is cut off"

# Sample indices of red, green, blue and optional alpha for each colour type: grey, RGB, grey with alpha, and RGBA.
_SAMPLES_BY_COLOUR_TYPE = {0: [0, 0, 0], 2: [0, 1, 2], 4: [0, 0, 0, 1], 6: [0, 1, 2, 3]}

# Scanline filter types 0 to 4 are None, Sub (left), Up, Average and Paeth.
_LEFT, _UP, _PAETH = 1, 2, 4

# First column, first row, column step and row step of each pass, for non-interlaced and Adam7-interlaced files.
PASSES_BY_INTERLACE = {
    0: [(0, 0, 1, 1)],
    1: [
        (0, 0, 8, 8),
        (4, 0, 8, 8),
        (0, 4, 4, 8),
        (2, 0, 4, 4),
        (0, 2, 2, 4),
        (1, 0, 2, 2),
        (0, 1, 1, 2),
    ],
}

# Deflate's maximum compression ratio, used to reject impossible image sizes before allocating memory.
_MAX_COMPRESSION_RATIO = 1032


class ImageDecodeError(ValueError):
    """Raised when the data is not a complete image in a supported format."""


def is_supported_png(data: bytes) -> bool:
    """Return whether the file has a PNG signature and a bit depth and colour type that ``decode`` supports."""
    return (
        data.startswith(SIGNATURE)
        and len(data) > 25
        and data[24] in (8, 16)
        and data[25] in _SAMPLES_BY_COLOUR_TYPE
    )


def decode(data: bytes | None) -> np.ndarray:
    """Decode a PNG to a (height, width, 4) RGBA array of each sample's high byte. Alpha defaults to 255."""
    header, compressed = read_header_and_idat(data)
    width, height, bit_depth, colour_type, compression, filter_method, interlace = (
        struct.unpack(">IIBBBBB", header)
    )
    if (
        not is_supported_png(data)
        or interlace not in PASSES_BY_INTERLACE
        or compression
        or filter_method
    ):
        raise ImageDecodeError("not a picture of plain samples")
    high_byte_offsets = np.multiply(
        _SAMPLES_BY_COLOUR_TYPE[colour_type], bit_depth // 8
    )
    bytes_per_pixel = int(high_byte_offsets[-1]) + bit_depth // 8
    if (
        not 0
        < width * height * bytes_per_pixel
        <= _MAX_COMPRESSION_RATIO * len(compressed)
    ):
        raise ImageDecodeError("the stated size does not fit the pixel data")

    image = np.full((height, width, 4), 255, np.uint8)
    passes = PASSES_BY_INTERLACE[interlace]
    subimages = [
        image[top::row_step, left::col_step, : len(high_byte_offsets)]
        for left, top, col_step, row_step in passes
    ]
    subimages = [subimage for subimage in subimages if subimage.size]
    end_offsets = np.cumsum(
        [
            len(subimage) * (1 + subimage.shape[1] * bytes_per_pixel)
            for subimage in subimages
        ]
    )
    for subimage, scanlines in zip(
        subimages,
        np.split(_inflate(compressed, int(end_offsets[-1])), end_offsets[:-1]),
    ):
        scanlines = scanlines.reshape(len(subimage), -1)
        subimage[:] = _unfilter(
            scanlines[:, 0],
            scanlines[:, 1:].reshape(len(subimage), -1, bytes_per_pixel),
        )[:, :, high_byte_offsets]
    return image


def build_chunk(kind: bytes, body: bytes) -> bytes:
    """Serialise a PNG chunk with its length prefix and CRC."""
    return (
        struct.pack(">I", len(body))
        + kind
        + body
        + struct.pack(">I", zlib.crc32(body, zlib.crc32(kind)))
    )


def read_header_and_idat(data: bytes | None) -> tuple[bytes, bytes]:
    if not data:
        raise ImageDecodeError("empty file")
    if not data.startswith(SIGNATURE):
        raise ImageDecodeError("not a PNG file")
    chunks, offset = [], len(SIGNATURE)
    while not chunks or chunks[-1][0] != b"IEND":
        end = offset + 8 + int.from_bytes(data[offset : offset + 4], "big")
        if end + 4 > len(data):
            raise ImageDecodeError(TRUNCATED_MESSAGE)
        if zlib.crc32(data[offset + 4 : end]) != int.from_bytes(
            data[end : end + 4], "big"
        ):
            raise ImageDecodeError("a checksum does not match")
        chunks.append((data[offset + 4 : offset + 8], data[offset + 8 : end]))
        offset = end + 4
    kind, header = chunks[0]
    if kind != b"IHDR" or len(header) != 13:
        raise ImageDecodeError("the header is missing")
    return header, b"".join(body for kind, body in chunks if kind == b"IDAT")


def _inflate(compressed: bytes, expected_size: int) -> np.ndarray:
    try:
        raw = zlib.decompressobj().decompress(compressed, expected_size + 1)
    except zlib.error as error:
        raise ImageDecodeError("the pixel data is corrupt") from error
    if len(raw) != expected_size:
        raise ImageDecodeError("the stated size does not fit the pixel data")
    return np.frombuffer(raw, np.uint8)


def _unfilter(filters: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Reverse the scanline filters by adding each row's predicted values to its residuals."""
    if filters.max() > _PAETH:
        raise ImageDecodeError("unknown row filter")
    return (_unfilter_by_cumsum if filters.max() <= _UP else _unfilter_by_diagonals)(
        filters, residuals
    )


def _unfilter_by_cumsum(filters: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Reverse Sub filters with a cumulative sum along each row, and Up filters with one down each run of Up rows."""
    rows = np.where(
        (filters == _LEFT)[:, None, None],
        residuals.cumsum(axis=1, dtype=np.uint8),
        residuals,
    )
    column_cumsum = rows.cumsum(axis=0, dtype=np.uint8)
    run_starts = np.maximum.accumulate(
        np.where(filters == _UP, 0, np.arange(len(filters)))
    )
    return column_cumsum - (column_cumsum - rows)[run_starts]


def _unfilter_by_diagonals(filters: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Reverse any filter type, one anti-diagonal at a time.

    Predictors use only the left, upper and upper-left pixels, so each anti-diagonal can be vectorised.
    In the flattened, zero-padded image an anti-diagonal is a strided slice.
    """
    height, width, channels = residuals.shape
    padded = np.zeros((height + 1, width + 1, channels), np.int16)
    padded[1:, 1:] = residuals
    flat = padded.reshape(-1, channels)
    for diagonal in range(height + width - 1):
        first_row = max(0, diagonal - width + 1)
        last_row = min(diagonal, height - 1)
        start, stop = diagonal + first_row * width, diagonal + last_row * width + 1
        upper_left, up, left, current = (
            flat[start + offset : stop + offset : width]
            for offset in (0, 1, width + 1, width + 2)
        )
        dist_left = abs(up - upper_left)
        dist_up = abs(left - upper_left)
        dist_upper_left = abs(left + up - 2 * upper_left)
        up_or_upper_left = np.where(dist_up <= dist_upper_left, up, upper_left)
        paeth = np.where(
            dist_left <= np.minimum(dist_up, dist_upper_left), left, up_or_upper_left
        )
        current += np.choose(
            filters[first_row : last_row + 1, None],
            [0, left, up, (left + up) >> 1, paeth],
        )
        current &= 255
    return padded[1:, 1:]
