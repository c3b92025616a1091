"""Structural validation of JPEG, GIF, BMP and PNG files before Spark's image data source decodes them.

The data source rejects files without giving a reason, pads truncated images with grey, and fails the whole
job on an oversized image.
"""

import re
import struct

from tallyloom.kernels import png
from tallyloom.kernels.png import TRUNCATED_MESSAGE, ImageDecodeError

# The image data source requires a decoded image to be under 10^9 bytes, at up to four bytes per pixel.
MAX_PIXELS = 10**9 // 4 - 1

# JPEG start-of-frame (holds the dimensions), start-of-scan and end-of-image markers, and the ICC profile identifier.
_FRAME_MARKERS = frozenset(range(0xC0, 0xD0)) - {0xC4, 0xC8, 0xCC}
_SCAN_MARKER = 0xDA
_JPEG_END = b"\xff\xd9"
_ICC_PROFILE_TAG = b"ICC_PROFILE\0"
_NEXT_MARKER = re.compile(rb"\xff[^\x00\xff]")

# GIF image separator and extension introducer bytes. Any other byte is treated as the end of the file.
_GIF_FRAME, _GIF_EXTENSION = b",!"

# Sizes of the known BMP DIB header versions.
_BMP_HEADER_SIZES = (12, 40, 52, 56, 64, 108, 124)


def sanitize_image(data: bytes) -> bytes:
    """Validate an image file and strip any JPEG colour profile, which would alter the stored pixel values.

    Raises ``ImageDecodeError`` if the file is unsupported, malformed, truncated or too large.
    """
    try:
        if data.startswith(b"\xff\xd8\xff"):
            data, n_pixels = _scan_jpeg(data)
        elif data.startswith((b"GIF87a", b"GIF89a")):
            n_pixels = _count_gif_pixels(data)
        elif (
            data.startswith(b"BM")
            and int.from_bytes(data[14:18], "little") in _BMP_HEADER_SIZES
        ):
            n_pixels = _count_bmp_pixels(data)
        elif data.startswith(png.SIGNATURE):
            width, height = struct.unpack_from(">II", png.read_header_and_idat(data)[0])
            n_pixels = width * height
        else:
            raise ImageDecodeError("not a JPEG, GIF, BMP or PNG file")
    except (IndexError, struct.error) as error:
        raise ImageDecodeError(TRUNCATED_MESSAGE) from error
    if n_pixels > MAX_PIXELS:
        raise ImageDecodeError(f"more than {MAX_PIXELS} pixels")
    return data


def _scan_jpeg(data: bytes) -> tuple[bytes, int]:
    """Return the JPEG without its ICC profile, and its pixel count.

    Segments are skipped by length so that an embedded thumbnail's end marker is not mistaken for the end of the file.
    """
    segments, n_pixels, offset = [data[:2]], 0, 2
    while (marker := _NEXT_MARKER.search(data, offset)) and marker[0][
        1
    ] != _SCAN_MARKER:
        offset = marker.end() + struct.unpack_from(">H", data, marker.end())[0]
        if marker[0][1] in _FRAME_MARKERS:
            height, width = struct.unpack_from(">3xHH", data, marker.end())
            n_pixels = width * height
        if not data.startswith(_ICC_PROFILE_TAG, marker.end() + 2):
            segments.append(data[marker.start() : offset])
    if not marker or data.find(_JPEG_END, marker.end()) < 0:
        raise ImageDecodeError(TRUNCATED_MESSAGE)
    return b"".join([*segments, data[marker.start() :]]), n_pixels


def _count_gif_pixels(data: bytes) -> int:
    """Return the pixel count of the first frame, which is the only one decoded."""

    def palette_bytes(flags: int) -> int:
        return 6 << (flags & 7) if flags & 0x80 else 0

    frame_sizes = []
    offset = 13 + palette_bytes(data[10])
    while data[offset] in (_GIF_FRAME, _GIF_EXTENSION):
        if data[offset] == _GIF_FRAME:
            width, height, flags = struct.unpack_from("<5xHHB", data, offset)
            frame_sizes.append(width * height)
            offset += 9 + palette_bytes(flags)
        offset += 2
        while data[offset]:
            offset += 1 + data[offset]
        offset += 1
    return sum(frame_sizes[:1])


def _count_bmp_pixels(data: bytes) -> int:
    file_size, header_size = struct.unpack_from("<2xI8xI", data)
    if len(data) < file_size:
        raise ImageDecodeError(TRUNCATED_MESSAGE)
    width, height = struct.unpack_from(
        "<HH" if header_size == min(_BMP_HEADER_SIZES) else "<ii", data, 18
    )
    return abs(width * height)
