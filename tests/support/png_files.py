"""A byte-by-byte reference PNG encoder and decoder for testing the vectorised decoder."""

import struct
import zlib
from collections.abc import Sequence
from itertools import cycle

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Adam7 interlacing pass number for each pixel of an 8x8 block.
_ADAM7 = [
    "16462646",
    "77777777",
    "56565656",
    "77777777",
    "36463646",
    "77777777",
    "56565656",
    "77777777",
]


def build_chunk(kind: bytes, body: bytes) -> bytes:
    return (
        struct.pack(">I", len(body))
        + kind
        + body
        + struct.pack(">I", zlib.crc32(kind + body))
    )


def build_png(
    width: int,
    height: int,
    scanlines: bytes,
    depth: int = 8,
    colour_type: int = 2,
    interlace: int = 0,
) -> bytes:
    """Build a PNG from filtered scanlines, with a tEXt comment and the pixel data split across two IDAT chunks."""
    header = struct.pack(">IIBBBBB", width, height, depth, colour_type, 0, 0, interlace)
    data = zlib.compress(scanlines)
    chunks = [
        (b"IHDR", header),
        (b"tEXt", b"Comment\0test"),
        (b"IDAT", data[:5]),
        (b"IDAT", data[5:]),
        (b"IEND", b""),
    ]
    return SIGNATURE + b"".join(build_chunk(*chunk) for chunk in chunks)


def encode(
    image: np.ndarray, filters: Sequence[int] = (0, 1, 2, 3, 4), interlace: bool = False
) -> bytes:
    """Encode a (height, width, 3 or 4) array as a PNG, cycling through ``filters`` across scanlines."""
    height, width, channels = image.shape
    filter_types = cycle(filters)
    scanlines = bytearray()
    for adam7_pass in "1234567" if interlace else [None]:
        prev_line = None
        for y in range(height):
            columns = [
                x for x in range(width) if adam7_pass in (None, _ADAM7[y % 8][x % 8])
            ]
            if line := image[y, columns].ravel().tolist():
                kind = next(filter_types)
                scanlines.append(kind)
                scanlines.extend(
                    (value - _predict(kind, line, prev_line, i, channels)) % 256
                    for i, value in enumerate(line)
                )
                prev_line = line
    return build_png(
        width,
        height,
        bytes(scanlines),
        colour_type=2 if channels == 3 else 6,
        interlace=interlace,
    )


def decode(data: bytes | None) -> list[tuple[int, ...]]:
    """Decode a non-interlaced PNG into (x, y, r, g, b, a) tuples. Return [] for missing, truncated or non-PNG data."""
    if (
        not data
        or not data.startswith(SIGNATURE)
        or not data.endswith(build_chunk(b"IEND", b""))
    ):
        return []
    width, height, _, colour_type = struct.unpack(">IIBB", data[16:26])
    compressed, offset = b"", 8
    while offset < len(data):
        size, kind = struct.unpack(">I4s", data[offset : offset + 8])
        compressed += data[offset + 8 : offset + 8 + size] if kind == b"IDAT" else b""
        offset += size + 12
    raw = iter(zlib.decompress(compressed))
    channels = 3 if colour_type == 2 else 4
    pixels, prev_line = [], None
    for y in range(height):
        kind, line = next(raw), []
        for i in range(width * channels):
            line.append(
                (next(raw) + _predict(kind, line, prev_line, i, channels)) % 256
            )
        pixels += [
            (x, y, *line[x * channels : (x + 1) * channels], 255)[:6]
            for x in range(width)
        ]
        prev_line = line
    return pixels


def _predict(
    kind: int, line: list[int], prev_line: list[int] | None, i: int, channels: int
) -> int:
    left = line[i - channels] if i >= channels else 0
    up = prev_line[i] if prev_line else 0
    upper_left = prev_line[i - channels] if prev_line and i >= channels else 0
    paeth = min(
        (left, up, upper_left), key=lambda value: abs(left + up - upper_left - value)
    )
    return (0, left, up, (left + up) // 2, paeth)[kind]
