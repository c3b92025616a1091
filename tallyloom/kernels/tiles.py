"""Operations on a single image tile. Each pixel is packed into a 64-bit integer: tile-local x and y, then RGBA."""

import numpy as np

from tallyloom.kernels.lloyd import find_nearest_centroids

X_SHIFT, Y_SHIFT = 48, 32
MAX_SIDE = 1 << 15

_PIXEL = np.dtype([("abgr", "u1", 4), ("y", "<u2"), ("x", "<u2")])


def blur(packed: np.ndarray, radius: int, tile_size: int) -> np.ndarray:
    """Box-blur a tile. The input includes a halo ``radius`` pixels wide, which is dropped from the output.

    A summed-area table (Crow, 1984) makes the cost independent of the radius.
    """
    pixels = packed.view(_PIXEL)
    x = pixels["x"].astype(np.intp)
    y = pixels["y"].astype(np.intp)
    sums = np.zeros((y.max() + radius + 2, x.max() + radius + 2, 5), np.int64)
    sums[y + 1, x + 1, :4] = pixels["abgr"]
    sums[y + 1, x + 1, 4] = 1
    sums = sums.cumsum(axis=0).cumsum(axis=1)

    is_interior = (np.minimum(x, y) >= radius) & (np.maximum(x, y) < radius + tile_size)
    left = x[is_interior] - radius
    top = y[is_interior] - radius
    right = left + 2 * radius + 1
    bottom = top + 2 * radius + 1
    box_sums = (
        sums[bottom, right] - sums[top, right] - sums[bottom, left] + sums[top, left]
    )
    blurred = pixels[is_interior]
    blurred["abgr"] = box_sums[:, :4] // box_sums[:, 4:]
    return blurred.view(np.int64)


def apply_palette(packed: np.ndarray, palette: np.ndarray) -> np.ndarray:
    """Quantise each pixel to its nearest palette colour and make it opaque.

    Palette entries are (r, g, b) / 256 and are truncated when scaled back to 8 bits.
    """
    pixels = packed.view(_PIXEL).copy()
    rgb = pixels["abgr"][:, :0:-1]
    labels, _ = find_nearest_centroids(rgb / 256, palette)
    rgb[:] = (palette * 256).astype(np.uint8)[labels]
    pixels["abgr"][:, 0] = 255
    return pixels.view(np.int64)
