"""Image filters for pixel tables with ``image_id``, ``x``, ``y`` and the channels ``r``, ``g``, ``b`` and ``a``."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions import colours
from tallyloom.kernels import tiles
from tallyloom.kernels.arrays import from_rows, to_rows

CHANNELS = ("r", "g", "b", "a")
BLUR_RADIUS = 3

TILE_SIZE = 128
TILE_KEY = ("image_id", "tile_x", "tile_y")


def channel_columns() -> dict[str, Column]:
    return {name: F.col(name) for name in CHANNELS}


def unpack_channels(
    pixels: DataFrame, packed_col: str = "argb", layout: str = "argb"
) -> DataFrame:
    """Replace a packed pixel column with its four channel columns."""
    unpacked = colours.unpack(F.col(packed_col), layout)
    return pixels.withColumns({name: unpacked[name] for name in CHANNELS}).drop(
        packed_col
    )


def scaled_channels(factor: float) -> dict[str, Column]:
    """Return the channel columns with red, green and blue multiplied by ``factor``, truncated and clamped."""
    scaled = {
        name: colours.from_intensity(colours.to_intensity(F.col(name)) * factor)
        for name in "rgb"
    }
    return channel_columns() | scaled


def box_blur(
    pixels: DataFrame, radius: int = BLUR_RADIUS, tile: int = TILE_SIZE
) -> DataFrame:
    """Replace each channel with its truncated mean over the pixels within ``radius`` in both x and y.

    Missing pixels, whether outside the image or inside it, are excluded from the mean and are not filled in.
    """
    if radius < 0:
        raise ValueError("radius must not be negative")
    # Scale the tile size with the radius so that no pixel is replicated to more than four tiles.
    tiling = Tiling(max(tile, 2 * radius), border=radius)
    tile_size = tiling.side

    @F.arrow_udf("array<bigint>")
    def blur_tiles(batch: pa.Array) -> pa.Array:
        return from_rows(
            [tiles.blur(packed, radius, tile_size) for packed in to_rows(batch)]
        )

    return tiling.to_pixels(
        tiling.to_tiles(pixels).withColumn("pixels", blur_tiles("pixels"))
    )


@dataclass(frozen=True)
class Tiling:
    """Splits images into square tiles to distribute large images across tasks and bound the group size.

    Each tile also includes a halo: copies of the pixels within ``border`` of it. The grid starts ``border``
    pixels before the origin, so a small image does not create neighbouring tiles that hold only halo pixels.
    """

    side: int = TILE_SIZE
    border: int = 0

    def __post_init__(self):
        if self.side + 2 * self.border > tiles.MAX_SIDE:
            raise ValueError(
                f"a tile with its border must not be wider than {tiles.MAX_SIDE} pixels"
            )

    def to_tiles(self, pixels: DataFrame) -> DataFrame:
        """Group pixels into one row per tile, with its key and packed ``pixels``. This is the only shuffle."""
        coordinate_bits = []
        for axis, shift in (("x", tiles.X_SHIFT), ("y", tiles.Y_SHIFT)):
            range_start = F.col(axis).cast("bigint")
            range_end = range_start + 2 * self.border
            tile_indices = F.sequence(
                F.floor(range_start / self.side), F.floor(range_end / self.side)
            )
            pixels = pixels.withColumn(f"tile_{axis}", F.explode(tile_indices))
            coordinate_bits.append(
                F.shiftleft(range_end - F.col(f"tile_{axis}") * self.side, shift)
            )
        packed = sum(coordinate_bits, colours.pack_pixel(channel_columns(), "rgba"))
        return pixels.groupBy(*TILE_KEY).agg(F.collect_list(packed).alias("pixels"))

    def to_pixels(self, tiled: DataFrame) -> DataFrame:
        """Explode tiles back into a pixel table, keeping any extra columns. Tiles must not contain halo pixels."""
        packed = F.col("packed")

        def decode_coordinate(axis: str, shift: int) -> Column:
            tile_offset = F.shiftright(packed, shift).bitwiseAND(tiles.MAX_SIDE - 1)
            return (
                (F.col(f"tile_{axis}") * self.side + tile_offset - 2 * self.border)
                .cast("int")
                .alias(axis)
            )

        extra_cols = [
            name for name in tiled.columns if name not in (*TILE_KEY, "pixels")
        ]
        exploded = tiled.withColumn("packed", F.explode("pixels"))
        exploded = exploded.select(
            "image_id",
            decode_coordinate("x", tiles.X_SHIFT),
            decode_coordinate("y", tiles.Y_SHIFT),
            packed,
            *extra_cols,
        )
        return unpack_channels(exploded, "packed", "rgba").select(
            "image_id", "x", "y", *CHANNELS, *extra_cols
        )
