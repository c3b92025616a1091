"""Batch image-processing jobs. Filtered images are stored as pixel tables, which can be exported to image files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.kernels.lloyd import StopRule
from tallyloom.operators import palettes, raster, sets
from tallyloom.operators.palette_seeds import (
    SEEDING_STRATEGIES,
    density_seeds,
    lattice_colours,
)
from tallyloom.operators.skew import Measured, lookup_join
from tallyloom.sinks.pictures import MAX_SIDE, compute_image_sizes, write_images
from tallyloom.sources.images import (
    PIXEL_COLUMNS,
    decode_images,
    is_pixel_table,
    read_image_files,
    read_images,
    read_pixel_table,
)
from tallyloom.sources.quarantine import rejects, write_quarantine
from tallyloom.storage.files import join_path
from tallyloom.storage.models import cluster_table
from tallyloom.storage.tables import write_table

DEFAULT_STOP_RULE = StopRule(max_rounds=5)

# Even a blank image of this area produces a 4 GB file.
MAX_PICTURE_AREA = 10**12


def blur_pictures(
    spark: SparkSession, source: str, output: str, radius: int = raster.BLUR_RADIUS
) -> DataFrame:
    """Apply a square box blur to each image from files or a pixel table. Writes ``quarantine`` and ``blurred``."""
    return write_table(
        raster.box_blur(read_images(spark, source).quarantine_in(output), radius),
        output,
        "blurred",
    )


def reduce_palettes(
    spark: SparkSession,
    source: str,
    output: str,
    colours: int = palettes.PALETTE_SIZE,
    seeding: str = "density",
    stop: StopRule = palettes.UNTIL_STILL,
) -> DataFrame:
    """Quantize each image from files or a pixel table to its own colour palette.

    ``seeding`` is density, strided or lattice. Writes ``palettes``, ``recoloured`` and ``quarantine``, which
    also lists images for which no seed colours were found.
    """
    if seeding not in SEEDING_STRATEGIES:
        raise ValueError(f"seeding must be one of {', '.join(SEEDING_STRATEGIES)}")
    if is_pixel_table(spark, source):
        decoded = read_images(spark, source)
        files = decoded.accepted.select(
            "image_id", F.lit(None).alias("file_name")
        ).distinct()
    else:
        files = read_image_files(spark, source)
        decoded = decode_images(files)
    pixels = decoded.accepted
    undecodable = decoded.rejected
    fitted = write_table(
        palettes.fit_palettes(
            pixels, SEEDING_STRATEGIES[seeding](pixels, colours), stop
        ),
        output,
        "palettes",
    )

    processed_ids = (
        fitted.select("image_id").union(undecodable.select("record_id")).distinct()
    )
    unseeded = files.select("image_id", "file_name").join(
        processed_ids, "image_id", "left_anti"
    )
    unseeded_rejects = rejects(
        unseeded,
        "image_id",
        "no colour cell is dense enough for a seed",
        F.col("file_name"),
    )
    write_quarantine(undecodable.unionByName(unseeded_rejects), output)
    return write_table(palettes.apply_palettes(pixels, fitted), output, "recoloured")


def share_palette(
    spark: SparkSession,
    source: str,
    output: str,
    colours: int = palettes.PALETTE_SIZE,
    stop: StopRule = DEFAULT_STOP_RULE,
) -> DataFrame:
    """Quantize all images in a pixel table to one shared palette. Writes ``palette`` and ``recoloured``."""
    pixels = read_pixel_table(spark, source)
    palette = palettes.fit_shared_palette(pixels, lattice_colours(colours), stop)
    write_table(cluster_table(spark, palette, "rgb").coalesce(1), output, "palette")
    return write_table(
        palettes.apply_shared_palette(pixels, palette), output, "recoloured"
    )


def choose_seed_colours(
    spark: SparkSession, source: str, output: str, colours: int = palettes.PALETTE_SIZE
) -> DataFrame:
    """Select representative seed colours for each image in a pixel table.

    Writes ``seeds``, and ``seedless`` with the images whose colour distribution is too sparse to yield any seeds.
    """
    pixels = read_pixel_table(spark, source)
    seeds = write_table(density_seeds(pixels, colours), output, "seeds")
    write_table(
        sets.difference(pixels.select("image_id"), seeds.select("image_id")),
        output,
        "seedless",
    )
    return seeds


def export_pictures(
    spark: SparkSession, source: str, output: str, max_area: int = MAX_PICTURE_AREA
) -> DataFrame:
    """Export each image in a pixel table losslessly as the PNG file ``pictures/<image_id>.png``.

    An image extends from the origin to its maximum coordinates, and missing pixels are 0 in all channels. Writes
    ``exported``, which lists the files, and ``quarantine`` with the pixels that cannot be exported: those with a null,
    a negative position or an out-of-range channel, and those of images whose coordinates imply an area above
    ``max_area``. A rerun overwrites the files of its own images and leaves other files in the folder unchanged.
    """
    raw_pixels = read_pixel_table(spark, source)
    row_json = F.to_json(F.struct(*PIXEL_COLUMNS))
    reject_reason = (
        F.when(F.greatest(*map(F.isnull, PIXEL_COLUMNS)), "a value is missing")
        .when(F.least("x", "y") < 0, "negative position")
        .when(
            (F.least(*raster.CHANNELS) < 0) | (F.greatest(*raster.CHANNELS) > 255),
            "a channel is out of range",
        )
    )
    pixels = raw_pixels.filter(reject_reason.isNull())
    sizes = Measured.of(compute_image_sizes(pixels))
    is_valid_size = (F.greatest("width", "height") <= MAX_SIDE) & (
        F.col("width") <= max_area / F.col("height")
    )

    oversized = lookup_join(
        pixels, Measured.of(sizes.rows.filter(~is_valid_size)), ["image_id"]
    )
    rejected = rejects(raw_pixels, "image_id", reject_reason, row_json).union(
        rejects(oversized, "image_id", "the picture is too large", row_json)
    )
    write_quarantine(rejected, output)
    exported = write_images(
        pixels,
        sizes.reduced_to(sizes.rows.filter(is_valid_size)),
        join_path(output, "pictures"),
    )
    return write_table(exported, output, "exported")
