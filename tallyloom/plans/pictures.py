"""Image queries: channel packing, blur, palette quantization and export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.colours import pack_pixel
from tallyloom.jobs.pictures import (
    blur_pictures,
    choose_seed_colours,
    export_pictures,
    reduce_palettes,
    share_palette,
)
from tallyloom.kernels.lloyd import StopRule
from tallyloom.operators import palette_seeds, palettes, raster
from tallyloom.operators.palettes import PALETTE_SIZE
from tallyloom.operators.skew import Measured, lookup_join
from tallyloom.sources.tables import load, table_path
from tallyloom.storage.scratch import new_scratch_path


def image_blur_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each image file and apply a box blur of radius 3."""
    return blur_pictures(
        spark, table_path(data_dir, "image_files"), new_scratch_path(spark, "blur")
    )


def image_palette_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each image file and quantize it to its own 32-colour palette."""
    return reduce_palettes(
        spark, table_path(data_dir, "image_files"), new_scratch_path(spark, "palettes")
    )


def picture_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each image in the pixel table as a PNG and return its dimensions and hex-encoded file contents."""
    output_dir = new_scratch_path(spark, "export")
    exported = export_pictures(spark, table_path(data_dir, "pixels"), output_dir)
    png_files = spark.read.load(
        output_dir, "binaryFile", pathGlobFilter="*.png", recursiveFileLookup=True
    )
    contents = png_files.select(
        "_metadata.file_name", F.lower(F.hex("content")).alias("png_hex")
    )
    joined = lookup_join(contents, Measured.of(exported), ["file_name"])
    return joined.select("image_id", "width", "height", "n_pixels", "png_hex")


def pixel_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pixel's channels, also repacked as RGBA and as ARGB brightened by 25%."""
    rgba = pack_pixel(raster.channel_columns(), "rgba")
    return _load_pixels(spark, data_dir).withColumns(
        {"rgba": rgba, "brighter_argb": pack_pixel(raster.scaled_channels(1.25))}
    )


def box_blur(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a box blur of radius 3 to the pixel table."""
    return raster.box_blur(_load_pixels(spark, data_dir))


def sample_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 32 seed colours per image by colour density. Images without seeds are written to ``seedless``."""
    return choose_seed_colours(
        spark, table_path(data_dir, "pixels"), new_scratch_path(spark, "seed-colours")
    )


def quantize_palette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize all pixels to one persisted palette, fitted in five iterations from lattice seeds."""
    return share_palette(
        spark, table_path(data_dir, "pixels"), new_scratch_path(spark, "shared-palette")
    )


def palette_fit_snr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each image's palette until its signal-to-noise ratio reaches 40, for at most 50 iterations."""
    pixels = _load_pixels(spark, data_dir)
    seeds = palette_seeds.strided_seeds(pixels, PALETTE_SIZE)
    return palettes.fit_palettes(pixels, seeds, StopRule(snr=40.0, max_rounds=50))


def _load_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    return raster.unpack_channels(load(spark, data_dir, "pixels"))
