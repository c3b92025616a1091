"""Read images as pixel tables with ``image_id``, ``x``, ``y`` and the channels ``r``, ``g``, ``b`` and ``a``.

JPEG, GIF, BMP and indexed PNG files are decoded in the JVM by Spark's image source. It only reads files, and skips
names like ``_DSC0001.JPG``, so tasks first validate each image and stage it in the shared folder under its id. Other
PNG files are decoded in the task that reads them, because the image source would lose the alpha channel and the high
bytes of greyscale images.
"""

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.errors import InputError
from tallyloom.frames import arrow_schema, with_columns_no_pushdown
from tallyloom.functions import colours
from tallyloom.functions.numeric import int_div
from tallyloom.kernels import picture_files, png
from tallyloom.operators.raster import CHANNELS, unpack_channels
from tallyloom.operators.skew import Measured, lookup_join
from tallyloom.sources.quarantine import Parsed, rejects, build_reject_columns
from tallyloom.sources.raw_files import read_whole_files
from tallyloom.sources.tables import is_table, read_table
from tallyloom.storage.files import TaskFolder
from tallyloom.storage.scratch import (
    checkpoint,
    checkpoint_and_aggregate,
    new_scratch_path,
)

PIXEL_COLUMNS = ("image_id", "x", "y", *CHANNELS)

# Decoded pixels are shuffled in runs of at most this size, so that exploding a large image is spread across tasks.
_PIXELS_PER_RUN = 1 << 16

# A file yields runs of packed pixels, a reject reason with its bytes, or neither if it is staged for the image source.
_RUNS_SCHEMA = "image_id bigint, width int, start bigint, rgba array<int>, reason string, file_bytes binary"


class _FirstPassResult(NamedTuple):
    """Pixel ``runs`` and rejects from the Python decoder, plus the ``images`` staged for Spark's image source, if any."""

    runs: DataFrame
    images: DataFrame | None


def read_images(spark: SparkSession, path: str) -> Parsed:
    """Read pixels from a stored pixel table, or else decode the files returned by ``read_image_files``."""
    if is_pixel_table(spark, path):
        return Parsed(
            read_pixel_table(spark, path).select(
                "*",
                *build_reject_columns(
                    "image_id", _typed_null("string"), _typed_null("binary")
                ),
            )
        )
    return decode_images(read_image_files(spark, path))


def is_pixel_table(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a Parquet table without a ``file_bytes`` column."""
    return (
        is_table(spark, path) and "file_bytes" not in spark.read.parquet(path).columns
    )


def read_pixel_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``PIXEL_COLUMNS`` from a Parquet table with either four channel columns or a packed ``argb`` column."""
    if not is_table(spark, path):
        raise InputError(f"no input found at {path}")
    table = spark.read.parquet(path)
    pixels = unpack_channels(table) if "argb" in table.columns else table
    if missing := [name for name in PIXEL_COLUMNS if name not in pixels.columns]:
        raise InputError(f"the pixel table at {path} lacks {', '.join(missing)}")
    return pixels.select(*PIXEL_COLUMNS)


def read_image_files(spark: SparkSession, path: str) -> DataFrame:
    """Read image files from a table or a folder. Files in a folder are numbered from 1 in name order."""
    if is_table(spark, path):
        return read_table(spark, path, "image_files")
    return read_whole_files(spark, path).toDF("image_id", "file_name", "file_bytes")


def decode_images(files: DataFrame) -> Parsed:
    """Decode each complete JPEG, GIF, BMP or PNG file into pixels, regardless of its name. Files are decoded once.

    Channels hold the stored values truncated to 8 bits, without alpha premultiplication or colour correction. Greyscale
    values are copied to ``r``, ``g`` and ``b``, and ``a`` defaults to 255. Animations yield only their first frame, and
    EXIF orientation is ignored. Any other file is rejected with a reason.
    """
    runs, images = _run_first_pass(files)
    exploded = runs.select("*", F.posexplode_outer("rgba").alias("offset", "packed"))
    reject_cols = build_reject_columns("image_id", F.col("reason"), F.col("file_bytes"))
    records = exploded.select(
        *_pixel_columns(colours.unpack(F.col("packed"), "rgba")), *reject_cols
    )
    if images is not None:
        image_runs = checkpoint(
            _split_into_runs(images).hint("rebalance", "image_id", "start")
        )
        for jvm_records in (
            _explode_pixels(image_runs),
            _get_decode_rejects(files, image_runs),
        ):
            records = records.unionByName(jvm_records, allowMissingColumns=True)
    return Parsed(records)


def undecodable_files(files: DataFrame) -> DataFrame:
    """Return the same rejects as ``decode_images`` without retaining any pixels."""
    runs, images = _run_first_pass(files, keep_pixels=False)
    rejected = rejects(runs, "image_id", F.col("reason"), F.col("file_bytes"))
    return (
        rejected
        if images is None
        else rejected.union(_get_decode_rejects(files, images))
    )


def _run_first_pass(files: DataFrame, keep_pixels: bool = True) -> _FirstPassResult:
    spark = files.sparkSession
    staging_path = new_scratch_path(spark, "pictures")
    runs = _decode_to_runs(files, TaskFolder.at(spark, staging_path))
    runs = (
        runs.hint("rebalance", "image_id", "start")
        if keep_pixels
        else runs.filter(F.col("rgba").isNull())
    )
    is_staged = F.col("rgba").isNull() & F.col("reason").isNull()
    runs, n_staged = checkpoint_and_aggregate(runs, F.count_if(is_staged))
    if not n_staged:
        return _FirstPassResult(runs, None)
    image_id = (
        F.substring_index("image.origin", "/", -1).cast("bigint").alias("image_id")
    )
    return _FirstPassResult(
        runs.filter(~is_staged),
        spark.read.load(staging_path, "image").select(image_id, "image.*"),
    )


def _decode_to_runs(files: DataFrame, staging_folder: TaskFolder) -> DataFrame:
    schema = arrow_schema(_RUNS_SCHEMA)

    def decode_or_stage(image_id: int, file_bytes: bytes | None) -> list[dict]:
        try:
            if file_bytes and not png.is_supported_png(file_bytes):
                staging_folder.write(
                    str(image_id), [picture_files.sanitize_image(file_bytes)]
                )
                return [{"image_id": image_id}]
            image = png.decode(file_bytes)
        except png.ImageDecodeError as error:
            return [
                {"image_id": image_id, "reason": str(error), "file_bytes": file_bytes}
            ]
        packed = image.view(">i4").astype("int32").ravel()
        return [
            {
                "image_id": image_id,
                "width": image.shape[1],
                "start": start,
                "rgba": packed[start : start + _PIXELS_PER_RUN],
            }
            for start in range(0, len(packed), _PIXELS_PER_RUN)
        ]

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, buffered_size = [], 0
        for batch in batches:
            for image_id, file_bytes in zip(batch["image_id"], batch["file_bytes"]):
                for run in decode_or_stage(image_id.as_py(), file_bytes.as_py()):
                    runs.append(run)
                    buffered_size += (
                        len(run.get("rgba", ())) + len(run.get("file_bytes") or b"") + 1
                    )
                    if buffered_size >= _PIXELS_PER_RUN:
                        yield pa.RecordBatch.from_pylist(runs, schema)
                        runs, buffered_size = [], 0
        yield pa.RecordBatch.from_pylist(runs, schema)

    return files.select("image_id", "file_bytes").mapInArrow(
        decode_batches, _RUNS_SCHEMA
    )


def _split_into_runs(images: DataFrame) -> DataFrame:
    """Split the ``data`` of each image source row into runs. An undecodable file (width -1) yields a single run."""
    starts = F.sequence(
        F.lit(0), F.col("width") * F.col("height") - 1, F.lit(_PIXELS_PER_RUN)
    )
    data = F.substring(
        "data",
        F.col("start") * F.col("nChannels") + 1,
        _PIXELS_PER_RUN * F.col("nChannels"),
    ).alias("data")
    return images.withColumn("start", F.explode(starts)).select(
        "image_id", "width", "nChannels", "start", data
    )


def _explode_pixels(runs: DataFrame) -> DataFrame:
    """Explode runs into one row per pixel. Each input pixel is a single greyscale byte, BGR or BGRA."""
    n_channels = F.col("nChannels")
    offsets = F.explode(
        F.sequence(F.lit(0), int_div(F.length("data"), n_channels).cast("int") - 1)
    )
    pixel_bytes = F.substring("data", F.col("offset") * n_channels + 1, n_channels)
    bgra = F.rpad(
        F.when(
            n_channels == 1, F.concat(pixel_bytes, pixel_bytes, pixel_bytes)
        ).otherwise(pixel_bytes),
        4,
        F.lit(b"\xff"),
    )
    exploded = runs.filter(F.col("width") > 0).withColumn("offset", offsets)
    packed = with_columns_no_pushdown(
        exploded, packed=F.conv(F.hex(bgra), 16, 10).cast("bigint")
    )
    return packed.select(_pixel_columns(colours.unpack(F.col("packed"), "bgra")))


def _get_decode_rejects(files: DataFrame, images: DataFrame) -> DataFrame:
    failed_files = lookup_join(
        files,
        Measured.of(images.filter(F.col("width") < 0).select("image_id")),
        ["image_id"],
    )
    return rejects(
        failed_files,
        "image_id",
        "the pixel data is corrupt or of an unsupported kind",
        F.col("file_bytes"),
    )


def _pixel_columns(channels: dict[str, Column]) -> list[Column]:
    pixel_index = F.col("start") + F.col("offset")
    width = F.col("width")
    columns = {
        "image_id": F.col("image_id"),
        "x": (pixel_index % width).cast("int"),
        "y": int_div(pixel_index, width).cast("int"),
    }
    return [(columns | channels)[name].alias(name) for name in PIXEL_COLUMNS]


def _typed_null(kind: str) -> Column:
    return F.lit(None).cast(kind)
