"""Colour quantization of images using k-means on their (r, g, b) / 256 values.

Palettes are fitted on colour histograms rather than raw pixels. A histogram has at most 2^24 rows regardless of the
pixel count, and gives exactly the same centroids because sums of multiples of 1/256 have no rounding error.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyloom.frames import arrow_schema, union_all
from tallyloom.functions import colours
from tallyloom.kernels import tiles
from tallyloom.kernels.arrays import from_rows, to_matrix, to_rows
from tallyloom.kernels.lloyd import (
    Progress,
    StopRule,
    Totals,
    run_iterations,
    squared_shifts,
)
from tallyloom.operators import kmeans
from tallyloom.operators.raster import TILE_KEY, Tiling
from tallyloom.operators.skew import Measured, lookup_join
from tallyloom.settings import COLOURS_PER_TASK, SHUFFLE_PARTITIONS
from tallyloom.storage.scratch import checkpoint

# Default number of colours, and the convergence tolerance on each centroid's squared shift.
PALETTE_SIZE = 32
UNTIL_STILL = StopRule(every_shift=0.001)

PALETTE_SCHEMA = "image_id bigint, cluster_id int, r double, g double, b double, rounds int, snr double"

# Fit state of a large image. Centroids are flattened arrays, and ``snr`` is null until the fit has finished.
_FIT_SCHEMA = "image_id bigint, rounds int, previous array<double>, centres array<double>, snr double"


def fit_shared_palette(
    pixels: DataFrame, seed_colours: list[tuple[int, int, int]], rule: StopRule
) -> np.ndarray:
    """Fit a single palette across all images and return it as a matrix of intensities."""
    initial_state = Progress(np.array(seed_colours) / colours.CHANNEL_LEVELS)
    return kmeans.fit(
        checkpoint(_colour_histogram(pixels)), initial_state, rule, "n_pixels"
    )[0].centres


def apply_shared_palette(pixels: DataFrame, palette: np.ndarray) -> DataFrame:
    """Assign each pixel the ``cluster_id`` and the opaque, truncated colour of its nearest palette entry."""
    assigned_df = kmeans.assign(
        pixels.select("image_id", "x", "y", _intensity_features()), palette
    )
    entry = F.lit(palette.tolist())[F.col("cluster_id")]
    channels = [
        colours.from_intensity(entry[i]).alias(name) for i, name in enumerate("rgb")
    ]
    return assigned_df.select(
        "image_id",
        "x",
        "y",
        "cluster_id",
        *channels,
        F.lit(colours.CHANNEL_LEVELS - 1).alias("a"),
    )


def fit_palettes(pixels: DataFrame, seeds: DataFrame, rule: StopRule) -> DataFrame:
    """Fit a palette for each image that has seeds, returning its intensities, ``rounds`` and final ``snr``.

    Images are fitted in parallel, each in the task that holds its histogram, so thousands of images with different
    iteration counts run in a single stage. Histograms with too many colours for one task are split into slices.
    """
    histograms = checkpoint(_colour_histogram(pixels, "image_id"))
    max_colours = max(1, COLOURS_PER_TASK.of(pixels.sparkSession))
    seeds = seeds.select("image_id", "seed_no", _intensity_features())
    slice_counts = histograms.groupBy("image_id").agg(
        F.ceil(F.count("*") / max_colours).alias("slices")
    )
    large_images = Measured.of(slice_counts.filter(F.col("slices") > 1))
    if not large_images.size_bytes:
        return _fit_per_image(histograms, seeds, rule)

    inputs = (histograms, checkpoint(seeds))
    small_fits = _fit_per_image(
        *(lookup_join(df, large_images, ["image_id"], "left_anti") for df in inputs),
        rule,
    )
    return small_fits.unionByName(
        _fit_distributed(
            *(lookup_join(df, large_images, ["image_id"]) for df in inputs), rule
        )
    )


def apply_palettes(pixels: DataFrame, palettes: DataFrame) -> DataFrame:
    """Map each pixel to an opaque, truncated colour from its image's palette, and add the palette's ``rounds``.

    Each palette is replicated to its image's tiles, so no task needs a whole image. Images without a
    palette are dropped.
    """

    @F.arrow_udf("array<bigint>")
    def quantize_tiles(tile_batch: pa.Array, palette_batch: pa.Array) -> pa.Array:
        pairs = zip(to_rows(tile_batch), to_rows(palette_batch))
        return from_rows(
            [
                tiles.apply_palette(packed, palette.reshape(-1, 3))
                for packed, palette in pairs
            ]
        )

    sorted_entries = F.sort_array(
        F.collect_list(F.struct("cluster_id", F.array(*"rgb").alias("colour")))
    )
    image_palettes = palettes.groupBy("image_id", "rounds").agg(
        F.flatten(sorted_entries["colour"]).alias("entries")
    )
    tiling = Tiling()
    tiles_df = tiling.to_tiles(pixels)
    # Force sort-merge joins: Spark underestimates the size of decoded pixels and packed tiles and might broadcast them.
    tile_palettes = (
        tiles_df.select(*TILE_KEY)
        .join(image_palettes.hint("merge"), "image_id")
        .hint("merge")
    )
    quantized_df = tiles_df.join(tile_palettes, list(TILE_KEY)).withColumn(
        "pixels", quantize_tiles("pixels", "entries")
    )
    return tiling.to_pixels(quantized_df.drop("entries"))


def _fit_per_image(
    histograms: DataFrame, seeds: DataFrame, rule: StopRule
) -> DataFrame:
    def fit_image(histogram: pa.Table, seed_rows: pa.Table) -> pa.Table:
        if not histogram.num_rows or not seed_rows.num_rows:
            return pa.table({})
        totals_fn = partial(
            Totals.of,
            to_matrix(histogram["features"], 3),
            histogram["n_pixels"].to_numpy(),
        )
        initial_state = Progress(to_matrix(seed_rows.sort_by("seed_no")["features"], 3))
        return _build_palette_table(
            histogram["image_id"][0].as_py(),
            *run_iterations(totals_fn, initial_state, rule),
        )

    def group_by_image(df: DataFrame) -> GroupedData:
        # Fresh column ids allow cogrouping two DataFrames with shared lineage. A fixed partition count stops
        # AQE from coalescing partitions by size in bytes, which is a poor proxy for their compute cost.
        n_partitions = SHUFFLE_PARTITIONS.of(df.sparkSession)
        return (
            df.toDF(*df.columns)
            .repartition(n_partitions, "image_id")
            .groupBy("image_id")
        )

    return (
        group_by_image(histograms)
        .cogroup(group_by_image(seeds))
        .applyInArrow(fit_image, PALETTE_SCHEMA)
    )


def _fit_distributed(
    histograms: DataFrame, seeds: DataFrame, rule: StopRule
) -> DataFrame:
    """Fit all large images together, using one job per iteration to aggregate every slice and update every palette."""

    @F.arrow_udf("array<double>")
    def compute_totals(slice_colours: pa.Array, slice_centres: pa.Array) -> pa.Array:
        matrices = (flat.reshape(-1, 4) for flat in to_rows(slice_colours))
        pairs = zip(matrices, to_rows(slice_centres))
        totals = (
            Totals.of(matrix[:, :3], matrix[:, 3], centres.reshape(-1, 3))
            for matrix, centres in pairs
        )
        return pa.array(
            [np.column_stack(sums).ravel() for sums in totals], pa.list_(pa.float64())
        )

    def update_state(slices: pa.Table) -> pa.Table:
        state = slices.drop_columns("totals").to_pylist()[0]
        centres, previous = (
            np.reshape(state[name], (-1, 3)) for name in ("centres", "previous")
        )
        sums = reduce(np.add, to_rows(slices["totals"])).reshape(len(centres), -1)
        totals = Totals(*sums[:, :-3].T, position=sums[:, -3:])
        if (
            state["rounds"] >= rule.max_rounds
            or state["rounds"]
            and rule.is_met(squared_shifts(previous, centres), totals)
        ):
            state["snr"] = totals.snr
        else:
            state |= {
                "rounds": state["rounds"] + 1,
                "previous": state["centres"],
                "centres": totals.means(centres).ravel(),
            }
        return pa.Table.from_pylist([state], schema)

    schema = arrow_schema(_FIT_SCHEMA)
    is_running = F.col("snr").isNull()
    features_with_weight = F.array_append("features", F.col("n_pixels").cast("double"))
    by_slice = histograms.groupBy("image_id", F.pmod(F.xxhash64("features"), "slices"))
    blocks = checkpoint(
        by_slice.agg(F.flatten(F.collect_list(features_with_weight)).alias("colours"))
    )
    seed_centres = F.flatten(
        F.sort_array(F.collect_list(F.struct("seed_no", "features")))["features"]
    )
    initial_states = seeds.groupBy("image_id").agg(
        F.lit(0), seed_centres, seed_centres, F.lit(None).cast("double")
    )
    states = Measured.of(initial_states.toDF(*schema.names))
    finished = [states.rows.filter(~is_running)]
    while not (
        running := states.reduced_to(states.rows.filter(is_running))
    ).rows.isEmpty():
        totals_df = lookup_join(blocks, running, ["image_id"]).withColumn(
            "totals", compute_totals("colours", "centres")
        )
        by_image = totals_df.select(*schema.names, "totals").groupBy("image_id")
        states = Measured.of(by_image.applyInArrow(update_state, _FIT_SCHEMA))
        finished.append(states.rows.filter(~is_running))

    cluster_id = F.explode(
        F.sequence(F.lit(0), (F.size("centres") / 3).cast("int") - 1)
    )
    channels = (
        F.col("centres")[3 * F.col("cluster_id") + axis].alias(name)
        for axis, name in enumerate("rgb")
    )
    return (
        union_all(finished)
        .withColumn("cluster_id", cluster_id)
        .select("image_id", "cluster_id", *channels, "rounds", "snr")
    )


def _build_palette_table(image_id: int, state: Progress, totals: Totals) -> pa.Table:
    k = len(state.centres)
    return pa.table(
        {
            "image_id": np.full(k, image_id, np.int64),
            "cluster_id": np.arange(k, dtype=np.int32),
            **dict(zip("rgb", state.centres.T)),
            "rounds": np.full(k, state.rounds, np.int32),
            "snr": np.full(k, totals.snr),
        }
    )


def _colour_histogram(pixels: DataFrame, *keys: str) -> DataFrame:
    return (
        pixels.groupBy(*keys, *"rgb")
        .agg(F.count("*").alias("n_pixels"))
        .select(*keys, _intensity_features(), "n_pixels")
    )


def _intensity_features() -> Column:
    return F.array(*(colours.to_intensity(F.col(name)) for name in "rgb")).alias(
        "features"
    )
