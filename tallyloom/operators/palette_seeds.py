"""Three seeding strategies for choosing each image's initial ``k`` palette colours.

Each takes a pixel table and returns ``image_id``, a zero-based ``seed_no``, and ``r``, ``g``, ``b`` from 0 to 255.
Pixels are ordered by x, then y.
"""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.colours import CHANNEL_LEVELS
from tallyloom.functions.numeric import int_div
from tallyloom.operators import sampling
from tallyloom.operators.ordering import position, scan_in_order
from tallyloom.operators.skew import Measured

# The density grid has 8 cells per channel, each 32/255 wide, and yields about 3 candidates per seed.
_GRID_CELLS = 8
_CELL_WIDTH = 32
_CANDIDATES_PER_SEED = 3


def strided_seeds(pixels: DataFrame, k: int) -> DataFrame:
    """Return the colours of ``k`` evenly spaced pixels in each image."""
    sample_df = sampling.sample_strided_per_group(
        pixels.select("image_id", "x", "y", *"rgb"), ["image_id"], ["x", "y"], k
    )
    return sample_df.select(
        "image_id", F.col("draw_no").alias("seed_no"), "x", "y", *"rgb"
    )


def density_seeds(pixels: DataFrame, k: int) -> DataFrame:
    """Sample seed pixels in proportion to each image's pixel density over a colour grid.

    Each cell contributes evenly spaced candidates in proportion to its share of the pixels, rounded down, and the
    seeds are evenly spaced among all candidates. An image gets no seeds if no cell is dense enough for a candidate.
    """
    red, green, blue = (
        int_div((CHANNEL_LEVELS - 1) * F.col(name), CHANNEL_LEVELS * _CELL_WIDTH)
        for name in "rgb"
    )
    cell = (red * _GRID_CELLS + green) * _GRID_CELLS + blue
    binned_df = pixels.select("image_id", cell.alias("cell"), "x", "y", *"rgb")
    indexed_df = scan_in_order(
        binned_df, ["image_id", "cell"], ["x", "y"], {"pixel_no": position()}
    )
    seeds = indexed_df.join(
        Measured.of(_select_density_seeds(binned_df, k)).for_join(),
        ["image_id", "cell", "pixel_no"],
    )
    return seeds.select("image_id", "seed_no", "x", "y", *"rgb")


def lattice_colours(k: int) -> list[tuple[int, int, int]]:
    """Return ``k`` evenly spaced colours from the smallest cubic lattice with at least ``k`` points."""
    side = next(side for side in count(1) if side**3 >= k)
    levels = range(0, CHANNEL_LEVELS, max(1, CHANNEL_LEVELS // side))
    n = len(levels)
    indices = (seed_no * n**3 // k for seed_no in range(k))
    return [
        (levels[index // n**2], levels[index // n % n], levels[index % n])
        for index in indices
    ]


def lattice_seeds(pixels: DataFrame, k: int) -> DataFrame:
    """Return the same ``lattice_colours`` as seeds for every image."""
    colours = F.posexplode(
        F.lit([list(colour) for colour in lattice_colours(k)])
    ).alias("seed_no", "colour")
    seeds = pixels.select("image_id").distinct().select("image_id", colours)
    return seeds.select(
        "image_id",
        "seed_no",
        *(F.col("colour")[i].alias(name) for i, name in enumerate("rgb"))
    )


SEEDING_STRATEGIES = {
    "density": density_seeds,
    "strided": strided_seeds,
    "lattice": lattice_seeds,
}


def _select_density_seeds(binned_df: DataFrame, k: int) -> DataFrame:
    """Compute the ``cell`` and ``pixel_no`` of each seed from the cell counts, at most 512 per image."""
    image_window = Window.partitionBy("image_id")
    n_pixels = F.col("count")
    n_cell_candidates = F.col("offered")
    cell_offset = F.col("first")
    cells_df = (
        binned_df.groupBy("image_id", "cell")
        .count()
        .withColumn(
            "offered",
            int_div(
                _CANDIDATES_PER_SEED * k * n_pixels, F.sum(n_pixels).over(image_window)
            ),
        )
        .filter(n_cell_candidates > 0)
        .withColumn(
            "first",
            F.sum(n_cell_candidates).over(image_window.orderBy("cell"))
            - n_cell_candidates,
        )
        .withColumn("n_candidates", F.sum(n_cell_candidates).over(image_window))
    )
    index_in_cell = int_div(F.col("seed_no") * F.col("n_candidates"), k) - cell_offset
    return (
        cells_df.withColumn("seed_no", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
        .filter(index_in_cell.between(0, n_cell_candidates - 1))
        .select(
            "image_id",
            "cell",
            (index_in_cell * int_div(n_pixels, n_cell_candidates)).alias("pixel_no"),
            "seed_no",
        )
    )
