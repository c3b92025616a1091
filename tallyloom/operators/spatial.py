"""Grid binning and aggregations for weighted 2D points.

Points have ``x`` and ``y`` columns, plus ``weight``, ``xspeed`` and ``yspeed`` where needed. Points with null or
non-finite coordinates are dropped. Null, negative and non-finite weights are treated as 0.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numeric import is_finite

SECTORS = 8

# Gravitational constant, in the units of the points' weights, positions and speeds.
GRAVITY = 100.0

# Outlier distance from the centre of mass, in bounding box sizes, and the escape speed multiple needed to escape.
OUTLIER_THRESHOLD = 0.5
ESCAPE_MARGIN = 2.0


class _BoundingSquare(NamedTuple):
    """The smallest square that contains all points and is anchored at their minimum x and y."""

    x: float
    y: float
    size: float

    def cell(self, axis: str, num_cells: int) -> Column:
        """Return a point's cell index along ``axis``. Cells are half-open, but the last includes its upper bound."""
        if not self.size / num_cells:
            return F.lit(0)
        index = F.floor((F.col(axis) - getattr(self, axis)) / (self.size / num_cells))
        return F.least(index, F.lit(num_cells - 1)).cast("int")


def bounding_box(points: DataFrame) -> DataFrame:
    """Return one row with the points' extent, centre and longer side (``size``), or no rows if there are no points."""
    extent = _filter_valid_positions(points).agg(
        F.min("x").alias("min_x"),
        F.min("y").alias("min_y"),
        F.max("x").alias("max_x"),
        F.max("y").alias("max_y"),
    )
    width = F.col("max_x") - F.col("min_x")
    height = F.col("max_y") - F.col("min_y")
    return extent.filter(F.col("min_x").isNotNull()).withColumns(
        {
            "width": width,
            "height": height,
            "center_x": F.col("min_x") + width / 2,
            "center_y": F.col("min_y") + height / 2,
            "size": F.greatest(width, height),
        }
    )


def grid_bin(points: DataFrame, sectors: int = SECTORS) -> DataFrame:
    """Add each point's ``cell_x`` and ``cell_y`` in a square grid over the bounding box."""
    bounds, _ = _compute_bounds_and_aggregates(points)
    return _filter_valid_positions(points).withColumns(
        {f"cell_{axis}": bounds.cell(axis, sectors) for axis in "xy"}
    )


def quadtree_rollup(points: DataFrame, max_zoom: int = 8) -> DataFrame:
    """Compute ``n_points``, ``total_weight`` and the centre of mass of every non-empty cell at each ``zoom``.

    Zoom level z has 2^z cells per side. Points are aggregated once into leaf cells, which are then rolled up to
    the coarser levels. A cell with zero weight uses its midpoint as its centre of mass.
    """
    bounds, _ = _compute_bounds_and_aggregates(points)
    leaf_groups = _filter_valid_positions(points).groupBy(
        *(bounds.cell(axis, 2**max_zoom).alias(f"cell_{axis}") for axis in "xy")
    )
    leaf_totals = leaf_groups.agg(F.count("*").alias("n_points"), *_moment_aggregates())
    zoom = F.col("zoom")
    ancestor_cols = [
        F.call_function("shiftright", F.col(c), max_zoom - zoom).alias(c)
        for c in ("cell_x", "cell_y")
    ]
    cells = (
        leaf_totals.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))))
        .groupBy(zoom, *ancestor_cols)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_points", "total_weight", "moment_x", "moment_y")
            )
        )
    )

    def centre_of_mass(axis: str) -> Column:
        midpoint = getattr(bounds, axis) + (F.col(f"cell_{axis}") + 0.5) * (
            bounds.size / F.pow(F.lit(2), zoom)
        )
        return F.coalesce(
            F.try_divide(f"moment_{axis}", "total_weight"), midpoint
        ).alias(f"mass_{axis}")

    return cells.select(
        "zoom",
        "cell_x",
        "cell_y",
        "n_points",
        "total_weight",
        *map(centre_of_mass, "xy"),
    )


def find_outliers(
    points: DataFrame,
    threshold: float = OUTLIER_THRESHOLD,
    sectors: int = SECTORS,
    gravity: float = GRAVITY,
) -> DataFrame:
    """Return the points in border sectors that are more than ``threshold`` box sizes from the centre of mass.

    Adds ``distance`` from the centre of mass, ``outward_speed`` (null unless both speeds are finite),
    ``moving_away``, and ``escape_speed``, the escape velocity at that distance given the total weight.
    """
    is_outlier, metrics = _build_outlier_columns(points, threshold, sectors, gravity)
    return _filter_valid_positions(points).filter(is_outlier).withColumns(metrics)


def flag_escaping_outliers(
    points: DataFrame, margin: float = ESCAPE_MARGIN, gravity: float = GRAVITY
) -> DataFrame:
    """Return the outliers, flagged as ``escaping`` if their outward speed exceeds ``margin`` times the escape speed."""
    exceeds_escape_margin = F.col("outward_speed") > margin * F.col("escape_speed")
    return find_outliers(points, gravity=gravity).withColumn(
        "escaping", exceeds_escape_margin.eqNullSafe(True)
    )


def is_escaping(
    points: DataFrame,
    threshold: float = OUTLIER_THRESHOLD,
    margin: float = ESCAPE_MARGIN,
    gravity: float = GRAVITY,
) -> Column:
    """Return the ``flag_escaping_outliers`` check as a non-null predicate for any row of ``points``.

    Building the predicate triggers one pass over ``points``.
    """
    is_outlier, metrics = _build_outlier_columns(points, threshold, SECTORS, gravity)
    exceeds_escape_margin = metrics["outward_speed"] > margin * metrics["escape_speed"]
    return F.when(has_position(), is_outlier & exceeds_escape_margin).eqNullSafe(True)


def has_position() -> Column:
    return is_finite(F.col("x")) & is_finite(F.col("y"))


def _build_outlier_columns(
    points: DataFrame, threshold: float, sectors: int, gravity: float
) -> tuple[Column, dict[str, Column]]:
    """Return the outlier predicate and outlier metric columns for points with a valid position."""
    bounds, (total_weight, *moments) = _compute_bounds_and_aggregates(
        points, *_moment_aggregates()
    )
    midpoint = (bounds.x + bounds.size / 2, bounds.y + bounds.size / 2)
    centre_x, centre_y = (
        [moment / total_weight for moment in moments] if total_weight else midpoint
    )
    dx = F.col("x") - centre_x
    dy = F.col("y") - centre_y
    distance = F.sqrt(dx * dx + dy * dy)
    radial_dot_product = dx * F.col("xspeed") + dy * F.col("yspeed")
    on_border = bounds.cell("x", sectors).isin(0, sectors - 1) | bounds.cell(
        "y", sectors
    ).isin(0, sectors - 1)
    has_speed = is_finite(F.col("xspeed")) & is_finite(F.col("yspeed"))
    metrics = {
        "distance": distance,
        "moving_away": has_speed & (radial_dot_product > 0),
        "outward_speed": F.when(has_speed, F.try_divide(radial_dot_product, distance)),
        "escape_speed": F.sqrt(
            F.try_divide(F.lit(2 * gravity * total_weight), distance)
        ),
    }
    return (
        F.lit(bounds.size > 0) & on_border & (distance > threshold * bounds.size),
        metrics,
    )


def _filter_valid_positions(points: DataFrame) -> DataFrame:
    return points.filter(has_position())


def _moment_aggregates() -> list[Column]:
    weight = F.when(
        is_finite(F.col("weight")) & (F.col("weight") > 0), F.col("weight")
    ).otherwise(0.0)
    return [
        F.sum(weight).alias("total_weight"),
        *(F.sum(weight * F.col(axis)).alias(f"moment_{axis}") for axis in "xy"),
    ]


def _compute_bounds_and_aggregates(
    points: DataFrame, *aggregates: Column
) -> tuple[_BoundingSquare, list[float]]:
    """Compute the bounding square and any extra aggregates in one pass. All values are 0 if there are no points."""
    size = F.greatest(F.max("x") - F.min("x"), F.max("y") - F.min("y"))
    values = [
        value or 0.0
        for value in _filter_valid_positions(points)
        .agg(F.min("x"), F.min("y"), size, *aggregates)
        .first()
    ]
    return _BoundingSquare(*values[:3]), values[3:]
