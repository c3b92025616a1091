"""Spatial queries on weighted 2D points."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.jobs.outlier_removal import remove_outliers
from tallyloom.jobs.sectors import store_by_sector
from tallyloom.operators import spatial
from tallyloom.sources.tables import load, table_path
from tallyloom.storage.scratch import new_scratch_path


def bounding_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounding box of the points and its centre."""
    return spatial.bounding_box(load(spark, data_dir, "points"))


def grid_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin points into an 8x8 grid, write them partitioned by sector and return each point's cell."""
    binned_points = store_by_sector(
        spark, table_path(data_dir, "points"), new_scratch_path(spark, "sectors")
    )
    return binned_points.select("point_id", "cell_x", "cell_y")


def quadtree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate point count, total weight and centre of mass per quadtree cell at zoom levels 0 to 8."""
    return spatial.quadtree_rollup(load(spark, data_dir, "points"))


def spatial_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points in border cells that are far from the centre of mass, flagging those moving away from it."""
    return spatial.find_outliers(load(spark, data_dir, "points")).select(
        "point_id", "distance", "moving_away"
    )


def escaping_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers whose outward speed exceeds the escape velocity threshold."""
    flagged_outliers = spatial.flag_escaping_outliers(load(spark, data_dir, "points"))
    return flagged_outliers.select(
        "point_id", "outward_speed", "escape_speed", "escaping"
    )


def outlier_removal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove escaping outliers from ``fast_points``, then write and return the remaining points."""
    return remove_outliers(
        spark,
        table_path(data_dir, "fast_points"),
        new_scratch_path(spark, "outlier-removal"),
    )
