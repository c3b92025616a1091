"""Partition points by grid cell so that spatial queries can use partition pruning."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators import spatial
from tallyloom.sources.tables import read_table
from tallyloom.storage.tables import write_partitioned


def store_by_sector(
    spark: SparkSession, source: str, output: str, sectors: int = spatial.SECTORS
) -> DataFrame:
    """Bin a table of points into a square grid. Writes ``points`` with one partition per sector."""
    binned_df = spatial.grid_bin(read_table(spark, source, "points"), sectors)
    return write_partitioned(
        binned_df, output, "points", ["cell_x", "cell_y"], "point_id"
    )
