"""Remove escaping outliers from a table of moving points."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyloom.frames import create_small_df
from tallyloom.operators import spatial
from tallyloom.sources.quarantine import rejects, write_quarantine
from tallyloom.sources.tables import read_table
from tallyloom.storage.tables import write_table


def remove_outliers(
    spark: SparkSession,
    source: str,
    output: str,
    gravity: float = spatial.GRAVITY,
    threshold: float = spatial.OUTLIER_THRESHOLD,
) -> DataFrame:
    """Drop distant points moving outward faster than escape velocity, and write the rest unchanged.

    The bounding box, centre of mass and total weight are computed before any removal, and no data is shuffled.
    Writes ``points``, ``quarantine`` with the points that have no valid position, and ``counts`` of remaining,
    removed and quarantined points.
    """
    points = read_table(spark, source, "points")
    has_position = spatial.has_position()
    is_outlier = spatial.is_escaping(points, threshold, gravity=gravity)
    reject_reason = F.when(~has_position, "x or y is not finite")
    write_quarantine(
        rejects(points, "point_id", reject_reason, F.to_json(F.struct("*"))), output
    )

    metrics = {
        "n_remaining": has_position & ~is_outlier,
        "n_removed": is_outlier,
        "n_quarantined": ~has_position,
    }
    observation = Observation()
    observed = points.observe(
        observation,
        *(F.count_if(condition).alias(name) for name, condition in metrics.items()),
    )
    remaining = write_table(observed.filter(metrics["n_remaining"]), output, "points")
    counts = create_small_df(
        spark,
        [[observation.get[name] for name in metrics]],
        ", ".join(f"{name} bigint" for name in metrics),
    )
    write_table(counts, output, "counts")
    return remaining
