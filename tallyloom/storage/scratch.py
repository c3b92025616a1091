"""Checkpoints and scratch paths for intermediate data, kept on shared storage to survive executor loss."""

import atexit
import shutil
import tempfile
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyloom.errors import ConfigurationError
from tallyloom.session import configured
from tallyloom.storage.files import join_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may fall back on a temporary one."""
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    scratch_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if scratch_dir is None:
        if not context.master.startswith("local"):
            raise ConfigurationError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        scratch_dir = tempfile.mkdtemp(prefix="tallyloom-")
        atexit.register(shutil.rmtree, scratch_dir, ignore_errors=True)
    if checkpoint_dir is None:
        context.setCheckpointDir(scratch_dir)
    return scratch_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return join_path(get_scratch_dir(spark), f"{prefix}-{uuid4().hex}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the scratch directory, truncating its lineage."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_preserving_partitioning(df: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but preserve partitioning and sort order so downstream plans skip the shuffle and sort.

    Runs with AQE disabled, because an adaptive plan does not report its output partitioning or ordering.
    """
    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return checkpoint(df)


def checkpoint_and_aggregate(df: DataFrame, aggregate: Column) -> tuple[DataFrame, Any]:
    """Checkpoint ``df`` and return it with the value of ``aggregate``, computed in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(df.observe(observation, aggregate.alias("value")))
    return checkpointed_df, observation.get["value"]


def checkpoint_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and return it with its row count."""
    return checkpoint_and_aggregate(df, F.count("*"))
