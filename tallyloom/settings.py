"""Size thresholds for choosing between two exact execution strategies. They affect performance, never results.

Each is read from the session config, so it can be tuned with ``--conf`` like any Spark setting.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)

# Lookup tables up to this measured size are broadcast; larger ones use a salted shuffle join.
BROADCAST_BYTES = Setting("spark.tallyloom.broadcastBytes", 64 * 1024 * 1024)

# Keys with fewer rows than this are never split across tasks, regardless of their share of the table.
HOT_KEY_ROWS = Setting("spark.tallyloom.hotKeyRows", 100_000)

# Target number of distinct colours per palette-fitting task. Images with more are split across multiple tasks.
COLOURS_PER_TASK = Setting("spark.tallyloom.coloursPerTask", 1_000_000)
