"""Read and write posts as JSON Lines with the fields ``user``, ``text`` and ``retweets``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.storage.files import join_path

# Decimals always serialize in plain notation (e.g. 51.0), whereas large doubles switch to scientific notation.
_COUNT_TYPE = "decimal(11, 1)"


def write_posts(posts: DataFrame, folder: str, name: str = "posts") -> str:
    """Write one JSON line per post to the subdirectory ``name`` and return its path. Null fields are omitted."""
    path = join_path(folder, name)
    records = posts.select("account", "post_text", F.col("retweets").cast(_COUNT_TYPE))
    records.toDF("user", "text", "retweets").write.json(path, mode="overwrite")
    return path


def read_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read back ``account``, ``post_text`` and ``retweets`` exactly as they were passed to ``write_posts``."""
    records = spark.read.json(
        path,
        schema=f"user string, text string, retweets {_COUNT_TYPE}",
        mode="FAILFAST",
    )
    return records.toDF("account", "post_text", "retweets").withColumn(
        "retweets", F.col("retweets").cast("int")
    )
