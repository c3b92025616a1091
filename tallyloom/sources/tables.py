"""Read the Parquet tables of a data folder. Explicit schemas avoid a Spark job for schema inference."""

from itertools import islice

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyloom.errors import InputError
from tallyloom.storage.files import join_path, iter_data_files, read_bytes

_POINTS_SCHEMA = "point_id bigint, x double, y double, z double, weight double, xspeed double, yspeed double"

SCHEMAS = {
    "article_lines": "line_no bigint, raw_line string",
    "documents": "doc_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "fast_points": _POINTS_SCHEMA,
    "feed_pages": "page_id bigint, account string, payload string",
    "image_files": "image_id bigint, file_name string, file_bytes binary",
    "moves": "src bigint, dst bigint, move_label string, tile string",
    "pixels": "image_id bigint, x int, y int, argb int",
    "points": _POINTS_SCHEMA,
    "posting_lines": "line_no bigint, raw_line string",
    "postings": "id bigint, posting_type int, accepted_answer bigint, parent_id bigint, score int, tag string",
    "posts": "seq bigint, account string, post_text string, retweets int",
    "signal_updates": "seq bigint, series_id bigint, ts timestamp_ntz, input_name string, reading double",
    "survey_lines": "line_no bigint, raw_line string",
    "word_list": "line_no bigint, word string",
}

# Tables whose records are expensive to process relative to their size.
_CPU_INTENSIVE_TABLES = {
    "article_lines",
    "documents",
    "feed_pages",
    "image_files",
    "posting_lines",
    "survey_lines",
}

# Approximate on-disk sizes: enough CPU-intensive data to justify a task, and an unsplittable Parquet row group.
_BYTES_PER_TASK = 128 * 1024
_ROW_GROUP_BYTES = 128 * 1024 * 1024

# Magic bytes at the start and end of every Parquet file.
_PARQUET_MAGIC = b"PAR1"


def table_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the table ``name`` from a data folder."""
    return read_table(spark, table_path(data_dir, name), name)


def read_table(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read the Parquet table at ``path`` using the schema declared for ``kind``."""
    try:
        table = spark.read.schema(SCHEMAS[kind]).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise InputError(f"no input found at {path}") from error
        raise
    return (
        repartition_small_input(table, path, table.columns[0])
        if kind in _CPU_INTENSIVE_TABLES
        else table
    )


def repartition_small_input(table: DataFrame, path: str, id_col: str) -> DataFrame:
    """Repartition a CPU-intensive table if its files at ``path`` are too few and too small to use every core."""
    cores = table.sparkSession.sparkContext.defaultParallelism
    file_sizes = [
        file.size for file in islice(iter_data_files(table.sparkSession, path), cores)
    ]
    scan_tasks = sum(1 + size // _ROW_GROUP_BYTES for size in file_sizes)
    target_partitions = min(cores, sum(file_sizes) // _BYTES_PER_TASK)
    return (
        table.repartition(target_partitions, id_col)
        if target_partitions >= 2 * scan_tasks > 0
        else table
    )


def is_table(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` holds Parquet rather than raw files, based on its first file's magic bytes, not its name."""
    magic_length = len(_PARQUET_MAGIC)
    first_file = next(
        (
            file
            for file in iter_data_files(spark, path)
            if file.size >= 2 * magic_length
        ),
        None,
    )
    if first_file is None:
        return False
    return all(
        read_bytes(spark, first_file.path, offset, magic_length) == _PARQUET_MAGIC
        for offset in (0, first_file.size - magic_length)
    )
