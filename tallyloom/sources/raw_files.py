"""Read raw files as numbered records, one per line or one per file.

Spark's readers treat names starting with ``_`` or ``.`` as hidden and skip them, but such names are common for photos
and accounts. Tasks read those files through ``pyarrow.fs`` instead, and fail if it cannot access them. Only Hadoop and
Spark metadata files are excluded.
"""

import io
import re
from collections.abc import Iterator
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.errors import InputError
from tallyloom.frames import arrow_schema, pin_partitioning
from tallyloom.operators.ordering import number_rows, scan_in_order, sum_before
from tallyloom.operators.skew import Measured, lookup_join
from tallyloom.settings import SHUFFLE_PARTITIONS
from tallyloom.sources.tables import is_table, read_table
from tallyloom.storage.files import list_all_files, get_base_folder
from tallyloom.storage.scratch import checkpoint_and_count, checkpoint_and_aggregate

# Commit markers, checksums, summary files, and files or folders that are still being written.
_METADATA_FILE_PATTERN = (
    r"(^|/)(_SUCCESS|_(common_)?metadata|_(started|committed)_\d+|\.[^/]+\.crc|[^/]+\._COPYING_)\z"
    r"|(^|/)(_temporary|_spark_metadata|\.spark-staging-[^/]+)/"
)

_SCHEME_AND_HOST_PATTERN = r"^[\w+.-]+:(//[^/]*)?"

_FILES_SCHEMA = "file_no bigint, file_name string, content binary"
_LINES_SCHEMA = "uri string, split_start bigint, row_id bigint, line binary"
_LINES_PER_BATCH = 1_000

# Sentinel ``split_start`` for files that bypass Spark's reader.
_WHOLE_FILE_SPLIT = -1


def read_lines(
    spark: SparkSession, path: str, kind: str, column: str = "raw_line"
) -> DataFrame:
    """Read ``line_no`` and ``column`` from a Parquet table with the schema of ``kind``, or else from text files."""
    return (
        read_table(spark, path, kind)
        if is_table(spark, path)
        else read_text_lines(spark, path, column)
    )


def read_words(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_no`` and ``word`` from a list with one word per line, preserving case, whitespace and duplicates."""
    return read_lines(spark, path, "word_list", "word")


def read_text_lines(
    spark: SparkSession, path: str, column: str = "raw_line"
) -> DataFrame:
    """Read the lines of a file, folder or glob, with ``line_no`` running from 1 across the files in name order.

    Line numbers come from a single pass that counts the lines per file split, which avoids sorting or copying the data.
    """
    base, listing, n_hidden = _list_input_files(spark, path)
    position_cols = [
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    ]
    scanned = spark.read.text(path, recursiveFileLookup=True).select(
        *position_cols, F.col("value").cast("binary")
    )
    lines = pin_partitioning(scanned).toDF(*arrow_schema(_LINES_SCHEMA).names)
    if n_hidden:
        lines = lines.union(
            _repartition_files(listing.filter("is_hidden"))
            .select("path")
            .mapInArrow(_read_lines, _LINES_SCHEMA)
        )

    split_keys = ["uri", "split_start"]
    splits = lines.groupBy(*split_keys).agg(
        F.count("*").alias("n_lines"), F.min("row_id").alias("first_id")
    )
    splits = splits.withColumn(
        "file_name",
        _relative_path(base, F.url_decode(F.replace("uri", F.lit("+"), F.lit("%2B")))),
    )
    # Spark does read some hidden files, such as those named explicitly in a glob. Avoid counting them twice.
    splits, n_splits = checkpoint_and_count(
        splits.filter(_is_hidden() == (F.col("split_start") == _WHOLE_FILE_SPLIT))
    )
    lines_before = {"lines_before": sum_before(F.col("n_lines"))}
    cumulative_counts = scan_in_order(
        splits, [], ["file_name", "split_start"], lines_before, longest=n_splits
    )
    offsets = cumulative_counts.select(
        *split_keys, (F.col("lines_before") + 1 - F.col("first_id")).alias("offset")
    )
    with_offsets = lookup_join(lines, Measured.of(offsets), split_keys)
    return with_offsets.select(
        F.col("row_id") + F.col("offset"), F.col("line").cast("string")
    ).toDF("line_no", column)


def read_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file under ``folder`` as ``file_no`` (from 1 in name order), relative ``file_name`` and ``content``."""
    base, listing, n_hidden = _list_input_files(spark, folder)
    listing = number_rows(listing, ["file_name"], "file_no")
    visible = Measured.of(
        listing.filter(~F.col("is_hidden")).select("file_no", "file_name")
    )
    files = spark.read.load(folder, format="binaryFile", recursiveFileLookup=True)
    scanned = files.select(
        _relative_path(base, F.col("path")).alias("file_name"), "content"
    )

    # The scan returns no row for an empty file, so add those back from the listing.
    empty_files = visible.rows.join(
        scanned.select("file_name"), "file_name", "left_anti"
    ).withColumn("content", F.lit(b""))
    all_files = lookup_join(scanned, visible, ["file_name"]).unionByName(empty_files)
    if n_hidden:
        all_files = all_files.unionByName(
            _repartition_files(listing.filter("is_hidden")).mapInArrow(
                _read_contents, _FILES_SCHEMA
            )
        )
    return all_files.select(arrow_schema(_FILES_SCHEMA).names)


def _list_input_files(spark: SparkSession, path: str) -> tuple[str, DataFrame, int]:
    """Return the base folder, the file listing (``path``, ``file_name``, ``is_hidden``) and the hidden file count."""
    base = get_base_folder(spark, path)
    all_files = list_all_files(spark, path).withColumn(
        "file_name", _relative_path(base, F.col("path"))
    )
    listing = all_files.filter(
        ~F.col("file_name").rlike(_METADATA_FILE_PATTERN)
    ).withColumn("is_hidden", _is_hidden())
    listing, (n_files, n_hidden) = checkpoint_and_aggregate(
        listing, F.struct(F.count("*"), F.count_if("is_hidden"))
    )
    if not n_files:
        raise InputError(f"no input found at {path}")
    return base, listing, n_hidden


def _relative_path(base: str, path: Column) -> Column:
    """Return ``path`` relative to ``base``. Scheme and host are stripped first, as a location can have several URIs."""
    base_length = len(re.sub(_SCHEME_AND_HOST_PATTERN, "", base).rstrip("/"))
    return F.substr(
        F.regexp_replace(path, _SCHEME_AND_HOST_PATTERN, ""), F.lit(base_length + 2)
    )


def _is_hidden() -> Column:
    return F.col("file_name").rlike("(^|/)[_.]")


def _repartition_files(files: DataFrame) -> DataFrame:
    """Repartition a file listing by path. Its rows are tiny, so Spark would otherwise read every file in one task."""
    return files.repartition(SHUFFLE_PARTITIONS.of(files.sparkSession), "path")


def _open(path: str, compression: str | None) -> pa.NativeFile:
    file_system, location = FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", quote(path, safe=":/@"))
    )
    return file_system.open_input_stream(location, compression)


def _read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file in (batch.slice(row, 1) for batch in batches for row in range(len(batch))):
        with _open(file["path"][0].as_py(), compression=None) as stream:
            yield file.select(["file_no", "file_name"]).append_column(
                "content", pa.array([stream.read()])
            )


def _read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        # Match Spark's reader: strip the byte order mark, accept any line ending and pass invalid bytes through.
        with io.TextIOWrapper(
            _open(path, compression="detect"), "utf-8-sig", "surrogateescape"
        ) as stream:
            split_fields = {
                "uri": quote(path, safe=":/@"),
                "split_start": _WHOLE_FILE_SPLIT,
            }
            lines = (
                line.removesuffix("\n").encode(errors="surrogateescape")
                for line in stream
            )
            rows = (
                split_fields | {"row_id": row_id, "line": line}
                for row_id, line in enumerate(lines)
            )
            while batch_rows := list(islice(rows, _LINES_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(batch_rows)
