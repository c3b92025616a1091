"""Parquet tables: plain tables that are overwritten on rerun, and versioned tables with atomic updates."""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.errors import InputError
from tallyloom.frames import create_small_df
from tallyloom.storage.files import join_path, exists, list_names

_log = logging.getLogger(__name__)

VERSION_COLUMN = "version"

# Set explicitly because cluster defaults could leave stale partitions behind or omit the _SUCCESS marker.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as table ``name`` in ``folder``, overwriting any existing table, and read it back."""
    path = join_path(folder, name)
    df.write.mode("overwrite").options(**_WRITE_OPTIONS).partitionBy(
        *partition_by
    ).parquet(path)
    _log.info("wrote %s", path)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return written_df.select(df.columns) if partition_by else written_df


def open_table(
    spark: SparkSession, folder: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read a table written by ``write_table``. Raises ``InputError`` if it is missing or incomplete."""
    if not exists(spark, join_path(folder, name, "_SUCCESS")):
        raise InputError(f"no input found at {join_path(folder, name)}")
    return spark.read.load(join_path(folder, name), "parquet", schema)


def write_partitioned(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str], row_id: str
) -> DataFrame:
    """Write a partitioned table with ``write_table``, sorting each partition by ``row_id``.

    The global sort coalesces a small partition into one file and spreads a large one across many tasks. It
    evaluates ``df`` twice, so checkpoint ``df`` first if it is expensive to compute.
    """
    return write_table(df.orderBy(*partition_by, row_id), folder, name, partition_by)


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer table that stores numbered versions in ``version=N`` directories.

    A version is committed once Spark writes its ``_SUCCESS`` marker, so readers never see an interrupted write.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = ()

    def write(self, df: DataFrame, version: int) -> None:
        """Write a version, overwriting any existing one with the same number so that batch retries are idempotent."""
        write_table(
            df.to(StructType.fromDDL(self.schema)),
            self.path,
            f"{VERSION_COLUMN}={version}",
            self.partition_by,
        )

    def begun(self) -> list[int]:
        """Return all versions that have a directory, committed or not, newest first."""
        name_parts = (name.partition("=") for name in list_names(self.spark, self.path))
        return sorted(
            (int(value) for column, _, value in name_parts if column == VERSION_COLUMN),
            reverse=True,
        )

    def is_complete(self, version: int) -> bool:
        return exists(self.spark, self._folder(version, "_SUCCESS"))

    def versions(self, before: int | None = None) -> Iterator[int]:
        """Yield the committed versions, newest first."""
        return (
            v
            for v in self.begun()
            if (before is None or v < before) and self.is_complete(v)
        )

    def read(self, versions: Sequence[int]) -> DataFrame:
        """Read the given versions, adding a ``version`` column."""
        schema = f"{self.schema}, {VERSION_COLUMN} bigint"
        if not versions:
            return create_small_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*map(self._folder, versions))
        )

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest committed version, or return an empty DataFrame if there is none."""
        version = next(self.versions(before), None)
        return self.read([] if version is None else [version]).drop(VERSION_COLUMN)

    def appended(self) -> DataFrame:
        """Return the union of all committed versions."""
        return self.read(list(self.versions())).drop(VERSION_COLUMN)

    def _folder(self, version: int, *names: str) -> str:
        return join_path(self.path, f"{VERSION_COLUMN}={version}", *names)


class KeyedTable:
    """A merge-on-read Parquet table with one row per key and last-write-wins upserts.

    An upsert writes only its own rows, and reads merge them in a single aggregation. Every ``compact_every``
    upserts, the merged rows are compacted into a snapshot that later reads start from. ``partition_by`` lists
    low-cardinality key columns to partition by.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = 32,
        partition_by: Sequence[str] = (),
    ):
        self._upserts = VersionedTable(
            spark, join_path(path, "upserts"), schema, partition_by
        )
        self._snapshots = VersionedTable(
            spark, join_path(path, "snapshots"), schema, partition_by
        )
        self._columns = StructType.fromDDL(schema).names
        self._keys = list(keys)
        self._compact_every = compact_every

    def upsert(self, df: DataFrame, version: int | None = None) -> int:
        """Upsert ``df``, which must have unique keys, as the given or next version, and return the version number."""
        version = self._next_version() if version is None else version
        # Compact only earlier versions, since a stream may still retry and overwrite its latest one.
        if (
            version
            and version % self._compact_every == 0
            and not self._snapshots.is_complete(version - 1)
        ):
            self._snapshots.write(self.read(before=version), version - 1)
        self._upserts.write(df, version)
        return version

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the rows as they were just before version ``before``."""
        snapshots = list(islice(self._snapshots.versions(before), 1))
        deltas = list(
            takewhile(
                lambda version: version > max(snapshots, default=-1),
                self._upserts.versions(before),
            )
        )
        df = self._upserts.read(deltas).unionByName(self._snapshots.read(snapshots))
        if len(snapshots) + len(deltas) > 1:
            values = F.struct(
                *(name for name in self._columns if name not in self._keys)
            )
            df = (
                df.groupBy(self._keys)
                .agg(F.max_by(values, VERSION_COLUMN).alias("_row"))
                .select(*self._keys, "_row.*")
            )
        return df.select(self._columns)

    def upserted(self, version: int) -> DataFrame:
        """Return the rows upserted in ``version``."""
        return self._upserts.read([version]).select(self._columns)

    def is_new(self) -> bool:
        """Return whether the table has no committed versions yet."""
        return self._next_version() == 0

    def _next_version(self) -> int:
        return next(self._upserts.versions(), -1) + 1
