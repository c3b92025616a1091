"""File operations built on the Hadoop FileSystem API, so they work on any storage that Spark can read."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession


class DataFile(NamedTuple):
    path: str
    size: int


@dataclass(frozen=True)
class TaskFolder:
    """An output directory for raw files written by tasks. Uses ``pyarrow.fs`` because Spark has no such writer."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "TaskFolder":
        return cls(re.sub("^s3[an]:", "s3:", absolute_uri(spark, path)))

    def write(self, name: str, content: Iterable[bytes]) -> int:
        """Write a file and return its size in bytes. Writes to a hidden temp file first, so task retries are safe."""
        file_system, root = self._location
        temp_path = join_path(root, f".{name}.{uuid4().hex}._COPYING_")
        with file_system.open_output_stream(temp_path, compression=None) as stream:
            size = sum(map(stream.write, content))
        file_system.move(temp_path, join_path(root, name))
        return size

    @cached_property
    def _location(self) -> tuple[FileSystem, str]:
        file_system, root = FileSystem.from_uri(self.uri)
        file_system.create_dir(root)
        return file_system, root


def join_path(folder: str, *names: str) -> str:
    """Join path segments onto ``folder``."""
    return "/".join([str(folder).rstrip("/"), *names])


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def absolute_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified, percent-encoded URI."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def iter_data_files(spark: SparkSession, pattern: str) -> Iterator[DataFile]:
    """Lazily yield the files that Spark would read for a file, directory or glob."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)

    def walk(status) -> Iterator[DataFile]:
        if status.isFile():
            yield DataFile(status.getPath().toString(), status.getLen())
            return
        for entry in file_system.listStatus(status.getPath()):
            if not entry.getPath().getName().startswith(("_", ".")):
                yield from walk(entry)

    for match in file_system.globStatus(hadoop_path) or ():
        yield from walk(match)


def list_all_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Recursively list the full ``path`` of every file for a file, directory or glob, including hidden files.

    As with Spark's own readers, the listing stays in the JVM: it goes from Hadoop to a DataFrame, bypassing Python.
    """
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    jvm = spark._jvm
    hadoop_fs = spark._jvm.org.apache.hadoop.fs

    as_java = jvm.scala.jdk.javaapi.CollectionConverters.asJava
    hadoop_util = jvm.org.apache.spark.deploy.SparkHadoopUtil.get()

    def to_java_list(array):
        return as_java(jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(array))

    leaf_statuses = jvm.java.util.ArrayList()
    for match in file_system.globStatus(hadoop_path) or ():
        leaf_statuses.addAll(as_java(hadoop_util.listLeafStatuses(file_system, match)))
    status_array = spark.sparkContext._gateway.new_array(
        hadoop_fs.FileStatus, leaf_statuses.size()
    )
    jvm.java.lang.System.arraycopy(
        leaf_statuses.toArray(), 0, status_array, 0, leaf_statuses.size()
    )
    paths = to_java_list(hadoop_fs.FileUtil.stat2Paths(status_array))
    path_strings = to_java_list(
        jvm.org.apache.commons.lang3.ArrayUtils.toStringArray(paths.toArray())
    )
    java_dataset = spark._jsparkSession.createDataset(
        path_strings, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(java_dataset.toDF(), spark).toDF("path")


def get_base_folder(spark: SparkSession, pattern: str) -> str:
    """Return the qualified path of a directory, or of the nearest ancestor directory of a file or glob."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    hadoop_path = file_system.makeQualified(hadoop_path)
    while not (hadoop_path.isRoot() or file_system.isDirectory(hadoop_path)):
        hadoop_path = hadoop_path.getParent()
    return hadoop_path.toString()


def read_bytes(spark: SparkSession, path: str, start: int, length: int) -> bytes:
    """Read up to ``length`` bytes from offset ``start``. Intended for small reads."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        stream.seek(start)
        return bytes(stream.readNBytes(length))
    finally:
        stream.close()


def write_small_file(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Create a text file atomically by writing a hidden temp file and renaming it."""
    file_system, temp_path = _resolve_hadoop_path(
        spark, join_path(folder, f".{name}.{uuid4().hex}")
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not file_system.rename(
        temp_path, _resolve_hadoop_path(spark, join_path(folder, name))[1]
    ):
        raise OSError(f"could not create {join_path(folder, name)}")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
