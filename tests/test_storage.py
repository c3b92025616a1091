"""Tests for the shared scratch directory and for table consistency across failures and retries."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyloom.errors import ConfigurationError
from tallyloom.storage.scratch import checkpoint, new_scratch_path, get_scratch_dir
from tallyloom.storage.tables import KeyedTable, write_partitioned, write_table
from tests.support.compare import rows

SCHEMA = "key string, value int"


def test_intermediate_data_is_written_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(3))
    assert (
        set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
        and checkpointed_df.count() == 3
    )
    assert new_scratch_path(spark, "label").startswith(checkpoint_dir)


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_overwrite_drops_old_partitions_and_preserves_unrelated_files(table, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    write_table(table(SCHEMA, [("old", 1)]), str(tmp_path), "t", partition_by=["key"])
    written_df = write_table(
        table(SCHEMA, [("C#", 2), ("007", 3)]), str(tmp_path), "t", partition_by=["key"]
    )
    assert rows(written_df) == [("007", 3), ("C#", 2)]
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_only_large_partitions_are_split_into_multiple_sorted_files(
    as_if_huge, table, tmp_path
):
    records = [("large", value * 37 % 900) for value in range(900)] + [
        ("small", 2),
        ("small", 1),
        ("small", 3),
    ]
    write_partitioned(table(SCHEMA, records), str(tmp_path), "t", ["key"], "value")
    large_partition_files, small_partition_files = (
        sorted(tmp_path.glob(f"t/key={key}/*.parquet")) for key in ("large", "small")
    )
    assert len(large_partition_files) > 4 and len(small_partition_files) == 1
    assert [
        value
        for file in large_partition_files
        for value in pq.ParquetFile(file).read()["value"].to_pylist()
    ] == list(range(900))


@pytest.mark.parametrize("compact_every", [1, 2, 16])
def test_read_returns_latest_upsert_per_key_across_snapshots(
    spark, table, tmp_path, compact_every
):
    store = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], compact_every=compact_every
    )
    expected = {}
    assert store.is_new() and rows(store.read()) == []
    for changes in [{"a": 1, "b": 1}, {"a": 2}, {}, {"c": 4, "b": None}, {"a": 0}]:
        previous, expected = expected, expected | changes
        version = store.upsert(table(SCHEMA, changes.items()))
    assert dict(rows(store.read())) == expected
    assert dict(rows(store.read(before=version))) == previous


@pytest.mark.parametrize("compact_every", [1, 16])
def test_failed_upsert_is_not_visible_and_can_be_retried(
    spark, table, tmp_path, compact_every
):
    store = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], compact_every=compact_every
    )
    store.upsert(table(SCHEMA, [("a", 1)]))
    with pytest.raises(Exception, match="power cut"):
        store.upsert(
            table(SCHEMA, [("a", 2)]).withColumn(
                "value", F.raise_error("power cut").cast("int")
            )
        )
    assert rows(store.read()) == [("a", 1)]

    # Simulate a crash after the files are moved into place but before the _SUCCESS marker is written.
    store.upsert(table(SCHEMA, [("a", 3), ("lost", 3)]))
    for marker in tmp_path.glob("*/version=1/_SUCCESS"):
        marker.unlink()
    assert rows(store.read()) == [("a", 1)]

    store.upsert(table(SCHEMA, [("b", 4)]))
    assert rows(store.read()) == [("a", 1), ("b", 4)]


def test_reads_start_from_latest_committed_snapshot(spark, table, tmp_path):
    store = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_every=2)
    for changes in [
        {"a": 1, "b": 1, None: 1},
        {"a": 2},
        {"c": 3},
        {None: 4},
        {"a": 0, "lost": 0},
    ]:
        version = store.upsert(table(SCHEMA, changes.items()))
    store.upsert(table(SCHEMA, [("a", 5)]), version)
    scanned_dirs = {
        "/".join(file.split("/")[-3:-1]) for file in store.read().inputFiles()
    }
    assert scanned_dirs == {"snapshots/version=3", "upserts/version=4"}
    assert dict(rows(store.read(before=3))) == {"a": 2, "b": 1, "c": 3, None: 1}
    for _ in range(2):
        assert dict(rows(store.read())) == {"a": 5, "b": 1, "c": 3, None: 4}
        (tmp_path / "snapshots/version=3/_SUCCESS").unlink(missing_ok=True)
