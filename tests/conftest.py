"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Iterator
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

from tallyloom import settings
from tallyloom.frames import create_small_df
from tallyloom.session import build_session, configured
from tallyloom.sources.tables import SCHEMAS, table_path
from tests.support.awkward_tables import build_edge_case_tables, write_tables
from tests.support.compare import rows

# Force the large-scale code paths on a few hundred rows: hot keys are split, nothing is
# broadcast, images are fitted in slices, and partitions are not coalesced.
_LARGE_SCALE_CONF = {
    settings.HOT_KEY_ROWS.name: "10",
    settings.BROADCAST_BYTES.name: "0",
    settings.COLOURS_PER_TASK.name: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


class Dataset:
    """A data directory whose tables are also registered as DuckDB views."""

    def __init__(self, folder: Path):
        self.folder = str(folder)
        self.sql = duckdb.connect().sql
        for name in SCHEMAS:
            self.sql(f"CREATE VIEW {name} AS FROM '{table_path(self.folder, name)}'")

    def rows(self, query: str) -> list[tuple]:
        return self.sql(query).fetchall()


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    conf = {
        "spark.buffer.pageSize": "1m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    with build_session("tallyloom tests", "local[*]", conf) as session:
        yield session


@pytest.fixture
def table(spark):
    """Return a factory that builds a three-partition DataFrame from a schema and rows."""
    return lambda schema, records: create_small_df(spark, records, schema).repartition(
        3
    )


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    with configured(spark, _LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["small", "huge"])
def either_strategy(request, spark) -> Iterator[None]:
    """Run a test once with the default config and once with the large-scale config."""
    with configured(spark, _LARGE_SCALE_CONF if request.param == "huge" else {}):
        yield


@pytest.fixture(scope="session")
def sample() -> Dataset:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Dataset(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> Dataset:
    folder = tmp_path_factory.mktemp("awkward")
    write_tables(folder, build_edge_case_tables())
    return Dataset(folder)


@pytest.fixture(params=["sample", "awkward"])
def dataset(request) -> Dataset:
    """Provide the sample tables with the default config, then the edge-case tables with the large-scale config."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(request.param)


@pytest.fixture
def source(tmp_path):
    """Return a helper that writes files, keyed by relative path, to an input directory and returns its path."""

    def write_files(files: dict[str, str | bytes]) -> str:
        for name, content in files.items():
            path = tmp_path / "raw input" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(content.encode() if isinstance(content, str) else content)
        return str(tmp_path / "raw input")

    return write_files


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def stored(spark, output):
    """Return a helper that reads the rows of a job's output table."""
    return lambda name, *columns: rows(spark.read.parquet(f"{output}/{name}"), *columns)
