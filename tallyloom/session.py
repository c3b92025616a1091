"""SparkSession setup with the library's recommended config. Any other classic (non-Connect) session also works."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run many small queries, whose generated classes overflow the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Limit Arrow batches of narrow numeric rows by row count only. Computing each row's size costs more than sending it.
NARROW_ROW_ARROW_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": 2**31 - 1}


def build_session(
    app_name: str = "tallyloom",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the value passed to ``spark-submit`` is used."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULT_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def configured(spark: SparkSession, values: Mapping[str, str | int]) -> Iterator[None]:
    """Override session config within a ``with`` block and restore the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
