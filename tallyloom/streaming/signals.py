"""Streaming jobs over signal updates, with columns ``seq``, ``series_id``, ``ts``, ``input_name`` and ``reading``."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallyloom.frames import create_small_df
from tallyloom.operators.sequences import filter_value_changes
from tallyloom.operators.signals import (
    COEFFICIENTS,
    discriminant,
    get_latest_inputs,
    quadratic_roots,
)
from tallyloom.sources.tables import SCHEMAS
from tallyloom.storage.files import join_path
from tallyloom.storage.scratch import checkpoint
from tallyloom.storage.tables import KeyedTable, VersionedTable
from tallyloom.streaming.base import StreamJob

_KEY_COLUMNS = ["series_id", "input_name"]

# Per-key state. Numeric types round-trip through pandas, so timestamps are epoch microseconds and null readings NaN.
_STATE_FIELDS = ["micros", "seq", "reading"]
_STATE_SCHEMA = "micros bigint, seq bigint, reading double"
_KEYED_STATE_SCHEMA = f"series_id bigint, input_name string, {_STATE_SCHEMA}"
_STATE_OUTPUT_SCHEMA = f"{_KEYED_STATE_SCHEMA}, was_known boolean"
_EPOCH = "timestamp_ntz '1970-01-01'"

# Shared by all output frames, because rebuilding the column index would dominate the cost of a one-row frame.
_STATE_OUTPUT_COLUMNS = pd.Index([*_KEY_COLUMNS, *_STATE_FIELDS, "was_known"])


class LatestDerivedValues(StreamJob):
    """Tracks the latest value of each input per series, along with ``derived`` columns of any type.

    By default the inputs are a quadratic's coefficients and ``delta`` is its discriminant. A derived column may
    reference earlier ones. State is one row per series, and a late-arriving update never overwrites a newer one.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        inputs: Sequence[str] = COEFFICIENTS,
        derived: Mapping[str, Column] | None = None,
    ):
        super().__init__(spark, folder)
        self._inputs = inputs
        self._derived = {"delta": discriminant()} if derived is None else derived
        dtypes = self.transform(
            create_small_df(spark, [], SCHEMAS["signal_updates"])
        ).dtypes
        schema = ", ".join(f"`{name}` {dtype}" for name, dtype in dtypes)
        self._series = KeyedTable(
            spark, join_path(folder, "series"), schema, ["series_id"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        series = get_latest_inputs(stream, self._inputs)
        for name, expression in self._derived.items():
            series = series.withColumn(name, expression)
        return series

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._series.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self._series.read()


class QuadraticRoots(LatestDerivedValues):
    """Tracks the real ``roots`` and ``n_roots`` of the quadratic defined by each series' latest coefficients."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark,
            folder,
            derived={"roots": quadratic_roots(), "n_roots": F.array_size("roots")},
        )

    def result(self) -> DataFrame:
        return super().result().drop(*COEFFICIENTS)


class ValueChangeFilter(StreamJob):
    """Emits an update only if it changes the reading of its input. NaN is treated as null.

    Batches must arrive in ``seq`` order. The latest update per key is kept in Spark's state store. A state function
    receives all rows for a key in one task, so its input is pre-aggregated to the latest update per Arrow batch, and
    it emits the state from before the micro-batch. The updates themselves bypass it and are compared with that
    previous state in a scan that spreads a hot key across many tasks.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "seq bigint, series_id bigint, input_name string, ts timestamp_ntz, reading double"
        self._changes = VersionedTable(spark, join_path(folder, "changes"), schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        updates = stream.select("seq", *_KEY_COLUMNS, "ts", "reading")
        combined = updates.withColumn("is_new", F.lit(True)).unionByName(
            _get_previous_updates(updates)
        )
        return combined.withColumn("reading", F.nanvl("reading", F.lit(None)))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        # Checkpoint because the scan evaluates its input more than once, but the state must be updated only once.
        df = checkpoint(batch)
        updates, previous = (
            df.where(F.col("is_new") == is_new).drop("is_new")
            for is_new in (True, False)
        )
        self._changes.write(
            filter_value_changes(
                updates, _KEY_COLUMNS, "seq", "ts", "reading", previous
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._changes.appended()


def _get_previous_updates(updates: DataFrame) -> DataFrame:
    """For each key in a micro-batch, return its latest update from earlier micro-batches."""
    micros = F.timestamp_diff("microsecond", F.expr(_EPOCH), "ts").alias("micros")
    encoded = updates.select(*_KEY_COLUMNS, micros, "seq", "reading").fillna(
        {"reading": float("nan")}
    )
    candidates = encoded.mapInArrow(_get_latest_per_input, _KEYED_STATE_SCHEMA)
    # PySpark converts each column to pandas separately for every group, so pack the update into a single struct.
    grouped = candidates.select(
        *_KEY_COLUMNS, F.struct(*_STATE_FIELDS).alias("update")
    ).groupBy(_KEY_COLUMNS)
    previous = grouped.applyInPandasWithState(
        _advance,
        _STATE_OUTPUT_SCHEMA,
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    ts = F.timestamp_add("microsecond", "micros", F.expr(_EPOCH)).alias("ts")
    return previous.where("was_known").select(
        "seq", *_KEY_COLUMNS, ts, "reading", F.lit(False).alias("is_new")
    )


def _get_latest_per_input(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sorted_table = pa.table(batch).sort_by(
            [("micros", "ascending"), ("seq", "ascending")]
        )
        aggregations = [
            (name, "last") for name in batch.schema.names if name not in _KEY_COLUMNS
        ]
        latest = sorted_table.group_by(_KEY_COLUMNS, use_threads=False).aggregate(
            aggregations
        )
        yield from latest.rename_columns(batch.schema.names).to_batches()


def _advance(
    key: tuple, candidates: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Keep the latest update in the state and emit the previous state, yielding a row even for a new key.

    A Python worker flushes state updates to Spark only with a full batch of output rows. If new keys emitted
    nothing, it would buffer all of their state updates until the end of the partition.
    """
    previous = state.getOption
    latest = max(
        _ordering_key(update) for pdf in candidates for *_, update in pdf.to_numpy()
    )
    if previous is None or latest > previous:
        state.update(latest)
    output_row = *key, *(previous or [None] * len(_STATE_FIELDS)), previous is not None
    yield pd.DataFrame(
        np.array([output_row], object), columns=_STATE_OUTPUT_COLUMNS, dtype=object
    )


def _ordering_key(update: dict) -> tuple:
    """Convert an update to a comparable tuple. Nulls become NaN so they never compare greater than a known value."""
    return tuple(
        np.nan if update[name] is None else update[name] for name in _STATE_FIELDS
    )
