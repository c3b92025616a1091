"""Base class for streaming jobs: a checkpointed query, idempotent batch writes, and table replay."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyloom.operators.ordering import split_into_ordered_batches
from tallyloom.session import configured
from tallyloom.settings import SHUFFLE_PARTITIONS
from tallyloom.storage.files import join_path

# A replay targets one partition per core, subject to these bounds on input rows per partition.
_MIN_ROWS_PER_PARTITION = 25_000
_MAX_ROWS_PER_PARTITION = 1_000_000

# RocksDB keeps per-key state on executor disk instead of the heap, and each batch uploads only its changelog.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state."
    "RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint, state and result in ``folder``.

    On restart, Spark retries an uncommitted micro-batch with the same batch id. Subclasses use that id as the table
    version, so a retry overwrites the first attempt and every row is counted exactly once.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. Each output micro-batch is passed to ``store``."""
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Update the stored result with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def start(
        self, stream: DataFrame, num_partitions: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start or resume the query. ``trigger`` is forwarded to ``DataStreamWriter.trigger``.

        ``num_partitions`` defaults to the session's shuffle partitions and cannot change after the first start.
        Jobs in update mode use the RocksDB state store unless the session configures another provider.
        """
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.store)
        )
        writer = writer.trigger(**trigger) if trigger else writer
        conf = {
            SHUFFLE_PARTITIONS.name: num_partitions or SHUFFLE_PARTITIONS.of(self.spark)
        }
        if self.output_mode == "update":
            conf |= {
                name: self.spark.conf.get(name, value)
                for name, value in _STATE_STORE_CONF.items()
            }
        with configured(self.spark, conf):
            return writer.start(checkpointLocation=join_path(self.folder, "checkpoint"))

    def catch_up(self, stream: DataFrame, num_partitions: int | None = None) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream, num_partitions, availableNow=True).awaitTermination()

    def replay(self, df: DataFrame, order_by: str, num_batches: int = 3) -> DataFrame:
        """Replay ``df`` through a new job in batches of ascending ``order_by``, and return the final result.

        The query stops after each batch and resumes from its checkpoint for the next.
        """
        # Every batch writes files for every state partition, and Spark cannot coalesce those automatically.
        cores = self.spark.sparkContext.defaultParallelism
        n_rows = df.count()
        target_partitions = max(
            min(cores, 1 + n_rows // _MIN_ROWS_PER_PARTITION),
            n_rows // _MAX_ROWS_PER_PARTITION,
        )
        num_partitions = min(target_partitions, SHUFFLE_PARTITIONS.of(self.spark))

        input_dir = join_path(self.folder, "inbox")
        for batch_no, batch in enumerate(
            split_into_ordered_batches(df, order_by, num_batches)
        ):
            batch.write.parquet(
                input_dir, mode="append" if batch_no else "errorifexists"
            )
            self.catch_up(
                self.spark.readStream.schema(df.schema).parquet(input_dir),
                num_partitions,
            )
        return self.result()
