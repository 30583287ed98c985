"""Base classes and helpers for streaming jobs: startup, checkpoint recovery and exactly-once batch commits."""

from abc import ABC, abstractmethod
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tellerhouse.session import (
    SHUFFLE_PARTITIONS_KEY,
    session_settings,
    get_shuffle_partitions,
)
from tellerhouse.sources.versioned import Note, VersionedTable

# State can be large, so by default it is kept in RocksDB rather than on the executors' heaps.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def file_stream(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in ``path``. A backlog is split into batches of ``batch_bytes``."""
    options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def is_batch_committed(table: VersionedTable, batch_id: int) -> bool:
    """Return whether a batch has been committed to the table. Its ID is recorded atomically with its rows."""
    return batch_id <= next(table.notes("batch_id"), -1)


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job that stores its checkpoint and outputs under ``root``."""

    spark: SparkSession
    root: str

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the query over the input streams and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job, with a trigger such as ``processingTime="1 minute"``."""
        writer = self.writer(*streams).option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )
        defaults = {
            **_STATE_DEFAULTS,
            SHUFFLE_PARTITIONS_KEY: str(get_shuffle_partitions(self.spark)),
        }
        missing_settings = {
            key: value
            for key, value in defaults.items()
            if self.spark.conf.get(key, None) is None
        }
        with session_settings(self.spark, missing_settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def run_available(self, *streams: DataFrame) -> None:
        """Process everything that has arrived since the last run, then stop."""
        self.start(*streams, availableNow=True).awaitTermination()


@dataclass(frozen=True)
class TableJob(StreamJob):
    """A streaming job that commits each micro-batch as a new table snapshot."""

    output_mode: ClassVar[str] = "append"
    partition_by: ClassVar[str | None] = None
    batches_per_compaction: int = field(default=32, kw_only=True)

    @property
    def table(self) -> VersionedTable:
        """The job's target table."""
        return VersionedTable(self.spark, f"{self.root}/table", self.partition_by)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful operations."""
        return stream

    @abstractmethod
    def commit(self, batch_df: DataFrame, note: Note) -> None:
        """Apply a transformed micro-batch, ending with one commit to :attr:`table` with ``note`` as its metadata."""

    def outputs(self) -> list[VersionedTable]:
        """Return all tables that the job commits to."""
        return [self.table]

    def compact(self, batch_count: int) -> None:
        """Compact the outputs after ``batch_count`` total batches, a multiple of :attr:`batches_per_compaction`.

        Compaction is tiered: every :attr:`batches_per_compaction` writes in one tier are merged into one in the next.
        Both a table's folder count and its write amplification grow only logarithmically with the number of batches.
        """
        while (
            self.batches_per_compaction > 1
            and batch_count % self.batches_per_compaction == 0
        ):
            batch_count //= self.batches_per_compaction
            for table in self.outputs():
                table.consolidate(self.batches_per_compaction)

    def result(self) -> DataFrame:
        return self.table.read()

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        return (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
        )

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(self.table, batch_id):
            # The batch was committed before the restart, but it must still run so that Spark saves its state.
            batch_df.write.format("noop").mode("append").save()
            return
        # Spark disables adaptive query execution for stateful streams, but the commit is an ordinary batch job.
        with session_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            self.commit(batch_df, {"batch_id": batch_id})
        if (batch_id + 1) % self.batches_per_compaction == 0:
            self.compact(batch_id + 1)
