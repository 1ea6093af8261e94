"""Stream Parquet files from a landing directory into versioned tables."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from farelake.session import scoped_settings
from farelake.storage import Folder
from farelake.streaming.latest import MergeOnReadTable
from farelake.tables import Batch, VersionedTable

BatchWriter = Callable[[DataFrame, Batch], object]

# Store state in RocksDB instead of on the heap, checkpoint only each micro-batch's changes, and
# disable row count tracking, which costs an extra lookup before every write.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class FileStream:
    """The file source, checkpoint and trigger configuration of a streaming job.

    Attributes:
        checkpoint: Durable checkpoint directory from which a restarted job resumes.
        files_per_batch: Maximum files per micro-batch. Defaults to all available files.
        every: Trigger interval, such as '1 minute'. By default the job processes all available
            files and then terminates.
        state_partitions: Number of state store partitions. Defaults to the session's shuffle
            partitions. Each writes one file per micro-batch, and the first run fixes the count.
        compact_every: Number of micro-batches between small-file compactions. This bounds the
            number of slices per table regardless of how long the job runs.
    """

    spark: SparkSession
    landing: str
    checkpoint: str
    files_per_batch: int | None = None
    every: str | None = None
    state_partitions: int | None = None
    compact_every: int = 20

    def read(self, schema: StructType) -> DataFrame:
        """Read the landing directory recursively as a stream with the given schema."""
        reader = self.spark.readStream.schema(schema).option(
            "recursiveFileLookup", "true"
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.landing)

    def start(
        self, df: DataFrame, write_batch: BatchWriter, mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch and its idempotency key to `write_batch`.

        Spark may rerun the last micro-batch after a restart. The rerun has the same key, so tables
        that already committed it skip the write. The key includes the checkpoint's query ID, so
        batches from a new checkpoint never collide with those from an old one.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = json.loads(
                Folder(self.spark, self.checkpoint).read_text("metadata")
            )["id"]
            write_batch(batch_df, Batch(f"stream {query_id}", batch_id))

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            df.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=self.checkpoint)

    def compact_when_due(
        self, batch: Batch, *tables: VersionedTable | MergeOnReadTable
    ) -> None:
        """Compact the tables every `compact_every` batches. Only their sole writer can do this."""
        if (batch.number + 1) % self.compact_every == 0:
            for table in tables:
                table.compact()

    def start_aggregate(
        self,
        df: DataFrame,
        table: VersionedTable,
        write_batch: BatchWriter,
        *,
        mode: str = "update",
        large_state: bool = False,
    ) -> StreamingQuery:
        """Start a stateful aggregation that writes to a single table. See `start`.

        Spark commits a micro-batch's state only when its rows are computed, so batches that the
        table has already committed are still evaluated, using a no-op sink.
        """

        def write_or_replay_batch(batch_df: DataFrame, batch: Batch) -> None:
            if table.includes(batch):
                batch_df.write.format("noop").mode("overwrite").save()
            else:
                write_batch(batch_df, batch)

        settings = dict(LARGE_STATE_SETTINGS) if large_state else {}
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with scoped_settings(self.spark, settings):
            return self.start(df, write_or_replay_batch, mode)
