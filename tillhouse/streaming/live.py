"""Helpers for reading file streams and running the streaming queries that maintain tables."""

from __future__ import annotations

import logging
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.session import sql_default
from tillhouse.sources.files import can_upload_local_files
from tillhouse.sources.lake import Lake
from tillhouse.sources.revised import MergeOnReadTable
from tillhouse.sources.table import Table, maximize_write_parallelism

log = logging.getLogger(__name__)

_POLL_SECONDS = 0.05
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the state row count for progress metrics adds a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_CHANGELOG_CHECKPOINTING_CONF = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)


def arrivals(source: Table, files_per_batch: int = 1000) -> DataFrame:
    """Read a table's files as a stream, using its declared schema."""
    reader = source.spark.readStream.schema(source.schema).format(source.file_format)
    options = {
        "maxFilesPerTrigger": files_per_batch,
        "recursiveFileLookup": source.nested,
        # By default, Spark skips new files whose timestamp is more than a week old.
        "maxFileAge": "36500d",
    }
    return reader.load(source.path, **options).select(*source.schema.names)


@dataclass(frozen=True)
class LiveTable:
    """A table and the stream that maintains it. All run modes resume from the checkpoint."""

    table: Table | MergeOnReadTable
    writer: DataStreamWriter

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Start the query with a processing-time trigger. It runs until stopped."""
        return self._started(self.writer.trigger(processingTime=every))

    def catch_up(self) -> StreamingQuery:
        """Process all available files, then stop."""
        query = self._started(self.writer.trigger(availableNow=True))
        query.awaitTermination()
        return query

    def run_one_batch(self) -> StreamingQuery:
        """Process the next micro-batch, if any, and stop once the query is idle."""
        query = self.start(every="36500 days")
        try:
            while query.isActive and not query.status["message"].startswith("Waiting"):
                query.awaitTermination(_POLL_SECONDS)
        finally:
            query.stop()
        query.awaitTermination()
        return query

    def _started(self, writer: DataStreamWriter) -> StreamingQuery:
        # Changelog checkpointing keeps recent batches in memory and reinserts their rows on every
        # state reload, so upload RocksDB snapshots instead wherever possible.
        state_conf = {
            **_ROCKSDB_STATE_SETTINGS,
            _CHANGELOG_CHECKPOINTING_CONF: not can_upload_local_files(self.table.spark),
        }
        # A streaming query captures the session configuration when it starts.
        with ExitStack() as stack:
            stack.enter_context(maximize_write_parallelism(self.table.spark))
            for key, value in state_conf.items():
                stack.enter_context(sql_default(self.table.spark, key, value))
            return writer.start()


def create_foreach_batch_table(
    lake: Lake,
    job_name: str,
    stream_df: DataFrame,
    table: Table | MergeOnReadTable,
    process_batch: Callable[[DataFrame, int], None],
    is_single_pass: Callable[[int], bool] | None = None,
) -> LiveTable:
    """Create a ``LiveTable`` that calls ``process_batch`` on each micro-batch.

    For aggregations, a batch contains only the updated groups. Each batch is cached first, unless
    ``is_single_pass(batch_id)`` indicates that ``process_batch`` reads every row exactly once.
    """

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            # State is only committed if the batch is fully computed, even when it is then skipped.
            row_count = batch_df.persist().count()
            process_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()
        log.info("Batch %d of %d rows applied to %s", batch_id, row_count, table.path)

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_single_pass and is_single_pass(batch_id):
            process_batch(batch_df, batch_id)
            log.info("Batch %d applied to %s", batch_id, table.path)
        else:
            process_cached_batch(batch_df, batch_id)

    writer = stream_df.writeStream.option(
        "checkpointLocation", lake.stream_checkpoint(job_name)
    )
    return LiveTable(table, writer.outputMode("update").foreachBatch(handle_batch))


def with_batch_time(stream_df: DataFrame) -> DataFrame:
    """Add a ``batch_time`` column that identifies the micro-batch and is stable across replays."""
    return stream_df.withColumn("batch_time", F.current_timestamp())


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    Unlike ``dropDuplicates``, an aggregation combines duplicates map-side before the shuffle.
    """
    is_new = F.min("batch_time") == F.max("batch_time")
    distinct_df = (
        with_batch_time(stream_df)
        .groupBy(*stream_df.columns)
        .agg(is_new.alias("is_new"))
    )
    return distinct_df.filter("is_new").drop("is_new")
