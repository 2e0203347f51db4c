"""Streaming query lifecycle: startup, triggers and termination."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spanlake.session import settings
from spanlake.sources.scratch import Scratch

log = logging.getLogger(__name__)

# A day of span IDs does not fit on the heap, so use the RocksDB state store with changelog checkpointing.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch. After a failure, Spark retries it with the same rows, number and name."""

    rows: DataFrame
    number: int
    name: str


@dataclass(frozen=True)
class Run:
    """Run configuration for a streaming job.

    checkpoint: shared directory for progress and state. Reuse it to resume the job.
    interval: processing-time trigger interval.
    catch_up: process all currently available input, then stop.
    partitions: number of state and shuffle partitions, defaulting to the session setting. It
        cannot be changed after the first run.
    """

    checkpoint: str
    interval: str = "60 seconds"
    catch_up: bool = False
    partitions: int | None = None

    def part(self, name: str) -> "Run":
        """Return a copy with its own checkpoint subdirectory, for one query of a multi-query job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def start(
        self,
        stream_df: DataFrame,
        batch_handler: Callable[[MicroBatch], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch of `stream_df` to `batch_handler` and logs the result."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            result = batch_handler(
                MicroBatch(batch_df, batch_id, f"{query_id}/{batch_id}")
            )
            log.info(
                "batch %s of %s: %s",
                batch_id,
                self.checkpoint,
                "delivered" if result is None else result,
            )

        trigger_options = (
            {"availableNow": True}
            if self.catch_up
            else {"processingTime": self.interval}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger_options)
        )
        # Only append mode emits output when the watermark advances without new rows.
        spark_conf = _STATE_STORE_SETTINGS | {
            "spark.sql.streaming.noDataMicroBatches.enabled": str(
                output_mode == "append"
            ).lower()
        }
        if self.partitions:
            spark_conf["spark.sql.shuffle.partitions"] = str(self.partitions)
        with settings(stream_df.sparkSession, spark_conf):
            return writer.option("checkpointLocation", self.checkpoint).start()

    def start_stateful(
        self,
        stream_df: DataFrame,
        batch_handler: Callable[[MicroBatch], object],
        output_mode: str,
    ) -> StreamingQuery:
        """Like `start`, but materialize each micro-batch first and skip the handler if it is empty.

        State is then updated once no matter how often `batch_handler` reads the batch, and the handler can
        use adaptive query execution, which Spark disables inside a stateful query.
        """

        def materialize_and_process(batch: MicroBatch) -> dict:
            with Scratch(stream_df.sparkSession) as scratch:
                batch_df, metrics = scratch.keep_measured(batch.rows, rows=F.count("*"))
                result = (
                    batch_handler(replace(batch, rows=batch_df))
                    if metrics["rows"]
                    else None
                )
            return metrics if result is None else metrics | {"written": result}

        return self.start(stream_df, materialize_and_process, output_mode)


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
