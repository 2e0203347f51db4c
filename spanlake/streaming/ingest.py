"""Continuous ingestion of requests into Bronze."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spanlake.plans.ingest import land_requests
from spanlake.schemas import REQUEST
from spanlake.streaming.feeds import poll_flush_triggers, read_parquet_stream
from spanlake.streaming.runtime import Run, await_queries


def start_ingest(
    requests: DataFrame, bronze: str, errors: str, run: Run
) -> StreamingQuery:
    """Validate and convert a stream of requests, writing each exactly once to Bronze or the error directory.

    Each micro-batch reloads the stored schema, so schema changes take effect without a restart.
    """
    return run.start(
        requests, lambda batch: land_requests(batch.rows, bronze, errors, batch.name)
    )


def ingest_folder(
    spark: SparkSession, source_dir: str, bronze: str, errors: str, run: Run
) -> None:
    """Ingest requests from `source_dir` every trigger interval or every 64 MB (by default), whichever comes first."""
    for _ in poll_flush_triggers(spark, source_dir, run):
        await_queries(
            start_ingest(
                read_parquet_stream(spark, source_dir, REQUEST),
                bronze,
                errors,
                replace(run, catch_up=True),
            )
        )
