"""File stream sources: tailing a live directory and replaying a stored table in arrival order."""

import math
import time
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from spanlake.functions.times import arrival_hour
from spanlake.operators.evaluation import estimated_bytes
from spanlake.schemas import BRONZE
from spanlake.sources import files
from spanlake.sources.scratch import Scratch
from spanlake.sources.tables import INPUT_SCHEMAS, get_input_path, read_input
from spanlake.sources.versions import downcast_to_schema, load_schema_versions, widened
from spanlake.streaming.runtime import Run, await_queries

# A job takes a stream and a `run` keyword argument, and starts one or more queries.
Job = Callable[..., StreamingQuery | list[StreamingQuery]]

# The amount of pending input that triggers a flush. It is also the per-core size limit of a micro-batch.
FLUSH_BYTES = "spark.spanlake.deliveryBytes"
_DEFAULT_FLUSH_BYTES = str(64 * 1024 * 1024)

# By default Spark ignores files more than a week older than the newest file.
_UNLIMITED_FILE_AGE = "1000000d"
_POLL_SECONDS = 1.0

# A replayed batch uses one task per core, subject to these bounds on rows per task.
_MIN_ROWS_PER_TASK = 2_000
_MAX_ROWS_PER_TASK = 1_000_000


def _get_flush_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(FLUSH_BYTES, _DEFAULT_FLUSH_BYTES))


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input size of a micro-batch. Excess input is deferred to the next batch."""
    return _get_flush_bytes(spark) * spark.sparkContext.defaultParallelism


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, **options
) -> DataFrame:
    """Stream existing and new Parquet files from `path`, oldest first, with no file age limit."""
    default_options = {
        "maxFileAge": _UNLIMITED_FILE_AGE,
        "maxBytesPerTrigger": get_max_batch_bytes(spark),
    }
    return (
        spark.readStream.schema(schema)
        .options(**default_options | options)
        .parquet(path)
    )


def read_bronze_stream(spark: SparkSession, bronze: str) -> DataFrame:
    """Read Bronze as a stream. Restart the stream after widening a field's type."""
    return downcast_to_schema(
        read_parquet_stream(
            spark, bronze, widened(BRONZE, load_schema_versions(spark, bronze)[-1].span)
        ),
        BRONZE,
    )


def read_table_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream an input table in place, for jobs that do not depend on arrival order."""
    # A glob pattern lets the path match either a single file or a directory.
    return read_parquet_stream(
        spark, get_input_path(data_dir, f"{{{table_name}}}"), INPUT_SCHEMAS[table_name]
    )


def poll_flush_triggers(
    spark: SparkSession, source_dir: str, run: Run
) -> Iterator[None]:
    """Yield immediately, then whenever the trigger interval elapses or `FLUSH_BYTES` (default 64 MB) of input arrives.

    A catch-up run yields only once.
    """
    interval_seconds = (
        spark._jvm.org.apache.spark.sql.streaming.Trigger.ProcessingTime(
            run.interval
        ).intervalMs()
        / 1000
    )
    while True:
        deadline = time.monotonic() + interval_seconds
        threshold_bytes = files.folder_size_bytes(spark, source_dir) + _get_flush_bytes(
            spark
        )
        yield
        if run.catch_up:
            return
        while (
            time.monotonic() < deadline
            and files.folder_size_bytes(spark, source_dir) < threshold_bytes
        ):
            time.sleep(min(_POLL_SECONDS, interval_seconds))


def create_replay_run(rows: DataFrame, batches: int = 1) -> Run:
    """Create a catch-up run with its partition count sized for one batch of `rows`."""
    spark = rows.sparkSession
    rows_per_batch = rows.count() / _estimate_batch_count(rows, batches)
    parallelism = min(
        spark.sparkContext.defaultParallelism, rows_per_batch / _MIN_ROWS_PER_TASK
    )
    num_tasks = math.ceil(max(1, parallelism, rows_per_batch / _MAX_ROWS_PER_TASK))
    return Run(Scratch(spark).root, catch_up=True, partitions=num_tasks)


def _estimate_batch_count(rows: DataFrame, min_batches: int) -> int:
    return max(
        min_batches,
        math.ceil(estimated_bytes(rows) / get_max_batch_bytes(rows.sparkSession)),
    )


def replay(
    rows: DataFrame,
    arrival_time: Column,
    batches: int,
    job: Job,
    at_end: Callable[[Run], None] | None = None,
) -> None:
    """Replay stored rows through a job in `batches` similar-sized batches by `arrival_time`, or more for large inputs.

    Rows are copied to scratch space without a shuffle; those with a null arrival time go in the first batch.
    Batches are released one at a time, and for each the job resumes from its checkpoint and catches up.
    The optional `at_end` callback signals end of input, after which the job is resumed once more.
    """
    spark, run, batches = (
        rows.sparkSession,
        create_replay_run(rows, batches),
        _estimate_batch_count(rows, batches),
    )
    arrival_micros = F.unix_micros(arrival_time)
    percentiles = [n / batches for n in range(1, batches + 1)]
    boundaries = sorted(
        set(
            (
                rows.agg(
                    F.percentile_approx(arrival_micros, percentiles, 100 * batches)
                ).first()[0]
                or []
            )[:-1]
        )
    )
    batch_index = F.size(
        F.filter(
            F.lit(boundaries).cast("array<long>"),
            lambda boundary: arrival_micros > boundary,
        )
    )
    with Scratch(spark) as scratch:
        writer = rows.withColumn("batch", batch_index).write.partitionBy("batch")
        rows_per_task = math.ceil(rows.count() / batches / run.partitions)
        writer.option("maxRecordsPerFile", rows_per_task).parquet(
            scratch.path("waiting"), compression="zstd"
        )
        files.touch(spark, scratch.path("released/_created"))
        stream_df = read_parquet_stream(
            spark,
            scratch.path("released"),
            rows.schema,
            recursiveFileLookup=True,
            maxBytesPerTrigger=2**62,
        )

        def process_available_input() -> None:
            queries = job(stream_df, run=run)
            await_queries(*queries if isinstance(queries, list) else [queries])

        for batch_dir in sorted(
            files.partition_folders(spark, scratch.path("waiting"), 1), key=len
        ):
            files.move_folder(
                spark,
                scratch.path(f"waiting/{batch_dir}"),
                scratch.path(f"released/{batch_dir}"),
            )
            process_available_input()
        if at_end:
            at_end(run)
            process_available_input()


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    batches: int,
    job: Job,
    without: Sequence[str] = (),
    **options,
) -> None:
    """Replay an input table in arrival order, dropping the unused columns listed in `without`. See `replay`."""
    arrival_time_by_table = {
        "ingest_requests": F.col("received_at"),
        "bronze_events": arrival_hour(),
        "silver_conversations": F.col("processed_at"),
    }
    replay(
        read_input(spark, data_dir, table_name).drop(*without),
        arrival_time_by_table[table_name],
        batches,
        job,
        **options,
    )
