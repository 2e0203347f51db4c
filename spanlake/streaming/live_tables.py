"""Incremental streaming updates to the Silver and hourly Gold tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spanlake.functions.measures import user_sketch
from spanlake.functions.times import arrival_hour, to_utc_date, hours, parse_timestamp
from spanlake.operators.conversations import assemble_conversations, conversation_part
from spanlake.operators.evaluation import with_column_once
from spanlake.operators.rollups import aggregate_hourly_measures
from spanlake.operators.spans import is_well_formed, tiebreaker_hash
from spanlake.schemas import ARRIVAL_COLUMNS, REPLAY_WINDOW_HOURS
from spanlake.sources import files
from spanlake.sources.keyed import KeyedTable, build_pruning_filters
from spanlake.streaming.runtime import Run
from spanlake.streaming.spans import start_quarantine_stream
from spanlake.streaming.traces import TraceChanges, start_trace_change_stream


def revise_silver(
    changes: TraceChanges, silver: KeyedTable, initially_empty: bool
) -> int:
    """Rebuild the conversations of the affected traces and return their count.

    A correction can remove a root span, which deletes the trace's row. If Silver was empty when the stream
    started, that row is in the start-date partition of one of the trace's roots, so only those are scanned.
    A trace first seen in this batch has an existing row only on a retry, in the partition being written again.
    """
    roots_df = changes.fetched.filter(F.col("content.root").isNotNull())
    pruning_filter = (
        build_pruning_filters(
            roots_df, parse_timestamp("content.root.conversation_start")
        ).days
        if initially_empty
        else None
    )
    return silver.replace(
        changes.touched,
        assemble_conversations(changes.current.drop("trace_id")),
        pruning_filter,
    ).rows


def start_silver(bronze: DataFrame, silver: KeyedTable, run: Run) -> StreamingQuery:
    """Update Silver each micro-batch to match the batch job on all input so far. Late spans are never dropped."""
    spark = silver.spark
    marker_path = f"{run.checkpoint}/began_empty"
    if not files.has_partitions(spark, silver.path):
        files.touch(spark, marker_path)
    initially_empty = files.exists(spark, marker_path)
    span_copy = F.struct(
        parse_timestamp("ingested_at").alias("ingested_ts"),
        F.struct(*ARRIVAL_COLUMNS).alias("arrival"),
        tiebreaker_hash(),
        conversation_part().alias("content"),
        "event_id",
        "trace_id",
    )
    arrival_date = F.coalesce(
        to_utc_date(arrival_hour()), F.date_from_unix_date(F.lit(0))
    )
    columns = (
        F.col("event_id").alias("span"),
        arrival_date.alias("utc_day"),
        span_copy.alias("copy"),
    )
    copies_df = bronze.filter(is_well_formed()).select(*columns)
    return start_trace_change_stream(
        copies_df,
        F.max,
        run,
        lambda changes: revise_silver(changes, silver, initially_empty),
    )


def start_gold_hourly(
    conversations: DataFrame, hourly: KeyedTable, set_aside: str, run: Run
) -> list[StreamingQuery]:
    """Maintain hourly Gold from completed conversations, which arrive in `processed_at` order.

    The state for each open hourly window holds sums and bounded HLL sketches, so `unique_users` is
    approximate. Conversations not processed within a day of their start are quarantined for the batch job.
    """
    start_time = F.col("start_ts")
    processed_at = F.col("processed_at")
    quarantine_reason = (
        F.when(start_time.isNull(), "unreadable_start")
        .when(start_time < processed_at - hours(REPLAY_WINDOW_HOURS), "late")
        .when(start_time > processed_at, "future")
    )
    flagged_df = with_column_once(
        conversations, "start_ts", parse_timestamp("conversation_start")
    ).withColumn("reason", quarantine_reason)
    hourly_groups = (
        flagged_df.filter(F.col("reason").isNull())
        .withWatermark("start_ts", f"{REPLAY_WINDOW_HOURS} hours")
        .groupBy("customer_id", "agent_name", F.window("start_ts", "1 hour"))
    )
    unique_users = F.hll_sketch_estimate(user_sketch()).alias("unique_users")
    updates_df = aggregate_hourly_measures(hourly_groups, unique_users).withColumn(
        "hour_bucket", F.col("window.start")
    )
    return [
        run.part("hourly").start_stateful(
            updates_df, lambda batch: hourly.upsert(batch.rows).rows, "update"
        ),
        start_quarantine_stream(
            flagged_df.filter(F.col("reason").isNotNull()), set_aside, run
        ),
    ]
