"""Streaming alerts for high failure rates, stalled traces and likely hallucinations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spanlake.functions.measures import has_failed, is_answer, is_kind
from spanlake.functions.times import (
    HOUR_SECONDS,
    arrival_hour,
    to_utc_date,
    hours_since_epoch,
    hours,
)
from spanlake.models.hallucination import ANSWER_FIELDS, Scorer
from spanlake.operators.spans import is_well_formed, start_ts
from spanlake.schemas import DOUBLE, LONG, STRING, TIMESTAMP, struct_schema
from spanlake.sources import files
from spanlake.sources.keyed import KeyedTable, TableLayout, build_pruning_filters
from spanlake.sources.scratch import Scratch
from spanlake.sources.writers import append_once
from spanlake.streaming.runtime import MicroBatch, Run
from spanlake.streaming.spans import get_on_time_copies, start_span_change_stream
from spanlake.streaming.totals import add_to_stored_totals, weighted_sum
from spanlake.streaming.traces import TraceChanges, start_trace_change_stream

_WINDOW = struct_schema(agent_name=STRING, window_start=TIMESTAMP, window_end=TIMESTAMP)

CALL_WINDOWS = TableLayout(
    struct_schema(_WINDOW, calls=LONG, failed_calls=LONG, last_batch=STRING),
    key=tuple(_WINDOW.names),
    by_time="window_start",
)
ERROR_ALERTS = TableLayout(
    struct_schema(_WINDOW, calls=LONG, failed_calls=LONG, failure_rate=DOUBLE),
    key=("agent_name", "window_start"),
    by_time="window_start",
)
STALLED_TRACES = TableLayout(
    struct_schema(
        trace_id=STRING,
        first_hour=TIMESTAMP,
        spans_by_deadline=LONG,
        resolved_hour=TIMESTAMP,
    ),
    key=("trace_id",),
    by_time="first_hour",
)
ANSWER_SCORE = struct_schema(
    event_id=STRING,
    answer_hash=LONG,
    trace_id=STRING,
    agent_name=STRING,
    model=STRING,
    start_ts=TIMESTAMP,
    score=DOUBLE,
)


def start_error_alerts(
    bronze: DataFrame,
    alerts: KeyedTable,
    run: Run,
    fewest_failures: int = 3,
    lowest_rate: float = 0.25,
) -> StreamingQuery:
    """Maintain an alert for each agent and 15-minute sliding window with a high call failure rate.

    An alert is raised in the micro-batch that reaches both thresholds, and is retracted if later
    calls bring the window's failure rate back down.
    """
    window_totals = KeyedTable(alerts.spark, f"{run.checkpoint}/windows", CALL_WINDOWS)

    def update_alerts(batch: MicroBatch) -> int:
        deltas_df = (
            batch.rows.filter(F.col("failed").isNotNull())
            .groupBy("agent_name", F.window("start_ts", "15 minutes", "5 minutes"))
            .agg(
                F.sum("weight").alias("calls"),
                weighted_sum(F.col("failed")).alias("failed_calls"),
            )
            .withColumns(
                {
                    "window_start": F.col("window.start"),
                    "window_end": F.col("window.end"),
                }
            )
            .drop("window")
        )
        pruning_filter = build_pruning_filters(deltas_df, "window_start").hours
        with Scratch(alerts.spark) as scratch:
            totals_df = scratch.keep(
                add_to_stored_totals(deltas_df, window_totals, pruning_filter, batch)
            )
            window_totals.upsert(totals_df)
            alerts_df = totals_df.withColumn(
                "failure_rate", F.try_divide("failed_calls", "calls")
            ).filter(
                (F.col("failed_calls") >= fewest_failures)
                & (F.col("failure_rate") >= lowest_rate)
            )
            return alerts.replace(
                totals_df.select(*ERROR_ALERTS.key), alerts_df, pruning_filter
            ).rows

    failed = F.when(is_kind("llm_call", "tool_call"), has_failed("status")).alias(
        "failed"
    )
    return start_span_change_stream(
        bronze, ["agent_name", failed], run.part("alerts"), update_alerts
    )


def _find_traces_missing_root(spans_df: DataFrame, deadline_hours: int) -> DataFrame:
    """Return traces with no root span within their deadline, even if the deadline has not passed yet."""
    is_within_deadline = F.col("arrival_hour") <= F.col("first_hour") + hours(
        deadline_hours
    )
    return (
        spans_df.groupBy("trace_id", "arrival_hour")
        .agg(F.count("*").alias("spans"), F.bool_or("is_root").alias("has_root"))
        .withColumn(
            "first_hour", F.min("arrival_hour").over(Window.partitionBy("trace_id"))
        )
        .groupBy("trace_id", "first_hour")
        .agg(
            F.sum(F.when(is_within_deadline, F.col("spans"))).alias(
                "spans_by_deadline"
            ),
            F.min(F.when(F.col("has_root"), F.col("arrival_hour"))).alias(
                "resolved_hour"
            ),
            F.bool_or(F.col("has_root") & is_within_deadline).alias("closed_in_time"),
        )
        .filter(~F.col("closed_in_time"))
        .drop("closed_in_time")
    )


def start_stalled_traces(
    bronze: DataFrame, alerts: KeyedTable, run: Run, deadline_hours: int = 2
) -> StreamingQuery:
    """Alert on traces with no root span `deadline_hours` after their first span, and record late root arrivals.

    Deadlines are based on arrival hour. Traces without an on-time root are held in a pending table by their
    first hour, so as time advances only the hours whose deadline has just passed are read.
    """
    spark = alerts.spark
    checked_hours_dir = f"{run.checkpoint}/checked_hours"
    pending_traces = KeyedTable(spark, f"{run.checkpoint}/waiting", STALLED_TRACES)

    def get_overdue_cutoff(epoch_hour: int) -> Column:
        return F.timestamp_seconds(F.lit((epoch_hour - deadline_hours) * HOUR_SECONDS))

    def update_alerts(changes: TraceChanges) -> int:
        latest_hour = changes.arrived.agg(
            F.max(hours_since_epoch("arrival_hour"))
        ).first()[0]
        last_checked_hour = max(
            map(int, files.list_names(spark, checked_hours_dir)), default=latest_hour
        )
        previous_cutoff = get_overdue_cutoff(last_checked_hour)
        cutoff = get_overdue_cutoff(max(last_checked_hour, latest_hour))
        affected_days_filter = build_pruning_filters(
            changes.copies, "arrival_hour"
        ).days
        expiring_days_filter = F.col("utc_day").between(
            to_utc_date(previous_cutoff), to_utc_date(cutoff)
        )

        pending_traces.replace(
            changes.touched,
            _find_traces_missing_root(changes.current, deadline_hours),
            affected_days_filter,
        )
        overdue_df = (
            pending_traces.read(affected_days_filter | expiring_days_filter)
            .filter(F.col("first_hour") < cutoff)
            .drop("processed_at")
        )
        updated_df = overdue_df.filter(F.col("first_hour") < previous_cutoff).join(
            changes.touched, "trace_id", "left_semi"
        )
        newly_overdue_df = overdue_df.filter(F.col("first_hour") >= previous_cutoff)
        write_result = alerts.replace(
            changes.touched,
            newly_overdue_df.unionByName(updated_df),
            affected_days_filter,
        )
        files.touch(spark, f"{checked_hours_dir}/{max(last_checked_hour, latest_hour)}")
        return write_result.rows

    copies_df = get_on_time_copies(
        bronze, "trace_id", is_kind("conversation").alias("is_root")
    ).select(
        F.concat_ws(" ", F.unix_micros("start_ts"), "event_id").alias("span"),
        to_utc_date("copy.arrival_hour").alias("utc_day"),
        "copy",
    )
    return start_trace_change_stream(copies_df, F.min, run, update_alerts)


def start_answer_scoring(
    bronze: DataFrame,
    scorer: Scorer,
    scores: str,
    alerts: str,
    run: Run,
    threshold: float = 0.5,
) -> StreamingQuery:
    """Score each answer once on arrival, regardless of event time, and rescore it if a correction changes its text.

    Answers scoring at least `threshold` are also written to `alerts`. There is no watermark, so the
    deduplication state retains every answer's event ID and hash indefinitely.
    """

    def score_batch(batch: MicroBatch) -> None:
        with Scratch(batch.rows.sparkSession) as scratch:
            scored_df = scratch.keep(
                scorer(batch.rows).select(*ANSWER_SCORE.names, "utc_day")
            )
            append_once(scored_df, scores, batch.name, ["utc_day"])
            append_once(
                scored_df.filter(F.col("score") >= threshold),
                alerts,
                batch.name,
                ["utc_day"],
            )

    answers_df = bronze.filter(is_well_formed() & is_answer()).select(
        "event_id",
        F.xxhash64("output_payload.response_preview").alias("answer_hash"),
        start_ts(),
        to_utc_date(arrival_hour()).alias("utc_day"),
        *ANSWER_FIELDS,
    )
    return run.start_stateful(
        answers_df.dropDuplicates(["event_id", "answer_hash"]), score_batch, "append"
    )
