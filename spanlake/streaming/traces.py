"""Incremental tracking of complete traces, with no time limit and a per-batch cost independent of history size.

Spans are written to a log partitioned by arrival day. Keyed streaming state stores each span's current copy
and the day partitions of each span and trace. A batch looks up only its own keys and reads only those partitions.
The state also identifies new keys. A new trace is read directly from the batch, so only traces that
continue from earlier batches are fetched from the log.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spanlake.operators.evaluation import counting
from spanlake.session import settings
from spanlake.sources import files
from spanlake.sources.scratch import Scratch
from spanlake.sources.writers import append_once
from spanlake.streaming.runtime import MicroBatch, Run

# Maximum number of keys to broadcast. This many IDs take a few tens of megabytes.
_BROADCAST_KEYS = 500_000
# Spans consist mostly of hexadecimal IDs, which the default codec compresses poorly.
_SCRATCH_COMPRESSION_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}


@dataclass(frozen=True)
class TraceChanges:
    """The trace changes produced by one micro-batch.

    arrived: the current copy of each span in the batch.
    touched: the `trace_id` of every trace that contains or previously contained one of those spans.
    current: the current copy of every span in those traces.
    copies: every copy that has ever been current for a span in those traces.
    fetched: the subset of `copies` read from the log, for traces that continue from earlier batches.
    """

    batch: MicroBatch
    arrived: DataFrame
    touched: DataFrame
    current: DataFrame
    copies: DataFrame
    fetched: DataFrame


def start_trace_change_stream(
    span_copies: DataFrame,
    select_current: Callable[[str], Column],
    run: Run,
    process_changes: Callable[[TraceChanges], object],
) -> StreamingQuery:
    """Pass each batch's `TraceChanges` to `process_changes`.

    `span_copies` has the string deduplication key `span`, the arrival date `utc_day`, and a `copy` struct that
    contains a `trace_id`. `select_current` is the aggregate function that picks a span's current copy.
    """
    trace_id = F.col("copy.trace_id")
    span_entry = F.struct(
        F.lit(False).alias("is_trace"), F.col("span").alias("key"), "copy"
    )
    trace_entry = F.struct(
        F.lit(True).alias("is_trace"), trace_id.alias("key"), F.lit(None).alias("copy")
    )
    # In a streaming query, current_timestamp() is the batch timestamp, which stays the same on replay.
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    state_updates = (
        span_copies.select("utc_day", F.inline(F.array(span_entry, trace_entry)))
        .filter(F.col("key").isNotNull())
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("key", "is_trace")
        .agg(
            select_current("copy").alias("copy"),
            F.collect_set("utc_day").alias("days"),
            is_new,
        )
    )

    def process_batch(batch: MicroBatch) -> object:
        with Scratch(batch.rows.sparkSession) as scratch:
            return process_changes(
                _compute_trace_changes(
                    batch, select_current, f"{run.checkpoint}/spans", scratch
                )
            )

    with settings(span_copies.sparkSession, _SCRATCH_COMPRESSION_SETTINGS):
        return run.part("traces").start_stateful(state_updates, process_batch, "update")


def _compute_trace_changes(
    batch: MicroBatch,
    select_current: Callable[[str], Column],
    log_path: str,
    scratch: Scratch,
) -> TraceChanges:
    """Append the batch's spans to the log and compute its changes, fetching earlier spans for traces with history."""
    state_updates = batch.rows
    is_trace = F.col("is_trace")
    spans = state_updates.filter(~is_trace)
    # Write each copy to all of its span's day partitions, so any read of a stale copy also finds its replacement.
    log_entries = spans.select("key", "copy", F.explode("days").alias("utc_day"))
    append_once(log_entries, log_path, batch.name, ["utc_day"])

    trace_id = (
        F.when(is_trace, F.col("key"))
        .otherwise(F.col("copy.trace_id"))
        .alias("trace_id")
    )
    trace_refs = state_updates.select(
        trace_id, "is_trace", "is_new", F.explode("days").alias("day")
    )
    observation = Observation()
    observed_refs = trace_refs.observe(
        observation,
        F.collect_set("day").cast("array<string>").alias("days"),
        F.count_if(F.col("trace_id").isNull() & ~F.col("is_new")).alias("untraced"),
    )
    stat_exprs = {
        "unlocated": F.count_if(~F.col("is_named")),
        "continued": F.count_if("has_history"),
    }
    with counting(state_updates.sparkSession):
        affected_traces, stats = scratch.keep_measured(
            _find_affected_traces(observed_refs), **stat_exprs
        )
    days = list(observation.get["days"])
    untraced_count = observation.get["untraced"]
    batch_spans = spans.select("copy.*")
    traced_spans = batch_spans.filter(F.col("trace_id").isNotNull())
    if not stats["continued"] and not untraced_count:
        return TraceChanges(
            batch,
            batch_spans,
            affected_traces.select("trace_id"),
            traced_spans,
            traced_spans,
            traced_spans.limit(0),
        )

    def fetch_history(
        affected_traces: DataFrame, stats: dict
    ) -> tuple[DataFrame, bool]:
        # If a trace's key is not in this batch, its partitions are unknown and the whole log must be scanned.
        span_log = _read_day_partitions(
            log_entries, log_path, None if stats["unlocated"] else days
        )
        return _get_logged_versions(
            span_log,
            _get_traces_with_history(affected_traces, stats["continued"]),
            scratch,
        )

    versions, has_moved_spans = fetch_history(affected_traces, stats)
    if has_moved_spans or untraced_count:
        # A correction moved a span out of a trace. If the span is in this batch, its previous trace is affected too.
        history = (
            _read_day_partitions(log_entries, log_path, days)
            if untraced_count
            else versions
        )
        redelivered = history.join(spans.filter(~F.col("is_new")), "key", "left_semi")
        previous_refs = redelivered.select(
            "copy.trace_id",
            F.lit(False).alias("is_trace"),
            F.lit(False).alias("is_new"),
        )
        fetched_trace_count = stats["continued"]
        affected_traces, stats = scratch.keep_measured(
            _find_affected_traces(trace_refs.drop("day").unionByName(previous_refs)),
            **stat_exprs,
        )
        if stats["continued"] > fetched_trace_count:
            versions, _ = fetch_history(affected_traces, stats)

    traces_with_history = _get_traces_with_history(affected_traces, stats["continued"])
    fetched = versions.select("copy.*")
    current_versions = (
        versions.groupBy("key")
        .agg(select_current("copy").alias("copy"))
        .select("copy.*")
    )
    new_trace_spans = traced_spans.join(traces_with_history, "trace_id", "left_anti")
    current = new_trace_spans.unionByName(
        current_versions.join(traces_with_history, "trace_id", "left_semi")
    )
    return TraceChanges(
        batch,
        batch_spans,
        affected_traces.select("trace_id"),
        current,
        new_trace_spans.unionByName(fetched),
        fetched,
    )


def _get_logged_versions(
    span_log: DataFrame, traces: DataFrame, scratch: Scratch
) -> tuple[DataFrame, bool]:
    """Return all logged copies of spans that were ever in `traces`, and whether any copy is outside those traces."""
    keys = (
        span_log.select("key", "copy.trace_id")
        .join(traces, "trace_id", "left_semi")
        .select("key")
    )
    materialized_keys, key_stats = scratch.keep_measured(keys, rows=F.count("*"))
    matching_entries = span_log.join(
        _broadcast_if_small(materialized_keys, key_stats["rows"]), "key", "left_semi"
    )
    versions, version_stats = scratch.keep_measured(matching_entries, rows=F.count("*"))
    return versions, version_stats["rows"] > key_stats["rows"]


def _find_affected_traces(trace_refs: DataFrame) -> DataFrame:
    """Return the traces that contain or previously contained a span in the batch.

    `trace_refs` holds the trace references from the batch's span and trace keys. `has_history` is true if an earlier
    batch contained the trace or one of its spans. `is_named` is true if this batch includes the trace's key, and
    therefore its day partitions.
    """
    is_trace = F.col("is_trace")
    return (
        trace_refs.groupBy("trace_id")
        .agg(
            F.bool_or(~is_trace).alias("has_span"),
            F.bool_or(~F.col("is_new")).alias("has_history"),
            F.bool_or(is_trace).alias("is_named"),
        )
        .filter(F.col("has_span") & F.col("trace_id").isNotNull())
    )


def _get_traces_with_history(affected_traces: DataFrame, count: int) -> DataFrame:
    return _broadcast_if_small(
        affected_traces.filter("has_history").select("trace_id"), count
    )


def _broadcast_if_small(keys: DataFrame, count: int) -> DataFrame:
    """Broadcast a small set of keys to avoid shuffling the other side of a join. `count` is an upper bound on its size."""
    return F.broadcast(keys) if count <= _BROADCAST_KEYS else keys


def _read_day_partitions(
    template_df: DataFrame, log_path: str, days: list[str] | None
) -> DataFrame:
    partitions = None if days is None else [f"utc_day={day}" for day in days]
    return files.read_parquet(
        template_df.sparkSession, log_path, template_df.schema, partitions
    ).drop("utc_day")
