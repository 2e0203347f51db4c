"""Streaming span deduplication, with quarantine for spans that are not on time.

All jobs here expect Bronze rows ordered by partition hour. Order within an hour does not matter.
Whether a span is on time depends only on its own start and arrival, never on the watermark, and a span
is revised if an earlier copy arrives in a later batch. Results are therefore independent of batch boundaries.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spanlake.functions.times import arrival_hour, to_utc_date, hours, parse_timestamp
from spanlake.operators.evaluation import with_column_once
from spanlake.operators.spans import is_well_formed, tiebreaker_hash
from spanlake.schemas import REPLAY_WINDOW_HOURS
from spanlake.sources.files import exists
from spanlake.sources.rewrites import Folders
from spanlake.sources.scratch import Scratch
from spanlake.sources.writers import append_once
from spanlake.streaming.runtime import MicroBatch, Run

# An on-time span starts within its arrival hour or the replay window before it. The watermark delay
# covers both, so an on-time span is never dropped as late data.
LATENESS = f"{REPLAY_WINDOW_HOURS + 1} hours"

EMITTED_FIELDS = ("trace_id", "span_id", "agent_name", "span_kind")

_SPAN_KEY = ["event_id", "start_ts"]


def with_timeliness(bronze: DataFrame) -> DataFrame:
    """Return well-formed rows with `start_ts`, `arrival_hour` and a quarantine `reason` (null if on time)."""
    spans = with_column_once(
        bronze.filter(is_well_formed()), "start_ts", parse_timestamp("start_time")
    )
    spans = with_column_once(spans, "arrival_hour", arrival_hour())
    start = F.col("start_ts")
    arrival = F.col("arrival_hour")
    reason = (
        F.when(start.isNull(), "unreadable_start")
        .when(arrival.isNull(), "no_arrival_hour")
        .when(start < arrival - hours(REPLAY_WINDOW_HOURS), "late")
        .when(start >= arrival + hours(1), "future")
    )
    return spans.withColumn("reason", reason)


def get_on_time_copies(bronze: DataFrame, *columns: Column | str) -> DataFrame:
    """Return `event_id`, `start_ts` and a `copy` struct for each on-time row. The earliest copy sorts first."""
    ingested_ts = parse_timestamp("ingested_at")
    max_long = F.lit(2**63 - 1)
    copy = F.struct(
        "arrival_hour",
        F.coalesce(F.unix_micros(ingested_ts), max_long).alias("sent"),
        tiebreaker_hash(),
        *columns,
    )
    return (
        with_timeliness(bronze)
        .filter(F.col("reason").isNull())
        .select("event_id", "start_ts", copy.alias("copy"))
    )


def deduplicate_spans(bronze: DataFrame, *columns: Column | str) -> DataFrame:
    """Emit `event_id`, `start_ts`, `arrival_hour` and `columns` for each span as soon as its first copy arrives.

    Intended for update mode. `dropDuplicates` would shuffle all copies in a batch and keep an arbitrary
    one; this aggregation keeps the earliest and combines copies before the shuffle. A span is re-emitted
    with `is_revised` set if a later batch contains an earlier copy. The watermark evicts its state once no
    further copy can be on time.
    """
    batch_time = F.unix_micros(F.current_timestamp())
    return (
        get_on_time_copies(bronze, *columns)
        .withColumn("batch", batch_time)
        .withWatermark("start_ts", LATENESS)
        .groupBy(*_SPAN_KEY)
        .agg(
            F.min(F.struct("copy", "batch")).alias("first"),
            F.max("batch").alias("last_batch"),
            (F.bit_or("batch") != F.bit_and("batch")).alias("is_revised"),
        )
        .filter(F.col("first.batch") == F.col("last_batch"))
        .select(*_SPAN_KEY, "first.copy.*", "is_revised")
        .drop("sent", "tie_break")
    )


def start_span_change_stream(
    bronze: DataFrame,
    columns: list[Column | str],
    run: Run,
    process_batch: Callable[[MicroBatch], object],
) -> StreamingQuery:
    """Pass each batch from `deduplicate_spans` to `process_batch`, with a `weight` of 1.

    A revised span also produces a retraction, its previous version with a `weight` of -1, so that running
    totals can subtract it. The previous batch's state is read only when there are revisions.
    """

    def process_with_retractions(batch: MicroBatch) -> object:
        spark = batch.rows.sparkSession
        revised = batch.rows.filter(F.col("is_revised"))
        additions = batch.rows.drop("is_revised").withColumn("weight", F.lit(1))
        if not batch.number or revised.isEmpty():
            return process_batch(replace(batch, rows=additions))
        state = spark.read.load(run.checkpoint, "statestore", batchId=batch.number - 1)
        previous_versions = state.select("key.*", "value.min.copy.*").join(
            revised, _SPAN_KEY, "left_semi"
        )
        with Scratch(spark) as scratch:
            retractions = scratch.keep(
                previous_versions.withColumn("weight", F.lit(-1)).select(
                    *additions.columns
                )
            )
            return process_batch(replace(batch, rows=additions.union(retractions)))

    return run.start_stateful(
        deduplicate_spans(bronze, *columns), process_with_retractions, "update"
    )


def start_dedup(
    bronze: DataFrame,
    emitted: str,
    set_aside: str,
    run: Run,
    fields: tuple[str, ...] = EMITTED_FIELDS,
) -> list[StreamingQuery]:
    """Append deduplicated on-time spans to `emitted`, and quarantine rows that are not on time in `set_aside`.

    Revisions are rare. Each replaces the span's existing row, which rewrites its day partition.
    """

    def write_batch(batch: MicroBatch) -> None:
        spans = batch.rows.withColumn(
            "utc_day", to_utc_date("arrival_hour").cast("string")
        )
        new, revised = (
            spans.filter(F.col("is_revised") == flag).drop("is_revised")
            for flag in (False, True)
        )
        table = Folders(spans.sparkSession, emitted, ["utc_day"], new.schema).recover()
        append_once(new, emitted, batch.name, ["utc_day"])
        if not revised.isEmpty():
            # An on-time copy arrives on the span's start date or the following day.
            days = revised.select(
                F.explode(
                    F.sequence(to_utc_date("start_ts"), to_utc_date("start_ts") + 1)
                ).alias("utc_day")
            )
            partitions = [
                partition
                for (partition,) in days.select(table.folder).distinct().collect()
            ]
            partitions = [
                partition
                for partition in partitions
                if exists(table.spark, f"{emitted}/{partition}")
            ]
            table.replace(
                partitions,
                table.read(partitions)
                .join(revised, _SPAN_KEY, "left_anti")
                .unionByName(revised),
            )

    quarantined = with_timeliness(bronze).filter(F.col("reason").isNotNull())
    return [
        run.part("emitted").start_stateful(
            deduplicate_spans(bronze, *fields), write_batch, "update"
        ),
        start_quarantine_stream(quarantined, set_aside, run),
    ]


def start_quarantine_stream(rows: DataFrame, path: str, run: Run) -> StreamingQuery:
    """Append the rows rejected by a streaming job to `path`, partitioned by `reason`."""
    return run.part("set_aside").start(
        rows, lambda batch: append_once(batch.rows, path, batch.name, ["reason"])
    )
