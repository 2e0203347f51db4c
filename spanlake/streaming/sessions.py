"""Streaming sessionization: a trace's session closes after an inactivity gap, 30 minutes by default."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spanlake.functions.measures import is_error, is_kind
from spanlake.functions.times import to_utc_date
from spanlake.schemas import BOOLEAN, DOUBLE, LONG, STRING, TIMESTAMP, struct_schema
from spanlake.sources import files
from spanlake.sources.writers import append_once
from spanlake.streaming.feeds import read_parquet_stream
from spanlake.streaming.runtime import MicroBatch, Run
from spanlake.streaming.spans import LATENESS, get_on_time_copies

SESSION = struct_schema(
    trace_id=STRING,
    session_start=TIMESTAMP,
    last_start=TIMESTAMP,
    spans=LONG,
    has_root=BOOLEAN,
    agent_name=STRING,
    customer_id=STRING,
    conversation_status=STRING,
    llm_call_count=LONG,
    llm_error_count=LONG,
    total_tokens=LONG,
    total_cost_usd=DOUBLE,
)

# Epoch seconds well past the year 9999, the latest that a timestamp string can represent.
_END_OF_TIME = 300_000_000_000


def _clock_folder(run: Run) -> str:
    return f"{run.checkpoint}/clock"


def advance_clock(
    spark: SparkSession, run: Run, arrival_hour: datetime | None = None
) -> None:
    """Write a heartbeat signalling that all spans from the hours before `arrival_hour` have been read.

    The watermark advances only when rows arrive, so an idle stream needs a heartbeat to close its last
    sessions. Omitting the hour marks the permanent end of the input and closes all sessions.
    """
    heartbeat_ts = (
        F.lit(arrival_hour)
        if arrival_hour
        else F.timestamp_seconds(F.lit(_END_OF_TIME))
    )
    spark.range(0, 1, 1, 1).select(heartbeat_ts.alias("start_ts")).write.mode(
        "append"
    ).parquet(_clock_folder(run))


def start_sessions(
    bronze: DataFrame, sessions: str, run: Run, gap: str = "30 minutes"
) -> StreamingQuery:
    """Append each session to `sessions` and evict its state once no more on-time spans can arrive for it."""
    spark = bronze.sparkSession
    files.touch(spark, f"{_clock_folder(run)}/_created")
    heartbeats = read_parquet_stream(
        spark, _clock_folder(run), struct_schema(start_ts=TIMESTAMP)
    )

    root_fields = F.struct(
        "agent_name", "customer_id", F.col("status").alias("conversation_status")
    )
    call_fields = F.struct(
        is_error("status").alias("is_error"),
        "llm_usage.total_tokens",
        "llm_usage.cost_usd",
    )
    on_time_copies = get_on_time_copies(
        bronze,
        "trace_id",
        F.when(is_kind("conversation"), root_fields).alias("root"),
        F.when(is_kind("llm_call"), call_fields).alias("call"),
    )
    latest_root = F.max(
        F.when(F.col("root").isNotNull(), F.struct("start_ts", "event_id", "root"))
    )["root"]
    closed_sessions = (
        on_time_copies.unionByName(heartbeats, allowMissingColumns=True)
        .withWatermark("start_ts", LATENESS)
        .groupBy("event_id", "start_ts")
        .agg(F.min("copy").alias("copy"))
        .select("event_id", "start_ts", "copy.*")
        .groupBy("trace_id", F.session_window("start_ts", gap))
        .agg(
            F.min("start_ts").alias("session_start"),
            F.max("start_ts").alias("last_start"),
            F.count("event_id").alias("spans"),
            latest_root.alias("root"),
            F.count("call").alias("llm_call_count"),
            F.count_if("call.is_error").alias("llm_error_count"),
            F.sum("call.total_tokens").alias("total_tokens"),
            F.sum("call.cost_usd").alias("total_cost_usd"),
        )
        .filter(F.col("spans") > 0)
        .select("*", "root.*", F.col("root").isNotNull().alias("has_root"))
        .select(*SESSION.names, to_utc_date("session_start").alias("utc_day"))
    )

    def write_batch(batch: MicroBatch) -> None:
        append_once(batch.rows, sessions, batch.name, ["utc_day"])

    return run.part("sessions").start_stateful(closed_sessions, write_batch, "append")
