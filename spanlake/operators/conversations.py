"""Build one row per conversation from its root span and LLM calls."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanlake.functions.identity import mask_id
from spanlake.functions.measures import is_error, is_kind, integer_divide
from spanlake.functions.times import arrival_hour, hours_since_epoch, parse_timestamp
from spanlake.operators.evaluation import with_column_once
from spanlake.operators.spans import is_well_formed, deduplicate_events
from spanlake.schemas import ARRIVAL_COLUMNS, CONVERSATION

# Maps each conversation column to its source field in the root span.
_ROOT_COLUMNS = {
    "agent_name": "agent_name",
    "agent_version": "agent_version",
    "user_id_hashed": "user_id_hashed",
    "customer_id": "customer_id",
    "conversation_start": "start_time",
    "conversation_end": "end_time",
    "conversation_duration_ms": "duration_ms",
    "conversation_status": "status",
    "conversation_error": "error_message",
}
# Maps each conversation column to the usage field it sums.
_USAGE_COLUMNS = {
    "total_tokens": "total_tokens",
    "input_tokens": "input_tokens",
    "output_tokens": "output_tokens",
    "total_cost_usd": "cost_usd",
}
_MAX_TIME_SENTINEL = 2**63 - 1
_BUCKET_MICROS = 60 * 1_000_000


def conversation_part() -> Column:
    """Return a struct with the span's masked `root` fields or `call` fields, or null for other span kinds."""
    fields = {name: F.col(field) for name, field in _ROOT_COLUMNS.items()} | {
        "user_id_hashed": mask_id("user_id_hashed")
    }
    root = F.struct(*(value.alias(name) for name, value in fields.items()))
    call = F.struct(
        F.coalesce(
            F.unix_micros(parse_timestamp("start_time")), F.lit(_MAX_TIME_SENTINEL)
        ).alias("start"),
        "span_id",
        "span_name",
        is_error("status").cast("int").alias("errors"),
        "llm_usage",
    )
    part = F.struct(
        "trace_id",
        F.when(is_kind("conversation"), root).alias("root"),
        F.when(is_kind("llm_call"), call).alias("call"),
    )
    return F.when(is_kind("conversation", "llm_call"), part)


def _aggregate_by_minute(events: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate the latest root, call totals and ordered step names per trace and minute.

    Aggregating roots and calls together avoids a join and a second scan. Minute buckets spread the
    sort of a looping trace across tasks, so the final merge collects only the names the output needs.
    """
    parts = events.filter(F.col("content").isNotNull()).select("*", "content.*")
    root_candidate = F.struct("ingested_ts", "event_id", "arrival", "root")
    step = F.struct("call.start", "call.span_id", "event_id", "call.span_name")
    return parts.groupBy(
        "trace_id",
        *extra_keys,
        integer_divide(F.col("call.start"), _BUCKET_MICROS).alias("stretch"),
    ).agg(
        F.max(F.when(F.col("root").isNotNull(), root_candidate)).alias("chosen"),
        F.sum(F.when(F.col("call").isNotNull(), 1)).alias("llm_call_count"),
        F.sum("call.errors").alias("llm_error_count"),
        *(
            F.sum(f"call.llm_usage.{field}").alias(name)
            for name, field in _USAGE_COLUMNS.items()
        ),
        F.max("call.llm_usage.model").alias("model"),
        F.sort_array(F.collect_list(F.when(F.col("call.span_name").isNotNull(), step)))[
            "span_name"
        ].alias("names"),
    )


def _merge_partial_aggregates(partials: DataFrame) -> DataFrame:
    steps = F.flatten(
        F.sort_array(F.collect_list(F.struct("stretch", "names")))["names"]
    )
    traces = partials.groupBy("trace_id").agg(
        F.max("chosen").alias("chosen"),
        *(
            F.sum(name).alias(name)
            for name in ("llm_call_count", "llm_error_count", *_USAGE_COLUMNS)
        ),
        F.max("model").alias("model"),
        F.when(F.sum("llm_call_count").isNotNull(), steps).alias("llm_steps"),
    )
    return (
        traces.filter(F.col("chosen").isNotNull())
        .select("*", "chosen.root.*", F.col("chosen.arrival").alias("source_partition"))
        .select(*CONVERSATION.names, "source_partition")
    )


def assemble_conversations(events: DataFrame) -> DataFrame:
    """Build one row per trace that has a root, from `deduplicate_events` over `conversation_part`.

    If a trace has several roots, the latest is used. LLM columns are null for traces without LLM calls.
    """
    return _merge_partial_aggregates(_aggregate_by_minute(events))


def _assemble_latest_runs(events: DataFrame, run: Column) -> DataFrame:
    """Assemble each conversation from the events of the latest `run` that contains a root for it."""
    last_run = F.max(F.when(F.col("chosen").isNotNull(), F.col("run"))).over(
        Window.partitionBy("trace_id")
    )
    partials = _aggregate_by_minute(events.withColumn("run", run), "run").withColumn(
        "last_run", last_run
    )
    return _merge_partial_aggregates(partials.filter(F.col("run") == F.col("last_run")))


def build_conversations(bronze: DataFrame) -> DataFrame:
    """Build conversations from all of `bronze` as a single batch."""
    return assemble_conversations(
        deduplicate_events(bronze.filter(is_well_formed()), conversation_part())
    )


def build_conversations_by_hour(bronze: DataFrame) -> DataFrame:
    """Build conversations in one plan, as if each partition were built separately and upserted in order."""
    events = deduplicate_events(
        bronze.filter(is_well_formed()), conversation_part(), ARRIVAL_COLUMNS
    )
    return _assemble_latest_runs(events, F.col("arrival"))


def build_conversations_with_lookback(
    bronze: DataFrame, lookback: int, grace: int, root_filter: Column | None = None
) -> DataFrame:
    """Like `build_conversations_by_hour`, but each run also includes calls from neighbouring hours.

    The run for hour H reads calls from `lookback` hours before to `grace` hours after H, and roots
    from H only. Otherwise a neighbouring run could overwrite a complete row with a partial one.
    `root_filter` restricts which partitions have a run.
    """
    valid_df = bronze.filter(is_well_formed() & arrival_hour().isNotNull())
    arrival_run = F.col("own_run")
    version = F.struct("ingested_ts", "own_run")
    window_hours = lookback + grace
    dedup_window = (
        Window.partitionBy("event_id")
        .orderBy(arrival_run)
        .rangeBetween(-window_hours, window_hours)
    )
    events = (
        deduplicate_events(valid_df, conversation_part(), ARRIVAL_COLUMNS)
        .withColumn("own_run", hours_since_epoch(arrival_hour()))
        .withColumn("rivals", F.collect_list(version).over(dedup_window))
    )

    def is_latest_in_run(run: Column) -> Column:
        def supersedes(other_version: Column) -> Column:
            return (other_version > version) & other_version["own_run"].between(
                run - lookback, run + grace
            )

        return ~F.exists("rivals", supersedes)

    # Roots only need deduplicating within their arrival hour, which is already done.
    is_root = F.col("content.root").isNotNull()
    call_runs = F.filter(
        F.sequence(arrival_run - grace, arrival_run + lookback), is_latest_in_run
    )
    if root_filter is not None:
        events = events.filter(root_filter | ~is_root)
    return _assemble_latest_runs(
        events, F.explode(F.when(is_root, F.array(arrival_run)).otherwise(call_runs))
    )


def with_valid_start_ts(conversations: DataFrame) -> DataFrame:
    """Parse `conversation_start` into `start_ts`, dropping rows where it is missing or invalid."""
    parsed_df = with_column_once(
        conversations, "start_ts", parse_timestamp("conversation_start")
    )
    return parsed_df.filter(F.col("start_ts").isNotNull())
