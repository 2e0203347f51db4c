"""Usage reports: user sessions, active and heavy users, tool calls and step sequences."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanlake.functions.measures import (
    has_failed,
    is_error,
    is_kind,
    total,
    user_sketch,
)
from spanlake.functions.text import drop_consecutive_duplicates
from spanlake.functions.times import MINUTE_SECONDS, micros_between, periods_since_epoch
from spanlake.operators.conversations import with_valid_start_ts
from spanlake.operators.rollups import with_day_bucket
from spanlake.operators.spans import latest_spans


def _drop_null_users(conversations: DataFrame) -> DataFrame:
    return conversations.filter(F.col("user_id_hashed").isNotNull())


def sessionize(conversations: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Group conversations into sessions per user and tenant, based on the gap between start times.

    A time bucket as wide as the gap cannot contain a session boundary, so conversations are pre-aggregated
    per bucket and agent. This bounds the rows sorted per user by the time range, however active the user is.
    """
    gap_seconds = gap_minutes * MINUTE_SECONDS
    user_keys = ["user_id_hashed", "customer_id"]
    time_buckets = (
        with_valid_start_ts(_drop_null_users(conversations))
        .groupBy(*user_keys, periods_since_epoch("start_ts", gap_seconds), "agent_name")
        .agg(
            F.min("start_ts").alias("first_start"),
            F.max(F.struct("start_ts", "trace_id", "conversation_status")).alias(
                "last"
            ),
            F.count("*").alias("conversations"),
            total("total_cost_usd").alias("cost_usd"),
        )
    )
    user_window = Window.partitionBy(*user_keys).orderBy("first_start", "agent_name")
    previous_start = F.max("last.start_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        time_buckets.withColumn(
            "opens",
            micros_between(previous_start, "first_start") > gap_seconds * 1_000_000,
        )
        .withColumn("visit", F.count(F.when(F.col("opens"), 1)).over(user_window))
        .groupBy(*user_keys, "visit")
        .agg(
            F.min("first_start").alias("session_start"),
            F.max("last").alias("last"),
            F.sum("conversations").alias("conversations"),
            F.count_distinct("agent_name").alias("agents"),
            F.sum("cost_usd").alias("cost_usd"),
        )
        .select(
            "customer_id",
            "user_id_hashed",
            "session_start",
            F.col("last.start_ts").alias("last_start"),
            "conversations",
            "agents",
            "cost_usd",
            has_failed("last.conversation_status").alias("ended_in_failure"),
        )
    )


def active_users(
    conversations: DataFrame, window_days: tuple[int, ...] = (1, 7, 28)
) -> DataFrame:
    """Estimate each tenant's distinct users over rolling windows by merging daily HyperLogLog sketches."""
    tenant_window = Window.partitionBy("customer_id").orderBy(F.unix_date("day_bucket"))

    def estimate_users(days: int) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg("users").over(tenant_window.rangeBetween(1 - days, 0))
        )

    return (
        with_day_bucket(_drop_null_users(conversations))
        .groupBy("day_bucket", "customer_id")
        .agg(F.count("*").alias("conversations"), user_sketch().alias("users"))
        .select(
            "customer_id",
            "day_bucket",
            "conversations",
            *(estimate_users(n).alias(f"users_{n}d") for n in window_days),
        )
    )


def heavy_users(conversations: DataFrame, share_denominator: int = 100) -> DataFrame:
    """Find users who account for at least `1 / share_denominator` of an agent's conversations.

    Each task emits a frequent-items sketch per agent instead of a count per user. Estimates never
    undercount, and overcount by less than 1/30 of the threshold share. Counts are exact for agents
    with up to `100 * share_denominator` users.
    """
    top_users = F.call_function(
        "approx_top_k",
        F.col("user_id_hashed"),
        F.lit(2 * share_denominator),
        F.lit(100 * share_denominator),
    )
    return (
        _drop_null_users(conversations)
        .groupBy("agent_name")
        .agg(top_users.alias("leaders"), F.count("*").alias("agent_conversations"))
        .select(
            "agent_name",
            F.inline("leaders").alias("user_id_hashed", "estimated_conversations"),
            "agent_conversations",
        )
        .filter(
            F.col("estimated_conversations") * share_denominator
            >= F.col("agent_conversations")
        )
    )


def tool_usage(bronze: DataFrame) -> DataFrame:
    """Summarize tool calls, delegated agent runs and LLM calls per conversation."""
    is_tool_call = is_kind("tool_call")
    spans = latest_spans(
        bronze,
        "trace_id",
        "span_kind",
        F.when(is_kind("conversation"), F.col("agent_name")).alias("agent_name"),
        F.when(is_tool_call, F.struct("span_name", "status", "duration_ms")).alias(
            "tool"
        ),
    )
    root_span = F.when(
        is_kind("conversation"), F.struct("ingested_ts", "event_id", "agent_name")
    )
    return (
        spans.groupBy("trace_id")
        .agg(
            F.max(root_span)["agent_name"].alias("agent_name"),
            *(
                F.count_if(is_kind(kind)).alias(f"{kind}_count")
                for kind in ("llm_call", "tool_call", "agent_run")
            ),
            F.count_if(F.col("tool.status") == "error").alias("tool_error_count"),
            F.count_if(F.col("tool.status") == "timeout").alias("tool_timeout_count"),
            total("tool.duration_ms").alias("tool_duration_ms"),
            F.sort_array(F.collect_set("tool.span_name")).alias("tools"),
        )
        .filter(F.col("agent_name").isNotNull())
    )


def step_sequences(conversations: DataFrame) -> DataFrame:
    """Aggregate conversations by agent and LLM step sequence, collapsing consecutive duplicate steps."""
    agent_totals = conversations.groupBy("agent_name").count()
    return (
        conversations.withColumn("steps", F.array_compact("llm_steps"))
        .withColumn("folded", drop_consecutive_duplicates("steps"))
        .groupBy("agent_name", F.concat_ws(">", "folded").alias("step_path"))
        .agg(
            F.count("*").alias("conversations"),
            F.count_if(is_error("conversation_status")).alias("error_count"),
            F.count_if(F.array_size("folded") < F.array_size("steps")).alias(
                "with_repeats"
            ),
            F.avg(F.zeroifnull("total_cost_usd")).alias("avg_cost_usd"),
        )
        .join(agent_totals, "agent_name")
        .withColumn("share_of_agent", F.col("conversations") / F.col("count"))
        .drop("count")
    )
