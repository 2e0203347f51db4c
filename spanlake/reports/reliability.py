"""Reliability reports: error classes, step latency, version comparisons and retries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanlake.functions.measures import has_failed, is_error, is_kind
from spanlake.functions.text import extract_error_class
from spanlake.operators.joins import null_safe_join
from spanlake.operators.ordered import with_running_aggregates
from spanlake.operators.percentiles import exact_percentiles
from spanlake.operators.skew import detect_hot_keys
from spanlake.operators.spans import end_ts, latest_spans, start_ts

_STEP = ["agent_name", "span_kind", "span_name"]
_VERSION_PATTERN = r"\A0*(\d+)\.0*(\d+)\.0*(\d+)"


def error_classes(bronze: DataFrame) -> DataFrame:
    """Count failed spans per agent, span kind and error class, with each class's most common message."""
    group_keys = ["agent_name", "span_kind", "error_class"]
    failed_spans = latest_spans(
        bronze,
        "agent_name",
        "span_kind",
        "trace_id",
        "customer_id",
        "error_message",
        where=has_failed("status"),
    ).withColumn("error_class", extract_error_class("error_message"))
    error_counts = failed_spans.groupBy(*group_keys).agg(
        F.count("*").alias("spans"),
        F.count_distinct("trace_id").alias("traces"),
        F.count_distinct("customer_id").alias("tenants"),
    )
    top_messages = (
        failed_spans.groupBy(*group_keys, "error_message")
        .agg((-F.count("error_message")).alias("rarity"))
        .groupBy(*group_keys)
        .agg(
            F.min(F.struct("rarity", "error_message"))["error_message"].alias(
                "top_message"
            )
        )
    )
    return (
        null_safe_join(error_counts, top_messages, group_keys)
        .join(failed_spans.groupBy("agent_name").count(), "agent_name")
        .withColumn("share_of_agent", F.col("spans") / F.col("count"))
        .drop("count")
    )


def step_latencies(bronze: DataFrame) -> DataFrame:
    """Compute failure counts and exact latency percentiles for each agent's LLM and tool steps."""
    calls = latest_spans(
        bronze,
        *_STEP,
        has_failed("status").cast("int").alias("failed"),
        F.when(F.col("duration_ms") >= 0, F.col("duration_ms")).alias("duration"),
        where=is_kind("llm_call", "tool_call"),
    )
    counts = {
        "calls": F.lit(1),
        "failed_calls": F.col("failed"),
        "timed_calls": F.col("duration").isNotNull().cast("int"),
    }
    percentiles = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99, "max_ms": 100}
    return exact_percentiles(calls, _STEP, "duration", percentiles, counts)


def version_changes(conversations: DataFrame) -> DataFrame:
    """Compare each agent version with the previous one. `error_z` is a two-proportion z statistic."""
    version_metrics = exact_percentiles(
        conversations.filter(F.col("agent_version").rlike(_VERSION_PATTERN)),
        ["agent_name", "agent_version"],
        "conversation_duration_ms",
        {"latency_p95_ms": 95},
        {
            "conversations": F.lit(1),
            "errors": is_error("conversation_status").cast("int"),
            "cost": F.zeroifnull("total_cost_usd"),
        },
    )
    # Compare by digit count first, so version components of any length sort numerically.
    version_parts = [
        F.regexp_extract("agent_version", _VERSION_PATTERN, group)
        for group in (1, 2, 3)
    ]
    sort_keys = [F.struct(F.length(part), part) for part in version_parts]
    version_window = Window.partitionBy("agent_name").orderBy(
        *sort_keys, "agent_version"
    )

    errors = F.col("errors")
    count = F.col("conversations")
    previous_errors = F.col("previous.errors")
    previous_count = F.col("previous.conversations")
    pooled_rate = (errors + previous_errors) / (count + previous_count)
    standard_error = F.sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / count + 1 / previous_count)
    )
    return version_metrics.withColumn(
        "previous", F.lag(F.struct(*version_metrics.columns)).over(version_window)
    ).select(
        "agent_name",
        "agent_version",
        F.col("previous.agent_version").alias("previous_version"),
        "conversations",
        (errors / count).alias("error_rate"),
        "latency_p95_ms",
        (F.col("cost") / count).alias("avg_cost_usd"),
        (F.col("latency_p95_ms") - F.col("previous.latency_p95_ms")).alias(
            "p95_change_ms"
        ),
        F.try_divide(
            errors / count - previous_errors / previous_count, standard_error
        ).alias("error_z"),
    )


def retries(bronze: DataFrame) -> DataFrame:
    """Count, per step, how often failed calls were retried and how many retries succeeded.

    Calls are partitioned by parent span and step. A call is a retry if the previous call in its
    partition had failed and ended by the time it started.
    """
    partition_keys = ["trace_id", "parent_span_id", *_STEP]
    sort_keys = ["start_ts", "event_id"]
    is_hot_key = detect_hot_keys(bronze, "trace_id")
    calls = (
        latest_spans(
            bronze,
            *partition_keys,
            start_ts(),
            "status",
            F.when(has_failed("status"), end_ts()).alias("failed_at"),
            where=is_kind("llm_call", "tool_call"),
        )
        .filter(F.col("start_ts").isNotNull())
        .drop("ingested_ts", "arrival")
    )
    calls = (
        with_running_aggregates(
            calls,
            partition_keys,
            sort_keys,
            is_hot_key,
            {"position": F.lit(1)},
            {"previous": F.struct(*sort_keys, "failed_at")},
        )
        .withColumn(
            "is_retry",
            (F.col("previous.failed_at") <= F.col("start_ts")).eqNullSafe(True),
        )
        .drop("previous")
    )
    is_retry = F.col("is_retry")
    calls = with_running_aggregates(
        calls,
        partition_keys,
        sort_keys,
        is_hot_key,
        maxima={"first_try": F.when(~is_retry, F.col("position"))},
    )
    consecutive_retries = F.when(
        is_retry, F.col("position") - F.col("first_try")
    ).otherwise(0)
    return calls.groupBy(*_STEP).agg(
        F.count("*").alias("calls"),
        F.count_if(has_failed("status")).alias("failed_calls"),
        F.count_if(is_retry).alias("retries"),
        F.count_if(is_retry & (F.col("status") == "ok")).alias("successful_retries"),
        F.max(consecutive_retries).alias("longest_streak"),
    )
