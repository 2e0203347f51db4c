"""Hourly and daily Gold metric rollups."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from spanlake.functions.measures import is_error, percent, small_group_percentile
from spanlake.functions.times import to_utc_date, truncate_to_hour
from spanlake.operators.conversations import with_valid_start_ts
from spanlake.schemas import DAILY_METRICS, HOURLY_METRICS

LATENCY_PERCENTILES = {"latency_p50_ms": 50, "latency_p95_ms": 95, "latency_p99_ms": 99}

# The relative rank error is at most 1 / accuracy. Percentiles are exact for groups smaller than this.
_PERCENTILE_ACCURACY = 10_000


def with_hour_bucket(conversations: DataFrame) -> DataFrame:
    """Add `start_ts` and `hour_bucket`, dropping conversations without a parseable start time."""
    return with_valid_start_ts(conversations).withColumn(
        "hour_bucket", truncate_to_hour("start_ts")
    )


def with_day_bucket(conversations: DataFrame) -> DataFrame:
    """Add `start_ts` and `day_bucket`, dropping conversations without a parseable start time."""
    return with_valid_start_ts(conversations).withColumn(
        "day_bucket", to_utc_date("start_ts")
    )


def aggregate_hourly_measures(
    grouped: GroupedData, *extra_aggregates: Column
) -> DataFrame:
    """Compute the hourly measures and `extra_aggregates`. Omits unique users, which streaming jobs approximate."""
    fractions = [percentile / 100 for percentile in LATENCY_PERCENTILES.values()]
    latencies = F.percentile_approx(
        "conversation_duration_ms", fractions, _PERCENTILE_ACCURACY
    )
    sum_cols = ("total_tokens", "input_tokens", "output_tokens", "total_cost_usd")
    return grouped.agg(
        F.count("*").alias("conversations"),
        F.count_if(is_error("conversation_status")).alias("error_count"),
        *(F.sum(name).alias(name) for name in sum_cols),
        *extra_aggregates,
        *(
            latencies[i].cast("long").alias(name)
            for i, name in enumerate(LATENCY_PERCENTILES)
        ),
        F.avg("llm_call_count").alias("avg_llm_calls_per_conversation"),
    ).withColumn("error_rate_pct", percent("error_count", "conversations"))


def hourly_metrics(hourly_conversations: DataFrame) -> DataFrame:
    """Aggregate volume, errors, tokens, cost, users and latency per agent, tenant and hour.

    Takes the output of `with_hour_bucket` and scans it twice. The distinct count distributes a busy hour
    by user and the percentiles merge one bounded sketch per task, so no task processes a whole group.
    In a single aggregation Spark would build and merge one sketch per user, which is far slower.
    """
    keyed = hourly_conversations.withColumn(
        "group", F.struct("hour_bucket", "customer_id", "agent_name")
    )
    user_counts = keyed.groupBy("group").agg(
        F.count_distinct("user_id_hashed").alias("unique_users")
    )
    metrics = aggregate_hourly_measures(keyed.groupBy("group")).join(
        user_counts, "group"
    )
    return metrics.select("group.*", "*").select(*HOURLY_METRICS.names)


def daily_metrics(hourly: DataFrame) -> DataFrame:
    """Roll up hourly metrics to days, which keeps the two tables consistent.

    Unique users and percentiles are not additive: `unique_users_sum_of_hourly` counts a user once per hour,
    and `latency_p95_ms_day` is the 95th percentile of at most 24 hourly p95 values.
    """
    sum_cols = ("conversations", "error_count", "total_tokens", "total_cost_usd")
    return (
        hourly.groupBy(
            to_utc_date("hour_bucket").alias("day_bucket"), "customer_id", "agent_name"
        )
        .agg(
            *(F.sum(name).alias(name) for name in sum_cols),
            F.sum("unique_users").alias("unique_users_sum_of_hourly"),
            small_group_percentile("latency_p95_ms", 95).alias("latency_p95_ms_day"),
        )
        .withColumn("error_rate_pct", percent("error_count", "conversations"))
        .select(*DAILY_METRICS.names)
    )
