"""Data quality audits of the source data and the Silver and Gold transformations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlake.functions.identity import is_hashed
from spanlake.functions.measures import (
    is_kind,
    integer_divide,
    small_group_percentile,
    total,
)
from spanlake.functions.times import (
    arrival_partition_columns,
    to_utc_date,
    micros_between,
)
from spanlake.operators.joins import null_safe_join
from spanlake.operators.percentiles import exact_percentiles
from spanlake.operators.rollups import with_hour_bucket
from spanlake.operators.spans import (
    end_ts,
    is_well_formed,
    deduplicate_events,
    latest_spans,
    start_ts,
)
from spanlake.schemas import ARRIVAL_COLUMNS
from spanlake.sources.scratch import materialize
from spanlake.sources.tables import DAILY_KEY


def duration_audit(bronze: DataFrame) -> DataFrame:
    """Compare each span's reported duration with the one computed from its timestamps and assign a `verdict`."""
    micros = F.col("micros")
    computed_ms = integer_divide(micros, 1000)
    verdict = (
        F.when(micros.isNull(), "no_times")
        .when(micros < 0, "backwards")
        .when(F.col("duration_ms").isNull(), "unreported")
        .when(F.col("duration_ms") == computed_ms, "match")
        .otherwise("mismatch")
    )
    return latest_spans(
        bronze, "duration_ms", micros_between(start_ts(), end_ts()).alias("micros")
    ).select(
        "event_id",
        F.col("duration_ms").alias("reported_ms"),
        computed_ms.alias("computed_ms"),
        verdict.alias("verdict"),
    )


def leaked_ids(bronze: DataFrame) -> DataFrame:
    """Count unhashed user IDs per agent and SDK version, without exposing the IDs."""
    unhashed_id = F.when(~is_hashed("user_id_hashed"), F.col("user_id_hashed"))
    return (
        bronze.groupBy("agent_name", "sdk_version", unhashed_id.alias("leaked"))
        .agg(F.count("user_id_hashed").alias("rows"))
        .groupBy("agent_name", "sdk_version")
        .agg(
            F.sum("rows").alias("with_user"),
            total(F.when(F.col("leaked").isNotNull(), F.col("rows"))).alias("unhashed"),
            F.count("leaked").alias("distinct_unhashed"),
            total(F.when(F.col("leaked").contains("@"), F.col("rows"))).alias(
                "email_like"
            ),
        )
        .withColumn("unhashed_share", F.try_divide("unhashed", "with_user"))
    )


def root_problems(bronze: DataFrame) -> DataFrame:
    """Find traces with zero or multiple root spans. Spend from traces without a root never reaches Silver."""
    is_root = is_kind("conversation")
    is_call = is_kind("llm_call")
    usage_columns = [
        F.when(is_call, F.col("llm_usage")[name]).alias(name)
        for name in ("total_tokens", "cost_usd")
    ]
    root_count = F.count_if(is_root)
    return (
        latest_spans(bronze, "trace_id", "span_kind", *usage_columns)
        .groupBy("trace_id")
        .agg(
            F.when(root_count == 0, "no_root").otherwise("many_roots").alias("problem"),
            root_count.alias("roots"),
            F.count("*").alias("spans"),
            F.count_if(is_call).alias("llm_calls"),
            F.sum("total_tokens").alias("total_tokens"),
            F.sum("cost_usd").alias("cost_usd"),
            F.max(F.when(is_root, F.struct("ingested_ts", "event_id")))[
                "event_id"
            ].alias("chosen_event_id"),
        )
        .filter(F.col("roots") != 1)
    )


def row_counts_by_stage(bronze: DataFrame) -> DataFrame:
    """Return per-partition row counts at each stage of the hourly Silver job."""
    partition_columns = list(ARRIVAL_COLUMNS)
    input_counts = bronze.groupBy(*partition_columns).agg(
        F.count("*").alias("loaded"), F.count_if(~is_well_formed()).alias("malformed")
    )
    output_counts = (
        deduplicate_events(
            bronze.filter(is_well_formed()),
            F.struct("trace_id", "span_kind"),
            partition_columns,
        )
        .select(*partition_columns, "content.*")
        .groupBy("trace_id", *partition_columns)
        .agg(
            F.count("*").alias("events"),
            F.bool_or(is_kind("conversation")).alias("has_root"),
            F.count_if(is_kind("llm_call")).alias("calls"),
        )
        .groupBy(*partition_columns)
        .agg(
            F.sum("events").alias("unique_events"),
            F.count_if("has_root").alias("conversations"),
            F.sum("calls").alias("llm_calls"),
            F.sum(F.when(~F.col("has_root"), F.col("calls"))).alias(
                "unjoined_llm_calls"
            ),
        )
    )
    duplicate_count = F.col("loaded") - F.col("malformed") - F.col("unique_events")
    return (
        input_counts.join(output_counts, partition_columns, "left")
        .fillna(0)
        .select(
            *input_counts.columns,
            duplicate_count.alias("duplicates"),
            *output_counts.drop(*partition_columns).columns
        )
    )


def rollup_bias(conversations: DataFrame) -> DataFrame:
    """Compare the daily rollup's sum of hourly users and p95 of hourly p95s with the exact daily values."""
    daily_key = list(DAILY_KEY)
    bucketed = materialize(
        with_hour_bucket(conversations)
        .withColumn("day_bucket", to_utc_date("hour_bucket"))
        .select(
            *daily_key,
            "hour_bucket",
            "user_id_hashed",
            F.col("conversation_duration_ms").alias("duration")
        )
    )
    # Track each user's active hours as a bitmask (one bit per hour of day) to avoid collecting a list.
    hour_bit = F.call_function(
        "shiftleft", F.lit(1), arrival_partition_columns("hour_bucket")["hour"]
    )
    user_counts = (
        bucketed.groupBy(*daily_key, "user_id_hashed")
        .agg(F.bit_or(hour_bit).alias("hours"))
        .groupBy(*daily_key)
        .agg(
            F.bit_count(F.bit_or("hours")).cast("long").alias("active_hours"),
            F.count("user_id_hashed").alias("unique_users"),
            total(
                F.when(F.col("user_id_hashed").isNotNull(), F.bit_count("hours"))
            ).alias("unique_users_sum_of_hourly"),
        )
    )
    exact_p95 = exact_percentiles(
        bucketed, daily_key, "duration", {"latency_p95_ms": 95}
    )
    p95_of_hourly = (
        exact_percentiles(
            bucketed, ["hour_bucket", *daily_key], "duration", {"p95": 95}
        )
        .groupBy(*daily_key)
        .agg(small_group_percentile("p95", 95).alias("latency_p95_of_hourly_ms"))
    )
    return null_safe_join(
        null_safe_join(user_counts, exact_p95, daily_key), p95_of_hourly, daily_key
    )
