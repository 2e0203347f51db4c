"""Views for dashboards and the daily digest."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanlake.functions.measures import is_answer, is_error, percent, total
from spanlake.functions.times import to_utc_date, parse_timestamp
from spanlake.operators.joins import null_safe_join
from spanlake.operators.percentiles import exact_percentiles
from spanlake.operators.reviews import with_verdict
from spanlake.operators.rollups import (
    LATENCY_PERCENTILES,
    with_day_bucket,
    with_hour_bucket,
)
from spanlake.operators.spans import latest_spans_by_payload, start_ts
from spanlake.schemas import SPAN_STATUSES
from spanlake.sources.tables import DAILY_KEY


def agent_hourly_metrics(conversations: DataFrame) -> DataFrame:
    """Compute error rate, users, exact latency percentiles and cost per agent and hour, across all tenants."""
    bucketed = with_hour_bucket(conversations)
    group_key = ["agent_name", "hour_bucket"]
    sums = {
        "conversations": F.lit(1),
        "errors": is_error("conversation_status").cast("int"),
        "total_cost_usd": F.col("total_cost_usd"),
    }
    metrics = exact_percentiles(
        bucketed, group_key, "conversation_duration_ms", LATENCY_PERCENTILES, sums
    )
    user_counts = bucketed.groupBy(*group_key).agg(
        F.count_distinct("user_id_hashed").alias("unique_users")
    )
    return null_safe_join(metrics, user_counts, group_key).select(
        *group_key,
        "conversations",
        percent("errors", "conversations").alias("error_rate_pct"),
        "unique_users",
        *LATENCY_PERCENTILES,
        "total_cost_usd",
        (F.col("total_cost_usd") / F.col("conversations")).alias(
            "cost_per_conversation_usd"
        ),
    )


def cube_totals(conversations: DataFrame) -> DataFrame:
    """Compute totals and exact distinct users for every combination of agent, tenant and day.

    `rolled_up` is a bitmask of the omitted dimensions: agent (4), tenant (2) and day (1). Rows are
    pre-aggregated per user, so the cube's eightfold expansion applies to those rather than to every conversation.
    """
    sum_columns = ("conversations", "error_count", "total_tokens", "total_cost_usd")
    return (
        with_day_bucket(conversations)
        .withColumns(
            {
                "conversations": F.lit(1),
                "error_count": is_error("conversation_status").cast("int"),
            }
        )
        .groupBy(*DAILY_KEY, "user_id_hashed")
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
        .cube(*DAILY_KEY)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *(F.sum(name).alias(name) for name in sum_columns),
            F.count_distinct("user_id_hashed").alias("unique_users"),
        )
        .select("rolled_up", *DAILY_KEY, *sum_columns, "unique_users")
    )


def daily_trends(conversations: DataFrame) -> DataFrame:
    """Return daily metrics per agent and tenant with prior-day, prior-week, rolling 7-day and month-to-date values."""
    daily_totals = (
        with_day_bucket(conversations)
        .groupBy(*DAILY_KEY)
        .agg(
            F.count("*").alias("conversations"),
            total("total_cost_usd").alias("cost_usd"),
            F.count_if(is_error("conversation_status")).alias("errors"),
        )
    )
    date_window = Window.partitionBy("agent_name", "customer_id").orderBy(
        F.unix_date("day_bucket")
    )
    month_window = Window.partitionBy(
        "agent_name", "customer_id", F.trunc("day_bucket", "month")
    )

    def rolling_sum(name: str, start_offset: int, end_offset: int) -> Column:
        return F.zeroifnull(
            F.sum(name).over(date_window.rangeBetween(start_offset, end_offset))
        )

    return daily_totals.select(
        *DAILY_KEY,
        "conversations",
        "cost_usd",
        rolling_sum("conversations", -1, -1).alias("conversations_day_before"),
        rolling_sum("conversations", -7, -7).alias("conversations_week_before"),
        rolling_sum("cost_usd", -6, 0).alias("cost_7d_usd"),
        (rolling_sum("errors", -6, 0) / rolling_sum("conversations", -6, 0)).alias(
            "error_rate_7d"
        ),
        F.sum("cost_usd")
        .over(month_window.orderBy("day_bucket"))
        .alias("cost_month_to_date_usd"),
    )


def outcomes(conversations: DataFrame) -> DataFrame:
    """Count conversation outcomes per agent and day, including those the error rate omits, such as recovered errors."""
    status = F.col("conversation_status")
    call_count = F.zeroifnull("llm_call_count")
    return conversations.groupBy(
        "agent_name",
        to_utc_date(parse_timestamp("conversation_start")).alias("day_bucket"),
    ).agg(
        F.count("*").alias("conversations"),
        *(F.count_if(status == name).alias(f"{name}_count") for name in SPAN_STATUSES),
        (F.count("*") - F.count_if(status.isin(*SPAN_STATUSES))).alias("other_count"),
        F.count_if((status == "ok") & (F.col("llm_error_count") > 0)).alias(
            "recovered_count"
        ),
        F.count_if(call_count == 0).alias("without_llm_calls"),
        F.avg(call_count).alias("avg_llm_calls"),
    )


def hallucination_rates(bronze: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the share of reviewed answers flagged as hallucinations per agent, model and day."""
    answers = latest_spans_by_payload(
        bronze,
        "agent_name",
        "llm_usage.model",
        to_utc_date(start_ts()).alias("day_bucket"),
        where=is_answer(),
    ).filter(F.col("day_bucket").isNotNull())
    return (
        with_verdict(answers, reviews)
        .groupBy("agent_name", "model", "day_bucket")
        .agg(
            F.count("*").alias("answers"),
            F.count("verdict").alias("reviewed"),
            F.count_if("verdict").alias("hallucinated"),
        )
        .withColumn("hallucination_rate", F.try_divide("hallucinated", "reviewed"))
    )
