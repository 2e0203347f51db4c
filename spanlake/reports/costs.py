"""Token usage and cost reports per call, model, tenant and conversation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanlake.functions.measures import (
    COST_TOLERANCE_USD,
    has_failed,
    is_kind,
    is_llm_call_with_usage,
    total,
)
from spanlake.functions.text import word_count
from spanlake.functions.times import to_utc_date, truncate_to_minute
from spanlake.operators.conversations import build_conversations
from spanlake.operators.intervals import peak_overlap
from spanlake.operators.joins import null_safe_join
from spanlake.operators.ordered import share_of_group
from spanlake.operators.pricing import with_list_cost
from spanlake.operators.rollups import with_day_bucket
from spanlake.operators.spans import (
    end_ts,
    latest_spans,
    latest_spans_by_payload,
    start_ts,
)

_BILLING_COLUMNS = (
    "customer_id",
    "agent_name",
    "conversation_start",
    "conversation_status",
    "total_tokens",
    "total_cost_usd",
)


def _metered_calls(bronze: DataFrame, *columns: Column) -> DataFrame:
    return latest_spans(bronze, "llm_usage.*", *columns, where=is_llm_call_with_usage())


def reprice_calls(bronze: DataFrame, prices: DataFrame) -> DataFrame:
    """Recompute each LLM call's total tokens and list-price cost, flagging mismatches with the reported values."""
    computed_tokens = F.zeroifnull("input_tokens").cast("long") + F.zeroifnull(
        "output_tokens"
    )
    cost_matches = (
        F.abs(F.col("cost_usd") - F.col("list_cost_usd")) <= COST_TOLERANCE_USD
    )
    return with_list_cost(_metered_calls(bronze), prices).select(
        "event_id",
        "model",
        "priced",
        computed_tokens.alias("total_tokens"),
        F.col("list_cost_usd").alias("cost_usd"),
        F.col("cost_usd").alias("reported_cost_usd"),
        (~cost_matches.eqNullSafe(True)).alias("cost_differs"),
        (~F.col("total_tokens").eqNullSafe(computed_tokens)).alias("total_differs"),
    )


def daily_model_costs(bronze: DataFrame, prices: DataFrame) -> DataFrame:
    """Aggregate tokens and spend per day and model. Reads Bronze because Silver keeps one model per conversation."""
    usage = (
        _metered_calls(bronze, to_utc_date(start_ts()).alias("day_bucket"))
        .filter(F.col("day_bucket").isNotNull())
        .groupBy("day_bucket", "model")
        .agg(
            F.count("*").alias("calls"),
            total("input_tokens").alias("input_tokens"),
            total("output_tokens").alias("output_tokens"),
            total("cost_usd").alias("reported_cost_usd"),
        )
    )
    return with_list_cost(usage, prices).withColumn(
        "share_of_day", share_of_group("list_cost_usd", "day_bucket")
    )


def prompt_size_estimates(bronze: DataFrame) -> DataFrame:
    """Estimate prompt tokens per agent from word counts, for calls with and without reported usage."""
    prompt_words = word_count("input_payload.system") + word_count(
        "input_payload.user_message"
    )
    is_metered = F.col("input_tokens").isNotNull()
    columns = "agent_name", "llm_usage.input_tokens", prompt_words.alias("words")
    return (
        latest_spans_by_payload(bronze, *columns, where=is_kind("llm_call"))
        .groupBy("agent_name")
        .agg(
            F.count("*").alias("calls"),
            F.count_if(is_metered).alias("metered_calls"),
            total("input_tokens").alias("reported_tokens"),
            total(F.when(is_metered, F.col("words"))).alias("metered_estimate"),
            total(F.when(~is_metered, F.col("words"))).alias("unmetered_estimate"),
        )
    )


def monthly_statements(bronze: DataFrame, stored: DataFrame) -> DataFrame:
    """Aggregate spend per tenant, month and agent across stored conversations and those pending in Bronze."""
    merged = (
        build_conversations(bronze)
        .select("trace_id", F.struct(*_BILLING_COLUMNS).alias("waiting"))
        .join(
            stored.select("trace_id", F.struct(*_BILLING_COLUMNS).alias("stored")),
            "trace_id",
            "full",
        )
        .select(F.coalesce("waiting", "stored").alias("current"))
        .select("current.*")
    )
    tenant_month_key = ("customer_id", "month_start")
    return (
        with_day_bucket(merged)
        .groupBy(
            "customer_id",
            F.trunc("day_bucket", "month").alias("month_start"),
            "agent_name",
        )
        .agg(
            F.count("*").alias("conversations"),
            total("total_tokens").alias("total_tokens"),
            total("total_cost_usd").alias("cost_usd"),
            total(
                F.when(has_failed("conversation_status"), F.col("total_cost_usd"))
            ).alias("failed_cost_usd"),
        )
        .withColumn(
            "tenant_cost_usd",
            F.sum("cost_usd").over(Window.partitionBy(*tenant_month_key)),
        )
        .withColumn("share", F.try_divide("cost_usd", "tenant_cost_usd"))
    )


def costliest_conversations(conversations: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each tenant's `top_n` most expensive conversations, with their share of its spend.

    Spark also applies the rank limit before the shuffle, so each task shuffles at most `top_n` rows per tenant.
    """
    billable = conversations.filter(F.col("total_cost_usd") > 0)
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("total_cost_usd"), "trace_id"
    )
    ranked = billable.select(
        "customer_id",
        F.row_number().over(rank_window).alias("cost_rank"),
        "trace_id",
        "agent_name",
        "llm_call_count",
        "total_cost_usd",
    ).filter(F.col("cost_rank") <= top_n)
    tenant_spend = billable.groupBy("customer_id").agg(
        F.sum("total_cost_usd").alias("spend")
    )
    return null_safe_join(ranked, tenant_spend, ["customer_id"]).select(
        *ranked.columns,
        (F.col("total_cost_usd") / F.col("spend")).alias("share_of_tenant")
    )


def peak_load(bronze: DataFrame) -> DataFrame:
    """Return each tenant's peak LLM call concurrency and tokens per minute, for sizing provider rate limits."""
    calls = latest_spans(
        bronze,
        "customer_id",
        start_ts(),
        end_ts(),
        "llm_usage.total_tokens",
        where=is_kind("llm_call"),
    ).filter(F.col("end_ts") > F.col("start_ts"))
    intervals = calls.select(
        "customer_id",
        F.unix_micros("start_ts").alias("start"),
        F.unix_micros("end_ts").alias("end"),
    )
    peak_throughput = (
        calls.groupBy("customer_id", truncate_to_minute("start_ts").alias("minute"))
        .agg(F.count("*").alias("calls"), total("total_tokens").alias("tokens"))
        .groupBy("customer_id")
        .agg(
            F.sum("calls").alias("calls"),
            F.max("tokens").alias("peak_tokens_per_minute"),
            F.min_by("minute", F.struct(-F.col("tokens"), "minute")).alias(
                "peak_minute"
            ),
        )
    )
    return null_safe_join(
        peak_throughput, peak_overlap(intervals, ["customer_id"]), ["customer_id"]
    ).select(
        "customer_id",
        "calls",
        F.col("peak").alias("peak_calls"),
        F.timestamp_micros("peak_at").alias("peak_at"),
        "peak_tokens_per_minute",
        "peak_minute",
    )
