"""Hourly and daily alerts: anomalies, latency SLO breaches and cost spikes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanlake.functions.measures import is_error
from spanlake.functions.times import hours_since_epoch, start_of_day
from spanlake.operators.ordered import consecutive_run_id
from spanlake.operators.percentiles import exact_percentiles
from spanlake.operators.rollups import with_day_bucket, with_hour_bucket
from spanlake.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP, struct_schema
from spanlake.sources.keyed import TableLayout

ANOMALY_ALERTS = TableLayout(
    struct_schema(
        agent_name=STRING,
        hour_bucket=TIMESTAMP,
        conversations=LONG,
        error_rate=DOUBLE,
        latency_p95_ms=LONG,
        error_z=DOUBLE,
        latency_z=DOUBLE,
    ),
    key=("agent_name", "hour_bucket"),
    by_agent=True,
)
COST_ALERTS = TableLayout(
    struct_schema(
        customer_id=STRING,
        day_bucket=DATE,
        cost_usd=DOUBLE,
        baseline_usd=DOUBLE,
        ratio=DOUBLE,
        top_trace_id=STRING,
        top_agent_name=STRING,
    ),
    key=("customer_id", "day_bucket"),
    by_time=lambda: start_of_day("day_bucket"),
)


def _hourly_p95(conversations: DataFrame, **conditions: Column) -> DataFrame:
    """Return the conversation count, exact p95 latency and a count for each of `conditions`, per agent and hour."""
    sums = {"conversations": F.lit(1)} | {
        name: condition.cast("int") for name, condition in conditions.items()
    }
    return exact_percentiles(
        with_hour_bucket(conversations),
        ["agent_name", "hour_bucket"],
        "conversation_duration_ms",
        {"latency_p95_ms": 95},
        sums,
    )


def anomaly_scores(
    conversations: DataFrame,
    baseline_hours: int = 24,
    min_samples: int = 6,
    threshold: float = 3.0,
) -> DataFrame:
    """Compute z-scores of each agent's hourly error rate and p95 latency against its own trailing baseline."""
    baseline_window = (
        Window.partitionBy("agent_name")
        .orderBy(hours_since_epoch("hour_bucket"))
        .rangeBetween(-baseline_hours, -1)
    )

    def z_score(name: str) -> Column:
        has_variance = F.max(name).over(baseline_window) > F.min(name).over(
            baseline_window
        )
        score = F.try_divide(
            F.col(name) - F.avg(name).over(baseline_window),
            F.stddev(name).over(baseline_window),
        )
        return F.when(
            has_variance & (F.count(name).over(baseline_window) >= min_samples),
            F.round(score, 6),
        )

    return (
        _hourly_p95(conversations, errors=is_error("conversation_status"))
        .withColumn("error_rate", F.col("errors") / F.col("conversations"))
        .withColumns(
            {"error_z": z_score("error_rate"), "latency_z": z_score("latency_p95_ms")}
        )
        .select(
            *ANOMALY_ALERTS.columns.names,
            (F.greatest("error_z", "latency_z") > threshold)
            .eqNullSafe(True)
            .alias("is_anomaly"),
        )
    )


def objective_breaches(conversations: DataFrame, slo_ms: int = 10_000) -> DataFrame:
    """Find runs of consecutive hours in which an agent's p95 latency exceeded the SLO."""
    duration = F.col("conversation_duration_ms")
    return (
        _hourly_p95(conversations.filter(duration.isNotNull()), slow=duration > slo_ms)
        .filter(F.col("latency_p95_ms") > slo_ms)
        .withColumn(
            "run", consecutive_run_id(hours_since_epoch("hour_bucket"), "agent_name")
        )
        .groupBy("agent_name", "run")
        .agg(
            F.min("hour_bucket").alias("first_hour"),
            F.max("hour_bucket").alias("last_hour"),
            F.count("*").alias("hours"),
            F.max("latency_p95_ms").alias("worst_p95_ms"),
            F.sum("conversations").alias("conversations"),
            F.sum("slow").alias("slow_conversations"),
        )
        .drop("run")
    )


def cost_spikes(
    conversations: DataFrame,
    baseline_days: int = 7,
    min_samples: int = 3,
    factor: float = 3.0,
) -> DataFrame:
    """Find days on which a tenant's spend exceeded `factor` times its trailing daily median."""
    costliest = F.min(F.struct(-F.col("total_cost_usd"), "trace_id", "agent_name"))
    baseline_window = (
        Window.partitionBy("customer_id")
        .orderBy(F.unix_date("day_bucket"))
        .rangeBetween(-baseline_days, -1)
    )
    baseline = F.when(
        F.count("*").over(baseline_window) >= min_samples,
        F.percentile("cost_usd", 0.5).over(baseline_window),
    )
    return (
        with_day_bucket(conversations.filter(F.col("total_cost_usd") > 0))
        .groupBy("day_bucket", "customer_id")
        .agg(
            F.sum("total_cost_usd").alias("cost_usd"),
            costliest["trace_id"].alias("top_trace_id"),
            costliest["agent_name"].alias("top_agent_name"),
        )
        .withColumn("baseline_usd", baseline)
        .filter(F.col("cost_usd") > factor * F.col("baseline_usd"))
        .withColumn("ratio", F.col("cost_usd") / F.col("baseline_usd"))
        .select(*COST_ALERTS.columns.names)
    )
