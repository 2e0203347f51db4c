"""Hourly user and latency sketches, which are mergeable unlike distinct counts and percentiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from spanlake.functions.measures import user_sketch
from spanlake.functions.times import to_utc_date
from spanlake.operators.rollups import LATENCY_PERCENTILES
from spanlake.plans.gold import read_conversations
from spanlake.schemas import LONG, STRING, TIMESTAMP, struct_schema
from spanlake.sources.bronze import Hours
from spanlake.sources.keyed import KeyedTable, TableLayout, WriteResult
from spanlake.sources.tables import HOURLY_KEY

# A KLL sketch of this size has a rank error below 0.4% with 99% confidence.
_LATENCY_SKETCH_SIZE = 800

HOURLY_SKETCHES = TableLayout(
    struct_schema(
        agent_name=STRING,
        customer_id=STRING,
        hour_bucket=TIMESTAMP,
        conversations=LONG,
        timed_conversations=LONG,
        users=BinaryType(),
        latencies=BinaryType(),
    ),
    HOURLY_KEY,
    by_time="hour_bucket",
)


def upsert_sketches(
    silver: KeyedTable, sketches: KeyedTable, hours: Hours | None = None
) -> WriteResult:
    """Upsert a HyperLogLog sketch of users and a KLL sketch of durations per agent, tenant and hour."""
    hourly_sketches = (
        read_conversations(silver, hours)
        .groupBy("hour_bucket", "customer_id", "agent_name")
        .agg(
            F.count("*").alias("conversations"),
            F.count("conversation_duration_ms").alias("timed_conversations"),
            user_sketch().alias("users"),
            F.kll_sketch_agg_bigint(
                "conversation_duration_ms", _LATENCY_SKETCH_SIZE
            ).alias("latencies"),
        )
    )
    return sketches.upsert(hourly_sketches)


def daily_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily distinct users per agent and per agent-tenant pair. `level` identifies the grain."""
    agent_day_key = ["agent_name", "day_bucket"]
    grouped = sketches.withColumn(
        "day_bucket", to_utc_date("hour_bucket")
    ).groupingSets(
        [agent_day_key, [*agent_day_key, "customer_id"]],
        "agent_name",
        "customer_id",
        "day_bucket",
    )
    return grouped.agg(
        F.when(F.grouping("customer_id") == 1, "agent")
        .otherwise("tenant")
        .alias("level"),
        F.sum("conversations").alias("conversations"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("unique_users"),
    ).select(
        "level",
        "agent_name",
        "customer_id",
        "day_bucket",
        "conversations",
        "unique_users",
    )


def daily_latency(sketches: DataFrame) -> DataFrame:
    """Estimate latency percentiles per agent and day, weighting all conversations equally."""

    def quantile(percentile: int) -> Column:
        return F.kll_sketch_get_quantile_bigint("latencies", F.lit(percentile / 100))

    return (
        sketches.filter(F.col("timed_conversations") > 0)
        .groupBy("agent_name", to_utc_date("hour_bucket").alias("day_bucket"))
        .agg(
            F.sum("timed_conversations").alias("conversations"),
            F.kll_merge_agg_bigint("latencies", _LATENCY_SKETCH_SIZE).alias(
                "latencies"
            ),
        )
        .withColumns(
            {
                name: quantile(percentile)
                for name, percentile in LATENCY_PERCENTILES.items()
            }
        )
        .drop("latencies")
    )
