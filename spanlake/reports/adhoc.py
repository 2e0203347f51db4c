"""Ad hoc queries over the views registered by `Lake.register_views`, which must be called first."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def agent_summary(spark: SparkSession) -> DataFrame:
    """Return conversations, tokens, mean duration and LLM errors per agent, by descending conversation count."""
    return (
        spark.table("silver_conversations")
        .groupBy("agent_name")
        .agg(
            F.count("*").alias("conversations"),
            F.sum("total_tokens").alias("tokens_sum"),
            F.round(F.avg("conversation_duration_ms")).alias("avg_duration_ms"),
            F.sum("llm_error_count").alias("llm_errors"),
        )
        .orderBy(F.desc("conversations"), "agent_name")
    )


def events_by_agent(spark: SparkSession, year: int) -> DataFrame:
    """Count the raw events that arrived in `year` per agent. Partition pruning skips other years."""
    return spark.sql(
        "SELECT agent_name, count(*) AS events FROM bronze_events WHERE year = :year GROUP BY ALL",
        args={"year": year},
    )
