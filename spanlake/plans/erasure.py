"""Applying user erasure requests to Silver and Gold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlake.functions.identity import hash_user_id
from spanlake.functions.times import truncate_to_hour, parse_timestamp
from spanlake.operators.joins import null_safe_join
from spanlake.plans import gold
from spanlake.sources.keyed import KeyedTable, build_pruning_filters
from spanlake.sources.scratch import materialize
from spanlake.sources.tables import HOURLY_KEY, Lake


def _hash_user_ids(requests: DataFrame) -> DataFrame:
    return requests.select(
        "erasure_id", hash_user_id("user_id").alias("user_id_hashed")
    )


def _distinct_users(requests: DataFrame) -> DataFrame:
    return _hash_user_ids(requests).select("user_id_hashed").dropna().distinct()


def _count_user_conversations(requests: DataFrame, silver: KeyedTable) -> DataFrame:
    """Count Silver conversations per requesting user and hourly Gold group."""
    conversations = (
        silver.recover()
        .read()
        .join(_distinct_users(requests), "user_id_hashed", "left_semi")
    )
    hour_bucket = truncate_to_hour(parse_timestamp("conversation_start"))
    return materialize(
        conversations.withColumn("hour_bucket", hour_bucket)
        .groupBy("user_id_hashed", *HOURLY_KEY)
        .count()
    )


def _erase(
    requests: DataFrame, conversation_counts: DataFrame, silver: KeyedTable
) -> DataFrame:
    silver.delete_from_leftovers(_distinct_users(requests))
    counts_by_user = conversation_counts.groupBy("user_id_hashed").agg(
        F.sum("count").alias("count")
    )
    silver.delete(
        counts_by_user.select("user_id_hashed"),
        within=build_pruning_filters(conversation_counts, "hour_bucket").days,
    )
    first_requests = (
        _hash_user_ids(requests)
        .groupBy("user_id_hashed")
        .agg(F.min("erasure_id").alias("erasure_id"))
    )
    counts_by_request = counts_by_user.join(first_requests, "user_id_hashed").select(
        "erasure_id", "count"
    )
    return (
        _hash_user_ids(requests)
        .join(counts_by_request, "erasure_id", "left")
        .select(
            "erasure_id",
            "user_id_hashed",
            F.zeroifnull("count").alias("deleted_conversations"),
        )
    )


def erase_users(requests: DataFrame, silver: KeyedTable) -> DataFrame:
    """Delete the requesting users' conversations and return one receipt per request.

    Raw ids are hashed immediately and never written. If a user has several requests, the first
    reports the `deleted_conversations` count and the others report 0.
    """
    return _erase(requests, _count_user_conversations(requests, silver), silver)


def erase_users_through_gold(
    requests: DataFrame, lake: Lake
) -> tuple[DataFrame, DataFrame]:
    """Erase users from Silver and rebuild the affected hourly and daily Gold groups.

    Returns the receipts, and one row per hourly group that was `updated` or `deleted`.
    """
    conversation_counts = _count_user_conversations(requests, lake.silver)
    affected_groups = (
        conversation_counts.dropna(subset="hour_bucket")
        .groupBy(*HOURLY_KEY)
        .agg(F.sum("count").alias("erased"))
    )
    with gold.following_silver(lake, affected_groups):
        receipts = _erase(requests, conversation_counts, lake.silver)
    remaining = F.zeroifnull("conversations")
    changes = null_safe_join(
        affected_groups, lake.hourly.read(), HOURLY_KEY, "left"
    ).select(
        *HOURLY_KEY,
        F.when(remaining == 0, "deleted").otherwise("updated").alias("action"),
        (remaining + F.col("erased")).alias("conversations_before"),
        remaining.alias("conversations"),
        F.zeroifnull("unique_users").alias("unique_users"),
        "total_cost_usd",
    )
    return receipts, changes
