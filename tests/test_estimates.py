"""Sketch estimates stay within their error bounds on groups too large for exact results."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlake.operators.rollups import (
    LATENCY_PERCENTILES,
    with_hour_bucket,
    hourly_metrics,
)
from spanlake.plans import sketches
from spanlake.reports import usage
from tests.support import records, values

ROW_COUNT = 200_000
HEAVY_USERS = {"script": 60_000, "": 2_000, "keen": 990}
USER_COUNT = ROW_COUNT - sum(HEAVY_USERS.values()) + len(HEAVY_USERS)


@pytest.fixture
def busy_day(spark) -> DataFrame:
    """Return one agent's conversations with durations from 1 to `ROW_COUNT`, the slowest 10% in a separate hour."""
    row_id = F.col("id")
    user = F.col("id").cast("string")
    offset = 0
    for name, count in HEAVY_USERS.items():
        user = F.when(
            (row_id * 7 % ROW_COUNT).between(offset, offset + count - 1), name
        ).otherwise(user)
        offset += count
    start = F.when(row_id > 0.9 * ROW_COUNT, "2026-05-20T13:00:00Z").otherwise(
        "2026-05-20T12:00:00Z"
    )
    return spark.range(1, ROW_COUNT + 1, numPartitions=4).select(
        row_id.cast("string").alias("trace_id"),
        F.lit("helper").alias("agent_name"),
        F.lit("north").alias("customer_id"),
        user.alias("user_id_hashed"),
        start.alias("conversation_start"),
        row_id.cast("int").alias("conversation_duration_ms"),
    )


def test_detects_heavy_users_when_cardinality_exceeds_sketch_capacity(busy_day):
    estimates = dict(
        values(usage.heavy_users(busy_day), "user_id_hashed", "estimated_conversations")
    )
    assert estimates.keys() == {"script", ""}
    assert all(
        0 <= estimates[user] - HEAVY_USERS[user] < ROW_COUNT / 100 / 30
        for user in estimates
    )


def test_hourly_sketches_merge_into_accurate_daily_estimates(lake, busy_day):
    table = lake.table("sketches", sketches.HOURLY_SKETCHES)
    sketches.upsert_sketches(lake.silver.create(busy_day), table)

    assert all(
        len(users) + len(latencies) < 50_000
        for users, latencies in values(table.rows(), "users", "latencies")
    )
    assert values(sketches.daily_users(table.rows()), "unique_users") == pytest.approx(
        [USER_COUNT] * 2, rel=0.05
    )
    assert values(usage.active_users(busy_day), "users_28d") == pytest.approx(
        [USER_COUNT], rel=0.05
    )
    (daily_row,) = records(sketches.daily_latency(table.rows()))
    for name, percentile in LATENCY_PERCENTILES.items():
        assert daily_row[name] == pytest.approx(
            percentile * ROW_COUNT / 100, abs=0.02 * ROW_COUNT
        )


def test_gold_percentile_rank_error_is_bounded_for_high_volume_hour(lake, busy_day):
    hourly_df = hourly_metrics(with_hour_bucket(lake.silver.layout.conform(busy_day)))
    (row,) = records(hourly_df.filter(F.col("conversations") == 0.9 * ROW_COUNT))
    for name, percentile in LATENCY_PERCENTILES.items():
        assert row[name] == pytest.approx(
            percentile * row["conversations"] / 100, abs=row["conversations"] / 1000
        )
