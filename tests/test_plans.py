"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlake.catalog import QUERIES
from spanlake.operators.conversations import build_conversations
from spanlake.operators.pricing import with_list_cost
from spanlake.operators.rollups import with_hour_bucket, hourly_metrics
from spanlake.plans.gold import read_conversations
from spanlake.reports import adhoc
from spanlake.schemas import CONVERSATION
from spanlake.session import settings
from spanlake.sources.bronze import Hours, append_bronze, read_bronze
from spanlake.sources.tables import read_input
from tests.support import NOON, after_noon, make_conversation, make_df, span


@pytest.fixture
def plan(capsys):
    def explain(df: DataFrame) -> str:
        with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_bronze_year_filter_uses_partition_pruning(spark, lake, plan):
    append_bronze(
        make_df(spark, [span("now"), span("long ago", start=after_noon(-9000))]),
        lake.bronze,
    )
    lake.register_views()
    plan_text = plan(adhoc.events_by_agent(spark, 2026))
    assert re.search(r"PartitionFilters: \[.*year#\d+ = 2026", plan_text)
    assert "ReadSchema: struct<agent_name:string>" in plan_text
    assert len(read_bronze(spark, lake.bronze, Hours(NOON, NOON)).inputFiles()) == 1


def test_silver_hour_filter_uses_partition_pruning_and_predicate_pushdown(
    spark, lake, plan
):
    lake.silver.create(make_df(spark, [make_conversation("a")], CONVERSATION))
    plan_text = plan(read_conversations(lake.silver, Hours(NOON, NOON)))
    assert re.search(r"PartitionFilters: \[[^\]]*utc_day#\d+ >= 2026-05-20", plan_text)
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(utc_hour", plan_text)


def test_build_conversations_scans_once_without_payloads_or_joins(
    spark, data_dirs, plan
):
    plan_text = plan(
        build_conversations(read_input(spark, data_dirs["sample"], "bronze_events"))
    )
    assert plan_text.count("FileScan") == 1
    assert "payload" not in plan_text and "Join" not in plan_text


@pytest.mark.parametrize(
    "name",
    ["clean_spans", "trace_root_audit", "conversation_tool_usage", "dashboard_rollup"],
)
def test_partial_aggregation_precedes_every_shuffle(spark, data_dirs, plan, name):
    lines = plan(QUERIES[name](spark, data_dirs["sample"])).splitlines()
    shuffle_inputs = [
        child for line, child in zip(lines, lines[1:]) if "Exchange" in line
    ]
    assert shuffle_inputs and all(
        re.search(r"Aggregate.*(partial|merge)_", line) for line in shuffle_inputs
    )


def test_latency_percentiles_are_not_aggregated_per_user(spark, data_dirs, plan):
    plan_text = plan(
        hourly_metrics(
            with_hour_bucket(
                read_input(spark, data_dirs["sample"], "silver_conversations")
            )
        )
    )
    percentile_lines = [
        line for line in plan_text.splitlines() if "percentile_approx" in line
    ]
    assert percentile_lines and not any(
        "user_id_hashed" in line for line in percentile_lines
    )


def test_requests_are_validated_in_the_jvm(spark, data_dirs, plan):
    assert not re.search(
        "Python|Pandas|Arrow",
        plan(QUERIES["ingest_reject_report"](spark, data_dirs["sample"])),
    )


@pytest.mark.parametrize(("models", "is_broadcast"), [(9, True), (200_000, False)])
def test_price_table_is_broadcast_only_when_small(spark, plan, models, is_broadcast):
    def make_model_df(row_count: int, *value_cols: str) -> DataFrame:
        return spark.range(row_count).select(
            F.hex("id").alias("model"),
            *(F.col("id").alias(name) for name in value_cols),
        )

    usage_df = make_model_df(10, "input_tokens", "output_tokens")
    prices_df = make_model_df(models, "input_usd_per_m", "output_usd_per_m")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            "Broadcast" in plan(with_list_cost(usage_df, prices_df))
        ) == is_broadcast
