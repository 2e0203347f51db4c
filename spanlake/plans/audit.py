"""Reconciling stored Gold against Silver and refreshing the groups that do not match."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spanlake.functions.measures import (
    is_error,
    nearest_rank,
    percent,
    integer_divide,
    small_group_percentile,
)
from spanlake.functions.times import to_utc_date, start_of_day
from spanlake.operators.joins import null_safe_join, filter_matching_rows
from spanlake.operators.percentiles import values_at_ranks
from spanlake.operators.rollups import (
    LATENCY_PERCENTILES,
    with_hour_bucket,
    daily_metrics,
    hourly_metrics,
)
from spanlake.schemas import DAILY_METRICS, DOUBLE, HOURLY_METRICS
from spanlake.sources import files
from spanlake.sources.keyed import KeyedTable, build_pruning_filters
from spanlake.sources.scratch import Scratch
from spanlake.sources.tables import (
    DAILY_KEY,
    GOLD_DAILY,
    GOLD_HOURLY,
    HOURLY_KEY,
    SILVER,
    Lake,
)

# Gold's percentiles may be off by one rank per this many values, and its rounded rate by 0.01.
_RANKS_PER_ERROR = 1000
_RATE_TOLERANCE = 0.015
_SUM_TOLERANCE = 1e-9
_BOUND_SIGNS = {"least": -1, "greatest": 1}


def audit_gold(
    spark: SparkSession, silver: str, hourly: str, daily: str, refresh_list: str
) -> DataFrame:
    """Write the mismatched groups of both Gold tables to the new table `refresh_list`, and return them.

    A group's `finding` is the first that applies: `missing` (only in Silver), `orphaned` (only in Gold), `duplicate`,
    or `stale` (see `stale_columns`). Daily metrics are compared with Silver, not with the stored hourly table. The
    audited tables are not modified.
    """
    conversations = with_hour_bucket(KeyedTable(spark, silver, SILVER).read())
    with Scratch(spark) as scratch:
        expected_hourly = scratch.keep(_expected_hourly_metrics(conversations))
        hourly_findings = _find_discrepancies(
            expected_hourly,
            KeyedTable(spark, hourly, GOLD_HOURLY).rows(),
            HOURLY_KEY,
            HOURLY_METRICS,
        )
        daily_findings = _find_discrepancies(
            _expected_daily_metrics(expected_hourly),
            KeyedTable(spark, daily, GOLD_DAILY).rows(),
            DAILY_KEY,
            DAILY_METRICS,
        )
        findings = hourly_findings.select(F.lit("hourly").alias("grain"), "*").union(
            daily_findings.withColumn("bucket", start_of_day("bucket")).select(
                F.lit("daily"), "*"
            )
        )
        findings.write.parquet(refresh_list)
    return files.read_parquet(spark, refresh_list, findings.schema)


def repair_gold(lake: Lake, findings: DataFrame) -> dict[str, int]:
    """Rebuild only the groups in `findings` from Silver, and return the number of rows written to each table.

    Orphaned and duplicate rows are deleted. All other rows are unchanged, including their `processed_at`.
    """
    hourly_findings, daily_findings = (
        findings.filter(F.col("grain") == grain) for grain in ("hourly", "daily")
    )
    groups = hourly_findings.withColumnRenamed("bucket", "hour_bucket").select(
        *HOURLY_KEY
    )
    pruning_filters = build_pruning_filters(hourly_findings, "bucket")
    conversations = filter_matching_rows(
        with_hour_bucket(lake.silver.read(pruning_filters.hours)), groups
    )
    rows_written = {
        "hourly": lake.hourly.replace(
            groups, hourly_metrics(conversations), pruning_filters.hours
        ).rows
    }

    groups = daily_findings.withColumn("day_bucket", to_utc_date("bucket")).select(
        *DAILY_KEY
    )
    pruning_filters = build_pruning_filters(daily_findings, "bucket")
    rebuilt = filter_matching_rows(
        daily_metrics(lake.hourly.read(pruning_filters.days)), groups
    )
    return rows_written | {
        "daily": lake.daily.replace(groups, rebuilt, pruning_filters.months).rows
    }


def _expected_hourly_metrics(conversations: DataFrame) -> DataFrame:
    """Compute the expected hourly measures, with `least_` and `greatest_` bounds in place of each percentile."""

    def make_rank_bound(percentile: int, sign: int):
        def rank_bound(count: Column) -> Column:
            unclamped_rank = nearest_rank(percentile, count) + sign * integer_divide(
                count, _RANKS_PER_ERROR
            )
            return F.least(F.greatest(unclamped_rank, F.lit(1)), count)

        return rank_bound

    rank_fns = {
        f"{bound}_{name}": make_rank_bound(p, _BOUND_SIGNS[bound])
        for name, p in LATENCY_PERCENTILES.items()
        for bound in _BOUND_SIGNS
    }
    totals = conversations.groupBy(*HOURLY_KEY).agg(
        F.count("*").alias("conversations"),
        F.count_if(is_error("conversation_status")).alias("error_count"),
        *(
            F.sum(name).alias(name)
            for name in (
                "total_tokens",
                "input_tokens",
                "output_tokens",
                "total_cost_usd",
            )
        ),
        F.count_distinct("user_id_hashed").alias("unique_users"),
        F.avg("llm_call_count").alias("avg_llm_calls_per_conversation"),
    )
    return null_safe_join(
        totals,
        values_at_ranks(
            conversations, HOURLY_KEY, "conversation_duration_ms", rank_fns
        ),
        HOURLY_KEY,
    )


def _expected_daily_metrics(expected_hourly: DataFrame) -> DataFrame:
    """Compute the expected daily measures. Percentiles are monotonic in their inputs, so hourly bounds give daily ones."""
    return expected_hourly.groupBy(
        "agent_name", "customer_id", to_utc_date("hour_bucket").alias("day_bucket")
    ).agg(
        *(
            F.sum(name).alias(name)
            for name in (
                "conversations",
                "error_count",
                "total_tokens",
                "total_cost_usd",
            )
        ),
        F.sum("unique_users").alias("unique_users_sum_of_hourly"),
        *(
            small_group_percentile(f"{bound}_latency_p95_ms", 95).alias(
                f"{bound}_latency_p95_ms_day"
            )
            for bound in _BOUND_SIGNS
        ),
    )


def _find_discrepancies(
    expected: DataFrame, gold: DataFrame, keys: Sequence[str], schema: StructType
) -> DataFrame:
    measures = [name for name in schema.names if name not in keys]
    # Only single-row groups are compared, so max() just returns that row's values.
    gold_row = F.struct(*(F.max(name).alias(name) for name in measures))
    actual = gold.groupBy(*keys).agg(
        F.count("*").alias("gold_rows"), gold_row.alias("gold")
    )

    def matches_expected(name: str) -> Column:
        actual_value = F.col("gold")[name]
        if f"least_{name}" in expected.columns:
            expected_value = F.col(f"least_{name}")
            within_tolerance = actual_value.between(
                expected_value, F.col(f"greatest_{name}")
            )
        elif name == "error_rate_pct":
            expected_value = percent("error_count", "conversations")
            within_tolerance = F.abs(actual_value - expected_value) <= _RATE_TOLERANCE
        elif schema[name].dataType == DOUBLE:
            expected_value = F.col(name)
            within_tolerance = F.abs(
                actual_value - expected_value
            ) <= _SUM_TOLERANCE * F.greatest(F.abs(expected_value), F.lit(1))
        else:
            return actual_value.eqNullSafe(F.col(name))
        return actual_value.eqNullSafe(expected_value) | within_tolerance.eqNullSafe(
            True
        )

    mismatched_cols = F.concat_ws(
        ",", *(F.when(~matches_expected(name), name) for name in measures)
    )
    finding = (
        F.when(F.col("gold_rows").isNull(), "missing")
        .when(F.col("conversations").isNull(), "orphaned")
        .when(F.col("gold_rows") > 1, "duplicate")
        .when(F.col("differing") != "", "stale")
    )
    return (
        null_safe_join(expected, actual, keys, "full")
        .withColumn("differing", mismatched_cols)
        .select(
            *keys[:2],
            F.col(keys[2]).alias("bucket"),
            finding.alias("finding"),
            F.when(finding == "stale", F.col("differing")).alias("stale_columns"),
            F.zeroifnull("gold_rows").alias("gold_rows"),
            F.zeroifnull("conversations").alias("silver_rows"),
        )
        .filter(F.col("finding").isNotNull())
    )
