"""Bronze ingestion reports: rejected requests, gaps, redeliveries, lag and cross-partition traces."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spanlake.functions.measures import is_kind, total
from spanlake.functions.times import (
    arrival_hour,
    hours_since_epoch,
    truncate_to_hour,
    hours,
    parse_timestamp,
)
from spanlake.operators.ordered import consecutive_run_id, share_of_group
from spanlake.operators.requests import convert_requests
from spanlake.operators.spans import latest_spans
from spanlake.schemas import ARRIVAL_COLUMNS, REPLAY_WINDOW_HOURS, SPAN
from spanlake.sources.scratch import materialize

# Expected year range of Bronze partitions.
FIRST_YEAR, LAST_YEAR = 2025, 2030


def request_outcomes(requests: DataFrame) -> DataFrame:
    """Count the requests and bytes per hour that were delivered, were rejected or failed conversion."""
    return (
        convert_requests(requests)
        .groupBy(truncate_to_hour("received_at").alias("hour_bucket"), "fate")
        .agg(
            F.count("*").alias("requests"),
            total(F.octet_length("body")).alias("body_bytes"),
        )
        .withColumn("share", share_of_group("requests", "hour_bucket"))
    )


def coverage_ranges(bronze: DataFrame) -> DataFrame:
    """Return contiguous hour ranges with and without data (gaps and islands), for planning backfills.

    The global sort handles one row per hour, at most about 53,000 rows for the expected year range.
    """
    covered_ranges = (
        bronze.filter(F.col("year").between(FIRST_YEAR, LAST_YEAR))
        .groupBy(*ARRIVAL_COLUMNS)
        .count()
        .select(arrival_hour().alias("hour"), "count")
        .dropna()
        .withColumn("run", consecutive_run_id(hours_since_epoch("hour")))
        .groupBy("run")
        .agg(
            F.min("hour").alias("first"),
            F.max("hour").alias("last"),
            F.sum("count").alias("events"),
        )
        .withColumn("next", F.lead("first").over(Window.orderBy("first")))
    )

    def build_range(
        first_hour: Column, last_hour: Column, event_count: Column
    ) -> Column:
        return F.struct(
            first_hour.alias("first_hour"),
            last_hour.alias("last_hour"),
            (hours_since_epoch(last_hour) - hours_since_epoch(first_hour) + 1).alias(
                "hours"
            ),
            (event_count > 0).alias("present"),
            event_count.alias("events"),
        )

    data_range = build_range(F.col("first"), F.col("last"), F.col("events"))
    gap_after = build_range(
        F.col("last") + hours(1), F.col("next") - hours(1), F.lit(0)
    )
    return covered_ranges.select(F.inline(F.array(data_range, gap_after))).filter(
        F.col("hours").isNotNull()
    )


def redeliveries(bronze: DataFrame) -> DataFrame:
    """Find events delivered more than once, with their version count and arrival time spread.

    Versions are identified by a 128-bit fingerprint to avoid shuffling payloads.
    """
    nested_fields = [
        f"{field.name}.{name}"
        for field in SPAN
        if isinstance(field.dataType, StructType)
        for name in field.dataType.names
    ]
    # xxhash64 skips nulls, so hash a null indicator for each field as well.
    hash_inputs = [
        *SPAN.names,
        *(F.isnull(name) for name in (*SPAN.names, *nested_fields)),
    ]
    fingerprint = [
        F.xxhash64(F.lit(seed), *hash_inputs).alias(f"half_{seed}") for seed in (1, 2)
    ]
    arrival_epoch_hour = hours_since_epoch(arrival_hour())
    spread_hours = F.max(arrival_epoch_hour) - F.min(arrival_epoch_hour)
    events = bronze.filter(F.col("event_id").isNotNull())
    delivery_counts = materialize(
        events.groupBy("event_id", *fingerprint, *ARRIVAL_COLUMNS).count()
    )
    duplicates = (
        delivery_counts.groupBy("event_id")
        .agg(F.sum("count").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    # Two distinct aggregations expand their input threefold, so filter to duplicate events first.
    return (
        delivery_counts.join(duplicates, "event_id")
        .groupBy("event_id", "copies")
        .agg(
            F.count_distinct("half_1", "half_2").alias("versions"),
            F.count_distinct(*ARRIVAL_COLUMNS).alias("partitions"),
            spread_hours.alias("spread_hours"),
            (F.zeroifnull(spread_hours) > REPLAY_WINDOW_HOURS).alias("beyond_replay"),
        )
    )


def arrival_lags(bronze: DataFrame) -> DataFrame:
    """Return the distribution of lag between start hour and arrival hour for each span kind."""
    lag = hours_since_epoch(arrival_hour()) - F.col("start_hour")
    known_lag_count = F.when(F.col("lag_hours").isNotNull(), F.col("events"))
    kind_window = Window.partitionBy("span_kind")
    return (
        bronze.groupBy(
            "span_kind",
            *ARRIVAL_COLUMNS,
            hours_since_epoch(parse_timestamp("start_time")).alias("start_hour"),
        )
        .count()
        .groupBy("span_kind", lag.alias("lag_hours"))
        .agg(F.sum("count").alias("events"))
        .withColumn(
            "cumulative_share",
            F.sum(known_lag_count).over(kind_window.orderBy("lag_hours"))
            / F.sum(known_lag_count).over(kind_window),
        )
    )


def cross_partition_traces(bronze: DataFrame, lookback_hours: int = 1) -> DataFrame:
    """Find conversations with LLM calls outside the root span's partition, and sum those calls' tokens and cost."""
    is_call = is_kind("llm_call")
    root = F.when(
        is_kind("conversation"), F.struct("ingested_ts", "event_id", "arrival")
    )
    spans = latest_spans(
        bronze,
        "trace_id",
        "span_kind",
        "llm_usage.total_tokens",
        "llm_usage.cost_usd",
        where=is_kind("conversation", "llm_call"),
    )
    # Pre-aggregate so the window only buffers one row per trace and partition.
    partition_totals = (
        spans.groupBy("trace_id", "arrival")
        .agg(
            F.max(root).alias("root"),
            F.count_if(is_call).alias("calls"),
            F.sum(F.when(is_call, F.col("total_tokens"))).alias("tokens"),
            F.sum(F.when(is_call, F.col("cost_usd"))).alias("cost"),
        )
        .withColumn(
            "home", F.max("root").over(Window.partitionBy("trace_id"))["arrival"]
        )
    )
    outside_root_partition = F.col("arrival") != F.col("home")
    hours_from_root = F.abs(
        hours_since_epoch(arrival_hour("arrival"))
        - hours_since_epoch(arrival_hour("home"))
    )
    return (
        partition_totals.groupBy("trace_id")
        .agg(
            F.max(F.when(outside_root_partition, arrival_hour("home"))).alias(
                "root_hour"
            ),
            F.sum("calls").alias("llm_calls"),
            total(F.when(outside_root_partition, F.col("calls"))).alias(
                "calls_elsewhere"
            ),
            total(
                F.when(
                    outside_root_partition & (hours_from_root > lookback_hours),
                    F.col("calls"),
                )
            ).alias("calls_beyond_lookback"),
            total(F.when(outside_root_partition, F.col("tokens"))).alias(
                "tokens_elsewhere"
            ),
            total(F.when(outside_root_partition, F.col("cost"))).alias(
                "cost_elsewhere_usd"
            ),
        )
        .filter(F.col("calls_elsewhere") > 0)
    )
