"""Batch jobs that run on the input tables in a data directory.

Inputs are never modified: each job writes to tables in scratch space and reads its result from them.
"""

import logging
from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from spanlake.functions.times import arrival_hour, hours, utc_datetime
from spanlake.operators import event_model
from spanlake.operators.joins import null_safe_join
from spanlake.operators.rollups import with_hour_bucket, daily_metrics, hourly_metrics
from spanlake.operators.spans import typed_spans
from spanlake.plans import (
    audit,
    bronze_erasure,
    compaction,
    drift,
    erasure,
    exports,
    features,
    gold,
    ingest,
    landing,
    quarantine,
    redrive,
    refresh,
    retention,
    silver,
    sketches,
)
from spanlake.schemas import (
    ARRIVAL_COLUMNS,
    CONVERSATION,
    DOUBLE,
    HOURLY_METRICS,
    INT,
    SPAN_DEFAULTS,
    STRING,
    USAGE_DEFAULTS,
)
from spanlake.sources import writers
from spanlake.sources.bronze import (
    append_bronze,
    flat_span_columns,
    read_bronze,
    read_tiers,
    zero_pad_partitions,
)
from spanlake.sources.keyed import KeyedTable
from spanlake.sources.landing import restore_files
from spanlake.sources.scratch import Scratch, materialize
from spanlake.sources.tables import HOURLY_KEY, SILVER, Lake, get_input_path, read_input
from spanlake.sources.versions import evolve_schema
from spanlake.streaming.feeds import read_table_stream, create_replay_run
from spanlake.streaming.ingest import start_ingest
from spanlake.streaming.runtime import await_queries

log = logging.getLogger(__name__)

RETENTION_DATE = date(2026, 6, 2)
BACKFILL_DATE = date(2026, 6, 29)
SCHEMA_CHANGE = utc_datetime(2026, 6, 2, 8)
FRACTIONAL_DURATIONS = {"duration_ms": DOUBLE}
LATE_AFTER_HOURS = 3


def _empty_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake that reads the input Bronze table and has no Silver or Gold yet."""
    return Lake.at(
        spark, Scratch(spark).root, bronze=get_input_path(data_dir, "bronze_events")
    )


def _lake_with_bronze(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake with a partitioned copy of the input Bronze table."""
    lake = Lake.at(spark, Scratch(spark).root)
    append_bronze(read_input(spark, data_dir, "bronze_events"), lake.bronze)
    return lake


def _lake_with_silver(spark: SparkSession, data_dir: str) -> Lake:
    lake = _empty_lake(spark, data_dir)
    lake.silver.create(read_input(spark, data_dir, "silver_conversations"))
    return lake


def _lake_with_gold(spark: SparkSession, data_dir: str) -> Lake:
    lake = _lake_with_silver(spark, data_dir)
    with Scratch(spark) as scratch:
        hourly = scratch.keep(
            hourly_metrics(
                gold.read_conversations(_input_silver_table(spark, data_dir))
            )
        )
        lake.hourly.create(hourly)
        lake.daily.create(daily_metrics(hourly))
    return lake


def _land_requests(lake: Lake, data_dir: str) -> None:
    run = create_replay_run(read_input(lake.spark, data_dir, "ingest_requests"))
    await_queries(
        start_ingest(
            read_table_stream(lake.spark, data_dir, "ingest_requests"),
            lake.bronze,
            lake.errors,
            run,
        )
    )


def _input_silver_table(spark: SparkSession, data_dir: str) -> KeyedTable:
    return KeyedTable(spark, get_input_path(data_dir, "silver_conversations"), SILVER)


def _hourly_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    table = KeyedTable.temporary(spark, sketches.HOURLY_SKETCHES)
    sketches.upsert_sketches(_input_silver_table(spark, data_dir), table)
    return table.rows()


def ingest_validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each ingest request and return its outcome and status code.

    Validation covers only what is needed to route a span, so clients know immediately what to
    resend. Accepted bodies are stored by trace, and rejected ones with the rejection reason.
    """
    requests = read_input(spark, data_dir, "ingest_requests")
    routed = ingest.route_requests(requests, Scratch(spark).path("requests"))
    return routed.select(
        "request_id", "outcome", "status_code", "missing_fields", "event_id"
    )


def landing_files_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load client JSON Lines files and return the resulting Bronze rows.

    This is the ingestion path for offline clients. The source files are first reconstructed from the
    input lines; lines that are not valid spans are quarantined.
    """
    scratch = Scratch(spark)
    restore_files(read_input(spark, data_dir, "landing_lines"), scratch.path("landing"))
    paths = map(scratch.path, ("landing", "bronze", "quarantine", "checkpoint"))
    landing.load_landing_files(spark, *paths, finished=True)
    return read_bronze(spark, scratch.path("bronze")).select(
        *flat_span_columns(), *ARRIVAL_COLUMNS
    )


def landing_events_by_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and files per agent in the client JSON Lines files.

    Any JSON object counts, so this shows whether a client produced output even if Bronze would reject
    its lines.
    """
    return landing.events_by_agent(read_input(spark, data_dir, "landing_lines"))


def landing_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed, errored and unfinished conversations per client.

    Returns one row per writer. Many unfinished traces suggest that a client exits before flushing its
    files.
    """
    return landing.run_summary(read_input(spark, data_dir, "landing_lines"))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields that clients send and how they differ from the Bronze schema.

    Conversion silently drops unknown keys and rejects type mismatches, so this report is what reveals a
    client release that changed its fields. Returns one row per field and JSON type.
    """
    return drift.log_drift(
        read_input(spark, data_dir, "ingest_requests"), Scratch(spark).path("drift")
    )


def replay_missing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the retained requests to append the events missing from Bronze.

    This fills a delivery gap without creating duplicates. Returns one row per appended event.
    """
    bronze = _lake_with_bronze(spark, data_dir).bronze
    log.info(
        "replay: %s",
        ingest.replay_requests(read_input(spark, data_dir, "ingest_requests"), bronze),
    )
    return (
        read_bronze(spark, bronze, schema=ingest.landed_schema())
        .filter(F.col("request_id").isNotNull())
        .select(
            "event_id",
            "request_id",
            "trace_id",
            "agent_name",
            "span_kind",
            "ingested_at",
            *ARRIVAL_COLUMNS,
        )
    )


def bronze_schema_evolution(
    spark: SparkSession, data_dir: str, since: datetime = SCHEMA_CHANGE
) -> DataFrame:
    """Ingest requests across a schema change that adds two fields, and read them as one table.

    Old files are not rewritten, so the new fields are null in every row from before `since`.
    """
    lake = Lake.at(spark, Scratch(spark).root)
    new_version = evolve_schema(
        spark,
        lake.bronze,
        {"deploy_zone": STRING, "llm_usage.cached_tokens": INT},
        since,
    )
    _land_requests(lake, data_dir)
    return read_bronze(
        spark, lake.bronze, schema=ingest.landed_schema(new_version.span)
    ).select(
        "request_id",
        "event_id",
        "schema_version",
        "llm_usage.total_tokens",
        "llm_usage.cached_tokens",
        "deploy_zone",
    )


def error_folder_redrive(
    spark: SparkSession,
    data_dir: str,
    change: Mapping[str, DataType] = FRACTIONAL_DURATIONS,
) -> DataFrame:
    """Apply a schema change, redrive the error folder and report each request's final outcome.

    Requests that failed only on a type mismatch are recoverable: once the stored schema accepts their values, they
    move to the Bronze partition for their arrival hour. Returns one row per request, with its outcome in `fate`.
    """
    lake = Lake.at(spark, Scratch(spark).root)
    _land_requests(lake, data_dir)
    new_version = evolve_schema(spark, lake.bronze, change)
    log.info("redrive: %s", redrive.redrive(spark, lake.bronze, lake.errors))
    landed = read_bronze(
        spark, lake.bronze, schema=ingest.landed_schema(new_version.span)
    ).select(
        "request_id",
        F.when(F.col("redriven"), "redriven").otherwise("delivered").alias("fate"),
        "event_id",
        "trace_id",
        "duration_ms",
        "llm_usage.total_tokens",
        *ARRIVAL_COLUMNS,
    )
    errors = ingest.error_folders(spark, lake.errors).read()
    undelivered = errors.select("request_id", F.col("error_type").alias("fate"))
    return landed.unionByName(undelivered, allowMissingColumns=True)


def bronze_retention_sweep(
    spark: SparkSession, data_dir: str, as_of: date = RETENTION_DATE
) -> DataFrame:
    """Apply the Bronze retention policy and report each day's storage tier and remaining data.

    Old spans are rarely read, so they move to cheaper storage after 30 days and expire after 365.
    """
    lake = _lake_with_bronze(spark, data_dir)
    return retention.apply_retention(
        spark, lake.bronze, lake.cold, lake.path("expired"), as_of
    )


def cold_bronze_backfill(
    spark: SparkSession, data_dir: str, as_of: date = BACKFILL_DATE
) -> DataFrame:
    """Backfill Silver after applying Bronze retention, and return it with each trace's row count per tier.

    Cold partitions are read in place together with the hot ones, so a conversation that spans both
    tiers is complete.
    """
    lake = _lake_with_bronze(spark, data_dir)
    retention.apply_retention(
        spark, lake.bronze, lake.cold, lake.path("expired"), as_of
    )
    log.info("backfill: %s", silver.backfill_across_tiers(lake.bronze, lake.silver))
    conversations = lake.silver.read().select(*CONVERSATION.names)
    for tier, tier_df in read_tiers(spark, lake.bronze).items():
        counts = tier_df.groupBy("trace_id").agg(F.count("*").alias(f"{tier}_rows"))
        conversations = conversations.join(counts, "trace_id", "left").fillna(
            0, f"{tier}_rows"
        )
    return conversations


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact Bronze and return each hourly partition's totals, with file counts before and after.

    Delivering every minute produces many small files, which slow down later scans. Bronze is first written
    as small files to simulate this.
    """
    bronze = Scratch(spark).path("bronze")
    spans = read_input(spark, data_dir, "bronze_events")
    avg_rows_per_hour = (
        spans.groupBy(*ARRIVAL_COLUMNS).count().agg(F.avg("count")).first()[0] or 0
    )
    small_file_options = writers.GZIP_PARQUET | {
        "maxRecordsPerFile": min(int(avg_rows_per_hour / 3) + 1, 100_000)
    }
    writers.write_partitions(
        zero_pad_partitions(spans), bronze, ARRIVAL_COLUMNS, options=small_file_options
    )

    def count_files(alias: str) -> DataFrame:
        return compaction.file_inventory(spark, bronze).select(
            *ARRIVAL_COLUMNS, F.col("files").alias(alias)
        )

    files_before = materialize(count_files("files_before"))
    log.info("compaction: %s", compaction.compact_bronze(spark, bronze))
    partition_stats = (
        read_bronze(spark, bronze)
        .groupBy(*ARRIVAL_COLUMNS)
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("event_id").alias("distinct_events"),
            F.sum("llm_usage.total_tokens").alias("total_tokens"),
        )
    )
    return partition_stats.join(files_before, list(ARRIVAL_COLUMNS)).join(
        count_files("files_after"), list(ARRIVAL_COLUMNS)
    )


def clean_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed, masked row per well-formed event.

    This is the span table for analysis: events are deduplicated to the most recently sent copy, and
    timestamps are parsed.
    """
    return typed_spans(read_input(spark, data_dir, "bronze_events"))


def span_model_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Bronze rows that fail event model validation, with the rules they violate.

    Ingestion is deliberately lenient. This strict check gives client authors every violation
    for each row.
    """
    path = Scratch(spark).path("checked")
    log.info(
        "violations: %s",
        quarantine.quarantine_invalid(
            read_input(spark, data_dir, "bronze_events"), path
        ),
    )
    return quarantine.read_quarantine(spark, path).select(
        "event_id", "trace_id", "span_id", "violations"
    )


def apply_span_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every Bronze row with the event model's defaults applied, alongside its original ids.

    Custom clients omit fields that the client library would have populated. Generated ids are
    deterministic across runs.
    """
    original_ids = {
        "given_event_id": F.col("event_id"),
        "given_span_id": F.col("span_id"),
    }
    filled = event_model.with_defaults(
        read_input(spark, data_dir, "bronze_events").withColumns(original_ids)
    )
    usage_columns = [f"llm_usage.{name}" for name in USAGE_DEFAULTS]
    return filled.select(
        *original_ids,
        "event_id",
        "span_id",
        "trace_id",
        *SPAN_DEFAULTS,
        "ingested_at",
        *usage_columns,
    )


def truncate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate prompts and responses to the length limit that clients should have applied.

    Returns one row per span with such a payload, with the number of characters removed.
    """
    return event_model.truncated_payloads(read_input(spark, data_dir, "bronze_events"))


def export_spans_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the clean spans as JSON Lines and read the exported lines back.

    The export uses the client file layout, so another lake can load it like any client's files.
    """
    path = Scratch(spark).path("export")
    exports.export_jsonl(read_input(spark, data_dir, "bronze_events"), path)
    return exports.read_jsonl(spark, path).select(
        "span.event_id",
        "folder",
        "json_line",
        "span.start_time",
        "span.end_time",
        "span.input_payload.user_message",
    )


def trace_ordered_replay(
    spark: SparkSession, data_dir: str, shards: int = 16
) -> DataFrame:
    """Write replay shards that keep each trace together and in order, and return each span's position.

    A consumer that reads a shard sequentially sees complete conversations as they were sent.
    """
    bronze = read_input(spark, data_dir, "bronze_events")
    return exports.write_replay_shards(bronze, Scratch(spark).path("shards"), shards)


def mask_tenant_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a shareable copy of Silver with masked user and tenant ids.

    Equal ids map to the same masked value, so per-tenant metrics can still be computed.
    """
    conversations = read_input(spark, data_dir, "silver_conversations")
    masked = exports.write_masked_copy(conversations, Scratch(spark).path("masked"))
    return masked.select(
        "trace_id", "agent_name", "user_id_hashed", "customer_id", "total_cost_usd"
    )


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build conversations from all Bronze spans, merge them into Silver and return the table.

    One row per trace. A trace in Bronze fully replaces its stored row and other rows are unchanged, so
    the merge is idempotent.
    """
    lake = _lake_with_silver(spark, data_dir)
    log.info("silver: %s", silver.merge_into_silver(lake.bronze, lake.silver))
    return lake.silver.read().select(*CONVERSATION.names)


def bronze_to_silver_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver as an hourly schedule would, and return each row with its source partition.

    Each hour is processed independently, which is cheap but misses calls that arrived in a different hour
    than their root span. `split_trace_audit` measures that loss.
    """
    lake = _empty_lake(spark, data_dir)
    silver.merge_hour_by_hour(
        lake.bronze, lake.silver, progress=f"{lake.silver.path}/_progress"
    )
    return lake.silver.read().select(*CONVERSATION.names, "source_partition.*")


def silver_lookback_backfill(
    spark: SparkSession, data_dir: str, lookback: int = 1, grace: int = 1
) -> DataFrame:
    """Backfill Silver, including calls from the partitions adjacent to each hour.

    This completes conversations that cross an hour boundary while still reading only a few hours per
    run.
    """
    lake = _empty_lake(spark, data_dir)
    silver.backfill_with_lookback(
        lake.bronze, lake.silver, lookback=lookback, grace=grace
    )
    return lake.silver.read().select(
        *CONVERSATION.names, arrival_hour("source_partition").alias("source_hour")
    )


def silver_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the changes that merging Bronze into Silver would make.

    This dry run returns one row per rebuilt conversation, for review before a backfill alters metrics
    that were already reported.
    """
    bronze = read_input(spark, data_dir, "bronze_events")
    return silver.pending_changes(
        bronze, read_input(spark, data_dir, "silver_conversations")
    )


def silver_erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete users with erasure requests from Silver and return the erasure receipts.

    One row per request, as proof of what was deleted. Raw ids are never written.
    """
    requests = read_input(spark, data_dir, "erasure_requests")
    return erasure.erase_users(requests, _lake_with_silver(spark, data_dir).silver)


def erasure_bronze_residue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report erased users' residual data in hot and cold Bronze and the error folder, and when the spans expire.

    Returns one row per user. Until the spans expire or are erased too, a backfill of those hours
    would restore the deleted conversations.
    """
    lake = Lake.at(spark, data_dir)
    return bronze_erasure.find_residual_user_data(
        read_input(spark, data_dir, "erasure_requests"), lake.bronze, lake.errors
    )


def silver_to_gold_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly Gold table.

    One row per agent, tenant and start hour, for dashboards. Latency is reported as percentiles because a
    mean hides tail latency.
    """
    lake = _empty_lake(spark, data_dir)
    log.info(
        "hourly: %s",
        gold.upsert_hourly(_input_silver_table(spark, data_dir), lake.hourly),
    )
    return lake.hourly.rows()


def silver_to_gold_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily Gold table by rolling up the stored hourly table.

    One row per agent, tenant and day, for trends. User counts and latency are derived from hourly values;
    `daily_rollup_bias` measures the resulting error.
    """
    lake = Lake.at(
        spark,
        Scratch(spark).root,
        silver=get_input_path(data_dir, "silver_conversations"),
    )
    log.info("gold: %s", gold.upsert_gold(lake))
    return lake.daily.rows()


def gold_late_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late-arriving conversations into hourly Gold and return each group with the action taken.

    Gold is first built without the conversations that were processed more than three hours after their
    start hour began. Only the groups affected by those conversations are then rebuilt.
    """
    silver_table = _input_silver_table(spark, data_dir)
    hourly = _empty_lake(spark, data_dir).hourly
    conversations = with_hour_bucket(silver_table.read())
    is_late = F.col("processed_at") > F.col("hour_bucket") + hours(LATE_AFTER_HOURS)
    initial_load = materialize(hourly_metrics(conversations.filter(~is_late)))
    gold.upsert_late(
        conversations.filter(is_late), silver_table, hourly.create(initial_load)
    )

    initial_counts = initial_load.select(
        *HOURLY_KEY, F.col("conversations").alias("before")
    )
    action = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("before") < F.col("conversations"), "updated")
        .otherwise("kept")
    )
    return null_safe_join(hourly.rows(), initial_counts, HOURLY_KEY, "left").select(
        *HOURLY_METRICS.names,
        action.alias("action"),
        F.zeroifnull("before").alias("conversations_before"),
    )


def gold_refresh_after_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the erasure requests and return the hourly Gold groups that were updated or deleted.

    An upsert alone would leave a stale row for any group whose last conversation was deleted, so the
    affected hours are replaced.
    """
    requests = read_input(spark, data_dir, "erasure_requests")
    _, changes = erasure.erase_users_through_gold(
        requests, _lake_with_gold(spark, data_dir)
    )
    return changes


def bronze_to_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge Bronze into existing Silver and Gold tables and return daily Gold.

    Only the hours and days affected by the merge are rebuilt, but the result matches a full
    rebuild.
    """
    lake = _lake_with_gold(spark, data_dir)
    log.info("refresh: %s", refresh.refresh_from_bronze(lake))
    return lake.daily.rows()


def requests_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the raw requests end to end in an empty lake and return hourly Gold.

    Each stage's output is written to storage and read by the next, as in production.
    """
    lake = Lake.at(spark, Scratch(spark).root)
    run = create_replay_run(read_input(spark, data_dir, "ingest_requests"))
    log.info(
        "refresh: %s",
        refresh.refresh_from_requests(
            read_table_stream(spark, data_dir, "ingest_requests"), lake, run
        ),
    )
    return lake.hourly.rows()


def gold_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly and daily Gold groups that are inconsistent with Silver and need a refresh.

    Reads the tables `audit_silver`, `audit_gold_hourly` and `audit_gold_daily`. Gold drifts when late arrivals,
    corrections or erasures are not propagated, which cannot be detected from the Gold rows alone.
    """
    table_paths = (
        get_input_path(data_dir, f"audit_{name}")
        for name in ("silver", "gold_hourly", "gold_daily")
    )
    return audit.audit_gold(spark, *table_paths, Scratch(spark).path("refresh_list"))


def gold_repair_from_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the groups reported by `gold_consistency_audit` and return each finding with a `repaired` flag.

    This fixes drift in Gold without a full rebuild. A second audit determines which findings were
    repaired, and would also report any inconsistency introduced by the repair.
    """
    lake = Lake.at(spark, Scratch(spark).root)
    findings = gold_consistency_audit(spark, data_dir)
    for table, name in (
        (lake.silver, "silver"),
        (lake.hourly, "gold_hourly"),
        (lake.daily, "gold_daily"),
    ):
        table.create(read_input(spark, data_dir, f"audit_{name}"))
    log.info("repair: %s", audit.repair_gold(lake, findings))
    remaining_findings = audit.audit_gold(
        spark,
        lake.silver.path,
        lake.hourly.path,
        lake.daily.path,
        lake.path("refresh_list"),
    )
    join_keys = ["grain", "agent_name", "customer_id", "bucket"]
    compared = null_safe_join(
        findings,
        remaining_findings.select(*join_keys, F.lit(False).alias("repaired")),
        join_keys,
        "full",
    )
    return compared.fillna({"repaired": True})


def daily_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct daily users from stored hourly sketches.

    Unlike a sum of hourly counts, this counts a user once per day, both per tenant and across all tenants.
    """
    return sketches.daily_users(_hourly_sketches(spark, data_dir))


def daily_latency_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily latency percentiles from stored hourly sketches.

    Unlike a percentile of hourly percentiles, this does not give low-traffic and high-traffic hours equal
    weight.
    """
    return sketches.daily_latency(_hourly_sketches(spark, data_dir))


def conversation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table of user and agent history as of each conversation's start.

    Each row excludes anything later than its start time, so models can be trained without leaking
    future data.
    """
    table = KeyedTable.temporary(spark, features.FEATURES)
    return table.create(
        features.with_history(read_input(spark, data_dir, "silver_conversations"))
    ).rows()
