"""Request ingestion into Bronze: routing, loading with the stored schema, and replay."""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spanlake.functions.measures import total
from spanlake.functions.times import arrival_partition_columns, parse_timestamp
from spanlake.operators.evaluation import cached
from spanlake.operators.requests import (
    convert_requests,
    delivered_spans,
    is_delivered,
    undelivered_requests,
    validate_requests,
)
from spanlake.schemas import ARRIVAL, REQUEST, REQUEST_ORIGIN, SPAN, struct_schema
from spanlake.sources import files, writers
from spanlake.sources.bronze import append_bronze, read_bronze, zero_pad_partitions
from spanlake.sources.rewrites import Folders
from spanlake.sources.scratch import Scratch
from spanlake.sources.versions import SchemaVersion, load_schema_versions

ERROR_PARTITIONS = ("error_type", "year", "month", "day")


def landed_schema(span_schema: StructType = SPAN) -> StructType:
    """Return the Bronze schema including the request lineage columns."""
    return struct_schema(REQUEST_ORIGIN, span_schema, ARRIVAL)


def error_folders(spark: SparkSession, errors: str) -> Folders:
    """Return the error folder, which holds raw undelivered requests partitioned by `error_type` and date."""
    return Folders(spark, errors, ERROR_PARTITIONS, REQUEST)


def route_requests(requests: DataFrame, path: str) -> DataFrame:
    """Write requests partitioned by validation outcome and return the stored rows.

    Accepted bodies are decoded and grouped by trace, in the order received. Rejected bodies are stored
    unchanged.
    """
    is_accepted = F.col("outcome") == "accepted"
    routed = validate_requests(requests).select(
        "trace_id",
        "request_id",
        "received_at",
        "outcome",
        "status_code",
        "missing_fields",
        "event_id",
        F.when(is_accepted, F.col("text")).otherwise(F.col("body")).alias("body"),
        (F.col("is_base64_encoded") & ~is_accepted).alias("is_base64_encoded"),
    )
    (
        routed.withColumn("route", F.coalesce("trace_id", "request_id"))
        .hint("rebalance", "route")
        .drop("route")
        .sortWithinPartitions("outcome", "trace_id", "received_at")
        .write.parquet(path, partitionBy="outcome")
    )
    return files.read_parquet(requests.sparkSession, path, routed.schema)


def land_requests(
    requests: DataFrame, bronze: str, errors: str, delivery_id: str
) -> dict[str, int]:
    """Write each request to either Bronze or the error folder, and return counts by `fate`.

    Each request is converted with the latest stored schema version in effect at the time it was
    received. Bodies are parsed once. Retrying a `delivery_id` is idempotent for both outputs and
    uses the schema versions pinned by the first attempt.
    """
    spark = requests.sparkSession
    outcome_counts = Counter()
    versions = load_schema_versions(spark, bronze)
    pinned_version_path = f"{bronze}/_schema/deliveries/{delivery_id}"
    if not files.exists(spark, pinned_version_path):
        files.write_text(spark, pinned_version_path, str(len(versions)))
    for version in reversed(
        versions[: int(files.read_text(spark, pinned_version_path))]
    ):
        version_requests = (
            requests.filter(F.col("received_at") >= version.since)
            if version.since
            else requests
        )
        outcome_counts.update(
            _land(
                version_requests,
                bronze,
                errors,
                f"{delivery_id}-v{version.number}",
                version,
            )
        )
        if not version.since:
            return dict(outcome_counts)
        requests = requests.filter(F.col("received_at") < version.since)


def _land(
    requests: DataFrame,
    bronze: str,
    errors: str,
    delivery_id: str,
    version: SchemaVersion,
) -> dict[str, int]:
    undelivered_body = F.when(~is_delivered(), F.col("body"))
    with cached(
        convert_requests(requests, version.span).withColumn("body", undelivered_body)
    ) as converted:
        outcome_counts = dict(converted.groupBy("fate").count().collect())
        append_bronze(
            delivered_spans(converted, F.lit(version.number).alias("schema_version")),
            bronze,
            delivery_id,
        )
        undelivered = zero_pad_partitions(undelivered_requests(converted))
        writers.append_once(undelivered, errors, delivery_id, ERROR_PARTITIONS)
    return outcome_counts


def replay_requests(requests: DataFrame, bronze: str) -> dict[str, int]:
    """Deduplicate retained `requests` by event id and append the events missing from Bronze.

    The most recently sent request is kept, with ties broken by earliest `received_at`. The rest are
    counted as `superseded`. Requests without an event id cannot be matched and are counted as `unusable`.
    """
    spark = requests.sparkSession
    version = load_schema_versions(spark, bronze)[-1]
    sent_micros = F.unix_micros(parse_timestamp("span.ingested_at"))
    dedup_order = F.struct(
        sent_micros.isNull().alias("untimed"),
        (-sent_micros).alias("age"),
        "received_at",
        "request_id",
    )
    events = (
        convert_requests(requests, version.span)
        .groupBy(F.when(is_delivered(), F.col("span.event_id")).alias("event_id"))
        .agg(
            F.min_by(
                F.struct("request_id", "received_at", "span.*"), dedup_order
            ).alias("chosen"),
            F.count("*").alias("requests"),
        )
    )
    is_missing = F.col("event_id").isNotNull() & F.col("present").isNull()
    with Scratch(spark) as scratch:
        events = scratch.keep(events)
        bronze_ids = read_bronze(spark, bronze).select("event_id").distinct()
        matched_ids = scratch.keep(
            bronze_ids.join(events, "event_id", "left_semi").withColumn(
                "present", F.lit(True)
            )
        )
        events = events.join(matched_ids, "event_id", "left")
        spans = events.filter(is_missing).select(
            "chosen.*", F.lit(version.number).alias("schema_version")
        )
        append_bronze(
            spans.withColumns(arrival_partition_columns("received_at")), bronze
        )
        counts = events.agg(
            F.count_if(is_missing).alias("appended"),
            total(F.when(is_missing, F.col("requests") - 1)).alias("superseded"),
            total(F.when(F.col("present"), F.col("requests"))).alias("already_present"),
            total(F.when(F.col("event_id").isNull(), F.col("requests"))).alias(
                "unusable"
            ),
        )
        return counts.first().asDict()
