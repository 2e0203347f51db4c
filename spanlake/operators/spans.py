"""Cleaning Bronze rows into spans: dropping malformed rows and deduplicating events."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanlake.functions.identity import mask_id
from spanlake.functions.times import parse_timestamp
from spanlake.schemas import ARRIVAL_COLUMNS, LLM_USAGE, REQUIRED_FOR_SILVER, SPAN


def is_well_formed() -> Column:
    """Return a predicate that checks that every field required for Silver is non-null."""
    return reduce(and_, (F.col(name).isNotNull() for name in REQUIRED_FOR_SILVER))


def start_ts() -> Column:
    """Parse a span's `start_time` as a timestamp."""
    return parse_timestamp("start_time").alias("start_ts")


def end_ts() -> Column:
    """Parse a span's `end_time` as a timestamp."""
    return parse_timestamp("end_time").alias("end_ts")


def tiebreaker_hash() -> Column:
    """Hash all non-payload span fields to break ties between duplicates with equal ingestion and arrival times.

    Every job uses this hash, so all keep the same record whichever fields they read, and payloads can be pruned.
    """
    fields = [
        name
        for name in SPAN.names
        if name != "llm_usage" and not name.endswith("_payload")
    ]
    fields += [f"llm_usage.{name}" for name in LLM_USAGE.names]
    # xxhash64 skips nulls, so also hash a null flag for each field.
    null_flags = [f"{name} IS NULL" for name in (*fields, "llm_usage")]
    return F.expr(f"xxhash64({', '.join(fields + null_flags)})").alias("tie_break")


def deduplicate_events(
    df: DataFrame, content: Column, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Return `ingested_ts`, `arrival` and `content` of the latest record per `event_id` and `extra_keys`."""
    records = df.select(
        "event_id",
        *extra_keys,
        parse_timestamp("ingested_at").alias("ingested_ts"),
        F.struct(*ARRIVAL_COLUMNS).alias("arrival"),
        tiebreaker_hash(),
        content.alias("content"),
    )
    return keep_latest_copy(records, extra_keys)


def keep_latest_copy(records: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Keep the latest record per `event_id` and `extra_keys`, by send time (`ingested_ts`) and then `arrival`.

    Remaining ties are broken by `tie_break`, then by `content`. Using an aggregate deduplicates
    map-side before the shuffle, so each task emits one row per event however often it was delivered.
    """
    latest = F.max(F.struct("ingested_ts", "arrival", "tie_break", "content"))
    return (
        records.groupBy("event_id", *extra_keys)
        .agg(latest.alias("copy"))
        .select("event_id", *extra_keys, "copy.*")
    )


def latest_spans(
    bronze: DataFrame, *columns: Column | str, where: Column | None = None
) -> DataFrame:
    """Return `event_id`, `ingested_ts`, `arrival` and `columns` of each event's latest well-formed record.

    Only `columns` are shuffled, so select just what is needed and derive it here. `where` filters
    the deduplicated records: a correction can change whether a span matches, so the filter must not
    be applied beforehand.
    """
    content = F.struct(*columns) if where is None else F.when(where, F.struct(*columns))
    return (
        deduplicate_events(bronze.filter(is_well_formed()), content)
        .filter(F.col("content").isNotNull())
        .select("event_id", "ingested_ts", "arrival", "content.*")
    )


def latest_spans_by_payload(
    bronze: DataFrame, *columns: Column | str, where: Column | None = None
) -> DataFrame:
    """Like `latest_spans`, for jobs that read payloads. A payload hash breaks ties when only the payloads differ."""
    text_fields = (
        "input_payload.system",
        "input_payload.user_message",
        "output_payload.response_preview",
    )
    payload_hash = F.xxhash64(
        *text_fields, *map(F.isnull, (*text_fields, "input_payload", "output_payload"))
    ).alias("payload_hash")
    content = F.struct(*columns) if where is None else F.when(where, F.struct(*columns))
    spans = latest_spans(bronze, payload_hash, content.alias("wanted")).filter(
        F.col("wanted").isNotNull()
    )
    return spans.select("event_id", "ingested_ts", "arrival", "wanted.*")


def typed_spans(bronze: DataFrame) -> DataFrame:
    """Build the clean span table: one row per event, with parsed timestamps, flattened usage and masked user ids."""
    identity_cols = [
        "trace_id",
        "span_id",
        "parent_span_id",
        "agent_name",
        "agent_version",
        "span_kind",
        "span_name",
    ]
    outcome_cols = ["duration_ms", "status", "error_message"]
    source_cols = ["customer_id", "sdk_version"]
    spans = latest_spans(
        bronze,
        *identity_cols,
        start_ts(),
        end_ts(),
        *outcome_cols,
        "llm_usage",
        "user_id_hashed",
        *source_cols,
    )
    return spans.select(
        "event_id",
        *identity_cols,
        "start_ts",
        "end_ts",
        "ingested_ts",
        *outcome_cols,
        "llm_usage.*",
        mask_id("user_id_hashed").alias("user_id_hashed"),
        *source_cols,
    )


def tree_nodes(
    bronze: DataFrame, *columns: Column | str, where: Column | None = None
) -> DataFrame:
    """Return `trace_id`, `span_id`, `parent_span_id` and `columns` for each span tree node.

    If several events in a trace share a span id, the one with the greatest event id is kept. `where` is
    applied after this deduplication.
    """
    node = F.struct("parent_span_id", *columns)
    node = node if where is None else F.when(where, node)
    return (
        latest_spans(bronze, "trace_id", "span_id", node.alias("node"))
        .groupBy("span_id", "trace_id")
        .agg(F.max_by("node", "event_id").alias("node"))
        .filter(F.col("node").isNotNull())
        .select("trace_id", "span_id", "node.*")
    )
