"""Erasing user data from the hot and cold Bronze tiers and from request bodies in the error folder."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spanlake.functions.identity import hash_user_id, is_hashed, mask_id
from spanlake.functions.json_text import quoted_values, unwrap_base64
from spanlake.functions.times import arrival_hour, to_utc_date
from spanlake.operators.evaluation import with_column_once
from spanlake.operators.skew import detect_hot_keys, look_up
from spanlake.plans.ingest import error_folders
from spanlake.plans.redrive import REDRIVE_JOURNAL_DIR, finish_redrives
from spanlake.plans.retention import EXPIRES_AFTER_DAYS
from spanlake.schemas import LONG, STRING, struct_schema
from spanlake.sources import files, writers
from spanlake.sources.bronze import read_bronze, tier_folders, tier_locations
from spanlake.sources.pending import (
    JournalEntry,
    erase_from_stale_staging,
    list_journal_entries,
    recover_journal_entries,
)
from spanlake.sources.rewrites import REWRITE_JOURNAL_DIR, Folders
from spanlake.sources.scratch import materialize

_OWNER_SCHEMA = struct_schema(trace_id=STRING, user_id_hashed=STRING)
# Number of rows to delete per store, partition folder and erasure request.
_MATCH_COUNT_SCHEMA = struct_schema(
    store=STRING, folder=STRING, erasure_id=LONG, count=LONG
)
_ERRORS = "errors"


def erase_from_bronze(requests: DataFrame, bronze: str, errors: str) -> DataFrame:
    """Delete the requesting users' spans and undelivered requests, and return one receipt per erasure request.

    A span is deleted if its masked user id matches, or if it has no user id and shares a trace with such a span.
    An undelivered request is deleted if its body references the user anywhere, even in malformed JSON or base64.
    Each row counts toward `deleted_spans` or `deleted_requests` of the first matching erasure. Only partitions
    with matching rows are rewritten; pause ingestion into them while this runs.

    Hashed user ids and their traces are journaled before any change, since afterwards nothing links a span without
    a user id to its user. An interrupted run is completed by the next one, whose receipts include its counts.
    """
    spark = requests.sparkSession
    journal_dir = f"{bronze}/_erasures"
    stores, stale_dirs = _recover_stores(spark, bronze, errors)
    match_counts = [
        _apply_erasure(spark, entry_path, stores, stale_dirs)
        for entry_path in recover_journal_entries(spark, journal_dir)
    ]

    receipts = requests.select(
        "erasure_id", hash_user_id("user_id").alias("user_id_hashed")
    )
    with JournalEntry(spark, journal_dir) as entry:
        requests_by_user = receipts.dropna().groupBy(
            F.col("user_id_hashed").alias("_user")
        )
        users = entry.keep(
            requests_by_user.agg(F.min("erasure_id").alias("_by_user")), "users"
        )
        spans = reduce(
            DataFrame.union,
            (
                _read_with_location(stores[name], name, _OWNER_SCHEMA)
                for name in stores
                if name != _ERRORS
            ),
        )
        span_users = spans.select(
            "trace_id", mask_id("user_id_hashed").alias("_user")
        ).dropna()
        matched_spans = look_up(
            span_users, users, ["_user"], detect_hot_keys(span_users, "_user"), "inner"
        )
        traces = entry.keep(
            matched_spans.groupBy("trace_id").agg(F.min("_by_user").alias("_by_trace")),
            "traces",
        )

        bodies = _read_with_location(
            stores[_ERRORS], _ERRORS, struct_schema(body=STRING)
        )
        marked = _mark_spans_for_erasure(spans, users, traces).unionByName(
            _mark_requests_for_erasure(bodies, users), True
        )
        entry.keep(
            marked.groupBy("store", "folder", F.col("_erasure").alias("erasure_id"))
            .count()
            .dropna(),
            "finds",
        )
        entry.commit()
        match_counts.append(_apply_erasure(spark, entry.root, stores, stale_dirs))

    is_request = F.col("store") == _ERRORS
    count_conditions = {"deleted_spans": ~is_request, "deleted_requests": is_request}
    counts = (
        F.sum(F.when(condition, F.col("count"))).alias(name)
        for name, condition in count_conditions.items()
    )
    totals = reduce(DataFrame.union, match_counts).groupBy("erasure_id").agg(*counts)
    return receipts.join(totals, "erasure_id", "left").fillna(0, list(count_conditions))


def find_residual_user_data(requests: DataFrame, bronze: str, errors: str) -> DataFrame:
    """Report each requesting user's remaining data in both tiers and the error folder, and when the last span expires."""
    spark = requests.sparkSession
    span_stats = (
        read_bronze(spark, bronze)
        .groupBy(mask_id("user_id_hashed").alias("user_id_hashed"))
        .agg(
            F.count("*").alias("events"),
            F.count_if(~is_hashed("user_id_hashed")).alias("unhashed_events"),
            F.min(arrival_hour()).alias("first_hour"),
            F.max(arrival_hour()).alias("last_hour"),
        )
        .withColumn(
            "expires_on", F.date_add(to_utc_date("last_hour"), EXPIRES_AFTER_DAYS)
        )
    )
    referenced_users = (
        error_folders(spark, errors)
        .read()
        .select(F.explode(_extract_user_ids()).alias("user_id_hashed"))
    )
    undelivered_counts = referenced_users.groupBy("user_id_hashed").agg(
        F.count("*").alias("undelivered_requests")
    )
    users = requests.select(hash_user_id("user_id").alias("user_id_hashed"))
    return (
        span_stats.join(undelivered_counts, "user_id_hashed", "full")
        .fillna(0)
        .join(users, "user_id_hashed", "left_semi")
    )


def _recover_stores(
    spark: SparkSession, bronze: str, errors: str
) -> tuple[dict[str, Folders], list[str]]:
    """Complete interrupted runs, then return the stores by name and the stale staging and journal directories."""
    stores = {
        name: tier_folders(spark, bronze, name).recover()
        for name in tier_locations(spark, bronze)
    }
    stores[_ERRORS] = error_folders(spark, errors)
    finish_redrives(spark, bronze, errors)
    stale_dirs = list_journal_entries(spark, f"{errors}/{REDRIVE_JOURNAL_DIR}")
    for store in stores.values():
        stale_dirs += writers.recover_staged_writes(
            spark, store.path, len(store.partition_columns)
        )
        stale_dirs += list_journal_entries(spark, f"{store.path}/{REWRITE_JOURNAL_DIR}")
    return stores, stale_dirs


def _read_with_location(store: Folders, name: str, schema: StructType) -> DataFrame:
    return store.read(columns=schema).select(
        F.lit(name).alias("store"), store.folder, *schema.names
    )


def _extract_user_ids() -> Column:
    return F.array_distinct(
        F.transform(quoted_values(unwrap_base64("body"), "user_id_hashed"), mask_id)
    )


def _mark_spans_for_erasure(
    spans: DataFrame, users: DataFrame, traces: DataFrame
) -> DataFrame:
    """Add `_erasure`, the matching erasure id or null. A single join matches on user id, or on trace id if absent."""
    join_key = F.coalesce(
        F.concat(F.lit("u"), mask_id("user_id_hashed")),
        F.concat(F.lit("t"), "trace_id"),
    )
    user_erasures = users.select(
        F.concat(F.lit("u"), "_user").alias("_owner"),
        F.col("_by_user").alias("_erasure"),
    )
    erasure_lookup = user_erasures.union(
        traces.select(F.concat(F.lit("t"), "trace_id"), "_by_trace")
    )
    keyed = spans.withColumn("_owner", join_key)
    return look_up(
        keyed, erasure_lookup, ["_owner"], detect_hot_keys(keyed, "_owner")
    ).select(*spans.columns, "_erasure")


def _mark_requests_for_erasure(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Add `_erasure`, the lowest erasure id among the users referenced in each request body."""
    keyed = with_column_once(requests, "_users", _extract_user_ids())
    matched_users = (
        keyed.select("_users")
        .distinct()
        .withColumn("_user", F.explode("_users"))
        .join(users, "_user")
    )
    erasure_lookup = matched_users.groupBy("_users").agg(
        F.min("_by_user").alias("_erasure")
    )
    return look_up(
        keyed, erasure_lookup, ["_users"], detect_hot_keys(keyed, "_users")
    ).select(*requests.columns, "_erasure")


def _apply_erasure(
    spark: SparkSession,
    entry_path: str,
    stores: dict[str, Folders],
    stale_dirs: list[str],
) -> DataFrame:
    """Delete a journal entry's users from the partitions it lists, and return its match counts. Idempotent."""
    users, traces = (
        spark.read.parquet(f"{entry_path}/{name}") for name in ("users", "traces")
    )

    def drop_erased_rows(df: DataFrame) -> DataFrame:
        marked = (
            _mark_spans_for_erasure(df, users, traces)
            if "trace_id" in df.columns
            else _mark_requests_for_erasure(df, users)
        )
        return marked.filter(F.col("_erasure").isNull()).drop("_erasure")

    erase_from_stale_staging(spark, stale_dirs, drop_erased_rows)
    match_counts = materialize(
        files.read_parquet(spark, f"{entry_path}/finds", _MATCH_COUNT_SCHEMA)
    )
    for name, folders in sorted(
        match_counts.groupBy("store").agg(F.collect_set("folder")).collect()
    ):
        stores[name].replace(folders, drop_erased_rows(stores[name].read(folders)))
    return match_counts
