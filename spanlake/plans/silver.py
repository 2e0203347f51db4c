"""Bronze to Silver jobs: clean, deduplicate, mask, rebuild conversations and upsert them."""

import json
from collections.abc import Iterable
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.functions.measures import COST_TOLERANCE_USD, is_kind
from spanlake.operators import conversations
from spanlake.operators.evaluation import RowCounter, counting
from spanlake.operators.spans import is_well_formed, deduplicate_events
from spanlake.schemas import ARRIVAL, ARRIVAL_COLUMNS, CONVERSATION
from spanlake.sources import files
from spanlake.sources.bronze import (
    Hours,
    Partition,
    between_partitions,
    read_bronze,
    read_tiers,
)
from spanlake.sources.keyed import KeyedTable, WriteResult
from spanlake.sources.scratch import Scratch


def rebuild_with_counts(bronze: DataFrame, counter: RowCounter) -> DataFrame:
    """Build conversations as `build_conversations` does, recording the row count at each stage."""
    valid_spans = counter(
        "well_formed", counter("loaded", bronze).filter(is_well_formed())
    )
    return conversations.assemble_conversations(
        counter(
            "events", deduplicate_events(valid_spans, conversations.conversation_part())
        )
    )


def stage_counts(counter: RowCounter, write_result: WriteResult) -> dict[str, int]:
    """Return per-stage row counts once the output of `rebuild_with_counts` has been written."""
    return {
        "loaded": counter["loaded"],
        "dropped": counter["loaded"] - counter["well_formed"],
        "deduplicated": counter["events"],
        "rebuilt": write_result.rows,
        "stored": write_result.count_stored(),
    }


def merge_into_silver(
    bronze: str, silver: KeyedTable, hours: Hours | None = None
) -> dict[str, int]:
    """Build conversations from all spans in `hours` as one batch and upsert them by trace ID.

    Returns the row counts `loaded`, `dropped` (malformed), `deduplicated` (remaining after
    deduplication), `rebuilt` and `stored`. Bronze is scanned once.
    """
    with counting(silver.spark) as counter:
        write_result = silver.upsert(
            rebuild_with_counts(read_bronze(silver.spark, bronze, hours), counter)
        )
    return stage_counts(counter, write_result)


def backfill_across_tiers(
    bronze: str, silver: KeyedTable, hours: Hours | None = None
) -> dict[str, int]:
    """Run `merge_into_silver` and add the per-tier row counts `loaded_hot` and `loaded_cold`."""
    tier_counts = {
        f"loaded_{tier}": df.count()
        for tier, df in read_tiers(silver.spark, bronze, hours).items()
    }
    return {"loaded_cold": 0} | tier_counts | merge_into_silver(bronze, silver, hours)


def merge_hour_by_hour(
    bronze: str,
    silver: KeyedTable,
    hours: Hours | None = None,
    progress: str | None = None,
    hours_per_commit: int = 7 * 24,
) -> dict[str, int]:
    """Process each arrival hour independently, oldest first, as an hourly job would.

    Consecutive hours are computed and committed in batches, which is equivalent to one upsert per
    hour. An hour processed late never overwrites conversations built from a newer hour.

    If a `progress` directory is given, each committed hour is checkpointed with a fingerprint of its files. A rerun
    skips only hours with an unchanged fingerprint, so it picks up previously missing hours and those with new data.
    """
    spark, committed = silver.spark, {}
    checkpoint_files = (
        [name for name in files.list_names(spark, progress) if name.endswith(".json")]
        if progress
        else []
    )
    for name in checkpoint_files:
        committed |= {
            tuple(hour): fingerprint
            for hour, fingerprint in json.loads(
                files.read_text(spark, f"{progress}/{name}")
            )
        }
    fingerprints = _partition_fingerprints(spark, bronze, hours)
    pending = sorted(
        hour
        for hour, fingerprint in fingerprints.items()
        if committed.get(hour) != fingerprint
    )

    bronze_df = read_bronze(spark, bronze, hours)
    rebuilt_count = 0
    for batch_id, batch_hours in enumerate(
        batched(pending, hours_per_commit), start=len(checkpoint_files)
    ):
        with Scratch(spark) as scratch:
            spans = bronze_df.filter(_in_partitions(batch_hours))
            rebuilt = scratch.keep(conversations.build_conversations_by_hour(spans))
            changes = _drop_stale_conversations(rebuilt, silver)
            invalidated_traces = (
                scratch.keep(
                    _find_traces_with_removed_roots(spans, rebuilt, silver, batch_hours)
                )
                if committed.keys() & batch_hours
                else None
            )
            if invalidated_traces is not None and not invalidated_traces.isEmpty():
                processed_spans = read_bronze(spark, bronze).filter(
                    _in_partitions([*committed, *batch_hours])
                )
                fallback_versions = conversations.build_conversations_by_hour(
                    processed_spans
                ).join(invalidated_traces, "trace_id", "left_semi")
                rebuilt_count += silver.replace(
                    invalidated_traces,
                    changes.join(invalidated_traces, "trace_id", "left_anti").union(
                        fallback_versions
                    ),
                ).rows
            else:
                rebuilt_count += silver.upsert(changes).rows
        committed |= {hour: fingerprints[hour] for hour in batch_hours}
        if progress:
            checkpoint = [[hour, fingerprints[hour]] for hour in batch_hours]
            files.write_text(
                spark, f"{progress}/{batch_id:08d}.json", json.dumps(checkpoint)
            )
    return {"hours": len(pending), "rebuilt": rebuilt_count}


def _partition_fingerprints(
    spark: SparkSession, bronze: str, hours: Hours | None
) -> dict[Partition, int]:
    """Return a hash of the file names and sizes in each non-empty hourly partition, regardless of tier."""
    file_hash = F.xxhash64(
        F.substring_index("_metadata.file_path", "/", -1), "_metadata.file_size"
    ).alias("file")
    tier_dfs = read_tiers(spark, bronze, hours, ARRIVAL).values()
    file_hash_dfs = (
        files.with_file_metadata(df).select(*ARRIVAL_COLUMNS, file_hash)
        for df in tier_dfs
    )
    fingerprints = (
        reduce(DataFrame.union, file_hash_dfs)
        .distinct()
        .groupBy(*ARRIVAL_COLUMNS)
        .agg(F.bit_xor("file"))
    )
    return {tuple(hour): fingerprint for *hour, fingerprint in fingerprints.collect()}


def _in_partitions(partitions: Iterable[Partition], prefix: str = "") -> Column:
    partition_key = F.concat_ws("/", *(prefix + column for column in ARRIVAL_COLUMNS))
    return partition_key.isin(
        ["/".join(map(str, partition)) for partition in partitions]
    )


def _drop_stale_conversations(rebuilt: DataFrame, silver: KeyedTable) -> DataFrame:
    """Drop conversations for which Silver already has a version from a later arrival hour."""
    stored = silver.old_versions(rebuilt).select(
        "trace_id", F.col("source_partition").alias("stored_from")
    )
    is_current = F.col("stored_from").isNull() | (
        F.col("stored_from") <= F.col("source_partition")
    )
    return (
        rebuilt.join(stored, "trace_id", "left").filter(is_current).drop("stored_from")
    )


def _find_traces_with_removed_roots(
    spans: DataFrame, rebuilt: DataFrame, silver: KeyedTable, hours: Iterable[Partition]
) -> DataFrame:
    """Return the IDs of Silver traces built from one of `hours` in which a correction has since removed their root span."""
    roots = spans.filter(is_kind("conversation")).select(
        "trace_id", F.col("start_time").alias("conversation_start")
    )
    stored = silver.old_versions(
        rebuilt.limit(0).unionByName(roots, allowMissingColumns=True)
    )
    replacements = rebuilt.select(
        F.col("trace_id").alias("renewed"),
        F.col("source_partition").alias("renewed_from"),
    )
    is_replaced = (F.col("trace_id") == F.col("renewed")) & (
        F.col("renewed_from") >= F.col("source_partition")
    )
    return (
        stored.filter(_in_partitions(hours, "source_partition."))
        .join(replacements, is_replaced, "left_anti")
        .select("trace_id")
    )


def backfill_with_lookback(
    bronze: str,
    silver: KeyedTable,
    hours: Hours | None = None,
    lookback: int = 1,
    grace: int = 1,
) -> dict[str, int]:
    """Rebuild conversations whose root span arrived in `hours`, including calls from neighbouring hours.

    The root span is sent last, so its calls often arrive up to `lookback` hours earlier. The `grace`
    hours after it cover late-arriving calls.
    """
    if lookback < 0 or grace < 0:
        raise ValueError("lookback and grace cannot be negative")
    spans = read_bronze(silver.spark, bronze, hours and hours.widened(lookback, grace))
    root_filter = between_partitions(*hours.partitions) if hours else None
    write_result = silver.upsert(
        conversations.build_conversations_with_lookback(
            spans, lookback, grace, root_filter
        )
    )
    return {"rebuilt": write_result.rows, "stored": write_result.count_stored()}


def pending_changes(bronze: DataFrame, stored: DataFrame) -> DataFrame:
    """Dry-run the merge, returning each conversation's action, changed columns, and token and cost deltas."""

    def is_unchanged(name: str) -> Column:
        is_equal = F.col(name).eqNullSafe(F.col(f"stored.{name}"))
        if name != "total_cost_usd":
            return is_equal
        within_tolerance = (
            F.abs(F.col(name) - F.col(f"stored.{name}")) <= COST_TOLERANCE_USD
        )
        return is_equal | within_tolerance.eqNullSafe(True)

    def compute_delta(name: str) -> Column:
        return F.zeroifnull(name) - F.zeroifnull(f"stored.{name}")

    compared_columns = [name for name in CONVERSATION.names if name != "trace_id"]
    changed_columns = F.concat_ws(
        ",", *(F.when(~is_unchanged(name), name) for name in compared_columns)
    )
    is_new = F.col("stored").isNull()
    return (
        conversations.build_conversations(bronze)
        .join(
            stored.select("trace_id", F.struct(*compared_columns).alias("stored")),
            "trace_id",
            "left",
        )
        .withColumn(
            "changed_columns", F.when(~is_new, F.nullif(changed_columns, F.lit("")))
        )
        .select(
            "trace_id",
            F.when(is_new, "insert")
            .when(F.col("changed_columns").isNull(), "unchanged")
            .otherwise("update")
            .alias("action"),
            "changed_columns",
            compute_delta("total_tokens").alias("token_delta"),
            compute_delta("total_cost_usd").alias("cost_delta_usd"),
        )
    )
