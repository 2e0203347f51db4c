"""Data exports: JSON Lines files, replay shards and a masked Silver table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from spanlake.functions.identity import mask_id
from spanlake.functions.times import parse_timestamp, format_utc_timestamp
from spanlake.operators.evaluation import counting
from spanlake.operators.event_model import TIME_FIELDS
from spanlake.operators.ordered import with_sliced_running_aggregates
from spanlake.operators.spans import latest_spans_by_payload
from spanlake.schemas import ARRIVAL_COLUMNS, SPAN, STRING, struct_schema
from spanlake.sources import files, writers
from spanlake.sources.bronze import zero_pad_partitions

# Line breaks that JSON allows unescaped inside a string, though some line readers split on them.
_UNICODE_LINE_BREAKS = "\N{NEXT LINE}\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}"


def _latest_full_spans(bronze: DataFrame) -> DataFrame:
    fields = [name for name in SPAN.names if name != "event_id"]
    return latest_spans_by_payload(bronze, *fields).withColumn(
        "user_id_hashed", mask_id("user_id_hashed")
    )


def export_jsonl(bronze: DataFrame, path: str) -> None:
    """Export clean spans as JSON Lines, in the hourly partition layout that clients use.

    Timestamps are normalized to UTC and user ids are masked. Any previous export at `path` is
    overwritten, including partitions that no longer have any spans.
    """
    spark = bronze.sparkSession
    existing_partitions = set(
        files.partition_folders(spark, path, len(ARRIVAL_COLUMNS))
    )
    if (
        existing_partitions
        and not files.list_files(spark, path)
        .filter(~F.col("file_path").endswith(".txt"))
        .isEmpty()
    ):
        raise ValueError(f"{path} holds a table that is no export")

    spans = (
        _latest_full_spans(bronze)
        .withColumns({name: parse_timestamp(name) for name in TIME_FIELDS})
        .withColumns({name: format_utc_timestamp(name) for name in TIME_FIELDS})
    )
    line = F.to_json(F.struct(*SPAN.names), {"ignoreNullFields": "false"})
    for character in _UNICODE_LINE_BREAKS:
        line = F.replace(line, F.lit(character), F.lit(f"\\u{ord(character):04x}"))
    lines = zero_pad_partitions(spans.select(line.alias("json_line"), "arrival.*"))
    observation = Observation()
    observed = lines.observe(
        observation,
        F.collect_set(writers.partition_path(ARRIVAL_COLUMNS)).alias("folders"),
    )
    with counting(spark):
        writers.write_partitions(
            observed, path, ARRIVAL_COLUMNS, "overwrite", options=writers.PLAIN_TEXT
        )
    stale_partitions = existing_partitions.difference(observation.get["folders"])
    writers.write_empty_partitions(
        lines.select("json_line"), path, stale_partitions, writers.PLAIN_TEXT
    )


def read_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Read an export as one row per line, with its `folder`, the raw `json_line` and the parsed `span`."""
    schema = struct_schema(**dict.fromkeys(("json_line", *ARRIVAL_COLUMNS), STRING))
    lines = (
        spark.read.schema(schema).text(path)
        if files.has_partitions(spark, path)
        else files.empty_dataframe(spark, schema)
    )
    return lines.select(
        writers.partition_path(ARRIVAL_COLUMNS).alias("folder"),
        "json_line",
        F.from_json("json_line", SPAN).alias("span"),
    )


def write_replay_shards(bronze: DataFrame, path: str, shards: int = 16) -> DataFrame:
    """Write clean spans partitioned by shard, with each trace in a single shard and sorted by send time.

    A shard is split into as many files as its size requires, to be read in filename order, so neither
    a shard nor a long trace has to fit in one task. Returns an index of the written spans: each span's
    `shard` and its sequence numbers within that shard (`shard_seq`) and its trace (`trace_seq`).
    """
    spark = bronze.sparkSession
    shard = F.pmod(F.xxhash64("trace_id"), F.lit(shards)).cast("int")
    sort_keys = ["shard", "trace_id", F.col("ingested_ts").asc_nulls_last(), "event_id"]
    sorted_spans = (
        _latest_full_spans(bronze)
        .withColumn("shard", shard)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(
            *SPAN.names,
            "shard",
            F.spark_partition_id().alias("file_number"),
            F.monotonically_increasing_id().alias("position"),
        )
    )
    sorted_spans.write.parquet(path, partitionBy="shard")
    stored = files.read_parquet(spark, path, sorted_spans.schema)
    return _replay_index(
        stored.select("event_id", "trace_id", "shard", "file_number", "position")
    )


def _replay_index(stored: DataFrame) -> DataFrame:
    """Assign sequence numbers to stored spans. `position` increases within a shard and is consecutive within a file."""
    file_keys = ["shard", "file_number"]
    cumulative_rows = F.sum("rows").over(
        Window.partitionBy("shard").orderBy("file_number")
    )
    file_offsets = (
        stored.groupBy(*file_keys)
        .agg(
            F.count("*").alias("rows"),
            F.max("position").alias("last_position"),
            F.array(F.min("trace_id"), F.max("trace_id")).alias("outer_traces"),
        )
        .select(
            *file_keys,
            "outer_traces",
            (cumulative_rows - F.col("last_position")).alias("offset"),
        )
    )
    # Only the first and last traces in a file can cross a file boundary.
    is_boundary_trace = F.array_contains("outer_traces", F.col("trace_id"))
    spans = stored.join(file_offsets, file_keys).select(
        "event_id",
        "trace_id",
        "shard",
        (F.col("position") + F.col("offset")).alias("shard_seq"),
        F.when(is_boundary_trace, F.col("file_number")).alias("slice"),
    )
    running_counts = with_sliced_running_aggregates(
        spans, ["trace_id"], "slice", ["shard_seq"], sums={"earlier": F.lit(1)}
    )
    return running_counts.select(
        "event_id",
        "trace_id",
        (F.col("earlier") + 1).alias("trace_seq"),
        "shard",
        "shard_seq",
    )


def write_masked_copy(
    conversations: DataFrame,
    path: str,
    columns: Sequence[str] = ("user_id_hashed", "customer_id"),
) -> DataFrame:
    """Write a shareable copy with the ids in `columns` masked. Masking is deterministic, so equal ids stay equal."""
    masked = conversations.withColumns({name: mask_id(name) for name in columns})
    masked.write.parquet(path, compression="gzip")
    return files.read_parquet(conversations.sparkSession, path, masked.schema)
