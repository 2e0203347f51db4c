"""Load client JSON Lines files into Bronze."""

import json
import math
from collections import Counter
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spanlake.functions.json_text import parse_object
from spanlake.functions.measures import is_error, is_kind, total
from spanlake.operators.evaluation import cached, with_column_once
from spanlake.operators.requests import overflows
from spanlake.schemas import ARRIVAL_COLUMNS, LINE_ORIGIN, SPAN, STRING, struct_schema
from spanlake.sources import files
from spanlake.sources.bronze import append_bronze
from spanlake.sources.landing import (
    FILE_SPLIT,
    arrival_from_path,
    read_splits,
    plan_unread_splits,
)
from spanlake.sources.versions import load_schema_versions
from spanlake.sources.writers import append_once
from spanlake.streaming.feeds import get_max_batch_bytes

QUARANTINED_LINE = struct_schema(LINE_ORIGIN, line_text=STRING, reason=STRING)

# Every Nth load also snapshots the offsets of all other files, so later loads can skip older checkpoints.
_LOADS_PER_SUMMARY = 32

# Permissive schema that accepts any JSON object.
_ANY_EVENT = struct_schema(
    trace_id=STRING, agent_name=STRING, span_kind=STRING, status=STRING
)


def parse_lines(lines: DataFrame, schema: StructType = SPAN) -> DataFrame:
    """Parse each non-blank line into a `span` with its arrival hour, or set its rejection `reason`."""
    error_reason = F.when(
        parse_object("line_text", _ANY_EVENT).isNull(), "invalid_json"
    ).otherwise("conversion_failed")
    is_invalid = F.col("span").isNull() | overflows(F.col("span"), schema)
    is_missing_hour = F.exists(F.array(*ARRIVAL_COLUMNS), F.isnull)
    return (
        with_column_once(
            lines.filter(F.trim("line_text") != ""),
            "span",
            parse_object("line_text", schema),
        )
        .withColumns(arrival_from_path("file_path"))
        .withColumn(
            "reason",
            F.when(is_invalid, error_reason).when(is_missing_hour, "no_hour_in_path"),
        )
        .withColumn(
            "line_text", F.when(F.col("reason").isNotNull(), F.col("line_text"))
        )
    )


def load_landing_files(
    spark: SparkSession,
    folder: str,
    bronze: str,
    quarantine: str,
    checkpoint: str,
    finished: bool = False,
) -> dict[str, int]:
    """Incrementally load the lines under `folder` not yet processed with this `checkpoint`, regardless of file age.

    Clients may still be appending, so an unterminated last line is deferred unless the files are `finished`.
    Source files are never modified. Each load records its byte ranges first, so the next run resumes an
    interrupted load with exactly the same ranges. Every line keeps its `file_path`, `position` and `load_no`.
    Returns the number of lines `loaded` and the number quarantined for each reason.
    """
    counts = Counter()
    plans_dir = f"{checkpoint}/plans"

    def execute_load(load_no: int) -> None:
        plan = json.loads(files.read_text(spark, f"{plans_dir}/{load_no}"))
        schema = load_schema_versions(spark, bronze)[plan["schema_version"] - 1].span
        splits = files.read_parquet(
            spark, f"{checkpoint}/stretches/load_no={load_no}", FILE_SPLIT
        ).dropna()
        for batch in range(plan["batches"]):
            batch_splits = splits.filter(
                F.pmod(F.xxhash64("file_path", "start"), F.lit(plan["batches"]))
                == batch
            )
            lines = parse_lines(
                read_splits(batch_splits, folder).withColumn("load_no", F.lit(load_no)),
                schema,
            )
            counts.update(
                _write_batch(lines, bronze, quarantine, f"{plan['name']}/{batch}")
            )
        files.touch(spark, f"{checkpoint}/done/{load_no}")

    last_load_no = files.last_sequence_number(spark, plans_dir)
    if last_load_no and not files.exists(spark, f"{checkpoint}/done/{last_load_no}"):
        execute_load(last_load_no)
    plan = _plan_load(
        spark, folder, f"{checkpoint}/stretches", last_load_no + 1, finished
    )
    plan["schema_version"] = len(load_schema_versions(spark, bronze))
    files.write_text(spark, f"{plans_dir}/{last_load_no + 1}", json.dumps(plan))
    execute_load(last_load_no + 1)
    return dict(counts)


def _plan_load(
    spark: SparkSession, folder: str, stretches: str, load_no: int, finished: bool
) -> dict:
    """Write the file splits for a load to `stretches`, and return the load's `name` and number of `batches`."""
    first_load_no = max((load_no - 1) // _LOADS_PER_SUMMARY * _LOADS_PER_SUMMARY, 1)
    processed_splits = files.read_parquet(
        spark,
        stretches,
        FILE_SPLIT,
        [f"load_no={number}" for number in range(first_load_no, load_no)],
    )
    offsets = processed_splits.groupBy("file_path").agg(
        F.max("end").alias("end"), F.max("lines").alias("lines")
    )
    splits = plan_unread_splits(spark, folder, offsets, finished)
    if load_no % _LOADS_PER_SUMMARY == 0:
        splits = splits.unionByName(offsets, allowMissingColumns=True)
    observation = Observation()
    observed_splits = splits.observe(
        observation, total(F.col("end") - F.col("start")).alias("bytes")
    )
    observed_splits.write.parquet(f"{stretches}/load_no={load_no}", mode="overwrite")
    return {
        "name": uuid4().hex,
        "batches": math.ceil(observation.get["bytes"] / get_max_batch_bytes(spark)),
    }


def _write_batch(
    parsed_lines: DataFrame, bronze: str, quarantine: str, delivery_id: str
) -> dict[str, int]:
    with cached(parsed_lines) as lines:
        counts = dict(
            lines.groupBy(F.ifnull("reason", F.lit("loaded"))).count().collect()
        )
        is_valid = F.col("reason").isNull()
        append_bronze(
            lines.filter(is_valid).select(
                *LINE_ORIGIN.names, "span.*", *ARRIVAL_COLUMNS
            ),
            bronze,
            delivery_id,
        )
        append_once(
            lines.filter(~is_valid).select(*QUARANTINED_LINE.names),
            quarantine,
            delivery_id,
            ["reason"],
        )
    return counts


def _parse_events(lines: DataFrame) -> DataFrame:
    parsed = with_column_once(lines, "event", parse_object("line_text", _ANY_EVENT))
    return parsed.filter(F.col("event").isNotNull()).select("file_path", "event.*")


def events_by_agent(lines: DataFrame) -> DataFrame:
    """Count events and distinct files per agent, as a sanity check of a client run."""
    counts = F.count("*").alias("events"), F.count_distinct("file_path").alias("files")
    return _parse_events(lines).groupBy("agent_name").agg(*counts)


def run_summary(lines: DataFrame) -> DataFrame:
    """Count completed, errored and unfinished (no root span) traces per writer, the file's top-level directory."""
    errored = F.col("errored")
    return (
        _parse_events(lines)
        .filter(F.col("trace_id").isNotNull())
        .groupBy(F.substring_index("file_path", "/", 1).alias("writer"), "trace_id")
        .agg(
            F.count("*").alias("events"),
            F.max(F.when(is_kind("conversation"), is_error("status"))).alias("errored"),
        )
        .groupBy("writer")
        .agg(
            F.count("*").alias("traces"),
            F.count_if(~errored).alias("completed"),
            F.count_if(errored).alias("errored"),
            F.count_if(errored.isNull()).alias("unfinished"),
            F.sum("events").alias("events"),
        )
    )
