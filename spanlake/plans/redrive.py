"""Redrive requests in the error folder that failed conversion on arrival but match the current Bronze schema."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from spanlake.operators.requests import convert_requests, delivered_spans, is_delivered
from spanlake.plans.ingest import error_folders
from spanlake.schemas import REQUEST
from spanlake.sources import files
from spanlake.sources.bronze import append_bronze
from spanlake.sources.pending import JournalEntry, recover_journal_entries
from spanlake.sources.versions import load_schema_versions

_CONVERSION_FAILED_PARTITION = "error_type=conversion_failed"
REDRIVE_JOURNAL_DIR = "_redrives"


def redrive(spark: SparkSession, bronze: str, errors: str) -> dict[str, int]:
    """Retry failed conversions with the latest stored schema, and move the requests that succeed to Bronze.

    They are written to their original arrival hour and marked as `redriven`. Rejected requests are not retried.
    Converted requests are journaled first, so after an interruption the next run moves the same set exactly once.
    """
    finish_redrives(spark, bronze, errors)
    if not files.exists(spark, f"{errors}/{_CONVERSION_FAILED_PARTITION}"):
        return {"redriven": 0}
    version = load_schema_versions(spark, bronze)[-1]
    error_table = error_folders(spark, errors)
    requests = error_table.read([_CONVERSION_FAILED_PARTITION]).select(
        *REQUEST.names, error_table.folder
    )
    converted = convert_requests(requests, version.span).filter(is_delivered())
    with JournalEntry(spark, f"{errors}/{REDRIVE_JOURNAL_DIR}") as entry:
        versioned = converted.withColumn("schema_version", F.lit(version.number))
        _, counts = entry.keep_measured(versioned, "requests", redriven=F.count("*"))
        if counts["redriven"]:
            entry.commit()
            _apply_redrive(spark, entry.root, bronze, errors)
    return counts


def finish_redrives(spark: SparkSession, bronze: str, errors: str) -> None:
    """Complete any redrives left pending by an interrupted run."""
    error_folders(spark, errors).recover()
    for entry_path in recover_journal_entries(spark, f"{errors}/{REDRIVE_JOURNAL_DIR}"):
        _apply_redrive(spark, entry_path, bronze, errors)


def _apply_redrive(
    spark: SparkSession, entry_path: str, bronze: str, errors: str
) -> None:
    converted = spark.read.parquet(f"{entry_path}/requests")
    error_table = error_folders(spark, errors)
    spans = delivered_spans(converted, "schema_version", F.lit(True).alias("redriven"))
    append_bronze(spans, bronze, f"redrive/{entry_path.rpartition('-')[2]}")
    partitions = [
        partition for (partition,) in converted.select("folder").distinct().collect()
    ]
    errors_df = error_table.read(partitions)
    error_table.replace(
        partitions,
        errors_df.join(
            converted, ["request_id", "received_at", "body"], "left_anti"
        ).select(*errors_df.columns),
    )
