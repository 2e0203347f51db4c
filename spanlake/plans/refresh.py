"""Multi-layer pipelines: Bronze to Gold, and raw requests to Gold."""

from dataclasses import replace

from pyspark.sql import DataFrame

from spanlake.operators.evaluation import counting
from spanlake.operators.rollups import with_hour_bucket
from spanlake.plans import gold, silver
from spanlake.schemas import REQUEST
from spanlake.sources.bronze import Hours, read_bronze
from spanlake.sources.files import read_parquet
from spanlake.sources.scratch import Scratch
from spanlake.sources.tables import Lake
from spanlake.streaming.ingest import start_ingest
from spanlake.streaming.runtime import Run, await_queries


def refresh_from_bronze(
    lake: Lake, hours: Hours | None = None
) -> dict[str, dict[str, int]]:
    """Merge the spans that arrived in `hours` into Silver and refresh the affected Gold rows.

    Gold is refreshed for both the current and previous start hour of each merged conversation,
    which can be far from its arrival hour. Returns the row counts for each table.
    """
    with Scratch(lake.spark) as scratch:
        with counting(lake.spark) as counter:
            spans = read_bronze(lake.spark, lake.bronze, hours)
            rebuilt = scratch.keep(silver.rebuild_with_counts(spans, counter))
        previous_versions = lake.silver.old_versions(rebuilt)
        start_times = rebuilt.select("conversation_start").union(
            previous_versions.select("conversation_start")
        )
        with gold.following_silver(lake, with_hour_bucket(start_times)) as counts:
            counts["silver"] = silver.stage_counts(counter, lake.silver.upsert(rebuilt))
    return counts


def refresh_from_requests(
    requests: DataFrame, lake: Lake, run: Run, hours: Hours | None = None
) -> dict[str, dict[str, int]]:
    """Ingest new records from the `requests` stream into Bronze, then rebuild Silver and Gold from `hours`.

    Each stage is idempotent and reads the persisted output of the previous stage, so a run
    interrupted at any point can be completed by repeating the same call.
    """
    await_queries(
        start_ingest(requests, lake.bronze, lake.errors, replace(run, catch_up=True))
    )
    bronze_counts = {
        "stored": read_bronze(lake.spark, lake.bronze).count(),
        "errors": read_parquet(lake.spark, lake.errors, REQUEST).count(),
    }
    return {"bronze": bronze_counts, **refresh_from_bronze(lake, hours)}
