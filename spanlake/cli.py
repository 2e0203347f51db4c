"""Command-line interface. Each job takes a lake path and prints its row counts as JSON."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from spanlake.catalog import QUERIES
from spanlake.plans import (
    audit,
    bronze_erasure,
    compaction,
    drift,
    erasure,
    exports,
    gold,
    ingest,
    landing,
    redrive,
    refresh,
    retention,
    silver,
)
from spanlake.schemas import ERASURE_REQUEST, REQUEST
from spanlake.session import build_session
from spanlake.sources import files
from spanlake.sources.bronze import Hours, read_bronze
from spanlake.sources.tables import Lake, read_input
from spanlake.sources.versions import evolve_schema, load_schema_versions
from spanlake.streaming import alerts, live_tables, sessions, spans, totals
from spanlake.streaming.feeds import poll_flush_triggers, read_bronze_stream
from spanlake.streaming.ingest import ingest_folder
from spanlake.streaming.runtime import Run, await_queries

Options = argparse.Namespace


def _require_table(lake: Lake, table_path: str) -> None:
    """Exit if the table is missing. Jobs read a missing table as empty, which would hide a mistyped path."""
    if not files.exists(lake.spark, table_path):
        raise SystemExit(f"spanlake: there is no table at {table_path}")


def _build_run_config(options: Options) -> Run:
    return Run(options.checkpoint, options.interval, options.catch_up)


def run_ingest(lake: Lake, options: Options) -> None:
    """Stream a directory of requests into Bronze and the error directory."""
    ingest_folder(
        lake.spark,
        options.requests,
        lake.bronze,
        lake.errors,
        _build_run_config(options),
    )


def run_load(lake: Lake, options: Options) -> dict:
    """Incrementally load client JSON Lines files into Bronze."""
    paths = (
        options.files,
        lake.bronze,
        lake.path("landing_quarantine"),
        options.checkpoint,
    )
    return landing.load_landing_files(lake.spark, *paths, options.finished)


def run_tail(lake: Lake, options: Options) -> None:
    """Tail the files of running clients and continuously load appended lines."""
    for _ in poll_flush_triggers(lake.spark, options.files, _build_run_config(options)):
        print(json.dumps(run_load(lake, options)), flush=True)


def run_schema(lake: Lake, options: Options) -> dict:
    """Add or widen fields of the stored Bronze schema, and show its latest version."""
    fields = {
        path: DataType.fromDDL(ddl)
        for path, _, ddl in (field.partition("=") for field in options.fields)
    }
    latest_version = evolve_schema(lake.spark, lake.bronze, fields)
    return {
        "version": latest_version.number,
        "span": latest_version.span.simpleString(),
    }


def run_redrive(lake: Lake, options: Options) -> dict:
    """Move requests that conform to the latest schema from the error directory to Bronze."""
    _require_table(lake, lake.errors)
    return redrive.redrive(lake.spark, lake.bronze, lake.errors)


def run_replay(lake: Lake, options: Options) -> dict:
    """Replay retained requests, appending the events missing from Bronze."""
    return ingest.replay_requests(
        lake.spark.read.schema(REQUEST).parquet(options.requests), lake.bronze
    )


def run_drift(lake: Lake, options: Options) -> DataFrame:
    """Log schema drift between requests and the Bronze schema."""
    requests = lake.spark.read.schema(REQUEST).parquet(options.requests)
    findings = drift.log_drift(
        requests,
        lake.path("drift_log"),
        load_schema_versions(lake.spark, lake.bronze)[-1].span,
    )
    return findings.filter("drift != 'ok'").orderBy("field_path")


def run_silver(lake: Lake, options: Options) -> dict:
    """Rebuild conversations from spans in the selected arrival hours and upsert them into Silver."""
    _require_table(lake, lake.bronze)
    if options.mode == "hourly":
        return silver.merge_hour_by_hour(
            lake.bronze, lake.silver, options.hours, options.progress
        )
    if options.mode == "lookback":
        return silver.backfill_with_lookback(
            lake.bronze, lake.silver, options.hours, options.lookback, options.grace
        )
    return silver.backfill_across_tiers(lake.bronze, lake.silver, options.hours)


def run_gold(lake: Lake, options: Options) -> dict:
    """Upsert hourly metrics for the selected start hours and daily metrics for the corresponding days."""
    _require_table(lake, lake.silver.path)
    return gold.upsert_gold(lake, options.hours)


def run_refresh(lake: Lake, options: Options) -> dict:
    """Merge the selected arrival hours into Silver and refresh all affected Gold rows."""
    _require_table(lake, lake.bronze)
    return refresh.refresh_from_bronze(lake, options.hours)


def run_audit(lake: Lake, options: Options) -> dict:
    """Report Gold groups that are inconsistent with Silver, and optionally rebuild them."""
    _require_table(lake, lake.silver.path)
    findings = audit.audit_gold(
        lake.spark, lake.silver.path, lake.hourly.path, lake.daily.path, options.to
    )
    counts = dict(findings.groupBy("finding").count().collect())
    return (
        counts | {"rebuilt": audit.repair_gold(lake, findings)}
        if options.repair
        else counts
    )


def run_erase(lake: Lake, options: Options) -> dict:
    """Delete users from Silver, Gold and optionally Bronze, and store a receipt for each request."""
    _require_table(lake, lake.silver.path)
    requests = lake.spark.read.schema(ERASURE_REQUEST).parquet(options.requests)
    if options.from_bronze:
        _require_table(lake, lake.bronze)
        bronze_receipts = bronze_erasure.erase_from_bronze(
            requests, lake.bronze, lake.errors
        )
        bronze_receipts.write.mode("append").parquet(
            lake.path("bronze_erasure_receipts")
        )
    receipts, changes = erasure.erase_users_through_gold(requests, lake)
    receipts.write.mode("append").parquet(lake.path("erasure_receipts"))
    return {"requests": receipts.count(), "hourly_groups": changes.count()}


def run_compact(lake: Lake, options: Options) -> dict:
    """Compact small files in hourly Bronze partitions that no longer receive writes."""
    _require_table(lake, lake.bronze)
    return compaction.compact_bronze(lake.spark, lake.bronze, options.hours)


def run_retention(lake: Lake, options: Options) -> dict:
    """Move cold Bronze day partitions to cold storage and expired ones out of Bronze."""
    _require_table(lake, lake.bronze)
    days = retention.apply_retention(
        lake.spark,
        lake.bronze,
        options.cold or lake.cold,
        options.expired,
        options.as_of,
    )
    return {"events": dict(days.groupBy("tier").sum("events").collect())}


def run_export(lake: Lake, options: Options) -> None:
    """Export clean spans as JSON Lines files partitioned by hour."""
    _require_table(lake, lake.bronze)
    exports.export_jsonl(
        read_bronze(lake.spark, lake.bronze, options.hours), options.to
    )


def run_live(lake: Lake, options: Options) -> None:
    """Run the selected streaming job with Bronze as its source."""
    _require_table(lake, lake.bronze)
    stream = read_bronze_stream(lake.spark, lake.bronze)
    run = _build_run_config(options)
    match options.job:
        case "dedup":
            await_queries(
                *spans.start_dedup(
                    stream, lake.path("live_spans"), lake.path("untimely_spans"), run
                )
            )
        case "sessions":
            await_queries(
                sessions.start_sessions(stream, lake.path("trace_sessions"), run)
            )
        case "silver":
            await_queries(live_tables.start_silver(stream, lake.silver, run))
        case "errors":
            await_queries(
                alerts.start_error_alerts(
                    stream, lake.table("error_alerts", alerts.ERROR_ALERTS), run
                )
            )
        case "stalled":
            await_queries(
                alerts.start_stalled_traces(
                    stream, lake.table("stalled_traces", alerts.STALLED_TRACES), run
                )
            )
        case "figures":
            await_queries(
                totals.start_live_figures(
                    stream, lake.table("live_figures", totals.LIVE_METRICS), run
                )
            )
        case "spend":
            prices = read_input(lake.spark, lake.root, "model_prices")
            await_queries(
                totals.start_tenant_spend(
                    stream, prices, lake.table("tenant_ledger", totals.LEDGER), run
                )
            )


def run_sql(lake: Lake, options: Options) -> DataFrame:
    """Run SQL over bronze_events, silver_conversations, gold_agent_hourly and gold_daily_summary."""
    lake.register_views()
    return lake.spark.sql(options.statement)


def run_query(lake: Lake, options: Options) -> DataFrame:
    """Run a named query without modifying the lake's tables."""
    return QUERIES[options.name](lake.spark, lake.root)


_ARGUMENTS = {
    "--lake": {"required": True, "help": "the folder that holds the tables"},
    "--bronze": {"help": "the Bronze table, if it lies outside the lake"},
    "--silver": {"help": "the Silver table, if it lies outside the lake"},
    "--search-days": {
        "type": int,
        "help": "the most days by which a correction can move a conversation's start",
    },
    "--hour": {
        "type": datetime.fromisoformat,
        "help": "a UTC hour such as 2026-05-30T14; by default all hours",
    },
    "--until": {
        "type": datetime.fromisoformat,
        "help": "the last hour of a range that begins at --hour",
    },
    "--mode": {
        "choices": ("together", "hourly", "lookback"),
        "default": "together",
        "help": "take the hours together, each alone, or each with the calls of its neighbours",
    },
    "--progress": {
        "help": "a folder in which mode hourly notes finished hours, so that it can resume"
    },
    "--lookback": {
        "type": int,
        "default": 1,
        "help": "hours before a root's in which mode lookback finds calls",
    },
    "--grace": {
        "type": int,
        "default": 1,
        "help": "hours after a root's in which mode lookback finds calls",
    },
    "--requests": {"required": True, "help": "a folder of requests as Parquet files"},
    "--files": {
        "required": True,
        "help": "the folder below which clients write their files",
    },
    "--checkpoint": {
        "required": True,
        "help": "a shared folder for the job's progress; reuse it to resume",
    },
    "--interval": {"default": Run.interval, "help": "how often to deliver"},
    "--catch-up": {
        "action": "store_true",
        "help": "process what is there now, then stop",
    },
    "--finished": {
        "action": "store_true",
        "help": "no client writes any more, so take unterminated last lines too",
    },
    "--from-bronze": {
        "action": "store_true",
        "help": "also erase from hot and cold Bronze and the error folder",
    },
    "--repair": {"action": "store_true", "help": "rebuild the listed groups"},
    "--cold": {"help": "the location of cold Bronze, if it is to lie outside the lake"},
    "--expired": {
        "required": True,
        "help": "where expired days go, for you or your store to destroy",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "default": datetime.now(UTC).date(),
        "help": "by default today",
    },
    "--to": {"required": True, "help": "the folder to write"},
    "--output": {
        "help": "write the whole result to this new Parquet folder instead of showing its first rows"
    },
    "--rows": {"type": int, "default": 50, "help": "how many rows to show"},
    "job": {
        "choices": (
            "dedup",
            "sessions",
            "silver",
            "errors",
            "stalled",
            "figures",
            "spend",
        )
    },
    "name": {"choices": QUERIES, "metavar": "name", "help": "see the command `list`"},
    "fields": {
        "nargs": "*",
        "help": "changes such as deploy_zone=string or duration_ms=double",
    },
    "statement": {"help": "a Spark SQL query"},
}
_RANGE_ARGS = ("--hour", "--until")
_MERGE_ARGS = ("--bronze", "--silver", "--search-days")
_STREAM_ARGS = ("--checkpoint", "--interval", "--catch-up")
_OUTPUT_ARGS = ("--output", "--rows")

_COMMANDS: dict[str, tuple[Callable, tuple[str, ...]]] = {
    "ingest": (run_ingest, ("--bronze", "--requests", *_STREAM_ARGS)),
    "load": (run_load, ("--bronze", "--files", "--checkpoint", "--finished")),
    "tail": (run_tail, ("--bronze", "--files", *_STREAM_ARGS)),
    "schema": (run_schema, ("fields", "--bronze")),
    "redrive": (run_redrive, ("--bronze",)),
    "replay": (run_replay, ("--bronze", "--requests")),
    "drift": (run_drift, ("--requests", *_OUTPUT_ARGS)),
    "silver": (
        run_silver,
        (*_MERGE_ARGS, *_RANGE_ARGS, "--mode", "--progress", "--lookback", "--grace"),
    ),
    "gold": (run_gold, ("--silver", *_RANGE_ARGS)),
    "refresh": (run_refresh, (*_MERGE_ARGS, *_RANGE_ARGS)),
    "audit": (run_audit, ("--silver", "--to", "--repair")),
    "erase": (run_erase, ("--bronze", "--silver", "--requests", "--from-bronze")),
    "compact": (run_compact, ("--bronze", *_RANGE_ARGS)),
    "retention": (run_retention, ("--bronze", "--cold", "--expired", "--as-of")),
    "export": (run_export, ("--bronze", *_RANGE_ARGS, "--to")),
    "live": (run_live, ("job", "--bronze", "--silver", *_STREAM_ARGS)),
    "sql": (run_sql, ("statement", "--bronze", "--silver", *_OUTPUT_ARGS)),
    "query": (run_query, ("name", *_OUTPUT_ARGS)),
}


def parse_args(argv: Sequence[str] | None = None) -> Options:
    """Parse and validate command-line arguments."""
    parser = argparse.ArgumentParser(prog="spanlake", description=__doc__)
    parser.set_defaults(
        bronze=None,
        silver=None,
        search_days=None,
        hour=None,
        until=None,
        finished=False,
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for arg_name in ("--lake", *arg_names):
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    options = parser.parse_args(argv)
    if options.until and not options.hour:
        parser.error("--until needs --hour")
    try:
        options.hours = options.hour and Hours(
            options.hour, options.until or options.hour
        )
    except ValueError as error:
        parser.error(str(error))
    return options


def execute(spark: SparkSession, options: Options) -> None:
    """Run a command and print or write its result."""
    lake = Lake.at(
        spark, options.lake, options.bronze, options.silver, options.search_days
    )
    result = options.handler(lake, options)
    if isinstance(result, DataFrame) and options.output:
        result.write.parquet(options.output)
    elif isinstance(result, DataFrame):
        result.show(options.rows, truncate=False)
    elif result is not None:
        print(json.dumps(result))


def main(argv: Sequence[str] | None = None) -> None:
    options = parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:30} {query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(stream=sys.stderr, format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("spanlake").setLevel(logging.INFO)
    with build_session(f"spanlake {options.command}") as spark:
        execute(spark, options)
