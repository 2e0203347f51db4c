"""Queries that run each streaming job to completion by replaying an input table in several batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.models import hallucination
from spanlake.plans.ingest import landed_schema
from spanlake.plans.landing import QUARANTINED_LINE, load_landing_files
from spanlake.schemas import (
    ARRIVAL_COLUMNS,
    BRONZE,
    LINE_ORIGIN,
    STRING,
    TIMESTAMP,
    struct_schema,
)
from spanlake.sources.bronze import flat_span_columns, read_bronze
from spanlake.sources.files import read_parquet
from spanlake.sources.keyed import KeyedTable
from spanlake.sources.landing import original_path, restore_files
from spanlake.sources.scratch import Scratch
from spanlake.sources.tables import GOLD_HOURLY, SILVER, read_input
from spanlake.streaming import alerts, live_tables, sessions, spans, totals
from spanlake.streaming.feeds import Job, replay_table
from spanlake.streaming.ingest import start_ingest

BATCHES = 3

_PAYLOAD_COLUMNS = ("input_payload", "output_payload")


def _replay_bronze(
    spark: SparkSession, data_dir: str, batches: int, job: Job, **options
) -> None:
    replay_table(
        spark,
        data_dir,
        "bronze_events",
        batches,
        job,
        without=_PAYLOAD_COLUMNS,
        **options
    )


def stream_landing_tail(
    spark: SparkSession, data_dir: str, loads: int = BATCHES
) -> DataFrame:
    """Incrementally load growing client files and return each line's outcome and load number.

    The files are replayed in equal-sized byte chunks, so most loads end on a partial line. That line
    is deferred to the next load, and every line is ingested or quarantined exactly once.
    """
    landing_dir, bronze_path, quarantine_path, checkpoint_path = map(
        Scratch(spark).path, ("landing", "bronze", "quarantine", "checkpoint")
    )
    for load_number in range(1, loads + 1):
        restore_files(
            read_input(spark, data_dir, "landing_lines"),
            landing_dir,
            load_number,
            loads,
        )
        load_landing_files(
            spark, landing_dir, bronze_path, quarantine_path, checkpoint_path
        )
    lineage_columns = (
        original_path("file_path").alias("file_path"),
        "position",
        "load_no",
    )
    bronze_df = read_bronze(
        spark, bronze_path, schema=struct_schema(LINE_ORIGIN, BRONZE)
    )
    quarantined_df = read_parquet(spark, quarantine_path, QUARANTINED_LINE).select(
        *lineage_columns, F.lit("quarantined").alias("fate")
    )
    landed_df = bronze_df.select(
        *lineage_columns,
        F.lit("landed").alias("fate"),
        "event_id",
        "trace_id",
        *ARRIVAL_COLUMNS
    )
    return landed_df.unionByName(quarantined_df, allowMissingColumns=True)


def stream_ingest_to_bronze(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Stream ingest requests into Bronze and return the resulting rows.

    Each request is written exactly once to Bronze or the error directory, even across restarts.
    """
    scratch = Scratch(spark)
    job = partial(
        start_ingest, bronze=scratch.path("bronze"), errors=scratch.path("errors")
    )
    replay_table(spark, data_dir, "ingest_requests", batches, job)
    bronze_df = read_bronze(spark, scratch.path("bronze"), schema=landed_schema())
    return bronze_df.select("request_id", *flat_span_columns(), *ARRIVAL_COLUMNS)


def stream_dedup_spans(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Deduplicate spans that arrived on time, keeping the first copy of each.

    Delivery is at-least-once, so all streaming metrics build on this step. Spans that are more than a
    day late or have a future timestamp are quarantined.
    """
    scratch = Scratch(spark)
    job = partial(
        spans.start_dedup,
        emitted=scratch.path("emitted"),
        set_aside=scratch.path("set_aside"),
    )
    replay_table(spark, data_dir, "bronze_events", batches, job)
    id_fields = dict.fromkeys(("event_id", *spans.EMITTED_FIELDS), STRING)
    return read_parquet(
        spark,
        scratch.path("emitted"),
        struct_schema(**id_fields, start_ts=TIMESTAMP, arrival_hour=TIMESTAMP),
    )


def stream_conversation_assembly(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Sessionize each trace and return all sessions, including those closed at end of input.

    A session closes after a 30-minute inactivity gap, so it does not depend on a root span or an
    hour boundary.
    """
    sessions_path = Scratch(spark).path("sessions")
    job = partial(sessions.start_sessions, sessions=sessions_path)
    _replay_bronze(
        spark,
        data_dir,
        batches,
        job,
        at_end=lambda run: sessions.advance_clock(spark, run),
    )
    return read_parquet(spark, sessions_path, sessions.SESSION)


def stream_silver_upsert(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Upsert conversations from the span stream into Silver and return its rows.

    Unlike the other streaming jobs, this applies corrections and accepts arbitrarily late spans, so its
    final output matches the batch job.
    """
    silver = KeyedTable.temporary(spark, SILVER)
    job = partial(live_tables.start_silver, silver=silver)
    _replay_bronze(spark, data_dir, batches, job)
    return silver.rows().drop("source_partition")


def stream_gold_hourly(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Aggregate the stream of completed conversations into hourly Gold and return its rows.

    Dashboards can see the hour in progress. The tradeoff is that user counts are approximate and very
    late conversations are left to the batch job.
    """
    hourly = KeyedTable.temporary(spark, GOLD_HOURLY)
    job = partial(
        live_tables.start_gold_hourly,
        hourly=hourly,
        set_aside=Scratch(spark).path("set_aside"),
    )
    replay_table(spark, data_dir, "silver_conversations", batches, job)
    return hourly.rows()


def stream_error_alerts(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Return the 15-minute windows in which an agent had a high call failure rate.

    Windows slide every five minutes, so a burst of failures that crosses a window boundary is not missed.
    """
    alerts_table = KeyedTable.temporary(spark, alerts.ERROR_ALERTS)
    job = partial(alerts.start_error_alerts, alerts=alerts_table)
    _replay_bronze(spark, data_dir, batches, job)
    return alerts_table.rows()


def stream_stalled_traces(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Return traces that had no root span within two hours, with the arrival hour of any late root.

    An agent that hangs or crashes stops emitting spans without reporting an error.
    """
    alerts_table = KeyedTable.temporary(spark, alerts.STALLED_TRACES)
    job = partial(alerts.start_stalled_traces, alerts=alerts_table)
    _replay_bronze(spark, data_dir, batches, job)
    return alerts_table.rows()


def stream_tenant_spend(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Return the ledger of hourly and month-to-date spend per tenant.

    Calls are priced from the price list on arrival, so budgets can be enforced before the month ends.
    """
    ledger = KeyedTable.temporary(spark, totals.LEDGER)
    job = partial(
        totals.start_tenant_spend,
        prices=read_input(spark, data_dir, "model_prices"),
        ledger=ledger,
    )
    _replay_bronze(spark, data_dir, batches, job)
    return ledger.rows().drop("last_batch")


def stream_batch_reconciliation(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Reconcile streaming and batch hourly metrics. Mismatches are also written to a repair list.

    The two paths differ where spans arrived late or were corrected. The batch path is the source of
    truth.
    """
    scratch = Scratch(spark)
    live_metrics = KeyedTable.temporary(spark, totals.LIVE_METRICS)
    job = partial(totals.start_live_figures, figures=live_metrics)
    _replay_bronze(spark, data_dir, batches, job)
    comparison_df = scratch.keep(
        totals.reconcile(
            live_metrics.rows(), read_input(spark, data_dir, "bronze_events")
        )
    )
    comparison_df.filter(F.col("verdict") != "equal").write.parquet(
        scratch.path("repairs")
    )
    return comparison_df


def stream_hallucination_scoring(
    spark: SparkSession,
    data_dir: str,
    batches: int = BATCHES,
    scorer: hallucination.Scorer | None = None,
) -> DataFrame:
    """Return each streamed answer's hallucination score and whether it raised an alert.

    Pass a scorer from `make_llm_scorer` to grade the answers with an LLM. By default, a
    classifier is trained on the human reviews in `data_dir` and used instead.
    """
    scratch = Scratch(spark)
    if scorer is None:
        bronze_df, reviews_df = (
            read_input(spark, data_dir, name)
            for name in ("bronze_events", "span_reviews")
        )
        train_df = scratch.keep(
            hallucination.label_answers(bronze_df, reviews_df).filter(
                F.col("split") == "train"
            )
        )
        scorer = hallucination.make_classifier_scorer(
            hallucination.train_classifier(train_df, scratch.path("model"))
        )
    job = partial(
        alerts.start_answer_scoring,
        scorer=scorer,
        scores=scratch.path("scores"),
        alerts=scratch.path("alerts"),
    )
    replay_table(spark, data_dir, "bronze_events", batches, job)
    scores_df, alerts_df = (
        read_parquet(spark, scratch.path(name), alerts.ANSWER_SCORE)
        for name in ("scores", "alerts")
    )
    join_keys = ["event_id", "answer_hash"]
    return scores_df.join(
        alerts_df.select(*join_keys, F.lit(True).alias("alerted")), join_keys, "left"
    ).fillna({"alerted": False})
