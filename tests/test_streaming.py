"""Micro-batch tests for the streaming jobs. Each delivery restarts the job from its checkpoint."""

import os
import time
from collections.abc import Callable
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spanlake.functions.times import arrival_hour
from spanlake.models.hallucination import make_llm_scorer
from spanlake.operators.conversations import build_conversations
from spanlake.schemas import BRONZE, MODEL_PRICE, REQUEST
from spanlake.session import settings
from spanlake.sources import files
from spanlake.sources.bronze import read_bronze
from spanlake.sources.keyed import KeyedTable
from spanlake.sources.scratch import Scratch
from spanlake.sources.tables import INPUT_SCHEMAS
from spanlake.streaming import alerts, live_tables, sessions, spans, totals, traces
from spanlake.streaming.feeds import (
    FLUSH_BYTES,
    poll_flush_triggers,
    read_parquet_stream,
    replay,
)
from spanlake.streaming.ingest import start_ingest
from spanlake.streaming.runtime import Run, await_queries
from tests.support import (
    NOON,
    after_noon,
    arrival_partition,
    make_arrow_table,
    assert_same_rows,
    body,
    make_conversation,
    list_data_files,
    make_df,
    records,
    make_request,
    root,
    span,
    corrupt_files,
    stopping_at,
    text,
    make_usage,
    values,
)


class StreamingJobHarness:
    """Run a streaming job against a source directory that the test writes rows to."""

    def __init__(
        self, spark: SparkSession, folder: Path, start: Callable, schema: StructType
    ):
        self.feed, self.schema = folder / "feed", schema
        self.feed.mkdir()
        self.run = Run(str(folder / "checkpoint"), catch_up=True)
        self.start = lambda: start(
            read_parquet_stream(spark, str(self.feed), schema), self.run
        )
        self.state_rows_removed = 0

    def deliver(self, *rows: dict) -> None:
        pq.write_table(
            make_arrow_table(rows, self.schema),
            self.feed / f"{len(list(self.feed.iterdir()))}.parquet",
        )
        self.resume()

    def resume(self) -> None:
        started = self.start()
        queries = started if isinstance(started, list) else [started]
        await_queries(*queries)
        progress_updates = [
            progress for query in queries for progress in query.recentProgress
        ]
        self.state_rows_removed += sum(
            state.numRowsRemoved
            for progress in progress_updates
            for state in progress.stateOperators
        )


@pytest.fixture
def streaming(spark, tmp_path):
    return lambda start, schema=BRONZE: StreamingJobHarness(
        spark, tmp_path, start, schema
    )


@pytest.mark.parametrize("renames_folders", [True, False])
def test_replay_delivers_whole_hours_in_order_with_or_without_directory_rename(
    spark, monkeypatch, renames_folders
):
    if not renames_folders:
        monkeypatch.setattr(files, "_RENAMING_SCHEMES", ())
    rows = [
        span(f"e{n}", start=after_noon(hour))
        for n, hour in enumerate([2, 0, 1, 0, 2, 0, 1, 0, 2])
    ]
    batches = []

    def start_job(stream, run):
        return run.start(
            stream, lambda batch: batches.append(values(batch.rows, "hour"))
        )

    replay(make_df(spark, rows), arrival_hour(), 3, start_job)
    assert batches == [[12] * 4, [13] * 2, [14] * 3]


def test_backlog_of_any_age_is_ingested_once_in_bounded_batches(spark, lake, streaming):
    job = streaming(
        lambda stream, run: start_ingest(stream, lake.bronze, lake.errors, run), REQUEST
    )
    job.deliver(make_request("new", body(span("new"))))
    for name in ("old", "older"):
        pq.write_table(
            make_arrow_table([make_request(name, body(span(name)))], REQUEST),
            job.feed / name,
        )
        os.utime(job.feed / name, (1, 1))
    with settings(spark, {FLUSH_BYTES: "1"}):
        job.resume()
    job.resume()
    assert values(read_bronze(spark, lake.bronze), "event_id") == [
        "new",
        "old",
        "older",
    ]
    assert len(list_data_files(lake.bronze)) == 3


def test_flush_triggers_on_size_or_interval_whichever_comes_first(spark, tmp_path):
    with settings(spark, {FLUSH_BYTES: "10"}):
        size_trigger, time_trigger = (
            poll_flush_triggers(spark, str(tmp_path), Run("", interval))
            for interval in ("20 seconds", "1 second")
        )
        start_time = time.monotonic()
        next(size_trigger)
        (tmp_path / "arrival").write_bytes(bytes(10))
        for trigger in (size_trigger, time_trigger, time_trigger):
            next(trigger)
    assert 1 <= time.monotonic() - start_time < 15


@pytest.mark.parametrize("order", [1, -1])
@pytest.mark.parametrize("name", ["dedup", "errors", "spend", "stalled", "figures"])
def test_hour_split_across_batches_is_order_independent(
    spark, lake, streaming, name, order
):
    prices_df = make_df(
        spark,
        [{"model": "small", "input_usd_per_m": 1e6, "output_usd_per_m": 1e6}],
        MODEL_PRICE,
    )
    layouts = {
        "errors": alerts.ERROR_ALERTS,
        "spend": totals.LEDGER,
        "stalled": alerts.STALLED_TRACES,
    }
    table = lake.table("result", layouts.get(name, totals.LIVE_METRICS))
    start_job, columns, expected = {
        "dedup": (
            partial(spans.start_dedup, emitted=table.path, set_aside=lake.errors),
            ["trace_id"],
            ["first"] * 3 + ["later"],
        ),
        "errors": (
            partial(alerts.start_error_alerts, alerts=table),
            ["agent_name", "calls"],
            [("first", 3)] * 3,
        ),
        "spend": (
            partial(totals.start_tenant_spend, prices=prices_df, ledger=table),
            ["customer_id", "month_to_date_usd"],
            [("first", 30)],
        ),
        "stalled": (
            partial(alerts.start_stalled_traces, alerts=table),
            ["trace_id", "spans_by_deadline"],
            [("first", 3)],
        ),
        "figures": (
            partial(totals.start_live_figures, figures=table),
            ["agent_name", "tokens"],
            [("first", 30), ("helper", 0)],
        ),
    }[name]

    def make_span_versions(label: str, ingest_offset_seconds: int) -> list[dict]:
        fields = {
            "agent_name": label,
            "customer_id": label,
            "status": "error",
            "llm_usage": make_usage(10 + ingest_offset_seconds),
        }
        return [
            span(
                f"e{n}",
                label,
                ingested_at=text(after_noon(seconds=ingest_offset_seconds)),
                **fields,
            )
            for n in range(3)
        ]

    job = streaming(lambda stream, run: start_job(stream, run=run))
    first_batch, second_batch = [
        make_span_versions("first", 0),
        make_span_versions("second", 5),
    ][::order]
    job.deliver(*first_batch)
    first_write = (spans, "append_once") if name == "dedup" else (KeyedTable, "_change")
    with stopping_at(*first_write, finish_call=True):
        job.deliver(*second_batch, root("later", after_noon(3)))
    job.resume()
    assert values(spark.read.parquet(table.path), *columns) == expected


@pytest.mark.parametrize("name", ["silver", "stalled"])
def test_batch_reads_only_day_partitions_of_affected_traces(lake, streaming, name):
    table = (
        lake.silver
        if name == "silver"
        else lake.table("stalled", alerts.STALLED_TRACES)
    )
    start_job = (
        live_tables.start_silver if name == "silver" else alerts.start_stalled_traces
    )
    job = streaming(lambda stream, run: start_job(stream, table, run))
    kind = "conversation" if name == "silver" else "llm_call"
    history = [
        span(f"old{day}", f"old{day}", kind, after_noon(-24 * day))
        for day in range(21, 31)
    ]
    job.deliver(
        *history,
        span("a", "recent", kind, after_noon(-48)),
        root("clock", after_noon(-24)),
    )

    for path in (
        table.path,
        f"{job.run.checkpoint}/spans",
        *[f"{job.run.checkpoint}/waiting"] * (name == "stalled"),
    ):
        corrupt_files(path, "utc_day=2026-04-")
    job.deliver(span("b", "recent", "llm_call" if name == "silver" else "conversation"))
    updated_df = table.read().filter("utc_day = '2026-05-18'")
    column, expected = (
        ("llm_call_count", 1) if name == "silver" else ("resolved_hour", NOON)
    )
    assert values(updated_df, column) == [expected]


@pytest.mark.parametrize("broadcasts", [True, False])
def test_only_updated_traces_are_fetched_from_span_log(
    lake, streaming, monkeypatch, broadcasts
):
    fetched_keys, original_keep = [], Scratch.keep

    def spy_keep(scratch, rows, name=None):
        materialized_df = original_keep(scratch, rows, name)
        if materialized_df.columns == ["key", "copy"]:
            fetched_keys.extend(values(materialized_df, "key"))
        return materialized_df

    monkeypatch.setattr(Scratch, "keep", spy_keep)
    if not broadcasts:
        monkeypatch.setattr(traces, "_BROADCAST_KEYS", 0)
    job = streaming(
        lambda stream, run: live_tables.start_silver(stream, lake.silver, run)
    )
    job.deliver(root("done"), root("open"), root("left"), span("moved", "left"))
    job.deliver(
        span("late", "open"),
        root("new"),
        span("call", "new"),
        span("moved", ingested_at=text(after_noon(900))),
    )
    expected = [("done", None), ("left", None), ("new", 1), ("open", 1)]
    assert values(lake.silver.read(), "trace_id", "llm_call_count") == expected
    assert set(fetched_keys) == {"open-root", "late", "left-root", "moved"}


def test_batch_scans_span_log_twice_and_silver_once_for_updated_traces(
    lake, streaming, monkeypatch
):
    job = streaming(
        lambda stream, run: live_tables.start_silver(stream, lake.silver, run)
    )
    job.deliver(
        root("open"),
        span("again", "open"),
        root("done", after_noon(-48), agent_name="other"),
    )
    log_scans = []
    table_reads = []
    original_keep = Scratch.keep
    original_read = KeyedTable.read

    def spy_keep(scratch, rows, name=None):
        log_scans.append(
            any(f"{job.run.checkpoint}/spans/" in path for path in rows.inputFiles())
        )
        return original_keep(scratch, rows, name)

    def spy_read(table, within=None):
        table_reads.append(within)
        return original_read(table, within)

    monkeypatch.setattr(Scratch, "keep", spy_keep)
    monkeypatch.setattr(KeyedTable, "read", spy_read)
    corrupt_files(lake.silver.path, "agent=other")
    job.deliver(
        span("late", "open"),
        span("again", "open"),
        root("new", after_noon(-48), **arrival_partition(NOON)),
    )
    assert (sum(log_scans), len(table_reads)) == (2, 1)
    silver_df = lake.silver.read().filter("agent = 'helper'")
    assert values(silver_df, "trace_id", "llm_call_count") == [
        ("new", None),
        ("open", 2),
    ]


def test_correction_with_null_trace_id_marks_previous_trace_as_changed(streaming):
    recorded_changes = []

    def record_changes(changes: traces.TraceChanges) -> None:
        recorded_changes.append(
            (values(changes.touched, "trace_id"), values(changes.current, "event_id"))
        )

    columns = (
        "event_id AS span",
        "make_date(year, month, day) AS utc_day",
        "(ingested_at, event_id, trace_id) AS copy",
    )
    job = streaming(
        lambda stream, run: traces.start_trace_change_stream(
            stream.selectExpr(*columns), F.max, run, record_changes
        )
    )
    job.deliver(span("a"), span("b"))
    job.deliver(span("a", None, ingested_at=text(after_noon(1))))
    assert recorded_changes == [(["t"], ["a", "b"]), (["t"], ["b"])]


def test_streaming_silver_matches_batch_job_on_malformed_rows_and_after_retry(
    spark, lake, streaming
):
    redelivery_fields = {"ingested_at": text(after_noon(900))} | arrival_partition(
        after_noon(48)
    )
    # Synthetic malformed rows: null IDs, an unparseable start time and an empty trace ID.
    malformed = [
        span(None),
        span("lost", None),
        root("undated", start_time="soon"),
        root(""),
        span("blank", ""),
    ]
    first_batch = [
        *malformed,
        *malformed,
        root("t"),
        root("u"),
        root("v"),
        span("a"),
        span("b", "u"),
        root("w"),
        span("c", "w"),
    ]
    corrected = [
        span("a", "new", **redelivery_fields),
        root("v", after_noon(-72), agent_name=""),
        span("c", "w", "other", **redelivery_fields),
    ]
    second_batch = [
        *malformed,
        *corrected,
        root("new", after_noon(24)),
        root("fresh", after_noon(72)),
        span("d", "fresh", start=after_noon(72)),
    ]
    outdated = [
        span("a"),
        span("b", "w", ingested_at=text(after_noon(-1))),
        root("v", after_noon(96), **redelivery_fields),
    ]

    job = streaming(
        lambda stream, run: live_tables.start_silver(stream, lake.silver, run)
    )
    job.deliver(*first_batch)
    with stopping_at(live_tables, "revise_silver", finish_call=True):
        job.deliver(*second_batch)
    job.resume()
    assert_same_rows(
        records(lake.silver.rows()),
        records(build_conversations(make_df(spark, first_batch + second_batch))),
    )
    job.deliver(*outdated)
    assert_same_rows(
        records(lake.silver.rows()),
        records(
            build_conversations(make_df(spark, first_batch + second_batch + outdated))
        ),
    )


def test_llm_scores_each_streamed_answer_once(spark, lake, streaming):
    def make_fake_llm():
        # Stub LLM: each synthetic answer is echoed back as its score.
        return lambda prompts: [prompt.rpartition("\n")[2] for prompt in prompts]

    def make_answer(event_id: str, score: str, **fields) -> dict:
        return span(event_id, output_payload={"response_preview": score}, **fields)

    scorer = make_llm_scorer(make_fake_llm)
    scores_path = lake.path("scores")
    alerts_path = lake.path("alerts")
    job = streaming(
        lambda stream, run: alerts.start_answer_scoring(
            stream, scorer, scores_path, alerts_path, run
        )
    )
    invalid_time_answers = make_answer(
        "future", "0.2", **arrival_partition(after_noon(-48))
    ), make_answer("untimed", "0.9", start_time="")
    job.deliver(make_answer("timely", "0.1"), *invalid_time_answers)
    late_scores = {"timely": "0.1", "late": "0.3", "future": "0.6"}
    job.deliver(
        *(
            make_answer(event_id, score, **arrival_partition(after_noon(100)))
            for event_id, score in late_scores.items()
        )
    )
    expected = [
        ("future", 0.2),
        ("future", 0.6),
        ("late", 0.3),
        ("timely", 0.1),
        ("untimed", 0.9),
    ]
    assert values(spark.read.parquet(scores_path), "event_id", "score") == expected
    assert values(spark.read.parquet(alerts_path), "event_id") == ["future", "untimed"]


def test_ingest_retries_interrupted_batch_without_duplicating_rows(
    spark, lake, streaming
):
    job = streaming(
        lambda stream, run: start_ingest(stream, lake.bronze, lake.errors, run), REQUEST
    )
    with stopping_at(files, "move_data_files", finish_call=True):
        job.deliver(make_request("1", body(span("a"))), make_request("2", None))
    job.deliver(make_request("3", body(span("a"))))

    assert values(read_bronze(spark, lake.bronze), "event_id") == ["a", "a"]
    assert values(spark.read.parquet(lake.errors), "request_id") == ["2"]


def test_running_ingest_processes_newly_arrived_requests(spark, lake, streaming):
    job = streaming(
        lambda stream, run: start_ingest(stream, lake.bronze, lake.errors, run), REQUEST
    )
    job.run = Run(job.run.checkpoint, interval="200 milliseconds")
    query = job.start()
    try:
        make_df(spark, [make_request("1", body(span("a")))], REQUEST).write.mode(
            "append"
        ).parquet(str(job.feed))
        # Wait twice: the first call may return after a directory listing that began before the file existed.
        for _ in range(2):
            query.processAllAvailable()
        assert values(read_bronze(spark, lake.bronze), "event_id") == ["a"]
    finally:
        query.stop()


def test_dedup_emits_first_version_once_and_evicts_state_after_replay_window(
    spark, lake, streaming
):
    job = streaming(
        lambda stream, run: spans.start_dedup(
            stream, lake.path("emitted"), lake.path("aside"), run
        )
    )
    correction = span("a", "corrected", ingested_at=text(after_noon(seconds=1)))
    with stopping_at(files, "move_data_files", call=2, finish_call=True):
        job.deliver(
            correction,
            span("a"),
            span("early", start=after_noon(1), **arrival_partition(NOON)),
        )
    job.deliver(span("b", start=after_noon(24, 59)))
    job.deliver(
        correction | arrival_partition(after_noon(24)),
        span("just in time", **arrival_partition(after_noon(24))),
    )
    assert job.state_rows_removed == 0
    job.deliver(
        correction | arrival_partition(after_noon(25)), span("c", start=after_noon(26))
    )
    job.deliver(span("untimed", start_time="soon"))
    # Compaction redelivers old rows, both those still in state and those already evicted.
    job.deliver(span("a"), span("c", start=after_noon(26)))

    emitted_df, quarantined_df = (
        spark.read.parquet(lake.path(name)) for name in ("emitted", "aside")
    )
    assert values(emitted_df, "event_id", "trace_id") == [
        ("a", "t"),
        ("b", "t"),
        ("c", "t"),
        ("just in time", "t"),
    ]
    assert values(quarantined_df, "event_id", "reason") == [
        ("a", "late"),
        ("early", "future"),
        ("untimed", "unreadable_start"),
    ]
    assert job.state_rows_removed == 2


def test_session_is_emitted_only_after_its_window_closes(spark, lake, streaming):
    def read_closed_sessions() -> list:
        closed_df = files.read_parquet(spark, lake.path("sessions"), sessions.SESSION)
        return values(closed_df, "session_start", "spans", "has_root")

    job = streaming(
        lambda stream, run: sessions.start_sessions(stream, lake.path("sessions"), run)
    )
    second_session_start = after_noon(1, 30, 0.000001)
    job.deliver(
        root("t"), span("b", start=after_noon(1)), span("c", start=second_session_start)
    )
    job.deliver(
        span(
            "bridge", start=after_noon(minutes=30), **arrival_partition(after_noon(24))
        ),
        root("t", **arrival_partition(after_noon(24))),
    )
    assert read_closed_sessions() == []

    sessions.advance_clock(spark, job.run, after_noon(28))
    job.resume()
    assert read_closed_sessions() == [(NOON, 3, True), (second_session_start, 1, False)]
    assert job.state_rows_removed >= 4 + 2


def test_streaming_silver_applies_late_and_corrected_spans(lake, streaming):
    job = streaming(
        lambda stream, run: live_tables.start_silver(stream, lake.silver, run)
    )
    redelivery_fields = {"ingested_at": text(after_noon(900))}

    job.deliver(
        span("a", llm_usage=make_usage(1)),
        root("u"),
        root("v"),
        span("b", "u", llm_usage=make_usage(20)),
    )
    assert values(lake.silver.read(), "trace_id", "total_tokens") == [
        ("u", 20),
        ("v", None),
    ]

    with stopping_at(live_tables, "revise_silver", finish_call=True):
        job.deliver(
            root("t"),
            span("b", llm_usage=make_usage(300), **redelivery_fields),
            span("v-root", "v", "tool_call", **redelivery_fields),
        )
    job.deliver(span("b", "u", llm_usage=make_usage(20)))
    assert values(lake.silver.read(), "trace_id", "total_tokens") == [
        ("t", 301),
        ("u", None),
    ]


def test_streaming_gold_updates_each_batch_and_evicts_state_for_closed_hours(
    spark, lake, streaming
):
    job = streaming(
        lambda stream, run: live_tables.start_gold_hourly(
            stream, lake.hourly, lake.path("aside"), run
        ),
        INPUT_SCHEMAS["silver_conversations"],
    )
    job.deliver(
        make_conversation("a", user_id_hashed="ann"),
        make_conversation("next day", after_noon(24)),
    )
    assert values(lake.hourly.read(), "conversations") == [1, 1]

    at_cutoff = after_noon(24)
    past_cutoff = after_noon(24, seconds=1)
    job.deliver(
        make_conversation("b", user_id_hashed="ann", processed_at=at_cutoff),
        make_conversation("c", processed_at=past_cutoff),
        make_conversation("later", after_noon(26)),
    )
    job.deliver(make_conversation("later still", after_noon(26)))
    assert values(lake.hourly.read(), "hour_bucket", "conversations", "unique_users")[
        0
    ] == (NOON, 2, 1)
    assert values(spark.read.parquet(lake.path("aside")), "trace_id", "reason") == [
        ("c", "late")
    ]
    assert job.state_rows_removed == 1


def test_error_alert_is_retracted_when_later_calls_lower_error_rate(lake, streaming):
    table = lake.table("alerts", alerts.ERROR_ALERTS)
    job = streaming(lambda stream, run: alerts.start_error_alerts(stream, table, run))

    with stopping_at(KeyedTable, "replace"):
        job.deliver(*(span(f"failed-{n}", status="timeout") for n in range(3)))
    job.resume()
    assert values(table.read(), "window_start", "calls") == [
        (after_noon(minutes=m), 3) for m in (-10, -5, 0)
    ]

    job.deliver(
        *(
            span(f"fine-{n}", start=after_noon(minutes=5 if n else 10))
            for n in range(10)
        )
    )
    assert values(table.read(), "window_start", "calls") == [
        (after_noon(minutes=-10), 3),
        (after_noon(minutes=-5), 12),
    ]


def test_stalled_trace_is_reported_after_deadline_and_resolved_when_root_arrives(
    lake, streaming
):
    table = lake.table("stalled", alerts.STALLED_TRACES)
    job = streaming(lambda stream, run: alerts.start_stalled_traces(stream, table, run))

    job.deliver(span("a"), root("closed"), span("b", start=after_noon(2)))
    assert values(table.read(), "trace_id") == []
    with stopping_at(KeyedTable, "replace", call=2, finish_call=True):
        job.deliver(span("straggler", "closed", start=after_noon(3)))
    job.resume()
    assert values(table.rows(), *table.rows().columns) == [("t", NOON, 2, None)]
    job.deliver(root("t", **arrival_partition(after_noon(9))))
    assert values(table.rows(), *table.rows().columns) == [
        ("t", NOON, 2, after_noon(9))
    ]


def test_calls_are_charged_once_and_spend_resets_each_month(spark, lake, streaming):
    ledger = lake.table("ledger", totals.LEDGER)
    prices_df = make_df(
        spark,
        [{"model": "small", "input_usd_per_m": 1e6, "output_usd_per_m": 1e6}],
        MODEL_PRICE,
    )
    job = streaming(
        lambda stream, run: totals.start_tenant_spend(stream, prices_df, ledger, run)
    )
    calls = [
        span(f"c{n}", start=after_noon(hours), llm_usage=make_usage(10**n))
        for n, hours in enumerate([0, 0, 275, 276])
    ]

    job.deliver(calls[0])
    with stopping_at(totals, "charge", finish_call=True):
        job.deliver(*calls)
    job.resume()
    assert values(ledger.read(), "arrival_hour", "calls", "month_to_date_usd") == [
        (NOON, 2, 11.0),
        (after_noon(275), 1, 111.0),
        (after_noon(276), 1, 1000.0),
    ]
