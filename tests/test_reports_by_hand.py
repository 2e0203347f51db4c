"""Boundary-case tests for reports, using small inputs with hand-computed results."""

from datetime import date

import pytest

from spanlake.catalog import QUERIES
from tests.support import (
    NOON,
    after_noon,
    arrival_partition,
    make_conversation,
    root,
    span,
    text,
    make_usage,
    values,
    write_tables,
)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a named query on the given input rows."""
    return lambda name, **tables: QUERIES[name](
        spark, write_tables(tmp_path / name, **tables)
    )


def make_timed_call(event_id: str, start: float, end: float, **fields) -> dict:
    """Build a call span with start and end times given in seconds after noon."""
    return span(
        event_id,
        start=after_noon(seconds=start),
        end_time=text(after_noon(seconds=end)),
        **fields,
    )


def test_durations_are_truncated_toward_zero(report):
    rows = [
        make_timed_call("a", 0.0009, 1.0001, duration_ms=999),
        make_timed_call("b", 0.0009, 1.0001, duration_ms=1000),
    ]
    rows += [
        make_timed_call("c", 0, -0.0005, duration_ms=0),
        make_timed_call("d", 0, 0),
        span("e", duration_ms=1),
    ]
    assert values(
        report("span_duration_audit", bronze_events=rows),
        "event_id",
        "computed_ms",
        "verdict",
    ) == [
        ("a", 999, "match"),
        ("b", 999, "mismatch"),
        ("c", 0, "backwards"),
        ("d", 0, "unreported"),
        ("e", None, "no_times"),
    ]


def test_gap_of_exactly_thirty_minutes_continues_session(report):
    starts = {
        "a": NOON,
        "b": after_noon(minutes=30),
        "c": after_noon(minutes=30),
        "d": after_noon(minutes=60, seconds=0.000001),
    }
    rows = [
        make_conversation(trace_id, start, user_id_hashed="ann")
        for trace_id, start in starts.items()
    ]
    rows[2]["conversation_status"] = "timeout"
    sessions_df = report("user_sessions", silver_conversations=rows)
    expected = [(NOON, 3, True), (starts["d"], 1, False)]
    assert (
        values(sessions_df, "session_start", "conversations", "ended_in_failure")
        == expected
    )


def test_redelivery_after_exactly_one_day_is_within_window(report):
    rows = [span("a"), span("a", **arrival_partition(after_noon(24))), span("once")]
    rows += [
        span("b"),
        span("b"),
        span("b", llm_usage={}, **arrival_partition(after_noon(25))),
    ]
    redeliveries_df = report("redelivery_report", bronze_events=rows)
    assert values(redeliveries_df, *redeliveries_df.columns) == [
        ("a", 2, 1, 2, 24, False),
        ("b", 3, 2, 2, 25, True),
    ]


def test_percentiles_round_rank_up_and_skip_negative_durations(report):
    durations = [-1, None, *range(0, 21_000, 1000)]
    rows = [
        span(f"e{n}", span_name="plan", duration_ms=duration)
        for n, duration in enumerate(durations)
    ]
    percentiles_df = report("step_latency_percentiles", bronze_events=rows)
    assert values(
        percentiles_df, "calls", "timed_calls", "p50_ms", "p95_ms", "p99_ms"
    ) == [(23, 21, 10_000, 19_000, 20_000)]


def test_self_time_merges_overlapping_children_and_clips_to_parent(report):
    intervals = [(-5, 2), (1, 3), (9, 12), (5, 4)]
    children = [
        make_timed_call(f"c{start}", start, end, parent_span_id="p")
        for start, end in intervals
    ]
    self_time_df = report(
        "span_self_time",
        bronze_events=[make_timed_call("p", 0, 10, parent_span_id="p"), *children],
    )
    assert values(
        self_time_df.filter("span_id = 'p'"), "children", "covered_us", "self_us"
    ) == [(3, 4_000_000, 6_000_000)]


def test_back_to_back_calls_are_not_concurrent(report):
    intervals = [(0, 10), (10, 70), (59.999999, 60), (60, 61)]
    rows = [
        make_timed_call(f"e{n}", *interval, llm_usage=make_usage(10**n))
        for n, interval in enumerate(intervals)
    ]
    peaks_df = report("tenant_peak_concurrency", bronze_events=rows)
    assert values(peaks_df, *peaks_df.columns) == [
        (None, 4, 2, after_noon(seconds=59.999999), 1000, after_noon(minutes=1))
    ]


def test_spike_requires_three_prior_days_and_cost_above_three_times_median(report):
    costs = {
        "at the limit": [1, 2, 9, 6],
        "above it": [1, 2, 9, 6.5],
        "too new": [0, 1, 1, 99],
    }
    rows = [
        make_conversation(
            f"{tenant} {day}",
            after_noon(24 * day),
            customer_id=tenant,
            total_cost_usd=cost,
        )
        for tenant in costs
        for day, cost in zip((0, 5, 6, 7), costs[tenant])
    ]
    alerts_df = report("cost_spike_alerts", silver_conversations=rows)
    assert values(alerts_df, "customer_id", "baseline_usd", "ratio") == [
        ("above it", 2, 3.25)
    ]


def test_retry_must_start_at_or_after_failed_call_end(report):
    calls = [
        (0, 1, "error"),
        (1, 3, "timeout"),
        (2, 4, "error"),
        (4, 5, "error"),
        (6, 7, "ok"),
        (8, 9, "ok"),
    ]
    rows = [
        make_timed_call(f"e{start}", start, end, status=status, span_name="plan")
        for start, end, status in calls
    ]
    retries_df = report("call_retry_report", bronze_events=rows)
    assert values(retries_df, *retries_df.columns[3:]) == [(6, 4, 3, 1, 2)]


def test_slo_breach_spans_midnight_and_ends_at_compliant_hour(report):
    latencies = {11: 10_001, 12: 12_000, 13: 10_000, 14: 10_001, 16: 10_001}
    rows = [
        make_conversation(str(hour), after_noon(hour), conversation_duration_ms=ms)
        for hour, ms in latencies.items()
    ]
    breaches = values(
        report("latency_slo_breaches", silver_conversations=rows),
        "first_hour",
        "hours",
        "worst_p95_ms",
    )
    assert breaches == [
        (after_noon(11), 2, 12_000),
        (after_noon(14), 1, 10_001),
        (after_noon(16), 1, 10_001),
    ]


def test_top_ten_breaks_ties_by_trace_id_and_reports_share_of_total_cost(report):
    rows = [
        make_conversation(f"t{n:02}", total_cost_usd=cost)
        for n, cost in enumerate([1] * 11 + [9, -4, 0])
    ]
    top_df = report("top_cost_conversations", silver_conversations=rows)
    expected = [(1, "t11", 0.45), *((n + 2, f"t{n:02}", 0.05) for n in range(9))]
    assert values(top_df, "cost_rank", "trace_id", "share_of_tenant") == expected


def test_dedup_tie_breaking_is_consistent_across_queries(report):
    end_fields = {"end_time": text(after_noon(seconds=1))}
    rows = [
        span(f"e{n}", f"t{n}", duration_ms=1, llm_usage=make_usage(9), **end_fields)
        for n in range(20)
    ]
    rows += [
        row | {"duration_ms": 9, "status": "error", "llm_usage": make_usage(1)}
        for row in rows
    ]
    deduplicated = values(
        report("clean_spans", bronze_events=rows),
        "event_id",
        "duration_ms",
        "total_tokens",
    )
    failure_count = sum(duration == 9 for _, duration, _ in deduplicated)

    assert 0 < failure_count < 20
    audit_df = report("span_duration_audit", bronze_events=rows)
    assert values(audit_df, "event_id", "reported_ms") == [
        row[:2] for row in deduplicated
    ]
    assert values(report("error_class_breakdown", bronze_events=rows), "spans") == [
        failure_count
    ]
    silver_df = report(
        "bronze_to_silver", bronze_events=rows + [root(f"t{n}") for n in range(20)]
    )
    assert values(silver_df, "trace_id", "total_tokens") == [
        (f"t{event_id[1:]}", tokens) for event_id, _, tokens in deduplicated
    ]


def test_payload_queries_deduplicate_consistently_when_only_payloads_differ(report):
    prompts = ("a b c", "z")
    rows = [
        span(f"e{n}", input_payload={"user_message": f"{prompt}{n}"})
        for n in range(20)
        for prompt in prompts
    ]
    exported_messages = values(
        report("export_spans_jsonl", bronze_events=rows), "user_message"
    )
    assert (
        values(report("truncate_payloads", bronze_events=rows), "user_message")
        == exported_messages
    )
    estimates_df = report("token_estimate_by_words", bronze_events=rows)
    assert values(estimates_df, "unmetered_estimate") == [
        len(" ".join(exported_messages).split())
    ]


def test_audit_tolerates_percentile_rank_error_of_one_in_a_thousand(report):
    rows = [
        make_conversation(
            str(n), after_noon(n // 2000), conversation_duration_ms=n % 2000 + 1
        )
        for n in range(6000)
    ]
    common_fields = {
        "agent_name": "helper",
        "error_count": 0,
        "error_rate_pct": 0.015,
        "unique_users": 0,
    }
    latencies = {"conversations": 2000, "latency_p50_ms": 998, "latency_p99_ms": 1982}
    stored_p95s = enumerate([1898, 1902, 1903])
    hourly = [
        common_fields
        | latencies
        | {"hour_bucket": after_noon(hour), "latency_p95_ms": p95}
        for hour, p95 in stored_p95s
    ]
    daily_fields = common_fields | {
        "conversations": 6000,
        "unique_users_sum_of_hourly": 0,
        "latency_p95_ms_day": 1902,
    }
    daily = [
        daily_fields | {"day_bucket": NOON.date()},
        daily_fields | {"day_bucket": date(2026, 5, 21)},
    ]

    findings_df = report(
        "gold_consistency_audit",
        audit_silver=rows,
        audit_gold_hourly=hourly,
        audit_gold_daily=daily,
    )
    assert values(
        findings_df, "grain", "bucket", "finding", "stale_columns", "silver_rows"
    ) == [
        ("daily", after_noon(12), "orphaned", None, 0),
        ("hourly", after_noon(2), "stale", "latency_p95_ms", 2000),
    ]
