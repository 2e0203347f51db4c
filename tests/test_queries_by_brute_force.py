"""Check queries with implementation-defined or approximate results against plain Python or exact SQL references."""

import json
import math
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest

from spanlake.crosscheck import statement
from spanlake.schemas import SPAN
from tests.support import (
    assert_same_rows,
    index_by_key,
    select_columns,
    run_sql,
    write_tables,
)

pytestmark = pytest.mark.parametrize("tables", ["sample", "odd", "empty"])

PERCENTILES = {"latency_p50_ms": 50, "latency_p95_ms": 95, "latency_p99_ms": 99}


def assert_estimate_close(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= max(0.05 * exact, 2)


@pytest.mark.parametrize("query", ["bronze_compaction"])
def test_compaction_leaves_one_file_per_hour_and_preserves_rows(query, result, sql):
    expected = sql("hour_contents")
    assert_same_rows(
        [{name: row[name] for name in row if name != "files_before"} for row in result],
        expected,
    )
    assert not result or max(row["files_before"] for row in result) > 1


@pytest.mark.parametrize("query", ["apply_span_defaults"])
def test_defaults_fill_only_nulls(query, result, sql):
    expected = sql("filled_defaults")
    id_cols = ("event_id", "span_id")
    assert_same_rows(
        [{name: row[name] for name in row if name not in id_cols} for row in result],
        expected,
    )
    for name in id_cols:
        assert all(
            row[name] == row[f"given_{name}"]
            for row in result
            if row[f"given_{name}"] is not None
        )
        generated_ids = {row[name] for row in result if row[f"given_{name}"] is None}
        rows_missing_id = {
            repr(row)
            for row in select_columns(sql("deliveries"), *SPAN.names)
            if row[name] is None
        }
        assert len(generated_ids) == len(rows_missing_id)
        assert generated_ids.isdisjoint(
            row[f"given_{id_col}"] for row in result for id_col in id_cols
        )


@pytest.mark.parametrize("query", ["export_spans_jsonl"])
def test_jsonl_export_round_trips_clean_spans(query, result, sql):
    def format_timestamp(ts: datetime | None) -> str | None:
        return ts and ts.isoformat().replace("+00:00", "Z")

    spans = index_by_key(sql("spans"), "event_id")
    assert index_by_key(result, "event_id").keys() == spans.keys()
    for row in result:
        span = spans[row["event_id"]]
        timestamps = {
            "start_time": span["start_ts"],
            "end_time": span["end_ts"],
            "ingested_at": span["ingested_ts"],
        }
        expected = {name: span[name] for name in SPAN.names} | {
            name: format_timestamp(ts) for name, ts in timestamps.items()
        }
        assert json.loads(row["json_line"]) == expected | {
            "user_id_hashed": span["masked_user"]
        }
        assert len(row["json_line"].splitlines()) == 1
        assert row[
            "folder"
        ] == "year={year:04}/month={month:02}/day={day:02}/hour={hour:02}".format(
            **span
        )
        assert (row["start_time"], row["end_time"]) == (
            expected["start_time"],
            expected["end_time"],
        )
        assert row["user_message"] == (span["input_payload"] or {}).get("user_message")


@pytest.mark.parametrize("query", ["trace_ordered_replay"])
def test_replay_shards_keep_traces_together_and_in_order(query, result, sql):
    expected = sql("sending_order")
    assert_same_rows(
        select_columns(result, "event_id", "trace_id", "trace_seq"), expected
    )

    shard_counts = Counter()
    trace_counts = Counter()
    shard_by_trace = {}
    for row in sorted(result, key=lambda row: row["shard_seq"]):
        shard_counts[row["shard"]] += 1
        trace_counts[row["trace_id"]] += 1
        assert (row["shard_seq"], row["trace_seq"]) == (
            shard_counts[row["shard"]],
            trace_counts[row["trace_id"]],
        )
        assert shard_by_trace.setdefault(row["trace_id"], row["shard"]) == row["shard"]
    assert set(shard_counts) <= set(range(16))
    if len(shard_by_trace) >= 1000:
        assert (
            max(Counter(shard_by_trace.values()).values())
            <= 2 * len(shard_by_trace) / 16
        )


@pytest.mark.parametrize("query", ["daily_users_approx"])
def test_daily_users_are_close_to_the_exact_counts(query, result, sql):
    key_cols = ("level", "agent_name", "customer_id", "day_bucket")
    exact = sql("exact_daily_users")
    assert_same_rows(
        select_columns(result, *key_cols, "conversations"),
        select_columns(exact, *key_cols, "conversations"),
    )
    estimates = index_by_key(result, *key_cols)
    for key, row in index_by_key(exact, *key_cols).items():
        assert_estimate_close(estimates[key]["unique_users"], row["unique_users"])
        assert row["unique_users"] or not estimates[key]["unique_users"]


@pytest.mark.parametrize("query", ["daily_latency_approx"])
def test_daily_latencies_are_close_to_the_exact_ranks(query, result, sql):
    days = sql("sorted_daily_durations")
    estimates = index_by_key(result, "agent_name", "day_bucket")
    assert len(estimates) == len(days)
    for day in days:
        row = estimates[day["agent_name"], day["day_bucket"]]
        durations = day["durations"]
        assert row["conversations"] == len(durations)
        for name, percentile in PERCENTILES.items():
            min_rank = max(math.floor((percentile - 2) * len(durations) / 100), 1)
            max_rank = min(
                math.ceil((percentile + 2) * len(durations) / 100), len(durations)
            )
            assert durations[min_rank - 1] <= row[name] <= durations[max_rank - 1]


@pytest.mark.parametrize("query", ["rolling_active_users"])
def test_active_users_are_close_to_the_exact_counts(query, result, sql):
    users = defaultdict(lambda: defaultdict(list))
    for row in sql("started"):
        if row["user_id_hashed"] is not None:
            users[row["customer_id"]][row["day_bucket"]].append(row["user_id_hashed"])
    assert len(index_by_key(result, "customer_id", "day_bucket")) == sum(
        map(len, users.values())
    )
    for row in result:
        users_by_day = users[row["customer_id"]]
        assert row["conversations"] == len(users_by_day[row["day_bucket"]]) > 0
        for window in (1, 7, 28):
            active = {
                user
                for day in users_by_day
                if 0 <= (row["day_bucket"] - day).days < window
                for user in users_by_day[day]
            }
            assert_estimate_close(row[f"users_{window}d"], len(active))


@pytest.mark.parametrize("query", ["stream_gold_hourly"])
def test_streaming_gold_matches_batch_gold_excluding_late_conversations(
    query, result, sql
):
    batch_rows = sql("timely_hourly_gold")
    key_cols = ("agent_name", "customer_id", "hour_bucket")
    stream_rows = index_by_key(result, *key_cols)
    for key, row in index_by_key(batch_rows, *key_cols).items():
        assert_estimate_close(stream_rows[key]["unique_users"], row["unique_users"])
        row["unique_users"] = stream_rows[key]["unique_users"]
    assert_same_rows(result, batch_rows)


@pytest.mark.parametrize("query", ["conversation_outliers"])
def test_outlier_scores_are_mahalanobis_distances(query, result, sql):
    agents = sql("measures_by_agent")
    expected = []
    for agent in agents:
        points = np.log1p(agent["measures"])
        scores = [None] * len(points)
        if len(points) >= 30 and np.linalg.det(covariance := np.cov(points.T)) >= 1e-12:
            deviations = points - points.mean(axis=0)
            scores = (
                (deviations @ np.linalg.inv(covariance) * deviations)
                .sum(axis=1)
                .tolist()
            )
        expected += [
            {
                "trace_id": trace,
                "agent_name": agent["agent_name"],
                "score": score,
                "is_outlier": (score or 0) > 16.27,
            }
            for trace, score in zip(agent["traces"], scores)
        ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize("query", ["cold_bronze_backfill"])
def test_backfill_after_retention_builds_conversations_from_retained_rows(
    query, result, sql, tmp_path
):
    retained = sql("retained_rows")
    counts = Counter((row["trace_id"], row["is_cold"]) for row in retained)
    conversations = run_sql(
        write_tables(tmp_path, bronze_events=retained), statement("built_conversations")
    )
    per_tier = [
        {
            "hot_rows": counts[row["trace_id"], False],
            "cold_rows": counts[row["trace_id"], True],
        }
        for row in conversations
    ]
    assert_same_rows(
        result, [row | tier_counts for row, tier_counts in zip(conversations, per_tier)]
    )


@pytest.mark.parametrize("query", ["gold_repair_from_audit"])
def test_repair_fixes_all_audit_findings_without_introducing_new_ones(
    query, result, sql
):
    assert_same_rows(
        result, [row | {"repaired": True} for row in sql("gold_consistency_audit")]
    )
