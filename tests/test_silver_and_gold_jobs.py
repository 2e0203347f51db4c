"""Tests for the Silver and Gold jobs: hour ranges, row counts, idempotency and failure recovery."""

import hashlib
from pathlib import Path

from spanlake.operators.conversations import build_conversations
from spanlake.operators.rollups import with_hour_bucket, daily_metrics, hourly_metrics
from spanlake.plans import erasure, gold, refresh, silver
from spanlake.schemas import CONVERSATION, ERASURE_REQUEST, REQUEST
from spanlake.sources.bronze import Hours, append_bronze
from spanlake.sources.keyed import KeyedTable
from spanlake.sources.tables import Lake
from spanlake.streaming.feeds import read_parquet_stream
from spanlake.streaming.runtime import Run
from tests.support import (
    NOON,
    after_noon,
    arrival_partition,
    assert_same_rows,
    body,
    index_by_key,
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

# One conversation with calls in five hourly partitions centered on its root, plus a second in the last partition.
MULTI_HOUR_SPANS = [
    root("t"),
    *(
        span(f"call{hour}", start=after_noon(hour), llm_usage=make_usage(10))
        for hour in range(-2, 3)
    ),
    root("u", after_noon(2)),
]


def assert_gold_matches_silver(lake: Lake) -> None:
    hourly_df = hourly_metrics(with_hour_bucket(lake.silver.read()))
    assert_same_rows(records(lake.hourly.rows()), records(hourly_df))
    assert_same_rows(records(lake.daily.rows()), records(daily_metrics(hourly_df)))


def populate_lake(lake: Lake, *conversations: dict) -> None:
    lake.silver.create(make_df(lake.spark, conversations, CONVERSATION))
    gold.upsert_gold(lake)


def test_conversations_use_latest_span_versions_and_latest_root(spark):
    rows = [
        root("t", user_id_hashed="ann", status="timeout"),
        span(
            "second-root",
            kind="conversation",
            ingested_at=text(after_noon(1)),
            status="error",
            user_id_hashed="bo",
        ),
        span("late", start=after_noon(minutes=45), llm_usage=make_usage(100, "a")),
        span(
            "late",
            start=after_noon(minutes=45),
            llm_usage=make_usage(20, "b"),
            ingested_at="2026-05-20T08:00:00-05:00",
        ),
        span("untimed", start_time="soon", status="timeout"),
        span(
            "early", start=after_noon(-1), status="error", llm_usage=make_usage(3, "a")
        ),
        span("nameless", span_name=None),
        span("tool", kind="tool_call", llm_usage=make_usage(1000)),
        root("childless"),
        span("orphan", "rootless"),
    ]
    conversations = index_by_key(
        records(build_conversations(make_df(spark, rows + rows))), "trace_id"
    )

    expected = {
        "conversation_status": "error",
        "user_id_hashed": hashlib.sha256(b"bo").hexdigest()[:16],
        "llm_call_count": 4,
        "total_tokens": 23,
        "model": "b",
        "llm_error_count": 1,
        "llm_steps": ["early", "late", "untimed"],
    }
    assert conversations.keys() == {"t", "childless"}
    assert {column: conversations["t"][column] for column in expected} == expected
    assert [
        conversations["childless"][column] for column in CONVERSATION.names[-8:]
    ] == [None] * 8


def test_merge_prunes_partitions_reports_stage_counts_and_is_idempotent(spark, lake):
    append_bronze(
        make_df(spark, [*MULTI_HOUR_SPANS, root("t"), span("broken", agent_name=None)]),
        lake.bronze,
    )
    # Corrupt the partitions outside the range so that reading any of them fails.
    for file_path in list_data_files(lake.bronze):
        if "hour=12" not in file_path and "hour=13" not in file_path:
            Path(lake.bronze, file_path).write_text("not Parquet")

    for _ in range(2):
        counts = silver.merge_into_silver(
            lake.bronze, lake.silver, Hours(NOON, after_noon(1))
        )
        assert counts == {
            "loaded": 5,
            "dropped": 1,
            "deduplicated": 3,
            "rebuilt": 1,
            "stored": 1,
        }
        assert values(lake.silver.read(), "trace_id", "llm_call_count") == [("t", 2)]

    counts_without_root = silver.merge_into_silver(
        lake.bronze, lake.silver, Hours(after_noon(1), after_noon(1))
    )
    assert counts_without_root == {
        "loaded": 1,
        "dropped": 0,
        "deduplicated": 1,
        "rebuilt": 0,
        "stored": 1,
    }
    for empty_hour in (after_noon(5), after_noon(500)):
        counts = silver.merge_into_silver(
            lake.bronze, lake.silver, Hours(empty_hour, empty_hour)
        )
        assert counts == {
            "loaded": 0,
            "dropped": 0,
            "deduplicated": 0,
            "rebuilt": 0,
            "stored": 1,
        }


def test_hourly_merge_resumes_after_committed_hours(spark, lake):
    append_bronze(
        make_df(
            spark,
            [
                *MULTI_HOUR_SPANS,
                root("v"),
                root("v", **arrival_partition(after_noon(2))),
                span("c", "v"),
            ],
        ),
        lake.bronze,
    )

    def run_merge() -> dict:
        return silver.merge_hour_by_hour(
            lake.bronze, lake.silver, progress=lake.path("progress"), hours_per_commit=3
        )

    with stopping_at(KeyedTable, "upsert", call=2):
        run_merge()
    assert values(lake.silver.read(), "trace_id", "llm_call_count") == [
        ("t", 1),
        ("v", 1),
    ]
    assert [run_merge(), run_merge()] == [
        {"hours": 2, "rebuilt": 2},
        {"hours": 0, "rebuilt": 0},
    ]
    assert values(lake.silver.read(), "trace_id", "llm_call_count") == [
        ("t", 1),
        ("u", None),
        ("v", None),
    ]


def test_incremental_merge_of_late_partitions_and_files_matches_full_rebuild(
    spark, lake
):
    def append_and_merge(*rows: dict) -> int:
        append_bronze(make_df(spark, rows), lake.bronze)
        return silver.merge_hour_by_hour(
            lake.bronze, lake.silver, progress=lake.path("progress")
        )["hours"]

    assert (
        append_and_merge(
            root("grows"),
            root("demoted"),
            root("resent", **arrival_partition(after_noon(2))),
            root("demoted", after_noon(2)),
        )
        == 2
    )
    assert (
        append_and_merge(
            root("in gap", after_noon(1)),
            root("resent", after_noon(1)),
            span("call", "resent", start=after_noon(1)),
        )
        == 1
    )
    assert (
        append_and_merge(
            span("late call", "grows"),
            span("demoted-root", "demoted", "tool_call", after_noon(2, 30)),
        )
        == 2
    )
    assert append_and_merge() == 0
    assert values(
        lake.silver.read(), "trace_id", "source_partition.hour", "llm_call_count"
    ) == [
        ("demoted", 12, None),
        ("grows", 12, 1),
        ("in gap", 13, None),
        ("resent", 14, None),
    ]


def test_single_hour_gold_update_does_not_read_other_months(spark, lake):
    populate_lake(
        lake, make_conversation("april", after_noon(-24 * 30)), make_conversation("may")
    )
    gold.upsert_gold(lake, Hours(NOON, NOON))
    for table in (lake.silver, lake.hourly, lake.daily):
        corrupt_files(table.path, "=2026-04-")
    append_bronze(make_df(spark, [root("new")]), lake.bronze)

    assert refresh.refresh_from_bronze(lake, Hours(NOON, NOON))["daily"] == {
        "built": 1,
        "stored": 2,
    }
    assert gold.upsert_gold(lake, Hours(NOON, NOON))["daily"] == {
        "built": 1,
        "stored": 2,
    }


def test_backfill_reads_calls_from_adjacent_hours_but_roots_only_in_range(spark, lake):
    append_bronze(make_df(spark, MULTI_HOUR_SPANS), lake.bronze)

    silver.backfill_with_lookback(
        lake.bronze, lake.silver, Hours(NOON, NOON), lookback=1, grace=2
    )
    assert values(lake.silver.read(), "llm_steps") == [
        ["call-1", "call0", "call1", "call2"]
    ]

    silver.backfill_with_lookback(
        lake.bronze,
        lake.silver,
        Hours(after_noon(1), after_noon(2)),
        lookback=1,
        grace=2,
    )
    assert values(lake.silver.read(), "trace_id", "llm_call_count") == [
        ("t", 4),
        ("u", None),
    ]


def test_single_hour_gold_upsert_rolls_up_all_stored_hours_of_the_day(spark, lake):
    starts = {
        "a": after_noon(seconds=0.5),
        "b": after_noon(11, 59, 59.9),
        "c": after_noon(11),
        "next day": after_noon(12),
    }
    rows = [
        make_conversation(trace_id, start, user_id_hashed="ann")
        for trace_id, start in starts.items()
    ]
    lake.silver.create(make_df(spark, rows, CONVERSATION))

    assert gold.upsert_gold(lake, Hours(after_noon(1), after_noon(1))) == {
        "hourly": {"loaded": 0, "built": 0, "stored": 0}
    }
    assert not list_data_files(lake.hourly.path)
    gold.upsert_gold(lake, Hours(NOON, NOON))
    for _ in range(2):
        counts = gold.upsert_gold(lake, Hours(after_noon(11), after_noon(11)))
        assert counts == {
            "hourly": {"loaded": 2, "built": 1, "stored": 2},
            "daily": {"built": 1, "stored": 1},
        }
    assert values(
        lake.daily.read(), "customer_id", "conversations", "unique_users_sum_of_hourly"
    ) == [(None, 3, 2)]


def test_late_conversations_rewrite_only_affected_groups(spark, lake):
    populate_lake(
        lake,
        make_conversation("a", user_id_hashed="ann"),
        make_conversation("b", customer_id="north"),
    )
    (initial_processed_at,) = set(values(lake.hourly.read(), "processed_at"))
    late_df = make_df(
        spark, [make_conversation("late", user_id_hashed="ann")], CONVERSATION
    )
    lake.silver.upsert(late_df)

    for _ in range(2):
        assert gold.upsert_late(late_df, lake.silver, lake.hourly).rows == 1
    groups = values(
        lake.hourly.read(),
        "customer_id",
        "conversations",
        "unique_users",
        "processed_at",
    )
    assert [
        (*group, processed_at > initial_processed_at) for *group, processed_at in groups
    ] == [(None, 2, 1, True), ("north", 1, 0, False)]


def test_refresh_interrupted_after_silver_clears_stale_gold_hour_on_retry(spark, lake):
    populate_lake(
        lake,
        make_conversation("t", after_noon(-72), agent_name="stub"),
        make_conversation("bystander", after_noon(-48)),
    )
    unaffected_rows = records(lake.daily.read().filter("agent_name = 'helper'"))
    append_bronze(make_df(spark, MULTI_HOUR_SPANS), lake.bronze)

    with stopping_at(gold, "replace_hours"):
        refresh.refresh_from_bronze(lake)
    refresh.refresh_from_bronze(lake)

    assert_gold_matches_silver(lake)
    assert values(lake.daily.read(), "agent_name", "conversations") == [
        ("helper", 1),
        ("helper", 2),
    ]
    assert records(lake.daily.read().filter("conversations = 1")) == unaffected_rows


def test_requests_reach_gold_exactly_once_after_restart(spark, lake):
    bodies = [
        *map(body, MULTI_HOUR_SPANS),
        body(MULTI_HOUR_SPANS[1]),
        body(span("x"), event_id=None),
        "{made up and broken",
    ]
    requests = [make_request(str(n), payload) for n, payload in enumerate(bodies)]
    make_df(spark, requests, REQUEST).write.parquet(lake.path("requests"))

    def run_refresh() -> dict:
        stream = read_parquet_stream(spark, lake.path("requests"), REQUEST)
        return refresh.refresh_from_requests(
            stream, lake, Run(lake.path("checkpoint"), catch_up=True)
        )

    with stopping_at(refresh, "refresh_from_bronze"):
        run_refresh()
    assert run_refresh() == {
        "bronze": {"stored": 9, "errors": 1},
        "silver": {
            "loaded": 9,
            "dropped": 1,
            "deduplicated": 7,
            "rebuilt": 2,
            "stored": 2,
        },
        "hourly": {"built": 2, "stored": 2},
        "daily": {"built": 1, "stored": 1},
    }
    assert values(lake.daily.read(), "conversations", "total_tokens") == [(2, 50)]


def test_erasure_clears_partitions_and_groups_and_is_idempotent(spark, lake):
    # Synthetic email address.
    email = "ann@example.test"
    user_hash = hashlib.sha256(email.encode()).hexdigest()[:16]
    populate_lake(
        lake,
        make_conversation("shared hour", user_id_hashed=user_hash),
        make_conversation("anonymous"),
        make_conversation("same day", after_noon(1), user_id_hashed="other"),
        make_conversation(
            "own partition",
            after_noon(24),
            user_id_hashed=user_hash,
            agent_name="planner",
        ),
        make_conversation(
            "untimed", user_id_hashed=user_hash, conversation_start="soon"
        ),
    )
    user_ids = [email, email, None, ""]
    requests_df = make_df(
        spark,
        [{"erasure_id": n, "user_id": user_id} for n, user_id in enumerate(user_ids)],
        ERASURE_REQUEST,
    )

    for expected_deleted, expected_actions in [(3, ["deleted", "updated"]), (0, [])]:
        receipts_df, changes_df = erasure.erase_users_through_gold(requests_df, lake)
        assert values(receipts_df, *receipts_df.columns) == [
            (0, user_hash, expected_deleted),
            (1, user_hash, 0),
            (2, None, 0),
            (3, None, 0),
        ]
        assert values(changes_df, "action") == expected_actions
    assert values(lake.silver.read(), "trace_id") == ["anonymous", "same day"]
    assert_gold_matches_silver(lake)
