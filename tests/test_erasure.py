"""Erasure removes user data from every file, even after a crash. All user IDs and request bodies are synthetic."""

import base64
import hashlib
from pathlib import Path

import pytest

from spanlake.plans import bronze_erasure, erasure, ingest, retention, silver
from spanlake.schemas import CONVERSATION, ERASURE_REQUEST, REQUEST
from spanlake.sources import files, writers
from spanlake.sources.bronze import append_bronze, read_bronze
from spanlake.sources.pending import JournalEntry, UnfinishedChangeError
from spanlake.sources.rewrites import Folders
from tests.support import (
    NOON,
    after_noon,
    dump_parquet_rows,
    make_conversation,
    make_df,
    make_request,
    root,
    span,
    stopping_at,
    values,
)

ZOE, YAN = (hashlib.sha256(name.encode()).hexdigest()[:16] for name in ("zoë", "yan-x"))
COLD_TIER_TIME = after_noon(-24 * 40)


@pytest.fixture
def requests(spark):
    users = {5: "zoë", 7: "zoë", 3: "yan-x", 8: None, 9: "unknown"}
    return make_df(
        spark,
        [
            {"erasure_id": erasure_id, "user_id": user}
            for erasure_id, user in users.items()
        ],
        ERASURE_REQUEST,
    )


@pytest.mark.parametrize("is_committed", [True, False])
def test_erasure_removes_rows_staged_by_interrupted_upsert(
    spark, lake, requests, monkeypatch, is_committed
):
    lake.silver.create(
        make_df(
            spark,
            [make_conversation("a", user_id_hashed=ZOE), make_conversation("b")],
            CONVERSATION,
        )
    )
    with monkeypatch.context() as patch, stopping_at(
        JournalEntry, "commit", finish_call=is_committed
    ):
        # Skip cleanup to simulate a killed process.
        patch.setattr(JournalEntry, "__exit__", lambda *_: None)
        lake.silver.upsert(
            make_df(spark, [make_conversation("c", user_id_hashed=ZOE)], CONVERSATION)
        )

    assert (
        sum(values(erasure.erase_users(requests, lake.silver), "deleted_conversations"))
        == 1 + is_committed
    )
    assert ZOE not in dump_parquet_rows(lake.silver.path)
    assert values(lake.silver.read(), "trace_id") == ["b"]


def test_erasure_fails_when_partial_staging_write_may_contain_user(
    spark, lake, requests
):
    lake.silver.create(
        make_df(spark, [make_conversation("a", user_id_hashed=ZOE)], CONVERSATION)
    )
    Path(lake.silver.path, "_staging/killed/kept/_temporary").mkdir(parents=True)
    with pytest.raises(UnfinishedChangeError, match="killed/kept is half written"):
        erasure.erase_users(requests, lake.silver)


@pytest.mark.parametrize(
    "stop", [(Folders, "replace", 2), (writers, "write_empty_partitions", 3)]
)
def test_erasure_covers_both_tiers_error_folder_and_interrupted_appends(
    spark, lake, requests, stop
):
    erased_spans = [
        root("t", COLD_TIER_TIME, user_id_hashed="zoë"),
        span("child", "t"),
        span("child", "t"),
    ]
    erased_spans += [
        root("shared", user_id_hashed=ZOE),
        span("other", "shared", user_id_hashed=YAN),
        span("both", "shared"),
    ]
    retained_spans = [
        span("guest", "t", user_id_hashed="guest"),
        span("traceless", None),
        root("u"),
    ]
    append_bronze(
        make_df(
            spark,
            [*erased_spans, *retained_spans, span("stray", None, user_id_hashed=YAN)],
        ),
        lake.bronze,
    )
    retention.apply_retention(
        spark, lake.bronze, lake.cold, lake.path("expired"), NOON.date()
    )
    with stopping_at(files, "touch"):
        append_bronze(make_df(spark, erased_spans), lake.bronze, "never completed")
    bodies = {
        "escaped": r'{"a": {"user_id_hashed" : "zo\u00eb"}, ',
        "single": f"{{'user_id_hashed': '{ZOE}'}}{{'user_id_hashed': 'yan-x'}}",
        "wrapped": base64.b64encode(f'{{"user_id_hashed":"{ZOE}"}}'.encode()).decode(),
        "cut": '{"user_id_hashed": "yan',
        "other key": '{"User_id_hashed": "unknown", "old_user_id_hashed": "unknown"}',
        "none": None,
    }
    invalid_requests_df = make_df(
        spark, [make_request(*item) for item in bodies.items()], REQUEST
    )
    ingest.land_requests(invalid_requests_df, lake.bronze, lake.errors, "all")

    residual_df = bronze_erasure.find_residual_user_data(
        requests, lake.bronze, lake.errors
    )
    assert set(
        values(residual_df, "user_id_hashed", "events", "undelivered_requests")
    ) == {(ZOE, 2, 3), (YAN, 2, 1)}
    with stopping_at(*stop):
        bronze_erasure.erase_from_bronze(requests, lake.bronze, lake.errors)
    for expected in ([(3, 3, 1), (5, 4, 2)], []):
        receipts_df = bronze_erasure.erase_from_bronze(
            requests, lake.bronze, lake.errors
        )
        assert receipts_df.count() == 5
        nonzero_receipts_df = receipts_df.filter("deleted_spans + deleted_requests > 0")
        assert (
            values(
                nonzero_receipts_df, "erasure_id", "deleted_spans", "deleted_requests"
            )
            == expected
        )

    assert values(read_bronze(spark, lake.bronze), "event_id") == [
        "guest",
        "traceless",
        "u-root",
    ]
    assert values(spark.read.parquet(lake.errors), "request_id") == [
        "cut",
        "none",
        "other key",
    ]
    # Like the receipts, the interrupted run's journal entry retains the user hashes, but not their spans or bodies.
    erased_strings = (
        f"'user_id_hashed': '{ZOE}'",
        f"'user_id_hashed': '{YAN}'",
        "zoë",
        "yan-x",
        "child",
        bodies["wrapped"],
    )
    assert not any(value in dump_parquet_rows(lake.root) for value in erased_strings)
    assert silver.merge_into_silver(lake.bronze, lake.silver)["stored"] == 1
