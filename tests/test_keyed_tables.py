"""Test upserts, deletes and crash recovery for keyed Parquet tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spanlake.schemas import CONVERSATION, HOURLY_METRICS, STRING, struct_schema
from spanlake.sources import files, key_index, keyed, writers
from spanlake.sources.keyed import KeyedTable, DuplicateKeyError
from spanlake.sources.pending import JournalEntry, UnfinishedChangeError
from spanlake.sources.tables import SILVER
from tests.support import (
    NOON,
    after_noon,
    make_conversation,
    list_data_files,
    make_df,
    corrupt_files,
    stopping_at,
    values,
)


@pytest.fixture
def rows(spark):
    return lambda *conversations: make_df(spark, conversations, CONVERSATION)


@pytest.fixture
def silver(lake, rows) -> KeyedTable:
    """Create a silver table with two conversations on one day and a third on the next."""
    return lake.silver.create(
        rows(
            make_conversation("a"),
            make_conversation("b"),
            make_conversation("c", after_noon(24)),
        )
    )


def test_first_upsert_creates_gzip_files_partitioned_by_agent_and_day(lake, rows):
    result = lake.silver.upsert(
        rows(
            make_conversation("a"),
            make_conversation("b", after_noon(24), agent_name="Ops/Night"),
        )
    )

    data_files = list_data_files(lake.silver.path)
    assert (result.rows, result.count_stored()) == (2, 2)
    assert [path.rpartition("/")[0] for path in data_files] == [
        "agent=helper/utc_day=2026-05-20",
        "agent=ops_night/utc_day=2026-05-21",
    ]
    assert (
        pq.read_metadata(f"{lake.silver.path}/{data_files[0]}")
        .row_group(0)
        .column(0)
        .compression
        == "GZIP"
    )
    assert values(lake.silver.read(), "agent_name") == ["Ops/Night", "helper"]


def test_upsert_rewrites_only_affected_partitions_and_timestamps_only_upserted_rows(
    silver, rows
):
    (initial_ts,), (_, next_day_file) = set(
        values(silver.read(), "processed_at")
    ), list_data_files(silver.path)

    result = silver.upsert(
        rows(make_conversation("a", total_tokens=5), make_conversation("d"))
    )

    stored = values(silver.read(), "trace_id", "total_tokens", "processed_at")
    assert (result.rows, result.count_stored()) == (2, 4)
    assert [
        (trace_id, tokens, processed_at > initial_ts)
        for trace_id, tokens, processed_at in stored
    ] == [
        ("a", 5, True),
        ("b", None, False),
        ("c", None, False),
        ("d", None, True),
    ]
    assert next_day_file in list_data_files(silver.path)
    assert not list(Path(silver.path, "_staging").iterdir())


def test_upsert_removes_moved_row_from_old_partition(silver, rows):
    silver.upsert(
        rows(make_conversation("c", agent_name="", conversation_start="unreadable"))
    )
    assert values(silver.read(), "trace_id", "agent_name") == [
        ("a", "helper"),
        ("b", "helper"),
        ("c", ""),
    ]

    silver.upsert(rows(make_conversation("c", agent_name="planner")))
    assert values(silver.read(), "trace_id", "agent_name") == [
        ("a", "helper"),
        ("b", "helper"),
        ("c", "planner"),
    ]


def test_upsert_matches_within_search_days_and_skips_other_partitions(
    spark, silver, rows
):
    Path(silver.path, list_data_files(silver.path)[0]).write_text(
        "not Parquet, so reading this day would fail"
    )

    KeyedTable(spark, silver.path, SILVER, search_days=1).upsert(
        rows(make_conversation("c", after_noon(48)))
    )
    assert values(
        silver.read().filter("utc_day > '2026-05-20'"), "trace_id", "utc_hour"
    ) == [("c", after_noon(48))]


@pytest.mark.parametrize("listed_keys", [0, 200])
def test_upsert_does_not_read_unaffected_partitions(
    silver, rows, monkeypatch, listed_keys
):
    monkeypatch.setattr(key_index, "_LISTED_KEYS", listed_keys)
    monkeypatch.setattr(key_index, "_BROADCAST_KEYS", 1)
    monkeypatch.setattr(keyed, "_CHANGES_PER_FULL_COUNT", 2)
    corrupt_files(silver.path, "2026-05-20")

    for hours in (2400, 48):
        result = silver.upsert(
            rows(
                make_conversation("c", after_noon(hours)),
                make_conversation("d", after_noon(hours)),
            )
        )
        assert result.count_stored() == 4
    assert (
        values(silver.read().filter("utc_day > '2026-05-20'"), "utc_hour")
        == [after_noon(48)] * 2
    )


def test_pruned_read_discovers_partition_added_by_another_writer(silver, rows):
    added_df = SILVER.conform(rows(make_conversation("d", after_noon(48))))
    writers.write_partitions(
        added_df, silver.path, list(SILVER.partition_types), "append"
    )
    corrupt_files(silver.path, "2026-05-20")

    assert values(silver.read(F.col("utc_day") > "2026-05-20"), "trace_id") == [
        "c",
        "d",
    ]


def test_null_key_matches_null_but_not_empty_string(spark, lake):
    group = {"agent_name": "helper", "hour_bucket": NOON}
    for tenant, count in [(None, 1), ("", 2), (None, 3)]:
        lake.hourly.upsert(
            make_df(
                spark,
                [group | {"customer_id": tenant, "conversations": count}],
                HOURLY_METRICS,
            )
        )
    assert values(lake.hourly.read(), "customer_id", "conversations") == [
        (None, 3),
        ("", 2),
    ]


def test_upsert_rejects_entire_batch_with_duplicate_keys(lake, silver, rows):
    duplicate_keys_df = rows(
        make_conversation("x"),
        make_conversation("y"),
        make_conversation("x", after_noon(48), agent_name="planner"),
    )
    for table in (silver, lake.table("new", SILVER)):
        files_before = list_data_files(table.path)
        with pytest.raises(DuplicateKeyError):
            table.upsert(duplicate_keys_df)
        assert list_data_files(table.path) == files_before


def test_noop_upsert_and_delete_write_nothing(spark, silver, rows):
    files_before = list_data_files(silver.path)
    assert silver.upsert(rows()).rows == 0
    assert (
        silver.delete(
            make_df(spark, [{"trace_id": "unknown"}], struct_schema(trace_id=STRING))
        ).count_stored()
        == 3
    )
    assert list_data_files(silver.path) == files_before


def test_crash_before_commit_leaves_table_unchanged(silver, rows):
    with stopping_at(JournalEntry, "commit"):
        silver.upsert(rows(make_conversation("d")))
    assert values(silver.recover().read(), "trace_id") == ["a", "b", "c"]
    assert not list(Path(silver.path, "_staging").iterdir())


def test_recovery_completes_interrupted_overwrite_exactly_once(silver, rows):
    with stopping_at(writers, "write_partitions"):
        silver.upsert(rows(make_conversation("c", total_tokens=1)))
    # Simulate the worst-case crash: a partition's old file is deleted but its replacement is not yet written.
    Path(silver.path, list_data_files(silver.path)[0]).unlink()

    with pytest.raises(UnfinishedChangeError):
        silver.read()
    assert values(silver.recover().read(), "trace_id", "total_tokens") == [
        ("a", None),
        ("b", None),
        ("c", 1),
    ]
    silver.upsert(rows(make_conversation("c", total_tokens=2)))
    assert values(silver.recover().read(), "total_tokens") == [None, None, 2]


def test_upsert_rejects_directory_with_unrelated_files(spark, tmp_path, rows):
    (tmp_path / "notes.txt").write_text("someone else's")
    with pytest.raises(ValueError, match="no table"):
        KeyedTable(spark, str(tmp_path), SILVER).upsert(rows(make_conversation("a")))


def test_last_sequence_number_matches_log_length(spark, tmp_path):
    for log_length in range(20):
        assert files.last_sequence_number(spark, str(tmp_path)) == log_length
        (tmp_path / str(log_length + 1)).touch()
