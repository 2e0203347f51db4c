"""Tests for Bronze ingestion and maintenance jobs. All request bodies, including malformed ones, are synthetic."""

import base64
import json
import os
from datetime import date
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from spanlake.plans import (
    compaction,
    drift,
    exports,
    ingest,
    landing,
    quarantine,
    redrive,
    retention,
)
from spanlake.schemas import ARRIVAL_COLUMNS, DOUBLE, INT, REQUEST, STRING
from spanlake.sources import files, writers
from spanlake.sources import landing as landing_files
from spanlake.sources.bronze import (
    Hours,
    append_bronze,
    read_bronze,
    read_tiers,
    zero_pad_partitions,
)
from spanlake.sources.pending import JournalEntry, UnfinishedChangeError
from spanlake.sources.rewrites import Folders
from spanlake.sources.versions import evolve_schema
from tests.support import (
    NOON,
    after_noon,
    assert_same_rows,
    body,
    list_data_files,
    make_df,
    records,
    make_request,
    span,
    stopping_at,
    make_usage,
    values,
)

VALID_BODY = body(span("good"))
REQUESTS = [
    make_request("plain", VALID_BODY),
    make_request(
        "wrapped",
        base64.b64encode(VALID_BODY.encode()).decode(),
        after_noon(15),
        encoded=True,
    ),
    make_request("mistyped", body(span("mistyped"), duration_ms="12")),
    make_request("cut", VALID_BODY[:-5]),
    make_request("bare", '{"trace_id": null, "Span_id": "s"}'),
    make_request("unroutable", body(span("unroutable"), trace_id=7)),
]


def list_partition_dirs(table_path: str) -> list[str]:
    return [name.rpartition("/")[0] for name in list_data_files(table_path)]


def test_routing_keys_decoded_bodies_by_trace_and_preserves_rejected_bodies(
    spark, tmp_path
):
    routed_df = ingest.route_requests(
        make_df(spark, REQUESTS, REQUEST), str(tmp_path / "routed")
    )

    assert values(
        routed_df, "request_id", "status_code", "trace_id", "missing_fields"
    ) == [
        ("bare", 400, None, "span_id,agent_name,span_kind,start_time"),
        ("cut", 400, None, None),
        ("mistyped", 202, "t", None),
        ("plain", 202, "t", None),
        ("unroutable", 503, None, None),
        ("wrapped", 202, "t", None),
    ]
    raw_bodies = {row["request_id"]: row["body"] for row in REQUESTS}
    assert dict(values(routed_df, "request_id", "body")) == raw_bodies | {
        "wrapped": VALID_BODY
    }


@pytest.mark.parametrize(
    "stop",
    [(files, "touch", 1), (files, "move_data_files", 1), (files, "move_data_files", 2)],
)
def test_interrupted_delivery_retries_without_data_loss_or_duplicates(
    spark, lake, stop
):
    def ingest_batch() -> dict:
        return ingest.land_requests(
            make_df(spark, REQUESTS, REQUEST), lake.bronze, lake.errors, "first"
        )

    with stopping_at(*stop):
        ingest_batch()
    error_types = (
        "conversion_failed",
        "ingestion_failed",
        "invalid_event",
        "invalid_json",
    )

    assert ingest_batch() == {"delivered": 2} | dict.fromkeys(error_types, 1)
    assert values(read_bronze(spark, lake.bronze), "event_id") == ["good", "good"]
    assert list_partition_dirs(lake.bronze) == [
        "year=2026/month=05/day=20/hour=12",
        "year=2026/month=05/day=21/hour=03",
    ]
    assert all(name.endswith(".gz.parquet") for name in list_data_files(lake.bronze))
    assert list_partition_dirs(lake.errors) == [
        f"error_type={error}/year=2026/month=05/day=20" for error in error_types
    ]
    assert values(spark.read.parquet(lake.errors), "body") == sorted(
        row["body"] for row in REQUESTS[2:]
    )


def test_schema_evolution_does_not_rewrite_existing_files(spark, lake):
    new_version = evolve_schema(
        spark,
        lake.bronze,
        {"region": STRING, "llm_usage.cached": INT},
        since=after_noon(minutes=30),
    )
    extended_body = body(span("e"), region="west", llm_usage={"cached": 4})

    def ingest_request(name: str, minutes: int) -> None:
        requests_df = make_df(
            spark,
            [make_request(name, extended_body, after_noon(minutes=minutes))],
            REQUEST,
        )
        ingest.land_requests(requests_df, lake.bronze, lake.errors, name)

    ingest_request("early", 29)
    (old_file,) = list_data_files(lake.bronze)
    ingest_request("late", 30)
    assert old_file in list_data_files(lake.bronze)

    compaction.compact_bronze(spark, lake.bronze)
    bronze_df = read_bronze(
        spark, lake.bronze, schema=ingest.landed_schema(new_version.span)
    )
    assert values(bronze_df, "schema_version", "region", "llm_usage.cached") == [
        (1, None, None),
        (2, "west", 4),
    ]
    with pytest.raises(ValueError, match="exists"):
        new_version.changing({"llm_usage.model": INT}, after_noon(1))


def test_replay_appends_each_missing_event_once(spark, lake):
    append_bronze(make_df(spark, [span("known", trace=None)]), lake.bronze)
    extra_requests = [
        make_request("again", body(span("known"))),
        make_request("nameless", body(span("x"), event_id=None)),
    ]
    requests_df = make_df(spark, REQUESTS + extra_requests, REQUEST)

    first_run, second_run = (
        ingest.replay_requests(requests_df, lake.bronze) for _ in range(2)
    )

    assert first_run == {
        "appended": 1,
        "superseded": 1,
        "already_present": 1,
        "unusable": 5,
    }
    assert second_run == {
        "appended": 0,
        "superseded": 0,
        "already_present": 3,
        "unusable": 5,
    }
    assert values(read_bronze(spark, lake.bronze), "event_id", "hour") == [
        ("good", 12),
        ("known", 12),
    ]


def test_incremental_load_ingests_only_new_files(spark, lake, tmp_path):
    def write_file(name: str, *lines: str) -> None:
        path = tmp_path / "landing" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines))

    def load() -> list:
        locations = (
            f"{tmp_path}/landing",
            lake.bronze,
            lake.errors,
            f"{tmp_path}/checkpoint",
        )
        landing.load_landing_files(spark, *locations, finished=True)
        return values(read_bronze(spark, lake.bronze), "event_id", "month", "hour")

    write_file(
        "a/year=2026/month=06/day=01/hour=07/events-00.jsonl",
        VALID_BODY[:-5],
        "  ",
        VALID_BODY + "\r",
        '{"duration_ms": []}',
    )
    write_file("loose.jsonl", VALID_BODY)
    assert load() == load() == [("good", 6, 7)]

    write_file("b/year=2026/month=06/day=01/hour=07/events-00.jsonl", body(span("new")))
    assert load() == [("good", 6, 7), ("new", 6, 7)]
    rejected_rows = values(spark.read.parquet(lake.errors), "reason", "file_path")
    assert [(reason, Path(path).name) for reason, path in rejected_rows] == [
        ("conversion_failed", "events-00.jsonl"),
        ("invalid_json", "events-00.jsonl"),
        ("no_hour_in_path", "loose.jsonl"),
    ]


@pytest.mark.parametrize("stretch_bytes", [100, 1 << 20])
def test_appended_lines_load_exactly_once_regardless_of_mtime(
    spark, lake, tmp_path, monkeypatch, stretch_bytes
):
    monkeypatch.setattr(landing_files, "_STRETCH_BYTES", stretch_bytes)
    monkeypatch.setattr(landing, "_LOADS_PER_SUMMARY", 2)
    path = (
        tmp_path
        / "a landing/50%+ü [1]/year=2026/month=06/day=01/hour=07/events-00.jsonl"
    )
    path.parent.mkdir(parents=True)
    content = "".join(
        f"{line}\n"
        for line in (body(span("a")), "", "é", body(span("b")), body(span("c")))
    ).encode()

    def load(bytes_written: int) -> dict:
        path.write_bytes(content[:bytes_written])
        os.utime(path, (0, 0))
        return landing.load_landing_files(
            spark,
            f"{tmp_path}/a landing",
            lake.bronze,
            lake.errors,
            f"{tmp_path}/loads",
        )

    assert load(content.index("é".encode()) + 1) == {"loaded": 1}
    with stopping_at(landing, "append_once"):
        load(len(content) - 1)
    assert load(len(content)) == {"loaded": 2, "invalid_json": 1}
    assert load(len(content)) == load(len(content)) == {}
    loaded_rows = values(
        spark.read.parquet(lake.bronze), "event_id", "position", "load_no"
    )
    assert loaded_rows == [("a", 1, 1), ("b", 4, 2), ("c", 5, 3)]
    assert values(spark.read.parquet(lake.errors), "line_text", "position") == [
        ("é", 3)
    ]


@pytest.mark.parametrize(
    "stop",
    [
        (files, "move_data_files"),
        (Folders, "replace"),
        (writers, "write_empty_partitions"),
    ],
)
def test_interrupted_redrive_moves_each_request_exactly_once(spark, lake, stop):
    fractional = make_request(
        "fractional", body(span("fractional"), duration_ms=1.5), after_noon(24)
    )
    infinite = make_request("endless", fractional["body"].replace("1.5", "1e999"))
    ingest.land_requests(
        make_df(spark, [*REQUESTS, fractional, infinite], REQUEST),
        lake.bronze,
        lake.errors,
        "all",
    )
    evolve_schema(spark, lake.bronze, {"duration_ms": DOUBLE})
    files_before = set(list_data_files(lake.bronze))

    with stopping_at(*stop):
        redrive.redrive(spark, lake.bronze, lake.errors)
    redrive.redrive(spark, lake.bronze, lake.errors)
    assert files_before < set(list_data_files(lake.bronze))
    loaded_rows = values(read_bronze(spark, lake.bronze), "event_id", "day")
    assert loaded_rows == [("fractional", 21), ("good", 20), ("good", 21)]
    assert values(spark.read.parquet(lake.errors), "body") == sorted(
        row["body"] for row in [*REQUESTS[2:], infinite]
    )


def test_schema_drift_is_logged_using_last_value_of_duplicate_key(spark, lake):
    drifted_body = (
        VALID_BODY[:-1]
        + ', "tags": 1, "tags": ["a"], "duration_ms": 1.0, "serial": 123456789012345678901234567890}'
    )
    findings_df = drift.log_drift(
        make_df(spark, [make_request("r", drifted_body)], REQUEST), lake.path("log")
    )

    assert values(
        findings_df.filter("drift IN ('added', 'retyped')"),
        "field_path",
        "observed_type",
        "drift",
    ) == [
        ("duration_ms", "number", "retyped"),
        ("serial", "integer", "added"),
        ("tags", "array", "added"),
    ]
    assert spark.read.parquet(lake.path("log")).count() == findings_df.count()


def test_union_of_quarantined_and_valid_rows_equals_input(spark, lake):
    rows = [
        span("fine"),
        span("fine"),
        span("odd", kind="LLM", status="OK"),
        span("bare", llm_usage=make_usage(1, None)),
    ]
    counts = quarantine.quarantine_invalid(make_df(spark, rows), lake.root)

    valid_df = spark.read.parquet(f"{lake.root}/verdict=valid")
    invalid_df = quarantine.read_quarantine(spark, lake.root)
    assert {rule for rule, count in counts.items() if count} == {
        "bad_span_kind",
        "bad_status",
        "missing_model",
    }
    assert values(invalid_df, "violations") == [
        "bad_span_kind,bad_status",
        "missing_model",
    ]
    assert_same_rows(
        records(valid_df.union(invalid_df).drop("violations")),
        records(make_df(spark, rows)),
    )


@pytest.mark.parametrize("renames_folders", [True, False])
def test_retention_keeps_cold_tier_readable_and_moves_expired_partitions(
    spark, lake, monkeypatch, renames_folders
):
    if not renames_folders:
        monkeypatch.setattr(files, "_RENAMING_SCHEMES", ())
    append_bronze(
        make_df(
            spark,
            [
                span(str(age), start=after_noon(-24 * age))
                for age in (-1, 29, 30, 364, 365)
            ],
        ),
        lake.bronze,
    )

    def run_retention(as_of: date) -> list:
        retention.apply_retention(
            spark, lake.bronze, lake.cold, lake.path("expired"), as_of
        )
        tier_dfs = *read_tiers(spark, lake.bronze).values(), read_bronze(
            spark, lake.path("expired")
        )
        return [values(df, "event_id") for df in tier_dfs]

    assert (
        run_retention(NOON.date())
        == run_retention(NOON.date())
        == [["-1", "29"], ["30", "364"], ["365"]]
    )
    assert run_retention(date(2026, 5, 21)) == [["-1"], ["29", "30"], ["364", "365"]]
    assert values(
        read_bronze(spark, lake.bronze, Hours(after_noon(-24 * 29), after_noon(24))),
        "event_id",
    ) == ["-1", "29"]
    assert (
        ingest.replay_requests(
            make_df(spark, [make_request("r", body(span("30")))], REQUEST), lake.bronze
        )["appended"]
        == 0
    )
    with pytest.raises(ValueError, match="cold tier"):
        retention.apply_retention(
            spark,
            lake.bronze,
            lake.path("elsewhere"),
            lake.path("expired"),
            NOON.date(),
        )


def test_compaction_reads_only_selected_partitions_and_rewrites_them_in_place(
    spark, lake
):
    rows = [
        span("a"),
        span("b"),
        span("other hour", start=after_noon(1)),
        span("other day", start=after_noon(48)),
    ]
    for row in rows:
        make_df(spark, [row]).write.parquet(
            lake.bronze, mode="append", partitionBy=list(ARRIVAL_COLUMNS)
        )
    for name in list_data_files(lake.bronze)[2:]:
        Path(lake.bronze, name).write_text(
            "not Parquet, so opening this file would fail"
        )

    assert compaction.compact_bronze(spark, lake.bronze, Hours(NOON, NOON)) == {
        "hours": 1,
        "rows": 2,
    }
    assert compaction.compact_bronze(
        spark, lake.bronze, Hours(after_noon(5), after_noon(5))
    ) == {"hours": 0, "rows": 0}
    assert list_partition_dirs(lake.bronze)[:-2] == ["year=2026/month=5/day=20/hour=12"]
    assert values(read_bronze(spark, lake.bronze, Hours(NOON, NOON)), "event_id") == [
        "a",
        "b",
    ]


@pytest.fixture
def fragmented(spark, lake) -> list[dict]:
    """Write a Bronze table with two hourly partitions of six files each and return its rows."""
    # Pad with random text so that file size is dominated by row data rather than the Parquet footer.
    padding = [Random(seed).randbytes(4000).hex() for seed in range(120)]
    df = make_df(
        spark,
        [
            span(f"e{n % 40}", start=after_noon(n % 2), error_message=padding[n])
            for n in range(120)
        ],
    )
    options = writers.GZIP_PARQUET | {"maxRecordsPerFile": 10}
    writers.write_partitions(
        zero_pad_partitions(df), lake.bronze, ARRIVAL_COLUMNS, options=options
    )
    return records(df)


def test_compaction_respects_hour_range_and_target_file_size(spark, lake, fragmented):
    target_bytes = sum(
        Path(lake.bronze, name).stat().st_size
        for name in list_data_files(lake.bronze)[:3]
    )

    assert compaction.compact_bronze(
        spark, lake.bronze, Hours(NOON, NOON), target_bytes
    ) == {"hours": 1, "rows": 60}
    assert [
        partition_dir[-2:] for partition_dir in list_partition_dirs(lake.bronze)
    ] == ["12"] * 2 + ["13"] * 6
    assert compaction.compact_bronze(
        spark, lake.bronze, Hours(NOON, NOON), target_bytes
    ) == {"hours": 0, "rows": 0}
    assert_same_rows(records(read_bronze(spark, lake.bronze)), fragmented)


def test_interrupted_compaction_recovers_on_next_run(spark, lake, fragmented):
    with stopping_at(writers, "write_as_distributed"):
        compaction.compact_bronze(spark, lake.bronze)
    # Simulate an overwrite that had already started deleting the old files.
    Path(lake.bronze, list_data_files(lake.bronze)[0]).unlink()

    with pytest.raises(UnfinishedChangeError):
        read_bronze(spark, lake.bronze)
    compaction.compact_bronze(spark, lake.bronze)
    assert len(list_data_files(lake.bronze)) == 2
    assert_same_rows(records(read_bronze(spark, lake.bronze)), fragmented)


def test_compaction_aborts_without_changes_on_row_count_mismatch(
    spark, lake, fragmented, monkeypatch
):
    original_keep = JournalEntry.keep
    files_before = list_data_files(lake.bronze)
    monkeypatch.setattr(
        JournalEntry,
        "keep",
        lambda entry, df, name: original_keep(entry, df.limit(119), name),
    )
    with pytest.raises(compaction.RowCountError):
        compaction.compact_bronze(spark, lake.bronze)
    assert list_data_files(lake.bronze) == files_before


def test_export_overwrites_previous_export_but_never_a_table(spark, lake):
    first_batch = [span("a"), span("b", start=after_noon(1))]
    second_batch = [span("c")]
    for rows in (first_batch, second_batch):
        exports.export_jsonl(make_df(spark, rows), lake.path("export"))
    file_contents = (
        Path(lake.path("export"), name).read_text()
        for name in list_data_files(lake.path("export"))
    )
    assert [
        json.loads(line)["event_id"]
        for text in file_contents
        for line in text.splitlines()
    ] == ["c"]

    append_bronze(make_df(spark, first_batch), lake.bronze)
    with pytest.raises(ValueError, match="no export"):
        exports.export_jsonl(make_df(spark, second_batch), lake.bronze)


def test_shard_files_contain_full_spans_in_index_order(spark, lake):
    rows = [
        span(f"e{i}", "long" if i % 4 else f"t{i}", start=after_noon(-i))
        for i in range(80)
    ]
    path = lake.path("shards")
    index_df = exports.write_replay_shards(make_df(spark, rows), path, shards=2)

    actual = [
        row
        for name in list_data_files(path)
        for row in pq.ParquetFile(f"{path}/{name}").read().to_pylist()
    ]
    assert [row["event_id"] for row in actual] == [
        row[2] for row in values(index_df, "shard", "shard_seq", "event_id")
    ]
    assert all(row["span_name"] == row["event_id"] for row in actual)
