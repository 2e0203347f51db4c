"""End-to-end tests for the CLI. The user ID is synthetic."""

import hashlib
import json

import pytest

from spanlake import cli
from spanlake.catalog import QUERIES
from spanlake.schemas import ERASURE_REQUEST, REQUEST
from tests.support import (
    after_noon,
    body,
    list_data_files,
    make_df,
    make_request,
    root,
    span,
    make_usage,
    values,
)


@pytest.fixture
def spanlake(spark, lake, capsys):
    """Provide a function that runs a CLI command against the test lake and returns its stdout."""

    def run_command(*args: str) -> str:
        cli.execute(spark, cli.parse_args([*args, "--lake", lake.root]))
        return capsys.readouterr().out

    return run_command


def test_end_to_end_ingestion_reporting_erasure_and_retention(
    spark, lake, tmp_path, spanlake
):
    user_hash = hashlib.sha256(b"ann").hexdigest()[:16]
    requests = [
        make_request(
            "1",
            body(span("call", start=after_noon(-1), llm_usage=make_usage(42))),
            after_noon(-1),
        ),
        make_request("2", body(root("t"), region="west")),
        make_request("3", body(root("u", user_id_hashed=user_hash))),
    ]
    make_df(spark, requests, REQUEST).write.parquet(f"{tmp_path}/requests")
    make_df(
        spark, [{"erasure_id": 1, "user_id": "ann"}], ERASURE_REQUEST
    ).write.parquet(f"{tmp_path}/erasures")

    spanlake(
        "ingest",
        "--requests",
        f"{tmp_path}/requests",
        "--checkpoint",
        f"{tmp_path}/ingest",
        "--catch-up",
    )
    assert "region" in spanlake("drift", "--requests", f"{tmp_path}/requests")
    assert (
        json.loads(spanlake("replay", "--requests", f"{tmp_path}/requests"))[
            "already_present"
        ]
        == 3
    )
    assert (
        json.loads(spanlake("silver", "--hour", "2026-05-20T12", "--mode", "lookback"))[
            "stored"
        ]
        == 2
    )
    assert (
        json.loads(
            spanlake("gold", "--hour", "2026-05-20T00", "--until", "2026-05-20T23")
        )["daily"]["stored"]
        == 1
    )
    assert "|42 " in spanlake("sql", "SELECT total_tokens FROM gold_daily_summary")

    spanlake("query", "silver_agent_summary", "--output", f"{tmp_path}/summary")
    assert values(
        spark.read.parquet(f"{tmp_path}/summary"), "conversations", "tokens_sum"
    ) == [(2, 42)]
    spanlake("live", "figures", "--checkpoint", f"{tmp_path}/figures", "--catch-up")
    assert values(spark.read.parquet(lake.path("live_figures")), "roots", "tokens") == [
        (0, 42),
        (2, 0),
    ]
    spanlake("export", "--to", f"{tmp_path}/export")
    assert len(list_data_files(f"{tmp_path}/export")) == 2

    spanlake("erase", "--requests", f"{tmp_path}/erasures")
    assert values(lake.daily.read(), "conversations") == [1]
    assert json.loads(spanlake("compact")) == {"hours": 0, "rows": 0}
    assert json.loads(spanlake("audit", "--to", f"{tmp_path}/findings")) == {}
    expired_args = "--expired", f"{tmp_path}/expired"
    retention_output = spanlake(
        "retention",
        "--cold",
        f"{tmp_path}/cold",
        *expired_args,
        "--as-of",
        "2026-07-01",
    )
    assert json.loads(retention_output) == {"events": {"cold": 3}}
    spanlake("erase", "--requests", f"{tmp_path}/erasures", "--from-bronze")
    assert "|2 " in spanlake("sql", "SELECT count(*) FROM bronze_events")
    backfill_counts = json.loads(spanlake("silver", "--hour", "2026-05-20T12"))
    assert (
        backfill_counts["loaded_hot"],
        backfill_counts["loaded_cold"],
        backfill_counts["stored"],
    ) == (0, 1, 1)
    spanlake("retention", *expired_args, "--as-of", "2027-07-01")
    assert not list_data_files(lake.bronze) and not list_data_files(lake.cold)
    assert spark.read.parquet(expired_args[1]).count() == 2


def test_persisted_schema_change_applies_to_ingest_tail_redrive_and_sql(
    spark, lake, tmp_path, spanlake
):
    def ingest(name: str, **fields) -> None:
        requests_df = make_df(
            spark,
            [make_request(name, body(root(name), region="west", **fields))],
            REQUEST,
        )
        requests_df.write.mode("append").parquet(f"{tmp_path}/requests")
        spanlake(
            "ingest",
            "--requests",
            f"{tmp_path}/requests",
            "--checkpoint",
            f"{tmp_path}/ingest",
            "--catch-up",
        )

    ingest("a", duration_ms=1)
    ingest("b", duration_ms=2.5)
    assert (
        json.loads(spanlake("schema", "duration_ms=double", "region=string"))["version"]
        == 2
    )
    ingest("c", duration_ms=1e12)
    (partition_dir := tmp_path / "files/year=2026/month=05/day=20/hour=12").mkdir(
        parents=True
    )
    (partition_dir / "events-00.jsonl").write_text(
        body(root("d"), region="east") + "\n"
    )
    spanlake(
        "tail",
        "--files",
        f"{tmp_path}/files",
        "--checkpoint",
        f"{tmp_path}/tail",
        "--catch-up",
    )
    assert [json.loads(spanlake("redrive")) for _ in range(2)] == [
        {"redriven": 1},
        {"redriven": 0},
    ]
    assert json.loads(spanlake("compact")) == {"hours": 1, "rows": 4}

    spanlake(
        "sql",
        "SELECT trace_id, duration_ms, region FROM bronze_events",
        "--output",
        f"{tmp_path}/rows",
    )
    df = spark.read.parquet(f"{tmp_path}/rows")
    assert values(df, *df.columns) == [
        ("a", 1, None),
        ("b", 2.5, "west"),
        ("c", 1e12, "west"),
        ("d", None, "east"),
    ]
    spanlake("silver")
    assert values(lake.silver.read(), "conversation_duration_ms") == [None, None, 1, 3]


def test_list_command_prints_every_query(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


@pytest.mark.parametrize("start", [[], ["--hour", "2026-05-20T13"]])
def test_rejects_range_with_missing_start_or_start_after_end(start):
    with pytest.raises(SystemExit):
        cli.parse_args(
            ["gold", "--lake", "anywhere", *start, "--until", "2026-05-20T12"]
        )


def test_nonexistent_path_is_not_treated_as_empty_table(tmp_path, spanlake):
    with pytest.raises(SystemExit, match="no table"):
        spanlake("erase", "--silver", f"{tmp_path}/slver", "--requests", "anywhere")
