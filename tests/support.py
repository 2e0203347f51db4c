"""Helpers for building test tables and comparing results. All IDs, prompts and responses are synthetic."""

import json
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from operator import itemgetter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spanlake.schemas import ARRIVAL_COLUMNS, BRONZE, SPAN
from spanlake.sources.tables import INPUT_SCHEMAS

NOON = datetime(2026, 5, 20, 12, tzinfo=UTC)


def after_noon(hours: float = 0, minutes: float = 0, seconds: float = 0) -> datetime:
    """Return `NOON` plus the given offset."""
    return NOON + timedelta(hours=hours, minutes=minutes, seconds=seconds)


def text(timestamp: datetime) -> str:
    """Format a timestamp as the ISO 8601 UTC string that clients send."""
    return timestamp.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def arrival_partition(timestamp: datetime) -> dict:
    """Return the hourly Bronze partition values for a timestamp."""
    return dict(zip(ARRIVAL_COLUMNS, timestamp.timetuple()))


def span(
    event: str,
    trace: str = "t",
    kind: str = "llm_call",
    start: datetime = NOON,
    **fields,
) -> dict:
    """Build a valid Bronze row, ingested and partitioned at `start`. `fields` overrides the defaults."""
    defaults = {
        "event_id": event,
        "trace_id": trace,
        "span_id": event,
        "agent_name": "helper",
        "span_kind": kind,
        "span_name": event,
        "start_time": text(start),
        "ingested_at": text(start),
        "status": "ok",
    }
    return dict.fromkeys(SPAN.names) | defaults | arrival_partition(start) | fields


def root(trace: str, start: datetime = NOON, **fields) -> dict:
    """Build the root span of a trace."""
    return span(f"{trace}-root", trace, "conversation", start, **fields)


def make_usage(total_tokens: int, model: str | None = "small") -> dict:
    """Build an LLM usage struct priced at $0.001 per token."""
    token_counts = {
        "input_tokens": total_tokens - 1,
        "output_tokens": 1,
        "total_tokens": total_tokens,
    }
    return token_counts | {"cost_usd": total_tokens / 1000, "model": model}


def make_conversation(trace: str, start: datetime = NOON, **fields) -> dict:
    """Build a Silver conversation row."""
    defaults = {
        "trace_id": trace,
        "agent_name": "helper",
        "conversation_start": text(start),
        "conversation_status": "ok",
        "conversation_duration_ms": 100,
        "processed_at": start,
    }
    return defaults | fields


def body(row: dict, **fields) -> str:
    """Serialize a Bronze row as a JSON request body."""
    return json.dumps({name: row[name] for name in SPAN.names} | fields)


def make_request(
    name: str,
    payload: str | None,
    received_at: datetime = NOON,
    encoded: bool | None = False,
) -> dict:
    """Build an ingest request row."""
    return {
        "request_id": name,
        "received_at": received_at,
        "body": payload,
        "is_base64_encoded": encoded,
    }


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = BRONZE
) -> DataFrame:
    """Create a DataFrame from rows, filling missing fields with null."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write the input tables to `folder` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def records(df: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect column values, sorted with nulls first. Multiple columns are returned as tuples."""
    sorted_rows = sorted(
        (tuple(row.values()) for row in records(df.select(*columns))),
        key=_nulls_first_key,
    )
    return sorted_rows if len(columns) > 1 else [value for (value,) in sorted_rows]


def _nulls_first_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def list_data_files(table_path: str) -> list[str]:
    """List the relative paths of a table's data files, excluding those hidden from readers."""
    paths = (path.relative_to(table_path) for path in Path(table_path).rglob("part-*"))
    return sorted(
        str(path) for path in paths if not path.parts[0].startswith(("_", "."))
    )


def corrupt_files(table_path: str, path_substring: str) -> None:
    """Corrupt the data files whose path contains `path_substring`, so that a job fails if it reads one."""
    names = [name for name in list_data_files(table_path) if path_substring in name]
    assert names
    for name in names:
        Path(table_path, name).write_text("not Parquet")


def dump_parquet_rows(folder: str) -> str:
    """Dump the rows of all Parquet part files under `folder` to a string, including hidden and staged files."""
    return repr(
        [
            pq.ParquetFile(path).read().to_pylist()
            for path in Path(folder).rglob("part-*.parquet")
        ]
    )


@contextmanager
def stopping_at(
    owner: object, name: str, call: int = 1, finish_call: bool = False
) -> Iterator[None]:
    """Inject a failure into the `call`-th call of a function and assert that the block raises it.

    If `finish_call` is set, that call completes before the failure is raised.
    """
    original, calls = getattr(owner, name), []

    def inject_failure(*args, **kwargs):
        calls.append(name)
        if len(calls) != call:
            return original(*args, **kwargs)
        if finish_call:
            original(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, name, inject_failure)
        yield


def run_sql(data_dir: str, query: str) -> list[dict]:
    """Run a DuckDB query against the input tables in `data_dir` and return the rows."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = conn.sql(query)
        return [
            dict(zip(result.columns, map(_to_utc, row))) for row in result.fetchall()
        ]


def _to_utc(value):
    return (
        value.replace(tzinfo=value.tzinfo or UTC).astimezone(UTC)
        if isinstance(value, datetime)
        else value
    )


def index_by_key(rows: list[dict], *key_columns: str) -> dict:
    """Index rows by a key, which must be unique. Composite keys are represented as tuples."""
    rows_by_key = {itemgetter(*key_columns)(row): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def select_columns(rows: list[dict], *columns: str) -> list[dict]:
    """Select the given columns from each row."""
    return [{name: row[name] for name in columns} for row in rows]


def assert_same_rows(actual_rows: list[dict], expected_rows: list[dict]) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    assert len(actual_rows) == len(expected_rows)
    for actual, expected in zip(_sort_rows(actual_rows), _sort_rows(expected_rows)):
        assert list(actual) == list(expected)
        diff = {
            col: (actual[col], expected[col])
            for col in actual
            if not _values_equal(actual[col], expected[col])
        }
        assert not diff, f"{diff} in {actual}"


def _sort_rows(rows: list[dict]) -> list[dict]:
    def sort_key(row: dict) -> tuple:
        non_float_values = [
            repr(value) for value in row.values() if not isinstance(value, float)
        ]
        return non_float_values, [
            round(value, 6) for value in row.values() if isinstance(value, float)
        ]

    return sorted(
        ({name: _to_utc(value) for name, value in row.items()} for row in rows),
        key=sort_key,
    )


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
