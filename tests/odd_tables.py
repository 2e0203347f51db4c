"""Generators for small input tables with a high rate of edge cases.

Values are drawn from small sets, so ties, duplicate keys, cycles and boundary values occur often.
All IDs, addresses, prompts and malformed bodies are synthetic.
"""

import base64
from datetime import UTC, datetime, timedelta, timezone
from random import Random

from tests.support import arrival_partition, body, make_request, span, text

AGENTS = (
    ["helper"] * 6
    + ["planner"] * 3
    + ["Helper", "helper ", "", "ops/night", "..", "50%=half", "助手"]
)
TENANTS = ["north", "north", "north", "south", None, "", "süd"]
USERS = [
    "ann@example.test",
    "0123456789abcdef",
    "0123456789ABCDEF",
    "0123456789abcdef\n",
    "",
    None,
]
KINDS = (
    ["llm_call"] * 6
    + ["tool_call"] * 3
    + ["agent_run"] * 2
    + ["conversation", "LLM_CALL", ""]
)
STATUSES = ["ok"] * 4 + ["error"] * 4 + ["timeout", "ERROR", " ok", None]
STEPS = ["plan", "plan", "plan", "reply", "a>b", "", None, "😀", "\uffff"]
MODELS = ["small", "small", "large", "free", "Small", "unlisted", "", None]
MESSAGES = [
    "Timeout: slow",
    "Timeout: down\nagain: yes",
    "no class",
    ": empty class",
    "Broken:tight",
    "",
    None,
]
PROMPTS = [
    "two words",
    "  \t",
    "no\u00a0break\u3000wide",
    'a "quote"\n\\ line\u2028end',
    "😀" * 501,
    "",
    None,
]
COUNTS = [
    0,
    1,
    7,
    7,
    40,
    950,
    4095,
    4096,
    10_000,
    10_001,
    -3,
    2**31 - 1,
    -(2**31),
    None,
]
VERSIONS = ["1.9.0", "1.10.0", "1.10.0-rc1", "01.9.0", "2.0", "v2.0.0", "", None]
INVALID_TIMESTAMPS = [
    "",
    "soon",
    "2026-05-31",
    "2026-02-30T10:00:00Z",
    "2026-05-31 10:00:00",
    "2026-05-31T24:00:00Z",
]
INVALID_PARTITION_HOURS = [
    (2026, 2, 30, 1),
    (2026, 5, 31, 24),
    (2026, 13, 1, 0),
    (2026, 5, 31, -1),
]

# The first 16 hex digits of the SHA-256 hashes of "ann" and "bo", who both have erasure requests.
ERASED_USERS = ["49915e0d7d4b402e", "3d099d0f13df9d0b"]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    spans = [
        row
        for trace_index in range(70)
        for row in _generate_trace(rng, f"trace-{trace_index}")
    ]
    bronze_rows = spans[60:] + _generate_duplicates(rng, spans[60:])
    tables = {
        "bronze_events": bronze_rows,
        "silver_conversations": [
            _generate_conversation(rng, f"trace-{i}") for i in range(55, 500)
        ],
        "ingest_requests": _generate_requests(rng, spans[:120]),
        "landing_lines": _generate_lines(rng, spans[:60]),
        "span_reviews": [
            _generate_review(rng, i, rng.choice(spans)) for i in range(300)
        ],
        "erasure_requests": [
            {
                "erasure_id": 100 - i,
                "user_id": user_id,
                "requested_at": datetime(2026, 6, 1, tzinfo=UTC),
            }
            for i, user_id in enumerate(
                ["ann", "ann", "bo", "Ann", " bo", "", None, "nobody", "zoë"]
            )
        ],
        "model_prices": [
            {"model": model, "input_usd_per_m": price, "output_usd_per_m": 4 * price}
            for model, price in {
                "small": 0.25,
                "large": 3.0,
                "free": 0.0,
                "unused": 1.0,
            }.items()
        ],
    }
    return tables | _generate_audit_tables(rng, tables["silver_conversations"])


def _generate_audit_tables(
    rng: Random, conversations: list[dict]
) -> dict[str, list[dict]]:
    """Generate the Silver and Gold audit inputs.

    Each Gold row is derived from one conversation, so it is only correct for single-conversation groups.
    """
    hourly_rows = []
    for row in rng.choices(conversations, k=300):
        hour = (row["processed_at"] - timedelta(hours=1)).replace(
            minute=0, microsecond=0
        )
        error_count = int(row["conversation_status"] == "error")
        user_count = int(row["user_id_hashed"] is not None)
        latency_columns = (
            "latency_p50_ms",
            "latency_p95_ms",
            "latency_p99_ms",
            "latency_p95_ms_day",
        )
        metrics = dict.fromkeys(latency_columns, row["conversation_duration_ms"]) | {
            "conversations": 1,
            "error_count": error_count,
            "error_rate_pct": 100 * error_count + rng.choice([0, 0, 0.01, 0.02]),
            "unique_users": user_count,
            "unique_users_sum_of_hourly": user_count,
            "avg_llm_calls_per_conversation": row["llm_call_count"],
        }
        hourly_rows.append(
            row | metrics | {"hour_bucket": hour, "day_bucket": hour.date()}
        )
    return {
        "audit_silver": conversations,
        "audit_gold_hourly": hourly_rows,
        "audit_gold_daily": hourly_rows[:150],
    }


def _spelled(rng: Random, timestamp: datetime) -> str:
    local_time = timestamp.astimezone(
        timezone(timedelta(minutes=rng.choice([330, -480, -30])))
    )
    valid_timestamps = [
        text(timestamp),
        local_time.isoformat(),
        timestamp.replace(tzinfo=None).isoformat(),
    ]
    return rng.choice(INVALID_TIMESTAMPS if rng.random() < 0.05 else valid_timestamps)


def _randomly_null(rng: Random, value: dict) -> dict | None:
    return value if rng.random() < 0.8 else None


def _generate_usage(rng: Random) -> dict | None:
    token_counts = {
        name: rng.choice(COUNTS)
        for name in ("input_tokens", "output_tokens", "total_tokens")
    }
    cost = rng.choice([0.0, 0.25, 2.0, -0.5, None])
    return _randomly_null(
        rng, token_counts | {"cost_usd": cost, "model": rng.choice(MODELS)}
    )


def _generate_trace(rng: Random, trace_id: str) -> list[dict]:
    base_time = datetime(2026, 5, 31, 22, tzinfo=UTC) + timedelta(
        minutes=rng.choice([0, 0, 55, 115, 120, 400, -2900])
    )
    span_count = rng.choice([1, 2, 4, 6, 9, 14, 24])
    topology = rng.choice(["flat", "flat", "chain", "tree", "tangle"])
    agent = rng.choice(AGENTS)
    tenant = rng.choice(TENANTS)
    rows = []
    for i in range(span_count):
        parent_by_topology = {
            "flat": 0,
            "chain": i - 1,
            "tree": i // 2,
            "tangle": rng.randrange(span_count + 1),
        }
        is_root = i == 0 and topology != "tangle"
        start = base_time + timedelta(
            seconds=rng.choice([0, 0, 0.5, 1, 2, 3, 4, 300, 1800, 3600, 3600.000001])
        )
        end = start + timedelta(
            seconds=rng.choice([0, 0.0009, 1, 1, 1, 2, 2, 4000, -1])
        )
        row = span(f"{trace_id}-{i}", trace_id) | {
            "span_id": f"s{i if rng.random() < 0.93 else rng.randrange(span_count)}",
            "parent_span_id": None if is_root else f"s{parent_by_topology[topology]}",
            "agent_name": agent if rng.random() < 0.7 else rng.choice(AGENTS),
            "agent_version": rng.choice(VERSIONS),
            "span_kind": (
                "conversation" if is_root and rng.random() < 0.9 else rng.choice(KINDS)
            ),
            "span_name": rng.choice(STEPS),
            "start_time": _spelled(rng, start),
            "end_time": _spelled(rng, end),
            "duration_ms": rng.choice([*COUNTS, 1000, 2000]),
            "status": rng.choice(STATUSES),
            "error_message": rng.choice(MESSAGES),
            "llm_usage": _generate_usage(rng),
            "input_payload": _randomly_null(
                rng, {name: rng.choice(PROMPTS) for name in ("system", "user_message")}
            ),
            "output_payload": _randomly_null(
                rng, {"response_preview": rng.choice(PROMPTS)}
            ),
            "user_id_hashed": rng.choice([*USERS, "ann", ERASED_USERS[0]]),
            "customer_id": tenant,
            "sdk_version": rng.choice(["0.1.0", "0.2.0", None]),
            "ingested_at": _spelled(rng, end),
            **arrival_partition(
                start
                + timedelta(
                    hours=rng.choice([0] * 9 + [1, 1, 2, 3, 24, 25, -1, -24 * 400])
                )
            ),
        }
        if rng.random() < 0.03:
            row |= dict(
                zip(arrival_partition(start), rng.choice(INVALID_PARTITION_HOURS))
            )
        if rng.random() < 0.08:
            row[
                rng.choice(
                    [
                        "event_id",
                        "trace_id",
                        "span_id",
                        "agent_name",
                        "span_kind",
                        "start_time",
                    ]
                )
            ] = None
        rows.append(row)
    return rows


def _generate_duplicates(rng: Random, spans: list[dict]) -> list[dict]:
    """Generate redelivered and corrected spans. Conflicting duplicates never tie on `ingested_at`."""
    duplicates = []
    for i in range(1, 160):
        original, other = rng.choice(spans), rng.choice(spans)
        duplicate = original | (
            {}
            if i % 3
            else {name: other[name] for name in ("year", "month", "day", "hour")}
        )
        if i % 2:
            changed_column = rng.choice(
                [
                    "trace_id",
                    "span_kind",
                    "status",
                    "llm_usage",
                    "agent_name",
                    "start_time",
                ]
            )
            ingested_at = datetime(
                2026, rng.choice([4, 7, 7]), 1, tzinfo=UTC
            ) + timedelta(seconds=i)
            duplicate |= {
                changed_column: other[changed_column],
                "ingested_at": text(ingested_at),
            }
        duplicates.append(duplicate)
    return duplicates


def _generate_conversation(rng: Random, trace_id: str) -> dict:
    day = rng.choice([1, 1, 1, 2, 3, 4, 8, 0, 22, 23])
    offset = timedelta(
        days=day - 1,
        hours=rng.choice([*range(8), 23]),
        minutes=rng.choice([0, 0, 30, 59]),
    )
    start = (
        datetime(2026, 5, 1, tzinfo=UTC)
        + offset
        + timedelta(microseconds=rng.choice([0, 0, 1]))
    )
    count_columns = (
        "llm_call_count",
        "total_tokens",
        "input_tokens",
        "output_tokens",
        "llm_error_count",
    )
    return {
        "trace_id": trace_id,
        "agent_name": rng.choice(AGENTS),
        "agent_version": rng.choice(VERSIONS),
        "user_id_hashed": rng.choice([*ERASED_USERS, *USERS]),
        "customer_id": rng.choice(TENANTS),
        "conversation_start": (
            _spelled(rng, start) if rng.random() < 0.99 else "1500-03-01T00:30:00Z"
        ),
        "conversation_duration_ms": rng.choice(COUNTS),
        "conversation_status": rng.choice(STATUSES),
        **{name: rng.choice([0, 1, 7, 950, -3, None]) for name in count_columns},
        "total_cost_usd": rng.choice([0.0, 0.25, 0.25, 2.0, 64.0, -0.5, None]),
        "llm_steps": rng.choice([None, rng.choices(STEPS, k=rng.randrange(5))]),
        "processed_at": start
        + timedelta(hours=rng.choice([1, 1, 1, 0, -1, 3, 24, 25])),
    }


def _generate_malformed_bodies(row: dict) -> list[str]:
    valid = body(row)
    field_overrides = [
        *({"trace_id": value} for value in (None, "", 7, ["t"])),
        *({"duration_ms": value} for value in ("12", "", 1.0, 2**31, True, {})),
        *(
            {"llm_usage": value}
            for value in (
                "",
                [],
                {},
                {"cost_usd": "1"},
                {"cost_usd": "NaN"},
                {"cost_usd": 1},
            )
        ),
        *({"llm_usage": {"cached_tokens": value}} for value in (3, "3", None)),
        *({"agent_name": value} for value in (12, True, None)),
        {
            "input_payload": {"tool_args": {"city": "Oslo"}},
            "deploy_zone": "west",
            "tags": ["a"],
            "Status": "ok",
        },
    ]
    return [
        *(
            "",
            "  ",
            "null",
            "7",
            "[]",
            "{}",
            "plain text",
            f"[{valid}]",
            valid[:-9],
            valid.replace('"', "'"),
        ),
        *(valid + suffix for suffix in (valid, " x", ",1", "]", " \t")),
        valid[:-1] + ",}",
        valid[:-1] + ', "extra": NaN}',
        valid.replace('"span_id"', '"Span_id"'),
        *(
            body(row, event_id=f"retyped-{i}", **fields)
            for i, fields in enumerate(field_overrides)
        ),
    ]


def _generate_requests(rng: Random, spans: list[dict]) -> list[dict]:
    bodies = [body(row) for row in spans + spans[:9]] + 2 * _generate_malformed_bodies(
        span("faulty")
    )
    payloads = [(payload, rng.choice([False, None])) for payload in [None, *bodies]]
    payloads += [
        (base64.b64encode(payload.encode()).decode(), True) for payload in bodies[::7]
    ]
    payloads += [(None, True), ("not base64!", True), (bodies[0], True), ("/w==", True)]
    noon = datetime(2026, 6, 1, 12, tzinfo=UTC)
    return [
        make_request(
            f"request-{i:03}",
            payload,
            noon + timedelta(hours=rng.choice([0, 11.5, 12, 20, 21])),
            encoded,
        )
        for i, (payload, encoded) in enumerate(payloads)
    ]


def _generate_lines(rng: Random, spans: list[dict]) -> list[dict]:
    paths = [
        "a/year=2026/month=05/day=31/hour=23/events-59.jsonl",
        "a/year=2026/month=06/day=01/hour=00/events-00.jsonl",
        "_night shift [1]/year=2026/month=6/day=1/hour=0/events-00.jsonl",
        "a/year=2026/month=June/day=01/hour=00/events-00.jsonl",
        "loose.jsonl",
    ]
    lines = [body(row) for row in spans + spans[:5]] + 2 * _generate_malformed_bodies(
        span("faulty")
    )
    return [
        {"file_path": rng.choice(paths), "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines, start=1)
    ]


def _generate_review(rng: Random, review_id: int, span_row: dict) -> dict:
    return {
        "review_id": review_id,
        "event_id": span_row["event_id"],
        "reviewed_at": datetime(2026, 6, rng.choice([2, 3]), tzinfo=UTC),
        "hallucinated": rng.choice([True, False, None]),
    }
