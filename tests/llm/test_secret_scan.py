"""Tests for password guess-cost estimation and secret detection. All credentials in this file are fake."""

from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spanlake.llm import guess_cost as costs
from spanlake.llm import secret_scan, word_counts
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    DUPLICATE_ID_ROWS,
    make_documents,
    sort_rows,
)

WORD_COSTS = costs.build_word_costs(["horse", "battery", "correct"])
HEX = "0123456789abcdef01234567"
ACCESS_KEY = "AKIA" + "X" * 16


def find_secrets(text: str) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end])
        for kind, start, end, _ in secret_scan.find_secret_spans(text, WORD_COSTS, 8.0)
    ]


def test_segments_password_by_pattern():
    password = "B@ttery24.12.1987zxcvbnm#k9hahahahahalmnopq"
    assert [
        (segment.pattern, password[segment.start : segment.end])
        for segment in costs.cheapest_segments(password, WORD_COSTS)
    ] == [
        ("word", "B@ttery"),
        ("date", "24.12.1987"),
        ("keyboard walk", "zxcvbnm"),
        ("brute force", "#k9"),
        ("repeat", "hahahahaha"),
        ("sequence", "lmnopq"),
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(["horse", "pass", "word", "1999", "qwe", "ab", "a", "#"]),
        max_size=3,
    ).map("".join)
)
def test_guess_cost_is_minimum_over_all_segmentations(password):
    repeats = costs._match_repeats(password, WORD_COSTS)

    def iter_segmentation_costs(start: int):
        if start == len(password):
            yield 0.0
            return
        matches = (
            *costs._match_dictionary_words(password, start, WORD_COSTS),
            *costs._match_dates(password, start),
            *costs._match_sequences(password, start),
        )
        for _, _, end, cost in (
            ("", start, start + 1, 1.0),
            *matches,
            *repeats.get(start, ()),
        ):
            yield from (
                cost + suffix_cost for suffix_cost in iter_segmentation_costs(end)
            )

    assert costs.estimate_guess_cost(password, WORD_COSTS) == pytest.approx(
        min(iter_segmentation_costs(0))
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('PASSWORD\' = "abcdef"', [("assign", "abcdef")]),
        ("token=abcde token\t=abcdef toKen=abcdef", []),
        ("token=token:abcdef", []),
        (f"apikey: {HEX}", [("assign", HEX), ("hex", HEX)]),
        (f"g{HEX[1:]} {ACCESS_KEY[:-1]} {HEX.upper()}", []),
        (
            f"secret={ACCESS_KEY}9x",
            [("assign", f"{ACCESS_KEY}9x"), ("access", f"{ACCESS_KEY}9")],
        ),
    ],
)
def test_base_rules_handle_edge_cases(text, expected):
    assert find_secrets(text) == expected


@pytest.mark.parametrize(
    "context",
    [
        "pwd: {}",
        "My password is {}.",
        "Passwort => '{}'",
        "db://admin:{}@host/x",
        "run --password {} now",
        "passwd={}",
    ],
)
def test_flags_only_hard_to_guess_values_as_passwords(context):
    assert find_secrets(context.format("k#7Vq!x2Rz")) == [("password", "k#7Vq!x2Rz")]
    for non_secret in (
        "horse!",
        "************",
        "<your-value>",
        "${DB_PASSWORD}",
        "$DB_PASSWORD",
    ):
        assert find_secrets(context.format(non_secret)) == []


def test_password_span_extends_past_base_rule_match_and_requires_context():
    assert find_secrets("password=Vq7xk2Rz!m#9") == [
        ("assign", "Vq7xk2Rz"),
        ("password", "Vq7xk2Rz!m#9"),
    ]
    assert (
        find_secrets(
            "It says k#7Vq!x2Rz. The password is correct, the token is required."
        )
        == []
    )


def test_builds_dictionary_from_corpus(spark):
    docs = make_documents(
        spark,
        [
            (1, "Zyxqvlorpt zyxqvlorpt rare 12 a"),
            (2, "the token is zyxqvlorpt"),
            (3, None),
        ],
    )
    assert secret_scan.find_common_words(docs) == [
        "zyxqvlorpt",
        "is",
        "rare",
        "the",
        "token",
    ]
    assert secret_scan.find_common_words(docs, min_share=0.2) == ["zyxqvlorpt"]
    assert secret_scan.find_secrets(docs).filter("size(spans) > 0").count() == 1
    assert (
        secret_scan.find_secrets(docs, ["zyxqvlorpt"])
        .filter("size(spans) > 0")
        .isEmpty()
    )


def test_values_and_repeated_units_are_segmented_only_once(monkeypatch):
    calls = []
    original_cheapest_segments = costs.cheapest_segments
    monkeypatch.setattr(
        costs,
        "cheapest_segments",
        lambda *args: calls.append(args[0]) or original_cheapest_segments(*args),
    )
    text = f"pwd={('z' * 32 + '#') * 5} "
    assert len(find_secrets(text)) == 1 and len(calls) == len(set(calls))

    calls.clear()
    assert len(secret_scan.find_secret_spans(text * 3, WORD_COSTS, 8.0, known={})) == 3
    assert len(calls) == len(set(calls))


@pytest.mark.parametrize(("held", "rows_per_word"), [(1000, 1), (1, 5)])
def test_task_preaggregates_word_counts_up_to_buffer_limit(
    monkeypatch, held, rows_per_word
):
    monkeypatch.setattr(word_counts, "_HELD_WORDS", held)
    batches = [
        ["a", "a\0", "\0", "a", "abcdefgh", "😀😀"],
        [],
        ["abcdefghi", "abcdefgé", "abcdefghi"],
    ] * 5
    tables = word_counts._aggregate_word_counts(
        pa.array(batch, pa.string()) for batch in batches
    )
    rows = [
        Counter({row["word"]: row["count"]})
        for table in tables
        for row in table.to_pylist()
    ]
    expected = Counter(word for batch in batches for word in batch)
    assert sum(rows, Counter()) == expected and len(rows) == rows_per_word * len(
        expected
    )


def test_spans_use_code_point_offsets_and_redaction_preserves_other_content(spark):
    redactions = {
        f"😀 token={HEX} and {ACCESS_KEY}": "😀 token=<SECRET> and <SECRET>",
        f"{HEX} password=Vq7xk2Rz!m#9 é": "<SECRET> password=<SECRET> é",
        f"{LONG_TEXT} pwd={'k#7Vq!x2Rz5%tB8&w' * 500} end": f"{LONG_TEXT} pwd=<SECRET> end",
    }
    rows = [*EDGE_CASE_ROWS, *DUPLICATE_ID_ROWS, *enumerate(redactions, start=70)]
    docs = make_documents(spark, rows).withColumn("n_chars", F.lit(-1))
    span_rows = secret_scan.find_secrets(docs).collect()
    assert len(span_rows) == len(rows) and sorted(
        row.doc_id for row in span_rows if row.spans
    ) == [70, 71, 72]
    assert [span[:3] for span in dict(span_rows)[70]] == [
        ("assign", 8, 32),
        ("hex", 8, 32),
        ("access", 37, 57),
    ]

    redacted_df = secret_scan.redact_secrets(docs)
    assert redacted_df.dtypes == docs.dtypes
    expected = [
        (
            (n, redactions[text], len(redactions[text]))
            if text in redactions
            else (n, text, -1)
        )
        for n, text in rows
    ]
    assert sort_rows(
        redacted_df.select("doc_id", "text", "n_chars").collect()
    ) == sort_rows(expected)
    assert secret_scan.redact_secrets(make_documents(spark, [])).isEmpty()
