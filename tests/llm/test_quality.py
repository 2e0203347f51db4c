"""Tests for heuristic quality metrics and likelihood-ratio scoring."""

import math
import re
from collections import Counter

import pytest
import xxhash

from spanlake.llm import quality
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    DUPLICATE_ID_ROWS,
    make_documents,
    sort_rows,
    generate_text,
    split_words,
)

GOOD = [(doc_id, generate_text(doc_id)) for doc_id in range(100, 220)]
# Text deliberately corrupted with three kinds of symbol noise.
JUNK = [
    (300 + n, generate_text(300 + n).replace(" ", ["### ", " | ", "!! "][n % 3]))
    for n in range(15)
]


def reference_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def reference_buckets(text: str) -> list[int]:
    tokens = re.findall(r"\w+|[^\s\w]+", text)
    unigram_hashes = [xxhash.xxh64_intdigest(token, 42) for token in tokens]
    bigram_seeds = [
        xxhash.xxh64_intdigest(bytes(4), unigram_hash)
        for unigram_hash in unigram_hashes
    ]
    bigram_hashes = [
        *map(xxhash.xxh64_intdigest, tokens[1:], bigram_seeds),
        bigram_seeds[-1],
    ]
    return [value % 4096 for value in unigram_hashes + bigram_hashes]


def test_metrics_match_reference(spark):
    unique_words = [f"w{number}" for number in range(100)]
    boundary_texts = [
        "a\n\n \n \na\na\r\nb #*$%&|<>\na",
        " ".join(unique_words[:49]),
        " ".join(unique_words[:50]),
    ]
    boundary_texts += [
        " ".join(unique_words[:75] + unique_words[:25]),
        " ".join(unique_words[:74] + unique_words[:25]),
    ]
    rows = [*EDGE_CASE_ROWS, *DUPLICATE_ID_ROWS, *enumerate(boundary_texts, start=60)]
    docs = make_documents(spark, rows)
    model = quality.fit_quality(docs, make_documents(spark, []))
    scored_rows = model.judge(docs).collect()
    assert sort_rows(row[:7] for row in scored_rows) == sort_rows(
        (n, *reference_metrics(text)) for n, text in rows
    )
    assert all(row.score == 0 and row.kept != row.base_failed for row in scored_rows)
    assert sorted(
        row.doc_id for row in scored_rows if row.kept and row.doc_id in range(60, 65)
    ) == [62, 63]
    filtered_df = model.keep(docs)
    assert filtered_df.columns == docs.columns
    assert sort_rows(filtered_df.select("doc_id").collect()) == sort_rows(
        [row.doc_id] for row in scored_rows if row.kept
    )


def test_drops_low_quality_documents_and_keeps_unlabelled_prose(spark):
    docs = make_documents(spark, GOOD + JUNK)
    labels = [
        *((doc_id, 1) for doc_id, _ in GOOD[:40] + GOOD[:1]),
        (300, 0),
        (301, None),
        (None, 1),
    ]
    trusted_df = quality.filter_trusted_docs(
        docs, spark.createDataFrame(labels, "doc_id long, quality int")
    )
    model = quality.fit_quality(docs, trusted_df, buckets=4096)
    scored_by_id = {row.doc_id: row for row in model.judge(docs).collect()}
    assert model.keep(docs).count() == len(GOOD)
    assert {doc_id for doc_id, row in scored_by_id.items() if row.kept} == {
        doc_id for doc_id, _ in GOOD
    }
    assert (
        all(scored_by_id[doc_id].score < -0.25 for doc_id, _ in JUNK)
        and not scored_by_id[300].base_failed
    )

    raw_counts, target_counts = (
        Counter(n for _, text in rows for n in reference_buckets(text))
        for rows in (GOOD + JUNK, GOOD[:40])
    )
    scale = target_counts.total() / raw_counts.total()
    for doc_id, text in GOOD + JUNK:
        log_ratios = [
            math.log((target_counts[n] + 5) / (raw_counts[n] * scale + 5))
            for n in reference_buckets(text)
        ]
        assert scored_by_id[doc_id].score == pytest.approx(
            sum(log_ratios) / len(log_ratios), abs=1e-6
        )


def test_handles_empty_input_and_rejects_too_many_buckets(spark):
    empty_df = make_documents(spark, [])
    assert quality.fit_quality(empty_df, empty_df).judge(empty_df).isEmpty()
    with pytest.raises(ValueError, match="buckets"):
        quality.fit_quality(empty_df, empty_df, buckets=1 << 30)
