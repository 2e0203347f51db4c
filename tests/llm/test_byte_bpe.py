"""Tests for BPE merge replay against the `tiktoken` library, and for decoding token IDs to bytes."""

import sys
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from spanlake.llm import byte_bpe
from spanlake.llm.merge_replay import build_merge_table, replay_merges
from spanlake.llm.vocabularies import read_ranks, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    DUPLICATE_ID_ROWS,
    make_documents,
    sort_rows,
    needs_tokenizers,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def reference_bpe_encode(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    parts = [bytes([byte]) for byte in word]
    while pairs := [
        (ranks[a + b], index)
        for index, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        _, index = min(pairs)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return [ranks[part] for part in parts]


@settings(deadline=None, max_examples=400, database=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("ab", min_size=1, max_size=24), max_size=6),
)
def test_replay_matches_reference_bpe_for_any_rank_order(tokens, words):
    ranks = BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, start=256)
    }
    replayed = replay_merges(
        pa.array(words, pa.binary()),
        np.arange(256, dtype=np.int32),
        *build_merge_table(ranks),
    )
    assert replayed.to_pylist() == [
        reference_bpe_encode(word.encode(), ranks) for word in words
    ]


@needs_tokenizers
def test_encoding_matches_tiktoken_and_round_trips(spark):
    ranks = read_ranks(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    reference_tokenizer = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    chars = [
        chr(n)
        for n in range(sys.maxunicode)
        if unicodedata.category(chr(n)) not in ("Cs", "Cn", "Co", "Lo")
    ]
    unicode_text = "".join(f"a{char}1 {char}{char} " for char in chars)
    rows = [
        *EDGE_CASE_ROWS,
        *DUPLICATE_ID_ROWS,
        (98, "<|endoftext|>"),
        (99, unicode_text),
    ]
    expected = [
        (doc_id, reference_tokenizer.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]

    encoded = byte_bpe.encode(make_documents(spark, rows), ranks, round_trip=True)
    assert sort_rows(
        (doc_id, ids, bytes(data)) for doc_id, ids, data in encoded.collect()
    ) == sort_rows(expected)
    decoded = byte_bpe.decode(encoded, ranks).collect()
    assert sort_rows((doc_id, bytes(data)) for doc_id, data in decoded) == sort_rows(
        row[::2] for row in expected
    )


def test_unknown_and_null_ids_decode_to_the_replacement_character(spark):
    encoded = spark.createDataFrame(
        [(1, [104, 999, None, -1, 105]), (2, None), (None, [])],
        "doc_id long, ids array<int>",
    )
    decoded = {
        doc_id: bytes(data).decode()
        for doc_id, data in byte_bpe.decode(encoded, BYTE_RANKS).collect()
    }
    assert decoded == {1: "h���i", 2: "", None: ""}


def test_encode_handles_empty_input_and_rejects_incomplete_vocabulary(spark):
    assert byte_bpe.encode(make_documents(spark, []), BYTE_RANKS).isEmpty()
    assert byte_bpe.encode(
        make_documents(spark, [(1, None)]), BYTE_RANKS, round_trip=True
    ).collect() == [(1, [], b"")]
    with pytest.raises(ValueError, match="255 are missing"):
        byte_bpe.encode(make_documents(spark, []), {b"a": 0})
