"""Tests for splitting documents into pieces and bin packing them with linear grouping."""

import random
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spanlake.llm import packing
from spanlake.llm.packing_plan import (
    solve_configuration_lp,
    build_linear_groups,
    plan_packing,
    sequences_used,
)
from spanlake.llm.pieces import tokenize_and_split
from spanlake.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    DUPLICATE_ID_ROWS,
    make_documents,
    sort_rows,
    needs_tokenizers,
    generate_text,
)


def assert_gapless(placements: list[tuple[int, int, int]], capacity: int) -> int:
    """Assert (sequence, offset, length) placements are contiguous and within capacity; return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


def count_planned_sequences(
    lengths: list[int], capacity: int, groups: int, small_share: float
) -> int:
    plan = plan_packing(
        np.bincount(np.array(lengths, int), minlength=capacity + 1), groups, small_share
    )
    placements = {
        (entry.length, entry.first_rank + n): (
            entry.first_sequence + n // entry.per_sequence,
            entry.first_offset + n % entry.per_sequence * entry.length,
            entry.length,
        )
        for entry in plan
        for n in range(entry.end_rank - entry.first_rank)
    }
    assert placements.keys() == {
        (length, rank)
        for length, count in Counter(lengths).items()
        for rank in range(count)
    }
    assert assert_gapless(list(placements.values()), capacity) == sequences_used(plan)
    return sequences_used(plan)


@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(st.integers(1, 40), max_size=120),
    st.integers(1, 12),
    st.sampled_from([0, 0.1, 0.25, 0.5, 1]),
)
def test_plan_places_every_piece_exactly_once(lengths, groups, small_share):
    count_planned_sequences(lengths, 40, groups, small_share)


def test_groups_have_equal_cardinality():
    histogram = np.array([0, 9, 9, 1, 5, 0, 2, 7])
    assert [list(group) for group in build_linear_groups(histogram, 3, 3)] == [
        [(6, 2), (4, 1)],
        [(4, 3)],
        [(4, 1), (3, 1)],
    ]


def test_configuration_lp_is_optimal_where_best_fit_is_not():
    lengths = [52] * 60 + [27] * 60 + [26] * 60 + [22] * 60 + [23] * 60
    assert count_planned_sequences(lengths, 100, groups=5, small_share=0.1) == 90
    assert count_planned_sequences(lengths, 100, groups=5, small_share=1) > 100
    configurations, usage_counts = solve_configuration_lp(
        np.array([60, 40]), np.array([7, 7]), 100
    )
    assert [(row.tolist(), n) for row, n in zip(configurations, usage_counts) if n] == [
        ([1, 1], 7)
    ]


def test_plan_for_billions_of_pieces_is_compact_with_minimal_padding():
    lengths = np.random.default_rng(0).lognormal(6.3, 1, 200_000).astype(int) % 2048 + 1
    histogram = np.bincount(lengths, minlength=2049) * 50_000
    plan = plan_packing(histogram, 256, 0.25)
    assert len(plan) < 20_000
    assert sequences_used(plan) < 1.005 * (histogram @ np.arange(2049)) / 2048


@needs_tokenizers
@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_packed_sequences_contain_exactly_the_input_tokens(spark, name, by_word):
    sizes = random.Random(0).choices(range(1, 150), k=200)
    rows = [*EDGE_CASE_ROWS, *DUPLICATE_ID_ROWS, (99, "a<|endoftext|>b")]
    rows += [(100 + n, generate_text(n, size)) for n, size in enumerate(sizes)]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    expected = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(token_ids), 256)):
            piece = token_ids[start : start + 256]
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece),
                    zlib.crc32(struct.pack(f"<{len(piece)}I", *piece)),
                    piece,
                )
            )

    pieces_df = tokenize_and_split(
        make_documents(spark, rows), resolve_tokenizer_path(name), 256, 0, by_word
    )
    packed_df = packing.pack_pieces(pieces_df, 256, groups=16)
    packed_rows = packed_df.collect()
    assert sort_rows(row[:6] for row in packed_rows) == sort_rows(expected)
    num_sequences = assert_gapless(
        [(row.sequence_id, row.offset, row.length) for row in packed_rows], 256
    )
    assert num_sequences <= sum(row.length for row in packed_rows) / 256 + 5
    sequences_by_id = {
        row.sequence_id: row for row in packing.sequences(packed_df).collect()
    }
    for row in packed_rows:
        assert (
            sequences_by_id[row.sequence_id].ids[row.offset : row.offset + row.length]
            == row.ids
        )
        assert row.offset in sequences_by_id[row.sequence_id].boundaries


@needs_tokenizers
def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    path = resolve_tokenizer_path("word_bpe_49k.json")
    assert packing.pack_pieces(
        tokenize_and_split(make_documents(spark, []), path, 64, 0), 64
    ).isEmpty()
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        packing.pack_pieces(
            tokenize_and_split(
                make_documents(spark, [(1, generate_text(1))]), path, 64, 0
            ),
            8,
        )
