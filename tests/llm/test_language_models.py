"""Tests for the context-mixing language model and the unigram baseline."""

import math
import pickle
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from spanlake.llm import bit_mixing, context_mixing, word_counts
from spanlake.llm.batches import lengths_to_offsets
from spanlake.llm.context_mixing import fit_context_mixing, encode_nibbles
from spanlake.llm.context_table import ContextTable, Tally, hash_to_bucket
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    DUPLICATE_ID_ROWS,
    make_documents,
    sort_rows,
    generate_text,
    split_words,
)

TRAINING_ROWS = [(doc_id, generate_text(100 + doc_id, 300)) for doc_id in range(150)]
# Synthetic texts covering one-, two- and three-nibble codewords, long and short words, a NUL byte and empty input.
MIXED_TEXTS = [
    generate_text(7, 200),
    "",
    "中文한文 1234567890 a\0b " * 5,
    generate_text(7, 200)[::-1],
    "x" * 300,
    generate_text(7, 200),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_context_mixing(make_documents(spark, [*TRAINING_ROWS, (None, None)]))


@pytest.fixture
def looked_up(monkeypatch) -> list[int]:
    """Record every key looked up in any `ContextTable`."""
    recorded_keys = []
    original_find = ContextTable._find

    def spy_find(table, keys):
        recorded_keys.extend(keys.tolist())
        return original_find(table, keys)

    monkeypatch.setattr(ContextTable, "_find", spy_find)
    return recorded_keys


def nibbles_of(model, text: bytes) -> bytes:
    return b"".join(model.code[byte] for byte in b" " * bit_mixing.HISTORY + text)


def build_contexts(model, nibbles: bytes) -> bit_mixing.Contexts:
    codeword_to_byte = {codeword: byte for byte, codeword in enumerate(model.code)}
    decoded = [
        codeword_to_byte[codeword]
        for codeword in re.findall(b"|".join(map(re.escape, model.code)), nibbles)
    ]
    return bit_mixing.Contexts(
        np.frombuffer(nibbles, np.uint8), np.array(decoded, np.uint8)
    )


def nibble_code_lengths(model, *streams: bytes) -> np.ndarray:
    code_lengths = (
        bit_mixing.compute_code_lengths(
            build_contexts(model, stream),
            lengths_to_offsets([len(stream)]),
            [model.common],
        )
        for stream in streams
    )
    return np.concatenate(list(code_lengths))


def text_code_lengths(model, text: bytes) -> np.ndarray:
    return nibble_code_lengths(model, nibbles_of(model, text))


def batched_code_lengths(model, texts: list[str]) -> np.ndarray:
    padded_bytes, offsets = context_mixing._to_padded_bytes(pa.array(texts))
    stream, nibble_offsets = encode_nibbles(padded_bytes, offsets, model.code)
    return bit_mixing.compute_code_lengths(
        bit_mixing.Contexts(stream, padded_bytes), nibble_offsets, [model.common]
    )


def reference_cells(model, text: str) -> list[int]:
    stream = nibbles_of(model, f"{' '.join(split_words(text, lower=True))}\n".encode())
    keys, _ = build_contexts(model, stream).keys(
        np.arange(bit_mixing.HISTORY, len(stream))
    )
    return [
        key | nibble & 15
        for row in keys.tolist()
        for key, nibble in zip(row, stream[bit_mixing.HISTORY :])
    ]


def test_code_is_prefix_free_and_frequent_bytes_have_short_codewords(model):
    assert (
        sum(
            codeword.startswith(prefix)
            for prefix in model.code
            for codeword in model.code
        )
        == 256
    )
    assert [len(model.code[ord(char)]) for char in " a~"] == [1, 1, 3]
    stream, offsets = encode_nibbles(
        np.arange(256, dtype=np.uint8), np.array([0, 256]), model.code
    )
    assert stream.tobytes() == b"".join(model.code) and list(offsets) == [
        0,
        len(stream),
    ]


@pytest.mark.parametrize("common_share", [2.0**-21, 0.002])
def test_unigram_scores_match_reference(spark, monkeypatch, common_share):
    monkeypatch.setattr(word_counts, "_COMMON_SHARE", common_share)
    rows = EDGE_CASE_ROWS + DUPLICATE_ID_ROWS
    training_rows = TRAINING_ROWS[:20] + EDGE_CASE_ROWS[:8]
    counts = Counter(
        token
        for _, text in training_rows
        for token in [*split_words(text, lower=True), None]
    )
    total = counts.total()

    def reference_row(doc_id, text):
        tokens = [*split_words(text, lower=True), None]
        score = math.fsum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        return (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            round(score, 4),
        )

    scored_df = word_counts.compute_unigram_scores(
        make_documents(spark, rows), make_documents(spark, training_rows)
    ).drop("text_hash")
    rounded_rows = (
        (*fields, round(score, 4)) for *fields, score in scored_df.collect()
    )
    assert sort_rows(rounded_rows) == sort_rows(
        reference_row(*row) for row in set(rows)
    )


def test_context_table_matches_counts_over_all_training_bytes(model):
    counts = defaultdict(lambda: [0] * 16)
    for _, text in [*TRAINING_ROWS, (None, None)]:
        normalized_text = " ".join(split_words(text, lower=True)) + "\n"
        stream = np.frombuffer(nibbles_of(model, normalized_text.encode()), np.uint8)
        for keys in (
            build_contexts(model, stream.tobytes())
            .keys(np.arange(bit_mixing.HISTORY, len(stream)))[0]
            .tolist()
        ):
            for key, nibble in zip(keys, stream[bit_mixing.HISTORY :].tolist()):
                counts[key][nibble & 15] += 1
    stored = [
        model.common.look_up(np.array(list(counts), np.uint64), half)[0]
        for half in (0, 1)
    ]
    assert len(model.common) == len(counts) and model.rare is None
    assert np.array_equal(
        np.column_stack(stored),
        bit_mixing.counts_to_predictions(np.array(list(counts.values()))),
    )


def test_large_unrelated_corpus_does_not_change_score(spark):
    # Random letters produce many distinct contexts, while the same bytes in sorted order produce few.
    noise = random.Random(1).choices("abcdefghij", k=600_000)
    probe = "".join(random.Random(2).choices("xyz", k=3000))

    def compute_interior_bits(unrelated_text: str) -> float:
        fitted_model = fit_context_mixing(
            make_documents(spark, [(1, probe), (2, unrelated_text)])
        )
        scored_df = fitted_model.score(
            make_documents(spark, [(1, probe), (2, probe[:12] + probe[-12:])])
        ).orderBy("doc_id")
        total_bits, boundary_bits = (
            row.score / -math.log10(2) for row in scored_df.collect()
        )
        return total_bits - boundary_bits

    few_contexts_bits, many_contexts_bits = (
        compute_interior_bits("a" * 8 + "".join(letters))
        for letters in (sorted(noise), noise)
    )
    assert many_contexts_bits == pytest.approx(few_contexts_bits, rel=1e-6)


def test_contexts_span_whole_bytes_with_three_nibble_codewords(spark):
    # In this synthetic data, only a word's first character (four to six bytes back) predicts its last character.
    filler = "abcdefghijklmnopqrstuvwxyz.,;:!?" * 1000
    fitted_model = fit_context_mixing(
        make_documents(spark, [(1, filler), (2, "中文1 한文2 " * 100)])
    )
    assert {len(fitted_model.code[byte]) for byte in "中한文12".encode()} == {3}
    seen, swapped = (
        fitted_model.score(
            make_documents(spark, [(1, "中文1 한文2"), (2, "中文2 한文1")])
        )
        .orderBy("doc_id")
        .collect()
    )
    assert seen.score > swapped.score
    assert text_code_lengths(fitted_model, "中文1".encode()) + 2 < text_code_lengths(
        fitted_model, "中文2".encode()
    )


@pytest.mark.parametrize("bound", [0, 2000])
def test_contexts_over_broadcast_limit_are_joined_without_changing_scores(
    spark, model, bound
):
    bounded_model = fit_context_mixing(
        make_documents(spark, [*TRAINING_ROWS, (None, None)]), broadcast_contexts=bound
    )
    assert len(bounded_model.common) <= bound and len(
        bounded_model.common
    ) + bounded_model.rare.count() == len(model.common)

    docs = make_documents(spark, EDGE_CASE_ROWS + DUPLICATE_ID_ROWS)
    joined_rows, broadcast_rows = (
        sort_rows(fitted_model.score(docs).collect())
        for fitted_model in (bounded_model, model)
    )
    assert [row[:2] for row in joined_rows] == [row[:2] for row in broadcast_rows]
    assert [row[2] for row in joined_rows] == pytest.approx(
        [row[2] for row in broadcast_rows], rel=1e-5
    )


@pytest.mark.parametrize("size", [0, 1, 5000])
def test_pickled_table_keeps_all_contexts_with_highest_priority_in_primary_slot(size):
    rows = np.random.default_rng(1).integers(1, 2**64, (size + 100, 3), np.uint64)
    entries = rows[:size]
    priority = np.arange(size) % 200
    table = pickle.loads(
        pickle.dumps(ContextTable(entries, priority), pickle.HIGHEST_PROTOCOL)
    )
    for half in (0, 1):
        values, missing_indices = table.look_up(rows[:, 0], half)
        assert values.tolist() == [*entries[:, 1 + half].tolist(), *[0] * 100]
        assert (
            missing_indices.tolist()
            == table.unknown(rows[:, 0]).tolist()
            == list(range(size, size + 100))
        )

    buckets = hash_to_bucket(entries[:, 0], size)
    max_priority = np.zeros(size, np.int64)
    np.maximum.at(max_priority, buckets, priority)
    in_primary_slot = table._entries[buckets, 0] == entries[:, 0]
    assert sorted(buckets[in_primary_slot]) == sorted(set(buckets))
    assert np.array_equal(
        priority[in_primary_slot], max_priority[buckets[in_primary_slot]]
    )


def test_flushing_partial_counts_early_preserves_totals(model, monkeypatch):
    def count_contexts() -> tuple[int, Counter]:
        streams = (
            context_mixing._build_contexts(pa.array([text]), model.code)
            for _, text in TRAINING_ROWS[:10]
        )
        partial_counts = [
            Counter(dict(zip(*batch)))
            for batch in context_mixing._iter_context_counts(streams)
        ]
        return len(partial_counts), sum(partial_counts, Counter())

    num_default_batches, default_totals = count_contexts()
    monkeypatch.setattr(context_mixing, "_TALLY_CELLS", 2000)
    num_flushed_batches, flushed_totals = count_contexts()
    assert (
        num_flushed_batches > num_default_batches and flushed_totals == default_totals
    )


def test_byte_level_counts_expand_to_reference_nibble_counts(model, monkeypatch):
    monkeypatch.setattr(context_mixing, "_STEP", 7)
    highest_order_counts = context_mixing._iter_context_counts(
        [context_mixing._build_contexts(pa.array(MIXED_TEXTS), model.code)]
    )
    parts = (
        part
        for batch in highest_order_counts
        for part in context_mixing._add_lower_order_counts(*batch)
    )
    totals = sum(
        (
            Counter(dict(zip(cells.tolist(), counts.tolist())))
            for cells, counts in parts
        ),
        Counter(),
    )
    assert totals == Counter(
        cell for text in MIXED_TEXTS for cell in reference_cells(model, text)
    )


@pytest.mark.parametrize("width", [1, 2**61 - 1, 2**61, 2**63 - 1])
def test_tally_sums_counts_for_any_key_range(width):
    low, high = 2**63, 2**63 + width
    cells, counts = (
        Tally()
        .add(np.array([high, low, high, low, high], np.uint64), np.arange(1, 6))
        .summed()
    )
    assert (cells.tolist(), counts.tolist()) == ([low, high], [6, 9])


@pytest.mark.parametrize("least_seen", [1, 2, 3, 6, 1000])
def test_missing_keys_are_exactly_the_contexts_absent_from_common_table(
    model, least_seen
):
    required_keys = [
        [cell & ~15 for cell in reference_cells(model, text)] for text in MIXED_TEXTS
    ]
    common_keys = {
        key
        for key, count in sum(map(Counter, required_keys), Counter()).items()
        if count >= least_seen
    }
    table = ContextTable(
        np.array([(key, 0, 0) for key in common_keys], np.uint64).reshape(-1, 3)
    )
    missing_keys = context_mixing._find_missing_keys(
        *context_mixing._build_contexts(pa.array(MIXED_TEXTS), model.code), table
    )
    unsigned_keys = [
        sorted(key % 2**64 for key in keys) for keys in missing_keys.to_pylist()
    ]
    assert unsigned_keys == [sorted(set(keys) - common_keys) for keys in required_keys]


def test_known_byte_needs_at_most_two_lookups_regardless_of_codeword_length(
    model, looked_up
):
    text = "中文한文" * 50
    table = ContextTable(
        np.array(
            list({(cell & ~15, 0, 0) for cell in reference_cells(model, text)}),
            np.uint64,
        )
    )
    missing_keys = context_mixing._find_missing_keys(
        *context_mixing._build_contexts(pa.array([text]), model.code), table
    )
    assert missing_keys.to_pylist() == [[]]
    assert len(looked_up) <= 2 * len(f"{text}\n".encode())


def test_lookups_are_deduplicated_within_a_batch(model, looked_up):
    small_batch_bits = batched_code_lengths(model, [generate_text(7, 100)] * 2)
    small_batch_lookups = len(looked_up)
    looked_up.clear()
    assert batched_code_lengths(model, [generate_text(7, 100)] * 20) == pytest.approx(
        [small_batch_bits[0]] * 20, rel=1e-6
    )
    assert len(looked_up) == small_batch_lookups


def test_scores_are_independent_of_sort_chunk_size(model, monkeypatch):
    expected = batched_code_lengths(model, MIXED_TEXTS)
    for position_bits, chunk_size in [(0, 1), (9, 50)]:
        monkeypatch.setattr(bit_mixing, "_POSITION_BITS", position_bits)
        monkeypatch.setattr(bit_mixing, "_PART", chunk_size)
        assert np.array_equal(batched_code_lengths(model, MIXED_TEXTS), expected)


@pytest.mark.parametrize("nibbles_read", [0, 5, 96, 1000])
def test_next_nibble_probabilities_sum_to_one(model, nibbles_read):
    prefix = nibbles_of(model, generate_text(7, 300).lower().encode())[
        : bit_mixing.HISTORY + nibbles_read
    ]
    prefix_bits, *extended_bits = nibble_code_lengths(
        model, prefix, *(prefix + bytes([nibble]) for nibble in range(16))
    )
    assert np.exp2(prefix_bits - np.array(extended_bits)).sum() == pytest.approx(
        1, abs=1e-3
    )


def test_held_out_text_scores_higher_than_reversed_text(spark, model):
    rows = [(0, generate_text(7, 400)), (1, generate_text(7, 400)[::-1])]
    original_row, reversed_row = (
        model.score(make_documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert original_row.bits_per_byte < 2 and reversed_row.bits_per_byte > 4
    assert original_row.score > reversed_row.score


def test_mixer_and_refinement_stage_learn_online(model, monkeypatch):
    out_of_domain_text = generate_text(8, 2000)[::-1].encode()
    adaptive_bits = text_code_lengths(model, out_of_domain_text)
    monkeypatch.setattr(bit_mixing, "_LEARNING_RATE", 0.0)
    refinement_only_bits = text_code_lengths(model, out_of_domain_text)
    monkeypatch.setattr(bit_mixing, "_REFINING_PRIOR", 1e12)
    assert (
        adaptive_bits
        < refinement_only_bits
        < text_code_lengths(model, out_of_domain_text)
    )


def test_edge_case_rows_score_the_same_batched_and_individually(spark, model):
    rows = EDGE_CASE_ROWS + DUPLICATE_ID_ROWS
    expected = [
        (
            doc_id,
            text_code_lengths(
                model, f"{' '.join(split_words(text, lower=True))}\n".encode()
            )[0],
        )
        for doc_id, text in rows
    ]
    actual = [
        (row.doc_id, row.score / -math.log10(2))
        for row in model.score(make_documents(spark, rows)).collect()
    ]
    for pairs in (expected, actual):
        pairs.sort(key=lambda pair: (repr(pair[0]), pair[1]))
    assert actual == [
        (doc_id, pytest.approx(bits, rel=1e-5)) for doc_id, bits in expected
    ]


def test_untrained_model_costs_one_bit_per_decision(spark):
    empty_df = make_documents(spark, [])
    single_doc_df = make_documents(spark, [(1, "short text")])
    untrained_model = fit_context_mixing(empty_df)
    decisions_per_byte = [
        4 * len(untrained_model.code[byte]) for byte in b"short text\n"
    ]
    assert untrained_model.score(single_doc_df).first().bits_per_byte == pytest.approx(
        np.mean(decisions_per_byte)
    )
    assert untrained_model.score(empty_df).isEmpty()
    assert word_counts.compute_unigram_scores(single_doc_df, empty_df).drop(
        "text_hash"
    ).collect() == [(1, 3, 0, 0, 0.0)]
    assert word_counts.compute_unigram_scores(empty_df, empty_df).isEmpty()
