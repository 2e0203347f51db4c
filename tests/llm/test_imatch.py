"""Tests for I-Match fingerprints."""

import math
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlake.llm import imatch
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    DUPLICATE_ID_ROWS,
    make_documents,
    sort_rows,
    generate_text,
    split_words,
)

CORPUS = [(100 + number, generate_text(100 + number, 200)) for number in range(100)]


def hashed(*parts: int | str | bytes) -> int:
    """Compute Spark's `xxhash64`, where the hash of each part seeds the next."""
    seed = 42
    for part in parts:
        seed = xxhash.xxh64_intdigest(
            part.to_bytes(8, "little", signed=True) if isinstance(part, int) else part,
            seed,
        )
    return seed - (seed >> 63 << 64)


def reference_fingerprint(text: str | None, lexicon: set[int]) -> list[int]:
    def prefix_with_subset(subset: int, value: int) -> int:
        return (subset << 56 | value % 2**64 >> 8) - (subset >> 7 << 64)

    terms = {hashed(word) for word in split_words((text or "").lower())}
    subsets = defaultdict(list)
    secondary_terms = terms if len(terms & lexicon) < 0.4 * len(terms) else ()
    for base_subset, term in [
        *((1, term) for term in terms & lexicon),
        *((129, term) for term in secondary_terms),
    ]:
        subset_hash = hashed(term, bytes(4)) % 2**64
        subset = (
            base_subset
            + min((subset_hash & -subset_hash).bit_length() - 1, 11) * 8
            + (subset_hash >> 32) % 8
        )
        subsets[subset].append(prefix_with_subset(subset, term))
    doc_terms = sorted(
        term for members in subsets.values() for term in members if term > 0
    ) or sorted(terms)
    subset_signatures = (
        prefix_with_subset(subset, hashed(*sorted(subsets[subset])))
        for subset in sorted(subsets)
    )
    return [prefix_with_subset(0, hashed(*doc_terms)), *subset_signatures]


def count_aggregate_input_rows(fingerprints_df: DataFrame) -> int:
    """Run the fingerprint query and return the input row count of the aggregate that collects each document's terms."""
    fingerprints_df.collect()
    plan_nodes = [
        fingerprints_df._jdf.queryExecution().executedPlan().executedPlan().plan()
    ]
    while plan_nodes[-1].children().nonEmpty():
        plan_nodes.append(plan_nodes[-1].children().head())
    deepest_agg_index = max(
        index for index, node in enumerate(plan_nodes) if "Aggregate" in node.nodeName()
    )
    row_metrics = (
        node.metrics().get("numOutputRows")
        for node in plan_nodes[deepest_agg_index + 1 :]
    )
    return next(metric.get().value() for metric in row_metrics if metric.isDefined())


@pytest.fixture(scope="module")
def lexicon(spark):
    return imatch.build_idf_lexicon(
        make_documents(spark, CORPUS), min_idf=0.5, max_idf=1.9
    )


def test_lexicon_contains_terms_within_idf_range(lexicon):
    doc_freqs = Counter(
        word for _, text in CORPUS for word in set(split_words(text.lower()))
    )
    expected_words = {
        word
        for word, count in doc_freqs.items()
        if 0.5 <= math.log10(len(CORPUS) / count) <= 1.9
    }
    assert 0 < len(expected_words) < len(doc_freqs)
    assert {row.term for row in lexicon.collect()} == set(map(hashed, expected_words))


def test_fingerprints_match_reference(spark, lexicon):
    rows = EDGE_CASE_ROWS + DUPLICATE_ID_ROWS
    terms = {row.term for row in lexicon.collect()}
    actual = imatch.compute_fingerprints(
        make_documents(spark, rows), lexicon, carried=["term"]
    ).collect()
    assert sort_rows(actual) == sort_rows(
        (n, "clash", reference_fingerprint(text, terms)) for n, text in set(rows)
    )


def test_stop_word_list_does_not_change_fingerprints_of_edge_case_or_duplicate_rows(
    spark, lexicon
):
    rows = EDGE_CASE_ROWS + DUPLICATE_ID_ROWS
    terms = {row.term for row in lexicon.collect()}
    lexicon_with_stop_words = imatch.build_idf_lexicon(
        make_documents(spark, CORPUS), min_idf=0.5, max_idf=1.9, stop_words=True
    )
    is_stop_word = dict(lexicon_with_stop_words.collect())
    assert {term for term in is_stop_word if not is_stop_word[term]} == terms
    assert is_stop_word[hashed("ka")] and is_stop_word[hashed("lo")]
    rows.append((60, "ka lo"))
    actual = imatch.compute_fingerprints(
        make_documents(spark, rows), lexicon_with_stop_words, carried=["term"]
    ).collect()
    assert sort_rows(actual) == sort_rows(
        (n, "clash", reference_fingerprint(text, terms)) for n, text in set(rows)
    )


@pytest.mark.parametrize("copies", [0, 50])
def test_aggregate_reads_at_most_one_row_per_document_plus_one_per_rare_term(
    spark, copies
):
    rows = CORPUS + [(doc_id, generate_text(7, 200)) for doc_id in range(copies)]
    doc_freqs = Counter(
        word for _, text in rows for word in set(split_words(text.lower()))
    )
    rare_count = sum(
        count for count in doc_freqs.values() if math.log10(len(rows) / count) > 1.9
    )
    docs = make_documents(spark, rows).repartition(2, "doc_id")
    fingerprints_df = imatch.compute_fingerprints(
        docs, imatch.build_idf_lexicon(docs, min_idf=0.5, max_idf=1.9, stop_words=True)
    )
    assert (
        rare_count
        <= count_aggregate_input_rows(fingerprints_df)
        <= rare_count + len(rows)
        < doc_freqs.total() / 5
    )


def test_similarity_decreases_with_edit_size(spark, lexicon):
    words = CORPUS[0][1].split()
    other_words = CORPUS[1][1].split()
    versions = [
        words,
        [*reversed(words), "tpyo"],
        words[:190] + other_words[:10],
        words[:120] + other_words[:80],
        other_words,
    ]
    fingerprints_df = imatch.compute_fingerprints(
        make_documents(spark, list(enumerate(map(" ".join, versions)))), lexicon
    ).orderBy("doc_id")
    original = F.array(
        *(
            F.lit(signature).cast("long")
            for signature in fingerprints_df.first().fingerprint
        )
    )
    similarities = fingerprints_df.select(
        imatch.fingerprint_similarity("fingerprint", original)
    ).collect()
    identical, reordered, small_edit, large_edit, unrelated = (
        value for (value,) in similarities
    )
    assert 1 == identical == reordered > small_edit > large_edit > unrelated + 0.05


def test_near_duplicates_stay_similar_when_one_text_is_a_third_of_the_corpus(spark):
    words = generate_text(7, 200).split()
    other_words = CORPUS[1][1].split()
    skewed_lexicon = imatch.build_idf_lexicon(
        make_documents(
            spark, CORPUS + [(doc_id, " ".join(words)) for doc_id in range(50)]
        )
    )
    versions = [
        words,
        [*words, "tpyo"],
        words[:190] + other_words[:10],
        words[:134] + other_words[:66],
        other_words,
    ]
    fingerprints_df = imatch.compute_fingerprints(
        make_documents(spark, list(enumerate(map(" ".join, versions)))), skewed_lexicon
    ).orderBy("doc_id")
    original = F.array(
        *(
            F.lit(signature).cast("long")
            for signature in fingerprints_df.first().fingerprint
        )
    )
    similarities = fingerprints_df.select(
        imatch.fingerprint_similarity("fingerprint", original)
    ).collect()
    identical, extra_word, small_edit, large_edit, unrelated = (
        value for (value,) in similarities
    )
    assert 1 == identical > extra_word > 0.9
    assert extra_word > small_edit > large_edit > unrelated + 0.05


def test_lexicon_from_empty_corpus_matches_only_identical_term_sets(spark):
    empty_lexicon = imatch.build_idf_lexicon(make_documents(spark, []))
    assert imatch.compute_fingerprints(
        make_documents(spark, []), empty_lexicon
    ).isEmpty()
    fingerprints_df = imatch.compute_fingerprints(
        make_documents(spark, [(1, "a b"), (2, "B a"), (3, "a c")]), empty_lexicon
    ).orderBy("doc_id")
    first, second, third = (
        row[0]
        for row in fingerprints_df.select(
            imatch.format_fingerprint("fingerprint")
        ).collect()
    )
    assert first == second != third
    assert first == "-".join(
        f"{signature % 2**64:016x}" for signature in reference_fingerprint("a b", set())
    )
