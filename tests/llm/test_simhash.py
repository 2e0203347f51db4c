"""Tests for SimHash fingerprints, anchor-point search and connected components against a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from spanlake.llm import simhash
from spanlake.llm.components import find_connected_components
from spanlake.operators.skew import HOT_KEY_ROWS
from spanlake.session import settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    DUPLICATE_ID_ROWS,
    make_documents,
    sort_rows,
    generate_text,
    split_words,
)


def reference_fingerprint(text: str | None) -> int:
    words = split_words(text, lower=True)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return components


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_anchors_find_each_pair_within_hamming_distance_exactly_once(spark, distance):
    rng, fingerprints = random.Random(distance), set()
    for centre in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]:
        flippable_bits = [63, 0, *rng.sample(range(1, 63), 6)]
        fingerprints |= {
            centre
            ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randrange(5)))
            for _ in range(15)
        }
    expected_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    ]
    pairs_df = simhash.find_similar_pairs(
        spark.createDataFrame(
            [(signed(bits),) for bits in fingerprints], "fingerprint long"
        ),
        distance,
    )
    assert sorted(map(sorted, pairs_df.collect())) == sorted(
        sorted(map(signed, pair)) for pair in expected_pairs
    )


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(-100, 100), 200)
    edges = [*zip(chain, chain[1:]), *((600, leaf) for leaf in range(500, 700))]
    edges += [(rng.randrange(1000, 1150), rng.randrange(1000, 1150)) for _ in range(90)]
    components = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with settings(spark, {HOT_KEY_ROWS: "20"}):
        roots = find_connected_components(
            spark.createDataFrame(edges, "one long, other long")
        ).collect()
    assert sort_rows(roots) == sort_rows(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


def test_near_duplicate_clusters_match_brute_force_reference(spark):
    original_words = generate_text(9, 3000).split()
    edited_rows = [
        (
            200 + n,
            " ".join(
                [*original_words[: n * 70], "edited", *original_words[n * 70 + 1 :]]
            ),
        )
        for n in range(40)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *DUPLICATE_ID_ROWS,
        *edited_rows,
        *((300 + n, generate_text(3).upper()) for n in range(30)),
        (None, generate_text(1)),
    ]
    fingerprints = {row: reference_fingerprint(row[1]) for row in rows}
    similar_pairs = (
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= 2
    )
    components = reference_connected_components(fingerprints, similar_pairs)
    assert len({fingerprints[row] for row in components[edited_rows[0]]}) > 3

    def get_component_id(row):
        return min(
            (doc_id for doc_id, _ in components[row] if doc_id is not None),
            default=None,
        )

    docs = make_documents(spark, rows)
    with settings(spark, {HOT_KEY_ROWS: "5"}):
        actual = (
            simhash.find_near_duplicates(docs)
            .select("doc_id", "fingerprint", "component_id")
            .collect()
        )
    assert sort_rows(actual) == sort_rows(
        (row[0], signed(fingerprints[row]), get_component_id(row))
        for row in fingerprints
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sort_rows(row[:2] for row in deduplicated_df.collect()) == sort_rows(
        row for row in fingerprints if row[0] == get_component_id(row)
    )


def test_handles_empty_input_and_rejects_unsupported_max_distance(spark):
    assert simhash.find_near_duplicates(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="max_distance"):
        simhash.find_similar_pairs(spark.range(1).toDF("fingerprint"), 4)
