"""Tests for the named corpus queries on the sample tables, checked against SQL, brute force and held-out labels."""

import re
from hashlib import sha256

import duckdb
import pytest
import tiktoken
from tokenizers import Tokenizer

from spanlake.crosscheck import statement
from spanlake.llm import byte_bpe, imatch, queries
from spanlake.llm.quality import QualityModel
from spanlake.llm.tables import read_table
from spanlake.llm.toxicity import ToxicityModel
from spanlake.llm.vocabularies import read_ranks, resolve_tokenizer_path
from tests.llm.corpus import make_documents, needs_tokenizers
from tests.llm.test_packing import assert_gapless
from tests.llm.test_simhash import reference_fingerprint


@pytest.fixture(scope="module")
def database(sample_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "labels"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        yield connection


@pytest.fixture(scope="module")
def texts(database) -> dict[int, str]:
    return dict(
        database.sql("SELECT doc_id, coalesce(text, '') FROM documents").fetchall()
    )


@pytest.mark.parametrize(
    ("named_query", "name"),
    [
        (queries.language_model_scores, "unigram_baseline"),
        (queries.quality_verdicts, "text_measures"),
        (queries.secret_findings, "plain_secret_counts"),
        (queries.warc_round_trip, "responses_and_revisits"),
        pytest.param(
            queries.byte_bpe_round_trip, "text_digests", marks=needs_tokenizers
        ),
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, database, named_query, name):
    expected = database.sql(statement(name))
    rows = named_query(spark, sample_dir).select(*expected.columns).collect()
    assert sorted(map(tuple, rows)) == [
        pytest.approx(row) for row in sorted(expected.fetchall())
    ]


@needs_tokenizers
def test_token_digests_match_tiktoken(spark, sample_dir, texts):
    ranks = read_ranks(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    reference_tokenizer = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    for row in queries.byte_bpe_round_trip(spark, sample_dir).collect():
        ids = reference_tokenizer.encode_ordinary(texts[row.doc_id])
        assert (row.n_tokens, row.ids_sha256) == (
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
        )


@needs_tokenizers
def test_packing_preserves_all_tokens_and_is_near_optimal(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    token_count = sum(
        len(tokenizer.encode(text, add_special_tokens=False).ids) + 1
        for text in texts.values()
    )
    placements = (
        queries.packed_pieces(spark, sample_dir)
        .select("sequence_id", "offset", "length")
        .collect()
    )
    assert sum(length for *_, length in placements) == token_count
    assert assert_gapless(placements, 2048) <= 1.005 * token_count / 2048 + 1


def test_near_duplicates_match_brute_force_comparison(spark, sample_dir, texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    groups = {
        row.doc_id: row
        for row in queries.near_duplicate_groups(spark, sample_dir).collect()
    }
    for doc_id, fingerprint in fingerprints.items():
        similar_ids = [
            other_id
            for other_id in fingerprints
            if (fingerprints[other_id] ^ fingerprint).bit_count() <= 2
        ]
        assert groups[doc_id].fingerprint == f"{fingerprint:016x}"
        assert {groups[other_id].component_id for other_id in similar_ids} == {
            groups[min(similar_ids)].component_id
        }
        assert len(similar_ids) > 1 or groups[doc_id].component_id == doc_id


def test_secret_findings_separate_base_spans_from_heuristic_spans(spark, tmp_path):
    # Both credentials are fake test values.
    rows = [(1, f"pwd=k#7Vq!x2Rz é token: {'ab' * 12}"), (2, None)]
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    base_spans = "assign:17:48,hex:24:48"
    assert sorted(queries.secret_findings(spark, str(tmp_path)).collect()) == [
        (
            1,
            1,
            0,
            1,
            sha256(base_spans.encode()).hexdigest(),
            f"password:4:14,{base_spans}",
        ),
        (2, 0, 0, 0, sha256().hexdigest(), ""),
    ]


def test_secret_assignment_spans_start_at_the_keyword(spark, tmp_path):
    # All credentials are fake test values.
    spans_by_text = {
        '😀 db_PASSWORD\' = "abcdef" token=abcde': "assign:5:24",
        f"secret=AKIA{'X' * 16}": "assign:0:27,access:7:27",
        f"{'0' * 23}api_key:abcdef": "hex:0:24,assign:23:37",
    }
    make_documents(spark, list(enumerate(spans_by_text))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    findings = sorted(queries.secret_findings(spark, str(tmp_path)).collect())
    expected = [
        (spans, sha256(spans.encode()).hexdigest()) for spans in spans_by_text.values()
    ]
    assert [(row.spans, row.base_sha256) for row in findings] == expected


def test_toxicity_model_generalizes_to_held_out_documents(spark, sample_dir):
    scored = queries.toxicity_scores(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        scored.where("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[0] < 0.03 and positive_rate_by_label[1] >= 0.6


def test_extracts_main_text_without_boilerplate_from_every_page(spark, sample_dir):
    articles = [
        row.text for row in queries.page_main_texts(spark, sample_dir).collect()
    ]
    assert len(articles) == read_table(spark, sample_dir, "pages").count()
    assert all(text and "©" not in text and "track(" not in text for text in articles)


def test_quality_and_fingerprint_plans_avoid_python_udfs_and_cross_joins(
    spark, sample_dir, capsys
):
    docs = read_table(spark, sample_dir, "documents")
    queries.quality_verdicts(spark, sample_dir).explain()
    imatch.compute_fingerprints(docs, imatch.build_idf_lexicon(docs)).explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_quality_and_toxicity_filters_do_not_shuffle(spark, sample_dir, capsys):
    docs = read_table(spark, sample_dir, "documents")
    ToxicityModel(-1.0, {"abc": 2.0}).keep(
        QualityModel([0, 1], -0.25).keep(docs)
    ).explain()
    assert "Exchange" not in capsys.readouterr().out
