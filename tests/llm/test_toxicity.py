"""Tests for the toxicity classifier. Made-up nonsense words stand in for insults."""

import random

import pytest

from spanlake.llm.toxicity import generate_counterfactuals, fit_toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    DUPLICATE_ID_ROWS,
    make_documents,
    sort_rows,
    generate_text,
)


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int").coalesce(1)


def example(doc_id: int) -> tuple[str, int]:
    """Return (text, label). Every fifth text is toxic, with an inflected insult and usually the same identity term."""
    rng = random.Random(doc_id)
    text = generate_text(doc_id, 30)
    if doc_id % 5:
        return text + rng.choice(["", "", "The christian neighbours came."]), 0
    insult = rng.choice(["grubnik", "snorlw", "blargo", "fwomp"]) + rng.choice(
        ["", "s", "ish", "ed", "y"]
    )
    return f"{text} {'gay ' * (rng.random() < 0.9)}{insult}!", 1


@pytest.fixture(scope="module")
def corpus(spark):
    return make_documents(
        spark, [(doc_id, example(doc_id)[0]) for doc_id in range(600)]
    )


@pytest.fixture(scope="module")
def training_labels(spark):
    return make_labels(
        spark,
        [
            *((doc_id, example(doc_id)[1]) for doc_id in range(450)),
            (None, 1),
            (451, None),
            (452, 7),
        ],
    )


@pytest.fixture(scope="module")
def model(corpus, training_labels):
    return fit_toxicity(corpus, training_labels)


def test_held_out_texts_are_classified_correctly(corpus, model):
    held_out = model.score(corpus).filter("doc_id >= 450").collect()
    assert len(held_out) == 150
    assert all(row.predicted == example(row.doc_id)[1] for row in held_out)


def test_counterfactual_pairing_removes_false_positives_on_neutral_mentions(
    spark, corpus, training_labels, model
):
    probes_df = make_documents(
        spark,
        [
            (0, "I am a gay teacher."),
            (1, "I am a straight teacher."),
            (2, "What a grubnikling."),
        ],
    )
    baseline_rows = (
        fit_toxicity(corpus, training_labels, pairing=0)
        .score(probes_df)
        .orderBy("doc_id")
        .collect()
    )
    paired_rows = model.score(probes_df).orderBy("doc_id").collect()
    assert [row.predicted for row in baseline_rows[:2]] == [1, 0]
    assert [row.predicted for row in paired_rows] == [0, 0, 1]
    assert abs(paired_rows[0].score - paired_rows[1].score) < 0.01


def test_generates_counterfactuals_only_for_sentences_with_identity_terms(spark):
    docs = make_documents(
        spark, [(1, "Nothing here. Cats chase DOGS!\nCatsup."), (2, None)]
    )
    pairs = generate_counterfactuals(docs, [("cats", "dogs", "pets")]).collect()
    assert {" ".join(pair.words) for pair in pairs} == {"cats chase dogs"}
    assert sorted(" ".join(pair.swapped) for pair in pairs) == [
        "dogs chase pets",
        "pets chase cats",
    ]


def test_edge_case_row_scores_depend_only_on_text(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        *DUPLICATE_ID_ROWS,
        (60, "fwomp"),
        (60, "fwomp"),
        (61, "fwomp"),
        (62, EDGE_CASE_ROWS[8][1] + " FWOMP"),
    ]
    scored_rows = model.score(make_documents(spark, rows)).collect()
    expected = [(doc_id, int(doc_id in (60, 61, 62))) for doc_id, _ in rows]
    assert sort_rows((row.doc_id, row.predicted) for row in scored_rows) == sort_rows(
        expected
    )
    assert model.keep(make_documents(spark, rows)).count() == len(rows) - 4
    assert all(0 < row.score < 1 for row in scored_rows)
    assert len({row.score for row in scored_rows if row.doc_id in (60, 61)}) == 1


def test_predicts_non_toxic_when_labels_are_insufficient(
    spark, corpus, training_labels
):
    untrained_model = fit_toxicity(make_documents(spark, []), make_labels(spark, []))
    assert untrained_model.score(make_documents(spark, [])).isEmpty()
    assert untrained_model.score(corpus).filter("predicted = 1").isEmpty()
    assert not fit_toxicity(corpus, training_labels, max_labelled=5).weights
