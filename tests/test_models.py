"""Saved models score new rows without data leakage from the holdout set. All answers are synthetic."""

from random import Random

import pytest
from pyspark.ml import PipelineModel

from spanlake.models import failure, forecasts, hallucination, latency, linear
from spanlake.models.queries import hallucination_classifier
from spanlake.schemas import CONVERSATION, SPAN_REVIEW, STRING, struct_schema
from tests.support import NOON, after_noon, make_conversation, make_df, span, values

ANSWERS = struct_schema(
    event_id=STRING,
    agent_name=STRING,
    model=STRING,
    user_message=STRING,
    response_preview=STRING,
)


def make_labelled_answers(spark, labels: list[bool]):
    responses = {True: "Studies definitely prove it.", False: "The manual says so."}
    answers = [
        span(f"e{n}", f"t{n}", output_payload={"response_preview": responses[label]})
        for n, label in enumerate(labels)
    ]
    reviews = [
        {
            "review_id": n,
            "event_id": f"e{n}",
            "reviewed_at": NOON,
            "hallucinated": label,
        }
        for n, label in enumerate(labels)
    ]
    return hallucination.label_answers(
        make_df(spark, answers), make_df(spark, reviews, SPAN_REVIEW)
    )


def test_saved_classifier_scores_full_text_of_new_answers_and_ignores_test_labels(
    spark, tmp_path
):
    labelled_df = make_labelled_answers(spark, [True, False] * 100)
    flipped_df = labelled_df.withColumn(
        "label", labelled_df["label"] != (labelled_df["split"] == "test")
    )
    texts = {
        "a": "filler " * 5000 + "studies definitely prove",
        "b": "See the manual.",
        "c": "",
    }
    unseen_df = make_df(
        spark,
        [{"event_id": name, "response_preview": text} for name, text in texts.items()],
        ANSWERS,
    )

    def train_and_score(df, name: str) -> dict:
        hallucination.train_classifier(df, f"{tmp_path}/{name}")
        scorer = hallucination.make_classifier_scorer(
            PipelineModel.load(f"{tmp_path}/{name}")
        )
        return dict(values(scorer(unseen_df), "event_id", "score"))

    scores = train_and_score(labelled_df, "model")
    assert scores["a"] > scores["c"] > scores["b"]
    assert train_and_score(flipped_df, "flipped") == pytest.approx(scores)


def test_classifier_trained_on_single_class_returns_constant_score(spark, tmp_path):
    labelled_df = make_labelled_answers(spark, [False] * 8)
    model = hallucination.train_classifier(labelled_df, f"{tmp_path}/model")
    (score,) = set(
        values(hallucination.make_classifier_scorer(model)(labelled_df), "score")
    )
    assert 0 <= score < 0.01


def test_llm_scorer_prompts_with_question_and_answer_and_parses_reply(spark):
    def make_stub_client():
        # Stub LLM that echoes the answer if the prompt also contains the question.
        return lambda prompts: [
            prompt.rpartition("\n")[2] if "Why?" in prompt else "?"
            for prompt in prompts
        ]

    expected = {
        "0.75": 0.75,
        "I would say 1.": 1.0,
        "no idea": None,
        "80": None,
        "-0.2": None,
    }
    answers_df = make_df(
        spark,
        [{"user_message": "Why?", "response_preview": reply} for reply in expected],
        ANSWERS,
    )
    assert (
        dict(
            values(
                hallucination.make_llm_scorer(make_stub_client)(answers_df),
                "response_preview",
                "score",
            )
        )
        == expected
    )


def test_latency_model_trains_only_on_calls_before_cutoff(spark, tmp_path):
    rng, rows = Random(2), []
    for n in range(200):
        model = rng.choice(["quick", "slow"])
        tokens = rng.randint(50, 900)
        is_holdout = n >= 150
        duration = tokens * (5 if model == "quick" else 40) * (100 if is_holdout else 1)
        usage = {"input_tokens": 10, "output_tokens": tokens, "model": model}
        rows.append(
            span(
                f"e{n}",
                start=after_noon(is_holdout),
                span_name="reply",
                duration_ms=duration,
                llm_usage=usage,
            )
        )
    calls_df = latency.timed_calls(make_df(spark, rows), after_noon(1))
    latency.train_latency_model(calls_df, f"{tmp_path}/model")

    scored_df = latency.with_predicted_latency(
        PipelineModel.load(f"{tmp_path}/model"), calls_df
    )
    for split, duration, predicted, is_slow in values(
        scored_df, "split", "duration_ms", "predicted_ms", "is_slow"
    ):
        assert predicted == pytest.approx(
            duration / (100 if split == "test" else 1), rel=0.25
        )
        assert is_slow == (split == "test")


def test_failure_risk_depends_on_agent_without_target_leakage(spark, tmp_path):
    def make_row(trace_id: str, agent: str, minute: int, is_error: bool) -> dict:
        outcome = {
            "conversation_status": "error" if is_error else "ok",
            "user_id_hashed": "ann",
        }
        return make_conversation(
            trace_id, after_noon(minutes=minute), agent_name=agent, **outcome
        )

    rows = [make_row(f"s{n}", "steady", -n, n % 20 == 0) for n in range(1, 200)]
    rows += [make_row(f"f{n}", "flaky", -n, n % 2 == 0) for n in range(1, 200)]
    rows += [
        make_row("failed", "steady", 5, True),
        make_row("fine", "steady", 5, False),
    ]
    rows += [make_row(agent, agent, 5, False) for agent in ("flaky", "unseen")]
    labelled_df = failure.label_conversations(make_df(spark, rows, CONVERSATION), NOON)
    failure.train_failure_model(labelled_df, f"{tmp_path}/model")

    risk = dict(
        values(
            failure.with_risk(PipelineModel.load(f"{tmp_path}/model"), labelled_df),
            "trace_id",
            "risk",
        )
    )
    assert risk["failed"] == risk["fine"] < risk["unseen"] < risk["flaky"]


def test_hourly_forecast_learns_seasonality_and_ignores_data_after_cutoff(spark):
    busy_hours = [hour for hour in range(-21 * 24, 0) if hour % 24 < 8]
    history = [
        make_conversation(f"{hour}-{n}", after_noon(hour), total_tokens=10)
        for hour in busy_hours
        for n in range(10)
    ]
    holdout = [
        make_conversation("surge", total_tokens=10**9),
        make_conversation("newcomer", after_noon(3), agent_name="new"),
    ]

    def forecast(rows: list[dict]) -> list[float]:
        forecast_df = forecasts.forecast_hourly_tokens(
            make_df(spark, rows, CONVERSATION), NOON
        )
        return [
            tokens
            for _, tokens in values(forecast_df, "hour_bucket", "forecast_tokens")
        ]

    predictions = forecast(history)
    assert predictions == pytest.approx(
        [100 if hour % 24 < 8 else 0 for hour in range(168)], abs=2
    )
    assert forecast(history + holdout) == pytest.approx(predictions)


def test_hourly_forecast_uses_history_of_any_age(spark):
    old_history = [
        make_conversation(f"old-{hour}", after_noon(hour - 24 * 200), total_tokens=10)
        for hour in range(24 * 14)
    ]
    forecast_df = forecasts.forecast_hourly_tokens(
        make_df(spark, old_history, CONVERSATION), NOON
    )
    assert values(forecast_df, "forecast_tokens") == pytest.approx([10] * 168)


def test_latency_model_fits_rare_llm_despite_high_cardinality_span_names(
    spark, tmp_path
):
    def make_call(n: int, model: str, duration: int) -> dict:
        usage = {"input_tokens": 10, "output_tokens": 10 + n % 7, "model": model}
        return span(
            f"e{n}", span_name=f"step {n % 1500}", duration_ms=duration, llm_usage=usage
        )

    rows = [make_call(n, "usual", 100) for n in range(15_000)] + [
        make_call(-n, "rare", 5000) for n in range(1, 9)
    ]
    calls_df = latency.timed_calls(make_df(spark, rows), after_noon(1))
    scored_df = latency.with_predicted_latency(
        latency.train_latency_model(calls_df, f"{tmp_path}/model"), calls_df
    )
    assert scored_df.filter("is_slow").isEmpty()


def test_classifier_converges_and_meets_auc_threshold_on_large_dataset(
    spark, sample_dir, monkeypatch
):
    summaries, save_model = [], linear._stored

    def capture_summary(model, path):
        summaries.append(model.stages[-1].summary)
        return save_model(model, path)

    monkeypatch.setattr(linear, "_stored", capture_summary)
    holdout_df = hallucination_classifier(
        spark, sample_dir.replace("sf0.01", "sf0.1")
    ).filter("split = 'test'")

    *_, previous_loss, final_loss = summaries[0].objectiveHistory
    assert previous_loss - final_loss < 1e-4 * final_loss
    assert (
        holdout_df.count() >= 500 and linear.area_under_roc(holdout_df, "score") >= 0.78
    )
