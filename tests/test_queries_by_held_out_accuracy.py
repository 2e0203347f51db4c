"""ML queries score the expected rows and meet accuracy baselines on held-out data."""

import math
from statistics import fmean, median

import numpy as np
import pytest

from tests.support import assert_same_rows, index_by_key, select_columns

pytestmark = pytest.mark.parametrize("tables", ["sample", "odd", "empty"])


def area_under_roc(rows: list[dict], score_col: str) -> float:
    """Return ROC AUC: the probability that a positive row outscores a negative one, counting ties as half."""
    positive, negative = (
        np.array([row[score_col] for row in rows if row["label"] is label])
        for label in (True, False)
    )
    return (np.sign(positive[:, None] - negative).mean() + 1) / 2


def filter_by_split(rows: list[dict], split: str) -> list[dict]:
    return [row for row in rows if row["split"] == split]


@pytest.mark.parametrize("query", ["hallucination_classifier"])
def test_hallucination_classifier(query, tables, result, sql):
    expected = sql("answer_labels")
    assert_same_rows(select_columns(result, "event_id", "split", "label"), expected)
    assert all(0 <= row["score"] <= 1 for row in result)
    if tables == "sample":
        assert area_under_roc(filter_by_split(result, "test"), "score") >= 0.65


@pytest.mark.parametrize("query", ["stream_hallucination_scoring"])
def test_streaming_hallucination_scoring(query, tables, result, sql):
    answers = sql("delivered_answers")
    assert_same_rows(
        select_columns(result, "event_id"), select_columns(answers, "event_id")
    )
    assert all(
        0 <= row["score"] <= 1 and row["alerted"] == (row["score"] >= 0.5)
        for row in result
    )
    if tables == "sample":
        scored_by_id = index_by_key(result, "event_id")
        assert (
            area_under_roc(
                [row | scored_by_id[row["event_id"]] for row in answers], "score"
            )
            >= 0.65
        )


@pytest.mark.parametrize("query", ["llm_latency_model"])
def test_latency_model(query, tables, result, sql):
    expected = sql("timed_call_splits")
    assert_same_rows(
        select_columns(result, "event_id", "split", "duration_ms"), expected
    )
    assert all(0 < row["predicted_ms"] < math.inf for row in result)
    assert all(
        row["is_slow"] == (row["duration_ms"] > 2 * row["predicted_ms"])
        for row in result
    )
    if tables == "sample":
        train_median_ms = median(
            row["duration_ms"] for row in filter_by_split(result, "train")
        )
        test_rows = filter_by_split(result, "test")
        mae = fmean(abs(row["duration_ms"] - row["predicted_ms"]) for row in test_rows)
        assert mae <= 0.7 * fmean(
            abs(row["duration_ms"] - train_median_ms) for row in test_rows
        )


@pytest.mark.parametrize("query", ["conversation_failure_model"])
def test_failure_model(query, tables, result, sql):
    expected = sql("failure_labels")
    assert_same_rows(
        select_columns(result, "trace_id", "split", "label"),
        select_columns(expected, "trace_id", "split", "label"),
    )
    assert all(0 <= row["risk"] <= 1 for row in result)
    if result:
        assert (
            abs(
                fmean(
                    row["risk"] - row["label"]
                    for row in filter_by_split(result, "train")
                )
            )
            <= 0.02
        )
    if tables == "sample":
        baseline_auc = area_under_roc(filter_by_split(expected, "test"), "agent_rate")
        assert (
            area_under_roc(filter_by_split(result, "test"), "risk")
            >= baseline_auc - 0.05
        )


@pytest.mark.parametrize("query", ["token_forecast_hourly"])
def test_hourly_token_forecast(query, tables, result, sql):
    expected = sql("backtest_hours")
    assert_same_rows(
        select_columns(
            result, "agent_name", "hour_bucket", "actual_tokens", "last_week_tokens"
        ),
        expected,
    )
    assert all(0 <= row["forecast_tokens"] < math.inf for row in result)
    if tables == "sample":
        forecast, actual, last_week = (
            np.array([row[f"{name}_tokens"] for row in result])
            for name in ("forecast", "actual", "last_week")
        )
        assert np.linalg.norm(forecast - actual) < np.linalg.norm(last_week - actual)
        assert 0.5 <= forecast.sum() / actual.sum() <= 1.5
