"""Queries that train and apply the forecasting and scoring models on a data directory's input tables."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.functions.times import utc_datetime
from spanlake.models import failure, forecasts, hallucination, latency, linear, outliers
from spanlake.sources.keyed import KeyedTable
from spanlake.sources.scratch import Scratch
from spanlake.sources.tables import read_input

log = logging.getLogger(__name__)

TREND_DATE = date(2026, 5, 29)
CONVERSATION_CUTOFF = utc_datetime(2026, 5, 22)
CALL_CUTOFF = utc_datetime(2026, 6, 1)


def token_trend_forecast(
    spark: SparkSession, data_dir: str, as_of: date = TREND_DATE
) -> DataFrame:
    """Forecast the next week of daily token usage per agent and tenant with a linear trend.

    Used for budgeting. Returns seven rows per agent and tenant, fitted on the 28 days before `as_of`.
    """
    return forecasts.forecast_daily_tokens(
        read_input(spark, data_dir, "silver_conversations"), as_of
    )


def token_forecast_hourly(
    spark: SparkSession, data_dir: str, cutoff: datetime = CONVERSATION_CUTOFF
) -> DataFrame:
    """Build the Gold table of hourly token forecasts per agent for the week starting at `cutoff`.

    Used for capacity planning. Includes actual usage and a previous-week baseline, and logs the
    forecast and baseline errors.
    """
    table = KeyedTable.temporary(spark, forecasts.HOURLY_FORECASTS_LAYOUT)
    table.upsert(
        forecasts.forecast_hourly_tokens(
            read_input(spark, data_dir, "silver_conversations"), cutoff
        )
    )
    forecast_df = table.rows()
    log.info("token forecast: %s", forecasts.backtest(forecast_df))
    return forecast_df


def hallucination_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each answer's hallucination probability with a classifier trained on human reviews.

    Review capacity is limited, so the score helps prioritise answers. Saves the model and logs its
    AUC on held-out traces.
    """
    scratch = Scratch(spark)
    bronze, reviews = (
        read_input(spark, data_dir, name) for name in ("bronze_events", "span_reviews")
    )
    answers = scratch.keep(
        hallucination.label_answers(bronze, reviews).drop("user_message")
    )
    model = hallucination.train_classifier(answers, scratch.path("model"))
    scored = scratch.keep(
        hallucination.make_classifier_scorer(model)(answers).select(
            "event_id", "split", "label", "score"
        )
    )
    log.info(
        "hallucination AUC: %s",
        linear.area_under_roc(scored.filter(F.col("split") == "test"), "score"),
    )
    return scored


def llm_latency_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = CALL_CUTOFF
) -> DataFrame:
    """Predict the duration of each successful LLM call and flag unusually slow calls.

    Long responses from large models are inherently slow, so each call is compared with its own
    predicted duration. The model is trained on calls before `cutoff`.
    """
    scratch = Scratch(spark)
    calls = scratch.keep(
        latency.timed_calls(read_input(spark, data_dir, "bronze_events"), cutoff)
    )
    model = latency.train_latency_model(calls, scratch.path("model"))
    columns = ("event_id", "split", "duration_ms", "predicted_ms", "is_slow")
    scored = scratch.keep(latency.with_predicted_latency(model, calls).select(*columns))
    log.info("latency model: %s", latency.evaluate_latency_model(scored))
    return scored


def conversation_failure_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = CONVERSATION_CUTOFF
) -> DataFrame:
    """Predict each conversation's risk of ending in an error.

    The model is trained on conversations before `cutoff`, using only features known when they start.
    """
    scratch = Scratch(spark)
    conversations = read_input(spark, data_dir, "silver_conversations")
    labelled = scratch.keep(failure.label_conversations(conversations, cutoff))
    model = failure.train_failure_model(labelled, scratch.path("model"))
    scored = scratch.keep(
        failure.with_risk(model, labelled).select(
            "trace_id", "agent_name", "split", "label", "risk"
        )
    )
    log.info("failure model: %s", failure.evaluate_failure_model(scored))
    return scored.drop("agent_name")


def conversation_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how far each conversation deviates from its agent's typical duration and token counts.

    The score is multivariate, so it catches unusual combinations of individually normal values, such
    as a long duration with few tokens.
    """
    conversations = read_input(spark, data_dir, "silver_conversations")
    stats_path = Scratch(spark).path("patterns")
    outliers.fit_patterns(conversations).write.parquet(stats_path)
    return outliers.score_outliers(conversations, spark.read.parquet(stats_path))
