"""Predict the latency of an LLM call from its model and token counts."""

import math
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlake.functions.measures import is_kind
from spanlake.models import linear
from spanlake.operators.spans import latest_spans, start_ts

SLOW_FACTOR = 2

_NUMERIC_FEATURES = ["log_input", "log_output", "log_padded_output"]
# Hash each feature separately so that high-cardinality span names cannot collide with model names.
_CATEGORICAL_FEATURES = ("model", "agent_name", "span_name")
_HASH_FEATURE_SIZES = {f"{name}_terms": 256 for name in _CATEGORICAL_FEATURES}
_L2_PENALTY = 0.3
_MAX_LOG_DURATION_MS = math.log(2**31)


def timed_calls(bronze: DataFrame, cutoff: datetime) -> DataFrame:
    """Split successful LLM calls with a valid duration and token counts into `train` and `test` at `cutoff`."""
    is_valid_call = (
        is_kind("llm_call")
        & (F.col("status") == "ok")
        & (F.col("duration_ms") > 0)
        & (F.col("llm_usage.input_tokens") >= 0)
        & (F.col("llm_usage.output_tokens") >= 0)
    )
    usage_cols = [
        f"llm_usage.{name}" for name in ("model", "input_tokens", "output_tokens")
    ]
    return (
        latest_spans(
            bronze,
            "agent_name",
            "span_name",
            *usage_cols,
            "duration_ms",
            start_ts(),
            where=is_valid_call,
        )
        .filter(F.col("start_ts").isNotNull())
        .withColumn(
            "split", F.when(F.col("start_ts") < cutoff, "train").otherwise("test")
        )
        .drop("ingested_ts", "arrival")
    )


def _with_features(calls: DataFrame) -> DataFrame:
    # Padding models the fixed per-call overhead of a few dozen tokens: short responses are not much faster.
    return calls.withColumns(
        {
            # Hash each value with three prefixes so that two values rarely collide in all their buckets.
            **{
                f"{name}_terms": F.array(
                    *(F.concat(F.lit(n), linear.tag(name)) for n in "123")
                )
                for name in _CATEGORICAL_FEATURES
            },
            "log_input": F.log1p("input_tokens"),
            "log_output": F.log1p("output_tokens"),
            "log_padded_output": F.log(F.col("output_tokens") + 64.0),
        }
    )


def train_latency_model(calls: DataFrame, path: str) -> PipelineModel:
    """Fit a ridge regression on log duration, which makes model speed additive and dampens outliers."""
    train_df = _with_features(calls.filter(F.col("split") == "train"))
    return linear.fit_ridge_regression(
        train_df.withColumn("target", F.log("duration_ms")),
        _NUMERIC_FEATURES,
        _HASH_FEATURE_SIZES,
        _L2_PENALTY,
        path,
    )


def with_predicted_latency(model: PipelineModel, calls: DataFrame) -> DataFrame:
    """Add `predicted_ms` and an `is_slow` flag for calls that exceed `SLOW_FACTOR` times the prediction."""
    clipped_log_ms = F.least(
        F.greatest("log_ms", F.lit(0.0)), F.lit(_MAX_LOG_DURATION_MS)
    )
    return (
        linear.predict(model, _with_features(calls), "log_ms")
        .select(*calls.columns, F.exp(clipped_log_ms).alias("predicted_ms"))
        .withColumn(
            "is_slow", F.col("duration_ms") > SLOW_FACTOR * F.col("predicted_ms")
        )
    )


def evaluate_latency_model(scored: DataFrame) -> dict[str, float | None]:
    """Return the test mean absolute error of the model and of a baseline that predicts the training median."""
    train_df, test_df = (
        scored.filter(F.col("split") == split) for split in ("train", "test")
    )
    median = train_df.agg(F.percentile_approx("duration_ms", 0.5)).first()[0]
    metrics = test_df.agg(
        F.avg(F.abs(F.col("duration_ms") - F.col("predicted_ms"))).alias(
            "model_mae_ms"
        ),
        F.avg(F.abs(F.col("duration_ms") - F.lit(median))).alias("median_mae_ms"),
    )
    return metrics.first().asDict()
