"""Predict, at the start of a conversation, the probability that it will end in an error."""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlake.functions.measures import is_error
from spanlake.models import linear
from spanlake.plans.features import with_history

_NUMERIC_FEATURES = ["agent_recent_errors", "user_recent_errors"]
_HASH_FEATURE_SIZES = {"terms": 1 << 16}
_L2_PENALTY = 2.0


def label_conversations(conversations: DataFrame, cutoff: datetime) -> DataFrame:
    """Return history features, `label` and `split`: `train` for conversations started before `cutoff`, else `test`."""
    return (
        with_history(
            conversations, "agent_name", "agent_version", "conversation_status"
        )
        .withColumn("label", is_error("conversation_status"))
        .withColumn(
            "split", F.when(F.col("start_ts") < cutoff, "train").otherwise("test")
        )
        .drop("conversation_status")
    )


def _with_features(conversations: DataFrame) -> DataFrame:
    user_error_rate = F.col("user_errors_24h") / (F.col("user_conversations_24h") + 2)
    return conversations.withColumns(
        {
            # An unseen version has no learned weight and falls back to the agent-level weight.
            "terms": F.array(
                linear.tag("agent_name"), linear.tag("agent_name", "agent_version")
            ),
            # Round to whole percentages to bound the number of distinct examples regardless of input size.
            "agent_recent_errors": F.round(
                F.zeroifnull("agent_error_rate_prev_hour"), 2
            ),
            "user_recent_errors": F.round(F.zeroifnull(user_error_rate), 2),
        }
    )


def train_failure_model(labelled: DataFrame, path: str) -> PipelineModel:
    """Fit a model on the `train` split from `label_conversations` and save it to `path`."""
    train = _with_features(labelled.filter(F.col("split") == "train"))
    return linear.fit_logistic_regression(
        train, _NUMERIC_FEATURES, _HASH_FEATURE_SIZES, _L2_PENALTY, path
    )


def with_risk(model: PipelineModel, conversations: DataFrame) -> DataFrame:
    """Add a `risk` column. The input must include the agent name, agent version and history features."""
    return linear.predict(model, _with_features(conversations), "risk").select(
        *conversations.columns, "risk"
    )


def evaluate_failure_model(scored: DataFrame) -> dict[str, float | None]:
    """Return the test ROC AUC of the model and of a baseline that predicts each agent's training error rate."""
    train, test = (
        scored.filter(F.col("split") == split) for split in ("train", "test")
    )
    error_rate = F.avg(F.col("label").cast("int"))
    overall_rate = train.agg(error_rate).first()[0] or 0.0
    agent_rates = train.groupBy("agent_name").agg(error_rate.alias("agent_rate"))
    test = test.join(agent_rates, "agent_name", "left").fillna(
        {"agent_rate": overall_rate}
    )
    return {
        "model_auc": linear.area_under_roc(test, "risk"),
        "agent_rate_auc": linear.area_under_roc(test, "agent_rate"),
    }
