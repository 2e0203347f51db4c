"""Human review verdicts on answers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_verdict(answers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add `verdict`: the latest non-null `hallucinated` label among each answer's reviews."""
    verdicts = (
        reviews.filter(F.col("hallucinated").isNotNull())
        .groupBy("event_id")
        .agg(
            F.max_by("hallucinated", F.struct("reviewed_at", "review_id")).alias(
                "verdict"
            )
        )
    )
    return answers.join(verdicts, "event_id", "left")
