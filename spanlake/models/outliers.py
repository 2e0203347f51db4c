"""Per-agent multivariate outlier detection on conversation duration and token counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = ("conversation_duration_ms", "input_tokens", "output_tokens")

# 99.9th percentile of the score for normally distributed data (chi-squared, 3 degrees of freedom).
OUTLIER_THRESHOLD = 16.27
MIN_SAMPLES = 30
MIN_DETERMINANT = 1e-12

_AXES = range(len(MEASURES))


def _log_features(conversations: DataFrame) -> DataFrame:
    valid_df = conversations.dropna(subset=list(MEASURES)).filter(
        F.least(*MEASURES) >= 0
    )
    return valid_df.select(
        "trace_id", "agent_name", *(F.log1p(name).alias(name) for name in MEASURES)
    )


def fit_patterns(conversations: DataFrame) -> DataFrame:
    """Compute each agent's sample count (`points`) and the `mean` and `covariance` of its log features."""
    # The matrix is symmetric, so sorting each pair lets Spark compute every covariance only once.
    covariance = [
        F.array(*(F.covar_samp(*sorted((a, b))) for b in MEASURES)) for a in MEASURES
    ]
    return (
        _log_features(conversations)
        .groupBy("agent_name")
        .agg(
            F.count("*").alias("points"),
            F.array(*map(F.avg, MEASURES)).alias("mean"),
            F.array(*covariance).alias("covariance"),
        )
    )


def score_outliers(conversations: DataFrame, agent_stats: DataFrame) -> DataFrame:
    """Score each conversation by its squared Mahalanobis distance from its agent's distribution.

    The score is null if the agent has too few samples or a near-singular covariance matrix.
    """

    def entry(row: int, column: int) -> Column:
        return F.col("covariance")[row % 3][column % 3]

    def cofactor(i: int, j: int) -> Column:
        return entry(i + 1, j + 1) * entry(i + 2, j + 2) - entry(i + 1, j + 2) * entry(
            i + 2, j + 1
        )

    determinant = sum(entry(0, j) * cofactor(0, j) for j in _AXES)
    upper_triangle = [(i, j) for i in _AXES for j in _AXES if i <= j]
    inverse_covariances = (
        agent_stats.withColumn("determinant", determinant)
        .filter(
            (F.col("points") >= MIN_SAMPLES) & (F.col("determinant") >= MIN_DETERMINANT)
        )
        .select(
            "agent_name",
            "mean",
            F.array(
                *(cofactor(i, j) / F.col("determinant") for i, j in upper_triangle)
            ).alias("inverse"),
        )
    )
    deviations = [
        F.col(name) - F.col("mean")[axis] for axis, name in enumerate(MEASURES)
    ]
    score = sum(
        (1 if i == j else 2) * F.col("inverse")[index] * deviations[i] * deviations[j]
        for index, (i, j) in enumerate(upper_triangle)
    )
    return (
        _log_features(conversations)
        .join(inverse_covariances, "agent_name", "left")
        .select("trace_id", "agent_name", score.alias("score"))
        .withColumn("is_outlier", (F.col("score") > OUTLIER_THRESHOLD).eqNullSafe(True))
    )
