"""Regularised linear models over bags of terms and numeric columns, as storable ML pipelines."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanlake.functions.measures import total
from spanlake.sources.scratch import Scratch

# Training ends when the loss stops falling, not after some number of steps.
_CONVERGENCE_PARAMS = {"maxIter": 2**31 - 1, "tol": 1e-4}


def tag(*columns: str) -> Column:
    """A term that stands for the values of categorical columns, such as `model=small`."""
    return F.concat_ws("=", F.lit("+".join(columns)), *columns)


def _build_constant_model(value: float) -> PipelineModel:
    statement = f"SELECT *, double({float(value)!r}) AS prediction FROM __THIS__"
    return PipelineModel([SQLTransformer(statement=statement)])


def _fit_pipeline(
    train: DataFrame,
    numbers: Sequence[str],
    slots: Mapping[str, int],
    learner: Estimator,
) -> PipelineModel:
    # Each column of terms is hashed into so many weights of its own. No term is left out, however many there are.
    bags = [
        HashingTF(
            inputCol=name, outputCol=f"{name}_bag", binary=True, numFeatures=slots[name]
        )
        for name in slots
    ]
    features = VectorAssembler(
        inputCols=[*(bag.getOutputCol() for bag in bags), *numbers],
        outputCol="features",
    )
    return Pipeline(stages=[*bags, features, learner]).fit(train)


def _stored(model: PipelineModel, path: str) -> PipelineModel:
    # A model fresh from training refers to the session through its summary, so tasks cannot be sent it.
    model.save(path)
    return PipelineModel.load(path)


def fit_logistic_regression(
    train: DataFrame,
    numbers: Sequence[str],
    slots: Mapping[str, int],
    shrinkage: float,
    path: str,
) -> PipelineModel:
    """A logistic regression of the boolean `label`, stored at `path`; a constant given only one class.

    `shrinkage` is the precision of a normal prior on the weights, so it fades as the data grows.
    Equal examples are folded into one weighted row first, which is all that the iterations read.
    """
    examples = train.groupBy(
        *slots, *numbers, F.col("label").cast("double").alias("target")
    ).count()
    counts = {
        "rows": total("count"),
        "positives": total(F.when(F.col("target") == 1, F.col("count"))),
    }
    with Scratch(train.sparkSession) as scratch:
        examples, seen = scratch.keep_measured(examples, **counts)
        if seen["positives"] in (0, seen["rows"]):
            return _stored(
                _build_constant_model(
                    (seen["positives"] + 0.001) / (seen["rows"] + 0.002)
                ),
                path,
            )
        learner = LogisticRegression(
            labelCol="target",
            weightCol="count",
            standardization=False,
            **_CONVERGENCE_PARAMS,
        )
        return _stored(
            _fit_pipeline(
                examples, numbers, slots, learner.setRegParam(shrinkage / seen["rows"])
            ),
            path,
        )


def fit_ridge_regression(
    train: DataFrame,
    numbers: Sequence[str],
    slots: Mapping[str, int],
    shrinkage: float,
    path: str,
) -> PipelineModel:
    """A ridge regression of `target`, solved in one pass and stored at `path`; a constant if it never varies."""
    rows, least, greatest = train.agg(
        F.count("*"), F.min("target"), F.max("target")
    ).first()
    if least == greatest:
        return _stored(_build_constant_model(least or 0.0), path)
    learner = LinearRegression(
        labelCol="target",
        regParam=shrinkage / rows,
        standardization=False,
        solver="normal",
    )
    return _stored(_fit_pipeline(train, numbers, slots, learner), path)


def predict(model: PipelineModel, rows: DataFrame, name: str) -> DataFrame:
    """`rows` with the model's probability or quantity in the column `name`."""
    scored = model.transform(rows)
    estimate = (
        vector_to_array("probability")[1]
        if "probability" in scored.columns
        else F.col("prediction")
    )
    return scored.select(*rows.columns, estimate.alias(name))


def area_under_roc(scored: DataFrame, score: str) -> float | None:
    """How well the probability `score` ranks the boolean `label`: 0.5 is chance. None without both classes.

    Scores are rounded to four decimals, so that at most 10,001 pairs of counts are fetched.
    """
    levels = (
        scored.groupBy(F.round(score, 4))
        .agg(F.count_if("label"), F.count_if(~F.col("label")))
        .collect()
    )
    positives = negatives = wins = 0
    for _, level_positives, level_negatives in sorted(levels):
        wins += level_positives * (negatives + level_negatives / 2)
        positives += level_positives
        negatives += level_negatives
    return wins / (positives * negatives) if positives and negatives else None
