"""Helpers to avoid recomputing columns and DataFrames, and to measure them without extra actions."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spanlake.functions.measures import total
from spanlake.session import settings

# This AQE rule prunes completed stages when a later one is empty, which loses their observed metrics.
_KEEP_OBSERVED_STAGES = {
    "spark.sql.adaptive.optimizer.excludedRules": (
        "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
    )
}


def with_column_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Like `withColumn`, but evaluate `expr` only once. Use for parsing and other expensive expressions.

    Spark inlines a projected expression into every filter that uses it, but not a generator's output.
    """
    return rows.withColumn(name, F.explode(F.array(expr)))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for `rows`: close for stored data, otherwise an overestimate."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


class RowCounter:
    """Counts rows at several points in a query plan during a single action.

    Use the counts for reporting only: a task retried after an executor loss is counted twice.
    """

    def __init__(self):
        self._observations: dict[str, Observation] = {}

    def __call__(
        self, name: str, rows: DataFrame, weight: str | None = None
    ) -> DataFrame:
        """Observe the row count of `rows` under `name`, or the sum of the `weight` column if given."""
        self._observations[name] = Observation()
        return rows.observe(
            self._observations[name],
            (total(weight) if weight else F.count("*")).alias("rows"),
        )

    def __getitem__(self, name: str) -> int:
        return self._observations[name].get["rows"]


@contextmanager
def counting(spark: SparkSession) -> Iterator[RowCounter]:
    """Yield a `RowCounter` for an action that runs inside the `with` block."""
    with settings(spark, _KEEP_OBSERVED_STAGES):
        yield RowCounter()
