"""Helpers for reading, repartitioning and broadcasting corpus tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.operators.evaluation import estimated_bytes
from spanlake.sources.scratch import Scratch
from spanlake.sources.tables import get_input_path

# Row limit for broadcasting a table with a few numeric columns, roughly tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000
_SMALL_TABLE_BYTES = 64 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `pages` or `labels` table from a data directory."""
    return spark.read.parquet(get_input_path(data_dir, name))


def repartition_if_small(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Repartition a small table by `key` if it has too few input files to use all cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if estimated_bytes(df) < _SMALL_TABLE_BYTES and len(df.inputFiles()) < parallelism:
        return df.repartition(parallelism, key)
    return df


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it has at most `MAX_BROADCAST_ROWS` rows."""
    materialized_df, metrics = Scratch(df.sparkSession).keep_measured(
        df, rows=F.count("*")
    )
    return (
        F.broadcast(materialized_df)
        if metrics["rows"] <= MAX_BROADCAST_ROWS
        else materialized_df
    )
