"""Validate Bronze rows against the event model and quarantine the invalid ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.operators.evaluation import with_column_once
from spanlake.operators.event_model import validation_rules, violation_codes
from spanlake.schemas import BRONZE, STRING, struct_schema
from spanlake.session import settings
from spanlake.sources.files import read_parquet

# Keeping both output files open lets a task skip sorting its rows by partition.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def quarantine_invalid(bronze: DataFrame, path: str) -> dict[str, int]:
    """Write each full row to `verdict=valid` or `verdict=quarantined` under `path`, in a single scan.

    Returns the number of rows that violate each rule.
    """
    verdict = F.when(F.col("violations") == "", "valid").otherwise("quarantined")
    validated_df = with_column_once(bronze, "violations", violation_codes()).withColumn(
        "verdict", verdict
    )
    with settings(bronze.sparkSession, _CONCURRENT_WRITER_SETTINGS):
        validated_df.write.parquet(path, partitionBy="verdict")
    violated_rules = read_quarantine(bronze.sparkSession, path).select(
        F.explode(F.split("violations", ",")).alias("rule")
    )
    return dict.fromkeys(validation_rules(), 0) | dict(
        violated_rules.groupBy("rule").count().collect()
    )


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read the quarantined rows under `path`, including the `violations` column."""
    return read_parquet(
        spark, f"{path}/verdict=quarantined", struct_schema(BRONZE, violations=STRING)
    )
