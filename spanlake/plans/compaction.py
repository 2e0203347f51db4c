"""Small-file compaction for hourly Bronze partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.schemas import ARRIVAL_COLUMNS, INT, LONG, STRING, struct_schema
from spanlake.sources.bronze import Hours, hour_folders, tier_folders
from spanlake.sources.files import with_file_metadata

TARGET_FILE_BYTES = 64 * 1024 * 1024

_PLAN_SCHEMA = struct_schema(folder=STRING, rows=LONG, first_task=INT, tasks=INT)


class RowCountError(RuntimeError):
    """Raised when a compacted partition's row count differs from that of its source files."""


def file_inventory(
    spark: SparkSession, bronze: str, hours: Hours | None = None
) -> DataFrame:
    """Count the `files`, `bytes` and `rows` in each hourly partition `folder`. Only file footers are read."""
    table = tier_folders(spark, bronze)
    partition_cols = [
        F.col(name).try_cast("int").alias(name) for name in ARRIVAL_COLUMNS
    ]
    return (
        with_file_metadata(
            table.read(hour_folders(spark, bronze, hours), struct_schema())
        )
        .groupBy(
            table.folder, *partition_cols, "_metadata.file_path", "_metadata.file_size"
        )
        .count()
        .groupBy("folder", *ARRIVAL_COLUMNS)
        .agg(
            F.count("*").alias("files"),
            F.sum("file_size").alias("bytes"),
            F.sum("count").alias("rows"),
        )
    )


def compact_bronze(
    spark: SparkSession,
    bronze: str,
    hours: Hours | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> dict[str, int]:
    """Compact hot-tier partitions that have too many files for their size. Rows keep their values and partition.

    Rows are staged and their counts verified before any partition is overwritten. A run interrupted while
    overwriting is completed by the next one. Only compact `hours` that no longer receive data;
    files in other partitions are never listed or opened.
    """
    table = tier_folders(spark, bronze).recover()
    target_file_count = F.greatest(
        F.round(F.col("bytes") / target_bytes), F.lit(1)
    ).cast("int")
    fragmented = file_inventory(spark, bronze, hours).filter(
        target_file_count < F.col("files")
    )
    plan, first_task = [], 0
    for folder, row_count, num_tasks in fragmented.select(
        "folder", "rows", target_file_count
    ).collect():
        plan.append((folder, row_count, first_task, num_tasks))
        first_task += num_tasks
    if not plan:
        return {"hours": 0, "rows": 0}

    expected_counts = {folder: row_count for folder, row_count, *_ in plan}
    stored = table.read(list(expected_counts))
    position_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias(
        "place"
    )
    assigned = (
        stored.select(F.struct("*").alias("row"), table.folder, position_hash)
        .join(
            F.broadcast(spark.createDataFrame(plan, _PLAN_SCHEMA).coalesce(1)), "folder"
        )
        .select(
            "row.*",
            (F.col("first_task") + F.pmod("place", "tasks")).cast("int").alias("_task"),
        )
    )
    with table.note() as entry:
        if (
            dict(entry.keep(assigned, "rows").groupBy(table.folder).count().collect())
            != expected_counts
        ):
            raise RowCountError(f"compaction would change the row counts of {bronze}")
        table.commit(entry)
    return {"hours": len(expected_counts), "rows": sum(expected_counts.values())}
