"""Table writers for the two supported operations: appending files and overwriting partitions."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.operators.evaluation import estimated_bytes
from spanlake.session import settings
from spanlake.sources import files
from spanlake.sources.scratch import Scratch

GZIP_PARQUET = {"format": "parquet", "compression": "gzip"}
PLAIN_TEXT = {"format": "text"}

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_STAGING_DIR = "_deliveries"

# Bounds on the amount of shuffle data written per task.
_MIN_TASK_BYTES = 4 * 1024 * 1024
_MAX_TASK_BYTES = 256 * 1024 * 1024

# Approximate ratio of shuffle size to Parquet size for the same rows.
_SHUFFLE_EXPANSION_FACTOR = 4


def partition_path(partition_columns: Sequence[str]) -> Column:
    """Build a column with each row's partition path, such as `agent=x/utc_day=2026-05-01`.

    Partition values must be numbers, dates or strings that need no escaping in a path.
    """
    segments = [
        F.concat(
            F.lit(f"{name}="),
            F.coalesce(F.col(name).cast("string"), F.lit(_NULL_PARTITION)),
        )
        for name in partition_columns
    ]
    return F.concat_ws("/", *segments)


def _get_task_size_settings(rows: DataFrame) -> dict[str, str]:
    """Return AQE settings that let small writes use all cores and large writes produce large files."""
    bytes_per_core = (
        _SHUFFLE_EXPANSION_FACTOR
        * estimated_bytes(rows)
        // rows.sparkSession.sparkContext.defaultParallelism
    )
    task_bytes = min(max(bytes_per_core, _MIN_TASK_BYTES), _MAX_TASK_BYTES)
    return {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(task_bytes),
        # File creation has a fixed cost regardless of size, so spread tiny partitions across tasks too.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }


def write_partitions(
    rows: DataFrame,
    path: str,
    partition_columns: Sequence[str],
    mode: str = "errorifexists",
    sort_columns: Sequence[str] = (),
    options: dict = GZIP_PARQUET,
) -> None:
    """Write `rows` to a partitioned table as well-sized files sorted by `sort_columns`.

    Rebalancing sends a small partition to a single task and splits a large one across many.
    """
    rebalanced_df = rows.hint("rebalance", *partition_columns)
    if sort_columns:
        rebalanced_df = rebalanced_df.sortWithinPartitions(
            *partition_columns, *sort_columns
        )
    with settings(rows.sparkSession, _get_task_size_settings(rows)):
        write_as_distributed(rebalanced_df, path, partition_columns, mode, options)


def write_as_distributed(
    rows: DataFrame,
    path: str,
    partition_columns: Sequence[str],
    mode: str,
    options: dict = GZIP_PARQUET,
) -> None:
    """Write one file per task and partition. Mode `overwrite` replaces only the partitions present in `rows`."""
    rows.write.save(
        path,
        mode=mode,
        partitionBy=list(partition_columns),
        partitionOverwriteMode="dynamic",
        **options,
    )


def write_empty_partitions(
    template_df: DataFrame,
    path: str,
    folders: Iterable[str],
    options: dict = GZIP_PARQUET,
) -> None:
    """Overwrite the given partitions with zero rows.

    Dynamic partition overwrite would leave their old rows in place. `template_df` provides the data file schema.
    """
    for folder in folders:
        template_df.limit(0).write.save(f"{path}/{folder}", mode="overwrite", **options)


def append_once(
    rows: DataFrame, path: str, write_id: str, partition_columns: Sequence[str]
) -> None:
    """Append `rows` to a Parquet table exactly once, using `write_id` as the idempotency key.

    Files are staged, marked as complete and then moved into the partition directories. A retry that
    finds the completion marker only moves the remaining files. Unlike Spark's streaming file sink,
    this keeps the table as plain Parquet, which batch jobs can also append to and compact.
    """
    spark = rows.sparkSession
    staging_dir = f"{path}/{_STAGING_DIR}/{write_id}"
    depth = len(partition_columns)
    for name in files.list_names(spark, staging_dir):
        if name.endswith(".complete"):
            files.move_data_files(
                spark,
                f"{staging_dir}/{name.removesuffix('.complete')}/rows",
                path,
                depth,
            )
            return
    attempt = Scratch(spark, staging_dir, survives_exit=True)
    write_partitions(rows, attempt.path("rows"), partition_columns)
    files.touch(spark, f"{attempt.root}.complete")
    files.move_data_files(spark, attempt.path("rows"), path, depth)
    attempt.close()


def recover_staged_writes(spark: SparkSession, path: str, depth: int) -> list[str]:
    """Commit interrupted writes that were fully staged, and return the directories of incomplete attempts."""
    staging_root = f"{path}/{_STAGING_DIR}"
    incomplete_dirs = []
    for staged_path in (
        *files.glob_paths(spark, staging_root, "*/*/rows"),
        *files.glob_paths(spark, staging_root, "*/*/*/rows"),
    ):
        attempt_dir = f"{staging_root}/{staged_path.removesuffix('/rows')}"
        if files.exists(spark, f"{attempt_dir}.complete"):
            files.move_data_files(spark, f"{attempt_dir}/rows", path, depth)
        else:
            incomplete_dirs.append(attempt_dir)
    return incomplete_dirs
