"""File listing, marker and move utilities for any Hadoop-compatible file system.

This module never deletes anything. Only `Scratch` does, and only inside the directory it created.
"""

import re
from bisect import bisect_left
from collections.abc import Iterable
from contextlib import AbstractContextManager
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spanlake.session import settings

# File systems with atomic directory renames. Object stores copy every file instead.
_RENAMING_SCHEMES = ("file", "hdfs", "viewfs", "abfs", "abfss")
_FILE_METADATA_TYPE = "struct<file_path: string, file_size: bigint, row_index: bigint>"


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.makeQualified(jvm_path).toString()


def is_inside(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether `path` is `folder` or one of its descendants."""
    return f"{qualify_path(spark, path)}/".startswith(f"{qualify_path(spark, folder)}/")


def arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert `path` to a URI that tasks can open with PyArrow file systems."""
    fs, jvm_path = hadoop_path(spark, path)
    return re.sub(r"\As3a:", "s3:", fs.makeQualified(jvm_path).toUri().toASCIIString())


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def existing_paths(spark: SparkSession, folder: str, names: Iterable[str]) -> list[str]:
    """Return the relative paths in `names` that exist under `folder`, sorted."""
    fs, jvm_path = hadoop_path(spark, folder)
    return [name for name in sorted(names) if fs.exists(jvm_path.suffix(f"/{name}"))]


def last_sequence_number(spark: SparkSession, folder: str) -> int:
    """Return the highest file number (`1`, `2`, ...) in `folder`, or 0. Uses binary search to avoid a listing."""
    upper = 1
    while exists(spark, f"{folder}/{upper}"):
        upper *= 2
    candidates = range(upper // 2 + 1, upper)
    return upper // 2 + bisect_left(
        candidates, True, key=lambda number: not exists(spark, f"{folder}/{number}")
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of `folder`, or an empty list if it is missing or a file."""
    fs, jvm_path = hadoop_path(spark, folder)
    if not fs.isDirectory(jvm_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jvm_path))


def has_partitions(spark: SparkSession, table: str) -> bool:
    """Return whether `table` has any partition directories."""
    return bool(partition_folders(spark, table, 1))


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted relative paths under `folder` that match the glob `pattern`."""
    fs, jvm_path = hadoop_path(
        spark, re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", folder) + f"/{pattern}"
    )
    paths = (status.getPath().toString() for status in fs.globStatus(jvm_path) or ())
    return sorted(
        "/".join(path.split("/")[-pattern.count("/") - 1 :]) for path in paths
    )


def partition_folders(spark: SparkSession, table: str, depth: int) -> list[str]:
    """Return the relative paths of the partition directories `depth` levels below `table`."""
    return glob_paths(spark, table, "/".join(["*=*"] * depth))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the relative `file_path` and `length` of every non-hidden, non-empty file under `folder`."""
    fs, jvm_path = hadoop_path(spark, folder)
    root = fs.makeQualified(jvm_path).toUri().getPath().rstrip("/")
    with fast_listing_settings(spark, folder):
        files_df = spark.read.load(
            folder, "binaryFile", recursiveFileLookup=True, ignoreMissingFiles=True
        )
    absolute_path = F.regexp_replace("path", r"\A[^/]*:(//[^/]*)?", "")
    return files_df.select(
        F.substr(absolute_path, F.lit(len(root) + 2)).alias("file_path"), "length"
    )


def folder_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under `folder`."""
    fs, jvm_path = hadoop_path(spark, folder)
    return fs.getContentSummary(jvm_path).getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    fs, jvm_path = hadoop_path(spark, path)
    fs.createNewFile(jvm_path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, jvm_path = hadoop_path(spark, path)
    if not fs.exists(jvm_path):
        return None
    stream = fs.open(jvm_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file via a temporary file and a rename, so readers never see a partial write."""
    fs, jvm_path = hadoop_path(spark, path)
    temp_path = jvm_path.getParent().suffix(f"/.{uuid4().hex}")
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(jvm_path) or not fs.rename(temp_path, jvm_path):
        raise OSError(f"could not create {path}")


def move_data_files(spark: SparkSession, source: str, target: str, depth: int) -> None:
    """Move the data files `depth` partition levels below `source` to the same partitions under `target`.

    Directories missing from the target are renamed where that is atomic; Spark tasks move the remaining files.
    Each file is in exactly one of the two locations at any time, so an interrupted move can be resumed by
    calling this again. Both directories must be on the same file system.
    """
    fs, _ = hadoop_path(spark, source)
    has_atomic_rename = fs.getUri().getScheme() in _RENAMING_SCHEMES
    if not exists(spark, source) or (
        has_atomic_rename and _rename_folders(spark, source, target, depth)
    ):
        return
    source_uri = arrow_uri(spark, source)
    target_uri = arrow_uri(spark, target)

    def move_files(batches):
        from pyarrow.fs import FileSystem

        (arrow_fs, source_root), (_, target_root) = FileSystem.from_uri(
            source_uri
        ), FileSystem.from_uri(target_uri)
        for name in (
            name for batch in batches for name in batch["file_path"].to_pylist()
        ):
            arrow_fs.create_dir(f"{target_root}/{name}".rpartition("/")[0])
            try:
                arrow_fs.move(f"{source_root}/{name}", f"{target_root}/{name}")
            except FileNotFoundError:
                # Another attempt of this task may have already moved the file.
                if not arrow_fs.get_file_info(f"{target_root}/{name}").is_file:
                    raise
        yield from ()

    list_files(spark, source).mapInArrow(move_files, "nothing string").collect()


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move all data files from `source` to `target` with an atomic rename, falling back to `move_data_files`."""
    fs, source_root = hadoop_path(spark, source)
    _, target_root = hadoop_path(spark, target)
    if (
        fs.getUri().getScheme() in _RENAMING_SCHEMES
        and fs.exists(source_root)
        and not fs.exists(target_root)
    ):
        fs.mkdirs(target_root.getParent())
        fs.rename(source_root, target_root)
    move_data_files(spark, source, target, depth=0)


def _rename_folders(spark: SparkSession, source: str, target: str, depth: int) -> bool:
    """Rename the topmost partition directories missing from `target`, and return whether everything was moved."""
    fs, source_root = hadoop_path(spark, source)
    _, target_root = hadoop_path(spark, target)
    fs.mkdirs(target_root)
    moved = [depth > 0]
    for name in (
        (name for name in list_names(spark, source) if "=" in name) if depth else ()
    ):
        if fs.exists(target_root.suffix(f"/{name}")):
            moved.append(
                _rename_folders(
                    spark, f"{source}/{name}", f"{target}/{name}", depth - 1
                )
            )
        else:
            moved.append(
                fs.rename(
                    source_root.suffix(f"/{name}"), target_root.suffix(f"/{name}")
                )
            )
    return all(moved)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with `schema` that the optimizer knows is empty."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).limit(0)


def fast_listing_settings(spark: SparkSession, path: str) -> AbstractContextManager:
    """Return a context manager that tunes file listing under `path` to avoid launching one task per file.

    Local file systems are listed on the driver; other stores use a few tasks per core.
    """
    if hadoop_path(spark, path)[0].getUri().getScheme() == "file":
        return settings(
            spark, {"spark.sql.sources.parallelPartitionDiscovery.threshold": "10000"}
        )
    num_tasks = 4 * spark.sparkContext.defaultParallelism
    return settings(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks)},
    )


def read_parquet(
    spark: SparkSession, path: str, schema: StructType, folders: list[str] | None = None
) -> DataFrame:
    """Read a Parquet table with `schema`, returning an empty DataFrame if the table does not exist yet.

    If `folders` is given, only those partition directories are listed.
    """
    if folders == [] or not exists(spark, path):
        return empty_dataframe(spark, schema)
    paths = [f"{path}/{folder}" for folder in folders] if folders else [path]
    reader = spark.read.schema(schema).options(
        **({"basePath": path} if folders else {})
    )
    with fast_listing_settings(spark, path):
        return reader.parquet(*paths).select(*schema.names)


def with_file_metadata(rows: DataFrame) -> DataFrame:
    """Add the `_metadata` column to a `read_parquet` result, using a typed null if the table has no files."""
    try:
        return rows.select("*", rows.metadataColumn("_metadata"))
    except AnalysisException:
        return rows.withColumn("_metadata", F.lit(None).cast(_FILE_METADATA_TYPE))
