"""JSON Lines landing files. Clients write one per minute under hourly directories and may append during reads."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanlake.schemas import ARRIVAL_COLUMNS, LONG, STRING, struct_schema
from spanlake.sources import files

# Read progress per file: the byte offset reached (`end`) and the number of `lines` read so far.
FILE_PROGRESS = struct_schema(file_path=STRING, end=LONG, lines=LONG)
# A line-aligned byte range from `start` to `end`, preceded by `lines_before` lines in the file.
FILE_SPLIT = struct_schema(FILE_PROGRESS, start=LONG, lines_before=LONG)

_HOUR_PARTITION_PATTERN = r"(?s)\A(?:.*/)?year=(\d+)/month=(\d+)/day=(\d+)/hour=(\d+)/"
_STRETCH_BYTES = 16 * 1024 * 1024


def arrival_from_path(path: str) -> dict[str, Column]:
    """Extract the `year`, `month`, `day` and `hour` partition values from a file path, or null if missing."""
    return {
        name: F.regexp_extract(path, _HOUR_PARTITION_PATTERN, group).try_cast("int")
        for group, name in enumerate(ARRIVAL_COLUMNS, start=1)
    }


def plan_unread_splits(
    spark: SparkSession, folder: str, progress: DataFrame, finished: bool
) -> DataFrame:
    """Plan line-aligned splits of about 16 MB for the files under `folder`, starting at their `progress` offsets.

    A final line with no trailing newline may be incomplete, so it is excluded unless the files are `finished`.
    """
    root_uri = files.arrow_uri(spark, folder)

    def find_line_ends(batches):
        import pyarrow as pa
        from pyarrow.fs import FileSystem

        fs, base_path = FileSystem.from_uri(root_uri)
        for batch in batches:
            end_offsets, line_counts = [], []
            for file_path, length, _, start in zip(*batch.to_pydict().values()):
                with fs.open_input_file(f"{base_path}/{file_path}") as stream:
                    data = stream.read_at(min(_STRETCH_BYTES, length - start), start)
                include_unterminated_line = (
                    finished
                    and start + len(data) == length
                    and not data.endswith(b"\n")
                )
                line_counts.append(data.count(b"\n") + include_unterminated_line)
                end_offsets.append(
                    length
                    if include_unterminated_line
                    else start + data.rfind(b"\n") + 1
                )
            yield batch.append_column("end", pa.array(end_offsets)).append_column(
                "count", pa.array(line_counts)
            )

    unread_df = (
        files.list_files(spark, folder)
        .join(progress, "file_path", "left")
        .fillna(0)
        .select("file_path", "length", F.struct("end", "lines").alias("read"))
        .filter(F.col("length") > F.col("read.end"))
    )
    chunks = unread_df.withColumn(
        "cut",
        F.explode(F.sequence("read.end", F.col("length") - 1, F.lit(_STRETCH_BYTES))),
    )
    file_window = Window.partitionBy("file_path").orderBy("cut")
    return (
        _repartition_splits(chunks, "cut")
        .mapInArrow(find_line_ends, struct_schema(chunks.schema, end=LONG, count=LONG))
        .filter(F.col("count") > 0)
        .withColumn("lines", F.col("read.lines") + F.sum("count").over(file_window))
        .withColumn("lines_before", F.col("lines") - F.col("count"))
        .withColumn("start", F.coalesce(F.lag("end").over(file_window), "read.end"))
        .select(*FILE_SPLIT.names)
    )


def read_splits(splits: DataFrame, folder: str) -> DataFrame:
    """Return the `file_path`, 1-based `position` and `line_text` of every line in `splits`.

    Spark's built-in readers only accept whole files, so tasks fetch the byte ranges with PyArrow file systems.
    """
    root_uri = files.arrow_uri(splits.sparkSession, folder)

    def read_lines(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc
        from pyarrow.fs import FileSystem

        fs, base_path = FileSystem.from_uri(root_uri)
        for split in (split for batch in batches for split in batch.to_pylist()):
            with fs.open_input_file(f"{base_path}/{split['file_path']}") as stream:
                data = stream.read_at(split["end"] - split["start"], split["start"])
            positions = np.arange(split["lines_before"], split["lines"]) + 1
            lines = pc.split_pattern(pa.array([data]), "\n").values[: len(positions)]
            paths = pa.repeat(split["file_path"], len(lines))
            yield pa.record_batch(
                {"file_path": paths, "position": positions, "line": lines}
            )

    lines = _repartition_splits(splits, "start").mapInArrow(
        read_lines, "file_path string, position long, line binary"
    )
    return lines.select(
        "file_path",
        "position",
        F.make_valid_utf8(F.col("line").cast("string")).alias("line_text"),
    )


def _repartition_splits(splits: DataFrame, offset_column: str) -> DataFrame:
    """Repartition explicitly: each row represents a large byte range, so Spark must not size tasks by row volume."""
    return splits.repartition(
        splits.sparkSession.sparkContext.defaultParallelism, "file_path", offset_column
    )


def original_path(stored: str) -> Column:
    """Decode a relative path written by `restore_files` back to its original `file_path`."""
    segments = F.transform(
        F.split(stored, "/"),
        lambda segment: F.url_decode(F.regexp_replace(segment, r"\A-", "")),
    )
    return F.array_join(segments, "/")


def restore_files(
    lines: DataFrame, folder: str, part: int = 1, num_parts: int = 1
) -> None:
    """Rebuild files under `folder` from a DataFrame of `file_path`, `line_no` and `line_text`.

    Only the first `part / num_parts` of each file's bytes are written. Spark cannot control output
    file names, so each task streams its sorted lines through PyArrow file systems, one batch at a time.
    Task retries are idempotent: they write the same bytes to the same files.
    """
    files.touch(lines.sparkSession, f"{folder}/_restored")
    root_uri = files.arrow_uri(lines.sparkSession, folder)

    def write_files(batches):
        from itertools import groupby, pairwise
        from urllib.parse import quote

        import pyarrow as pa
        import pyarrow.compute as pc
        from pyarrow.fs import FileSystem

        def escape_segment(segment):
            # Prevent path traversal and names that Spark treats as hidden.
            return quote(segment if segment[:1].isalnum() else f"-{segment}", safe="=")

        def iter_chunks():
            for batch in batches:
                offsets = [
                    0,
                    *pc.run_end_encode(batch["file_path"]).run_ends.to_pylist(),
                ]
                chunks = pc.binary_join(
                    pa.ListArray.from_arrays(offsets, batch["line"]), ""
                )
                for (start, _), chunk in zip(pairwise(offsets), chunks):
                    yield (
                        batch["file_path"][start].as_py(),
                        batch["bytes"][start].as_py(),
                    ), chunk.as_buffer()

        fs, base_path = FileSystem.from_uri(root_uri)
        for (file_path, size), file_chunks in groupby(
            iter_chunks(), lambda chunk: chunk[0]
        ):
            path = "/".join([base_path, *map(escape_segment, file_path.split("/"))])
            fs.create_dir(path.rpartition("/")[0])
            with fs.open_output_stream(path, compression=None) as stream:
                for _, data in file_chunks:
                    stream.write(data[: size * part // num_parts - stream.tell()])
        yield from ()

    terminated_df = lines.select(
        "file_path", "line_no", F.concat("line_text", F.lit("\n")).alias("line")
    )
    output_df = terminated_df.withColumn(
        "bytes", F.sum(F.octet_length("line")).over(Window.partitionBy("file_path"))
    )
    output_df.sortWithinPartitions("file_path", "line_no").mapInArrow(
        write_files, "nothing string"
    ).collect()
