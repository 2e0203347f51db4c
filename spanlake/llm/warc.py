"""Read and write deterministic, sharded WARC archives.

Pages are range-partitioned and sorted by `page_id`, one shard per range, and each shard rolls over to a new file
at a compressed size limit. Ranges, file names and contents depend only on the pages and parameters, so shard
writes are idempotent. Files are renamed into place once complete, and the manifest commits the archive: readers
only open files listed in it.

Tasks access the folder through Arrow file systems, so it can be on a shared disk, HDFS or an object store.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spanlake.llm import warc_records
from spanlake.llm.batches import blocks
from spanlake.llm.columns import sanitize_text
from spanlake.operators.skew import detect_hot_keys, look_up
from spanlake.sources.files import exists, hadoop_path
from spanlake.sources.scratch import Scratch

_MANIFEST = "manifest"
_MANIFEST_SCHEMA = "file string, records long, bytes long, sha256 string, first_page_id long, last_page_id long"
_RECORD_SCHEMA = (
    "page_id long, url string, record_id string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, file string"
)
_HEADER_BYTES = 600
_INDEX_ROW_BYTES = 100
_BROADCAST_BYTES = 64 << 20
_SAMPLES_PER_SHARD = 16
_BLOCK_BYTES = 4 << 20


def write_archive(
    pages: DataFrame,
    folder: str,
    shard_bytes: int = 4 << 30,
    file_bytes: int = 1 << 30,
    min_shards: int = 32,
    min_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write one record per page, with its UTF-8 encoded `html` as the payload, and return the manifest.

    Payloads of at least `min_revisit_bytes` are deduplicated: the first page by `page_id` (nulls last), then
    `url`, becomes a response record and the rest become revisit records. Rows with the same id, URL and payload
    are written once. Null `html` becomes an empty payload, a null or empty URL is read back as null, and invalid
    URL characters are percent-encoded. `date` is the capture timestamp for all records.

    Each shard holds about `shard_bytes` uncompressed, or less to reach `min_shards`. Only a single-record file
    can exceed `file_bytes`. An interrupted run can be retried; a committed archive is never overwritten.
    """
    spark = pages.sparkSession
    if exists(spark, f"{folder}/{_MANIFEST}"):
        raise FileExistsError(f"{folder} already holds an archive")
    root_uri = _qualify_path(spark, folder)
    staging_dir = f"{folder}/.{_MANIFEST}-{uuid4().hex}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for block in blocks(batches, _BLOCK_BYTES, "payload")
            for row in block.to_pylist()
        )
        deduplicated = (
            next(group)
            for _, group in groupby(rows, itemgetter("page_id", "url", "sha1"))
        )
        for shard, records in groupby(deduplicated, itemgetter("shard")):
            yield pa.RecordBatch.from_pylist(
                list(_write_shard(records, root_uri, shard, file_bytes, date)),
                arrow_schema,
            )

    arrow_schema = to_arrow_schema(StructType.fromDDL(_MANIFEST_SCHEMA))
    with Scratch(spark) as scratch:
        sorted_records = _partition_and_sort_records(
            pages, scratch, shard_bytes, min_shards, min_revisit_bytes
        )
        sorted_records.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.json(
            staging_dir
        )
    fs, staging_path = hadoop_path(spark, staging_dir)
    if not fs.rename(staging_path, hadoop_path(spark, f"{folder}/{_MANIFEST}")[1]):
        raise OSError(f"could not commit the manifest of {folder}")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per archive `file` with its `records`, `bytes`, `sha256`, `first_page_id` and `last_page_id`."""
    return spark.read.schema(_MANIFEST_SCHEMA).json(f"{folder}/{_MANIFEST}")


def read_archive(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read an archive's pages, validating their digests and the manifest's record counts.

    Returns `page_id`, `url`, `record_id`, `record_type`, `refers_to` (the original page id, for revisits), the
    full payload's `payload_bytes` and `payload_digest`, and `file`. `with_payloads` adds each response's `payload`.
    """
    root_uri = _qualify_path(spark, folder)
    schema = StructType.fromDDL(_RECORD_SCHEMA + ", payload binary" * with_payloads)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(root_uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            buffer, buffer_bytes, n_records = [], 0, 0
            with fs.open_input_stream(
                f"{base_path}/{entry['file']}", compression=None, buffer_size=1 << 20
            ) as stream:
                for n_records, page in enumerate(
                    warc_records.read_pages(stream), start=1
                ):
                    buffer.append(page | {"file": entry["file"]})
                    if (
                        buffer_bytes := buffer_bytes
                        + _HEADER_BYTES
                        + page["payload_bytes"]
                    ) >= _BLOCK_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                        buffer, buffer_bytes = [], 0
            if n_records != entry["records"]:
                raise ValueError(
                    f"{entry['file']} has {n_records} records, but the manifest lists {entry['records']}"
                )
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    files = read_manifest(spark, folder).select("file", "records")
    return files.repartitionByRange(max(files.count(), 1), "file").mapInArrow(
        read_partition, schema
    )


def _qualify_path(spark: SparkSession, folder: str) -> str:
    fs, path = hadoop_path(spark, folder)
    return fs.makeQualified(path).toUri().toASCIIString()


def _partition_and_sort_records(
    pages: DataFrame,
    scratch: Scratch,
    shard_bytes: int,
    min_shards: int,
    min_revisit_bytes: int,
) -> DataFrame:
    """Return sorted pages, one `shard` per partition. Revisits reference their `original` and shuffle no payload."""
    payload = sanitize_text("html").cast("binary")
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        F.unhex(F.sha1(payload)).alias("sha1"),
        F.length(payload).cast("long").alias("payload_bytes"),
        payload.alias("payload"),
    )
    index = scratch.keep(hashed_pages.drop("payload"))
    sort_key = F.struct(F.isnull("page_id").alias("has_no_id"), "page_id", "url")
    by_digest = index.where(F.col("payload_bytes") >= min_revisit_bytes).groupBy("sha1")
    duplicate_groups = by_digest.agg(
        F.min(sort_key).alias("first"), F.count("*").alias("pages")
    ).where("pages > 1")
    estimated_bytes = F.zeroifnull(
        F.sum(_INDEX_ROW_BYTES + F.zeroifnull(F.octet_length("first.url")))
    )
    originals, metrics = scratch.keep_measured(duplicate_groups, bytes=estimated_bytes)
    can_broadcast = metrics["bytes"] <= _BROADCAST_BYTES
    originals, hot_keys = (
        (F.broadcast(originals), None)
        if can_broadcast
        else (originals, detect_hot_keys(index, "sha1"))
    )

    def with_original(df: DataFrame) -> DataFrame:
        joined = look_up(df, originals, ["sha1"], hot_keys)
        return joined.select(
            *df.columns,
            F.when(F.col("first") != sort_key, F.col("first")).alias("original"),
        )

    is_response = F.isnull("original")
    records = with_original(hashed_pages).withColumn(
        "payload", F.when(is_response, F.col("payload")).otherwise(b"")
    )
    size = _HEADER_BYTES + F.when(is_response, F.col("payload_bytes")).otherwise(0)
    sizes = scratch.keep(
        with_original(index.distinct()).select("page_id", size.alias("size"))
    )
    splits = [
        float("-inf"),
        *_compute_range_bounds(sizes, shard_bytes, min_shards),
        float("inf"),
    ]

    bucketizer = Bucketizer(splits=splits, inputCol="place", outputCol="range")
    range_key = F.coalesce(F.col("page_id").cast("double"), F.lit(splits[0]))
    bucketed = bucketizer.transform(records.withColumn("place", range_key))
    sharded = bucketed.select(
        *records.columns, F.col("range").cast("int").alias("shard")
    )
    return sharded.repartitionById(len(splits) - 1, "shard").sortWithinPartitions(
        "page_id", "url", "sha1"
    )


def _compute_range_bounds(
    sizes: DataFrame, shard_bytes: int, min_shards: int
) -> list[float]:
    """Return the page ids to use as shard boundaries.

    Spark's range partitioner resamples on every run. For determinism, sample pages by id hash with probability
    proportional to size, and use every 16th sampled id as a boundary. This collects about 16 ids per shard.
    """
    total_bytes = sizes.agg(F.zeroifnull(F.sum("size"))).first()[0]
    bytes_per_sample = max(
        min(shard_bytes, total_bytes // min_shards) // _SAMPLES_PER_SHARD, 1
    )
    sample = sizes.dropna().where(
        F.pmod(F.xxhash64("page_id"), F.lit(bytes_per_sample)) < F.col("size")
    )
    sampled_ids = sorted(
        page_id
        for (page_id,) in sample.select(F.col("page_id").cast("double"))
        .distinct()
        .collect()
    )
    return sampled_ids[_SAMPLES_PER_SHARD::_SAMPLES_PER_SHARD] or [2.0**64]


def _write_shard(
    pages: Iterator[dict], root_uri: str, shard: int, file_bytes: int, date: str
) -> Iterator[dict]:
    """Write each of a shard's files to a temporary path, rename it into place and yield its manifest entry."""
    fs, base_path = FileSystem.from_uri(root_uri)
    records = (
        (page["page_id"], warc_records.build_page_record(page, date)) for page in pages
    )
    (page_id, record), file_index = next(records), 0
    while record:
        file_name = f"shard-{shard:06d}-{file_index:05d}.warc.gz"
        temp_path = f"{base_path}/.{file_name}.{uuid4().hex}.open"
        warcinfo = warc_records.build_warcinfo_record(file_name, date)
        entry = {
            "file": file_name,
            "records": 0,
            "bytes": len(warcinfo),
            "first_page_id": page_id,
        }
        checksum = hashlib.sha256(warcinfo)
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            stream.write(warcinfo)
            while record and (
                not entry["records"] or entry["bytes"] + len(record) <= file_bytes
            ):
                stream.write(record)
                checksum.update(record)
                entry["records"] += 1
                entry["bytes"] += len(record)
                entry["last_page_id"] = page_id
                page_id, record = next(records, (None, None))
        fs.move(temp_path, f"{base_path}/{file_name}")
        yield entry | {"sha256": checksum.hexdigest()}
        file_index += 1
