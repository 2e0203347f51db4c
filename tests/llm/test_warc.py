"""Tests for writing and reading WARC archives."""

import base64
import gzip
import hashlib
import zlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import DataFrameWriter

from spanlake.llm import warc
from spanlake.operators.skew import HOT_KEY_ROWS
from spanlake.session import settings
from tests.llm.corpus import LONG_TEXT, sort_rows, make_pages, generate_text

PAGE_ROWS = [
    (n * 7 % 300, f"http://example.org/{n}", generate_text(n if n % 3 else 0, 60))
    for n in range(300)
]
SHARD_OPTIONS = {"min_shards": 4, "file_bytes": 12_000}


def read_warc_files(directory: Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in sorted(directory.glob("*.warc.gz"))
    }


def split_gzip_members(data: bytes) -> list[bytes]:
    members = []
    while data:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(data))
        data = decompressor.unused_data
    return members


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("warc") / "an archive"
    warc.write_archive(make_pages(spark, PAGE_ROWS), str(archive_dir), **SHARD_OPTIONS)
    return archive_dir


def test_edge_case_pages_round_trip_as_responses_and_revisits(spark, tmp_path):
    # The last URL and payload deliberately mimic WARC record framing.
    injection_payload = "x\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    rows = [
        (5, "u5", "same é"),
        (3, "u3", "same é"),
        (3, "u3", "same é"),
        (None, "u", "same é"),
        (-1, None, None),
    ]
    rows += [
        (2**63 - 1, "", ""),
        (None, "v", "alone"),
        (8, "u8", LONG_TEXT),
        (9, "a b\r\nPage-ID: 1", injection_payload),
    ]
    warc.write_archive(make_pages(spark, rows), str(tmp_path))
    actual = warc.read_archive(spark, str(tmp_path)).drop("record_id", "file").collect()

    def make_record(page_id, url, html, refers_to=None):
        payload = html.encode()
        record_type = "response" if refers_to is None else "revisit"
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return (
            page_id,
            url,
            record_type,
            refers_to,
            len(payload),
            digest,
            payload if refers_to is None else None,
        )

    assert sort_rows(actual) == sort_rows(
        [
            make_record(3, "u3", "same é"),
            make_record(5, "u5", "same é", 3),
            make_record(None, "u", "same é", 3),
            make_record(-1, None, ""),
            make_record(2**63 - 1, None, "", -1),
            make_record(None, "v", "alone"),
            make_record(8, "u8", LONG_TEXT),
            make_record(9, "a%20b%0D%0APage-ID:%201", injection_payload),
        ]
    )


def test_files_are_sorted_within_size_limit_and_match_manifest(spark, archive):
    files = read_warc_files(archive)
    manifest = warc.read_manifest(spark, str(archive)).orderBy("file").collect()
    assert [entry.file for entry in manifest] == list(files)
    assert len({name[:12] for name in files}) > 1 and any(
        "-00001." in name for name in files
    )
    page_ids = []
    for entry in manifest:
        assert entry.bytes == len(files[entry.file]) <= SHARD_OPTIONS["file_bytes"]
        assert entry.sha256 == hashlib.sha256(files[entry.file]).hexdigest()
        warcinfo, *records = split_gzip_members(files[entry.file])
        assert b"WARC-Type: warcinfo" in warcinfo and len(records) == entry.records
        for record in records:
            header, _, body = record.partition(b"\r\n\r\n")
            fields = dict(
                line.split(": ", 1) for line in header.decode().split("\r\n")[1:]
            )
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and body[int(fields["Content-Length"]) :] == b"\r\n\r\n"
            )
            page_ids.append(int(fields["Page-ID"]))
        assert (entry.first_page_id, entry.last_page_id) == (
            page_ids[-len(records)],
            page_ids[-1],
        )
    assert page_ids == list(range(300))


def test_interrupted_write_commits_nothing_and_retry_is_byte_identical(
    spark, archive, tmp_path, monkeypatch
):
    write_json = DataFrameWriter.json

    def write_then_interrupt(*args):
        write_json(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(DataFrameWriter, "json", write_then_interrupt)
        warc.write_archive(make_pages(spark, PAGE_ROWS), str(tmp_path), **SHARD_OPTIONS)
    assert not (tmp_path / "manifest").exists()
    monkeypatch.setattr(warc, "_BROADCAST_BYTES", 0)
    with settings(spark, {HOT_KEY_ROWS: "5"}):
        warc.write_archive(
            make_pages(spark, PAGE_ROWS[::-1]).repartition(5),
            str(tmp_path),
            **SHARD_OPTIONS,
        )
    assert read_warc_files(tmp_path) == read_warc_files(archive)
    assert not list(tmp_path.glob("*.open"))
    with pytest.raises(FileExistsError):
        warc.write_archive(make_pages(spark, PAGE_ROWS), str(tmp_path))


def test_small_payloads_are_not_deduplicated_and_corruption_is_detected(
    spark, tmp_path
):
    warc.write_archive(
        make_pages(spark, [(1, "u", "tiny"), (2, "v", "tiny")]),
        str(tmp_path),
        min_revisit_bytes=5,
    )
    assert [
        row.record_type for row in warc.read_archive(spark, str(tmp_path)).collect()
    ] == ["response"] * 2
    ((name, data),) = read_warc_files(tmp_path).items()
    (tmp_path / name).write_bytes(
        gzip.compress(gzip.decompress(data).replace(b"tiny", b"tidy"))
    )
    with pytest.raises(PythonException, match="damaged"):
        warc.read_archive(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert warc.write_archive(make_pages(spark, []), str(tmp_path)).isEmpty()
    assert warc.read_archive(spark, str(tmp_path)).isEmpty()
