"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from gzip import GzipFile
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

_VERSION = "WARC/1.1"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_DEFAULT_URL = "about:blank"
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"


def digest(data: bytes) -> str:
    """Return the SHA-1 digest in upper-case Base32."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_page_record(page: Mapping, date: str) -> bytes:
    """Build a record from a page with `page_id`, `url`, `sha1`, `payload_bytes` and either `payload` or `original`.

    Revisit records include the HTTP header but no payload. Headers are generated deterministically from the
    arguments. The extension fields `Page-ID` and `Refers-To-Page-ID` store the page ids.
    """
    original = page["original"]
    payload_digest = base64.b32encode(page["sha1"]).decode()
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], page["url"], payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _make_record_id(
                original["page_id"], original["url"], payload_digest
            ),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    block = _serialize_header("HTTP/1.1 200 OK", http_fields) + (
        b"" if original else page["payload"]
    )
    return _serialize_record(
        fields | {"Content-Type": "application/http; msgtype=response"}, block
    )


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the `warcinfo` record written at the start of each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(file_name, date),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: spanlake\r\nformat: WARC File Format 1.1\r\n"
    )


def read_pages(stream: BinaryIO) -> Iterator[dict]:
    """Yield a file's response and revisit records. Raises `ValueError` on invalid framing or a digest mismatch."""
    with GzipFile(fileobj=stream, mode="rb") as reader:
        while version := reader.readline():
            fields = _fields(iter(reader.readline, b""))
            block = reader.read(int(fields["Content-Length"]))
            http_header, _, payload = block.partition(b"\r\n\r\n")
            has_valid_framing = (
                version.startswith(b"WARC/") and reader.read(4) == b"\r\n\r\n"
            )
            is_response = fields["WARC-Type"] == "response"
            digest_inputs = {"WARC-Block-Digest": block} | (
                {"WARC-Payload-Digest": payload} if is_response else {}
            )
            if not has_valid_framing or any(
                fields[name] != f"sha1:{digest(data)}"
                for name, data in digest_inputs.items()
            ):
                raise ValueError(f"the record {fields['WARC-Record-ID']} is damaged")
            if fields["WARC-Type"] in ("response", "revisit"):
                yield {
                    "page_id": _parse_optional_int(fields.get("Page-ID")),
                    "url": (
                        None
                        if fields["WARC-Target-URI"] == _DEFAULT_URL
                        else fields["WARC-Target-URI"]
                    ),
                    "record_id": fields["WARC-Record-ID"],
                    "record_type": fields["WARC-Type"],
                    "refers_to": _parse_optional_int(fields.get("Refers-To-Page-ID")),
                    "payload_bytes": int(
                        _fields(http_header.split(b"\r\n")[1:])["Content-Length"]
                    ),
                    "payload_digest": fields["WARC-Payload-Digest"].removeprefix(
                        "sha1:"
                    ),
                    "payload": payload if is_response else None,
                }


def _serialize_record(fields: Mapping, block: bytes) -> bytes:
    header = _serialize_header(
        _VERSION,
        {
            **fields,
            "WARC-Block-Digest": f"sha1:{digest(block)}",
            "Content-Length": len(block),
        },
    )
    return zlib.compress(header + block + b"\r\n\r\n", wbits=16 + zlib.MAX_WBITS)


def _serialize_header(first_line: str, fields: Mapping) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join([*lines, "", ""]).encode()


def _fields(lines: Iterator[bytes]) -> dict[str, str]:
    fields = {}
    for line in lines:
        if not line.strip():
            break
        name, _, value = line.decode().partition(":")
        fields[name] = value.strip()
    return fields


def _make_record_id(*key_parts) -> str:
    return f"<{uuid5(NAMESPACE_URL, ascii(key_parts)).urn}>"


def _encode_target_uri(url: str | None) -> str:
    return quote(url, safe=_URL_SAFE_CHARS) if url else _DEFAULT_URL


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
