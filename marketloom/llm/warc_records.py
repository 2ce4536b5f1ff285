"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member.

Records are deterministic, with no dependence on the clock or randomness. The extension fields
``WARC-Page-ID`` and ``WARC-Refers-To-Page-ID`` store the page ids from the source table.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_COMPRESSION_LEVEL = 6


class Page(NamedTuple):
    """The page id and URL that distinguish captures of the same payload."""

    page_id: int | None
    url: str | None

    @property
    def target(self) -> str:
        """The header-safe target URI, with whitespace and control characters percent-encoded."""
        return re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), self.url or "about:blank"
        )

    def record_id(self, digest: str, duplicate_index: int = 0) -> str:
        """Return the record id; ``duplicate_index`` is the number of preceding identical rows."""
        return _make_urn(f"{self.page_id} {self.target} {digest} {duplicate_index}")


class Capture(NamedTuple):
    """A parsed response or revisit record. ``payload`` is None for revisits."""

    page_id: int | None
    url: str
    record_id: str
    record_type: str
    payload: bytes | None
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    refers_to_record: str | None


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the warcinfo record written at the start of each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_urn(f"{file_name} {date}"),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _record(
        fields, _lines({"software": "marketloom", "format": "WARC File Format 1.1"})
    )


def build_page_record(
    page: Page, payload: bytes, date: str, duplicate_index: int, original: Page | None
) -> bytes:
    """Build a response record, or a revisit with only HTTP headers if ``original`` is given."""
    digest = _compute_digest(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id(digest, duplicate_index),
        "WARC-Date": date,
        "WARC-Target-URI": page.target,
        "WARC-Page-ID": page.page_id,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http;msgtype=response",
    }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_header = b"HTTP/1.1 200 OK\r\n" + _lines(http_fields) + b"\r\n"
    if not original:
        return _record(fields, http_header + payload)
    fields["WARC-Profile"] = _REVISIT_PROFILE
    fields["WARC-Refers-To"] = original.record_id(digest)
    fields["WARC-Refers-To-Target-URI"] = original.target
    fields["WARC-Refers-To-Date"] = date
    fields["WARC-Refers-To-Page-ID"] = original.page_id
    return _record(fields, http_header)


def read_captures(compressed: BinaryIO) -> Iterator[Capture]:
    """Stream captures from a gzipped WARC file, raising ``ValueError`` on a digest mismatch."""
    with gzip.GzipFile(fileobj=compressed, mode="rb") as stream:
        while version := stream.readline():
            if version != _VERSION:
                raise ValueError(f"not the start of a WARC record: {version[:40]!r}")
            fields = _parse_header_fields(
                iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
            )
            block = stream.read(int(fields["Content-Length"]))
            if (
                stream.read(4) != _BLANK_LINE
                or _compute_digest(block) != fields["WARC-Block-Digest"]
            ):
                raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
            if fields["WARC-Type"] != "warcinfo":
                yield _parse_capture(fields, block)


def _parse_capture(fields: Mapping[str, str], block: bytes) -> Capture:
    http_header, _, payload = block.partition(_BLANK_LINE)
    digest = fields["WARC-Payload-Digest"]
    is_response = fields["WARC-Type"] == "response"
    if is_response and _compute_digest(payload) != digest:
        raise ValueError(f"the payload of record {fields['WARC-Record-ID']} is damaged")
    page_id = fields.get("WARC-Page-ID")
    refers_to = fields.get("WARC-Refers-To-Page-ID")
    return Capture(
        page_id=page_id and int(page_id),
        url=fields["WARC-Target-URI"],
        record_id=fields["WARC-Record-ID"],
        record_type=fields["WARC-Type"],
        payload=payload if is_response else None,
        payload_bytes=int(
            _parse_header_fields(iter(http_header.split(b"\r\n")[1:]))["Content-Length"]
        ),
        payload_digest=base64.b32decode(digest.removeprefix("sha1:")).hex(),
        refers_to=refers_to and int(refers_to),
        refers_to_record=fields.get("WARC-Refers-To"),
    )


def _record(fields: Mapping[str, object], block: bytes) -> bytes:
    header = _lines(
        {
            **fields,
            "WARC-Block-Digest": _compute_digest(block),
            "Content-Length": len(block),
        }
    )
    record = b"".join((_VERSION, header, b"\r\n", block, _BLANK_LINE))
    return gzip.compress(record, _COMPRESSION_LEVEL, mtime=0)


def _lines(fields: Mapping[str, object]) -> bytes:
    non_null_fields = (
        (name, value) for name, value in fields.items() if value is not None
    )
    return "".join(f"{name}: {value}\r\n" for name, value in non_null_fields).encode()


def _parse_header_fields(lines: Iterator[bytes]) -> dict[str, str]:
    return dict(line.decode().split(": ", 1) for line in lines)


def _compute_digest(data: bytes) -> str:
    return (
        "sha1:"
        + base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()
    )


def _make_urn(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
