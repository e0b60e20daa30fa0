"""Serialize and parse WARC 1.1 response and revisit records for web pages.

Two extension fields store the page id and, for revisits, the id of the original page.
"""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:invalid"
_BLANK_LINE = b"\r\n\r\n"


class Capture(NamedTuple):
    """A captured page's id, URL and SHA-1 payload digest."""

    page_id: int | None
    url: str | None
    sha1: bytes

    @property
    def uri(self) -> str:
        """Header-safe URL with whitespace, control and non-ASCII characters percent-encoded."""
        return (
            _PLACEHOLDER_URL
            if self.url is None
            else quote(self.url, safe=string.punctuation)
        )

    @property
    def record_id(self) -> str:
        """Deterministic id, so a revisit can reference a response written by another task."""
        return uuid.uuid5(
            uuid.NAMESPACE_URL, f"{self.uri} {self.page_id} {self.sha1.hex()}"
        ).urn


class Record(NamedTuple):
    """A parsed WARC record. Revisits include the payload size and digest, but no payload."""

    record_id: str
    record_type: str
    page_id: int | None
    url: str | None
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    refers_to_record: str | None
    payload: bytes | None


def format_record(
    page: Capture, payload: bytes, date: str, original: Capture | None
) -> bytes:
    """Serialize a response record, or a revisit record if ``original`` already has the payload."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{page.record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": page.uri,
        "WARC-Page-ID": page.page_id,
        "WARC-Payload-Digest": f"sha1:{_base32(page.sha1)}",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{original.record_id}>",
            "WARC-Refers-To-Target-URI": original.uri,
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original.page_id,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers(_VERSION, fields) + block + _BLANK_LINE


def parse_records(content: bytes) -> Iterator[Record]:
    """Yield each record in ``content``. Raise ``ValueError`` on a length or digest mismatch."""
    start = 0
    while start < len(content):
        fields, block_start = _parse_headers(content, start)
        http_headers, payload_start = _parse_headers(content, block_start)
        end = block_start + int(fields["Content-Length"])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        payload = (
            content[payload_start:end] if fields["WARC-Type"] == "response" else None
        )
        digest_valid = (
            payload is None or _base32(hashlib.sha1(payload).digest()) == digest
        )
        if not digest_valid or not content.startswith(_BLANK_LINE, end):
            raise ValueError(f"Record {fields['WARC-Record-ID']} is damaged")
        yield Record(
            record_id=fields["WARC-Record-ID"].strip("<>"),
            record_type=fields["WARC-Type"],
            page_id=_parse_optional_int(fields.get("WARC-Page-ID")),
            url=(
                None
                if fields["WARC-Target-URI"] == _PLACEHOLDER_URL
                else fields["WARC-Target-URI"]
            ),
            payload_bytes=int(http_headers["Content-Length"]),
            payload_digest=digest,
            refers_to=_parse_optional_int(fields.get("WARC-Refers-To-Page-ID")),
            refers_to_record=fields.get("WARC-Refers-To", "").strip("<>") or None,
            payload=payload,
        )
        start = end + len(_BLANK_LINE)


def _format_headers(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_headers(content: bytes, start: int) -> tuple[dict[str, str], int]:
    end = content.index(_BLANK_LINE, start)
    _, *lines = content[start:end].decode().split("\r\n")
    return dict(line.split(": ", 1) for line in lines), end + len(_BLANK_LINE)


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
